"""Load the document collection into the typed position table."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.numbers import ceil_div
from tercet.operators.documents import equals, filter_documents, with_parsed_json
from tercet.operators.frames import cached, run_concurrently, union_all
from tercet.operators.loading import insert_if_absent, replace_where
from tercet.operators.ordering import (
    limit_by_key,
    with_global_row_number,
    with_running_total,
)
from tercet.plans.documents.positions import get_first_valid_positions, flatten
from tercet.sources.feeds import SCHEMAS, has_feed, read_feed
from tercet.sources.json_lines import read_dump_lines
from tercet.sources.tables import Table
from tercet.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

REJECTS_SCHEMA = "ingest_seq bigint, id string, doc string, reject_reason string"
# Positions imported from the collection keep their source document's ingest_seq for lineage.
POSITIONS_SCHEMA = f"{SCHEMAS['position_rows']}, ingest_seq bigint"
LOG_SCHEMA = (
    "batch_no bigint, first_seq bigint, last_seq bigint, attempted bigint, inserted bigint, total_attempted bigint, "
    "table_rows bigint"
)
DEFAULT_NUM_COMMITS = 4


class InvalidDocumentsError(ValueError):
    """Raised when a strict import finds invalid documents."""


@dataclass(frozen=True)
class ImportReport:
    """Document counts for a single import run."""

    offered: int
    rejected: int
    inserted: int

    @property
    def attempted(self) -> int:
        """Number of valid documents."""
        return self.offered - self.rejected

    @property
    def skipped(self) -> int:
        """Number of valid documents skipped because of a duplicate id."""
        return self.attempted - self.inserted


def position_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "position_rows",
    where: Column | str | None = None,
    limit: int = 0,
    batch_size: int = 0,
    drop: bool = False,
    strict: bool = False,
    commits: int = DEFAULT_NUM_COMMITS,
) -> DataFrame:
    """Flatten the collection, insert rows with new ids into the position table, and return the table.

    A new table is seeded from the ``position_rows`` feed, if it exists. ``where`` filters on the variant column
    ``json``; an invalid filter fails before the table is modified. ``limit`` caps the number of matching documents,
    taken in insertion order (0 means no limit). See ``import_documents`` for the other options.
    """
    documents = filter_documents(
        with_parsed_json(read_feed(spark, data_dir, "position_docs"), "doc"),
        where,
        limit,
    )
    target, quarantine = get_or_create_position_tables(
        spark, data_dir, f"{resolve_output_folder(spark, out_dir)}/{table}"
    )
    import_documents(documents, target, quarantine, drop, strict, batch_size, commits)
    return target.read().drop("ingest_seq")


def position_import_commit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 500,
    commits: int = DEFAULT_NUM_COMMITS,
) -> DataFrame:
    """Import the collection in batches with incremental commits, and return the batch log."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one row")
    out_dir = resolve_output_folder(spark, out_dir)
    position_import(spark, data_dir, out_dir, batch_size=batch_size, commits=commits)
    return _get_batch_log_table(spark, f"{out_dir}/position_rows").read()


def dump_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_dir: str | None = None,
    table: str = "position_rows",
) -> DataFrame:
    """Import a JSON Lines dump of documents keyed by ``_id`` into the position table, and return the table.

    ``dump_dir`` defaults to ``<data_dir>/dump``. As in ``position_import``, only new ids are inserted. Invalid
    lines are quarantined in ``<table>_dump_rejects``. The result is independent of line and file order.
    """
    target, _ = get_or_create_position_tables(
        spark, data_dir, f"{resolve_output_folder(spark, out_dir)}/{table}"
    )
    # Dump lines have no ingest_seq, so a content hash serves as surrogate key and tie-breaker for duplicate ids.
    lines = read_dump_lines(spark, dump_dir or f"{data_dir}/dump").withColumn(
        "ingest_seq", F.xxhash64("doc")
    )
    reject_reason = F.expr(
        "IF(id IS NULL AND NOT reject_reason <=> 'not_object', 'no_id', reject_reason)"
    )
    _run_import(
        flatten(lines).withColumn("reject_reason", reject_reason),
        lambda flattened: insert_if_absent(
            target, get_first_valid_positions(flattened).drop("ingest_seq"), ["id"]
        ).count(),
        Table(spark, f"{target.path}_dump_rejects", REJECTS_SCHEMA),
    )
    return target.read().drop("ingest_seq")


def position_import_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    where: Column | str | None = None,
    limit: int = 0,
) -> DataFrame:
    """Rebuild the position table from the documents that match a filter, by default those of type "fix"."""
    where = equals("type", "fix") if where is None else where
    return position_import(
        spark, data_dir, out_dir, where=where, limit=limit, drop=True
    )


def position_import_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: import the first half of the collection, then all of it twice, and report each run.

    The second run must insert exactly the remaining rows, and the third must be a no-op.
    """
    collection = read_feed(spark, data_dir, "position_docs")
    target, quarantine = get_or_create_position_tables(
        spark, data_dir, f"{resolve_output_folder(spark, out_dir)}/position_rows"
    )
    first_half = limit_by_key(collection, "ingest_seq", collection.count() // 2)
    run_summaries = []
    for run_no, documents in enumerate((first_half, collection, collection), start=1):
        report = import_documents(
            with_parsed_json(documents, "doc"), target, quarantine
        )
        count_columns = (
            F.lit(getattr(report, name)).cast("bigint").alias(name)
            for name in ("offered", "rejected", "inserted", "skipped")
        )
        run_summaries.append(
            target.read().agg(
                F.lit(run_no).alias("run_no"),
                *count_columns,
                F.count("*").alias("table_rows"),
            )
        )
    return union_all(run_summaries)


def get_or_create_position_tables(
    spark: SparkSession, data_dir: str, path: str
) -> tuple[Table, Table]:
    """Return the position and quarantine tables. A new position table is seeded with previously loaded rows."""
    seed_rows = (
        read_feed(spark, data_dir, "position_rows")
        if has_feed(spark, data_dir, "position_rows")
        else None
    )
    target = Table(spark, path, POSITIONS_SCHEMA).create(seed_rows)
    return target, Table(spark, f"{path}_rejects", REJECTS_SCHEMA)


def import_documents(
    parsed_docs: DataFrame,
    target: Table,
    quarantine: Table,
    drop: bool = False,
    strict: bool = False,
    batch_size: int = 0,
    commits: int = DEFAULT_NUM_COMMITS,
) -> ImportReport:
    """Insert the first valid document for each new id, and quarantine invalid documents with their reject reason.

    ``parsed_docs`` holds collection rows with a ``json`` column. ``drop`` drops and recreates the table. With
    ``strict``, invalid documents raise ``InvalidDocumentsError`` before anything is written. The load is a single
    commit unless ``batch_size`` splits the valid documents into batches. Batches are written in insertion order,
    in up to ``commits`` commits, and each is logged in ``<table>_batches`` once committed. The import is idempotent:
    a rerun, including after an interruption, inserts only the missing rows.
    """

    def load_positions(flattened: DataFrame) -> int:
        if drop:
            _get_batch_log_table(target.spark, target.path).drop()
        if not batch_size:
            positions = get_first_valid_positions(flattened)
            return (
                target.recreate(positions)
                if drop
                else insert_if_absent(target, positions, ["id"])
            ).count()
        if drop:
            target.recreate()
        return _load_batches(flattened, target, batch_size, commits)

    return _run_import(flatten(parsed_docs), load_positions, quarantine, drop, strict)


def _run_import(
    df: DataFrame,
    load_fn: Callable[[DataFrame], int],
    quarantine: Table,
    drop: bool = False,
    strict: bool = False,
) -> ImportReport:
    with cached(df) as flattened:
        input_count, rejected_count = flattened.agg(
            F.count("*"), F.count("reject_reason")
        ).first()
        rejects = flattened.filter("reject_reason IS NOT NULL").select(
            quarantine.schema.names
        )
        if strict and rejected_count:
            example = rejects.first()
            raise InvalidDocumentsError(
                f"{rejected_count} invalid documents, such as {example.id}: {example.reject_reason}"
            )
        inserted_count, _ = run_concurrently(
            quarantine.spark,
            lambda: load_fn(flattened),
            lambda: (
                quarantine.recreate(rejects)
                if drop
                else insert_if_absent(quarantine, rejects, ["ingest_seq"])
            ),
        )
    report = ImportReport(input_count, rejected_count, inserted_count)
    log.info(
        "%d rows attempted, %d inserted, %d rejected to %s",
        report.attempted,
        inserted_count,
        rejected_count,
        quarantine.path,
    )
    return report


def _load_batches(
    flattened: DataFrame, target: Table, batch_size: int, commits: int
) -> int:
    valid_rows = with_global_row_number(
        flattened.filter("reject_reason IS NULL").drop("doc"), ["ingest_seq"], "place"
    )
    valid_rows = valid_rows.withColumn("batch_no", ceil_div(F.col("place"), batch_size))
    existing_keys = target.read().selectExpr(
        "id", "ingest_seq AS stored_seq", "true AS is_stored"
    )
    # Rows committed by an interrupted run still count toward their batch, so the log matches an uninterrupted run.
    belongs_to_import = "is_stored IS NULL OR stored_seq = ingest_seq"
    import_rows = checkpoint(
        get_first_valid_positions(valid_rows)
        .join(existing_keys, "id", "left")
        .filter(belongs_to_import)
    )
    batches = valid_rows.groupBy("batch_no").agg(
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.count("*").alias("attempted"),
        F.max("place").alias("total_attempted"),
    )
    batches = batches.join(
        import_rows.groupBy("batch_no").agg(F.count("*").alias("inserted")),
        "batch_no",
        "left",
    ).fillna(0)
    batches = with_running_total(
        batches, "batch_no", F.col("inserted"), "total_inserted"
    )
    base_row_count = existing_keys.count() - import_rows.filter("is_stored").count()
    log_entries = checkpoint(
        batches.withColumn("table_rows", F.col("total_inserted") + base_row_count)
    )

    batch_log = _get_batch_log_table(target.spark, target.path)
    last_batch = math.ceil(valid_rows.count() / batch_size)
    inserted_count = 0
    batches_per_commit = max(math.ceil(last_batch / commits), 1)
    for start_batch in range(1, last_batch + 1, batches_per_commit):
        in_commit = F.col("batch_no").between(
            start_batch, start_batch + batches_per_commit - 1
        )
        inserted_count += target.append(
            import_rows.filter(in_commit & F.isnull("is_stored"))
        ).count()
        replace_where(
            batch_log, log_entries, in_commit | (F.col("batch_no") > last_batch)
        )
    return inserted_count


def _get_batch_log_table(spark: SparkSession, table_path: str) -> Table:
    return Table(spark, f"{table_path}_batches", LOG_SCHEMA)
