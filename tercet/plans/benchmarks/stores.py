"""Equivalent queries and benchmarks on the document collection and the position table."""

import io
import logging
import time
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tercet.functions.variants import as_number
from tercet.operators.documents import (
    at,
    parse_documents,
    greater_than,
    filter_documents,
    with_parsed_json,
)
from tercet.operators.frames import union_all
from tercet.operators.layout import RangeIndex, filter_above_threshold
from tercet.plans.documents.collection import read_documents
from tercet.plans.documents.position_table import get_json_path_index, get_table_index
from tercet.plans.documents.positions import (
    LATITUDE,
    LONGITUDE,
    MESSAGE,
    VALUE_COLUMNS,
    get_first_valid_positions,
    flatten,
)
from tercet.sources.feeds import SCHEMAS, get_feed_table, read_feed, read_feeds
from tercet.sources.tables import Table, publish
from tercet.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

DOCUMENT, RELATIONAL = "document", "relational"
NO_INDEX = "filter_no_index"
WITH_INDEX = "filter_with_index"

# Columns returned by a scan or filter on each store.
RESULT_COLUMNS = {
    DOCUMENT: ["ingest_seq", "doc_id", "doc"],
    RELATIONAL: ["latitude", "longitude", "ts"],
}
# Default lookups to benchmark, as (document path, position table column, value).
LOOKUPS = {
    "east": (LONGITUDE, "longitude", 170),
    "estimated": (MESSAGE, "message", "estimated"),
}


class TimingSession:
    """Timed runs that are logged in ``bench_runs`` under one session id."""

    def __init__(self):
        self.id = uuid.uuid4().int >> 65
        self._runs = []

    def measure(self, test_name: str, store: str, df: DataFrame, runs: int = 1) -> None:
        """Execute the query ``runs`` times and record each timing."""
        self._runs += [
            (self.id, test_name, store, run_no, *time_query(df))
            for run_no in range(1, runs + 1)
        ]

    def measure_lookup(
        self,
        store: str,
        index: RangeIndex,
        lookup_fn: Callable[[], DataFrame],
        runs: int,
    ) -> DataFrame:
        """Time a lookup without and then with its index, drop the index, and return the indexed lookup's matches."""
        self.measure(NO_INDEX, store, lookup_fn().select(RESULT_COLUMNS[store]), runs)
        try:
            index.create()
            self.measure(
                WITH_INDEX, store, lookup_fn().select(RESULT_COLUMNS[store]), runs
            )
            id_exprs = (
                ["doc_id AS id", "ingest_seq"]
                if store == DOCUMENT
                else ["id", "bigint(NULL) AS ingest_seq"]
            )
            return checkpoint(lookup_fn().selectExpr(*id_exprs))
        finally:
            index.drop()

    def save(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Append the runs to the timing log, and return them as stored."""
        timings = Table(spark, f"{out_dir}/bench_runs", SCHEMAS["bench_runs"])
        return timings.append(
            spark.createDataFrame(self._runs, timings.schema).coalesce(1)
        )


def document_scan(
    spark: SparkSession,
    data_dir: str,
    where: Column | str | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return the collection's documents, with an optional filter on ``json`` and an optional limit."""
    return filter_documents(read_documents(spark, data_dir), where, limit).select(
        RESULT_COLUMNS[DOCUMENT]
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and timestamp of every row of the position table."""
    return read_feed(spark, data_dir, "position_rows").select(
        RESULT_COLUMNS[RELATIONAL]
    )


def documents_above(
    spark: SparkSession, data_dir: str, path: str = LATITUDE, threshold: float = 0.0
) -> DataFrame:
    """Return the documents where the JSON number at ``path`` exceeds ``threshold``."""
    return document_scan(spark, data_dir, greater_than(path, threshold))


def positions_above(
    spark: SparkSession, data_dir: str, column: str = "latitude", threshold: float = 0.0
) -> DataFrame:
    """Return the coordinates and timestamp of the position rows where ``column`` exceeds ``threshold``."""
    has_table = get_feed_table(spark, data_dir, "position_rows") is not None
    return filter_above_threshold(
        table_scan(spark, data_dir), column, threshold, written_by_spark=has_table
    )


def document_count_and_mean(
    spark: SparkSession, data_dir: str, path: str = LATITUDE
) -> DataFrame:
    """Count the documents and average the JSON numbers at ``path``. Return no rows for an empty collection."""
    totals = read_documents(spark, data_dir).agg(
        F.count("*").alias("row_count"), F.avg(as_number(at(path))).alias("mean_value")
    )
    return totals.filter("row_count > 0")


def position_count_and_mean(
    spark: SparkSession, data_dir: str, column: str = "latitude"
) -> DataFrame:
    """Count the rows of the position table and average one of its columns."""
    return table_scan(spark, data_dir).agg(
        F.count("*").alias("row_count"), F.avg(column).alias("mean_value")
    )


def store_benchmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Time a scan, a filter and an aggregate on both stores, then the filter without and with an index.

    Every run computes its full result. The timings are appended to ``bench_runs`` as one session, and
    the runs' row counts are returned. The indexes are dropped afterwards.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    session = TimingSession()
    for test_name, document_query, table_query in (
        ("full_scan", document_scan, table_scan),
        ("filter", documents_above, positions_above),
        ("aggregate", document_count_and_mean, position_count_and_mean),
    ):
        session.measure(test_name, DOCUMENT, document_query(spark, data_dir))
        session.measure(test_name, RELATIONAL, table_query(spark, data_dir))
    index_dir = f"{out_dir}/benchmark_indexes/{session.id}"
    for store, index in (
        (DOCUMENT, get_json_path_index(spark, data_dir, LATITUDE, index_dir)),
        (RELATIONAL, get_table_index(spark, data_dir, "latitude", index_dir)),
    ):
        session.measure_lookup(store, index, partial(index.above, 0.0), runs)
    return session.save(spark, out_dir).select(
        "test_name", "store", "run_no", "rows_returned"
    )


def index_lookup_benchmark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path: str | None = None,
    column: str | None = None,
    value: float | str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Time a lookup on any field in both stores, without and with an index, and return the matches.

    A lookup is a document ``path``, a ``column`` and a ``value``; by default, those in ``LOOKUPS`` are run. In
    documents, a number matches greater JSON numbers and a string matches by equality. In the table, both match
    greater values. Timings are appended to ``bench_runs``, and their means are logged and written to ``lookup_means``.
    """
    if (path, column, value).count(None) not in (0, 3):
        raise ValueError("a lookup needs a path, a column and a value")
    out_dir = resolve_output_folder(spark, out_dir)
    matches = []
    timings = []
    for name, (json_path, column_name, target) in (
        LOOKUPS if path is None else {path: (path, column, value)}
    ).items():
        session = TimingSession()
        is_text = isinstance(target, str)
        index_dir = f"{out_dir}/benchmark_indexes/{session.id}"
        document_index = get_json_path_index(
            spark, data_dir, json_path, index_dir, of_text=is_text
        )
        table_index = get_table_index(spark, data_dir, column_name, index_dir)
        for store, index, lookup_fn in (
            (
                DOCUMENT,
                document_index,
                document_index.equal_to if is_text else document_index.above,
            ),
            (RELATIONAL, table_index, table_index.above),
        ):
            matched = session.measure_lookup(
                store, index, partial(lookup_fn, target), runs
            )
            matches.append(
                matched.select(
                    F.lit(name).alias("lookup_name"), F.lit(store).alias("store"), "*"
                )
            )
        timings.append(
            session.save(spark, out_dir).withColumn("lookup_name", F.lit(name))
        )
    means = (
        union_all(timings)
        .groupBy("lookup_name", "store", "test_name")
        .agg(F.avg("elapsed_ms").alias("mean_ms"))
    )
    for row in sorted(publish(means, f"{out_dir}/lookup_means").collect()):
        log.info("lookup %s, %s store, %s: %.2f ms", *row)
    return union_all(matches)


def time_query(df: DataFrame) -> tuple[float, int, str]:
    """Fully evaluate ``df`` with the noop sink and return the elapsed milliseconds, row count and query plan."""
    observation = Observation()
    start_time = time.perf_counter()
    df.observe(observation, F.count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    elapsed_ms = (time.perf_counter() - start_time) * 1000
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return elapsed_ms, observation.get["rows"], plan.getvalue()


def store_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a count, a filter and a mean across the documents, a fresh import of them and the existing table.

    Results differ when latitudes are strings, documents are invalid or duplicated, or the table is stale.
    """
    collection, positions = read_feeds(
        spark, data_dir, "position_docs", "position_rows"
    )
    documents = parse_documents(collection).withColumn(
        "number", as_number(at(LATITUDE))
    )
    # Checkpoint the narrow projection shared by both views of the collection, so the JSON is parsed only once.
    flattened = checkpoint(
        flatten(documents).select(
            "id", "ingest_seq", "number", "latitude", "reject_reason"
        )
    )
    stores = {
        "documents": flattened.select(F.col("number").alias("latitude")),
        "imported": get_first_valid_positions(flattened),
        "existing": positions,
    }
    return union_all(
        df.agg(
            F.lit(store).alias("store"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("latitude") > 0).alias("north_count"),
            F.avg("latitude").alias("mean_latitude"),
        )
        for store, df in stores.items()
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each id's first valid document against its row in the position table."""
    collection, positions = read_feeds(
        spark, data_dir, "position_docs", "position_rows"
    )
    values = F.struct(*VALUE_COLUMNS)
    valid_seq = F.when(F.isnull("reject_reason"), F.col("ingest_seq"))
    documents = (
        flatten(with_parsed_json(collection, "doc"))
        .groupBy("id")
        .agg(
            F.min_by(values, valid_seq).alias("document"),
            F.count("*").alias("versions"),
        )
    )
    state = (
        F.when(F.isnull("versions"), "only_table")
        .when(F.isnull("document"), "unloadable")
        .when(F.isnull("row"), "only_documents")
        .when(F.col("document") == F.col("row"), "same")
        .otherwise("different")
    )
    return documents.join(
        positions.select("id", values.alias("row")), "id", "full"
    ).select("id", state.alias("state"))
