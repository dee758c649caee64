"""Schemas and readers for the input feeds.

A feed is read from ``<data_dir>/<name>.parquet``, either one Parquet file or a folder of them. If that is missing,
it is read from the stored table ``<data_dir>/<name>``, so one job's output folder can be the next job's input.
"""

from collections.abc import Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tercet.sources.files import Folder
from tercet.sources.tables import MANIFEST_DIR, Table, open_table

SCHEMAS = {
    "students": "student_id bigint, first_name string, last_name string",
    "new_students": "submitted_at timestamp_ntz, first_name string, last_name string",
    "courses": "course_id bigint, subject string",
    "enrolments": "enrolled_at timestamp_ntz, student_id bigint, status boolean",
    "connection_logs": "student_id bigint, course_id bigint, logged_at timestamp_ntz",
    "api_responses": (
        "request_id bigint, poll_run_id bigint, requested_at timestamp, url string, "
        "http_status int, elapsed_ms int, failure string, body string"
    ),
    "position_docs": "ingest_seq bigint, doc_id string, doc string",
    "position_rows": "id string, message string, ts timestamp_ntz, latitude double, longitude double",
    "bench_runs": (
        "session_id bigint, test_name string, store string, run_no int, "
        "elapsed_ms double, rows_returned bigint, plan_text string"
    ),
    "scrapes": "job string, instance string, ts timestamp, body string",
    "metric_samples": "metric string, labels map<string,string>, ts timestamp, value double",
    "statement_stats": (
        "ts timestamp, instance string, queryid bigint, dbid bigint, query_text string, calls bigint, "
        "total_time double, row_count bigint, shared_blks_hit bigint, shared_blks_read bigint"
    ),
}

# Limit the input per micro-batch so that little work is lost if a job stops while processing a backlog.
BYTES_PER_BATCH = 256 * 2**30


class FeedStream(NamedTuple):
    """A streaming feed. ``stream`` contains its rows, or commit manifest paths if it is backed by a ``table``."""

    stream: DataFrame
    columns: Sequence[str]
    table: Table | None = None

    def rows_of(self, micro_batch: DataFrame) -> DataFrame:
        """Return the feed rows for one micro-batch of the stream."""
        if not self.table:
            return micro_batch
        versions = [int(PurePosixPath(path).stem) for (path,) in micro_batch.collect()]
        return self.table.read_added(versions).select(*self.columns)


def get_feed_columns(name: str) -> list[str]:
    """Return the column names in a feed's declared schema."""
    return [column.split()[0] for column in SCHEMAS[name].split(", ")]


def has_feed(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the feed exists in ``data_dir``, as either plain Parquet or a stored table."""
    folder = Folder(spark, data_dir)
    return folder.exists(f"{name}.parquet") or folder.exists(name)


def get_feed_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the stored table backing a feed, or None if the feed is plain Parquet."""
    if Folder(spark, data_dir).exists(f"{name}.parquet"):
        return None
    if not has_feed(spark, data_dir, name):
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor a stored table {name}"
        )
    return open_table(spark, f"{data_dir}/{name}")


def list_feed_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of each feed file without reading its content."""
    table = get_feed_table(spark, data_dir, name)
    paths = table.paths() if table else f"{data_dir}/{name}.parquet"
    return (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .drop("content")
    )


def open_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed, keeping any extra columns of a stored table to allow partition pruning."""
    table = get_feed_table(spark, data_dir, name)
    return (
        table.read()
        if table
        else spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed, selecting only its declared columns."""
    return open_feed(spark, data_dir, name).select(get_feed_columns(name))


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several feeds and return them in the order given."""
    return [read_feed(spark, data_dir, name) for name in names]


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> FeedStream:
    """Stream a feed from the files arriving in its folder or the commits to its table."""
    if table := get_feed_table(spark, data_dir, name):
        return stream_table(table, get_feed_columns(name), files_per_batch)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The file source rejects a plain path to a single file, but a glob matches either a file or a folder.
    stream = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**rate_limit)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
    return FeedStream(stream, stream.columns)


def stream_table(
    table: Table, columns: Sequence[str], commits_per_batch: int | None = None
) -> FeedStream:
    """Stream ``columns`` of a table's committed rows by watching its manifests. Creates the table if missing."""
    rate_limit = {"maxFilesPerTrigger": commits_per_batch} if commits_per_batch else {}
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        table.spark.readStream.format("binaryFile")
        .schema(schema)
        .options(pathGlobFilter="*.json", **rate_limit)
    )
    manifests = reader.load(f"{table.create().path}/{MANIFEST_DIR}").select("path")
    return FeedStream(manifests, columns, open_table(table.spark, table.path))
