"""Test helpers for writing small input feeds, comparing results and injecting failures."""

import itertools
import math
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tercet.sources.feeds import SCHEMAS
from tercet.sources.tables import Table, open_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def write_feeds(data_dir, files=1, **feeds):
    """Append tuples to each feed as new Parquet files and return the directory path."""
    for name, rows in feeds.items():
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        feed_path = Path(data_dir, f"{name}.parquet")
        feed_path.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            records = [
                dict(zip(schema.names, row, strict=True)) for row in rows[part::files]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                feed_path / f"{part}-{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def read_feed_rows(data_dir, name):
    """Read a feed's rows as dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the feeds in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            feed_path = Path(data_dir, f"{name}.parquet")
            if feed_path.exists():
                connection.from_arrow(pq.read_table(feed_path)).create(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, with timezone-aware timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def stored(spark, out_dir, name):
    """Read a job's output table."""
    return open_table(spark, f"{out_dir}/{name}").read()


def assert_rows_equal(result, expected, tolerance=1e-9):
    """Assert that two multisets of rows are equal, comparing floats within ``tolerance``."""
    actual = sorted(
        result if isinstance(result, list) else collect_tuples(result), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_tuples(expected))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(table_name, after_commit=False, commit_no=1):
    """Inject and expect a failure just before or after the nth non-empty commit to a table (by default, the next)."""
    original_publish = Table._publish
    commit_counter = itertools.count(1)

    def publish_with_failure(table, manifest):
        is_target = (
            table.path.endswith(f"/{table_name}")
            and manifest["parts"]
            and next(commit_counter) == commit_no
        )
        if after_commit or not is_target:
            original_publish(table, manifest)
        if is_target:
            raise RuntimeError("simulated stop")

    with mock.patch.object(Table, "_publish", publish_with_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output as each job starts. Assert that a stage is retried."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs():
        seen_job_ids = set()
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                map_output_tracker.removeOutputsOnExecutor("driver")
        return seen_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    stage_ids = (
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, future.result()))
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId
        for stage in filter(None, map(status_tracker.getStageInfo, stage_ids))
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def job_name(value):
    """Return a short pytest ID for a job or its SQL query."""
    return getattr(value, "__name__", "sql")


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
