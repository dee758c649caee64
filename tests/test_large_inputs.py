"""Tests that inputs too large for one task per core are split into small partitions without changing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tercet.operators import sizing
from tercet.operators.series import samples_to_points, rates
from tercet.plans.metrics import dashboard, names
from tercet.plans.metrics import sql as metrics_sql
from tercet.plans.school import engagement
from tercet.plans.school import sql as school_sql
from tercet.sources.feeds import read_feed
from tercet.streaming import metrics as streams
from tests.support import (
    assert_matches_sql,
    settings,
    stored,
    collect_tuples,
    write_feeds,
)

START = datetime(2025, 6, 1, tzinfo=UTC)
TASKS_PER_CORE = 3


@pytest.fixture
def large_feeds(spark, tmp_path, monkeypatch):
    """Yield a feed writer that lowers the task size to force several tasks per core, with shuffle partitions set to 1."""

    def write_large_feeds(**feeds):
        feeds_dir = write_feeds(tmp_path / "feeds", **feeds)
        max_file_bytes = max(
            file.stat().st_size for file in Path(feeds_dir).glob("*/*.parquet")
        )
        num_tasks = TASKS_PER_CORE * max(spark.sparkContext.defaultParallelism, 4)
        monkeypatch.setattr(sizing, "TASK_INPUT_BYTES", max_file_bytes // num_tasks)
        return feeds_dir

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield write_large_feeds


def max_partition_fraction(df, partition_col):
    """Return the fraction of rows in the largest partition or file."""
    counts = Counter(collect_tuples(df.select(partition_col)))
    return max(counts.values()) / counts.total()


def generate_idle_counters():
    """Generate 20 minutes of idle CPU counters for 100 hosts, with resets and conflicting values at some timestamps."""
    return [
        (
            names.CPU_SECONDS,
            {"instance": f"h{host}", "mode": "idle"},
            START + timedelta(seconds=29 * step),
            value,
        )
        for host in range(100)
        for step in range(40)
        for value in {step % 17 * 2.5, step % 17 * 2.5 + (step % 9 == 0)}
    ]


def test_partition_estimate_scales_with_input_and_is_none_for_small_or_unknown_size(
    spark,
):
    base_row_count = (
        sizing.TASK_INPUT_BYTES // 8 * spark.sparkContext.defaultParallelism
    )
    small_estimate, large_estimate = (
        sizing.estimate_num_partitions(spark.range(base_row_count * scale - 1))
        for scale in (2, 12)
    )
    assert large_estimate == 6 * small_estimate
    assert sizing.estimate_num_partitions(spark.range(base_row_count // 2)) is None
    assert (
        sizing.estimate_num_partitions(
            spark.sparkContext.parallelize([(1,)]).toDF("id long")
        )
        is None
    )


def test_sliding_rates_are_distributed_across_partitions(spark, large_feeds):
    feeds_dir = large_feeds(metric_samples=generate_idle_counters())
    rates_df = rates(
        samples_to_points(read_feed(spark, feeds_dir, "metric_samples")), [60, 300]
    )
    assert max_partition_fraction(rates_df, F.spark_partition_id()) < 0.25
    assert_matches_sql(
        streams.stream_counter_rate(spark, feeds_dir),
        feeds_dir,
        metrics_sql.COUNTER_RATE_BY_INSTANCE,
    )


def test_sessions_are_distributed_across_partitions(spark, large_feeds):
    logs = [
        (n % 200, n % 7, datetime(2025, 6, 1) + timedelta(minutes=n * n % 499))
        for n in range(4000)
    ]
    feeds_dir = large_feeds(
        connection_logs=[
            *logs,
            *logs[:500],
            (1, None, logs[0][2]),
            (None, 1, logs[0][2]),
        ]
    )
    sessions_df = engagement.connection_sessions(spark, feeds_dir)
    assert max_partition_fraction(sessions_df, F.spark_partition_id()) < 0.25
    assert_matches_sql(sessions_df, feeds_dir, school_sql.CONNECTION_SESSIONS)


def test_dashboard_sample_cleaning_is_distributed_across_partitions(spark, large_feeds):
    feeds_dir = large_feeds(metric_samples=generate_idle_counters())
    points_df = samples_to_points(read_feed(spark, feeds_dir, "metric_samples"))
    assert max_partition_fraction(points_df, F.spark_partition_id()) < 0.25
    assert_matches_sql(
        dashboard.dashboard_refresh(spark, feeds_dir), feeds_dir, metrics_sql.DASHBOARD
    )


def test_point_backlog_is_written_across_multiple_files(spark, large_feeds, out_dir):
    feeds_dir = large_feeds(metric_samples=generate_idle_counters())
    assert_matches_sql(
        streams.stream_window_rates(spark, feeds_dir, out_dir),
        feeds_dir,
        metrics_sql.MINUTE_RATES,
    )
    assert (
        max_partition_fraction(
            stored(spark, out_dir, "window_rates_points"), F.input_file_name()
        )
        < 0.25
    )


def generate_timestamped_scrapes(offset_s):
    """Generate one scrape for each of 40 hosts, with 50 samples that share a fixed timestamp and the value `offset_s`."""
    body = "\n".join(
        [*(f'load{{cpu="{cpu}"}} {offset_s} 1000' for cpu in range(50)), "not a sample"]
    )
    return [
        ("node", f"h{host}", START + timedelta(seconds=offset_s), body)
        for host in range(40)
    ]


def test_late_scrape_backlog_is_upserted_across_multiple_files(
    spark, large_feeds, out_dir
):
    for offset_s in (30, 15):
        streams.stream_scrape_ingest(
            spark, large_feeds(scrapes=generate_timestamped_scrapes(offset_s)), out_dir
        )
        samples_df = stored(spark, out_dir, "metric_samples")
        assert collect_tuples(samples_df.groupBy("value").count()) == [(offset_s, 2000)]
        assert max_partition_fraction(samples_df, F.input_file_name()) < 0.25
