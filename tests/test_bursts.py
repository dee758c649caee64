"""Tests that a hot key's burst (half of all rows within seconds) is split up without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tercet.operators import bursts
from tercet.operators.bursts import split_skewed_buckets
from tercet.operators.sequences import with_running_max, with_previous_row
from tercet.operators.series import deduplicate_samples, instant_values, rates
from tests.support import assert_rows_equal, get_physical_plan, settings, collect_tuples

NUM_ROWS = 20_000
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}
TIME_EXPRESSIONS = {
    "instant": "timestamp_micros(at)",
    # The burst extends into the daylight saving time gap in the session time zone.
    "wall time": "TIMESTAMP_NTZ '2025-03-09 02:00:00' + at * INTERVAL '0.000001' SECOND",
    "number": "at",
}


@pytest.fixture(autouse=True)
def small_bursts_count(monkeypatch):
    """Lower the threshold so each half of the burst is detected, since it straddles a block boundary."""
    monkeypatch.setattr(bursts, "MIN_BURST_ROWS", NUM_ROWS // 10)


def create_skewed_history(spark, time_expr="timestamp_micros(at)"):
    """Create 100 keys with a row every 7 s, plus a burst on key 0 of one row every 4 ms for 40 s around time 0."""
    df = spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "IF(id % 2 = 0, 0, id DIV 2 % 100) AS key",
        f"IF(id % 2 = 0, (id - {NUM_ROWS // 2}) * 2000, (id DIV 200 - 50) * 7000000 + id) AS at",
        "id",
    )
    return df.selectExpr(
        "key", f"{time_expr} AS ts", "double(id % 1700 + pmod(hash(id), 3)) AS value"
    )


@pytest.mark.parametrize("time", TIME_EXPRESSIONS.values(), ids=TIME_EXPRESSIONS)
def test_splits_burst_into_small_time_ordered_buckets(spark, time):
    df = create_skewed_history(spark, time)
    with settings(spark, SMALL_PARTITION_CONF):
        bucketed_df = df.withColumn(
            "piece", split_skewed_buckets(df, ["key"], "ts", F.lit(0))
        )
    buckets_by_time = [
        bucket
        for (bucket,) in collect_tuples(
            bucketed_df.filter("key = 0").orderBy("ts").select("piece")
        )
    ]
    assert buckets_by_time == sorted(buckets_by_time)
    assert (
        bucketed_df.groupBy("key", "piece").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 16
    )


def test_does_not_split_uniform_or_small_inputs(spark):
    assert (
        split_skewed_buckets(create_skewed_history(spark), ["key"], "ts", F.lit(0))
        is None
    )
    uniform_df = spark.range(200_000).selectExpr("0 AS key", "id AS ts")
    with settings(
        spark, {**SMALL_PARTITION_CONF, "spark.sql.shuffle.partitions": "500"}
    ):
        for df in (uniform_df, uniform_df.filter("ts < 0")):
            assert split_skewed_buckets(df, ["key"], "ts", F.expr("ts DIV 200")) is None


def test_sampling_filter_is_pushed_below_shuffle(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        bursts, "hot_in_sample", lambda sample, *_: samples.append(sample)
    )
    with settings(spark, SMALL_PARTITION_CONF):
        split_skewed_buckets(
            deduplicate_samples(create_skewed_history(spark)), ["key"], "ts", F.lit(0)
        )
    assert (
        "Filter (pmod(xxhash64("
        in get_physical_plan(samples[0]).partition("Exchange")[2]
    )


def test_lag_and_running_max_carry_across_bucket_boundaries(spark, like_a_cluster):
    df = create_skewed_history(spark)
    key_window = Window.partitionBy("key").orderBy("ts")
    with settings(spark, SMALL_PARTITION_CONF):
        lagged_df = with_previous_row(df, ["key"], ["ts"], F.lit(0)).withColumn(
            "previous", F.col("previous.ts")
        )
        running_max_df = with_running_max(df, ["key"], "ts", F.lit(0), ["value"])
    assert_rows_equal(
        lagged_df,
        collect_tuples(df.withColumn("previous", F.lag("ts").over(key_window))),
    )
    assert_rows_equal(
        running_max_df,
        collect_tuples(df.withColumn("value", F.max("value").over(key_window))),
    )


@pytest.mark.parametrize(
    "on_grid",
    [
        lambda df: rates(df, [60, 300]),
        lambda df: rates(df, [4, 10], step_s=6),
        instant_values,
        lambda df: instant_values(df, step_s=9, lookback_s=6),
    ],
    ids=["rates", "uneven rates", "values", "uneven values"],
)
def test_downsampling_burst_preserves_grid_values(spark, like_a_cluster, on_grid):
    baseline_df = on_grid(create_skewed_history(spark))
    with settings(spark, SMALL_PARTITION_CONF):
        downsampled_df = on_grid(create_skewed_history(spark))
    assert "_stretch" in get_physical_plan(
        downsampled_df
    ) and "_stretch" not in get_physical_plan(baseline_df)
    assert_rows_equal(downsampled_df, collect_tuples(baseline_df))
