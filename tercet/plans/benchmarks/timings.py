"""Summaries of the timing log. Runs are deduplicated, and failed runs have a null elapsed time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.numbers import is_finite
from tercet.functions.text import format_two_decimals
from tercet.operators.ordering import exact_median
from tercet.plans.benchmarks.stores import DOCUMENT, NO_INDEX, RELATIONAL, WITH_INDEX
from tercet.sources.feeds import read_feed
from tercet.sources.workspace import checkpoint

STORES = (DOCUMENT, RELATIONAL)

PERCENTILES = (50, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def run_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the timings per test and store across all sessions. The mean is 0 if every run failed."""
    runs = _runs(spark, data_dir)
    return runs.groupBy("test_name", "store").agg(
        F.count("elapsed_ms").alias("run_count"),
        F.coalesce(F.avg("elapsed_ms"), F.lit(0.0)).alias("mean_ms"),
    )


def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two stores' mean timings per session and test, with their ratio and the winner.

    A store with no timings counts as 0 ms, and the relational store wins only if it is strictly faster.
    """
    runs = _runs(spark, data_dir)
    means = runs.groupBy("session_id", "test_name").agg(
        *(
            F.coalesce(_conditional_mean("store", store), F.lit(0.0)).alias(
                f"{store}_ms"
            )
            for store in STORES
        )
    )
    ratio = F.expr("IF(relational_ms > 0, document_ms / relational_ms, 0)")
    winner = F.when(
        F.col("relational_ms") < F.col("document_ms"), RELATIONAL
    ).otherwise(DOCUMENT)
    return means.withColumns(
        {
            "ratio": ratio,
            "ratio_text": format_two_decimals(ratio, "x"),
            "winner": winner,
        }
    )


def benchmark_index_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the index speedup of each store's filter, over sessions with both indexed and unindexed timings."""
    runs = _runs(spark, data_dir, NO_INDEX, WITH_INDEX)
    means = runs.groupBy("session_id", "store").agg(
        _conditional_mean("test_name", NO_INDEX).alias("no_index_ms"),
        _conditional_mean("test_name", WITH_INDEX).alias("with_index_ms"),
    )
    sessions = checkpoint(means.filter("no_index_ms > 0 AND with_index_ms > 0"))
    speedups = sessions.selectExpr("store", "no_index_ms / with_index_ms AS speedup")
    totals = sessions.groupBy("store").agg(
        F.count("*").alias("session_count"),
        *(F.avg(name).alias(name) for name in ("no_index_ms", "with_index_ms")),
    )
    return totals.join(
        exact_median(speedups, ["store"], "speedup", "median_speedup"), "store"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per test and store, using bounded-size, mergeable quantile sketches."""
    estimates = F.percentile_approx(
        "elapsed_ms", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    successful_runs = _runs(spark, data_dir).filter("elapsed_ms IS NOT NULL")
    return successful_runs.groupBy("test_name", "store").agg(
        F.count("*").alias("run_count"),
        *(
            estimates[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def _runs(spark: SparkSession, data_dir: str, *test_names: str) -> DataFrame:
    runs = read_feed(spark, data_dir, "bench_runs")
    if test_names:
        runs = runs.filter(F.col("test_name").isin(*test_names))
    elapsed_ms = F.when(is_finite("elapsed_ms"), F.col("elapsed_ms"))
    return runs.groupBy("session_id", "test_name", "store", "run_no").agg(
        F.max(elapsed_ms).alias("elapsed_ms")
    )


def _conditional_mean(column: str, value: str) -> Column:
    """Average a small group's timings where ``column == value``. Sum in sorted order so equal timings tie exactly."""
    timings = F.sort_array(
        F.collect_list(F.when(F.col(column) == value, F.col("elapsed_ms")))
    )
    return F.try_divide(
        F.aggregate(timings, F.lit(0.0), lambda acc, x: acc + x), F.size(timings)
    )
