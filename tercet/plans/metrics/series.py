"""Series-level queries for drilling down into dashboard panels."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.labels import (
    LABEL_FINGERPRINT_COLUMNS,
    label,
    canonicalise_labels,
)
from tercet.functions.times import timestamp_bucket
from tercet.operators.sequences import with_previous_row
from tercet.operators.series import (
    LOOKBACK_S,
    STEP_S,
    samples_to_points,
    instant_values,
    matches_selector,
    rates,
    series_columns,
)
from tercet.plans.metrics import names
from tercet.sources.feeds import read_feed

RATE_RANGES_S = (60, 300)
RESET_BUCKET_S = 300

# Pairs of metrics whose series the panels match on identical labels.
METRIC_PAIRS = (
    (names.MEMORY_TOTAL, names.MEMORY_AVAILABLE),
    (names.COMMITS, names.ROLLBACKS),
    (names.DISK_READ, names.DISK_WRITTEN),
)


def series_select(
    spark: SparkSession,
    data_dir: str,
    metric: str = names.CPU_SECONDS,
    label_name: str = "mode",
    label_value: str = "idle",
) -> DataFrame:
    """Return the cleaned samples of one metric that match the given label value."""
    selected = read_feed(spark, data_dir, "metric_samples").filter(
        matches_selector(metric, **{label_name: label_value})
    )
    return samples_to_points(selected, text=True).select(
        "metric", "series", "ts", "value"
    )


def counter_rate(spark: SparkSession, data_dir: str, step_s: int = 60) -> DataFrame:
    """Compute every counter's reset-corrected, extrapolated rate per second over one and five minutes."""
    vector = rates(_read_counter_points(spark, data_dir), RATE_RANGES_S, step_s)
    return vector.select(
        "metric", "series", "range_s", "eval_ts", F.col("value").alias("rate")
    )


def rate_by_label(
    spark: SparkSession,
    data_dir: str,
    metric: str = names.CPU_SECONDS,
    by: str = "mode",
    range_s: int = 60,
    step_s: int = STEP_S,
) -> DataFrame:
    """Sum and average a counter's rates grouped by a label; defaults to fleet-wide CPU time by mode."""
    samples = read_feed(spark, data_dir, "metric_samples").filter(
        matches_selector(metric)
    )
    vector = rates(
        samples_to_points(samples, label(by).alias("label_value")), [range_s], step_s
    )
    return vector.groupBy("label_value", "eval_ts").agg(
        F.count("*").alias("series_count"),
        F.sum("value").alias("rate_sum"),
        F.avg("value").alias("rate_mean"),
    )


def series_instant_values(
    spark: SparkSession, data_dir: str, step_s: int = 60, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Resample every series to a regular grid, forward-filling samples that are less than ``lookback_s`` old."""
    points = samples_to_points(read_feed(spark, data_dir, "metric_samples"), text=True)
    return instant_values(points, step_s, lookback_s).select(
        "metric", "series", "eval_ts", "sample_ts", "value"
    )


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter samples that are lower than the previous sample, to trace host and server restarts."""
    points = _read_counter_points(spark, data_dir)
    lagged = with_previous_row(
        points, series_columns(points), ["ts"], timestamp_bucket("ts", RESET_BUCKET_S)
    )
    return lagged.filter("value < previous.value").selectExpr(
        "metric",
        "series",
        "ts",
        "value",
        "previous.ts AS previous_ts",
        "previous.value AS previous_value",
    )


def series_unmatched(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Find series that paired panels drop at some steps because the other metric has no matching value."""
    samples = read_feed(spark, data_dir, "metric_samples").filter(
        matches_selector(*chain(*METRIC_PAIRS))
    )
    pair_index = F.coalesce(
        *(
            F.when(matches_selector(*pair), index)
            for index, pair in enumerate(METRIC_PAIRS)
        )
    )
    # Aggregate the metric's index instead of its name, because a string would force a sort-based aggregate.
    metrics = F.lit(list(chain(*METRIC_PAIRS)))
    metric_index = F.array_position(metrics, F.col("metric"))
    unmatched_steps = (
        instant_values(samples_to_points(samples, text=True), step_s)
        .groupBy(*LABEL_FINGERPRINT_COLUMNS, "series", pair_index, "eval_ts")
        .agg(
            F.count("*").alias("present"), F.max(metric_index).cast("int").alias("side")
        )
        .filter("present = 1")
        .withColumn("metric", F.element_at(metrics, F.col("side")))
    )
    totals = unmatched_steps.groupBy(
        *LABEL_FINGERPRINT_COLUMNS, "metric", "series"
    ).agg(
        F.count("*").alias("unmatched_steps"),
        F.min("eval_ts").alias("first_ts"),
        F.max("eval_ts").alias("last_ts"),
    )
    return totals.drop(*LABEL_FINGERPRINT_COLUMNS)


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and series counts per metric and label, to detect high-cardinality labels.

    Theta sketches are exact up to 4,096 and within about 1.6% beyond that. Only the sketches are shuffled.
    """
    samples = read_feed(spark, data_dir, "metric_samples")
    label_sets = samples.select(
        "metric", "labels", F.xxhash64(canonicalise_labels("labels")).alias("label_set")
    )
    labels = label_sets.select(
        "metric", "label_set", F.explode("labels").alias("label_name", "label_value")
    )
    per_label = labels.filter("label_value IS NOT NULL").groupBy("metric", "label_name")
    return per_label.agg(
        F.count("*").alias("sample_count"),
        # Hash the values first, because a sketch ignores empty strings.
        F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("label_value"))).alias(
            "value_estimate"
        ),
        F.theta_sketch_estimate(F.theta_sketch_agg("label_set")).alias(
            "series_estimate"
        ),
    )


def _read_counter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples_to_points(
        read_feed(spark, data_dir, "metric_samples").filter(names.is_counter()),
        text=True,
    )
