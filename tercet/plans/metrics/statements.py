"""Jobs over snapshots of the cumulative counters that database servers keep for each SQL statement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.numbers import is_finite
from tercet.functions.times import timestamp_bucket
from tercet.operators.regression import fit_least_squares
from tercet.operators.sequences import with_previous_row
from tercet.plans.metrics.names import STATEMENT_PREFIX
from tercet.sources.feeds import read_feed
from tercet.sources.tables import publish
from tercet.sources.workspace import resolve_output_folder

STATEMENT_KEY = ("instance", "queryid", "dbid", "query_text")

# Maps each counter column to the suffix of its published metric name.
COUNTERS = {
    "calls": "calls",
    "total_time": "total_time",
    "row_count": "rows",
    "shared_blks_hit": "shared_blks_hit",
    "shared_blks_read": "shared_blks_read",
}

# Maps each cost model feature to the output column for its coefficient.
COST_COLUMNS = {
    "calls": "ms_per_call",
    "row_count": "ms_per_row",
    "shared_blks_hit": "ms_per_hit",
    "shared_blks_read": "ms_per_read",
}

SNAPSHOT_BUCKET_S = 300


def statement_stats_to_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot and publish statement statistics as five counters plus a constant-1 info metric for the query text.

    Rows are deduplicated by maximum value before the unpivot, which shuffles a sixth as many rows.
    """
    values = {
        suffix: F.col(name).cast("double") for name, suffix in COUNTERS.items()
    } | {"query": F.lit(1.0)}
    stats = read_feed(spark, data_dir, "statement_stats")
    wide = stats.groupBy(*STATEMENT_KEY, "ts").agg(
        *(
            F.max(F.when(is_finite(value), value)).alias(STATEMENT_PREFIX + suffix)
            for suffix, value in values.items()
        )
    )
    labels = F.map_from_arrays(
        F.lit(["job", *STATEMENT_KEY]),
        F.array(
            F.lit("postgres"), *(F.col(name).cast("string") for name in STATEMENT_KEY)
        ),
    )
    labelled = wide.withColumn(
        "labels", F.map_filter(labels, lambda _, value: value.isNotNull())
    ).drop(*STATEMENT_KEY)
    samples = labelled.unpivot(["labels", "ts"], None, "metric", "value").filter(
        "value IS NOT NULL"
    )
    path = f"{resolve_output_folder(spark, out_dir)}/statement_samples"
    published = publish(samples.select("metric", "labels", "ts", "value"), path)
    label_columns = (
        F.try_element_at("labels", F.lit(name)).alias(name) for name in STATEMENT_KEY
    )
    return published.select("metric", *label_columns, "ts", "value")


def statement_workload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, execution time, rows and cache usage per query text across the fleet.

    A decrease is treated as a counter reset, so the full new value counts as the increase.
    """
    increases = (
        F.expr(
            f"coalesce(sum(IF({name} < previous.{name}, {name}, {name} - previous.{name})), 0) AS {name}"
        )
        for name in COUNTERS
    )
    totals = _read_snapshots(spark, data_dir).groupBy("query_text").agg(*increases)
    return totals.selectExpr(
        "query_text",
        "calls",
        "total_time",
        "row_count",
        "try_divide(total_time, calls) AS mean_ms",
        "try_divide(shared_blks_hit, double(shared_blks_hit) + shared_blks_read) AS hit_ratio",
    )


def statement_cost_model(
    spark: SparkSession, data_dir: str, min_observations: int = 20
) -> DataFrame:
    """Fit a least-squares model per server to estimate milliseconds per call, row, block hit and block read.

    An observation is the delta between consecutive statement snapshots where calls increased and no counter reset.
    """
    no_reset = " AND ".join(f"{name} >= previous.{name}" for name in COUNTERS)
    valid_snapshots = _read_snapshots(spark, data_dir).filter(
        f"calls > previous.calls AND {no_reset}"
    )
    observations = valid_snapshots.selectExpr(
        "instance",
        *(f"double({name} - previous.{name}) AS {name}" for name in COUNTERS),
    )
    models = fit_least_squares(
        observations, "instance", list(COST_COLUMNS), "total_time"
    )
    return models.filter(F.col("observation_count") >= min_observations).select(
        "instance",
        "observation_count",
        *(
            F.col("weights")[index].alias(cost_column)
            for index, cost_column in enumerate(COST_COLUMNS.values())
        ),
        F.col("rmse").alias("rmse_ms"),
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate each statement's complete snapshots, adding the preceding snapshot as ``previous``."""
    stats = read_feed(spark, data_dir, "statement_stats")
    complete = stats.dropna(subset=list(COUNTERS)).filter(is_finite("total_time"))
    snapshots = complete.groupBy(*STATEMENT_KEY, "ts").agg(
        *(F.max(name).alias(name) for name in COUNTERS)
    )
    return with_previous_row(
        snapshots, STATEMENT_KEY, ["ts"], timestamp_bucket("ts", SNAPSHOT_BUCKET_S)
    )
