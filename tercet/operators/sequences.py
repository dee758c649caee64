"""Skew-safe lag and running maximum over each key's history.

A window partitioned by key processes each key in a single task. These operators split every history into time
buckets that are processed in parallel, and pass only one or two rows per bucket through the per-key window.
``bucket`` must be non-null and non-decreasing over time. Buckets skewed by a burst of rows are split further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tercet.operators.bursts import split_skewed_buckets
from tercet.operators.frames import union_all


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add a ``previous`` struct with the key's preceding row, regardless of the time gap, or null for its first row.

    Rows must be unique on ``keys`` plus ``order_by``, which must start with the time column. Null keys compare equal.
    """
    record = F.struct(*(name for name in df.columns if name not in keys))
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged_df = _with_time_bucket(df, keys, order_by[0], bucket).withColumns(
        {
            "_inside": F.lag(record).over(bucket_window),
            "_closes": F.lead("_bucket").over(bucket_window).isNull(),
        }
    )
    is_first_in_bucket = F.isnull("_inside")
    within_bucket_df = lagged_df.filter(~is_first_in_bucket).withColumn(
        "previous", F.col("_inside")
    )
    boundary_df = lagged_df.filter(is_first_in_bucket | F.col("_closes")).withColumn(
        "previous", F.lag(record).over(key_window)
    )
    return within_bucket_df.unionByName(boundary_df.filter(is_first_in_bucket)).select(
        *df.columns, "previous"
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` with its running maximum per key, up to and including the row's time.

    Over the union of two tables this acts as an as-of join: each row of one table gets the time of the latest row
    of the other as of that point.
    """
    bucketed_df = _with_time_bucket(df, keys, time_col, bucket)
    preceding_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        # With only max aggregates, Catalyst would drop an upstream distinct and rescan instead of reusing its shuffle.
        .agg(
            *(F.max(name).alias(name) for name in columns),
            F.count("*").alias("_carried")
        )
        .withColumns(
            {name: F.max(name).over(preceding_buckets_window) for name in columns}
        )
        .dropna(how="all", subset=list(columns))
    )
    # A carry-forward row has a null time, so it sorts first in its bucket.
    running_window = Window.partitionBy(*keys, "_bucket").orderBy(
        F.asc_nulls_first(time_col)
    )
    filled_df = union_all([bucketed_df, carry_forward_df]).withColumns(
        {name: F.max(name).over(running_window) for name in columns}
    )
    return filled_df.filter(F.isnull("_carried")).select(*df.columns)


def _with_time_bucket(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket: Column
) -> DataFrame:
    sub_bucket = split_skewed_buckets(df, keys, time_col, bucket)
    # Both values are non-decreasing over time, so their sum changes whenever either one does.
    return df.withColumn(
        "_bucket", bucket if sub_bucket is None else bucket + sub_bucket
    )
