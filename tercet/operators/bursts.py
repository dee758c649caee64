"""Mitigate skew from bursts: periods in which one key has too many rows for fixed time buckets to distribute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.functions.times import timestamp_ntz_literal
from tercet.operators.joins import SAMPLE_FRACTION, hot_in_sample
from tercet.operators.sizing import fits_one_task

# A task sorts fewer rows than this within seconds, so splitting them would cost more than it saves.
MIN_BURST_ROWS = 1_000_000
# A split boundary may be off by up to 1 / QUANTILE_ACCURACY of a split's size.
QUANTILE_ACCURACY = 10


def split_skewed_buckets(
    df: DataFrame, keys: Sequence[str], time: str, bucket: Column
) -> Column | None:
    """Return a sub-bucket index that splits skewed buckets, or None if no bucket needs splitting.

    The index is non-decreasing in ``time`` within each key, and is 0 for keys without a burst. Split boundaries are
    quantiles of the times in skewed buckets, at most a few per shuffle partition. Rows with the same time stay
    together, so deduplicate first. Sampling affects only partitioning, never which rows are returned.
    """
    if fits_one_task(df):
        return None
    key_hash = F.xxhash64(*keys)
    position = _position(df, time)
    # Unlike ``sample``, a time filter is pushed down below any grouping by time, so only sampled rows are shuffled.
    is_sampled = F.pmod(F.xxhash64(time), F.lit(round(1 / SAMPLE_FRACTION))) == 0
    sample = (
        df.filter(is_sampled)
        .select(key_hash, F.xxhash64(key_hash, bucket), position)
        .toDF("key", "group", "position")
    )
    hot_buckets = hot_in_sample(
        sample, "group", round(MIN_BURST_ROWS * SAMPLE_FRACTION)
    )
    if not hot_buckets:
        return None
    n_splits = sum(hot_buckets.values())
    quantiles = F.percentile_approx(
        "position",
        _array_literal([n / n_splits for n in range(1, n_splits)]),
        QUANTILE_ACCURACY * n_splits,
    )
    skewed_rows = sample.filter(F.col("group").isin(list(hot_buckets)))
    hot_keys, boundaries = skewed_rows.agg(
        F.collect_set("key"), F.array_distinct(quantiles)
    ).first()
    return (
        F.when(key_hash.isin(hot_keys), _bisect_left(boundaries, position)).otherwise(0)
        if boundaries
        else None
    )


def _position(df: DataFrame, time: str) -> Column:
    """Convert a timestamp, timestamp_ntz or numeric column to a double, preserving order in any session time zone."""
    if dict(df.dtypes)[time] == "timestamp_ntz":
        return (
            (F.col(time) - timestamp_ntz_literal("1970-01-01"))
            .cast("decimal(20, 6)")
            .cast("double")
        )
    return F.col(time).cast("double")


def _bisect_left(boundaries: Sequence[float], position: Column) -> Column:
    """Count the sorted boundaries that are less than ``position``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(_array_literal(boundaries), count + stride - 1) < position,
            count + stride,
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))]),
        F.lit(0),
        advance,
    )


def _array_literal(values: Sequence[float]) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
