"""Skew-safe foreign key joins from a large child table to its parent table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.operators.sizing import fits_broadcast

SAMPLE_FRACTION = 0.01
# Minimum occurrences in the sample needed to estimate a key's frequency.
MIN_SAMPLE_COUNT = 3
# Any key beyond this limit accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 200
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Sample ``df`` for keys with too many rows for one salt, and return the number of salts each needs."""
    return hot_in_sample(
        df.select(key).dropna().sample(fraction=SAMPLE_FRACTION, seed=0), key
    )


def hot_in_sample(
    sample_df: DataFrame, key: str, min_count: int = MIN_SAMPLE_COUNT
) -> dict:
    """Find hot keys like ``find_hot_keys``, but in an existing sample. The sample must not contain null keys."""
    counts_df = (
        sample_df.rollup(key)
        .agg(F.count("*").alias("_sightings"))
        .filter(F.col("_sightings") >= min_count)
    )
    key_counts = dict(
        counts_df.orderBy(F.desc("_sightings"), key).limit(MAX_HOT_KEYS + 1).collect()
    )
    rows_per_salt = key_counts.pop(None, 0) / _max_salt_count(sample_df)
    return {
        value: math.ceil(count / rows_per_salt)
        for value, count in key_counts.items()
        if count > rows_per_salt
    }


def skew_safe_join(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys. ``parent_df`` must be unique on ``key``.

    A small parent table is left for Spark to broadcast. Otherwise hot keys are salted in proportion to their
    frequency, null keys are spread over all shuffle partitions, and only parent rows with hot keys are replicated.
    Sampling for hot keys affects only partitioning, never the result. If ``child_df`` is expensive to compute, pass
    a cheaper DataFrame with the same keys as ``sample_from``.
    """
    if fits_broadcast(parent_df):
        return child_df.join(parent_df, key, how)
    hot_keys = find_hot_keys(child_df if sample_from is None else sample_from, key)
    max_salts = _max_salt_count(child_df)
    salt_count = F.lit(1)
    if hot_keys:
        salt_count_by_key = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )
        salt_count_by_key = salt_count_by_key.cast(
            f"map<{dict(child_df.dtypes)[key]}, int>"
        )
        salt_count = F.when(
            F.col(key).isin(list(hot_keys)), salt_count_by_key[F.col(key)]
        ).otherwise(salt_count)
    # The source partition id spreads exact duplicates across salts and is stable across task retries.
    salt_hash = F.hash(*child_df.columns) % max_salts + F.spark_partition_id()
    salted_df = child_df.withColumn(
        "_salt",
        F.pmod(salt_hash, F.when(F.isnull(key), max_salts).otherwise(salt_count)),
    )
    replicated_df = parent_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def semi_join_parent(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose join key exists in ``parent_df``."""
    return skew_safe_join(child_df, parent_df.select(key), key, "left_semi")


def _max_salt_count(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
