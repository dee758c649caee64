"""Compute ranks, row numbers and medians without sending an entire table or group through a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tercet.functions.numbers import floor_div
from tercet.sources.workspace import checkpoint

# Up to this limit, merging every partition's lowest keys in a single task is cheap.
SMALL_KEY_COUNT = 1000
ROWS_PER_BLOCK = 2**18


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit in every input partition before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order. Ties are broken arbitrarily.

    Rows are range-partitioned and numbered within each partition, and only the partition sizes are collected. Range
    bounds come from a sample, so the sorted rows are checkpointed before they are counted.
    """
    # Breaking ties by source partition lets a heavily repeated sort key span several range partitions.
    partitioned_df = df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(*order_by, "_source")
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place")
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_range")
    return indexed_df.select(*df.columns, (F.col("_place") + offset).alias(output_col))


def limit_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest values of a unique key.

    ``orderBy().limit()`` gathers its result in a single task, so this sorts only the key column to find a cutoff.
    """
    if limit <= SMALL_KEY_COUNT:
        lowest_keys_df = df.select(key).orderBy(key).limit(limit)
    else:
        lowest_keys_df = with_global_row_number(
            df.select(key), [key], "_number"
        ).filter(F.col("_number") <= limit)
    return df.filter(F.col(key) <= F.lit(lowest_keys_df.agg(F.max(key)).first()[0]))


def with_running_total(
    df: DataFrame, row_number_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value``, up to and including the current row.

    ``row_number_col`` must come from ``with_global_row_number``. Blocks of consecutive rows are summed in parallel,
    and only the block totals go through a global window.
    """
    blocks_df = df.withColumn(
        "_block", floor_div(F.col(row_number_col), ROWS_PER_BLOCK)
    )
    totals_df = blocks_df.groupBy("_block").agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.selectExpr(
        "_block", "sum(_total) OVER (ORDER BY _block) - _total AS _before"
    )
    block_running_total = F.sum(value).over(
        Window.partitionBy("_block").orderBy(row_number_col)
    )
    return blocks_df.join(offsets_df, "_block").select(
        *df.columns, (F.col("_before") + block_running_total).alias(output_col)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two for an even count.

    Spark's ``median`` holds a group's values in memory. This uses a distributed sort and joins on the
    middle row numbers, which are unique and so cannot be skewed.
    """
    numbered_df = with_global_row_number(
        df.select(*keys, value_col).dropna(subset=[value_col]),
        [*keys, value_col],
        "_number",
    )
    midpoint = (F.min("_number") + F.max("_number")) / 2
    midpoints_df = numbered_df.groupBy(*keys).agg(
        F.array(F.floor(midpoint), F.ceil(midpoint)).alias("_middles")
    )
    median_positions_df = midpoints_df.select(F.explode("_middles").alias("_number"))
    return (
        numbered_df.join(median_positions_df, "_number", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
