"""Size estimates for partitioning and broadcast decisions. None of these runs a Spark job or changes a result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size. Parsing compressed text justifies a task for far less input.
MIN_SPLIT_BYTES = 4 * 2**20
PARSE_TASK_BYTES = 48 * 2**10
# Parsing, sorting and grouping rows takes about fifty times their Parquet size in memory.
TASK_INPUT_BYTES = 4 * 2**20
# Past this limit, partitions grow instead and spill whatever doesn't fit in memory.
MAX_TASKS = 2**14


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which for a scan is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold, which is negative if automatic broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``spark.sql.files.maxPartitionBytes``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to use all cores before expensive parsing. Other inputs aren't shuffled."""
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // PARSE_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * (size_bytes // MIN_SPLIT_BYTES + 1)
        else df
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` before filtering, ignoring sources of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(size for size in sizes if size < default_size)


def estimate_num_partitions(df: DataFrame, weight: int = 1) -> int | None:
    """Estimate the partitions needed to sort or group ``df`` in memory. Return None if one per core is enough.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle partitions, so they
    grow with the input. ``weight`` scales the estimate for steps that need more memory per row than usual.
    """
    num_partitions = (
        0
        if df.isStreaming
        else min(weight * estimate_input_bytes(df) // TASK_INPUT_BYTES + 1, MAX_TASKS)
    )
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Repartition a large input by ``keys`` per ``estimate_num_partitions``, replacing a window or groupBy shuffle."""
    num_partitions = estimate_num_partitions(df, weight)
    return df.repartition(num_partitions, *keys) if num_partitions else df
