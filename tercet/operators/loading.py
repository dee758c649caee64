"""Idempotent table writes that stay cheap for small incremental batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.operators.frames import cached
from tercet.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_num_partitions,
)
from tercet.sources.tables import FILE_COLUMN, Table

# Key types with reliable Parquet min/max statistics.
RANGE_PRUNABLE_TYPES = ("int", "bigint", "string", "date", "timestamp", "timestamp_ntz")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Partial aggregation shrinks hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order_by).alias("_first")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def null_safe_anti_join(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows with no matching key in ``target_df``, treating nulls as equal."""
    return _null_safe_join(
        source_df.alias("offered"),
        target_df.select(*keys).alias("stored"),
        keys,
        "left_anti",
    )


def read_merge_candidates(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read a superset of the table rows that share a key with ``source_df``, including their ``FILE_COLUMN``.

    ``source_df`` should be cached. The scan is pruned to its partitions and key ranges. If its keys are small enough
    to broadcast, a semi join keeps only the matches, so the table is not shuffled. In a partitioned table the key
    must determine the partition.
    """
    prunable_keys = {
        key: dtype
        for key, dtype in source_df.select(*keys).dtypes
        if dtype in RANGE_PRUNABLE_TYPES
    }
    # Collect bounds as strings, with timestamps as epoch microseconds, to avoid time zone conversion in Python.
    key_exprs = [
        F.unix_micros(key) if dtype == "timestamp" else F.col(key)
        for key, dtype in prunable_keys.items()
    ]
    key_stats = (
        F.struct(
            F.min(v).cast("string"), F.max(v).cast("string"), F.bool_or(v.isNull())
        )
        for v in key_exprs
    )
    partitions_expr = (
        F.collect_set(table.partition_by) if table.partition_by else F.lit(None)
    )
    partitions, *key_stats = source_df.agg(partitions_expr, *key_stats).first()
    target_df = table.read_with_files(partitions)
    for (key, dtype), (*raw_bounds, has_null) in zip(
        prunable_keys.items(), key_stats, strict=True
    ):
        bounds = [
            F.lit(bound).cast("bigint" if dtype == "timestamp" else dtype)
            for bound in raw_bounds
        ]
        in_range = F.col(key).between(
            *(map(F.timestamp_micros, bounds) if dtype == "timestamp" else bounds)
        )
        target_df = target_df.filter(in_range | F.isnull(key) if has_null else in_range)
    keys_df = source_df.select(*keys).alias("offered")
    return (
        _null_safe_join(target_df.alias("stored"), keys_df, keys, "left_semi")
        if fits_broadcast(keys_df)
        else target_df
    )


def insert_if_absent(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the rows whose key is not in the table, and return them as stored. Existing rows are never updated.

    ``source_df`` must be unique on ``keys``; see also ``read_merge_candidates``.
    """
    if table.size().bytes <= max(get_broadcast_threshold(table.spark), 0):
        return table.append(null_safe_anti_join(source_df, table.read(), keys))
    with cached(source_df):
        return table.append(
            null_safe_anti_join(
                source_df, read_merge_candidates(table, source_df, keys), keys
            )
        )


def upsert(
    table: Table, source_df: DataFrame, keys: Sequence[str], update_condition: str
) -> None:
    """Insert new rows like ``insert_if_absent``, and replace matched rows where ``update_condition`` holds.

    The condition is a SQL expression over the aliases ``offered`` (source) and ``stored`` (target). Only files that
    contain a replaced row are rewritten.
    """
    num_tasks = estimate_num_partitions(source_df)
    if table.is_blank():
        table.append(source_df, tasks=num_tasks)
        return
    with cached(source_df):
        joined_df = _null_safe_join(
            source_df.alias("offered"),
            read_merge_candidates(table, source_df, keys).alias("stored"),
            keys,
            "left",
        )
        with cached(
            joined_df.filter(F.isnull(FILE_COLUMN) | F.expr(update_condition)).select(
                "offered.*", FILE_COLUMN
            )
        ) as changes_df:
            updates_df = changes_df.filter(F.isnotnull(FILE_COLUMN))
            table.revise(
                changes_df,
                updates_df,
                lambda existing_df: null_safe_anti_join(existing_df, updates_df, keys),
                tasks=num_tasks,
            )


def replace_where(table: Table, source_df: DataFrame, condition: Column) -> None:
    """Replace table rows matching ``condition`` with the source rows matching it, rewriting only affected files."""
    outdated_df = table.read_with_files().filter(condition)
    table.revise(
        source_df.filter(condition),
        outdated_df,
        lambda existing_df: existing_df.filter(~condition.eqNullSafe(True)),
    )


def split_by_hash(df: DataFrame, num_batches: int, *columns: str) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches by a hash of ``columns``, to commit a backlog incrementally."""
    if num_batches < 1:
        raise ValueError("there must be at least one delivery")
    return [
        df.filter(F.pmod(F.xxhash64(*columns), F.lit(num_batches)) == index)
        for index in range(num_batches)
    ]


def compute_idempotency_token(df: DataFrame) -> str:
    """Compute a write token from row contents, independent of row order, for inputs that have no key."""
    # Hashing skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    count, digest = df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    return f"{count} rows, digest {digest}"


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left_df.join(
        right_df,
        [F.col(f"offered.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in keys],
        how,
    )
