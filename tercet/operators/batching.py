"""Greedy batching of a sequence: fill a buffer and flush all of it once it reaches a threshold.

Each flush depends on all earlier ones, so a parallel prefix scan avoids processing a sequence in one task.
The buffer's *state* is encoded as ``flushes * threshold + fill``. A segment of items can start with only
``threshold`` different fill levels, so its *effect* is a small transition table from entry fill to exit state.
Effects are composed up a tree of segments, and the actual entry states are then propagated back down.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.functions.numbers import floor_div
from tercet.operators.ordering import with_global_row_number

# Maximum number of items or segments aggregated into one tree node.
FAN_IN = 256

Step = Callable[[Column, Column], Column]


def assign_batches(
    df: DataFrame, key_col: str, order_col: str, size_col: str, threshold: int
) -> DataFrame:
    """Add a ``batch_no`` column, starting at 1 for each key. Expects narrow rows with a positive ``size_col``.

    Items are never split, so a batch may exceed the threshold. A threshold of 0 produces a single batch.
    """
    if threshold < 0:
        raise ValueError("the batch size must not be negative")
    if threshold == 0:
        return df.withColumn("batch_no", F.lit(1).cast("bigint"))

    def add_item(state: Column, item_size: Column) -> Column:
        return F.least(state + item_size, state - state % threshold + threshold)

    numbered = with_global_row_number(df, [key_col, order_col], "_place", start=0)
    leaves = numbered.select(
        F.col(key_col).alias("key"),
        F.col("_place").alias("place"),
        F.col(size_col).alias("effect"),
        F.struct(*df.columns).alias("load"),
    )
    with_state = _compute_entry_states(leaves, add_item, threshold, numbered.count())
    return with_state.select(
        "load.*", (floor_div(F.col("state"), threshold) + 1).alias("batch_no")
    )


def _compute_entry_states(
    nodes: DataFrame, step: Step, threshold: int, n_positions: int
) -> DataFrame:
    """Return entry states ``(key, load, state)`` for nodes ``(key, place, effect, load)``, ``place < n_positions``."""

    def add_segment(state: Column, effect: Column) -> Column:
        return (
            state - state % threshold + F.get(effect, (state % threshold).cast("int"))
        )

    members = F.sort_array(F.collect_list(F.struct("place", "effect", "load")))
    segments = nodes.groupBy(
        "key", floor_div(F.col("place"), FAN_IN).alias("stretch")
    ).agg(members.alias("members"))
    effects = F.col("members.effect")
    if n_positions <= FAN_IN:
        with_state = segments.withColumn("state", F.lit(0).cast("bigint"))
    else:
        fill_levels = F.sequence(F.lit(0).cast("bigint"), F.lit(threshold - 1))
        parents = segments.select(
            "key",
            F.col("stretch").alias("place"),
            F.transform(
                fill_levels, lambda fill: F.aggregate(effects, fill, step)
            ).alias("effect"),
            F.col("stretch").alias("load"),
        )
        parent_states = _compute_entry_states(
            parents, add_segment, threshold, -(-n_positions // FAN_IN)
        )
        with_state = segments.join(
            parent_states.withColumnRenamed("load", "stretch"), ["key", "stretch"]
        )
    running_states = F.aggregate(
        effects,
        F.array("state").cast("array<bigint>"),
        lambda acc, effect: F.array_append(acc, step(F.element_at(acc, -1), effect)),
    )
    pairs = F.arrays_zip(
        F.col("members.load").alias("load"),
        F.slice(running_states, 1, F.size("members")).alias("state"),
    )
    return with_state.select("key", F.inline(pairs))
