"""Item co-occurrence counts and item-based recommendations for baskets.

Both are sparse matrix products, computed with NumPy on chunks of baskets. Baskets are never exploded into one row
per item pair, and no item or basket is dropped. Baskets have an ``items`` column: a non-empty array of distinct
ids, so its length is bounded by the catalogue size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.operators.frames import register_pickle_by_value
from tercet.operators.joins import skew_safe_join

register_pickle_by_value(__name__)

# Number of basket entries that a task buffers before counting pairs.
ENTRIES_PER_CHUNK = 4_000_000
# Number of baskets scored together, sharing one copy of their items' neighbours.
BASKETS_PER_BLOCK = 4096


def count_co_occurrences(baskets_df: DataFrame) -> DataFrame:
    """Count the baskets containing each pair of distinct items, as ``(item, other, shared)`` in both directions."""
    partial_counts_df = baskets_df.select("items").mapInArrow(
        _count_pairs_in_chunks, "item bigint, other array<bigint>, shared array<bigint>"
    )
    pair_counts_df = partial_counts_df.repartition("item").select(
        "item", F.inline(F.arrays_zip("other", "shared"))
    )
    return pair_counts_df.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def recommend_from_neighbours(
    baskets_df: DataFrame, neighbours_df: DataFrame, top_n: int
) -> DataFrame:
    """Recommend the highest-scoring items not in each owner's basket, as ``(owner, other, score, rank_no)``.

    Each ``item`` has an array of ``neighbours`` with an ``other`` item and its ``weight``. A score is the sum of the
    weights from the basket's items, and ties go to the lower id. Each block of baskets is joined to all neighbours of
    its items, which must fit in a single task's memory.
    """
    num_blocks = baskets_df.count() // BASKETS_PER_BLOCK + 1
    baskets_df = baskets_df.withColumn(
        "block", F.pmod(F.xxhash64("owner"), F.lit(num_blocks))
    )
    block_items_df = baskets_df.select(
        F.col("block").alias("needed_by"), F.explode("items").alias("item")
    ).distinct()
    cogrouped = baskets_df.groupBy("block").cogroup(
        skew_safe_join(block_items_df, neighbours_df, "item").groupBy("needed_by")
    )
    return cogrouped.applyInArrow(
        lambda block, model: _score_baskets(block, model, top_n),
        "owner bigint, other bigint, score double, rank_no int",
    )


def recommend_from_ranking(
    baskets_df: DataFrame, ranking_df: DataFrame, top_n: int
) -> DataFrame:
    """Recommend the highest-ranked items not in each owner's basket, as ``(owner, other, rank_no)``.

    ``ranking_df`` must be sorted and have an ``item`` column. Tasks receive only a prefix of the ranking, which is
    ``top_n`` items longer than the largest basket.
    """
    max_basket_size = baskets_df.agg(F.max(F.size("items"))).first()[0] or 0
    top_items = F.from_json(
        F.lit(str([row.item for row in ranking_df.take(max_basket_size + top_n)])),
        "array<bigint>",
    )
    unseen_items = F.array_except(
        F.slice(top_items, 1, F.size("items") + top_n), "items"
    )
    recommendations_df = baskets_df.select(
        "owner", F.posexplode(F.slice(unseen_items, 1, top_n))
    )
    return recommendations_df.selectExpr("owner", "col AS other", "pos + 1 AS rank_no")


def _score_baskets(baskets: pa.Table, model: pa.Table, top_n: int) -> pa.Table:
    """Sum the neighbour weights of each basket's items and rank the candidates not already in the basket."""
    schema = pa.schema(
        {
            "owner": pa.int64(),
            "other": pa.int64(),
            "score": pa.float64(),
            "rank_no": pa.int32(),
        }
    )
    if not len(model):
        return schema.empty_table()
    neighbour_lists = model["neighbours"].combine_chunks()
    neighbours = neighbour_lists.flatten()
    lengths = neighbour_lists.value_lengths().to_numpy()
    neighbour_ids, codes = np.unique(
        neighbours.field("other").to_numpy(), return_inverse=True
    )
    weights = neighbours.field("weight").to_numpy()
    ends = np.cumsum(lengths)
    slice_by_item = dict(
        zip(model["item"].to_pylist(), map(slice, ends - lengths, ends), strict=True)
    )
    rows = []
    for owner, items in zip(
        baskets["owner"].to_pylist(), baskets["items"].to_pylist(), strict=True
    ):
        item_slices = [slice_by_item.get(item, slice(0)) for item in items]
        neighbour_codes = np.concatenate(
            [codes[item_slice] for item_slice in item_slices]
        )
        scores = np.bincount(
            neighbour_codes,
            np.concatenate([weights[item_slice] for item_slice in item_slices]),
        )
        candidate_codes = np.flatnonzero(np.bincount(neighbour_codes))
        unseen_codes = candidate_codes[~np.isin(neighbour_ids[candidate_codes], items)]
        for rank, code in enumerate(
            unseen_codes[np.argsort(-scores[unseen_codes], kind="stable")[:top_n]],
            start=1,
        ):
            rows.append(
                {
                    "owner": owner,
                    "other": neighbour_ids[code],
                    "score": scores[code],
                    "rank_no": rank,
                }
            )
    return pa.Table.from_pylist(rows, schema)


def _count_pairs_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, entry_count = [], 0
    for batch in batches:
        buffer.append(batch["items"])
        entry_count += len(batch["items"].values)
        if entry_count >= ENTRIES_PER_CHUNK:
            yield from _count(pa.concat_arrays(buffer))
            buffer, entry_count = [], 0
    if entry_count:
        yield from _count(pa.concat_arrays(buffer))


def _count(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield each item's co-occurrence counts over the baskets that contain it."""
    lengths = baskets.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    items, codes, basket_counts = np.unique(
        baskets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    basket_indices_by_item = np.repeat(np.arange(len(baskets)), lengths)[
        np.argsort(codes, kind="stable")
    ]
    for code, basket_indices in enumerate(
        np.split(basket_indices_by_item, np.cumsum(basket_counts)[:-1])
    ):
        sizes = lengths[basket_indices]
        positions = np.repeat(
            starts[basket_indices] - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        pair_counts = np.bincount(codes[positions], minlength=len(items))
        pair_counts[code] = 0
        other_codes = np.flatnonzero(pair_counts)
        yield pa.record_batch(
            {
                "item": [items[code]],
                "other": [items[other_codes]],
                "shared": [pair_counts[other_codes]],
            }
        )
