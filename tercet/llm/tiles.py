"""Exhaustive k-nearest-neighbour search, partitioned into tiles of bounded size."""

import math
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.operators.ordering import top_n_per_group

# A Searcher takes a query and a candidate mask over the shard's rows, and returns the indices and distances of the
# rows it verified. An Indexer builds a Searcher from a matrix with one row per point in the shard.
Searcher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Indexer = Callable[[np.ndarray], Searcher]

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
)


def tiled_knn_search(
    rows: DataFrame,
    queries: DataFrame,
    build_index: Indexer,
    k: int,
    rows_per_shard: int,
    queries_per_block: int,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``id`` and ``distance``.

    Both inputs have an ``id`` and a ``point`` of the same array type. Rows are hash-partitioned into shards and
    queries into blocks by id, so duplicate points do not cause skew. Each task indexes one shard, searches it for one
    block of queries and emits ``k`` rows per query. It indexes only the duplicates that can win a tie and searches
    once for identical queries, which avoids comparing duplicates pairwise.

    Ties are broken by the smaller id. A query never matches its own id or points of a different dimension. Rows with
    a null id are ignored, and if several points share an id, only the smallest is used.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(math.ceil(rows.count() / rows_per_shard), 1)
    n_blocks = max(math.ceil(queries.count() / queries_per_block), 1)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return NEIGHBOUR_SCHEMA.empty_table()
        # Keep one extra duplicate because the query's own row is excluded from its results.
        ids, points = _limit_duplicate_points(shard, k + 1)
        search = build_index(points)
        indexed_ids = set(ids.tolist())
        results = []

        @cache
        def find_nearest(
            query_bytes: bytes, excluded_id: int | None
        ) -> tuple[np.ndarray, np.ndarray]:
            is_candidate = (
                np.ones(len(ids), bool) if excluded_id is None else ids != excluded_id
            )
            indices, distances = search(
                np.frombuffer(query_bytes, points.dtype), is_candidate
            )
            top_k = np.lexsort((ids[indices], distances))[:k]
            return ids[indices[top_k]], distances[top_k].astype(float)

        for query_id, query in zip(
            block["id"].to_pylist(), _to_matrix(block), strict=True
        ):
            neighbours, distances = find_nearest(
                query.tobytes(), query_id if query_id in indexed_ids else None
            )
            results.append((np.full(len(neighbours), query_id), neighbours, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            schema=NEIGHBOUR_SCHEMA,
        )

    grouped_rows = _group_by_tile(
        rows, shard=_hash_partition_id(n_shards), block=_explode_partition_ids(n_blocks)
    )
    grouped_queries = _group_by_tile(
        queries,
        shard=_explode_partition_ids(n_shards),
        block=_hash_partition_id(n_blocks),
    )
    candidates = grouped_rows.cogroup(grouped_queries).applyInArrow(
        search_tile, "query_id long, id long, distance double"
    )
    ranked = top_n_per_group(candidates, ["query_id"], ["distance", "id"], k)
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "id", "distance")


def kth_smallest(values: np.ndarray, k: int) -> float:
    """Return the ``k``-th smallest value, or infinity if there are fewer than ``k`` values."""
    return float(np.partition(values, k - 1)[k - 1]) if len(values) >= k else math.inf


def _limit_duplicate_points(
    shard: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's ids and points, keeping only the ``max_copies`` smallest ids for each distinct point."""
    shard = shard.sort_by("id")
    counters = defaultdict(count)
    points = _to_matrix(shard)
    keep_mask = np.array(
        [next(counters[point.tobytes()]) < max_copies for point in points]
    )
    return shard["id"].to_numpy()[keep_mask], points[keep_mask]


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _group_by_tile(points: DataFrame, shard: Column, block: Column):
    deduplicated = (
        points.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("point").alias("point"))
    )
    tile_cols = [
        F.size("point").alias("width"),
        shard.alias("shard"),
        block.alias("block"),
    ]
    # The alias keeps the id column unambiguous in the cogroup, even if the queries were derived from the rows.
    return deduplicated.select(F.col("id").alias("id"), "point", *tile_cols).groupBy(
        "width", "shard", "block"
    )


def _to_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["point"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )
