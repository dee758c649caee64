"""Approximate nearest neighbour search by collision counting (query-aware LSH; Huang et al., 2015).

Vectors are projected onto random lines, and each line is stored as a sorted array. A vector collides with a query on
a line if it falls in a bucket centred on the query's projection. Widening the buckets is equivalent to rehashing with
a larger radius (virtual rehashing). A vector's exact distance is computed once it reaches the collision threshold.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.llm.batches import concat_ranges
from tercet.llm.tiles import Indexer, Searcher, kth_smallest, tiled_knn_search

# The radius doubles in each round. This bucket half-width, in units of the radius, best separates vectors within the
# radius from vectors beyond twice the radius.
RADIUS_GROWTH_FACTOR = 2.0
BUCKET_HALF_WIDTH = math.sqrt(
    2
    * RADIUS_GROWTH_FACTOR**2
    * math.log(RADIUS_GROWTH_FACTOR)
    / (RADIUS_GROWTH_FACTOR**2 - 1)
)
# Visiting one bucket entry costs about as much as scanning this many positions sequentially.
VISIT_COST = 32
# Each round widens the median bucket by at least this fraction of its line on either side.
MIN_RADIUS_GROWTH = 1 / 128
# Candidates per requested neighbour that are verified first in each round, to detect whether the radius overshot.
PROBES = 8


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_lines: int = 96,
    miss_rate: float = 0.05,
    seed: int = 0,
    shard_rows: int = 2**14,
    queries_per_block: int = 2**14,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``id_col`` and ``score``.

    The score is the Euclidean distance between the original vectors in double precision, and ties go to the smaller
    id. Every row is indexed. For any data distribution, a true neighbour is missed with probability at most
    ``miss_rate``. Increasing ``num_lines``, the number of random projections, leaves fewer candidates to verify.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are skipped. A query with fewer
    than ``k`` candidates returns all of them, so an empty table yields no rows. Other columns are ignored. See
    ``tiled_knn_search`` for the handling of null and duplicate ids.
    """
    threshold = collision_threshold(num_lines, miss_rate)

    def build_index(points: np.ndarray) -> Searcher:
        return CollisionIndex(points, k, num_lines, threshold, seed).search

    return _search(
        vectors,
        queries,
        build_index,
        k,
        shard_rows,
        queries_per_block,
        id_col,
        vector_col,
    )


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Run the brute-force equivalent of ``approximate_neighbours``, as ground truth for ``recall``."""

    def build_index(points: np.ndarray) -> Searcher:
        def scan(
            query: np.ndarray, is_candidate: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = np.flatnonzero(is_candidate)
            return indices, _euclidean_distances(points, indices, query)

        return scan

    return _search(vectors, queries, build_index, k, 2**12, 2**14, id_col, vector_col)


def recall(
    approximate_df: DataFrame, exact_df: DataFrame, id_col: str = "vec_id"
) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    hits = exact_df.join(
        approximate_df.select("query_id", id_col, F.lit(1).alias("hit")),
        ["query_id", id_col],
        "left",
    )
    hit_count, total_count = hits.agg(F.count("hit"), F.count("*")).first()
    return hit_count / total_count if total_count else 1.0


def collision_threshold(num_lines: int, miss_rate: float) -> int:
    """Return the highest threshold that misses a vector at the search radius with probability at most ``miss_rate``."""
    p = math.erf(BUCKET_HALF_WIDTH / math.sqrt(2))
    binomial_pmf = (
        math.comb(num_lines, hits) * p**hits * (1 - p) ** (num_lines - hits)
        for hits in range(num_lines)
    )
    return sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))


class CollisionIndex:
    """LSH index that stores the sorted random projections of one shard's vectors."""

    def __init__(
        self, points: np.ndarray, k: int, num_lines: int, threshold: int, seed: int
    ):
        self._points = points
        self._k = k
        self._threshold = threshold
        self._directions = np.random.default_rng(seed).standard_normal(
            (num_lines, points.shape[1])
        )
        projections = np.einsum("ld,nd->ln", self._directions, points)
        order = np.argsort(projections, axis=1)
        self._rows = order.reshape(-1)
        self._entries = _tag_with_line_index(
            np.take_along_axis(projections, order, axis=1)
        ).reshape(-1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(points)))
        np.put_along_axis(self._places, order, np.arange(len(points)), axis=1)
        self._line_starts = np.arange(num_lines) * len(points)
        self._line_ends = self._line_starts + len(points)

    def search(
        self, query: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the radius until it covers ``k`` verified vectors, and return all verified indices and distances."""
        centres = np.einsum("ld,d->l", self._directions, query)
        tolerance = 1e-12 * np.abs(centres).max()
        num_probes = PROBES * self._k

        def get_bucket_bounds(radius: float) -> tuple[np.ndarray, np.ndarray]:
            half_width = BUCKET_HALF_WIDTH * radius + tolerance
            return self._locate(centres - half_width, "left"), self._locate(
                centres + half_width, "right"
            )

        low = high = self._locate(centres, "left")
        (collisions, cumulative_collisions), is_pending = (
            np.zeros((2, len(self._points)), np.int32),
            is_candidate.copy(),
        )
        indices, distances, radius = np.empty(0, np.int64), np.empty(0), 0.0
        while (
            is_pending.any()
            and (kth_distance := kth_smallest(distances, self._k)) > radius
        ):
            radius = min(
                kth_distance,
                max(
                    RADIUS_GROWTH_FACTOR * radius,
                    self._gap(centres, low, high) / BUCKET_HALF_WIDTH,
                    tolerance,
                    math.ulp(0),
                ),
            )
            new_low, new_high = get_bucket_bounds(radius)
            starts = np.append(new_low, high)
            ends = np.append(low, new_high)
            if (ends - starts).sum() * VISIT_COST < self._places.size:
                collisions += np.bincount(
                    self._rows[concat_ranges(starts, ends)], minlength=len(collisions)
                )
            else:
                collisions[:] = self._recount(new_low, new_high)
            low, high = new_low, new_high
            cumulative_collisions += collisions
            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            # Distances concentrate in high dimensions, so one doubling can go from no candidates to every vector.
            if len(candidates) > num_probes:
                top_candidates = candidates[
                    np.argpartition(-cumulative_collisions[candidates], num_probes)[
                        :num_probes
                    ]
                ]
                radius_bound = kth_smallest(
                    np.append(
                        distances,
                        _euclidean_distances(self._points, top_candidates, query),
                    ),
                    self._k,
                )
                if radius_bound < radius:
                    is_close = (
                        self._recount(*get_bucket_bounds(radius_bound))
                        >= self._threshold
                    )
                    is_close[top_candidates] = True
                    radius, candidates = radius_bound, candidates[is_close[candidates]]
            is_pending[candidates] = False
            indices = np.append(indices, candidates)
            distances = np.append(
                distances, _euclidean_distances(self._points, candidates, query)
            )
        return indices, distances

    def _recount(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Count collisions by scanning every vector's sorted positions, which is faster than visiting wide buckets."""
        start, width = (
            bound.astype(self._places.dtype)[:, None]
            for bound in (low - self._line_starts, high - low)
        )
        # Positions are unsigned, so a position before the bucket start wraps around and fails the width check.
        in_bucket = self._places - start < width
        return in_bucket.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(low)))

    def _locate(self, projections: np.ndarray, side: str) -> np.ndarray:
        return np.searchsorted(
            self._entries, _tag_with_line_index(projections[:, None])[:, 0], side
        )

    def _gap(self, centres: np.ndarray, low: np.ndarray, high: np.ndarray) -> float:
        """Return the median half-width at which a bucket gains enough new entries for the round to make progress."""
        step = max(self._k, int(MIN_RADIUS_GROWTH * len(self._points)))
        below = self._entries[np.maximum(low - step, self._line_starts)].imag
        above = self._entries[np.minimum(high + step, self._line_ends) - 1].imag
        return kth_smallest(
            np.minimum(np.abs(centres - below), np.abs(above - centres)),
            len(centres) // 2 + 1,
        )


def _tag_with_line_index(projections: np.ndarray) -> np.ndarray:
    """Encode (line index, projection) pairs as complex numbers.

    Complex numbers sort lexicographically, so a single binary search covers all lines.
    """
    entries = np.empty(projections.shape, complex)
    entries.real, entries.imag = np.arange(len(projections))[:, None], projections
    return entries


def _euclidean_distances(
    points: np.ndarray, indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    diffs = points.take(indices, axis=0)
    diffs -= query
    return np.sqrt(np.square(diffs, out=diffs).sum(axis=1))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: Indexer,
    k: int,
    shard_rows: int,
    queries_per_block: int,
    id_col: str,
    vector_col: str,
) -> DataFrame:
    def to_points(df: DataFrame) -> DataFrame:
        point = F.col(vector_col).cast("array<double>")
        is_valid = F.forall(point, lambda x: F.abs(x) < math.inf) & F.exists(
            point, lambda x: x != 0
        )
        return df.filter(is_valid).select(
            F.col(id_col).cast("long").alias("id"), point.alias("point")
        )

    neighbours = tiled_knn_search(
        to_points(vectors),
        to_points(queries),
        build_index,
        k,
        shard_rows,
        queries_per_block,
    )
    return neighbours.toDF("query_id", "rank", id_col, "score")
