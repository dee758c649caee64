"""Exact nearest neighbour search over binary codes by incremental multi-index hashing (Norouzi et al., 2012).

Codes are split into ``m`` segments, each with its own hash table. Step ``t`` looks up the values that differ from the
query's segment ``t % m`` in exactly ``t // m`` bits. A code that is still unseen after step ``t`` exceeds the search
radius in every segment, and so differs in more than ``t`` bits. The search stops at the first step that covers the
``k``-th verified distance, which guarantees an exact result, including ties.
"""

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.llm.batches import lengths_to_offsets, concat_ranges
from tercet.llm.tiles import kth_smallest, tiled_knn_search


def binary_quantise(vector: Column) -> Column:
    """Quantise a vector to one bit per component, set if the component is positive.

    Bits are packed most significant first and zero-padded to whole bytes. The code is null for a vector that is null,
    empty or zero, or contains a null or non-finite component.
    """
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )

    def pack_hex_byte(offset: Column) -> Column:
        value = sum(
            F.when(F.get(vector, offset + bit) > 0, 0x80 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(value), 2, "0")

    offsets = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        is_valid, F.unhex(F.array_join(F.transform(offsets, pack_hex_byte), ""))
    )


def find_hamming_neighbours(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 2**16,
    queries_per_block: int = 2**14,
    id_col: str = "vec_id",
    code_col: str = "code",
) -> DataFrame:
    """Return each query's exact ``k`` nearest binary codes as ``query_id``, ``rank``, ``id_col`` and ``distance``.

    Codes are ranked by Hamming distance, and ties go to the smaller id. Null and empty codes are skipped. A query
    with fewer than ``k`` candidates returns all of them, so an empty table yields no rows. Other columns are ignored.
    See ``tiled_knn_search`` for the handling of null and duplicate ids and of codes with different lengths.
    """

    def to_points(df: DataFrame) -> DataFrame:
        octets = F.regexp_extract_all(F.hex(code_col), F.lit(".."), 0)
        point = F.transform(octets, lambda octet: F.conv(octet, 16, 10).cast("short"))
        return df.filter(F.length(code_col) > 0).select(
            F.col(id_col).cast("long").alias("id"), point.alias("point")
        )

    neighbours = tiled_knn_search(
        to_points(codes),
        to_points(queries),
        lambda shard: MultiIndex(shard, k).search,
        k,
        shard_rows,
        queries_per_block,
    )
    return neighbours.select(
        "query_id", "rank", F.col("id").alias(id_col), F.col("distance").cast("int")
    )


class MultiIndex:
    """Per-segment hash tables over one shard's codes, which are given as one row of bytes per code."""

    def __init__(self, codes: np.ndarray, k: int):
        self._codes, self._k = codes.astype(np.uint8), k
        bits = np.unpackbits(self._codes, axis=1)
        # Segments of log2(n) bits give about one code per hash bucket.
        num_segments = math.ceil(bits.shape[1] / len(codes).bit_length())
        self._segments = np.array_split(np.arange(bits.shape[1]), num_segments)
        self._tables = []
        for segment in self._segments:
            keys, buckets = _number(bits[:, segment]), np.arange(1 << len(segment))
            flip_masks = [
                buckets[np.bitwise_count(buckets) == radius]
                for radius in range(len(segment) + 1)
            ]
            self._tables.append(
                (
                    np.argsort(keys),
                    lengths_to_offsets(np.bincount(keys, minlength=len(buckets))),
                    flip_masks,
                )
            )

    def search(
        self, query: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the verified codes, which are guaranteed to include the ``k`` nearest."""
        query, is_unseen = query.astype(np.uint8), is_candidate.copy()
        query_keys = [
            _number(np.unpackbits(query)[segment]) for segment in self._segments
        ]
        indices = np.empty(0, np.int64)
        distances = np.empty(0, np.int64)
        num_candidates = np.count_nonzero(is_candidate)
        for step in count():
            radius, segment = divmod(step, len(self._segments))
            rows, offsets, flip_masks = self._tables[segment]
            buckets = query_keys[segment] ^ flip_masks[radius]
            hits = rows[concat_ranges(offsets[buckets], offsets[buckets + 1])]
            hits = hits[is_unseen[hits]]
            is_unseen[hits] = False
            indices = np.append(indices, hits)
            distances = np.append(
                distances,
                np.bitwise_count(self._codes[hits] ^ query).sum(axis=1, dtype=np.int64),
            )
            if (
                len(indices) == num_candidates
                or kth_smallest(distances, self._k) <= step
            ):
                return indices, distances


def _number(bits: np.ndarray) -> np.ndarray:
    return bits @ (1 << np.arange(bits.shape[-1]))
