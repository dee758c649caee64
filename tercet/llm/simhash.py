"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

Fingerprints are deduplicated first. The trie is then partitioned into subtrees that tasks join independently: if the
bits are split into ``d + 1`` blocks, fingerprints within Hamming distance ``d`` match on at least one block, so they
share a subtree in the trie prefixed by that block. Oversized subtrees are split recursively on their remaining bits.
No edge is missed, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.llm.batches import group_offsets, limit_batch_bytes, rebatch_by_group
from tercet.llm.components import find_component_roots, union_sets
from tercet.llm.corpus import document_key, unique_column_name, settle
from tercet.llm.trie_join import KEY_BITS, find_pairs_within_distance
from tercet.operators.frames import union_all
from tercet.operators.joins import skew_safe_join

SEED = 42
SHINGLES_PER_BATCH = 2**15
SUBTREE_KEY = ("shared_bits", "prefix")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than ``shingle_words`` words
    is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(KEY_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, KEY_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_subtree: int = 2**13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits. ``max_subtree`` limits how much data
    a task holds in memory and does not affect the result.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows, and other columns
    are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    members = _assign_components(fingerprints, max_distance, max_subtree)
    labelled = skew_safe_join(
        members.drop("first"), _select_representatives(members), "root"
    )
    joined = skew_safe_join(
        fingerprints,
        labelled.select("fingerprint", F.col("first.id").alias("component_id")),
        "fingerprint",
    )
    return joined.select(F.col("key.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_subtree: int = 2**13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per group from ``find_near_duplicate_groups``."""
    members = _assign_components(
        _compute_fingerprints(docs, shingle_words, id_col, text_col),
        max_distance,
        max_subtree,
    )
    key_col = unique_column_name(docs, "key")
    representatives = _select_representatives(members).select(
        F.col("first").dropFields("is_anonymous").alias(key_col)
    )
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    return (
        keyed.join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_subtree: int = 2**13
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""

    def build_spanning_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subtrees in rebatch_by_group(batches, SUBTREE_KEY):
            hashes = subtrees["fingerprint"].to_numpy()
            roots = np.arange(len(hashes))
            # Flipping the sign bit maps Spark's signed order to the trie's unsigned order and preserves distances.
            keys = hashes.view(np.uint64) ^ 1 << KEY_BITS - 1
            for left, right in find_pairs_within_distance(
                keys, group_offsets(subtrees, SUBTREE_KEY), max_distance
            ):
                union_sets(roots, left, right)
            is_non_root = hashes != hashes[roots]
            yield pa.record_batch(
                {"one": hashes[is_non_root], "other": hashes[roots[is_non_root]]}
            )

    assigned = _assign_subtrees(
        fingerprints.select("fingerprint"),
        max_distance + 1,
        max(max_subtree, 2**max_distance),
    )
    ordered = assigned.repartition(*SUBTREE_KEY).sortWithinPartitions(
        *SUBTREE_KEY, "fingerprint"
    )
    return ordered.mapInArrow(build_spanning_forest, "one long, other long")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    key = document_key(id_col, text_col)
    return settle(
        docs.select(
            key.alias("key"),
            fingerprint_udf(F.col(text_col).cast("binary")).alias("fingerprint"),
        )
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, max_subtree: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its component's ``root`` fingerprint."""
    sort_key = F.struct(
        F.isnull("key.id").alias("is_anonymous"), "key.id", "key.text_hash"
    )
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        build_fingerprint_edges(distinct, max_distance, max_subtree)
    ).toDF("fingerprint", "root")
    return settle(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("first"))


def _assign_subtrees(
    fingerprints: DataFrame, num_blocks: int, max_subtree: int
) -> DataFrame:
    """Assign each fingerprint to all its subtrees, keyed by a ``shared_bits`` mask and the masked value, ``prefix``."""
    results, pending, masks = (
        [],
        fingerprints.withColumn("shared_bits", F.lit(0).cast("long")),
        [0],
    )
    while masks:
        child_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.lit([_extend_mask(mask, num_blocks) for mask in masks]),
        )
        assigned = pending.select(
            "fingerprint",
            F.explode(child_masks[F.col("shared_bits")]).alias("shared_bits"),
        )
        assigned = assigned.withColumn(
            "prefix", F.col("fingerprint").bitwiseAND(F.col("shared_bits"))
        )
        # A hash collision is harmless: at worst, both subtrees are split.
        assigned = assigned.withColumn("subtree", F.xxhash64(*SUBTREE_KEY))
        oversized = settle(
            assigned.groupBy("subtree", "shared_bits")
            .count()
            .filter(F.col("count") > max_subtree)
        )
        masks = [
            row.shared_bits
            for row in oversized.select("shared_bits").distinct().collect()
        ]
        if masks:
            assigned = settle(
                skew_safe_join(
                    assigned, oversized.select("subtree", "count"), "subtree", "left"
                )
            )
            pending = assigned.filter(F.col("count").isNotNull())
            assigned = assigned.filter(F.col("count").isNull())
        results.append(assigned.select(*SUBTREE_KEY, "fingerprint"))
    return union_all(results)


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split a signed mask's unset bits into blocks and return one mask per block, with that block also set."""
    unset_bits = [
        1 << bit if bit < KEY_BITS - 1 else -(1 << bit)
        for bit in range(KEY_BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]
