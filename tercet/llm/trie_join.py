"""Find all pairs of 64-bit keys within a Hamming distance using a binary trie self-join.

The trie is implicit: a node is the range of sorted keys that share a prefix. Node pairs are traversed one bit at a
time, each expanding into four child pairs. Pairing opposite branches adds one to the distance, and a pair is pruned as
soon as it exceeds the maximum distance.
"""

from collections.abc import Iterator

import numpy as np

from tercet.llm.batches import lengths_to_offsets

KEY_BITS = 64
# Pairs are expanded depth-first in batches of this size, which bounds memory regardless of how many keys match.
PAIRS_PER_BATCH = 2**13


def find_pairs_within_distance(
    keys: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for distinct keys that differ in at most ``max_distance`` bits.

    ``keys`` is an unsigned array of several tries, each sorted and delimited by ``offsets``. Pairs never span tries.
    """
    bit_prefix_sums = [
        lengths_to_offsets((keys >> bit & 1).astype(bool)) for bit in range(KEY_BITS)
    ]
    roots = np.stack(
        [
            offsets[:-1],
            offsets[1:],
            offsets[:-1],
            offsets[1:],
            np.zeros_like(offsets[1:]),
        ]
    )
    stack = [(KEY_BITS - 1, roots)]
    while stack:
        bit, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # Each leaf holds a single distinct key, so the full distance of a leaf pair is computed directly.
        are_leaves = (keys[a_start] == keys[a_end - 1]) & (
            keys[b_start] == keys[b_end - 1]
        )
        is_match = (
            are_leaves
            & (a_start != b_start)
            & (np.bitwise_count(keys[a_start] ^ keys[b_start]) <= max_distance)
        )
        yield a_start[is_match], b_start[is_match]

        a_start, a_end, b_start, b_end, distances = pairs[:, ~are_leaves]
        a_split = a_end - (bit_prefix_sums[bit][a_end] - bit_prefix_sums[bit][a_start])
        b_split = b_end - (bit_prefix_sums[bit][b_end] - bit_prefix_sums[bit][b_start])
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a_start, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b_start, b_split, distances + 1],
            ]
        )
        a_start, a_end, b_start, b_end, distances = children
        children = children[
            :,
            (distances <= max_distance)
            & (a_start < a_end)
            & (b_start < b_end)
            & (a_start <= b_start),
        ]
        batch_starts = range(0, children.shape[1], PAIRS_PER_BATCH)
        stack += [
            (bit - 1, children[:, start : start + PAIRS_PER_BATCH])
            for start in batch_starts
        ]
