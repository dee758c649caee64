"""BPE merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair that starts at position ``i``, and every internal node stores the
minimum of its children. The root therefore identifies the leftmost pair of lowest rank. A merge updates three leaves
(the previous pair, the merged pair and the next pair), and each update costs one path to the root. Merging stops when
the root has no valid rank.
"""

import numpy as np
import pyarrow as pa

from tercet.llm.batches import flatten_binary_array, lengths_to_offsets
from tercet.llm.byte_level import Vocabulary

REMOVED_ID = -1
# Trees of equal width are processed in batches of about this many leaves, so that they fit in the CPU cache.
LEAVES_PER_BATCH = 2**16
# With fewer trees than this, NumPy's per-call overhead outweighs the gain from vectorisation.
MIN_BATCH_SIZE = 12


class TreeMerger:
    """Encodes pre-tokenised pieces as token ids, in O(n log n) for a piece of n bytes."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self._merged_ids = vocabulary.merges.T
        self._byte_ids = vocabulary.byte_ids
        self._no_rank = len(left)
        self._rank_of = {
            pair: rank for rank, pair in enumerate(_pack_pair(left, right).tolist())
        }
        pairs = sorted(self._rank_of)
        self._sorted_pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._sorted_ranks = np.array([*map(self._rank_of.get, pairs), self._no_rank])

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(pieces)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        # The last leaf of every tree is a sentinel that acts as the neighbour beyond either end of its piece.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(LEAVES_PER_BATCH // width, 1)
            for start in range(0, len(piece_indices), batch_size):
                batch = piece_indices[start : start + batch_size]
                in_bounds = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[in_bounds]
                rows = np.full(in_bounds.shape, REMOVED_ID)
                rows[in_bounds] = symbols[positions]
                if len(rows) >= MIN_BATCH_SIZE:
                    self._merge_together(rows)
                else:
                    rows = np.array([self._merge_alone(row) for row in rows])
                symbols[positions] = rows[in_bounds]
        keep_mask = symbols != REMOVED_ID
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask].astype(np.int32)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs,
            self._sorted_ranks[indices],
            self._no_rank,
        )

    def _build_trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one tree per row of symbols. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""
        width = rows.shape[1]
        trees = np.zeros((len(rows), 2 * width), np.int64)
        trees[:, width:] = self._ranks(
            rows, np.roll(rows, -1, axis=1)
        ) * width + np.arange(width)
        while width > 1:
            children = trees[:, width : 2 * width]
            width //= 2
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_together(self, rows: np.ndarray) -> None:
        """Apply BPE merges to a batch of rows in place. Each step applies one merge to every unfinished row."""
        num_rows, width = rows.shape
        symbols = rows.reshape(-1)
        tree = self._build_trees(rows).reshape(-1)
        positions = np.arange(rows.size).reshape(rows.shape)
        next_pos = np.roll(positions, -1, axis=1).reshape(-1)
        prev_pos = np.roll(positions, 1, axis=1).reshape(-1)
        starts = np.arange(num_rows) * width
        while len(starts := starts[tree[2 * starts + 1] < self._no_rank * width]):
            rank, leaf = np.divmod(tree[2 * starts + 1], width)
            left = starts + leaf
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            symbols[left], symbols[right] = self._merged_ids[rank], REMOVED_ID
            next_pos[left], prev_pos[after] = after, left
            for changed in (before, left, right):
                rank = (
                    self._no_rank
                    if changed is right
                    else self._ranks(symbols[changed], symbols[next_pos[changed]])
                )
                min_key = rank * width + changed - starts
                node = width + changed - starts
                for _ in range(width.bit_length()):
                    tree_index = 2 * starts + node
                    tree[tree_index] = min_key
                    min_key = np.minimum(min_key, tree[tree_index ^ 1])
                    node = node >> 1

    def _merge_alone(self, row: np.ndarray) -> list[int]:
        width = len(row)
        symbols = row.tolist()
        tree = self._build_trees(row[None])[0].tolist()
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]
        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            symbols[left], symbols[right] = int(self._merged_ids[rank]), REMOVED_ID
            next_pos[left], prev_pos[after] = after, left
            for changed in (before, left, right):
                rank = self._rank_of.get(
                    _pack_pair(symbols[changed], symbols[next_pos[changed]]),
                    self._no_rank,
                )
                min_key = rank * width + changed
                node = width + changed
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node = node >> 1
        return symbols


def _pack_pair(left, right):
    """Pack two token ids into one integer. It is negative, and so has no rank, if either id is ``REMOVED_ID``."""
    return left << 32 | right
