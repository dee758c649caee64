"""Sorting strings by multikey quicksort (Bentley and Sedgewick, 1997)."""

import numpy as np

from tercet.llm.batches import concat_ranges

ROWS_PER_BLOCK = 2**10


def multikey_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and their longest common prefix (LCP) array, in bytes.

    Each partition is split three ways around a pivot's character at the partition's depth. Only the rows equal to the
    pivot advance to the next character, so no common prefix is compared twice. A character is eight bytes, and each
    step is vectorised across all partitions. The LCP of the first row is -1.
    """
    num_rows, width = strings.shape
    characters = np.pad(strings, ((0, 0), (0, -width % 8))).view(">u8")
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < characters.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, starts + sizes)
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[positions]
        keys = characters[rows, depths[partition_ids]]
        pivots = characters[order[starts + rng.integers(sizes)], depths][partition_ids]
        split_ids = 3 * partition_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = rows[np.argsort(split_ids, kind="stable")]
        split_sizes = np.bincount(split_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + split_sizes.cumsum(axis=1) - split_sizes).reshape(
            -1
        )
        sizes = split_sizes.reshape(-1)
        depths = (depths[:, None] + [0, 1, 0]).reshape(-1)
    return order, _common_prefix_lengths(strings, order)


def _common_prefix_lengths(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the LCP array in blocks, since comparing all rows at once would need several copies of the matrix."""
    lcp = np.full(len(order), -1)
    for start in range(1, len(order), ROWS_PER_BLOCK):
        block = strings[order[start - 1 : start + ROWS_PER_BLOCK]]
        differs = np.pad(
            block[1:] != block[:-1], ((0, 0), (0, 1)), constant_values=True
        )
        lcp[start : start + ROWS_PER_BLOCK] = differs.argmax(axis=1)
    return lcp
