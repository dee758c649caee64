"""Split texts into runs of suffixes and search a bucket of runs for duplicates.

Only the first ``window_size`` bytes of a suffix, its *window*, are compared. Shuffling every window would multiply the
data volume by that size, so adjacent windows are grouped. Each window has an *anchor* (a minimizer): the position,
among its first ``anchor_range``, whose eight bytes have the lowest hash. This depends only on the window's bytes, so
equal windows have the same anchor offset. A *run* is a sequence of consecutive windows that share an anchor, and is
sorted by the suffix at that anchor. The *core* is the bytes starting at the anchor that every window contains,
regardless of its anchor offset.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tercet.llm.batches import flatten_binary_array, lengths_to_offsets
from tercet.llm.multikey import multikey_sort

GRAM_BYTES = 8
GOLDEN_RATIO = 0x9E3779B97F4A7C15
WINDOWS_PER_CHUNK = 2**16
RUNS_PER_CHUNK = 2**10
MAX_CACHED_RUNS = 2**16


class Run(NamedTuple):
    """A sequence of ``windows`` consecutive windows beginning at offset ``start`` in document ``doc``.

    ``before`` is the anchor's byte offset in ``data``. ``lead`` is the first seven bytes of the core, and ``core`` is
    the core's hash. If ``core`` is None, the whole run is a confirmed duplicate.
    """

    doc: int
    start: int
    windows: int
    before: int | None = None
    lead: int | None = None
    core: int | None = None
    data: bytes | None = None


def split_into_runs(
    texts: Sequence[bytes], window_size: int, anchor_range: int
) -> Iterator[Run]:
    """Yield runs covering every window of the texts, with ``data`` unset. ``doc`` is an index into ``texts``.

    The sort needs only two copies of a run to detect it, so further nearby copies are marked as duplicates immediately.
    This avoids shuffling heavily duplicated text, or periodic text with an anchor in every period.
    """
    run_counts = Counter()
    for doc_index, text in enumerate(texts):
        duplicate_windows = 0
        for start, num_windows, anchor in _find_anchors(
            text, window_size, anchor_range
        ):
            if len(run_counts) > MAX_CACHED_RUNS:
                run_counts.clear()
            data = text[start : start + num_windows + window_size - 1]
            run_counts[data] = count = run_counts.get(data, 0) + 1
            if count > 2:
                duplicate_windows += num_windows
                continue
            if duplicate_windows:
                yield Run(doc_index, start - duplicate_windows, duplicate_windows)
                duplicate_windows = 0
            yield Run(
                doc_index,
                start,
                num_windows,
                anchor - start,
                *_compute_sort_keys(text, anchor, window_size - anchor_range + 1),
            )
        if duplicate_windows:
            yield Run(
                doc_index,
                len(text) - window_size + 1 - duplicate_windows,
                duplicate_windows,
            )


def search_bucket(
    runs: pa.Table,
    is_at_boundary: np.ndarray,
    window_size: int,
    anchor_range: int,
    next_range: int,
) -> Iterator[Run]:
    """Yield the duplicated ranges of a bucket's runs, then the runs that still need comparing across its boundaries.

    Runs that share their core with a bucket boundary may have a duplicate in the adjacent bucket. Their windows are
    deduplicated and emitted for the next pass as shorter runs, with anchors within ``next_range`` of each window's
    start. Each result's ``doc`` is the row index of its source run.
    """
    starts, anchor_offsets, window_counts = (
        runs[name].to_numpy() for name in ("start", "before", "windows")
    )
    # Pad both ends so that the sorts stay in bounds when reading around the first and last anchors.
    padding = np.zeros(window_size, np.uint8)
    chunks = (flatten_binary_array(chunk)[0] for chunk in runs["data"].chunks)
    data = np.concatenate([padding, *chunks, padding])
    offsets = lengths_to_offsets(window_counts + window_size - 1) + len(padding)
    is_duplicate, is_first = _compare_windows(
        data, offsets, anchor_offsets, window_counts, window_size, anchor_range
    )
    # All windows in a run overlap, so the first and last duplicate windows cover everything between them.
    for row, min_offset, max_offset in _find_marked_extents(is_duplicate):
        yield Run(
            row,
            starts[row] + anchor_offsets[row] - max_offset,
            max_offset - min_offset + 1,
        )
    for shift in range(0, anchor_range, next_range):
        for row, min_offset, max_offset in _find_marked_extents(
            is_first[shift : shift + next_range] & is_at_boundary
        ):
            skipped_bytes = anchor_offsets[row] - shift - max_offset
            run_data = data[offsets[row] + skipped_bytes :][
                : window_size + max_offset - min_offset
            ].tobytes()
            keys = _compute_sort_keys(
                run_data, max_offset, window_size - next_range + 1
            )
            yield Run(
                row,
                starts[row] + skipped_bytes,
                max_offset - min_offset + 1,
                max_offset,
                *keys,
                run_data,
            )


def _find_anchors(
    text: bytes, window_size: int, anchor_range: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start offset, window count and anchor position of each run."""
    for start in range(0, len(text) - window_size + 1, WINDOWS_PER_CHUNK):
        num_windows = min(WINDOWS_PER_CHUNK, len(text) - window_size + 1 - start)
        ngrams = np.ndarray(
            num_windows + anchor_range - 1, "<u8", text, start, strides=1
        )
        # Pack the position into the low 32 bits so that ties on the hash resolve to the leftmost position.
        minima = ngrams * GOLDEN_RATIO & 0xFFFFFFFF00000000 | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while step := min(width, anchor_range - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [num_windows]]
        )
        anchors = (minima[bounds[:-1]] & 0xFFFFFFFF) + start
        yield from zip(
            (bounds[:-1] + start).tolist(),
            np.diff(bounds).tolist(),
            anchors.tolist(),
            strict=True,
        )


def _compute_sort_keys(text: bytes, anchor: int, core_bytes: int) -> tuple[int, int]:
    return (
        int.from_bytes(text[anchor : anchor + 7]),
        xxhash.xxh3_64_intdigest(text[anchor : anchor + core_bytes]) >> 1,
    )


def _compare_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    window_counts: np.ndarray,
    window_size: int,
    anchor_range: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of duplicate windows and first occurrences, indexed by anchor offset and run.

    Two windows are equal if their runs match for enough bytes both after and before the anchor. Sorting in each
    direction makes matching runs adjacent, so they can be grouped by longest common prefix (LCP).
    """
    anchors = offsets[:-1] + anchor_offsets
    forward_order, forward_lcp = multikey_sort(
        sliding_window_view(data, window_size)[anchors]
    )
    reverse_order, reverse_lcp = multikey_sort(
        sliding_window_view(data, anchor_range)[
            anchors[forward_order] - anchor_range, ::-1
        ]
    )
    reverse_rank = np.argsort(reverse_order)
    max_offsets = anchor_offsets[forward_order]
    min_offsets = (anchor_offsets - window_counts + 1)[forward_order]
    is_duplicate, is_first = np.zeros((2, anchor_range, len(anchors)), bool)
    for offset in range(anchor_range):
        active_runs = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        forward_groups = np.cumsum(forward_lcp < window_size - offset)
        reverse_groups = np.cumsum(reverse_lcp < offset)
        keys = (
            forward_groups[active_runs] * (len(anchors) + 1)
            + reverse_groups[reverse_rank[active_runs]]
        )
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate[offset, forward_order[active_runs]] = counts[inverse] > 1
        is_first[offset, forward_order[active_runs[first_indices]]] = True
    return is_duplicate, is_first


def _find_marked_extents(mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each column containing a true value, yield its index and its first and last true row indices."""
    marked_columns = np.flatnonzero(mask.any(axis=0))
    for start in range(0, len(marked_columns), RUNS_PER_CHUNK):
        columns = marked_columns[start : start + RUNS_PER_CHUNK]
        chunk = mask[:, columns]
        last_rows = len(chunk) - 1 - chunk[::-1].argmax(axis=0)
        yield from zip(
            columns.tolist(),
            chunk.argmax(axis=0).tolist(),
            last_rows.tolist(),
            strict=True,
        )
