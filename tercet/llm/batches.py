"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 8 * 2**20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since text operators need several times the batch size in memory."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert value lengths to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each start and stop pair."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the boundary offsets of each run of rows with equal keys. Key columns must be numeric and non-null."""
    key_changed = np.logical_or.reduce(
        [np.diff(table[key].to_numpy()) != 0 for key in keys]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = group_offsets(table, keys)[-2]
        pending = table.slice(last_group_start).to_batches()
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending:
        yield pa.Table.from_batches(pending)
