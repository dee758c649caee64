"""Static range asymmetric numeral system (rANS) codec with interleaved lanes.

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. Each lane has its own 64-bit state, and all lanes share one
stream of 32-bit words, so NumPy can vectorise across lanes. The encoder's final states act as a checkpoint: given
those states and the frequency table, each block can be decoded independently (Duda, 2013; Giesen, 2014).
"""

import numpy as np

STATE_LOWER_BOUND = 1 << 31
SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Encodable ids and their frequencies, which sum to a power of two. A symbol is an index into this table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids = ids.astype("<i4")
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1
        self.symbol_at = np.repeat(np.arange(len(ids), dtype=np.int32), frequencies)

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts into a table with at least 16 times as many slots as ids. Each id gets at least one slot."""
        num_slots = 1 << max(16, len(ids).bit_length() + 4)
        cumulative_slots = (
            np.cumsum(counts) * (num_slots - len(ids)) // max(counts.sum(), 1)
        )
        return cls(ids, 1 + np.diff(cumulative_slots, prepend=0))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialise a table written by ``to_bytes``."""
        return cls(*np.frombuffer(data, "<i4").reshape(2, -1))

    def to_bytes(self) -> bytes:
        """Serialise all ids followed by all frequencies as little-endian 32-bit integers."""
        return self.ids.tobytes() + self.frequencies.astype("<i4").tobytes()


def encode_block(
    symbols: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final lane states and emitted words. Symbols are encoded in reverse so that they decode in order."""
    num_lanes = max(len(symbols) // SYMBOLS_PER_LANE, 1)
    states = np.full(num_lanes, STATE_LOWER_BOUND, "<u8")
    words = [np.empty(0, "<u4")]
    for start in reversed(range(0, len(symbols), num_lanes)):
        lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
        state = states[: len(lane_symbols)]
        frequency = table.frequencies[lane_symbols]
        overflow_lanes = np.flatnonzero(state >> (63 - table.precision) >= frequency)
        words.append(state[overflow_lanes].astype("<u4"))
        state[overflow_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.precision) + remainder + table.starts[lane_symbols]
        )
    return states, np.concatenate(words[::-1])


def decode_block(
    states: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode a block of ``count`` ids.

    Raises:
        ValueError: If there are too few or too many words, or a lane does not end in the encoder's initial state.
    """
    states = states.copy()
    ids = np.empty(count, "<i4")
    words_read = 0
    for start in range(0, count, len(states)):
        state = states[: count - start]
        slot = state & ((1 << table.precision) - 1)
        lane_symbols = table.symbol_at[slot.view(np.int64)].astype(np.intp)
        ids[start : start + len(lane_symbols)] = table.ids[lane_symbols]
        state[:] = (
            table.frequencies[lane_symbols] * (state >> table.precision)
            + slot
            - table.starts[lane_symbols]
        )
        underflow_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        if words_read + len(underflow_lanes) > len(words):
            raise ValueError("the block ends early")
        state[underflow_lanes] = (
            state[underflow_lanes] << 32
            | words[words_read : words_read + len(underflow_lanes)]
        )
        words_read += len(underflow_lanes)
    if words_read != len(words) or (states != STATE_LOWER_BOUND).any():
        raise ValueError("the block does not decode to its initial states")
    return ids
