"""Deterministic random values derived from a seed and a row id.

Unlike ``rand(seed)``, these produce the same values regardless of partitioning or task retries.
Draws with different seeds are independent.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tercet.functions.numbers import floor_div
from tercet.functions.times import MICROS_PER_SECOND


def uniform(seed: str, row_id: Column) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11) / float(2**53)


def scale_and_round(draw: Column, low: int, high: int) -> Column:
    """Scale a uniform draw to [low, high] and round it. Each endpoint is half as likely as an interior value."""
    return F.rint(draw * (high - low)).cast("bigint") + low


def word_at(words: Sequence[str], position: Column) -> Column:
    """Return the word at a 1-based position, or null if out of range."""
    # A single constant-folded JSON literal avoids one JVM call per word.
    return F.get(
        F.from_json(F.lit(json.dumps(list(words))), "array<string>"),
        (position - 1).cast("int"),
    )


def choose_word(
    words: Sequence[str], draw: Column, null_fraction: float = 0.0
) -> Column:
    """Pick a word uniformly at random, or return null with probability ``null_fraction``."""
    return word_at(words, F.floor(draw * (len(words) / (1 - null_fraction))) + 1)


def unique_random_micros(seed: str, row_id: Column, span_s: int) -> Column:
    """Return a uniformly distributed microsecond offset within ``span_s`` seconds, unique per row id.

    A Feistel network over (second, microsecond) permutes the offsets, so timestamps are unique by
    construction and generated keys need no deduplication shuffle.
    """
    second = floor_div(row_id, MICROS_PER_SECOND)
    micro = F.pmod(row_id, F.lit(MICROS_PER_SECOND))
    for round_name in ("first", "second"):
        second = (
            second + F.floor(uniform(f"{seed}:{round_name}:s", micro) * span_s)
        ) % span_s
        micro = (
            micro
            + F.floor(uniform(f"{seed}:{round_name}:us", second) * MICROS_PER_SECOND)
        ) % MICROS_PER_SECOND
    return second * MICROS_PER_SECOND + micro
