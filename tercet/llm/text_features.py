"""Surface-level text features for any language with whitespace-separated words."""

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SENTENCE_TERMINATORS = tuple(".!?…。")
PROSE_PUNCTUATION = (*SENTENCE_TERMINATORS, *",;:'\"()-’«»“”")
UPPER, LOWER, DIGIT, SPACE, MARK, SYMBOL = CLASSES = range(6)


class Features(NamedTuple):
    """Input features for the quality model. All are zero for a text with no words."""

    log_words: float = 0.0
    mean_word_length: float = 0.0
    short_word_share: float = 0.0
    plain_word_share: float = 0.0
    distinct_word_share: float = 0.0
    top_word_share: float = 0.0
    repeated_pair_share: float = 0.0
    log_words_per_line: float = 0.0
    repeated_line_share: float = 0.0
    finished_line_share: float = 0.0
    letter_share: float = 0.0
    upper_case_share: float = 0.0
    digit_share: float = 0.0
    prose_mark_share: float = 0.0
    symbol_share: float = 0.0
    compression_ratio: float = 0.0


def build_feature_matrix(texts: Iterable[str]) -> np.ndarray:
    """Build a matrix with one row of ``Features`` per text, computed over the full text."""
    class_cache = np.full(0x110000, -1, np.int8)
    return np.array(
        [_extract_features(text, class_cache) for text in texts], float
    ).reshape(-1, len(Features._fields))


def _extract_features(text: str, class_cache: np.ndarray) -> Features:
    words = text.split()
    if not words:
        return Features()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    class_counts = _count_character_classes(text, class_cache)
    num_letters = class_counts[UPPER] + class_counts[LOWER]
    encoded = text.encode()
    return Features(
        log_words=math.log1p(len(words)),
        mean_word_length=word_lengths.sum() / len(words),
        short_word_share=np.count_nonzero(word_lengths <= 3) / len(words),
        plain_word_share=sum(map(str.isalpha, words)) / len(words),
        distinct_word_share=len(word_counts) / len(words),
        top_word_share=max(word_counts.values()) / len(words),
        repeated_pair_share=(len(words) - 1 - len(set(pairwise(words)))) / len(words),
        log_words_per_line=math.log(len(words) / len(lines)),
        repeated_line_share=1 - len(set(lines)) / len(lines),
        finished_line_share=sum(line.endswith(SENTENCE_TERMINATORS) for line in lines)
        / len(lines),
        letter_share=num_letters / len(text),
        upper_case_share=class_counts[UPPER] / max(num_letters, 1),
        digit_share=class_counts[DIGIT] / len(text),
        prose_mark_share=class_counts[MARK] / len(text),
        symbol_share=class_counts[SYMBOL] / len(text),
        compression_ratio=len(zlib.compress(encoded, 1)) / len(encoded),
    )


def _count_character_classes(text: str, class_cache: np.ndarray) -> list[int]:
    """Count the characters in each class, caching each new code point's class in ``class_cache``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = class_cache.take(code_points)
    if classes.min() < 0:
        for code_point in np.unique(code_points[classes < 0]).tolist():
            class_cache[code_point] = _classify_character(chr(code_point))
        classes = class_cache.take(code_points)
    return np.bincount(classes, minlength=len(CLASSES)).tolist()


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if character.isnumeric():
        return DIGIT
    if character.isspace():
        return SPACE
    return MARK if character in PROSE_PUNCTUATION else SYMBOL
