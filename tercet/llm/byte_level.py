"""Byte-level BPE vocabulary, covering every encoding and decoding step except applying the merges.

Text is split into pre-tokens (roughly, words with their leading space), and merges never cross their boundaries.
Most pre-tokens in a batch are duplicates, so only the distinct ones are merged.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tercet.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenizer rules: a pre-token is a run of one character class or one of these English contractions.
OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

Merger = Callable[[pa.Array], pa.ListArray]


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file.

    Args:
        path: Tokenizer file path. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. The file is read on the
            driver and serialised with the tasks. Its truncation and padding settings are ignored.

    Raises:
        ValueError: If the file is not a plain byte-level BPE tokenizer.
    """

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.alphabet = _byte_alphabet()
        self.byte_ids = np.array([vocab[char] for char in self.alphabet])
        # One (left id, right id, merged id) row per merge rule, ordered by rank.
        self.merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
        ).reshape(-1, 3)
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        to_latin1 = {ord(char): byte for byte, char in enumerate(self.alphabet)}
        id_to_bytes = {
            id_: token.translate(to_latin1).encode("latin-1", "replace")
            for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: content for content, id_ in self.added.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array, merge: Merger) -> pa.ListArray:
        """Encode non-null, valid UTF-8 texts. ``merge`` maps an array of pre-tokens to a list of token ids for each."""
        data, offsets = flatten_binary_array(texts)
        pretoken_offsets = find_pretoken_offsets(
            data, offsets, self._added_spans(data, offsets)
        )
        pretokens = build_binary_array(data, pretoken_offsets).dictionary_encode()
        num_distinct = len(pretokens.dictionary)
        added_ids = pa.array(
            [[id_] for id_ in self.added.values()], pa.list_(pa.int32())
        )
        added_indices = pc.index_in(
            pretokens.dictionary, pa.array(list(self.added), pa.large_binary())
        )
        lookup_indices = pc.coalesce(
            pc.add(added_indices, num_distinct), pa.array(np.arange(num_distinct))
        )
        ids = pa.concat_arrays([merge(pretokens.dictionary), added_ids]).take(
            lookup_indices.take(pretokens.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(pretoken_offsets, offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        data, offsets = flatten_binary_array(
            self.spellings.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        texts = build_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.added:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        buffer = memoryview(data)
        return [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in pattern.finditer(buffer, *bounds)
        ]


def find_pretoken_offsets(
    data: np.ndarray, text_offsets: np.ndarray, atomic_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the pre-token boundary offsets in concatenated texts. Each of ``atomic_spans`` stays one pre-token."""
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = True
    is_hard_boundary[np.array(atomic_spans, np.int64)] = True
    classes = _classify_bytes(data)
    is_split = is_hard_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, attach it to the next pre-token.
    last_whitespace = np.flatnonzero(
        (classes == SPACE) & is_split[1:] & ~is_hard_boundary[1:]
    )
    is_split[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_split[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1] = False
        is_split[matches + len(contraction)] = True

    for start, end in atomic_spans:
        is_split[start + 1 : end] = False
    return np.flatnonzero(is_split)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    table = _classify_code_points(np.arange(256)).tobytes()
    classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
    is_non_ascii = data >= 0x80
    non_ascii_bytes = data[is_non_ascii]
    code_points = pa.array(
        _to_code_points(non_ascii_bytes.tobytes().decode())
    ).dictionary_encode()
    char_classes = _classify_code_points(code_points.dictionary.to_numpy())[
        code_points.indices.to_numpy()
    ]
    classes[is_non_ascii] = char_classes[
        np.cumsum(non_ascii_bytes >= 0xC0, dtype=np.int32) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, whose Unicode version differs from Python's."""
    text = "".join(map(chr, code_points.tolist()))
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
            text
        )
        classes[np.isin(code_points, _to_code_points(matching_chars))] = char_class
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _byte_alphabet() -> str:
    """Build the byte-to-character table: printable bytes map to themselves, the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
