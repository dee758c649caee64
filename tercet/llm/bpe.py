"""Byte-level BPE encoding and decoding that match the output of the ``tokenizers`` library.

Neither operation requires a shuffle: each task processes its rows in bounded batches.
"""

import codecs
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tercet.llm.batches import flatten_binary_array, limit_batch_bytes
from tercet.llm.byte_level import Vocabulary
from tercet.llm.corpus import unique_column_name, to_valid_utf8
from tercet.llm.merge_tree import TreeMerger

# This byte never occurs in valid UTF-8, so it is in no merge rule and can safely delimit pre-tokens.
SEPARATOR = 0xFF
PRETOKENS_PER_CALL = 64


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids, without truncation, applying merges with a segment tree (see ``merge_tree``).

    No special tokens are inserted, but any that appear in the text map to their ids. Null or empty text gives an
    empty list. Every row is encoded, including duplicates, and an existing ``ids_col`` column is overwritten.
    """
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge = TreeMerger(vocabulary)
        return (vocabulary.encode(texts, merge) for texts in batches)

    # Mark as nondeterministic, or Catalyst would inline the call into downstream filters and UDFs and rerun it in each.
    return docs.withColumn(
        ids_col, token_ids.asNondeterministic()(to_valid_utf8(text_col))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from token ids, including special tokens.

    A null or empty list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. An existing ``text_col`` column is overwritten.
    """
    limit_batch_bytes(df.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn(text_col, decode_ids(ids_col))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge = TreeMerger(vocabulary)
        for texts in batches:
            ids = vocabulary.encode(texts, merge)
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    temp_col = unique_column_name(docs, f"{ids_col}_{decoded_col}")
    encoded = docs.withColumn(
        temp_col, encode_and_decode.asNondeterministic()(to_valid_utf8(text_col))
    )
    return encoded.withColumns(
        {ids_col: F.col(temp_col)["ids"], decoded_col: F.col(temp_col)["decoded"]}
    ).drop(temp_col)


def make_tokenizers_encoder(
    vocabulary: Vocabulary,
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes a batch of non-null texts, applying merges with the ``tokenizers`` library.

    Pre-tokens are deduplicated within each batch, which is several times faster than passing the library full texts.
    """
    tokenizer = Tokenizer(Tokenizer.from_str(vocabulary.definition).model)
    separator_id = vocabulary.byte_ids[SEPARATOR]
    if separator_id in vocabulary.merges:
        raise ValueError("the vocabulary was not learnt from UTF-8 text")

    def merge(pretokens: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(pretokens)
        chars, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], SEPARATOR), "strict", vocabulary.alphabet
        )
        starts = (offsets + np.arange(len(offsets)))[::PRETOKENS_PER_CALL].tolist()
        chunks = [
            chars[start:end]
            for start, end in zip(starts, [*starts[1:], None], strict=True)
        ]
        encodings = (
            tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        ends = np.flatnonzero(ids == separator_id)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    return lambda texts: vocabulary.encode(texts, merge)
