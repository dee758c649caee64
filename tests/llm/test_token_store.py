"""Tests for the entropy coder and token store: lossless round trips, independent blocks and corruption detection."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tercet.llm import jobs, token_store
from tercet.llm.rans import FrequencyTable, decode_block, encode_block
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, stopped_at, collect_tuples


def encode_token_ids(ids):
    unique_ids, symbols, counts = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    table = FrequencyTable.from_counts(unique_ids, counts)
    return *encode_block(symbols, table), FrequencyTable.from_bytes(table.to_bytes())


def expected_stored_rows(pairs):
    """Return the rows expected from reading a store of ``(doc_id, ids)`` pairs, given in storage order."""
    starts = accumulate((len(ids) + 1 for _, ids in pairs), initial=0)
    return [
        (doc_id, start, [*ids, 0], zlib.crc32(np.array([*ids, 0], "<u4")))
        for (doc_id, ids), start in zip(pairs, starts, strict=False)
    ]


def create_token_ids_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, ids array<int>")


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 5000), st.floats(1.05, 30), st.integers(0, 99))
def test_blocks_round_trip_at_any_length_and_skew(count, skew, seed):
    ids = np.random.default_rng(seed).zipf(skew, count) % 2**31
    states, words, table = encode_token_ids(ids)
    assert decode_block(states, words, count, table).tolist() == ids.tolist()


def test_interleaved_lanes_compress_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 5000
    states, words, _ = encode_token_ids(ids)
    counts = np.unique(ids, return_counts=True)[1]
    assert len(states) > 100
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * (counts * np.log2(len(ids) / counts)).sum()
    )


def test_decode_rejects_corrupted_block():
    states, words, table = encode_token_ids(
        np.random.default_rng(0).integers(0, 100, 3000)
    )
    for corrupted_words in (
        words[:-1],
        np.append(words, words[0]),
        words ^ np.uint32(0x10001),
    ):
        with pytest.raises(ValueError):
            decode_block(states, corrupted_words, 3000, table)


def test_sample_corpus_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer
):
    pairs = [
        (doc_id, tokenizer.encode(sample_texts[doc_id], add_special_tokens=False).ids)
        for doc_id in sorted(sample_texts)
    ]
    expected = [
        (doc_id, start, len(ids), checksum)
        for doc_id, start, ids, checksum in expected_stored_rows(pairs)
    ]
    assert_rows_equal(jobs.token_store_round_trip(spark, sample_dir), expected)


def test_edge_case_texts_round_trip_across_files_and_blocks(
    spark, out_dir, like_a_cluster, vocabulary, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, 30) for seed in range(1, 200)),
    ]
    rows = [
        (None, "no id"),
        *enumerate(texts, -5),
        (2**62, "first"),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows[::-1]), "content", "ids", "start", "part"
    )
    index_df = token_store.write_texts(docs_df, out_dir, vocabulary, block_tokens=500)
    assert index_df.count() > index_df.select("file").distinct().count() > 1
    pairs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_rows_equal(token_store.read_ids(spark, out_dir), expected_stored_rows(pairs))


def test_interrupted_write_preserves_previous_store(spark, out_dir):
    token_store.write_ids(create_token_ids_df(spark, []), out_dir)
    assert token_store.read_ids(spark, out_dir).count() == 0
    token_store.write_ids(
        create_token_ids_df(spark, [(2, [2**31 - 1, None, 7]), (1, None)]), out_dir
    )
    with stopped_at("index"):
        token_store.write_ids(create_token_ids_df(spark, [(3, [1])]), out_dir)
    assert_rows_equal(
        token_store.read_ids(spark, out_dir),
        expected_stored_rows([(1, []), (2, [2**31 - 1, 7])]),
    )


@pytest.mark.parametrize("section", ["table_offset", "offset"])
def test_read_fails_on_bit_flip(spark, out_dir, section):
    index_df = token_store.write_ids(
        create_token_ids_df(spark, [(1, list(range(300)))]), out_dir
    )
    ((file_name, offset),) = collect_tuples(index_df.select("file", section))
    data = bytearray(Path(out_dir, file_name).read_bytes())
    data[offset + 40] ^= 1
    Path(out_dir, file_name).write_bytes(data)
    with pytest.raises(Exception, match=f"byte {offset} of .* is damaged"):
        token_store.read_ids(spark, out_dir).collect()
