"""Tests for substring deduplication against a brute-force count of every sliding window."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tercet.llm import jobs, suffix_dedup
from tercet.llm.corpus import settle
from tercet.llm.multikey import multikey_sort
from tercet.llm.suffix_dedup import remove_duplicate_substrings
from tercet.llm.suffix_runs import split_into_runs, search_bucket
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples
from tests.support import settings as session_settings


def reference_span_removal(texts, length):
    """Yield the expected removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]

    def hash_windows(content):
        return (
            hash(content[offset : offset + length])
            for offset in range(len(content) - length + 1)
        )

    counts = Counter(
        window_hash for content in contents for window_hash in hash_windows(content)
    )
    for content in contents:
        is_removed = np.zeros(len(content), bool)
        for offset, window_hash in enumerate(hash_windows(content)):
            if counts[window_hash] > 1:
                is_removed[offset : offset + length] = True
        span_bounds = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        remaining_bytes = np.frombuffer(content, np.uint8)[~is_removed].tobytes()
        yield [
            {"start": start, "end": end} for start, end in span_bounds
        ], remaining_bytes


def assert_matches_reference(spark, rows, length, **options):
    docs_df = add_conflicting_columns(documents(spark, rows), "doc", "found", "kept")
    result_df = remove_duplicate_substrings(docs_df, length, **options).select(
        "doc_id", "text", "doc", "found", "removed", "kept"
    )
    removals = reference_span_removal([text for _, text in rows], length)
    assert_rows_equal(
        result_df,
        [
            (*row, "doc", "found", *removal)
            for row, removal in zip(rows, removals, strict=True)
        ],
    )


@settings(deadline=None)
@given(st.integers(1, 60), st.integers(1, 30), st.floats(0, 0.5), st.integers(0, 99))
def test_multikey_quicksort(count, width, density, seed):
    strings = (np.random.default_rng(seed).random((count, width)) < density).astype(
        np.uint8
    ) * 200
    order, lcp_lengths = multikey_sort(strings)
    expected = sorted(map(bytes, strings))
    assert [bytes(row) for row in strings[order]] == expected
    assert lcp_lengths.tolist() == [
        -1,
        *(len(os.path.commonprefix(expected[i : i + 2])) for i in range(count - 1)),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    removals = reference_span_removal(sample_texts.values(), 400)
    for (doc_id, text), (spans, remaining_bytes) in zip(
        sample_texts.items(), removals, strict=True
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)
    assert 0 < sum(row[3] > 0 for row in expected) < len(expected) / 2


def test_handles_threshold_lengths_overlaps_and_edge_case_rows(spark):
    passage = generate_text(0, 99)[:400]
    short_text = generate_text(1, 99)[:399]
    split_text = generate_text(2, 200)[:600]
    long_text = generate_text(3, 30_000)
    texts = [
        f"1{passage}1",
        f"22{passage}",
        f"1{short_text}1",
        f"2{short_text}2",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 40_000,
        long_text + long_text[65_300:66_000],
        f"é{'ü' * 150}{short_text}",
        f"©{short_text}!",
    ]
    texts += [f"é{generate_text(4, 80)}", f"©{generate_text(4, 80)}", *EDGE_CASE_TEXTS]
    duplicate_row = (50, generate_text(5, 90))
    null_id_row = (None, f"{generate_text(6, 90)} {passage}")
    assert_matches_reference(
        spark,
        [
            *enumerate(texts),
            duplicate_row,
            duplicate_row,
            (50, generate_text(7, 90)),
            null_id_row,
        ],
        400,
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(8, "abcd"), (24, "ab"), (60, "aaaaaaaaaaaaaab")]
)
def test_finds_all_duplicates_across_small_bucket_boundaries(spark, length, alphabet):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    assert_matches_reference(spark, rows, length, bucket_runs=32)


def test_removes_frequent_passage_spanning_many_buckets(spark, like_a_cluster):
    common_passage = generate_text(0, 30)
    short_passage = generate_text(1, 30)[:95]
    texts = [
        f"{generate_text(seed, 9)}{passage}{generate_text(seed, 9)[::-1]}"
        for seed in range(2, 300)
        for passage in (common_passage, short_passage)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 100, bucket_runs=64)


def test_search_peak_memory_is_under_three_times_bucket_size():
    length, spread, rng = 400, 301, random.Random(0)
    texts = [rng.randbytes(10_000) for _ in range(250)] * 2
    runs = list(split_into_runs(texts, length, spread))
    runs_with_data = (
        run._replace(data=texts[run.doc][run.start :][: run.windows + length - 1])
        for run in runs
    )
    bucket = pa.Table.from_batches(
        pa.Table.from_pylist([run._asdict() for run in runs_with_data]).to_batches(
            10_000
        )
    )
    tracemalloc.start()
    try:
        matches = list(
            search_bucket(bucket, np.zeros(len(runs), bool), length, spread, 38)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [run[:3] for run in matches] == [
        (row_index, run.start, run.windows) for row_index, run in enumerate(runs)
    ]
    assert peak_bytes < 3 * bucket.nbytes


def test_small_input_does_not_write_one_file_per_shuffle_partition(spark, monkeypatch):
    partition_counts = []

    def record_partition_count(df):
        materialised_df = settle(df)
        partition_counts.append(materialised_df.rdd.getNumPartitions())
        return materialised_df

    monkeypatch.setattr(suffix_dedup, "settle", record_partition_count)
    docs_df = documents(spark, enumerate([generate_text(0, 200)] * 2)).coalesce(1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert_rows_equal(
            remove_duplicate_substrings(docs_df).select("doc_id", "kept"),
            [(0, b""), (1, b"")],
        )
    assert set(partition_counts) == {1}


def test_accepts_empty_input_and_rejects_min_bytes_below_ngram_size(spark):
    assert collect_tuples(remove_duplicate_substrings(documents(spark, []))) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(documents(spark, []), 7)
