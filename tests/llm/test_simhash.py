"""Tests for SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tercet.llm import jobs, simhash
from tercet.llm.components import find_component_roots
from tercet.llm.trie_join import find_pairs_within_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 3
    )
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]


def generate_near_duplicate_keys(seed, count, max_bit_flips):
    """Generate distinct 64-bit keys by flipping up to ``max_bit_flips`` bits of earlier keys."""
    rng, keys = random.Random(seed), [0, 2**64 - 1]
    for _ in range(count):
        keys.append(
            rng.choice(keys)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
            )
        )
    return sorted(set(keys))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in reference_groups(sample_texts)
    ]
    assert_rows_equal(jobs.simhash_components(spark, sample_dir), expected)


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 999), st.integers(0, 120), st.integers(0, 5))
def test_trie_join_finds_each_pair_within_hamming_distance_once(
    seed, count, max_distance
):
    tries = generate_near_duplicate_keys(seed, count, 4), generate_near_duplicate_keys(
        seed + 1, 9, 2
    )
    keys = np.array(tries[0] + tries[1], np.uint64)
    offsets = np.cumsum([0, *map(len, tries)])
    actual = [
        pair
        for chunk in find_pairs_within_distance(keys, offsets, max_distance)
        for pair in zip(*chunk, strict=True)
    ]
    pairs = [
        *combinations(range(*offsets[:2]), 2),
        *combinations(range(*offsets[1:]), 2),
    ]
    assert sorted(actual) == [
        (left, right)
        for left, right in pairs
        if (keys[left] ^ keys[right]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("max_subtree", [100, 10_000])
def test_splitting_oversized_subtrees_preserves_connectivity(spark, max_subtree):
    keys = (
        np.array(generate_near_duplicate_keys(5, 700, 5), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(key,) for key in keys], "fingerprint long"
    )
    edges = collect_tuples(
        simhash.build_fingerprint_edges(fingerprints_df, 3, max_subtree)
    )
    expected_edges = [
        (src, dst)
        for src, dst in combinations(keys, 2)
        if ((src ^ dst) % 2**64).bit_count() <= 3
    ]
    assert reference_connected_components(
        keys, edges
    ) == reference_connected_components(keys, expected_edges)


def test_connected_components_of_shuffled_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(100, 3000)),
        (7000, 7000),
    ]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_rows_equal(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_groups_edge_case_texts_near_duplicates_and_many_exact_duplicates(
    spark, like_a_cluster
):
    long_text = generate_text(0, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords",
        long_text,
        long_text.upper() + " more",
        *[generate_text(1, 50)] * 400,
    ]
    texts += [
        f"{generate_text(2, 200)} {generate_text(seed, 2)}" for seed in range(10, 70)
    ]
    docs_df = documents(spark, [*enumerate(texts, -2), (1, texts[3])])
    expected = reference_groups(dict(enumerate(texts, -2)))
    result = collect_tuples(
        simhash.find_near_duplicate_groups(
            add_conflicting_columns(
                docs_df, "key", "fingerprint", "root", "component_id"
            )
        )
    )
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in result],
        [*expected, expected[3]],
    )
    assert len({root for *_, root in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (9, text_a.upper()),
        (4, text_b),
        (None, text_c),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "key", "first")
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, "key", "first")
            for row in [(4, text_a), (4, text_b), (None, text_c), (7, None)]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        simhash.find_near_duplicate_groups(docs_df).count()
        == simhash.drop_near_duplicates(docs_df).count()
        == 0
    )
