"""Tests for systematic sampling of sources to their target sizes."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tercet.llm import jobs, mixing
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, read_feed_rows, collect_tuples


def corpus(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string, source string")


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_mix(rows, plans):
    """Validate ``(doc_id, size, source_size, target, copies)`` plans against ``(doc_id, text, source)`` rows."""
    sizes_by_source, plans = defaultdict(dict), {plan[0]: plan[1:] for plan in plans}
    for doc_id, text, source in rows:
        sizes_by_source[source][doc_id] = len(
            re.findall(r"[^\x20\x09-\x0D]+", text or "")
        )
    totals = {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    assert len(plans) == len(rows)
    for source, target in reference_targets(totals).items():
        sizes, rate = sizes_by_source[source], Fraction(target) / (totals[source] or 1)
        for doc_id, size in sizes.items():
            assert plans[doc_id][:3] == (
                size,
                totals[source],
                pytest.approx(float(target)),
            )
            assert math.floor(rate) <= plans[doc_id][3] <= math.ceil(rate)
        assert abs(sum(plans[doc_id][3] for doc_id in sizes) - rate * len(sizes)) <= 1
        assert abs(
            sum(plans[doc_id][3] * size for doc_id, size in sizes.items()) - target
        ) <= 2 * max(sizes.values())


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_feed_rows(sample_dir, "documents")
    ]
    result_df = jobs.source_mix(spark, sample_dir)
    assert_valid_mix(rows, collect_tuples(result_df.drop("taken")))
    assert result_df.filter("taken <> size * copies").count() == 0


def test_mix_of_edge_case_and_skewed_sources_is_independent_of_partitioning(
    spark, like_a_cluster
):
    rng = random.Random(0)
    sources = [None, "", "B", "a", "￮", "😀", *["hot"] * 12]
    rows = [
        (doc_id, "w " * rng.choice([1, 5, 5, 5, 40, 90]), rng.choice(sources))
        for doc_id in range(3000)
    ]
    rows += [
        (-1, None, "blank"),
        (-2, " \n", "blank"),
        (-3, "a b\x0bc", "tiny"),
        (-4, "w " * 30_000, "hot"),
    ]
    docs_df = add_conflicting_columns(
        corpus(spark, rows),
        "mix",
        "mix_size",
        "mix_stratum",
        "size",
        "weight",
        "stratum",
    )

    def collect_plans(df):
        return collect_tuples(
            mixing.plan_mix(df, jobs.assign_cyclic_weights(df)).select(
                "doc_id", "mix.*"
            )
        )

    plans = collect_plans(docs_df)
    assert_valid_mix(rows, plans)
    assert_rows_equal(collect_plans(docs_df.repartition(3, "text")), plans, tolerance=0)


def test_mix_upsamples_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, "c d", "up"),
        (2, "a b c", "unweighted"),
        (3, "a b c", "zero"),
    ]
    mixed_df = mixing.mix(
        add_conflicting_columns(corpus(spark, rows), "mix"),
        {"up": 1, "zero": 0, "absent": 5},
    )
    assert_rows_equal(mixed_df, [(*row, "mix") for row in rows[:3] * 2])


def test_seed_determines_sampled_documents(spark):
    docs_df = corpus(spark, ((doc_id, "word", "only") for doc_id in range(400)))
    sample_counts = Counter(
        row[0]
        for seed in (1, 2)
        for row in collect_tuples(
            mixing.mix(docs_df, {"only": 1}, share=0.25, seed=seed)
        )
    )
    assert sample_counts.total() == 200
    assert 140 < len(sample_counts) < 200


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = corpus(spark, rows)
    assert mixing.mix(docs_df, jobs.assign_cyclic_weights(docs_df)).count() == 0
