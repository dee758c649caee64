"""Tests for benchmark summaries and latency percentiles."""

from itertools import permutations

from tercet.plans.benchmarks.sql import SORTED_TIMES
from tercet.plans.benchmarks.timings import (
    approx_latency_percentiles,
    benchmark_summary,
)
from tests.support import run_sql, collect_tuples, write_feeds


def get_session_winners(spark, data_dir, sessions):
    runs = [
        (session_id, "filter", store, run_no, duration, 1, None)
        for session_id, store_durations in enumerate(sessions)
        for store, durations in zip(
            ("document", "relational"), store_durations, strict=True
        )
        for run_no, duration in enumerate(durations)
    ]
    summary_df = benchmark_summary(spark, write_feeds(data_dir, bench_runs=runs))
    return collect_tuples(
        summary_df.orderBy("session_id").select("ratio_text", "winner")
    )


def test_ratio_and_winner(spark, tmp_path):
    sessions = [
        ([20.0], [10.0]),
        ([10.0], [10.0]),
        ([10.0], [0.0]),
        ([None], [10.0]),
        ([1.0], [1 - 2**-53]),
    ]
    assert get_session_winners(spark, tmp_path, sessions) == [
        ("2.00x", "relational"),
        ("1.00x", "document"),
        ("0.00x", "relational"),
        ("0.00x", "document"),
        ("1.00x", "relational"),
    ]


def test_tie_break_is_independent_of_run_order(spark, tmp_path):
    durations = (0.1, 0.2, 0.3)
    sessions = [
        (document, relational)
        for document in permutations(durations)
        for relational in permutations(durations)
    ]
    assert set(get_session_winners(spark, tmp_path, sessions)) == {
        ("1.00x", "document")
    }


def test_mean_durations_are_compared_at_full_precision(spark, tmp_path):
    assert get_session_winners(spark, tmp_path, [([1.0] * 3, [1 - 2**-51] * 3)]) == [
        ("1.00x", "relational")
    ]


def test_approx_latency_percentiles(spark, data_dir):
    durations = {
        row[:2]: row[2] for row in collect_tuples(run_sql(data_dir, SORTED_TIMES))
    }
    result = collect_tuples(approx_latency_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in durations.items()
    }
    for test_name, store_name, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(durations[test_name, store_name], start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )
