"""Tests for rate calculations, scrape parsing, persisted metric tables and statistical estimates."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from math import nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tercet.operators.series import samples_to_points, instant_values, rates
from tercet.plans.metrics import alerts, dashboard, names, series, sql, statements
from tercet.sources.feeds import SCHEMAS
from tercet.streaming.metrics import stream_scrape_ingest
from tests.awkward import MIDNIGHT
from tests.brute_force import parse_scraped_samples
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_feed_rows,
    run_sql,
    stopped_at,
    stored,
    collect_tuples,
    write_feeds,
)


def second(epoch_s):
    return datetime.fromtimestamp(epoch_s, UTC)


def create_clean_points(spark, readings):
    samples = [
        ("m", {}, second(epoch_s), float(value)) for epoch_s, value in readings.items()
    ]
    return samples_to_points(spark.createDataFrame(samples, SCHEMAS["metric_samples"]))


@pytest.mark.parametrize(
    ("readings", "expected"),
    [
        pytest.param({15: 100, 30: 130, 45: 160, 60: 190}, [2.0], id="steady"),
        pytest.param({15: 100, 30: 130, 45: 10, 60: 40}, [14 / 9], id="reset"),
        pytest.param({15: 5, 30: 35, 45: 65, 60: 95}, [19 / 12], id="starts near zero"),
        pytest.param({45: 100, 60: 130}, [0.75], id="starts late"),
        pytest.param({15: 100, 30: 130}, [1.25], id="ends early"),
        pytest.param({39: 100, 49: 130}, [1.0], id="exactly 1.1 gaps from the end"),
        pytest.param({15: 7, 60: 7}, [0.0], id="flat"),
        pytest.param({0: 100, 60: 160}, [], id="sample on the open edge"),
    ],
)
@pytest.mark.parametrize("step_s", [15, 60])
def test_rate_over_first_minute(spark, readings, expected, step_s):
    rates_df = rates(create_clean_points(spark, readings), [60], step_s).filter(
        "unix_seconds(eval_ts) = 60"
    )
    assert [
        value for (value,) in collect_tuples(rates_df.select("value"))
    ] == pytest.approx(expected)


def test_rates_support_step_longer_than_range(spark):
    points_df = create_clean_points(
        spark, {epoch_s: 10_000 + 2 * epoch_s for epoch_s in range(-1500, 1300, 10)}
    )
    expected = [(second(epoch_s), 2.0) for epoch_s in range(-1200, 1201, 600)]
    assert_rows_equal(
        rates(points_df, [60], step_s=600).select("eval_ts", "value"), expected
    )


def test_instant_values_use_half_open_lookback_window(spark):
    values_df = instant_values(
        create_clean_points(spark, {0: 1, 61: 2, 600: 3}), step_s=60, lookback_s=120
    )
    expected = {0: 1.0, 60: 1.0, 120: 2.0, 180: 2.0, 600: 3.0, 660: 3.0}
    assert_rows_equal(
        values_df.select("eval_ts", "value"),
        [(second(epoch_s), value) for epoch_s, value in expected.items()],
    )


def test_distinct_label_sets_with_same_text_are_not_merged(spark):
    samples = [
        ("m", labels, MIDNIGHT, 1.0)
        for labels in ({"a": "1,b=2"}, {"a": "1", "b": "2"})
    ]
    points_df = samples_to_points(
        spark.createDataFrame(samples, SCHEMAS["metric_samples"]), text=True
    )
    assert collect_tuples(points_df.select("series")) == [("a=1,b=2",)] * 2


def test_stream_scrape_ingest(spark, data_dir):
    groups = defaultdict(list)
    for metric, labels, ts, _ in parse_scraped_samples(data_dir)[0]:
        groups[dict(labels)["job"], dict(labels)["instance"], metric].append(
            (ts, labels)
        )
    expected = [
        (*key, len(rows), len({row[1] for row in rows}), max(rows)[0])
        for key, rows in groups.items()
    ]
    assert_rows_equal(
        stream_scrape_ingest(spark, data_dir, files_per_batch=1), expected
    )


def test_scrapes_to_dashboard(spark, data_dir, tmp_path):
    parsed_dir = write_feeds(
        tmp_path, metric_samples=parse_scraped_samples(data_dir)[0]
    )
    assert_matches_sql(
        dashboard.scrapes_to_dashboard(spark, data_dir), parsed_dir, sql.DASHBOARD
    )


def test_scrapes_to_dashboard_recovers_after_failure_between_stages(
    spark, sample_dir, tmp_path, out_dir
):
    with stopped_at("dashboard"):
        dashboard.scrapes_to_dashboard(spark, sample_dir, out_dir)
    parsed_dir = write_feeds(
        tmp_path, metric_samples=parse_scraped_samples(sample_dir)[0]
    )
    assert_matches_sql(
        dashboard.scrapes_to_dashboard(spark, sample_dir, out_dir),
        parsed_dir,
        sql.DASHBOARD,
    )
    assert stored(spark, out_dir, "metric_samples").count() == len(
        read_feed_rows(parsed_dir, "metric_samples")
    )


def test_range_refresh_after_late_samples_matches_full_refresh(
    spark, sample_dir, tmp_path, out_dir
):
    start = MIDNIGHT - timedelta(minutes=2)
    last_late_ts = MIDNIGHT + timedelta(minutes=1)
    samples = read_feed_rows(sample_dir, "metric_samples")
    on_time_samples = [
        tuple(row.values()) for row in samples if not start <= row["ts"] <= last_late_ts
    ]
    dashboard.dashboard_refresh(
        spark, write_feeds(tmp_path, metric_samples=on_time_samples), out_dir
    )
    end = last_late_ts + timedelta(minutes=5)
    refreshed_df = dashboard.dashboard_refresh(
        spark, sample_dir, out_dir, start=start.isoformat(), end=end.isoformat()
    )
    assert_matches_sql(refreshed_df, sample_dir, sql.DASHBOARD)


def test_alert_episodes_require_two_consecutive_minutes(spark, tmp_path):
    def build_saturated_cpu_samples(instance, timestamps):
        return [
            (
                names.CPU_SECONDS,
                {"instance": instance, "mode": "idle"},
                second(epoch_s),
                50.0,
            )
            for epoch_s in timestamps
        ]

    samples = build_saturated_cpu_samples(
        "long", range(0, 106, 15)
    ) + build_saturated_cpu_samples("short", [*range(0, 91, 15), *range(150, 241, 15)])
    episodes_df = alerts.cpu_alert_episodes(
        spark, write_feeds(tmp_path, metric_samples=samples)
    )
    assert_rows_equal(episodes_df, [("long", second(15), second(135), 9, 100.0)])


@pytest.mark.parametrize("offset", [0, 15, 30, 45])
def test_detects_injected_anomalies_without_false_positives(
    spark, tmp_path, out_dir, offset
):
    rng = random.Random(1)
    samples = []
    calls = 1e4
    time_ms = 1e5
    bytes_written = 1e7
    for epoch_s in range(0, 7201, 15):
        calls_delta = rng.uniform(95, 105)
        calls = calls + calls_delta
        time_ms = time_ms + calls_delta * (20 if epoch_s == 1800 + offset else 2)
        bytes_written += rng.uniform(950, 1050) * (
            10 if epoch_s == 3600 + offset else 1
        )
        available_memory = rng.uniform(950, 1050) / (
            5 if epoch_s == 5400 + offset else 1
        )
        readings = {
            names.STATEMENT_CALLS: calls,
            names.STATEMENT_TIME: time_ms,
            names.DISK_WRITTEN: bytes_written,
        }
        readings |= {
            names.MEMORY_AVAILABLE: available_memory,
            names.MEMORY_TOTAL: 2000.0,
            names.DISK_READ: 0.0,
        }
        samples += [
            (metric, {"instance": "a"}, second(epoch_s), value)
            for metric, value in readings.items()
        ]
    samples.append((names.COMMITS, {}, second(0), 1.0))
    anomalies_df = alerts.metric_anomaly_detection(
        spark, write_feeds(tmp_path, metric_samples=samples), out_dir
    )
    expected = [
        (alerts.LATENCY_SIGNAL, second(1800 + offset), True),
        (names.STATEMENT_TIME, second(1800 + offset), True),
        (names.DISK_WRITTEN, second(3600 + offset), True),
        (names.MEMORY_AVAILABLE, second(5400 + offset), False),
    ]
    assert_rows_equal(
        anomalies_df.selectExpr("signal", "eval_ts", "score > 0"), expected
    )
    unscored_reasons = dict(
        collect_tuples(
            stored(spark, out_dir, "series_baselines").select(
                "signal", "unscored_reason"
            )
        )
    )
    expected_reasons = {
        names.DISK_READ: "always_zero",
        names.COMMITS: "too_few_readings",
    }
    assert (
        unscored_reasons
        == dict.fromkeys([*readings, alerts.LATENCY_SIGNAL]) | expected_reasons
    )


def test_anomaly_scores_are_finite_on_edge_case_data(spark, data_dir):
    scores = collect_tuples(
        alerts.metric_anomaly_detection(spark, data_dir).select("score")
    )
    assert all(4 < abs(score) < float("inf") for (score,) in scores)


def test_statement_cost_model(spark, data_dir):
    observations = defaultdict(list)
    for instance, deltas in collect_tuples(
        run_sql(data_dir, sql.STATEMENT_OBSERVATIONS)
    ):
        observations[instance].append(deltas)
    expected = []
    for instance, rows in observations.items():
        features = np.delete(rows, 1, axis=1)
        target = np.array(rows)[:, 1]
        weights = np.linalg.lstsq(features, target)[0]
        if len(rows) >= 20:
            expected.append(
                (
                    instance,
                    len(rows),
                    *weights,
                    np.sqrt(np.mean((features @ weights - target) ** 2)),
                )
            )
    assert_rows_equal(statements.statement_cost_model(spark, data_dir), expected)


def test_approx_label_cardinality(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_tuples(run_sql(data_dir, sql.LABEL_CARDINALITY))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(series.approx_label_cardinality(spark, data_dir))
    }
    assert estimated == exact


def test_high_cardinality_label_estimate_is_within_tolerance(spark, tmp_path):
    samples = [
        ("m", {"id": str(i), "blank": ""}, MIDNIGHT, None) for i in range(50_000)
    ]
    result_df = series.approx_label_cardinality(
        spark, write_feeds(tmp_path, files=4, metric_samples=samples)
    )
    approx_count = pytest.approx(50_000, rel=0.05)
    assert sorted(collect_tuples(result_df)) == [
        ("m", "blank", 50_000, 1, approx_count),
        ("m", "id", 50_000, approx_count, approx_count),
    ]
