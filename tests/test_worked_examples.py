"""Tests that check jobs against hand-calculated results on small inputs."""

from datetime import UTC, date, datetime, timedelta
from math import nan

import pytest

from tercet.plans.documents import position_table
from tercet.plans.metrics import alerts, names, panels, series, statements
from tercet.plans.school import engagement, reports
from tests.support import assert_rows_equal, job_name, collect_tuples, write_feeds


def second(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def at_minute(minute):
    return datetime(2025, 1, 1) + timedelta(minutes=minute)


def make_counter_samples(metric, rate_per_second, **labels):
    """Return samples of a counter that increases at a constant rate for the first five minutes."""
    return [
        (metric, labels, second(ts), 1e6 + rate_per_second * ts)
        for ts in range(0, 301, 15)
    ]


def make_gauge_samples(metric, readings, **labels):
    return [
        (metric, labels, second(ts), float(value)) for ts, value in readings.items()
    ]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    samples = [
        *make_gauge_samples(names.MEMORY_TOTAL, {1: 800}, instance="a"),
        *make_gauge_samples(
            names.MEMORY_AVAILABLE, {100: 700, 300: 200, 301: 0}, instance="a"
        ),
        *make_gauge_samples(names.MEMORY_TOTAL, {0: 800}, instance="stale"),
        *make_gauge_samples(names.MEMORY_AVAILABLE, {300: 1}, instance="stale"),
        *make_gauge_samples(names.CONNECTIONS, {10: 9, 290: 3}, datname="x"),
        *make_gauge_samples(names.CONNECTIONS, {20: 4}, datname="y"),
        *make_counter_samples(names.BLOCKS_HIT, 9, datname="x"),
        *make_counter_samples(names.BLOCKS_READ, 1, datname="y"),
        *make_counter_samples(names.COMMITS, 5, datname="x"),
        *make_counter_samples(names.ROLLBACKS, 2, datname="x"),
        *make_counter_samples(names.COMMITS, 100, datname="unpaired"),
        *make_counter_samples(names.DISK_READ, 30, device="a"),
        *make_counter_samples(names.DISK_WRITTEN, 12, device="a"),
        *make_counter_samples(names.DISK_READ, 100, device="unpaired"),
        *make_counter_samples(names.STATEMENT_CALLS, 6),
        *(
            sample
            for cost in range(1, 13)
            for sample in make_counter_samples(
                names.STATEMENT_TIME, cost, query_text=f"q{cost}"
            )
        ),
    ]
    return write_feeds(tmp_path_factory.mktemp("fleet"), metric_samples=samples)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (panels.memory_used_percent, [("instance=a", 75.0)]),
        (panels.active_connections, [(7.0,)]),
        (panels.cache_hit_ratio, [(0.9,)]),
        (panels.transactions_per_second, [(7.0,)]),
        (panels.mean_query_ms, [(78 / 6,)]),
        (panels.disk_bytes_per_second, [("device=a", 42.0)]),
        (
            panels.top_statements,
            [(f"q{cost}", float(cost), 13 - cost) for cost in range(3, 13)],
        ),
    ],
    ids=job_name,
)
def test_panels_after_five_minutes(spark, fleet_dir, job, expected):
    assert_rows_equal(
        job(spark, fleet_dir).filter("unix_seconds(eval_ts) = 300").drop("eval_ts"),
        expected,
    )


def test_subjects_are_sorted_by_count_descending(spark, tmp_path, like_a_cluster):
    subjects = ["d", "a", "f", "c", "e", "b"]
    courses = [
        (10 * count + i, subject)
        for count, subject in enumerate(subjects, 1)
        for i in range(count)
    ]
    feeds = write_feeds(
        tmp_path,
        students=[(1, None, None)],
        courses=courses,
        enrolments=[
            (at_minute(0), 1, True),
            (at_minute(1), 1, False),
            (at_minute(0), 2, True),
        ],
        connection_logs=[
            (student, course_id, at_minute(0))
            for course_id, _ in courses
            for student in (1, 2)
        ],
    )
    expected = [("b", 6), ("e", 5), ("c", 4), ("f", 3), ("a", 2), ("d", 1)]
    assert collect_tuples(reports.activity_by_subject(spark, feeds)) == expected
    assert collect_tuples(reports.enrolments_by_subject(spark, feeds)) == [
        (subject, 2 * count) for subject, count in expected
    ]


def test_session_ends_when_inactivity_exceeds_30_minutes(spark, tmp_path):
    logs = [
        (1, 7, 0),
        (1, 7, 0),
        (1, 8, 30),
        (1, 7, 60),
        (1, 7, 90.01),
        (2, 7, 45),
        (1, None, 75),
    ]
    feeds = write_feeds(
        tmp_path,
        connection_logs=[
            (student, course, at_minute(minute)) for student, course, minute in logs
        ],
    )
    expected = [(1, 0, 60, 3, 2), (1, 90.01, 90.01, 1, 1), (2, 45, 45, 1, 1)]
    sessions = [
        (student, at_minute(start), at_minute(end), *counts)
        for student, start, end, *counts in expected
    ]
    assert_rows_equal(engagement.connection_sessions(spark, feeds), sessions)


def test_connections_use_enrolment_status_as_of_connection_time(spark, tmp_path):
    events = [
        (at_minute(10), 1, True),
        (at_minute(500), 1, False),
        (at_minute(900), 1, False),
        (at_minute(900), 1, True),
    ]
    logs = [(1, 7, at_minute(minute)) for minute in (9, 10, 10, 499, 500, 899, 900)] + [
        (2, 8, at_minute(20))
    ]
    feeds = write_feeds(tmp_path, enrolments=events, connection_logs=logs)
    assert_rows_equal(
        engagement.connections_by_enrolment_status(spark, feeds),
        [(7, 3, 2, 1), (8, 0, 0, 1)],
    )


def test_cohort_is_month_of_first_active_enrolment(spark, tmp_path):
    november = datetime(2024, 11, 30)
    december = datetime(2024, 12, 31)
    january = datetime(2025, 1, 1)
    feeds = write_feeds(
        tmp_path,
        students=[(student, None, None) for student in (1, 2, 3, 4)],
        enrolments=[
            (november, 1, False),
            (january, 1, True),
            *((december, student, True) for student in range(1, 6)),
        ],
        connection_logs=[
            (1, 7, november),
            (1, 7, december),
            (1, 8, december),
            (2, 7, december),
            (2, 7, january),
        ],
    )
    expected = [(date(2024, 12, 1), 0, 4, 2, 0.5), (date(2024, 12, 1), 1, 4, 1, 0.25)]
    assert_rows_equal(engagement.cohort_retention(spark, feeds), expected)


def test_series_is_unmatched_while_paired_series_has_no_value(spark, tmp_path):
    samples = make_gauge_samples(
        names.MEMORY_TOTAL, {0: 8}, instance="a"
    ) + make_gauge_samples(names.MEMORY_AVAILABLE, {30: 2}, instance="a")
    expected = [(names.MEMORY_TOTAL, 0, 15), (names.MEMORY_AVAILABLE, 300, 315)]
    result = series.series_unmatched(
        spark, write_feeds(tmp_path, metric_samples=samples)
    )
    assert_rows_equal(
        result,
        [
            (metric, "instance=a", 2, second(start), second(end))
            for metric, start, end in expected
        ],
    )


def test_coverage_gap_is_attributed_to_its_start_date(spark, tmp_path):
    rows = [
        (f"id{i}", "", at_minute(minute), 0.0, 0.0)
        for i, minute in enumerate([0, 0, 20, 1500, 1530, 1560])
    ]
    result = position_table.position_coverage_gaps(
        spark, write_feeds(tmp_path, position_rows=rows)
    )
    first_day = (date(2025, 1, 1), 2, at_minute(20), at_minute(1500), 88_800.0)
    assert_rows_equal(
        result,
        [first_day, (date(2025, 1, 2), 2, at_minute(1500), at_minute(1530), 1800.0)],
    )


def test_ground_track_counts_northward_equator_crossings(spark, tmp_path):
    positions = {
        "a": (0, -45, 180),
        "b": (1, 45, -180),
        "c": (1, 9, 9),
        "d": (2, 0, 0),
        "e": (3, nan, 1),
        "f": (4, 91, 1),
    }
    positions |= {"g": (3001, 45, -180), "h": (3002, -45, 0), "i": (3003, 0, 90)}
    rows = [
        (row_id, "", at_minute(minute), float(lat), float(lon))
        for row_id, (minute, lat, lon) in positions.items()
    ]
    track_df = position_table.position_ground_track(
        spark, write_feeds(tmp_path, position_rows=rows)
    )
    quarter_circumference_km = 10_007.543398
    legs = [
        ("b", "a", 60.0, quarter_circumference_km, 1),
        ("g", "b", 180_000.0, 0.0, 1),
    ]
    legs += [
        ("h", "g", 60.0, 2 * quarter_circumference_km, 1),
        ("i", "h", 60.0, quarter_circumference_km, 2),
    ]
    assert_rows_equal(track_df.drop("ts", "km_per_second"), legs)


def test_statement_counter_reset_uses_current_value_as_delta(spark, tmp_path):
    totals = [(10, 100.0, 5, 0, 0), (14, 130.0, 6, 6, 1), (2, 30.0, 1, 3, 2)]
    stats = [
        (second(400 * i), "a", 1, 1, "select", *row) for i, row in enumerate(totals)
    ]
    stats += [(second(0), "b", 1, 1, "seen once", 5, 5.0, 5, 5, 5)]
    result = statements.statement_workload_report(
        spark, write_feeds(tmp_path, statement_stats=stats)
    )
    assert_rows_equal(
        result,
        [("select", 6, 60.0, 2, 10.0, 9 / 11), ("seen once", 0, 0.0, 0, None, None)],
    )


def test_forecast_extrapolates_linear_trend_by_one_hour(spark, tmp_path):
    samples = make_gauge_samples(
        names.MEMORY_AVAILABLE, {0: 10_000, 10: 9_950, 20: 9_960}, instance="a"
    )
    samples += make_gauge_samples(names.MEMORY_AVAILABLE, {0: 1}, instance="one sample")
    result = alerts.memory_trend_forecast(
        spark, write_feeds(tmp_path, metric_samples=samples)
    )
    assert_rows_equal(result, [("instance=a", 3, -2.0, 9_970.0 - 2 * 3_610)])
