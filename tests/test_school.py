"""Tests for school data generation, idempotent loads, and the graph and ML jobs."""

import logging
import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tercet.plans.benchmarks.stores import time_query
from tercet.plans.school import (
    courses,
    engagement,
    generation,
    loads,
    reports,
    segments,
    sql,
    status_model,
)
from tercet.sources.feeds import read_feeds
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

CUTOFF = datetime(2025, 10, 1)


def read_course_ids(data_dir):
    return sorted(row["course_id"] for row in read_feed_rows(data_dir, "courses"))


def read_known_logs(data_dir):
    query = "SELECT * FROM connection_logs SEMI JOIN students USING (student_id) SEMI JOIN courses USING (course_id)"
    return collect_tuples(run_sql(data_dir, query))


def assert_proportion_close(flags, probability):
    assert abs(np.mean(flags) - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / len(flags)
    )


def test_generated_tables_have_expected_distributions(spark, sample_dir):
    generated_pdf = (
        generation.school_dataset_generate(spark, sample_dir).toArrow().to_pandas()
    )
    tables = dict(list(generated_pdf.groupby("table_name")))
    students = tables["students"]
    catalogue = tables["courses"]
    logs = tables["connection_logs"]
    for name in ("students", "enrolments", "connection_logs"):
        assert len(tables[name]) == len(read_feed_rows(sample_dir, name))
    assert sorted(students.student_id) == list(range(1, len(students) + 1))
    assert students.first_name.nunique() == 150
    assert_proportion_close(students.first_name.isna(), 0.25)
    assert_proportion_close(students.last_name.isna(), 0.2575)
    assert_proportion_close(
        students.first_name.isna() & students.last_name.isna(), 0.25 * 0.2575
    )
    subjects = [
        f"{topic} {level}" for level in range(1, 21) for topic in generation.TOPICS
    ]
    assert sorted(zip(catalogue.course_id, catalogue.subject, strict=True)) == list(
        enumerate(subjects, start=1)
    )
    assert len(set(subjects)) == 900
    assert_proportion_close(tables["enrolments"].status, 0.5)
    assert_proportion_close(logs.course_id.isin([1, 900]), 1 / 899)
    assert set(logs.event_at.dt.year) == {2025}
    assert_proportion_close(
        (logs.event_at.dt.month == 2) & (logs.course_id <= 450), 28 / 365 / 2
    )
    assert_proportion_close(logs.event_at.dt.hour == 3, 1 / 24)


def test_seeded_generation_is_independent_of_partitioning(spark, monkeypatch):
    def generate_logs(seed):
        return generation.generate_logs(
            spark, 500, students=9, courses=9, seed=seed, end="2026-01-01"
        )

    expected = collect_tuples(generate_logs(1))
    monkeypatch.setattr(
        generation, "_row_numbers", lambda spark, count: spark.range(1, count + 1, 1, 7)
    )
    assert_rows_equal(generate_logs(1), expected)
    assert not set(collect_tuples(generate_logs(2))) & set(expected)


def test_reports_run_on_generated_tables(spark, out_dir):
    generation.school_dataset_generate(
        spark, "unused", out_dir, students=50, enrolments=70, connection_logs=300
    )
    assert (
        sum(
            count
            for _, count in collect_tuples(reports.activity_by_subject(spark, out_dir))
        )
        == 300
    )
    assert {
        count
        for _, count in collect_tuples(reports.enrolments_by_subject(spark, out_dir))
    } == {70}


def test_generation_fails_on_constraint_violation(spark):
    with pytest.raises(ValueError, match="too_long"):
        generation.school_dataset_generate(
            spark, "unused", None, 20, 5, 5, names=["x" * 26]
        )


def test_enrolment_counts_match_cross_join(spark, awkward_dir):
    cross_join_query = """
        SELECT subject, count(student_id) AS enrolment_count
        FROM courses LEFT JOIN (FROM enrolments SEMI JOIN students USING (student_id)) ON true GROUP BY subject
    """
    assert_matches_sql(
        reports.enrolments_by_subject(spark, awkward_dir), awkward_dir, cross_join_query
    )


def test_report_suite_overwrites_output_and_logs_durations(
    spark, sample_dir, out_dir, caplog
):
    reports.school_report_suite(
        spark, sample_dir, out_dir, last_name="Zojo", course_id=7
    )
    caplog.clear()
    with caplog.at_level(logging.INFO, "tercet"):
        reports.school_report_suite(spark, sample_dir, out_dir)
    assert sum(" took " in message for message in caplog.messages) == 6
    assert_matches_sql(
        stored(spark, out_dir, "connections_by_course_id"),
        sample_dir,
        sql.CONNECTIONS_BY_COURSE_ID,
    )


def test_constrained_load_can_be_rerun_after_failure(spark, awkward_dir, out_dir):
    with stopped_at("enrolments_rejects"):
        loads.school_constrained_load(spark, awkward_dir, out_dir)
    outcomes_df = loads.school_constrained_load(spark, awkward_dir, out_dir)
    assert_matches_sql(outcomes_df, awkward_dir, sql.SCHOOL_CONSTRAINED_LOAD)


def test_constrained_load_rejects_updates_to_existing_keys(spark, tmp_path, out_dir):
    other_feeds = {"students": [(1, None, None)], "courses": [], "connection_logs": []}
    for status in (False, True):
        feeds = write_feeds(
            tmp_path / str(status), enrolments=[(CUTOFF, 1, status)], **other_feeds
        )
        loads.school_constrained_load(spark, feeds, out_dir)
    assert_rows_equal(stored(spark, out_dir, "enrolments"), [(CUTOFF, 1, False)])
    assert_rows_equal(
        stored(spark, out_dir, "enrolments_rejects"),
        [(CUTOFF, 1, True, "duplicate_key", 1)],
    )


def test_student_intake_continues_id_sequence_and_is_idempotent(
    spark, tmp_path, out_dir
):
    existing = [(7, "Old", None)]
    first = write_feeds(
        tmp_path / "1",
        students=existing,
        new_students=[(None, "A", None), (None, "x" * 26, None)],
    )
    second = write_feeds(
        tmp_path / "2", students=existing, new_students=[(CUTOFF, "B", None)]
    )
    insert_counts = [
        loads.student_intake(spark, feeds, out_dir).count()
        for feeds in (first, first, second, first)
    ]
    assert insert_counts == [1, 0, 1, 0]
    assert_rows_equal(
        stored(spark, out_dir, "students"), [*existing, (8, "A", None), (9, "B", None)]
    )
    assert_rows_equal(
        stored(spark, out_dir, "new_students_rejects"),
        [(None, "x" * 26, None, "too_long")],
    )


def test_enrolment_upsert_is_idempotent_regardless_of_batching(
    spark, awkward_dir, out_dir
):
    loads.enrolment_status_upsert(spark, awkward_dir, out_dir)
    result = loads.enrolment_status_upsert(spark, awkward_dir, out_dir, deliveries=3)
    assert_matches_sql(result, awkward_dir, sql.ENROLMENT_STATUS_UPSERT)


def test_approx_active_students_is_exact_at_low_cardinality(spark, data_dir):
    assert_rows_equal(
        engagement.approx_active_students(spark, data_dir),
        collect_tuples(run_sql(data_dir, sql.ACTIVE_STUDENTS)),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    logs = [
        (student, 1, datetime(2025, month, 1))
        for month in (1, 2)
        for student in range(month * 10_000, 40_000)
    ]

    def estimate_active_students(name, num_files, rows):
        feeds = write_feeds(
            tmp_path / name, num_files, connection_logs=rows, courses=[(1, None)]
        )
        return {
            period: estimate
            for _, period, _, estimate in collect_tuples(
                engagement.approx_active_students(spark, feeds)
            )
        }

    baseline = estimate_active_students("once", 1, logs)
    assert baseline == pytest.approx(
        {"2025-01": 30_000, "2025-02": 20_000, "all": 30_000}, rel=0.05
    )
    assert estimate_active_students("repeated", 5, logs[::-3] + logs) == baseline


def test_course_flow_rank(spark, data_dir):
    ids = read_course_ids(data_dir)
    transitions = np.zeros((len(ids), len(ids)))
    for source, target, weight in collect_tuples(run_sql(data_dir, sql.COURSE_MOVES)):
        transitions[ids.index(source), ids.index(target)] = weight
    inbound_counts = transitions.sum(axis=0).astype(int).tolist()
    transitions[transitions.sum(axis=1) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transitions.T / transitions.sum(axis=1),
        np.full(len(ids), 0.15) / len(ids),
    )
    assert_rows_equal(
        courses.course_flow_rank(spark, data_dir),
        zip(ids, inbound_counts, scores, strict=True),
        tolerance=1e-12,
    )


def test_course_families(spark, data_dir):
    students_by_course = {course: set() for course in read_course_ids(data_dir)}
    for student, course, _ in read_known_logs(data_dir):
        students_by_course[course].add(student)
    nearest = {}
    components = {course: {course} for course in students_by_course}
    for course, students in students_by_course.items():
        overlapping = {
            other: other_students
            for other, other_students in students_by_course.items()
            if other != course and students & other_students
        }
        candidates = [
            (-len(students & other_students) / len(students | other_students), other)
            for other, other_students in overlapping.items()
        ]
        nearest[course] = min(candidates)[1] if candidates else None
        if candidates:
            component = components[course] | components[nearest[course]]
            components.update(dict.fromkeys(component, component))
    expected = [
        (course, nearest[course], min(component), len(component))
        for course, component in components.items()
    ]
    assert_rows_equal(courses.course_families(spark, data_dir), expected)


def test_course_recommendations(spark, data_dir, out_dir):
    history, holdout = defaultdict(set), set()
    for student, course, logged_at in read_known_logs(data_dir):
        if logged_at and logged_at < CUTOFF:
            history[student].add(course)
        elif logged_at:
            holdout.add((student, course))
    popularity = Counter(course for seen in history.values() for course in seen)
    popular_courses = sorted(
        read_course_ids(data_dir), key=lambda course: -popularity[course]
    )
    recommendations = defaultdict(list)
    for student, *rec in sorted(
        collect_tuples(courses.course_recommendations(spark, data_dir, out_dir))
    ):
        recommendations[student].append(rec)

    assert set(recommendations) <= set(history)
    hits = baseline_hits = 0
    for student, seen in history.items():
        unseen = [course for course in popular_courses if course not in seen]
        recommended, scores = {rec[1] for rec in recommendations[student]}, [
            rec[2] for rec in recommendations[student]
        ]
        assert [rec[0] for rec in recommendations[student]] == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended & set(unseen)) == len(recommended) == len(unseen[:5])
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += sum((student, course) in holdout for course in recommended)
        baseline_hits += sum((student, course) in holdout for course in unseen[:5])
    assert_rows_equal(
        stored(spark, out_dir, "recommendation_hits"), [(hits, baseline_hits)]
    )
    assert len(history) < 1000 or hits >= 2 * baseline_hits


def test_weak_similarities_can_sum_to_top_recommendation(
    spark, like_a_cluster, tmp_path, out_dir
):
    # Courses 1 and 2 each have 40 neighbours that score higher than course 3, but it is their only common neighbour.
    first = [1, *range(10, 50)]
    second = [2, *range(50, 90)]
    baskets = [[1, 2], *[first, second] * 3, *[[1, 3], [2, 3]] * 2]
    feeds = write_feeds(
        tmp_path / "in",
        students=[(student, None, None) for student in range(len(baskets))],
        courses=[(course, None) for course in range(1, 90)],
        connection_logs=[
            (student, course, datetime(2025, 3, 1))
            for student, basket in enumerate(baskets)
            for course in basket
        ],
    )
    top_ranked_df = courses.course_recommendations(spark, feeds, out_dir).where(
        "student_id = 0 AND rank_no = 1"
    )
    assert_rows_equal(
        top_ranked_df, [(0, 1, 3, 2 * 2 / (6 + courses.AUDIENCE_SMOOTHING))]
    )


def test_enrolment_status_model(spark, data_dir, out_dir):
    query = "SELECT student_id, enrolled_at, bool_or(status) FROM enrolments WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"
    events = collect_tuples(run_sql(data_dir, query))
    scored = collect_tuples(
        status_model.enrolment_status_model(spark, data_dir, out_dir)
    )
    assert_rows_equal(
        [row[:3] for row in scored], [event for event in events if event[1] >= CUTOFF]
    )
    assert all(0 < row[3] < 1 for row in scored)
    if len(scored) >= 1000:
        base_rate = np.mean(
            [status for _, enrolled_at, status in events if enrolled_at < CUTOFF]
        )
        log_loss = -np.mean(
            [
                math.log(probability if status else 1 - probability)
                for *_, status, probability in scored
            ]
        )
        baseline_log_loss = -np.mean(
            [
                math.log(base_rate if status else 1 - base_rate)
                for *_, status, _ in scored
            ]
        )
        assert log_loss <= 0.9 * baseline_log_loss
        report = stored(spark, out_dir, "status_model_report")
        assert_rows_equal(
            report.drop("model_path"), [(len(scored), log_loss, baseline_log_loss)]
        )

    examples = status_model.build_examples(
        *read_feeds(spark, data_dir, "enrolments", "connection_logs")
    )
    rescored = collect_tuples(
        status_model.score_examples(
            status_model.load_status_model(spark, out_dir), examples
        )
    )
    assert_rows_equal([row for row in rescored if row[1] >= CUTOFF], scored)


def test_status_model_runs_after_time_query_in_same_session(spark, awkward_dir):
    time_query(spark.range(1))
    assert status_model.enrolment_status_model(spark, awkward_dir).collect()


def test_status_model_has_no_temporal_leakage(spark, sample_dir, tmp_path):
    scored = collect_tuples(
        status_model.enrolment_status_model(spark, sample_dir).drop("status")
    )
    median_ts = sorted(enrolled_at for _, enrolled_at, _ in scored)[len(scored) // 2]
    enrolments_query = f"SELECT enrolled_at, student_id, IF(enrolled_at >= '{median_ts}', NOT status, status) FROM enrolments"
    modified_feeds = write_feeds(
        tmp_path,
        enrolments=collect_tuples(run_sql(sample_dir, enrolments_query)),
        connection_logs=collect_tuples(
            run_sql(sample_dir, f"FROM connection_logs WHERE logged_at < '{median_ts}'")
        ),
    )
    rescored = collect_tuples(
        status_model.enrolment_status_model(spark, modified_feeds).drop("status")
    )
    assert_rows_equal(
        [row for row in rescored if row[1] <= median_ts],
        [row for row in scored if row[1] <= median_ts],
        1e-6,
    )


def assert_segment_quality(result, data_dir):
    query = "SELECT DISTINCT * FROM connection_logs SEMI JOIN students USING (student_id) WHERE COLUMNS(*) IS NOT NULL"
    counts = defaultdict(lambda: np.zeros(12))
    for student, _, logged_at in collect_tuples(run_sql(data_dir, query)):
        counts[student][logged_at.month - 1] += 1
    rows = sorted(collect_tuples(result))
    assert [row[:2] for row in rows] == sorted(
        (student, monthly_counts.sum()) for student, monthly_counts in counts.items()
    )
    if not rows:
        return
    profiles = np.array([counts[row[0]] / row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    segment_ids = list(range(1, min(5, len(np.unique(profiles, axis=0))) + 1))
    assert list(dict.fromkeys(labels)) == segment_ids
    centroids = np.array(
        [profiles[labels == segment_id].mean(axis=0) for segment_id in segment_ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_student_activity_segments(spark, data_dir):
    assert_segment_quality(
        segments.student_activity_segments(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("profiles", [1, 3, 6])
def test_segmentation_handles_skewed_data_with_few_distinct_profiles(
    spark, tmp_path, out_dir, profiles
):
    logs = [
        (student, 1, datetime(2025, min(student, profiles), 1))
        for student in range(1, 500)
    ]
    feeds = write_feeds(
        tmp_path, connection_logs=logs, students=[(row[0], None, None) for row in logs]
    )
    assert_segment_quality(
        segments.student_activity_segments(spark, feeds, out_dir), feeds
    )
    assert stored(spark, out_dir, "segment_centres").count() == min(profiles, 5)


def test_empty_clusters_are_reseeded_with_farthest_profiles(spark):
    profiles_df = spark.createDataFrame(
        [([x, 0.0],) for x in (0.0, 0.1, 0.5, 1.0)], "profile array<double>"
    )
    assert segments.reseed_empty_clusters(profiles_df, [[0.0, 0.0]], 3) == [
        [0.0, 0.0],
        [1.0, 0.0],
        [0.5, 0.0],
    ]
