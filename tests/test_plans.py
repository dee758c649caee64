"""Tests for physical plan properties that affect performance at scale."""

from math import nan

import pytest

from tercet.plans.benchmarks import stores
from tercet.plans.documents import collection, polling, positions
from tercet.plans.metrics import panels, series
from tercet.plans.school import engagement, reports
from tercet.sources.feeds import read_feed
from tercet.sources.tables import publish
from tests.support import assert_rows_equal, job_name, get_physical_plan, write_feeds


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reports.connections_by_course_id, "EqualTo(course_id,43)"),
        (reports.enrolments_at_instant, "EqualTo(enrolled_at,2025-08-26T00:00)"),
        (reports.students_by_last_name, "EqualTo(last_name,Martin)"),
        (panels.cpu_busy_percent, "EqualTo(metric,node_cpu_seconds_total)"),
        (collection.first_documents, "GreaterThanOrEqual(ingest_seq,"),
    ],
    ids=job_name,
)
def test_filters_are_pushed_down(spark, sample_dir, job, pushed):
    assert pushed in get_physical_plan(job(spark, sample_dir))


def test_enrolments_by_subject_avoids_cross_join(spark, sample_dir):
    plan = get_physical_plan(reports.enrolments_by_subject(spark, sample_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "job",
    [
        positions.flatten_positions,
        collection.documents_match,
        collection.document_path_census,
        polling.poll_outcome_report,
    ],
    ids=job_name,
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job", [series.counter_rate, series.series_instant_values], ids=job_name
)
def test_series_resampling_uses_one_scan_and_two_shuffles(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)


@pytest.mark.parametrize(
    "job", [panels.top_statements, engagement.top_students_per_course], ids=job_name
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    lines = get_physical_plan(job(spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_range_filter_matches_nan_and_is_pushed_down_to_stored_table(
    spark, tmp_path, out_dir
):
    feeds = write_feeds(
        tmp_path / "feeds",
        position_rows=[("a", "", None, -1.0, 0.0), ("b", "", None, nan, 0.0)],
    )
    publish(read_feed(spark, feeds, "position_rows"), f"{out_dir}/position_rows")
    assert "GreaterThan(latitude,0.0)" in get_physical_plan(
        stores.positions_above(spark, out_dir)
    )
    for data_dir in (feeds, out_dir):
        assert_rows_equal(stores.positions_above(spark, data_dir), [(nan, 0.0, None)])


def test_as_of_join_scans_each_input_once(spark, sample_dir):
    result = engagement.connections_by_enrolment_status(spark, sample_dir)
    result.collect()
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 2 and "ReusedExchange" in final_plan
