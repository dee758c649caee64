"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import threading
import time
from datetime import datetime, timedelta

import pytest

from tercet.plans.documents import imports, polling
from tercet.plans.metrics import names
from tercet.plans.metrics import sql as metrics_sql
from tercet.sources.feeds import SCHEMAS
from tercet.sources.tables import Table, open_table
from tercet.streaming import documents, metrics, school, sql
from tests import brute_force as plain
from tests.awkward import MIDNIGHT, generate_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    job_name,
    run_sql,
    stopped_at,
    stored,
    collect_tuples,
    write_feeds,
)


def response(request_id, message):
    return (
        request_id,
        1,
        MIDNIGHT,
        "https://a.example",
        200,
        1,
        None,
        f'{{"message":"{message}"}}',
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (school.stream_connection_load, "connection_logs", sql.ACCEPTED_CONNECTIONS),
        (school.stream_activity_by_subject, "daily_activity", sql.DAILY_ACTIVITY),
        (
            metrics.stream_counter_rate,
            "counter_rates_points",
            metrics_sql.COUNTER_RATE_BY_INSTANCE,
        ),
        (
            metrics.stream_cpu_busy_percent,
            "cpu_busy_percent",
            metrics_sql.CPU_BUSY_PERCENT,
        ),
        (
            metrics.stream_top_statements,
            "top_statements_points",
            metrics_sql.TOP_STATEMENTS,
        ),
        (metrics.stream_dashboard, "live_dashboard", metrics_sql.DASHBOARD),
        (metrics.stream_latest_gauges, "latest_gauges", metrics_sql.LATEST_GAUGES),
    ],
    ids=job_name,
)
def test_replaying_committed_batch_on_restart_is_idempotent(
    spark, awkward_dir, out_dir, job, table, expected
):
    with stopped_at(table, after_commit=True):
        job(spark, awkward_dir, out_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, awkward_dir, out_dir, files_per_batch=1), awkward_dir, expected
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (metrics.stream_window_rates, metrics_sql.MINUTE_RATES),
        (metrics.stream_window_values, metrics_sql.MINUTE_GAUGE_VALUES),
    ],
    ids=job_name,
)
def test_windows_include_samples_arriving_days_late(
    spark, tmp_path, out_dir, job, expected
):
    samples = generate_edge_case_feeds()["metric_samples"]
    next_week = [
        (metric, labels, ts + timedelta(days=7), value)
        for metric, labels, ts, value in samples[:200]
    ]
    for batch in (samples[::2] + next_week, samples[1::2]):
        feeds = write_feeds(tmp_path, metric_samples=batch)
        result = job(spark, feeds, out_dir)
    assert_matches_sql(result, feeds, expected)


def test_late_samples_rewrite_only_affected_periods(spark, tmp_path, out_dir):
    samples = sorted(
        generate_edge_case_feeds()["metric_samples"], key=lambda sample: sample[2]
    )
    batch_size = len(samples) // 3
    for batch in (
        samples[2 * batch_size :],
        samples[:batch_size],
        samples[batch_size : 2 * batch_size],
    ):
        feeds = write_feeds(tmp_path, metric_samples=batch)
        result = metrics.stream_counter_rate(spark, feeds, out_dir)
        assert_matches_sql(result, feeds, metrics_sql.COUNTER_RATE_BY_INSTANCE)
    assert (
        len({file.split("/write=")[1].split("/")[0] for file in result.inputFiles()})
        > 1
    )


def test_rejected_logs_are_quarantined_once(spark, awkward_dir, out_dir):
    with stopped_at("connection_logs_rejects", after_commit=True):
        school.stream_connection_load(spark, awkward_dir, out_dir, files_per_batch=2)
    school.stream_connection_load(spark, awkward_dir, out_dir, files_per_batch=2)
    rejects_query = f"FROM connection_logs ANTI JOIN ({sql.ACCEPTED_CONNECTIONS}) USING (student_id, course_id, logged_at)"
    quarantined_df = stored(spark, out_dir, "connection_logs_rejects")
    assert_rows_equal(
        quarantined_df.drop("reason"),
        collect_tuples(run_sql(awkward_dir, rejects_query)),
    )
    assert {row[-1] for row in collect_tuples(quarantined_df)} == {
        "missing_value",
        "unknown_student",
        "unknown_course",
    }


def test_document_ids_are_independent_of_restarts_and_batching(
    spark, awkward_dir, out_dir
):
    with stopped_at("position_docs", after_commit=True):
        documents.stream_poll_ingest(spark, awkward_dir, out_dir, files_per_batch=1)
    resumed_df = documents.stream_poll_ingest(
        spark, awkward_dir, out_dir, files_per_batch=1
    )
    assert_rows_equal(
        resumed_df, collect_tuples(documents.stream_poll_ingest(spark, awkward_dir))
    )


def test_replayed_position_batch_adds_no_duplicates(spark, awkward_dir, out_dir):
    with stopped_at("position_rows_rejects", after_commit=True):
        documents.stream_position_load(spark, awkward_dir, out_dir, files_per_batch=1)
    resumed_df = documents.stream_position_load(
        spark, awkward_dir, out_dir, files_per_batch=1
    )
    assert_rows_equal(resumed_df, plain.expected_imported_positions(awkward_dir))
    rejects_df = stored(spark, out_dir, "position_rows_rejects")
    assert rejects_df.count() == rejects_df.select("ingest_seq").distinct().count() > 0


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path, out_dir):
    logs = [(1, 1, datetime(2025, 1, 1))]
    feeds = write_feeds(
        tmp_path / "feeds",
        students=[(1, None, None)],
        courses=[(1, "s")],
        connection_logs=logs,
    )
    stream_thread = threading.Thread(
        target=school.stream_activity_by_subject, args=(spark, feeds, out_dir, 0.2)
    )
    stream_thread.start()
    try:
        while stream_thread.is_alive() and not spark.streams.active:
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        write_feeds(tmp_path / "staging", connection_logs=logs)
        (file,) = (tmp_path / "staging").glob("*/*.parquet")
        file.rename(tmp_path / "feeds" / "connection_logs.parquet" / file.name)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert collect_tuples(
        stored(spark, out_dir, "daily_activity").select("connection_count")
    ) == [(2,)]


def test_stream_reads_committed_appends_and_fails_if_table_is_replaced(
    spark, tmp_path, out_dir
):
    feeds = write_feeds(
        tmp_path / "feeds", students=[(1, None, None)], courses=[(1, "s")]
    )
    logs_table = Table(spark, f"{feeds}/connection_logs", SCHEMAS["connection_logs"])
    connection_df = spark.createDataFrame(
        [(1, 1, datetime(2025, 1, 1))], logs_table.schema
    )

    def run_and_collect_counts():
        return collect_tuples(
            school.stream_activity_by_subject(spark, feeds, out_dir).select(
                "connection_count"
            )
        )

    with pytest.raises(FileNotFoundError):
        run_and_collect_counts()
    for expected_count in (2, 4):
        logs_table.append(connection_df)
        with stopped_at("connection_logs"):
            logs_table.append(connection_df)
        logs_table.compact()
        logs_table.append(connection_df)
        assert run_and_collect_counts() == [(expected_count,)]
    logs_table.replace(connection_df)
    with pytest.raises(Exception, match="dropped or replaced"):
        run_and_collect_counts()


def test_batch_and_streaming_jobs_share_tables(spark, tmp_path, out_dir):
    existing_docs = [(1, "old", '{"message":"old"}'), (2, "cut", '{"message":')]
    feeds = write_feeds(
        tmp_path / "feeds",
        position_docs=existing_docs,
        api_responses=[response(1, "first")],
    )
    polling.api_poll_ingest(spark, feeds, out_dir)
    imports.position_import(spark, out_dir, out_dir)
    write_feeds(feeds, api_responses=[response(0, "late")] * 2)
    assert_rows_equal(
        documents.stream_poll_ingest(spark, feeds, out_dir).select("message"),
        [("first",), ("late",)],
    )
    loaded_df = documents.stream_position_load(spark, out_dir, out_dir)
    assert_rows_equal(loaded_df.select("message"), [("old",), ("first",), ("late",)])
    assert polling.api_poll_ingest(spark, feeds, out_dir).count() == 0
    assert_rows_equal(
        stored(spark, out_dir, "position_docs").select("ingest_seq"),
        [(1,), (2,), (3,), (4,)],
    )
    assert stored(spark, out_dir, "position_rows_rejects").count() == 1


def test_api_to_position_pipeline_recovers_from_failure_at_each_stage(
    spark, awkward_dir, out_dir
):
    for table in ("api_responses", "api_responses_rejects", "position_rows_rejects"):
        with stopped_at(table, after_commit=True):
            documents.stream_api_to_position_table(spark, awkward_dir, out_dir)
    result = collect_tuples(
        documents.stream_api_to_position_table(spark, awkward_dir, out_dir)
    )
    polled_rows = [
        (None, *source_fields, *plain.flatten(document))
        for *source_fields, document in plain.polled(awkward_dir)
    ]
    expected = [
        (prior_id, None, None, *values)
        for prior_id, *values in plain.expected_imported_positions(awkward_dir)
    ]
    assert_rows_equal(
        [row[:3] + row[4:] for row in result],
        expected + [row[:-1] for row in polled_rows if row[-1] is None],
    )
    assert len({row[3] for row in result}) == len(result)
    assert len(open_table(spark, f"{out_dir}/api_responses").paths()) == 3


def test_stages_with_trigger_interval_run_concurrently_and_stop_together(
    spark, tmp_path, out_dir
):
    feeds = write_feeds(tmp_path / "feeds", api_responses=[response(1, "live")])
    options = {
        "data_dir": feeds,
        "out_dir": out_dir,
        "interval_s": 0.2,
        "deliveries": 1,
    }
    stream_thread = threading.Thread(
        target=documents.stream_api_to_position_table, args=(spark,), kwargs=options
    )
    stream_thread.start()
    deadline = time.monotonic() + 300
    try:
        while (
            len(spark.streams.active) < 3
            or stored(spark, out_dir, "position_rows").isEmpty()
        ):
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.5)
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active[:1]:
            query.stop()
        stream_thread.join()
    assert not spark.streams.active
    assert collect_tuples(
        stored(spark, out_dir, "position_rows").select("message")
    ) == [("live",)]


def test_dashboard_pipeline_handles_restarts_and_late_scrapes(spark, tmp_path, out_dir):
    scrapes = generate_edge_case_feeds()["scrapes"]
    for batch, table in (
        (scrapes[::2], "metric_samples"),
        (scrapes[1::2], "live_dashboard_by_instance"),
    ):
        feeds = write_feeds(tmp_path / "feeds", scrapes=batch)
        with stopped_at(table, after_commit=True):
            metrics.stream_scrapes_to_dashboard(spark, feeds, out_dir)
        result = metrics.stream_scrapes_to_dashboard(spark, feeds, out_dir)
    samples, rejected_count = plain.parse_scraped_samples(feeds)
    assert_matches_sql(
        result,
        write_feeds(tmp_path / "parsed", metric_samples=samples),
        metrics_sql.DASHBOARD,
    )
    assert stored(spark, out_dir, "scrapes_rejects").count() == rejected_count


def test_out_of_order_scrape_can_retract_published_rows(spark, tmp_path, out_dir):
    for seconds, value, expected_count in ((30, "5", 20), (15, "NaN", 0)):
        scrape = (
            "postgres",
            "a",
            MIDNIGHT + timedelta(seconds=seconds),
            f"{names.CONNECTIONS} {value} 1764547200000",
        )
        feeds = write_feeds(tmp_path / "feeds", scrapes=[scrape])
        assert (
            metrics.stream_scrapes_to_dashboard(
                spark, feeds, out_dir, deliveries=1
            ).count()
            == expected_count
        )
