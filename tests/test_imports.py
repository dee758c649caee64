"""Tests for document job options, reruns, and HTTP and database I/O."""

import io
import urllib.error
import urllib.request
from pathlib import Path
from unittest import mock

import pytest

from tercet.operators.documents import with_parsed_json
from tercet.plans.benchmarks.profiles import RELATIONAL_TABLES, table_profile
from tercet.plans.documents import imports, polling
from tercet.sources import http
from tercet.sources.feeds import read_feed
from tercet.sources.json_lines import read_dump
from tests import brute_force as plain
from tests.support import (
    assert_rows_equal,
    read_feed_rows,
    stopped_at,
    stored,
    collect_tuples,
    write_feeds,
)

EXISTING_ROW = ("old", "kept", None, 1.0, 1.0)


@pytest.fixture
def feeds(tmp_path):
    documents = [
        (1, "old", '{"message":"ignored"}'),
        (2, "a", '{"n":2}'),
        (3, "a", '{"message":"first","n":3}'),
        (4, "a", '{"message":"second","n":4}'),
        (5, "b", '{"message":"only","n":5}'),
    ]
    return write_feeds(
        tmp_path / "feeds", position_docs=documents, position_rows=[EXISTING_ROW]
    )


def messages(df):
    return sorted(message for (message,) in collect_tuples(df.select("message")))


def test_import_reports_attempted_inserted_and_skipped_counts(spark, feeds, out_dir):
    target, quarantine = imports.get_or_create_position_tables(spark, feeds, out_dir)
    documents_df = with_parsed_json(read_feed(spark, feeds, "position_docs"), "doc")
    reports = [
        imports.import_documents(documents_df, target, quarantine) for _ in range(2)
    ]
    assert [
        (report.attempted, report.inserted, report.skipped) for report in reports
    ] == [(4, 2, 2), (4, 0, 4)]
    assert messages(target.read()) == ["first", "kept", "only"]
    assert_rows_equal(quarantine.read(), [(2, "a", '{"n":2}', "bad_message")])


def test_limit_applies_after_filter_in_insertion_order(spark, feeds):
    result_df = imports.position_import(
        spark, feeds, where="variant_get(json, '$.n', 'int') > 3", limit=1
    )
    assert messages(result_df) == ["kept", "second"]


def test_malformed_rows_do_not_count_towards_limit(spark, feeds):
    write_feeds(
        feeds, position_docs=[(-2, "cut", "{"), (-1, "c", '{"message":"earliest"}')]
    )
    assert messages(imports.position_import(spark, feeds, limit=1)) == [
        "earliest",
        "kept",
    ]


@pytest.mark.parametrize(
    ("table", "commit_no"), [("position_rows", 3), ("position_rows_batches", 1)]
)
def test_batches_committed_before_failure_are_preserved_and_logged(
    spark, feeds, out_dir, table, commit_no
):
    with stopped_at(table, commit_no=commit_no):
        imports.position_import(spark, feeds, out_dir, batch_size=3)
    committed_df = stored(spark, out_dir, "position_rows")
    assert messages(committed_df) == ["first", "kept"]
    commit_log_df = imports.position_import_commit_log(
        spark, feeds, out_dir, batch_size=3
    )
    assert_rows_equal(commit_log_df, [(1, 1, 4, 3, 1, 3, 2), (2, 5, 5, 1, 1, 4, 3)])
    assert messages(stored(spark, out_dir, "position_rows")) == [
        "first",
        "kept",
        "only",
    ]
    assert set(committed_df.inputFiles()) < set(
        stored(spark, out_dir, "position_rows").inputFiles()
    )


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"where": "json = = 1"}, "unreadable"),
        ({"where": "no_column > 1"}, "unreadable"),
        ({"strict": True}, "invalid"),
    ],
)
def test_rejected_import_leaves_table_unchanged(spark, feeds, out_dir, options, error):
    imports.position_import(spark, feeds, out_dir)
    with pytest.raises(ValueError, match=error):
        imports.position_import(spark, feeds, out_dir, drop=True, **options)
    assert messages(stored(spark, out_dir, "position_rows")) == [
        "first",
        "kept",
        "only",
    ]


def test_dry_run_ingest_returns_same_rows_without_writing(spark, awkward_dir, out_dir):
    preview = collect_tuples(
        polling.api_poll_ingest(spark, awkward_dir, out_dir, insert=False)
    )
    assert not Path(out_dir).exists()
    assert_rows_equal(polling.api_poll_ingest(spark, awkward_dir, out_dir), preview)
    assert polling.api_poll_ingest(spark, awkward_dir, out_dir).count() == 0


def test_batch_size_zero_flushes_once_per_run(spark, awkward_dir):
    batches_df = polling.api_poll_batched_ingest(spark, awkward_dir, batch_size=0)
    assert_rows_equal(
        batches_df.select("poll_run_id", "batch_no"), [(1, 1), (2, 1), (3, 1)]
    )


@pytest.mark.parametrize(
    "table", ["position_docs", "api_responses_rejects", "polled_positions"]
)
def test_api_to_position_table_recovers_after_failure(
    spark, awkward_dir, out_dir, table
):
    with stopped_at(table):
        polling.api_to_position_table(spark, awkward_dir, out_dir)
    reject_reasons = [
        plain.flatten(document)[-1] for *_, document in plain.polled(awkward_dir)
    ]
    assert polling.api_to_position_table(
        spark, awkward_dir, out_dir
    ).count() == reject_reasons.count(None)
    assert stored(spark, out_dir, "position_docs").count() == len(reject_reasons)
    assert stored(spark, out_dir, "polled_positions_rejects").count() == len(
        reject_reasons
    ) - reject_reasons.count(None)


def test_each_request_is_recorded_once_regardless_of_outcome(spark, out_dir):
    def fake_transport(request, timeout_s):
        if request["url"] == "slow":
            raise urllib.error.URLError(TimeoutError())
        if request["url"] == "gone":
            raise ConnectionRefusedError
        return int(request["url"]), f"waited up to {timeout_s} s"

    def ingest_urls(*urls):
        landing_table = polling.get_landing_table(spark, out_dir)
        responses_df = polling.land_responses(
            http.build_requests(spark, urls), landing_table, fake_transport
        )
        return responses_df.select("request_id", "http_status", "failure", "body")

    ingest_urls("200", "slow", "gone")
    body = "waited up to 10.0 s"
    expected = [
        (0, 200, None, body),
        (1, None, "timeout", None),
        (2, None, "unreachable", None),
        (3, 503, None, body),
    ]
    assert_rows_equal(ingest_urls("404", "404", "404", "503"), expected)


def test_land_responses_resumes_from_committed_batches_after_failure(
    spark, sample_dir, out_dir
):
    def replay_response(request, timeout_s):
        status, failure, body = request["recorded"].values()
        if failure:
            raise TimeoutError if failure == "timeout" else ConnectionError
        return status, body

    recorded_df = read_feed(spark, sample_dir, "api_responses").drop(
        "requested_at", "elapsed_ms"
    )
    requests_df = recorded_df.selectExpr(
        "request_id",
        "poll_run_id",
        "url",
        "struct(http_status, failure, body) AS recorded",
    )
    landing_table = polling.get_landing_table(spark, out_dir)
    with stopped_at("api_responses", commit_no=2):
        polling.land_responses(
            requests_df, landing_table, replay_response, requests_per_delivery=500
        )
    assert landing_table.read().count() == 500
    responses_df = polling.land_responses(
        requests_df, landing_table, replay_response, requests_per_delivery=500
    )
    assert_rows_equal(
        responses_df.select(recorded_df.columns), collect_tuples(recorded_df)
    )


def test_fast_responses_are_committed_in_growing_batches(spark, out_dir, monkeypatch):
    monkeypatch.setattr(polling, "REQUESTS_PER_DELIVERY", 2)
    landing_table = polling.get_landing_table(spark, out_dir)
    with mock.patch.object(
        landing_table, "append", wraps=landing_table.append
    ) as mock_append:
        responses_df = polling.land_responses(
            http.build_requests(spark, ["a"], 13), landing_table, lambda *_: (200, "")
        )
    assert_rows_equal(
        responses_df.select("request_id", "http_status"),
        [(request_id, 200) for request_id in range(13)],
    )
    assert mock_append.call_count == 3


@pytest.mark.parametrize(
    ("size", "elapsed_s", "expected"),
    [
        (10_000, 0, 20_000),
        (40_000, 20, 60_000),
        (80_000, 60, 40_000),
        (80_000, 900, 10_000),
        (320_000, 1, 320_000),
    ],
)
def test_batch_size_adapts_to_throughput(size, elapsed_s, expected):
    assert polling.compute_next_batch_size(size, elapsed_s) == expected


def test_poller_run_repeats_urls_round_robin(spark, out_dir):
    polling.api_fetch_landing(spark, "unused", out_dir, urls=["a"])
    responses_df = polling.api_fetch_landing(
        spark, "unused", out_dir, urls=["a", "b"], repeat=2
    )
    requests = [(1, 1, "a"), (2, 2, "a"), (3, 2, "b"), (4, 2, "a"), (5, 2, "b")]
    assert_rows_equal(
        responses_df, [(*request, None, "unreachable", None) for request in requests]
    )
    assert collect_tuples(
        polling.poll_outcome_report(spark, out_dir).select("outcome").distinct()
    ) == [("no_answer",)]


def test_read_dump_assigns_sequence_numbers_in_id_order(spark, tmp_path):
    lines = [
        '{"_id": {"$oid": "0b"}, "n": null}',
        "",
        '{"_id": "0a", "inner": {"_id": 1}}',
        '{"_id": 7}',
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    expected = [
        (1, "0a", '{"inner": {"_id": 1}}'),
        (2, "0b", '{"n": null}'),
        (3, "7", "{}"),
    ]
    assert_rows_equal(read_dump(spark, str(tmp_path)), expected)


def test_dump_import_is_idempotent_and_quarantines_invalid_lines(
    spark, feeds, tmp_path, out_dir
):
    valid_lines = [
        '{"_id": {"$oid": "0b"}, "message": "new"}',
        '{"_id": "old", "message": "ignored"}',
    ]
    invalid_lines = {
        '{"_id": "cut': "not_object",
        "{}": "no_id",
        '{"_id": [1]}': "no_id",
        '{"_id": 7}': "bad_message",
    }
    (tmp_path / "dump.json").write_text("\n".join([*valid_lines, " ", *invalid_lines]))
    for _ in range(2):
        imported_df = imports.dump_import(
            spark, feeds, out_dir, str(tmp_path / "dump.json")
        )
        assert_rows_equal(imported_df, [EXISTING_ROW, ("0b", "new", None, 0.0, 0.0)])
        assert_rows_equal(
            stored(spark, out_dir, "position_rows_dump_rejects").select(
                "doc", "reject_reason"
            ),
            invalid_lines.items(),
        )


def test_http_get_returns_error_statuses_and_rejects_non_http_schemes():
    error = urllib.error.HTTPError(
        "https://a.example", 503, "busy", None, io.BytesIO("réessayez".encode())
    )
    with mock.patch.object(
        urllib.request, "urlopen", side_effect=error
    ) as mock_urlopen:
        assert http.http_get({"url": "https://a.example"}, 10) == (503, "réessayez")
        with pytest.raises(ValueError, match="not an HTTP address"):
            http.http_get({"url": "file:///some/file"}, 10)
    mock_urlopen.assert_called_once_with("https://a.example", timeout=10)


def test_table_profile(spark, data_dir):
    expected = []
    for name in RELATIONAL_TABLES:
        feed_path = Path(data_dir, f"{name}.parquet")
        size_bytes = sum(
            file.stat().st_size
            for file in (feed_path.iterdir() if feed_path.is_dir() else [feed_path])
        )
        expected.append((name, len(read_feed_rows(data_dir, name)), size_bytes))
    assert_rows_equal(table_profile(spark, data_dir).drop("size_text"), expected)
