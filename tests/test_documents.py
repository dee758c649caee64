"""Tests for the JSON document jobs against a strict row-by-row reference implementation."""

import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import compress, count
from pathlib import Path
from statistics import fmean

import pytest

from tercet.plans.benchmarks import profiles, stores
from tercet.plans.documents import (
    collection,
    imports,
    polling,
    position_table,
    positions,
)
from tercet.streaming.documents import stream_poll_ingest, stream_position_load
from tests import brute_force as plain
from tests.awkward import MIDNIGHT
from tests.support import (
    assert_rows_equal,
    read_feed_rows,
    stopped_at,
    stored,
    collect_tuples,
    write_feeds,
)


def canonicalise_json(text):
    return plain.canonical(plain.parse_json(text))


def get_northern_documents(data_dir):
    return [
        row
        for row in plain.documents(data_dir)
        if (plain.get_numeric_latitude(row["json"]) or 0) > 0
    ]


def expected_poller_batches(data_dir):
    """Return the batches for each poller run, where a batch lists one request ID per document."""
    batches = defaultdict(lambda: [[]])
    for row in sorted(
        read_feed_rows(data_dir, "api_responses"), key=lambda row: row["request_id"]
    ):
        run_batches = batches[row["poll_run_id"]]
        run_batches[-1] += [row["request_id"]] * len(plain.outcome(row)[1])
        if len(run_batches[-1]) >= 25:
            run_batches.append([])
    return batches


def write_single_document_feeds(feeds_dir, text):
    """Write feeds containing the document once in the collection and twice in an API response."""
    response = (
        1,
        1,
        MIDNIGHT,
        "https://a.example",
        200,
        1,
        None,
        f"\n[ {text} ,\t{text}]",
    )
    return write_feeds(
        feeds_dir, position_docs=[(1, "id", text)], api_responses=[response]
    )


def test_flatten_positions(spark, data_dir):
    rows = read_feed_rows(data_dir, "position_docs")
    expected = [
        (row["ingest_seq"], row["doc_id"], *plain.flatten(plain.parse_json(row["doc"])))
        for row in rows
    ]
    assert_rows_equal(
        positions.flatten_positions(spark, data_dir), expected, tolerance=0
    )


def test_normalize_timestamps(spark, data_dir):
    rows = read_feed_rows(data_dir, "position_docs")
    expected = [
        (row["ingest_seq"], plain.extract_timestamp(plain.parse_json(row["doc"])))
        for row in rows
    ]
    assert_rows_equal(positions.normalize_timestamps(spark, data_dir), expected)


def test_latest_and_first_documents(spark, data_dir):
    sorted_rows = sorted(
        (row["ingest_seq"], row["doc_id"], row["doc"])
        for row in plain.documents(data_dir)
    )
    expected_latest = [
        (rank, row[2]) for rank, row in enumerate(sorted_rows[:-6:-1], start=1)
    ]
    assert (
        collect_tuples(collection.latest_documents(spark, data_dir)) == expected_latest
    )
    assert (
        collect_tuples(collection.first_documents(spark, data_dir, 2))
        == sorted_rows[:2]
    )
    assert_rows_equal(stores.document_scan(spark, data_dir), sorted_rows)


def test_latest_documents_skips_long_runs_of_malformed_rows(spark, tmp_path):
    rows = [(seq, "id", "{}" if seq in (3, 900) else "{") for seq in range(1000)]
    feeds_dir = write_feeds(tmp_path, position_docs=rows)
    assert collect_tuples(collection.latest_documents(spark, feeds_dir)) == [
        (1, "{}"),
        (2, "{}"),
    ]


def test_documents_by_type(spark, data_dir):
    doc_types = (row["json"].get("type") for row in plain.documents(data_dir))
    expected = Counter(
        None if doc_type is None else plain.canonical(doc_type)
        for doc_type in doc_types
    )
    result = collect_tuples(collection.documents_by_type(spark, data_dir))
    assert_rows_equal(result, expected.items())
    assert [doc_count for _, doc_count in result] == sorted(
        expected.values(), reverse=True
    )


def test_documents_match(spark, data_dir):
    filters = {
        "all": lambda doc: True,
        "station": lambda doc: plain.lookup(doc, "source.station") == "gs-01",
        "type_number": lambda doc: doc.get("type") == Decimal(2),
        "north_fix": lambda doc: doc.get("type") == "fix"
        and (plain.get_numeric_latitude(doc) or 0) > 0,
    }
    rows = plain.documents(data_dir)
    expected = [
        (name, row["ingest_seq"], row["doc_id"])
        for name in filters
        for row in rows
        if filters[name](row["json"])
    ]
    assert_rows_equal(collection.documents_match(spark, data_dir), expected)


def test_documents_without_field(spark, data_dir):
    expected = []
    for row in plain.documents(data_dir):
        other_fields = {
            key: value for key, value in row["json"].items() if key != "source"
        }
        expected.append(
            (
                row["ingest_seq"],
                "source" in row["json"],
                ",".join(sorted(other_fields)),
                plain.canonical(other_fields),
            )
        )
    result = collect_tuples(collection.documents_without_field(spark, data_dir))
    assert_rows_equal(
        [(*row[:3], canonicalise_json(row[3])) for row in result], expected
    )


def test_document_path_census(spark, data_dir):
    value_counts, doc_counts = Counter(), Counter()
    for row in plain.documents(data_dir):
        path_counts = plain.collect_typed_paths(row["json"])
        value_counts.update(path_counts)
        doc_counts.update(path_counts.keys())
    expected = [
        (*typed_path, value_counts[typed_path], doc_counts[typed_path])
        for typed_path in value_counts
    ]
    assert_rows_equal(collection.document_path_census(spark, data_dir), expected)


def test_collection_json_round_trip(spark, data_dir, out_dir):
    rows = plain.documents(data_dir)
    expected = []
    for row in rows:
        latitude_type = plain.JSON_TYPES.get(
            type(plain.lookup(row["json"], "iss_position.latitude")), "missing"
        )
        expected.append(
            (
                row["ingest_seq"],
                row["doc_id"],
                len(row["json"]),
                latitude_type,
                plain.canonical(row["json"]),
            )
        )
    result = collect_tuples(
        collection.collection_json_round_trip(spark, data_dir, out_dir)
    )
    assert_rows_equal(
        [(*row[:4], canonicalise_json(row[4])) for row in result], expected
    )

    lines = [
        line
        for path in Path(out_dir).glob("exports/*/part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [
        ["_id", "ingest_seq", "doc"]
    ] * len(rows)
    assert stored(spark, out_dir, "export_rejects").count() == len(
        read_feed_rows(data_dir, "position_docs")
    ) - len(rows)


def test_collection_union(spark, data_dir, out_dir):
    all_docs = [("stored", row["json"]) for row in plain.documents(data_dir)]
    all_docs += [("polled", document) for *_, document in plain.polled(data_dir)]
    counts = Counter(
        (origin, ",".join(sorted(document))) for origin, document in all_docs
    )
    expected = {
        (shape, counts["stored", shape], counts["polled", shape]) for _, shape in counts
    }
    assert_rows_equal(collection.collection_union(spark, data_dir, out_dir), expected)

    written_rows = collect_tuples(
        stored(spark, out_dir, "combined_docs").select("origin", "doc")
    )
    assert_rows_equal(
        [(origin, canonicalise_json(doc)) for origin, doc in written_rows],
        [(origin, plain.canonical(doc)) for origin, doc in all_docs],
    )


def test_numeric_filters_with_and_without_index(spark, data_dir):
    rows = get_northern_documents(data_dir)
    expected = [
        (
            row["ingest_seq"],
            row["doc_id"],
            row["doc"],
            plain.get_numeric_latitude(row["json"]),
        )
        for row in rows
    ]
    assert_rows_equal(
        position_table.collection_path_index(spark, data_dir), expected, tolerance=0
    )
    assert_rows_equal(
        stores.documents_above(spark, data_dir), [row[:3] for row in expected]
    )


def test_collection_profile(spark, data_dir):
    sizes = [len(row["doc"].encode()) for row in plain.documents(data_dir)]
    invalid_count = len(read_feed_rows(data_dir, "position_docs")) - len(sizes)
    expected = (
        len(sizes),
        invalid_count,
        sum(sizes),
        fmean(sizes or [0]),
        f"{sum(sizes) / 2**20:.2f} MB",
    )
    assert_rows_equal(profiles.collection_profile(spark, data_dir), [expected])


def test_store_parity(spark, data_dir):
    def summarise_latitudes(latitudes):
        non_null = [latitude for latitude in latitudes if latitude is not None]
        return (
            len(latitudes),
            sum(not latitude <= 0 for latitude in non_null),
            fmean(non_null) if non_null else None,
        )

    doc_stats = summarise_latitudes(
        [plain.get_numeric_latitude(row["json"]) for row in plain.documents(data_dir)]
    )
    expected = [
        ("documents", *doc_stats),
        (
            "imported",
            *summarise_latitudes(
                [
                    row[3]
                    for row in plain.get_first_valid_positions(
                        read_feed_rows(data_dir, "position_docs")
                    ).values()
                ]
            ),
        ),
        (
            "existing",
            *summarise_latitudes(
                [row[3] for row in plain.read_existing_positions(data_dir).values()]
            ),
        ),
    ]
    assert_rows_equal(stores.store_parity(spark, data_dir), expected)
    assert_rows_equal(
        stores.document_count_and_mean(spark, data_dir),
        [doc_stats[::2]] if doc_stats[0] else [],
    )


def test_store_reconciliation(spark, data_dir):
    rows = read_feed_rows(data_dir, "position_docs")
    valid_by_id = plain.get_first_valid_positions(rows)
    existing_by_id = plain.read_existing_positions(data_dir)
    states = dict.fromkeys(existing_by_id, "only_table") | {
        row["doc_id"]: "unloadable" for row in rows
    }
    for key, row in valid_by_id.items():
        states[key] = (
            "only_documents"
            if key not in existing_by_id
            else "same" if row == existing_by_id[key] else "different"
        )
    assert_rows_equal(stores.store_reconciliation(spark, data_dir), states.items())


def test_store_benchmark(spark, data_dir, out_dir):
    documents = plain.documents(data_dir)
    table_rows = read_feed_rows(data_dir, "position_rows")
    counts_by_store = {
        "document": (
            len(documents),
            min(len(documents), 1),
            len(get_northern_documents(data_dir)),
        ),
        "relational": (
            len(table_rows),
            1,
            sum(not row["latitude"] <= 0 for row in table_rows),
        ),
    }
    expected = []
    for store, (total_count, aggregate_count, match_count) in counts_by_store.items():
        single_run_counts = {
            "full_scan": total_count,
            "aggregate": aggregate_count,
            "filter": match_count,
        }
        expected += [
            (benchmark, store, 1, row_count)
            for benchmark, row_count in single_run_counts.items()
        ]
        expected += [
            (benchmark, store, run_no, match_count)
            for benchmark in (stores.NO_INDEX, stores.WITH_INDEX)
            for run_no in (1, 2, 3)
        ]
    assert_rows_equal(stores.store_benchmark(spark, data_dir, out_dir), expected)
    assert (
        stored(spark, out_dir, "bench_runs")
        .filter("elapsed_ms > 0 AND plan_text <> ''")
        .count()
        == 18
    )


def test_batch_and_streaming_position_import(spark, data_dir):
    expected = plain.expected_imported_positions(data_dir)
    assert_rows_equal(imports.position_import(spark, data_dir), expected, tolerance=0)
    assert_rows_equal(
        stream_position_load(spark, data_dir, files_per_batch=1), expected, tolerance=0
    )


def test_position_import_replace(spark, data_dir):
    fix_rows = [
        row for row in plain.documents(data_dir) if row["json"].get("type") == "fix"
    ]
    assert_rows_equal(
        imports.position_import_replace(spark, data_dir),
        plain.get_first_valid_positions(fix_rows).values(),
    )


def test_position_import_resume(spark, data_dir, out_dir):
    rows = sorted(
        read_feed_rows(data_dir, "position_docs"), key=lambda row: row["ingest_seq"]
    )
    ids = set(plain.read_existing_positions(data_dir))
    expected = []
    for run_no, input_rows in enumerate((rows[: len(rows) // 2], rows, rows), start=1):
        valid_ids = [
            row["doc_id"]
            for row in input_rows
            if plain.flatten(plain.parse_json(row["doc"]))[-1] is None
        ]
        inserted_count = len(set(valid_ids) - ids)
        ids.update(valid_ids)
        expected.append(
            (
                run_no,
                len(input_rows),
                len(input_rows) - len(valid_ids),
                inserted_count,
                len(valid_ids) - inserted_count,
                len(ids),
            )
        )
    assert_rows_equal(
        imports.position_import_resume(spark, data_dir, out_dir), expected
    )
    assert_rows_equal(
        stored(spark, out_dir, "position_rows").drop("ingest_seq"),
        plain.expected_imported_positions(data_dir),
    )
    assert stored(spark, out_dir, "position_rows_rejects").count() == expected[-1][2]


def test_poll_outcome_report(spark, data_dir):
    latencies_by_key = defaultdict(list)
    doc_counts = Counter()
    for row in read_feed_rows(data_dir, "api_responses"):
        outcome, documents = plain.outcome(row)
        key = row["url"], row["requested_at"].date(), outcome
        latencies_by_key[key].append(row["elapsed_ms"])
        doc_counts[key] += len(documents)
    expected = [
        (*key, len(latencies), doc_counts[key], fmean(latencies), max(latencies))
        for key, latencies in latencies_by_key.items()
    ]
    assert_rows_equal(polling.poll_outcome_report(spark, data_dir), expected)


def test_api_poll_ingest(spark, data_dir, out_dir):
    existing_rows = read_feed_rows(data_dir, "position_docs")
    first_seq = max((row["ingest_seq"] for row in existing_rows), default=0) + 1
    expected = [
        (
            request_id,
            item_no,
            seq,
            plain.canonical(document),
            plain.extract_message(document),
        )
        for seq, (request_id, item_no, document) in enumerate(
            plain.polled(data_dir), start=first_seq
        )
    ]
    result = collect_tuples(polling.api_poll_ingest(spark, data_dir, out_dir))
    assert_rows_equal(
        [(*row[:3], canonicalise_json(row[4]), row[5]) for row in result], expected
    )
    assert len(
        {row[3] for row in result} - {row["doc_id"] for row in existing_rows}
    ) == len(result)

    collection_df = stored(spark, out_dir, "position_docs").select(
        "ingest_seq", "doc_id", "doc"
    )
    assert_rows_equal(
        collection_df,
        [tuple(row.values()) for row in existing_rows] + [row[2:5] for row in result],
    )
    outcomes = [
        (row["request_id"], plain.outcome(row)[0])
        for row in read_feed_rows(data_dir, "api_responses")
    ]
    rejects_df = stored(spark, out_dir, "api_responses_rejects").select(
        "request_id", "outcome"
    )
    assert_rows_equal(
        rejects_df, [row for row in outcomes if row[1] not in ("stored", "empty")]
    )


def test_stream_poll_ingest(spark, data_dir):
    expected = [
        (*item_key, plain.canonical(doc), plain.extract_message(doc))
        for *item_key, doc in plain.polled(data_dir)
    ]
    result = collect_tuples(stream_poll_ingest(spark, data_dir, files_per_batch=1))
    assert_rows_equal(
        [(*row[:2], canonicalise_json(row[3]), row[4]) for row in result], expected
    )
    assert len({row[2] for row in result}) == len(result)


def test_api_poll_batched_ingest(spark, data_dir, out_dir):
    expected = [
        (run_id, batch_no, batch[0], batch[-1], len(batch), len(batch) < 25)
        for run_id, run_batches in expected_poller_batches(data_dir).items()
        for batch_no, batch in enumerate(run_batches, start=1)
        if batch
    ]
    assert_rows_equal(
        polling.api_poll_batched_ingest(spark, data_dir, out_dir), expected
    )
    written_rows = collect_tuples(
        stored(spark, out_dir, "batched_docs").select("request_id", "item_no", "doc")
    )
    assert_rows_equal(
        [(*item_key, canonicalise_json(doc)) for *item_key, doc in written_rows],
        [
            (*item_key, plain.canonical(doc))
            for *item_key, doc in plain.polled(data_dir)
        ],
    )


def test_api_to_position_table(spark, data_dir):
    flattened = [
        (*item_key, *plain.flatten(document))
        for *item_key, document in plain.polled(data_dir)
    ]
    result = collect_tuples(polling.api_to_position_table(spark, data_dir))
    assert_rows_equal(
        [row[:2] + row[3:] for row in result],
        [row[:-1] for row in flattened if row[-1] is None],
        tolerance=0,
    )
    assert len({row[2] for row in result}) == len(result)


def test_poll_batches_to_collection(spark, data_dir, out_dir):
    responses = read_feed_rows(data_dir, "api_responses")
    last_request_by_run = dict(
        sorted((row["poll_run_id"], row["request_id"]) for row in responses)
    )
    flush_by_request = {
        request_id: (
            run_id,
            batch_no,
            batch[-1] if len(batch) >= 25 else last_request_by_run[run_id],
        )
        for run_id, run_batches in expected_poller_batches(data_dir).items()
        for batch_no, batch in enumerate(run_batches, start=1)
        for request_id in batch
    }
    ingest_seqs = count(
        max(
            (row["ingest_seq"] for row in read_feed_rows(data_dir, "position_docs")),
            default=0,
        )
        + 1
    )
    expected = [
        (
            request_id,
            item_no,
            *flush_by_request[request_id],
            next(ingest_seqs),
            plain.canonical(document),
        )
        for request_id, item_no, document in sorted(
            plain.polled(data_dir), key=lambda row: flush_by_request[row[0]][2]
        )
    ]
    with stopped_at("api_responses_rejects"):
        polling.poll_batches_to_collection(spark, data_dir, out_dir)
    result = collect_tuples(
        polling.poll_batches_to_collection(spark, data_dir, out_dir)
    )
    assert_rows_equal(
        [(*row[:6], canonicalise_json(row[7])) for row in result], expected
    )
    assert len({row[6] for row in result}) == len(result)


def test_position_import_commit_log(spark, data_dir, out_dir):
    rows = sorted(
        read_feed_rows(data_dir, "position_docs"), key=lambda row: row["ingest_seq"]
    )
    valid_rows = [
        row for row in rows if plain.flatten(plain.parse_json(row["doc"]))[-1] is None
    ]
    ids = set(plain.read_existing_positions(data_dir))
    expected = []
    for batch_no, offset in enumerate(range(0, len(valid_rows), 500), start=1):
        batch, count_before = valid_rows[offset : offset + 500], len(ids)
        ids.update(row["doc_id"] for row in batch)
        batch_stats = batch[0]["ingest_seq"], batch[-1]["ingest_seq"], len(batch)
        expected.append(
            (
                batch_no,
                *batch_stats,
                len(ids) - count_before,
                offset + len(batch),
                len(ids),
            )
        )
    assert_rows_equal(
        imports.position_import_commit_log(spark, data_dir, out_dir), expected
    )
    assert_rows_equal(
        stored(spark, out_dir, "position_rows").drop("ingest_seq"),
        plain.expected_imported_positions(data_dir),
    )


def test_index_lookup_benchmark(spark, data_dir, out_dir):
    expected = []
    for row in plain.documents(data_dir):
        longitude = plain.lookup(row["json"], "iss_position.longitude")
        match_flags = (
            isinstance(longitude, Decimal) and longitude > 170,
            row["json"].get("message") == "estimated",
        )
        expected += [
            (name, "document", row["doc_id"], row["ingest_seq"])
            for name in compress(stores.LOOKUPS, match_flags)
        ]
    for row in read_feed_rows(data_dir, "position_rows"):
        match_flags = not row["longitude"] <= 170, row["message"] > "estimated"
        expected += [
            (name, "relational", row["id"], None)
            for name in compress(stores.LOOKUPS, match_flags)
        ]
    assert_rows_equal(
        stores.index_lookup_benchmark(spark, data_dir, out_dir, runs=1), expected
    )
    assert (
        stored(spark, out_dir, "bench_runs").count()
        == stored(spark, out_dir, "lookup_means").count()
        == 8
    )
    assert not list(Path(out_dir, "benchmark_indexes").rglob("*.parquet"))


def test_index_lookup_benchmark_supports_custom_fields(spark, awkward_dir):
    matches_df = stores.index_lookup_benchmark(
        spark, awkward_dir, path="type", column="id", value="fix", runs=1
    )
    expected = [
        (row["ingest_seq"],)
        for row in plain.documents(awkward_dir)
        if row["json"].get("type") == "fix"
    ]
    assert_rows_equal(
        matches_df.filter("store = 'document'").select("ingest_seq"), expected
    )
    with pytest.raises(ValueError, match="needs a path"):
        stores.index_lookup_benchmark(spark, awkward_dir, path="type")


@pytest.mark.parametrize(
    "job", [position_table.position_table_index, position_table.collection_path_index]
)
def test_index_is_rebuilt_only_when_source_changes(spark, tmp_path, out_dir, job):
    for seq in (1, 2):
        document = (seq, "id", '{"iss_position":{"latitude":1}}')
        row = (str(seq), "", None, 1.0, 1.0)
        feeds_dir = write_feeds(
            tmp_path / "feeds", position_docs=[document], position_rows=[row]
        )
        result_df = job(spark, feeds_dir, out_dir)
        assert result_df.count() == seq
    assert job(spark, feeds_dir, out_dir).inputFiles() == result_df.inputFiles()


def test_preserves_values_that_variant_cannot_round_trip(spark, tmp_path, out_dir):
    preserved_fields = (
        f'"a":[1e999,{"1234567890" * 4},{{"b":9007199254740993e0}}],"\\"],{{":"\\ud800"'
    )
    text = f'{{"sour\\u0063e":{{"x":"}},"}},{preserved_fields}}}'
    feeds_dir = write_single_document_feeds(tmp_path / "feeds", text)
    assert collect_tuples(
        collection.documents_without_field(spark, feeds_dir).select("doc")
    ) == [(f"{{{preserved_fields}}}",)]
    collection.collection_union(spark, feeds_dir, out_dir)
    jobs = (
        collection.collection_json_round_trip,
        polling.api_poll_ingest,
        stream_poll_ingest,
    )
    for result_df in (
        stored(spark, out_dir, "combined_docs"),
        *(job(spark, feeds_dir) for job in jobs),
    ):
        assert {doc.strip() for (doc,) in collect_tuples(result_df.select("doc"))} == {
            text
        }


def test_exceeding_spark_nesting_limit_raises_instead_of_dropping_document(
    spark, tmp_path
):
    def build_nested_json(depth):
        return '{"k":' * depth + "1" + "}" * depth

    feeds_dir = write_single_document_feeds(tmp_path / "deep", build_nested_json(998))
    assert collection.document_path_census(spark, feeds_dir).count() == 998
    assert [
        doc.strip()
        for (doc,) in collect_tuples(
            polling.api_poll_ingest(spark, feeds_dir).select("doc")
        )
    ] == [build_nested_json(998)] * 2
    for name, text in {
        "cut": build_nested_json(5000)[:-1],
        "in a string": '{"k":"' + "[" * 2000 + "]" * 2000,
    }.items():
        assert (
            collection.document_path_census(
                spark, write_single_document_feeds(tmp_path / name, text)
            ).count()
            == 0
        )
    with pytest.raises(Exception, match="nested 1000 deep"):
        positions.flatten_positions(
            spark,
            write_single_document_feeds(tmp_path / "too deep", build_nested_json(1000)),
        ).collect()
