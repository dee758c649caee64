"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_tables
from tests.llm.test_mixing import reference_targets
from tests.llm.test_sanitise import base_spans
from tests.llm.test_simhash import reference_groups
from tests.support import read_feed_rows


def collect_stage_outputs(spark, data_dir, out_dir):
    """Run the pipeline and return the input rows followed by each stage's written output."""
    corpus_pipeline.run(spark, data_dir, str(out_dir))
    stages = (
        pq.read_table(out_dir / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    return [read_feed_rows(data_dir, "documents"), *stages]


def index_by_doc_id(rows):
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    return collect_stage_outputs(spark, sample_dir, tmp_path_factory.mktemp("pipeline"))


def test_classifier_retains_high_quality_documents_unchanged(stages, sample_dir):
    raw = index_by_doc_id(stages[0])
    retained = index_by_doc_id(stages[1])
    assert all(row == raw[doc_id] for doc_id, row in retained.items())
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained)
        for row in read_feed_rows(sample_dir, "labels")
    )
    assert confusion_matrix[1, True] > 19 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_deduplication_keeps_one_document_per_group(stages):
    before = index_by_doc_id(stages[1])
    roots = {
        root
        for *_, root in reference_groups(
            {doc_id: row["text"] for doc_id, row in before.items()}
        )
    }
    assert len(stages[2]) == len(roots) < len(before)
    assert index_by_doc_id(stages[2]) == {root: before[root] for root in roots}


def test_redacts_pii_and_leaves_clean_documents_unchanged(stages):
    before = index_by_doc_id(stages[2])
    after = index_by_doc_id(stages[3])
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert changed_ids and changed_ids == {
        doc_id for doc_id, row in before.items() if base_spans(row["text"])
    }
    assert not any(base_spans(row["text"]) for row in after.values())
    assert all(
        after[doc_id]["n_chars"] == len(after[doc_id]["text"]) for doc_id in changed_ids
    )


def test_mix_approximates_target_size_for_each_source(stages):
    before = index_by_doc_id(stages[3])
    word_counts = [Counter(), Counter()]
    for counts, rows in zip(word_counts, stages[3:5], strict=True):
        for row in rows:
            assert row == before[row["doc_id"]]
            counts[row["source"]] += len(row["text"].encode().split())
    for source, target in reference_targets(word_counts[0]).items():
        max_doc_words = max(
            len(row["text"].split())
            for row in before.values()
            if row["source"] == source
        )
        assert abs(word_counts[1][source] - target) <= max_doc_words


def test_encodes_every_mixed_row_including_duplicates(stages, tokenizer):
    expected = [
        (row["doc_id"], tokenizer.encode(row["text"], add_special_tokens=False).ids)
        for row in stages[4]
    ]
    assert sorted((row["doc_id"], row["ids"]) for row in stages[5]) == sorted(expected)


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    extra_columns = dict.fromkeys(("score", "key", "spans", "mix", "ids"), "extra")
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "write to someone@a.example"]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": "only",
            "n_chars": 1,
            **extra_columns,
        }
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[3], dict.fromkeys(docs[0]) | {"text": "nothing else is known"}]
    data_dir = write_tables(
        tmp_path / "in", documents=docs, labels=[{"doc_id": 3, "quality": 1}]
    )
    _, classified, deduplicated, sanitised, mixed, encoded = collect_stage_outputs(
        spark, data_dir, tmp_path / "out"
    )
    assert [len(classified), len(deduplicated), len(sanitised)] == [
        len(docs),
        len(docs) - 3,
        len(docs) - 3,
    ]
    assert docs[-3] | {"text": "write to [EMAIL]", "n_chars": 16} in sanitised
    assert all(row in sanitised for row in mixed) and mixed.count(docs[-1]) == 3
    assert len(encoded) == len(mixed)


def test_empty_input_produces_empty_stage_outputs(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert collect_stage_outputs(spark, str(tmp_path), tmp_path / "out") == [[]] * 6
