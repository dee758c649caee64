"""Tests for table storage, load operators, and shared folder configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tercet.operators.loading import (
    compute_idempotency_token,
    split_by_hash,
    insert_if_absent,
    replace_where,
    read_merge_candidates,
    upsert,
)
from tercet.plans.maintenance import compact_table, compact_and_report
from tercet.sources import tables
from tercet.sources.tables import Table, open_table
from tercet.sources.workspace import get_shared_folder
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    stopped_at,
    collect_tuples,
)

SCHEMA = "key bigint, amount bigint, part int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture(params=[None, "part"])
def table(spark, out_dir, request):
    return Table(spark, out_dir, SCHEMA, partition_by=request.param)


def test_create_applies_schema_and_is_noop_if_table_exists(spark, table, rows):
    assert not table.exists()
    assert table.create().read().dtypes == [
        ("key", "bigint"),
        ("amount", "bigint"),
        ("part", "int"),
    ]
    assert table.create(rows((1, 1, 1))).read().count() == 0
    assert open_table(spark, table.path).schema == table.schema


def test_append_replace_and_drop(spark, table, rows):
    table.append(rows((1, 1, 1)))
    assert_rows_equal(table.append(rows((2, 2, 2))), [(2, 2, 2)])
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.lit(9)))
    assert_rows_equal(open_table(spark, table.path).read(), [(1, 9, 1), (2, 9, 2)])
    assert_rows_equal(snapshot_df, [(1, 1, 1), (2, 2, 2)])

    table.drop()
    table.drop()
    with pytest.raises(FileNotFoundError):
        open_table(spark, table.path)
    assert Table(spark, table.path, "other string").create().read().count() == 0


def test_uncommitted_writes_are_not_visible(spark, table, rows):
    table.append(rows((1, 1, 1)))
    amount_expr = "IF(id = 99, raise_error('lost'), id) AS amount"
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS key", amount_expr, "1 AS part"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    with stopped_at("out"):
        table.append(rows((2, 2, 2)))
    assert_rows_equal(open_table(spark, table.path).read(), [(1, 1, 1)])


def test_append_skips_duplicate_idempotency_token_after_compaction(table, rows):
    table.append(rows((1, 1, 1)), "first")
    table.compact()
    assert table.append(rows((1, 1, 1)), "first").count() == 0
    table.append(rows((1, 1, 1)), "second")
    assert table.read().count() == 2


def test_compaction_of_reopened_table_uses_stored_sort_order(spark, out_dir, rows):
    table = Table(spark, out_dir, SCHEMA, "part", sort_by=["amount"])
    for amount in (2, 3, 1):
        table.append(rows((0, amount, 1)))
    open_table(spark, out_dir).compact()
    assert len(table.read().inputFiles()) == 1
    assert collect_tuples(table.read().select("amount")) == [(1,), (2,), (3,)]


def test_unused_folders_are_listed_but_not_deleted(table, rows):
    table.append(rows((1, 1, 1)))
    table.replace(rows((2, 2, 2)))
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder).is_dir()
    assert not any(unused_folder in file for file in table.read().inputFiles())


def test_schema_mismatch_raises_until_table_is_recreated(spark, table):
    mismatched_table = Table(spark, table.path, "id string")
    table.create()
    with pytest.raises(ValueError, match="holds"):
        Table(spark, table.path, "id string").read()
    mismatched_table.recreate(spark.range(1))
    assert_rows_equal(open_table(spark, table.path).read(), [("0",)])


def test_concurrent_write_conflict_fails_without_data_loss(
    spark, table, rows, monkeypatch
):
    write_files = table._write_files

    def write_after_concurrent_commit(df):
        Table(spark, table.path, SCHEMA, table.partition_by).append(rows((1, 1, 1)))
        return write_files(df)

    monkeypatch.setattr(table, "_write_files", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows((2, 2, 2)))
    assert_rows_equal(table.read(), [(1, 1, 1)])


def test_insert_if_absent_does_not_update_existing_rows(table, rows, like_a_cluster):
    insert_if_absent(table, rows((1, 1, 1), (None, 5, 1)), ["key"])
    assert_rows_equal(
        insert_if_absent(table, rows((1, 7, 1), (None, 7, 1), (2, 2, 2)), ["key"]),
        [(2, 2, 2)],
    )
    assert_rows_equal(table.read(), [(1, 1, 1), (None, 5, 1), (2, 2, 2)])


def test_small_upsert_avoids_full_table_shuffle_and_rewrite(spark, table, rows):
    table.append(
        spark.range(0, 80_000, 1, 8).selectExpr(
            "id AS key", "5 AS amount", "id DIV 10000 AS part"
        )
    )
    files = set(table.read().inputFiles())
    batch_df = rows((3, 9, 0), (20_000, 1, 2), (-1, 1, -3)).cache()
    plan = get_physical_plan(read_merge_candidates(table, batch_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "LessThanOrEqual(key,20000)" in plan
    for _ in range(2):
        upsert(table, batch_df, ["key"], "offered.amount > stored.amount")
        assert len(files) == 8 and len(files - set(table.read().inputFiles())) == 1
        assert_rows_equal(table.read().filter("amount <> 5"), [(3, 9, 0), (-1, 1, -3)])
        assert table.read().count() == 80_001


def test_merge_on_read_table_aggregates_appended_rows(spark, out_dir, rows):
    table = Table(
        spark, out_dir, SCHEMA, fold={"amount": "sum(amount)", "part": "max(part)"}
    )
    files = table.append(rows((1, 1, 1), (1, 3, 2), (None, 2, 2))).inputFiles()
    table.append(rows((1, 5, 0), (None, 1, 7)))
    assert set(files) < set(table.read().inputFiles())
    assert_rows_equal(open_table(spark, out_dir).read(), [(1, 9, 2), (None, 3, 7)])
    table.compact()
    assert "Exchange" not in get_physical_plan(table.read())
    assert_rows_equal(table.read(), [(1, 9, 2), (None, 3, 7)])


def test_auto_compaction_bounds_folder_count(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_COMPACTION", 4)
    monkeypatch.setattr(tables, "GRACE_S", 0)
    for batch_id in range(10):
        table.append(rows((batch_id, 1, 1)).coalesce(1), f"stream/{batch_id}")
        assert len(table.paths()) <= 3 and len(table.unused_folders()) <= 4
    assert table.append(rows((9, 1, 1)), "stream/9").count() == 0
    assert_rows_equal(table.read(), [(batch_id, 1, 1) for batch_id in range(10)])


def test_compaction_skips_large_files_and_deletes_only_files_from_current_run(
    spark, table, rows
):
    (large_file,) = table.append(
        spark.range(0, 20_000, 1, 1).selectExpr("hash(id) AS key", "1 AS part")
    ).inputFiles()
    (other_run_file,) = (
        open_table(spark, table.path).append(rows((1, 1, 1)).coalesce(1)).inputFiles()
    )
    (current_run_file,) = table.append(rows((1, 1, 1)).coalesce(1)).inputFiles()
    expected = collect_tuples(table.read())
    report = compact_and_report(table, file_bytes=50_000).first()
    assert (report.files_before, report.files_after, report.folders_left) == (3, 2, 1)
    assert large_file in table.read().inputFiles()
    assert [
        Path(file.removeprefix("file://")).exists()
        for file in (other_run_file, current_run_file)
    ] == [True, False]
    with stopped_at("out"):
        compact_table(spark, table.path)
    assert_rows_equal(table.read(), expected)
    assert compact_table(spark, table.path).first().files_after == 1
    assert_rows_equal(table.read(), expected)


def test_replace_where_can_empty_a_partition(spark, out_dir, rows):
    table = Table(spark, out_dir, SCHEMA, "part").create(
        rows((1, 1, 1), (5, 1, 1), (None, 1, 1), (6, 1, 2))
    )
    replace_where(table, rows((2, 0, 1), (7, 0, 3)), F.col("key") >= 5)
    assert_rows_equal(table.read(), [(1, 1, 1), (None, 1, 1), (7, 0, 3)])


def test_split_by_hash_assigns_each_row_to_exactly_one_batch(rows):
    values = [(key, None, 1) for key in (None, *range(30))]
    first, second, third = split_by_hash(rows(*values), 3, "key")
    assert_rows_equal(first.union(second).union(third), values)


def test_idempotency_token_depends_on_content_not_row_order(rows):
    row_a, row_b = (1, None, 1), (None, 1, 1)
    assert compute_idempotency_token(rows(row_a, row_b)) == compute_idempotency_token(
        rows(row_b, row_a)
    )
    assert compute_idempotency_token(rows(row_a, row_a)) != compute_idempotency_token(
        rows(row_b, row_b)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
