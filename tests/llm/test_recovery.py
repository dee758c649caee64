"""Fault tolerance tests for task retries and lost shuffle files."""

import pytest
from pyspark.sql import functions as F

from tercet.llm import jobs
from tercet.llm.corpus import settle
from tercet.llm.storage import resolve_uri, new_file, open_file
from tests.support import assert_rows_equal, job_name, losing_shuffles, collect_tuples


def test_file_write_is_atomic_and_retry_overwrites(spark, tmp_path):
    dir_uri = resolve_uri(spark, str(tmp_path / "with space"))
    with pytest.raises(OSError, match="lost"), new_file(dir_uri, "part") as file:
        file.write(b"half")
        raise OSError("lost")
    assert not (tmp_path / "with space" / "part").exists()
    for content in (b"first attempt", b"second"):
        with new_file(dir_uri, "part") as file:
            file.write(content)
    with open_file(dir_uri, "part") as file:
        assert file.read() == b"second"


def test_materialised_rows_survive_shuffle_cleanup_and_source_is_recomputable(spark):
    counts_df = spark.range(0, 90, 1, 4).groupBy(F.col("id") % 3).count()
    materialised_df = settle(counts_df)
    for df in (materialised_df, counts_df):
        assert_rows_equal(df, [(0, 30), (1, 30), (2, 30)])


@pytest.mark.parametrize(
    "job",
    [
        jobs.page_archive_round_trip,
        jobs.token_store_round_trip,
        jobs.simhash_components,
        jobs.source_mix,
    ],
    ids=job_name,
)
def test_job_results_are_unchanged_by_shuffle_loss(
    spark, like_a_cluster, sample_dir, job
):
    expected = collect_tuples(job(spark, sample_dir))
    with losing_shuffles(spark):
        assert_rows_equal(job(spark, sample_dir), expected)
