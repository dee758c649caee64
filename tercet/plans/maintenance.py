"""Table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from tercet.sources.tables import TARGET_FILE_BYTES, Table, open_table

REPORT_SCHEMA = "files_before long, bytes_before long, files_after long, bytes_after long, folders_left long"


def compact_table(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the table at ``data_dir``, and report its file count and size before and after."""
    return compact_and_report(open_table(spark, data_dir), file_bytes)


def compact_and_report(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a table in a single commit without changing its data, and delete superseded files written by this run.

    Files from earlier runs are never deleted. ``folders_left`` counts the folders listed by ``Table.unused_folders``.
    """
    size_before = table.size()
    table.compact(file_bytes)
    table.remove_superseded()
    return table.spark.createDataFrame(
        [(*size_before, *table.size(), len(table.unused_folders()))], REPORT_SCHEMA
    )
