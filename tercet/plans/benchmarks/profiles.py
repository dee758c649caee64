"""Row counts and storage sizes for each store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.text import size_text, format_two_decimals
from tercet.functions.variants import is_object
from tercet.operators.documents import with_parsed_json
from tercet.operators.frames import union_all
from tercet.sources.feeds import list_feed_files, read_feed

RELATIONAL_TABLES = (
    "position_rows",
    "students",
    "courses",
    "enrolments",
    "connection_logs",
)


def collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the collection's valid and malformed row counts, and the mean and total size of its documents."""
    parsed = with_parsed_json(read_feed(spark, data_dir, "position_docs"), "doc")
    sizes = parsed.select(
        F.when(is_object(F.col("json")), F.octet_length("doc")).alias("bytes")
    )
    totals = sizes.selectExpr(
        "count(bytes) AS doc_count",
        "count_if(bytes IS NULL) AS unreadable_count",
        "coalesce(sum(bytes), 0) AS total_bytes",
        "coalesce(avg(bytes), 0) AS mean_bytes",
    )
    return totals.withColumn(
        "size_text", format_two_decimals(F.col("total_bytes") / 2**20, " MB")
    )


def table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RELATIONAL_TABLES
) -> DataFrame:
    """Report each relational table's row count and total data file size, in bytes and human-readable units."""
    profiles = union_all(
        read_feed(spark, data_dir, name)
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        .withColumn(
            "size_bytes",
            list_feed_files(spark, data_dir, name)
            .selectExpr("coalesce(sum(length), 0)")
            .scalar(),
        )
        for name in tables
    )
    return profiles.withColumn("size_text", size_text(F.col("size_bytes")))
