"""Read and write document collections as JSON Lines. Values keep their raw text and are never reserialised."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.json_text import members, get_field_text, drop_json_field
from tercet.functions.variants import as_string, field, json_type
from tercet.operators.documents import with_parsed_json
from tercet.operators.frames import with_column_no_pushdown
from tercet.operators.ordering import with_global_row_number


def to_single_line(text: Column | str) -> Column:
    """Replace line breaks with spaces. This is safe for valid JSON, where they only occur outside strings."""
    return F.regexp_replace(text, r"[\r\n]", " ")


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Write ``{"_id": ..., "ingest_seq": ..., "doc": ...}`` per document. The folder must not already exist."""
    envelope = F.to_json(F.struct(F.col("doc_id").alias("_id"), "ingest_seq"))
    prefix = F.left(envelope, F.length(envelope) - 1)
    documents.select(
        F.concat(prefix, F.lit(',"doc":'), to_single_line("doc"), F.lit("}"))
    ).write.text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_json_lines`` output as collection rows, with a schemaless variant column ``json``."""
    fields = F.col("fields")
    lines = with_column_no_pushdown(
        spark.read.text(path), "fields", members("value")
    ).select(
        get_field_text(fields, "ingest_seq").cast("bigint").alias("ingest_seq"),
        F.parse_json(get_field_text(fields, "_id")).cast("string").alias("doc_id"),
        get_field_text(fields, "doc").alias("doc"),
    )
    return with_parsed_json(lines, "doc")


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line of a document database dump as ``doc``, with its parsed ``json`` and ``doc_id``.

    ``doc_id`` is the text of a string or number at ``_id``, or of a string at ``_id.$oid``. Otherwise it is null.
    """
    lines = with_parsed_json(
        spark.read.text(path).toDF("doc").filter(F.col("doc").rlike(r"\S")), "doc"
    )
    raw_id = field(F.col("json"), "_id")
    numeric_id = F.when(
        json_type(raw_id) == "number", get_field_text(members("doc"), "_id")
    )
    return lines.withColumn(
        "doc_id",
        F.coalesce(as_string(field(raw_id, "$oid")), as_string(raw_id), numeric_id),
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as collection rows. A line without a usable id fails the job.

    ObjectIds increase over time, so id order is used as a proxy for insertion order.
    """
    doc_id = F.coalesce(
        "doc_id",
        F.raise_error(F.concat(F.lit("no usable _id in "), F.left("doc", F.lit(80)))),
    )
    documents = read_dump_lines(spark, path).select(
        doc_id.alias("doc_id"), drop_json_field("doc", "_id").alias("doc")
    )
    return with_global_row_number(documents, ["doc_id"], "ingest_seq").select(
        "ingest_seq", "doc_id", "doc"
    )
