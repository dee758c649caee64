"""Queries, profiling and exports for the document collection.

A *document* is a stored row whose text is a well-formed JSON object. Ids are not unique, and documents
are not deduplicated.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.json_text import drop_json_field
from tercet.functions.variants import (
    as_object,
    is_object,
    json_type,
    format_sorted_keys,
    normalise_json_numbers,
)
from tercet.operators.documents import (
    all_of,
    at,
    parse_documents,
    equals,
    greater_than,
    extract_typed_paths,
    with_parsed_json,
)
from tercet.operators.frames import cached, run_concurrently, union_all
from tercet.plans.documents.polling import explode_documents, with_outcome
from tercet.plans.documents.positions import LATITUDE
from tercet.sources.feeds import read_feed
from tercet.sources.json_lines import read_json_lines, write_json_lines
from tercet.sources.tables import publish
from tercet.sources.workspace import resolve_output_folder

# Malformed rows tolerated at either end of the collection before falling back to parsing all of it.
ROW_LIMIT_MARGIN = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection's documents and parse them into the variant column ``json``."""
    return parse_documents(read_feed(spark, data_dir, "position_docs"))


def latest_documents(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most recently inserted documents, newest first and without their ids."""
    latest = _get_top_n_documents(
        read_feed(spark, data_dir, "position_docs"), F.desc("ingest_seq"), count
    )
    sorted_docs = latest.agg(
        F.sort_array(F.collect_list(F.struct("ingest_seq", "doc")), asc=False).alias(
            "rows"
        )
    )
    return sorted_docs.select(F.posexplode("rows.doc")).selectExpr(
        "pos + 1 AS recency_rank", "col AS doc"
    )


def first_documents(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Return the earliest inserted documents, as a sample of the collection."""
    return _get_top_n_documents(
        read_feed(spark, data_dir, "position_docs"), F.asc("ingest_seq"), count
    )


def documents_by_type(
    spark: SparkSession, data_dir: str, path: str = "type"
) -> DataFrame:
    """Count documents by the JSON value of an optional field, most frequent first.

    Missing and null values are grouped as null. Pre-aggregating means each distinct number is normalised only once.
    """
    raw_counts = (
        read_documents(spark, data_dir)
        .groupBy(F.to_json(at(path)).alias("text"))
        .count()
    )
    type_json = F.when(F.col("text") != "null", normalise_json_numbers(F.col("text")))
    counts = (
        raw_counts.withColumn("type_json", type_json)
        .groupBy("type_json")
        .agg(F.sum("count").alias("doc_count"))
    )
    return counts.orderBy(F.desc("doc_count"), "type_json")


def documents_match(
    spark: SparkSession, data_dir: str, filters: Mapping[str, Column] | None = None
) -> DataFrame:
    """List the documents that match each of several named filters, in one pass over the collection."""
    filters = filters or {
        "all": all_of(),
        "station": equals("source.station", "gs-01"),
        "type_number": equals("type", 2),
        "north_fix": all_of(equals("type", "fix"), greater_than(LATITUDE, 0)),
    }
    filter_names = F.explode(
        F.array(*(F.when(condition, name) for name, condition in filters.items()))
    )
    matches = read_documents(spark, data_dir).select(
        filter_names.alias("filter_name"), "ingest_seq", "doc_id"
    )
    return matches.filter("filter_name IS NOT NULL")


def documents_without_field(
    spark: SparkSession, data_dir: str, name: str = "source"
) -> DataFrame:
    """Drop one top-level field from every document, leaving the other fields intact."""
    with_fields = read_documents(spark, data_dir).withColumn(
        "fields", as_object(F.col("json"))
    )
    with_remaining_fields = with_fields.withColumns(
        {
            "had_field": F.map_contains_key("fields", name),
            "rest": F.map_filter("fields", lambda key, _: key != name),
        }
    )
    return with_remaining_fields.select(
        "ingest_seq",
        "had_field",
        format_sorted_keys(F.col("rest")).alias("field_names"),
        F.when(F.col("had_field"), drop_json_field("doc", name))
        .otherwise(F.col("doc"))
        .alias("doc"),
    )


def document_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values and documents per path and JSON type, to expose misspelt keys and mixed types."""
    paths = read_documents(spark, data_dir).select(
        extract_typed_paths(F.col("json"), F.col("doc")).alias("all")
    )
    # Append each document's distinct typed paths to its full list, so neither count needs a distinct aggregation.
    exploded = paths.select(
        F.size("all").alias("length"),
        F.posexplode(F.concat("all", F.array_distinct("all"))),
    )
    counts = exploded.groupBy("col").agg(
        F.expr("count_if(pos < length) AS value_count"),
        F.expr("count_if(pos >= length) AS doc_count"),
    )
    parts = F.split("col", " ", 2)
    return counts.select(
        parts[1].alias("path"), parts[0].alias("json_type"), "value_count", "doc_count"
    )


def collection_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the collection to a new folder of JSON Lines files, then read it back and summarise each document.

    Rows that aren't JSON objects are written to ``export_rejects``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    export_dir = f"{out_dir}/exports/{uuid.uuid4().hex}"
    parsed = with_parsed_json(read_feed(spark, data_dir, "position_docs"), "doc")
    reject_reason = F.when(~is_object(F.col("json")), "not_object")
    with cached(
        parsed.withColumn("reject_reason", reject_reason).drop("json")
    ) as validated:
        run_concurrently(
            spark,
            lambda: write_json_lines(
                validated.filter("reject_reason IS NULL"), export_dir
            ),
            lambda: publish(
                validated.filter("reject_reason IS NOT NULL"),
                f"{out_dir}/export_rejects",
            ),
        )
    return read_json_lines(spark, export_dir).select(
        "ingest_seq",
        "doc_id",
        F.size(as_object(F.col("json"))).alias("field_count"),
        F.coalesce(json_type(at(LATITUDE)), F.lit("missing")).alias("latitude_type"),
        "doc",
    )


def collection_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the union of stored and newly polled documents, keeping duplicates, and count each shape by origin.

    A document's shape is the sorted list of its top-level keys.
    """
    stored = read_documents(spark, data_dir).withColumn("origin", F.lit("stored"))
    polled = explode_documents(
        with_outcome(read_feed(spark, data_dir, "api_responses"))
    )
    combined = union_all(
        [
            stored,
            polled.withColumns(
                {"origin": F.lit("polled"), "json": F.parse_json("doc")}
            ),
        ]
    )
    with_shape = combined.withColumn(
        "shape", format_sorted_keys(as_object(F.col("json")))
    ).drop("json")
    return (
        publish(with_shape, f"{resolve_output_folder(spark, out_dir)}/combined_docs")
        .groupBy("shape")
        .agg(
            *(
                F.count_if(F.col("origin") == origin).alias(f"{origin}_count")
                for origin in ("stored", "polled")
            )
        )
    )


def _get_top_n_documents(collection: DataFrame, order: Column, count: int) -> DataFrame:
    """Return the first ``count`` documents in the given ``ingest_seq`` order.

    Candidate rows are selected by sequence number alone. The rest of the collection is parsed only if
    too few candidates are valid documents.
    """
    candidates = (
        collection.select("ingest_seq").orderBy(order).limit(count + ROW_LIMIT_MARGIN)
    )
    bounds = candidates.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    documents = parse_documents(collection.filter(F.col("ingest_seq").between(*bounds)))
    if documents.count() < count:
        documents = parse_documents(collection)
    return documents.drop("json").orderBy(order).limit(count)
