"""Validate position documents and flatten them into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.numbers import is_finite, parse_decimal
from tercet.functions.variants import as_string, is_object
from tercet.operators.documents import at, with_parsed_json, with_parsed_timestamp
from tercet.operators.frames import with_column_no_pushdown
from tercet.operators.loading import deduplicate_by_key
from tercet.sources.feeds import read_feed

# JSON paths of the fields in a position document.
POSITION = "iss_position"
LATITUDE = "iss_position.latitude"
LONGITUDE = "iss_position.longitude"
MESSAGE = "message"
TIME = "timestamp"

MAX_MESSAGE_LENGTH = 255
VALUE_COLUMNS = ("message", "ts", "latitude", "longitude")


def flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored document into a typed position row, with a ``reject_reason`` if it is invalid."""
    return flatten(
        with_parsed_json(read_feed(spark, data_dir, "position_docs"), "doc")
    ).drop("doc")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document's timestamp to UTC from epoch seconds, epoch milliseconds or an ISO string."""
    parsed_docs = with_parsed_json(read_feed(spark, data_dir, "position_docs"), "doc")
    return with_parsed_timestamp(parsed_docs, "ts", at(TIME)).select("ingest_seq", "ts")


def flatten(parsed_docs: DataFrame) -> DataFrame:
    """Extract typed position columns from ``json``. Invalid rows get nulls and the first matching ``reject_reason``.

    ``doc_id`` is renamed to ``id`` and other columns pass through. Only a missing coordinate defaults to 0; a null
    or unparseable one rejects the document. An unparseable timestamp is loaded as null.
    """
    passthrough_columns = [
        "id" if name == "doc_id" else name
        for name in parsed_docs.columns
        if name != "json"
    ]
    paths = {
        "_position": POSITION,
        "_time": TIME,
        "message": MESSAGE,
        "latitude": LATITUDE,
        "longitude": LONGITUDE,
    }
    raw_fields = parsed_docs.withColumnRenamed("doc_id", "id").withColumns(
        {name: at(path) for name, path in paths.items()}
    )
    typed_fields = with_parsed_timestamp(raw_fields, "ts", F.col("_time")).withColumns(
        {
            "message": as_string(F.col("message")),
            "latitude": _parse_coordinate(F.col("latitude")),
            "longitude": _parse_coordinate(F.col("longitude")),
        }
    )
    has_coordinates = (is_finite("latitude") & is_finite("longitude")).eqNullSafe(True)
    reject_reason = (
        F.when(~is_object(F.col("json")), "not_object")
        .when(F.isnotnull("_position") & ~is_object(F.col("_position")), "bad_position")
        .when(~has_coordinates, "bad_coordinate")
        .when(F.isnull("message"), "bad_message")
        .when(F.length("message") > MAX_MESSAGE_LENGTH, "long_message")
    )
    value_exprs = (
        F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
        for name in VALUE_COLUMNS
    )
    return with_column_no_pushdown(typed_fields, "reject_reason", reject_reason).select(
        *passthrough_columns, *value_exprs, "reject_reason"
    )


def get_first_valid_positions(flattened: DataFrame) -> DataFrame:
    """Deduplicate valid positions by id, keeping the row with the lowest ``ingest_seq``."""
    valid_positions = flattened.filter("reject_reason IS NULL").drop(
        "doc", "reject_reason"
    )
    return deduplicate_by_key(valid_positions, ["id"], "ingest_seq")


def _parse_coordinate(value: Column) -> Column:
    """Parse a JSON number or numeric string, returning 0 if the value is missing and null if it is invalid.

    Casting to string first is safe because no other JSON value renders as a decimal number.
    """
    return F.when(value.isNull(), 0.0).otherwise(
        parse_decimal(value.try_cast("string"))
    )
