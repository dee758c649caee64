"""Parse, filter and profile schemaless JSON using only JVM-native expressions."""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.functions.json_text import MAX_DEPTH, exceeds_max_depth
from tercet.functions.times import (
    MIN_EPOCH_MICROS,
    MAX_EPOCH_MICROS,
    MICROS_PER_SECOND,
    add_micros,
    timestamp_ntz_literal,
)
from tercet.functions.variants import (
    as_array,
    as_number,
    as_object,
    as_string,
    field,
    is_object,
    json_type,
)
from tercet.operators.frames import with_column_no_pushdown
from tercet.operators.ordering import limit_by_key
from tercet.operators.sizing import repartition_if_small

# Epoch values above this threshold are treated as milliseconds, all others as seconds.
EPOCH_MILLIS_THRESHOLD = 10**12

# Supported timestamp formats in JSON strings: epoch, compact ISO 8601 and extended ISO 8601.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
COMPACT_TIME_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_TIME_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{HOUR_MINUTE_PATTERN})?)?\z"
ZONE_SUFFIX_PATTERN = r"(?:Z|([+-]\d\d:\d\d))\z"


def with_parsed_json(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a variant column ``json``, which is null unless the text is a single valid JSON value.

    Objects with duplicate keys are invalid. ``try_parse_json`` ignores trailing content, so the text is wrapped in
    an array with its own hash as a sentinel, which must parse as the second element. Text nested too deeply for
    Spark to parse fails the job, since treating it as malformed would silently drop a document.
    """
    sentinel = F.xxhash64(text_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    depth_error = F.raise_error(
        F.concat(
            F.lit(f"JSON nested {MAX_DEPTH} deep can't be read: "),
            F.left(text_col, F.lit(80)),
        )
    )
    value = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant")).when(
        exceeds_max_depth(text_col), depth_error
    )
    return with_column_no_pushdown(
        repartition_if_small(df).withColumn("_sealed", wrapped), "json", value
    ).drop("_sealed")


def parse_documents(collection_df: DataFrame) -> DataFrame:
    """Parse ``doc`` into a ``json`` column and keep only the rows that contain a valid JSON object."""
    return with_parsed_json(collection_df, "doc").filter(is_object(F.col("json")))


def at(path: str) -> Column:
    """Return the value at a dotted path in the ``json`` column."""
    return field(F.col("json"), path)


def equals(path: str, value: str | float | bool) -> Column:
    """Check whether the value at ``path`` equals ``value`` and has the same JSON type; 2 equals 2.0, but not "2"."""
    return _cast_like(value, at(path)) == value


def greater_than(path: str, bound: str | float) -> Column:
    """Check whether the value at ``path`` has the same JSON type as ``bound`` and is strictly greater."""
    return _cast_like(bound, at(path)) > bound


def less_than(path: str, bound: str | float) -> Column:
    """Check whether the value at ``path`` has the same JSON type as ``bound`` and is strictly less."""
    return _cast_like(bound, at(path)) < bound


def all_of(*predicates: Column) -> Column:
    """Combine predicates with AND. With no predicates, every document matches."""
    return reduce(lambda left, right: left & right, predicates, F.lit(True))


def filter_documents(
    documents_df: DataFrame, condition: Column | str | None, limit: int = 0
) -> DataFrame:
    """Filter documents and keep the first ``limit`` matches by insertion order, or all matches if ``limit`` is 0.

    ``condition`` is a Column or SQL expression over ``json``. An invalid condition raises before any job runs. Rows
    that aren't JSON objects don't count towards the limit.
    """
    try:
        matched_df = (
            documents_df if condition is None else documents_df.filter(condition)
        )
    except AnalysisException as error:
        raise ValueError(f"unreadable document filter: {error.getMessage()}") from error
    return (
        limit_by_key(matched_df.filter(is_object(F.col("json"))), "ingest_seq", limit)
        if limit
        else matched_df
    )


def with_parsed_timestamp(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a UTC ``timestamp_ntz`` parsed from a JSON value, or null if it is invalid or outside the years 1 to 9999.

    Numbers and integer strings are epoch seconds, or milliseconds above 1e12. Other strings are ISO 8601
    dates or date-times. Each stage is its own projection, so nothing is parsed twice.
    """
    text, epoch, iso, micros = map(F.col, ("_text", "_epoch", "_iso", "_micros"))
    is_epoch = text.rlike(INTEGER_PATTERN) | (json_type(value) == "number")
    extended_iso = F.regexp_replace(text, COMPACT_TIME_PATTERN, "$1-$2-$3T$4:$5:$6")
    epoch_micros = F.when(epoch > EPOCH_MILLIS_THRESHOLD, epoch * 1000).otherwise(
        epoch * MICROS_PER_SECOND
    )
    offset = F.when(
        iso.rlike(r"[+-]\d\d:\d\d\z"), F.regexp_extract(iso, ZONE_SUFFIX_PATTERN, 1)
    ).otherwise("00:00")
    local_time = F.regexp_replace(iso, ZONE_SUFFIX_PATTERN, "").try_cast(
        "timestamp_ntz"
    )
    stages = [
        {"_text": value.try_cast("string")},
        {"_epoch": F.when(is_epoch, text.try_cast("decimal(30, 14)"))},
        {
            "_iso": F.when(
                epoch.isNull(), F.regexp_extract(extended_iso, ISO_TIME_PATTERN, 0)
            )
        },
        {
            "_micros": F.round(epoch_micros).try_cast("bigint"),
            "_utc": local_time - offset.cast("interval hour to minute"),
        },
    ]
    from_epoch = F.when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS),
        add_micros(timestamp_ntz_literal("1970-01-01"), micros),
    )
    from_iso = F.when(F.year("_utc").between(1, 9999), F.col("_utc"))
    staged_df = reduce(lambda acc, stage: acc.withColumns(stage), stages, df)
    return staged_df.select(
        *df.columns, F.coalesce(from_epoch, from_iso).alias(output_col)
    )


def extract_typed_paths(value: Column, json_text: Column) -> Column:
    """Return '<JSON type> <path>' for every value below the document root, e.g. 'string $.tags[].label'.

    Each document is traversed breadth-first within its own row, so nesting needs no extra pass or shuffle.
    The number of opening brackets in ``json_text``, the raw document, is an upper bound on its depth.
    """

    def make_node(path: Column, item: Column) -> Column:
        return F.struct(path.alias("path"), item.alias("item"))

    def get_children(parent: Column) -> Column:
        path, item = parent["path"], parent["item"]
        fields = F.transform(
            F.map_entries(as_object(item)),
            lambda entry: make_node(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        elements = F.transform(
            as_array(item),
            lambda element: make_node(F.concat(path, F.lit("[]")), element),
        )
        return F.coalesce(fields, elements, F.array())

    def format_typed_path(child: Column) -> Column:
        type_name = F.when(is_object(child["item"]), "object").otherwise(
            json_type(child["item"])
        )
        return F.concat_ws(" ", type_name, child["path"])

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        next_state = F.struct(
            F.flatten(F.transform(level, get_children)).alias("level"),
            F.concat(state["seen"], F.transform(level, format_typed_path)).alias(
                "seen"
            ),
        )
        return F.when(F.size(level) > 0, next_state).otherwise(state)

    initial_state = F.struct(
        get_children(make_node(F.lit("$"), value)), F.array()
    ).cast(
        "struct<level: array<struct<path: string, item: variant>>, seen: array<string>>"
    )
    depth_bound = F.least(F.regexp_count(json_text, F.lit(r"[\[{]")), F.lit(MAX_DEPTH))
    return F.aggregate(
        F.array_repeat(F.lit(0), depth_bound),
        initial_state,
        visit_level,
        lambda state: state["seen"],
    )


def _cast_like(literal: str | float | bool, value: Column) -> Column:
    if isinstance(literal, bool):
        return F.when(json_type(value) == "boolean", value.try_cast("boolean"))
    if isinstance(literal, int | float):
        return as_number(value)
    if isinstance(literal, str):
        return as_string(value)
    raise TypeError(
        f"documents can be compared with strings, numbers and booleans, not {literal!r}"
    )
