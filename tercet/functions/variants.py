"""Strictly typed accessors for JSON values in ``variant`` columns.

Spark's built-in casts coerce "12.5" and true to numbers and any value to a string; these functions don't.
SQL null represents a missing value and is distinct from JSON null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first three letters of Spark's variant type name to the JSON type.
JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}

# Tokenises compact JSON into strings, numbers and the text between them.
JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E-]*+|[^"0-9-]++'
# The pattern matches doubles as Spark serialises them; the format is wide enough for every digit of a double.
JSON_DOUBLE_PATTERN = r"^-?[0-9]+\.(?:0|[0-9]+E-?[0-9]+)\z"
PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def field(value: Column, path: str) -> Column:
    """Return the value at a dotted path of object keys, or null if absent. Arrays are not traversed."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in path.split(".")), "variant"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_names = F.str_to_map(
        F.lit(",".join(f"{prefix}:{name}" for prefix, name in JSON_TYPES.items()))
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 3))


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Unlike ``json_type``, this does not traverse nested values."""
    return value.try_cast("struct<_: variant>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for other types."""
    return F.when(json_type(value) == "string", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def as_object(value: Column) -> Column:
    """Return a JSON object as a map, or null for other types."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return value.try_cast("array<variant>")


def format_sorted_keys(fields: Column) -> Column:
    """Return a map's keys as a comma-separated string, sorted by code point."""
    return F.array_join(F.sort_array(F.map_keys(fields)), ",")


def normalise_json_numbers(json_text: Column) -> Column:
    """Rewrite each number in ``to_json`` output in its shortest plain decimal form, e.g. 2e0 becomes 2."""

    def normalise(token: Column) -> Column:
        without_negative_zero = token.try_cast("double") + 0.0
        formatted = F.call_function(
            "format_number", without_negative_zero, F.lit(PLAIN_DECIMAL_FORMAT)
        )
        return F.when(token.rlike(JSON_DOUBLE_PATTERN), formatted).otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(json_text, F.lit(JSON_TOKEN_PATTERN), 0), normalise
        ),
        "",
    )
