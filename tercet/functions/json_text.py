"""Expressions that split raw JSON while preserving the original text of each value.

A round trip through a variant rounds high-precision numbers and alters some strings, so stored documents are
extracted from the raw text instead. The input must already be validated as well-formed JSON.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tercet.functions.arrays import let, prefix_scan

# Spark's JSON reader rejects deeper nesting.
MAX_DEPTH = 1000

WHITESPACE = " \t\r\n"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NON_BRACKET_PATTERN = rf'[^"\[\]{{}}]++|{STRING_PATTERN}'
# Containers up to this depth match as a single token, which leaves few brackets for depth tracking.
SHALLOW_DEPTH = 4
SHALLOW_CONTAINER_PATTERN = (
    rf"[\[{{](?:{NON_BRACKET_PATTERN}|" * SHALLOW_DEPTH
    + "(?!)"
    + r")*+[\]}]" * SHALLOW_DEPTH
)
TOKEN_PATTERN = rf'(?!\s)(?:[^"\[\]{{}},]++|{STRING_PATTERN}|{SHALLOW_CONTAINER_PATTERN})++|[\[\]{{}},]'
# Safe as a delimiter: valid JSON has no unescaped control characters other than whitespace.
SPLIT_MARKER = "\x01"


def members(text: Column | str) -> Column:
    """Split a JSON array into its raw elements, or an object into its raw ``"key": value`` fields."""

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def mark_split(token: Column, depth: Column) -> Column:
        return F.when((token == ",") & (depth == 0), SPLIT_MARKER).when(
            depth >= 0, token
        )

    body = F.regexp_extract_all(
        F.substr(F.ltrim(text, F.lit(WHITESPACE)), F.lit(2)), F.lit(TOKEN_PATTERN), 0
    )
    marked = let(
        body,
        lambda tokens: F.zip_with(
            tokens, prefix_scan(F.transform(tokens, depth_delta), add), mark_split
        ),
    )
    return F.array_remove(F.split(F.array_join(marked, ""), SPLIT_MARKER), "")


def get_field_text(fields: Column, name: str) -> Column:
    """Return the raw value of field ``name`` from an object's ``members``, or null if absent."""
    matched_field = F.get(F.filter(fields, lambda member: _key(member) == name), 0)
    return F.btrim(
        F.regexp_replace(matched_field, rf"^{STRING_PATTERN}\s*:", ""),
        F.lit(WHITESPACE),
    )


def drop_json_field(text: Column | str, name: str) -> Column:
    """Remove the top-level field ``name`` from a JSON object string."""
    remaining_fields = F.filter(members(text), lambda member: _key(member) != name)
    return F.concat(F.lit("{"), F.array_join(remaining_fields, ","), F.lit("}"))


def exceeds_max_depth(text: Column | str) -> Column:
    """Check whether brackets are balanced but nest at least ``MAX_DEPTH`` deep. The text need not be valid JSON."""
    brackets = F.translate(
        F.regexp_replace(text, f"(?s){NON_BRACKET_PATTERN}?", ""), "{}", "[]"
    )
    nested = F.concat(
        F.lit("["), F.replace(brackets, F.lit("]["), F.lit("],[")), F.lit("]")
    )
    is_balanced = 2 * F.regexp_count(brackets, F.lit(r"\[")) == F.length(brackets)
    return (
        (F.octet_length(text) >= 2 * MAX_DEPTH)
        & is_balanced
        & F.json_array_length(nested).isNull()
    )


def _key(member: Column) -> Column:
    return F.try_parse_json(F.regexp_extract(member, f"^{STRING_PATTERN}", 0)).cast(
        "string"
    )
