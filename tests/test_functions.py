"""Tests for column functions: worked examples and property-based comparisons with Python."""

import json
from datetime import datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tercet.functions.draws import unique_random_micros, scale_and_round, word_at
from tercet.functions.numbers import ceil_div, floor_div, ieee_divide
from tercet.functions.text import size_text, format_two_decimals
from tercet.operators.documents import (
    at,
    equals,
    greater_than,
    less_than,
    extract_typed_paths,
    with_parsed_json,
    with_parsed_timestamp,
)
from tests import brute_force as plain
from tests.support import assert_rows_equal, collect_tuples

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column(spark, schema, values, column):
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [result for (result,) in collect_tuples(df.select(column))]


def parsed(spark, json_strings):
    return with_parsed_json(
        spark.createDataFrame([(text,) for text in json_strings], "doc string"), "doc"
    )


def test_division_by_zero_follows_ieee(spark):
    pairs = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (1.0, 4.0), (None, 0.0)]
    result = evaluate_column(
        spark, "a double, b double", pairs, ieee_divide(F.col("a"), F.col("b"))
    )
    assert_rows_equal([tuple(result)], [(inf, -inf, nan, 0.25, None)])


def test_integer_division_is_exact(spark):
    values = [-8, -7, -1, 0, 1, 7, 2**62 + 1]
    assert evaluate_column(spark, "n bigint", values, floor_div(F.col("n"), 7)) == [
        value // 7 for value in values
    ]
    assert evaluate_column(spark, "n bigint", values, ceil_div(F.col("n"), 7)) == [
        -(-value // 7) for value in values
    ]


def test_size_text(spark):
    cases = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_752: "11 kB",
        10_240 * 1024 - 513: "10239 kB",
        10_240 * 1024 - 512: "10 MB",
        100 * 2**40: "100 TB",
        2**60: "1048576 TB",
    }
    assert evaluate_column(spark, "n bigint", cases, size_text(F.col("n"))) == list(
        cases.values()
    )


def test_format_two_decimals_matches_python_rounding(spark):
    values = [
        0.125,
        0.375,
        2.675,
        1.005,
        0.015,
        0.005,
        0.0049,
        -0.001,
        1234567.891,
        0.0,
        1e15,
    ]
    assert evaluate_column(
        spark, "x double", values, format_two_decimals(F.col("x"), "x")
    ) == [f"{x:.2f}x" for x in values]


def test_word_at_returns_null_for_out_of_range_index(spark):
    assert evaluate_column(
        spark, "n int", [-1, 0, 1, 2, 3], word_at(["a", "b"], F.col("n"))
    ) == [None, None, "a", "b", None]


def test_scale_and_round_rounds_half_to_even(spark):
    assert evaluate_column(
        spark, "x double", [0.0, 0.125, 0.375, 0.9], scale_and_round(F.col("x"), 1, 5)
    ) == [1, 1, 3, 5]


def test_unique_random_micros_covers_range_without_duplicates(spark):
    micros_df = spark.range(2_000_000).select(
        unique_random_micros("seed", F.col("id"), span_s=2).alias("at")
    )
    assert collect_tuples(
        micros_df.agg(F.count_distinct("at"), F.min("at"), F.max("at"))
    ) == [(2_000_000, 0, 1_999_999)]


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "1700000000": "2023-11-14 22:13:20",
        "1700000000.5": "2023-11-14 22:13:20.5",
        '"1700000000123"': "2023-11-14 22:13:20.123",
        "1000000000001": "2001-09-09 01:46:40.001",
        '"20250826"': "1970-08-23 09:13:46",
        '"2025-08-26"': "2025-08-26 00:00:00",
        '"20250826T100000"': "2025-08-26 10:00:00",
        '"2025-08-26T10:00:00+02:00"': "2025-08-26 08:00:00",
        **dict.fromkeys(
            [
                '"1700000000.5"',
                '"2025-08"',
                '"10:00:00"',
                "null",
                "1000000000000",
                "true",
            ]
        ),
    }
    timestamps_df = with_parsed_timestamp(
        parsed(spark, [f'{{"t":{text}}}' for text in cases]), "ts", at("t")
    ).select("ts")
    assert collect_tuples(timestamps_df) == [
        (ts and datetime.fromisoformat(ts),) for ts in cases.values()
    ]


@pytest.mark.parametrize(
    ("test", "operand", "matches"),
    [
        (equals, 1, ["1", "1.0"]),
        (equals, "1", ['"1"']),
        (equals, True, ["true"]),
        (greater_than, 1, ["2"]),
        (greater_than, "1", ['"2"']),
        (less_than, 2, ["1", "1.0"]),
    ],
)
def test_filters_do_not_coerce_types(spark, test, operand, matches):
    def build_document(value):
        return f'{{"a":{{"b c":{value}}}}}'

    df = parsed(
        spark,
        [
            "{}",
            *map(
                build_document, ["1", "1.0", "2", '"1"', '"2"', "true", "null", "[1]"]
            ),
        ],
    )
    assert_rows_equal(
        df.filter(test("a.b c", operand)).select("doc"),
        [(build_document(value),) for value in matches],
    )


json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
values = st.recursive(
    json_scalars,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@hypothesis_settings
@given(
    st.lists(st.dictionaries(st.text(), values, max_size=3), min_size=10, max_size=20)
)
def test_extract_typed_paths_visits_every_value(spark, documents):
    json_strings = [json.dumps(document) for document in documents]
    result = collect_tuples(
        parsed(spark, json_strings).select(
            extract_typed_paths(F.col("json"), F.col("doc"))
        )
    )
    for text, (paths,) in zip(json_strings, result, strict=True):
        expected = plain.collect_typed_paths(plain.parse_json(text)).elements()
        assert sorted(paths) == sorted(
            f"{json_type} {path}" for path, json_type in expected
        )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*'{}[],: 1-.e"', '"a"', "{}", "null"]), max_size=7),
        min_size=200,
    )
)
def test_only_well_formed_json_is_parsed(spark, token_lists):
    json_strings = ["".join(tokens) for tokens in token_lists]
    result = collect_tuples(parsed(spark, json_strings).select("doc", F.isnull("json")))
    assert result == [
        (text, plain.parse_json(text) is plain.MALFORMED) for text in json_strings
    ]
