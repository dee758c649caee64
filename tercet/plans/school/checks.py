"""Data quality checks that report primary key, foreign key and column constraint violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.operators.constraints import (
    TableConstraints,
    find_key_violations,
    find_orphans,
    find_value_violations,
)
from tercet.operators.frames import union_all
from tercet.plans.school.rules import RULES, with_table_name
from tercet.sources.feeds import read_feed

# Feeds whose primary keys are not enforced upstream.
PRIMARY_KEY_RULES = {
    "enrolments": RULES["enrolments"],
    "connection_logs": RULES["connection_logs"],
    "position_docs": TableConstraints(key=("doc_id",)),
}

ROW_COLUMNS = ("student_id", "course_id", "event_at")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the enrolments, the connection logs and the document collection."""
    violations = find_primary_key_violations(
        {name: read_feed(spark, data_dir, name) for name in PRIMARY_KEY_RULES},
        PRIMARY_KEY_RULES,
    )
    return violations.select(
        "table_name", *ROW_COLUMNS, "doc_id", "problem", "row_count"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reference to a student or course that doesn't exist."""
    violations = find_foreign_key_violations(
        {name: read_feed(spark, data_dir, name) for name in RULES}
    )
    return violations.select("table_name", "column_name", *ROW_COLUMNS)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing required value and per string that exceeds its column's maximum length."""
    violations = find_column_violations(
        {name: read_feed(spark, data_dir, name) for name in RULES}
    )
    return violations.select(
        "table_name", "column_name", "problem", *ROW_COLUMNS, "text_length"
    )


def find_primary_key_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints] = RULES
) -> DataFrame:
    """Find duplicate and null primary keys in the given tables."""
    return union_all(
        with_table_name(name, find_key_violations(df, rules[name]))
        for name, df in tables.items()
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys with no matching parent row in the four school tables."""
    return union_all(
        with_table_name(name, find_orphans(df, tables[parent], column)).withColumn(
            "column_name", F.lit(column)
        )
        for name, df in tables.items()
        for column, parent in RULES[name].references.items()
    )


def find_column_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find not-null and maximum-length violations in the school tables."""
    return union_all(
        with_table_name(name, find_value_violations(df, RULES[name]))
        for name, df in tables.items()
    )


def validate_tables(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if any of the four school tables violates a constraint."""
    violations = union_all(
        [
            find_primary_key_violations(tables),
            find_foreign_key_violations(tables),
            find_column_violations(tables),
        ]
    )
    violation_type = F.coalesce("problem", F.lit("unknown_parent"))
    if (
        violation_counts := violations.groupBy("table_name", violation_type)
        .count()
        .collect()
    ):
        raise ValueError(
            f"the school tables break their rules: {sorted(map(tuple, violation_counts))}"
        )
