"""Primary key, foreign key, not-null and length constraints, which Parquet tables do not enforce themselves."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tercet.operators.frames import cached, run_concurrently
from tercet.operators.joins import skew_safe_join
from tercet.operators.loading import insert_if_absent
from tercet.sources.tables import Table

# Columns that a quarantine table adds to each rejected row. Identical rows are stored once, with a count.
QUARANTINE_SCHEMA = "reason string, copies bigint"


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. ``references`` maps a foreign key to its parent table, whose key has the same name."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)


def find_key_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return keys that contain a null or are duplicated, with their ``problem`` and ``row_count``."""
    null_key = F.coalesce(
        *(F.when(F.isnull(name), "null_key") for name in constraints.key)
    )
    problem = F.coalesce(null_key, F.when(F.col("row_count") > 1, "duplicate_key"))
    key_counts = df.groupBy(*constraints.key).agg(F.count("*").alias("row_count"))
    return key_counts.withColumn("problem", problem).dropna(subset=["problem"])


def find_orphans(df: DataFrame, parent_df: DataFrame, foreign_key: str) -> DataFrame:
    """Return rows whose non-null foreign key has no match in the parent table."""
    return skew_safe_join(
        df.filter(F.isnotnull(foreign_key)),
        parent_df.select(foreign_key),
        foreign_key,
        "left_anti",
    )


def find_value_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return each row once per invalid value, adding ``column_name``, ``problem`` and ``text_length``."""
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(problem).alias("problem"),
                F.length(F.col(name).cast("string")).alias("text_length"),
            ),
        )
        for name, problem, is_violated in _build_value_checks(constraints)
    ]
    return df.filter(first_value_violation(constraints).isNotNull()).select(
        "*", F.inline(F.array_compact(F.array(*violations)))
    )


def first_value_violation(constraints: TableConstraints) -> Column:
    """Return a row's first value violation, or null if none. 'missing_value' takes precedence over 'too_long'."""
    checks = (
        F.when(is_violated, problem)
        for _, problem, is_violated in _build_value_checks(constraints)
    )
    return F.coalesce(*checks, F.lit(None).cast("string"))


def with_rejection_reason(
    df: DataFrame, constraints: TableConstraints, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's first value or foreign key violation as ``reason``, e.g. 'unknown_student' for ``student_id``."""
    validated = df.withColumn("reason", first_value_violation(constraints))
    for column, parent in constraints.references.items():
        parent_keys = parents[parent].select(column, F.lit(True).alias("_known"))
        fk_violation = F.when(
            F.isnotnull(column) & F.isnull("_known"),
            f"unknown_{column.removesuffix('_id')}",
        )
        validated = skew_safe_join(validated, parent_keys, column, "left").withColumn(
            "reason", F.coalesce("reason", fk_violation)
        )
        validated = validated.drop("_known")
    return validated.select(*df.columns, "reason")


def validate_and_load(
    table: Table,
    quarantine: Table,
    df: DataFrame,
    constraints: TableConstraints,
    parents: Mapping[str, DataFrame],
) -> None:
    """Append rows that satisfy the constraints and quarantine the rest. The load is idempotent.

    For duplicate keys, the existing row is kept, or else the greatest row; the others are rejected as 'duplicate_key'.
    """
    columns = df.columns
    incoming = with_rejection_reason(df, constraints, parents).withColumn(
        "stored", F.lit(False)
    )
    existing = table.read().withColumns({"reason": F.lit(None), "stored": F.lit(True)})
    deduplicated = (
        incoming.unionByName(existing)
        .groupBy(*columns, "reason")
        .agg(
            F.count_if(~F.col("stored")).alias("copies"),
            F.max("stored").alias("stored"),
        )
    )
    is_accepted = F.isnull("reason")
    if tiebreakers := [F.desc(name) for name in columns if name not in constraints.key]:
        key_window = Window.partitionBy(*constraints.key, "reason").orderBy(
            F.desc("stored"), *tiebreakers
        )
        is_accepted &= F.row_number().over(key_window) == 1
    with cached(deduplicated.withColumn("stays", is_accepted)) as validated:
        rejected = validated.select(
            *columns,
            F.coalesce("reason", F.lit("duplicate_key")).alias("reason"),
            (F.col("copies") - F.col("stays").cast("int")).alias("copies"),
        )
        run_concurrently(
            table.spark,
            lambda: table.append(validated.filter("stays AND NOT stored")),
            lambda: insert_if_absent(
                quarantine, rejected.filter("copies > 0"), [*columns, "reason"]
            ),
        )


def _build_value_checks(constraints: TableConstraints) -> list[tuple[str, str, Column]]:
    null_checks = [
        (name, "missing_value", F.isnull(name)) for name in constraints.required
    ]
    return null_checks + [
        (name, "too_long", F.length(name) > limit)
        for name, limit in constraints.max_length.items()
    ]
