"""Jobs that ingest the raw school feeds into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.operators.constraints import (
    QUARANTINE_SCHEMA,
    TableConstraints,
    validate_and_load,
    first_value_violation,
)
from tercet.operators.frames import run_concurrently, union_all
from tercet.operators.loading import compute_idempotency_token, split_by_hash
from tercet.operators.ordering import with_global_row_number
from tercet.plans.school.rules import (
    LOAD_STAGES,
    RULES,
    get_or_create_school_tables,
    with_table_name,
)
from tercet.sources.feeds import SCHEMAS, read_feed, read_feeds
from tercet.sources.tables import Table
from tercet.sources.workspace import resolve_output_folder

STATUS_SCHEMA = "student_id bigint, status boolean, status_at timestamp_ntz, first_enrolled_at timestamp_ntz"
LATEST_STATUS_AGGS = {
    "status": "max(IF(status, status_at, NULL)) <=> max(status_at)",
    "status_at": "max(status_at)",
    "first_enrolled_at": "min(first_enrolled_at)",
}


def school_constrained_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the four feeds, and return loaded and rejected row counts per table and reason.

    Foreign keys are checked against the loaded tables, so rows referencing a rejected parent are also rejected.
    Rejected rows are quarantined in ``<table>_rejects``. Reruns are idempotent, even after an interrupted run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = get_or_create_school_tables(spark, out_dir)

    def load_table(name: str) -> DataFrame:
        quarantine = Table(
            spark, f"{out_dir}/{name}_rejects", f"{SCHEMAS[name]}, {QUARANTINE_SCHEMA}"
        )
        parents = {
            parent: tables[parent].read() for parent in RULES[name].references.values()
        }
        validate_and_load(
            tables[name],
            quarantine,
            read_feed(spark, data_dir, name),
            RULES[name],
            parents,
        )
        loaded = (
            tables[name]
            .read()
            .select(F.lit("loaded").alias("reason"), F.lit(1).alias("copies"))
        )
        return with_table_name(
            name, loaded.unionByName(quarantine.read().select("reason", "copies"))
        )

    outcomes = []
    for stage in LOAD_STAGES:
        outcomes += run_concurrently(
            spark, *(partial(load_table, name) for name in stage)
        )
    grouped = union_all(outcomes).groupBy(
        "table_name", F.col("reason").alias("outcome")
    )
    return grouped.agg(F.sum("copies").alias("row_count"))


def student_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new registrations to the students table with sequential ids, and return the inserted rows.

    Ids are assigned in submission order. Registrations with a name over the length limit are quarantined and
    do not consume an id. Replaying any earlier batch inserts no rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    students, registrations = read_feeds(spark, data_dir, "students", "new_students")
    table = Table(spark, f"{out_dir}/students", SCHEMAS["students"]).create(students)
    quarantine = Table(
        spark,
        f"{out_dir}/new_students_rejects",
        f"{SCHEMAS['new_students']}, reason string",
    )
    token = compute_idempotency_token(registrations)

    name_constraints = TableConstraints(key=(), max_length=RULES["students"].max_length)
    validated = registrations.withColumn(
        "reason", first_value_violation(name_constraints)
    )
    quarantine.append(validated.filter("reason IS NOT NULL"), token)
    accepted = validated.filter(
        F.isnull("reason") & F.lit(not table.has_applied(token))
    )
    max_id = table.read().agg(F.max("student_id")).first()[0] or 0
    order_by = [
        F.asc_nulls_last(name) for name in ("submitted_at", "last_name", "first_name")
    ]
    new_students = with_global_row_number(
        accepted, order_by, "student_id", start=max_id + 1
    )
    table.append(new_students, token)
    return new_students.select("student_id", "first_name", "last_name", "submitted_at")


def enrolment_status_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert enrolment events into a table of each known student's current status, and return its contents.

    The feed is committed in ``deliveries`` batches. The upsert is idempotent and independent of batch order.
    """
    enrolments, students = read_feeds(spark, data_dir, "enrolments", "students")
    path = f"{resolve_output_folder(spark, out_dir)}/enrolment_status"
    table = Table(
        spark, path, STATUS_SCHEMA, sort_by=["student_id"], fold=LATEST_STATUS_AGGS
    ).create()
    for batch in split_by_hash(enrolments, deliveries, "student_id", "enrolled_at"):
        merge_enrolments(table, batch, students)
    return table.read()


def merge_enrolments(table: Table, enrolments: DataFrame, students: DataFrame) -> None:
    """Merge a batch into the status table without reading the table. Older events never overwrite a newer status."""
    events = enrolments.dropna().select(
        "student_id",
        "status",
        F.col("enrolled_at").alias("status_at"),
        F.col("enrolled_at").alias("first_enrolled_at"),
    )
    # An inner join runs after the aggregate, on one row per student; a semi join would be pushed down below it.
    latest = events.groupBy("student_id").agg(
        *(F.expr(sql).alias(name) for name, sql in LATEST_STATUS_AGGS.items())
    )
    table.append(latest.join(students.select("student_id"), "student_id"))
