"""Definitions, constraints and shared transformations for the four school tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.operators.constraints import TableConstraints
from tercet.operators.joins import semi_join_parent
from tercet.sources.feeds import SCHEMAS, read_feeds
from tercet.sources.tables import Table

MAX_TEXT_LENGTH = 25

RULES = {
    "students": TableConstraints(
        key=("student_id",),
        required=("student_id",),
        max_length={"first_name": MAX_TEXT_LENGTH, "last_name": MAX_TEXT_LENGTH},
    ),
    "courses": TableConstraints(
        key=("course_id",),
        required=("course_id",),
        max_length={"subject": MAX_TEXT_LENGTH},
    ),
    "enrolments": TableConstraints(
        key=("enrolled_at", "student_id"),
        required=("enrolled_at", "student_id", "status"),
        references={"student_id": "students"},
    ),
    "connection_logs": TableConstraints(
        key=("student_id", "course_id", "logged_at"),
        required=("student_id", "course_id", "logged_at"),
        references={"student_id": "students", "course_id": "courses"},
    ),
}

# Stages are in dependency order: foreign keys only reference tables from earlier stages.
LOAD_STAGES = (("students", "courses"), ("enrolments", "connection_logs"))


def get_or_create_school_tables(spark: SparkSession, out_dir: str) -> dict[str, Table]:
    """Return the four school tables by name, creating any missing ones from their schemas."""
    return {
        name: Table(spark, f"{out_dir}/{name}", SCHEMAS[name]).create()
        for name in RULES
    }


def with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    """Add a ``table_name`` column and rename the timestamp column to ``event_at``, so tables can be unioned."""
    renamed = df.withColumnsRenamed(
        {"enrolled_at": "event_at", "logged_at": "event_at"}
    )
    return renamed.withColumn("table_name", F.lit(table_name))


def read_valid_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log rows whose student and course both exist, keeping duplicates and null timestamps."""
    logs, students, courses = read_feeds(
        spark, data_dir, "connection_logs", "students", "courses"
    )
    return semi_join_parent(
        semi_join_parent(logs, courses, "course_id"), students, "student_id"
    )


def select_enrolment_times(enrolments: DataFrame) -> DataFrame:
    """Drop events with nulls and select ``student_id``, ``enrolled_at`` and ``active_at`` (null if inactive).

    The latest event in a group is active if and only if both timestamp columns have the same maximum. This
    breaks timestamp ties in favour of active events and keeps aggregations on fixed-width types.
    """
    active_at = F.when(F.col("status"), F.col("enrolled_at")).alias("active_at")
    return enrolments.dropna().select("student_id", "enrolled_at", active_at)


def get_enrolled_students(enrolments: DataFrame) -> DataFrame:
    """Return the students whose latest enrolment event is active, with that event's ``enrolled_at``."""
    by_student = select_enrolment_times(enrolments).groupBy("student_id")
    latest = by_student.agg(
        F.max("enrolled_at").alias("enrolled_at"), F.max("active_at").alias("active_at")
    )
    return latest.filter("active_at = enrolled_at").drop("active_at")
