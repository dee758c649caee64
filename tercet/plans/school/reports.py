"""The six standard school reports: two joins, two counts and two lookups."""

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.times import timestamp_ntz_literal
from tercet.operators.frames import run_concurrently, union_all
from tercet.operators.joins import skew_safe_join, semi_join_parent
from tercet.sources.feeds import read_feed, read_feeds
from tercet.sources.tables import publish
from tercet.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# What the lookups search for unless told otherwise.
SUBJECT = "Deep Learning 1"
COURSE_ID = 43
INSTANT = "2025-08-26"
LAST_NAME = "Martin"


def connections_by_subject_name(
    spark: SparkSession, data_dir: str, subject: str = SUBJECT
) -> DataFrame:
    """List every connection to the courses of one subject, with the student and the course."""
    return _join_connections(spark, data_dir, F.col("subject") == subject)


def connections_by_course_id(
    spark: SparkSession, data_dir: str, course_id: int = COURSE_ID
) -> DataFrame:
    """List every connection to one course, with the student and the course."""
    return _join_connections(spark, data_dir, F.col("course_id") == course_id)


def enrolments_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolments of known students against every subject, greatest count first.

    Enrolments name no course, so every course pairs with all of them. The pairs are never built: the count
    is the subject's courses times the valid enrolments.
    """
    valid_count = valid_enrolments(spark, data_dir).agg(F.count("*")).scalar()
    subjects = read_feed(spark, data_dir, "courses").groupBy("subject").count()
    counts = subjects.select(
        "subject", (F.col("count") * valid_count).alias("enrolment_count")
    )
    return counts.orderBy(F.desc("enrolment_count"), "subject")


def valid_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrolment events whose student exists."""
    enrolments, students = read_feeds(spark, data_dir, "enrolments", "students")
    return semi_join_parent(enrolments, students, "student_id").select(
        enrolments.columns
    )


def activity_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections by known students per subject, busiest first, keeping unused subjects.

    Logs are reduced to one row per course before they meet the courses, so a popular course is no hot key.
    """
    courses, logs, students = read_feeds(
        spark, data_dir, "courses", "connection_logs", "students"
    )
    known = semi_join_parent(
        logs.select("student_id", "course_id"), students, "student_id"
    )
    per_course = courses.join(known.groupBy("course_id").count(), "course_id", "left")
    counts = per_course.groupBy("subject").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("connection_count")
    )
    return counts.orderBy(F.desc("connection_count"), "subject")


def course_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every course with each of its connections and their student, keeping unused courses.

    ``student_id`` and the names are null where the logged student is unknown.
    """
    courses, logs, students = read_feeds(
        spark, data_dir, "courses", "connection_logs", "students"
    )
    used = skew_safe_join(logs, courses, "course_id")
    named = skew_safe_join(
        used, students.withColumn("known_id", F.col("student_id")), "student_id", "left"
    )
    unused = courses.join(logs.select("course_id").distinct(), "course_id", "left_anti")
    return union_all([named, unused]).select(
        "course_id",
        "subject",
        F.col("student_id").alias("log_student_id"),
        "logged_at",
        F.col("known_id").alias("student_id"),
        "first_name",
        "last_name",
    )


def enrolments_at_instant(
    spark: SparkSession, data_dir: str, instant: str = INSTANT
) -> DataFrame:
    """Look up the enrolments stamped exactly at one time; a date alone means its midnight, not the day."""
    return read_feed(spark, data_dir, "enrolments").filter(
        F.col("enrolled_at") == timestamp_ntz_literal(instant)
    )


def students_by_last_name(
    spark: SparkSession, data_dir: str, last_name: str = LAST_NAME
) -> DataFrame:
    """Look up students by their exact last name."""
    return read_feed(spark, data_dir, "students").filter(
        F.col("last_name") == last_name
    )


def school_report_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    subject: str = SUBJECT,
    course_id: int = COURSE_ID,
    instant: str = INSTANT,
    last_name: str = LAST_NAME,
) -> DataFrame:
    """Publish the six reports, each in its own folder and in place of the last run's, and describe them."""
    out_dir = resolve_output_folder(spark, out_dir)

    def run(
        report: Callable[..., DataFrame], *arguments: object, total: str | None = None
    ) -> DataFrame:
        started = time.perf_counter()
        stored = publish(
            report(spark, data_dir, *arguments), f"{out_dir}/{report.__name__}"
        )
        log.info(
            "report %s took %.2f s", report.__name__, time.perf_counter() - started
        )
        return stored.agg(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("row_count"),
            (F.coalesce(F.sum(total), F.lit(0)) if total else F.lit(None))
            .cast("bigint")
            .alias("total"),
        )

    summaries = run_concurrently(
        spark,
        partial(run, connections_by_subject_name, subject),
        partial(run, connections_by_course_id, course_id),
        partial(run, enrolments_by_subject, total="enrolment_count"),
        partial(run, activity_by_subject, total="connection_count"),
        partial(run, enrolments_at_instant, instant),
        partial(run, students_by_last_name, last_name),
    )
    return union_all(summaries)


def _join_connections(
    spark: SparkSession, data_dir: str, is_wanted: Column
) -> DataFrame:
    students, logs, courses = read_feeds(
        spark, data_dir, "students", "connection_logs", "courses"
    )
    wanted = skew_safe_join(logs, courses.filter(is_wanted), "course_id")
    return skew_safe_join(wanted, students, "student_id").select(
        *students.columns,
        F.col("student_id").alias("log_student_id"),
        F.col("course_id").alias("log_course_id"),
        "logged_at",
        *courses.columns,
    )
