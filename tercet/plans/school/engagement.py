"""Student engagement metrics: course usage, sessions, retention and enrolment status.

Shared accounts and popular courses are hot keys, so each job reduces the logs before it groups by either.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tercet.functions.times import (
    HOUR_S,
    truncate_to_month,
    timestamp_ntz_literal,
    timestamp_ntz_bucket,
)
from tercet.operators.frames import union_all
from tercet.operators.joins import skew_safe_join
from tercet.operators.ordering import top_n_per_group
from tercet.operators.sequences import with_running_max
from tercet.operators.sizing import repartition_if_large
from tercet.plans.school.rules import get_enrolled_students, select_enrolment_times
from tercet.sources.feeds import read_feed, read_feeds
from tercet.sources.tables import publish
from tercet.sources.workspace import resolve_output_folder


def distinct_students_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct known students per subject, and how many of them are currently enrolled."""
    courses, logs, students, enrolments = read_feeds(
        spark, data_dir, "courses", "connection_logs", "students", "enrolments"
    )
    users = (
        skew_safe_join(logs.drop("logged_at"), courses, "course_id")
        .select("subject", "student_id")
        .distinct()
    )
    student_status = students.select("student_id").join(
        get_enrolled_students(enrolments), "student_id", "left"
    )
    with_all_subjects = union_all(
        [users.join(student_status, "student_id"), courses.select("subject")]
    )
    return with_all_subjects.groupBy("subject").agg(
        F.count("student_id").alias("student_count"),
        F.count("enrolled_at").alias("enrolled_count"),
    )


def connections_by_enrolment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each course's distinct connections by the student's enrolment status as of the connection time."""
    logs, enrolments = read_feeds(spark, data_dir, "connection_logs", "enrolments")
    events = select_enrolment_times(enrolments).withColumn("at", F.col("enrolled_at"))
    timeline = union_all(
        [logs.dropna().withColumnRenamed("logged_at", "at"), events]
    ).distinct()
    hour_bucket = timestamp_ntz_bucket(F.col("at"), HOUR_S)
    with_status = with_running_max(
        timeline, ["student_id"], "at", hour_bucket, ["enrolled_at", "active_at"]
    )
    is_active = F.col("active_at") == F.col("enrolled_at")
    return (
        with_status.filter("course_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            F.count_if(is_active).alias("active_count"),
            (F.count("enrolled_at") - F.count_if(is_active)).alias("inactive_count"),
            F.count_if(F.isnull("enrolled_at")).alias("unenrolled_count"),
        )
    )


def connection_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionise each student's distinct connections, splitting on inactivity longer than ``gap_minutes``.

    Connections in the same gap-sized time bucket always share a session, so sessions are built from
    pre-aggregated buckets. The number of buckets per student is bounded by the time range, not by event volume.
    """
    logs = read_feed(spark, data_dir, "connection_logs").dropna()
    connections = repartition_if_large(logs, logs.columns).distinct()
    time_bucket = timestamp_ntz_bucket(F.col("logged_at"), gap_minutes * 60).alias(
        "cell"
    )
    buckets = connections.groupBy("student_id", time_bucket).agg(
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.count("*").alias("connections"),
        F.collect_set("course_id").alias("courses"),
    )
    window = Window.partitionBy("student_id").orderBy("cell")
    is_same_session = F.col("first_at") - F.lag("last_at").over(window) <= F.lit(
        timedelta(minutes=gap_minutes)
    )
    session_start = F.when(is_same_session, None).otherwise(F.col("first_at"))
    with_session_start = repartition_if_large(buckets, ["student_id"]).withColumn(
        "opening", session_start
    )
    sessions = with_session_start.withColumn(
        "started_at", F.max("opening").over(window)
    )
    return (
        sessions.select("*", F.posexplode("courses").alias("position", "course_id"))
        .groupBy("student_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.expr("sum(IF(position = 0, connections, 0)) AS connection_count"),
            F.count_distinct("course_id").alias("course_count"),
        )
    )


def top_students_per_course(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` known students per course by distinct connections, breaking ties by lowest id."""
    logs, students, courses = read_feeds(
        spark, data_dir, "connection_logs", "students", "courses"
    )
    counts = (
        logs.dropna()
        .distinct()
        .groupBy("course_id", "student_id")
        .agg(F.count("*").alias("connection_count"))
    )
    with_students = counts.join(students, "student_id")
    top_students = top_n_per_group(
        with_students, ["course_id"], [F.desc("connection_count"), "student_id"], count
    )
    return top_students.join(courses, "course_id").select(
        "course_id",
        "subject",
        "rank_no",
        "student_id",
        "first_name",
        "last_name",
        "connection_count",
    )


def inactive_enrolled_students(
    spark: SparkSession,
    data_dir: str,
    report_date: str = "2026-01-01",
    idle_days: int = 30,
) -> DataFrame:
    """Return students enrolled as of ``report_date`` with no connections in the preceding ``idle_days`` days."""
    students, enrolments, logs = read_feeds(
        spark, data_dir, "students", "enrolments", "connection_logs"
    )
    cutoff = timestamp_ntz_literal(report_date)
    enrolled = get_enrolled_students(enrolments.filter(F.col("enrolled_at") < cutoff))
    latest = (
        logs.filter(F.col("logged_at") < cutoff)
        .groupBy("student_id")
        .agg(F.max("logged_at").alias("last_seen_at"))
    )
    is_idle = F.isnull("last_seen_at") | (
        F.col("last_seen_at") < cutoff - F.lit(timedelta(days=idle_days))
    )
    candidates = students.select("student_id", "last_name").join(enrolled, "student_id")
    return candidates.join(latest, "student_id", "left").filter(is_idle)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention: the fraction of each enrolment cohort that connects in each month.

    A student's cohort is the month of their first active enrolment.
    """
    students, enrolments, logs = read_feeds(
        spark, data_dir, "students", "enrolments", "connection_logs"
    )
    enrolments_by_student = enrolments.dropna().filter("status").groupBy("student_id")
    cohort_members = enrolments_by_student.agg(
        truncate_to_month(F.min("enrolled_at")).alias("cohort_month")
    ).join(students.select("student_id"), "student_id")
    active_months = (
        logs.select("student_id", truncate_to_month("logged_at").alias("month"))
        .dropna()
        .distinct()
    )
    active_counts = (
        cohort_members.join(active_months, "student_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_students"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_since",
        "cohort_size",
        "active_students",
        "active_students / cohort_size AS retention",
    )


def approx_active_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct students per subject and month, with a rollup across months as the period 'all'.

    Monthly theta sketches are stored. They are exact up to 4,096 students and accurate to about 1.6% above
    that, and are unaffected by row order or duplicates.
    """
    logs, courses = read_feeds(spark, data_dir, "connection_logs", "courses")
    monthly = (
        skew_safe_join(logs.dropna(), courses, "course_id")
        .groupBy("subject", truncate_to_month("logged_at").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("student_id").alias("students"),
        )
    )
    sketches = publish(
        monthly, f"{resolve_output_folder(spark, out_dir)}/monthly_student_sketches"
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return estimate_students(sketches.withColumn("period", F.explode(periods)))


def estimate_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students by merging monthly sketches per subject and ``period``, without rescanning logs."""
    return sketches.groupBy("subject", "period").agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("students")).alias(
            "student_estimate"
        ),
    )
