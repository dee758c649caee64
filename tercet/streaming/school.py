"""Streaming jobs for connection logs. Students and courses are read once, when a stream starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.times import truncate_to_month
from tercet.operators.constraints import with_rejection_reason
from tercet.operators.frames import cached, run_concurrently
from tercet.operators.joins import semi_join_parent
from tercet.operators.loading import insert_if_absent
from tercet.plans.school.rules import RULES
from tercet.sources.feeds import SCHEMAS, read_feed, read_feeds, stream_feed
from tercet.sources.tables import Table
from tercet.sources.workspace import resolve_output_folder
from tercet.streaming.runner import MicroBatch, Stage, run_stages

ACTIVITY_SCHEMA = "subject string, day date, connection_count bigint, month date"


def stream_connection_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load incoming connection logs, enforcing primary and foreign keys, and return the table.

    Duplicates can arrive arbitrarily late, beyond any watermark, so each batch is deduplicated against the existing
    rows in its time range. Rows with nulls or foreign key violations are quarantined with a rejection reason.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    rules = RULES["connection_logs"]
    schema = SCHEMAS["connection_logs"]
    parents = {
        name: read_feed(spark, data_dir, name) for name in rules.references.values()
    }
    table = Table(spark, f"{out_dir}/connection_logs", f"{schema}, month date", "month")
    quarantine = Table(spark, f"{table.path}_rejects", f"{schema}, reason string")

    def write_batch(batch: MicroBatch) -> None:
        with cached(with_rejection_reason(batch.rows, rules, parents)) as validated:
            accepted = (
                validated.filter("reason IS NULL")
                .distinct()
                .withColumn("month", truncate_to_month("logged_at"))
            )
            run_concurrently(
                spark,
                lambda: insert_if_absent(table, accepted, rules.key),
                lambda: quarantine.append(
                    validated.filter("reason IS NOT NULL"), batch.token
                ),
            )

    logs = stream_feed(spark, data_dir, "connection_logs", files_per_batch)
    run_stages(Stage(logs, write_batch, table), interval_s=interval_s)
    return table.read().drop("month")


def stream_activity_by_subject(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return daily connection counts per subject for known students.

    Late rows count toward their event date. Counts are committed atomically with the batch's idempotency token,
    so a replayed batch is not double-counted.
    """
    students, courses = read_feeds(spark, data_dir, "students", "courses")
    path = f"{resolve_output_folder(spark, out_dir)}/daily_activity"
    table = Table(
        spark,
        path,
        ACTIVITY_SCHEMA,
        "month",
        fold={"connection_count": "sum(connection_count)"},
    )

    def append_counts(batch: MicroBatch) -> None:
        valid_logs = semi_join_parent(batch.rows.dropna(), students, "student_id")
        by_course_day = valid_logs.groupBy(
            "course_id", F.to_date("logged_at").alias("day")
        )
        counts = by_course_day.agg(F.count("*").alias("connection_count")).join(
            courses, "course_id"
        )
        table.append(counts.withColumn("month", truncate_to_month("day")), batch.token)

    logs = stream_feed(spark, data_dir, "connection_logs", files_per_batch)
    run_stages(Stage(logs, append_counts, table), interval_s=interval_s)
    return table.read().drop("month")
