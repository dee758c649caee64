"""Generate a synthetic school dataset of any size for benchmarks. Output is deterministic for a given seed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.draws import (
    unique_random_micros,
    choose_word,
    scale_and_round,
    uniform,
    word_at,
)
from tercet.functions.numbers import floor_div
from tercet.functions.times import DAY_S, add_micros, timestamp_ntz_literal
from tercet.operators.frames import run_concurrently, union_all
from tercet.plans.school.checks import validate_tables
from tercet.plans.school.rules import (
    LOAD_STAGES,
    get_or_create_school_tables,
    with_table_name,
)
from tercet.sources.feeds import read_feed
from tercet.sources.workspace import resolve_output_folder

# Synthetic vocabulary: 15 stems x 10 endings = 150 names, and 9 stems x 5 endings = 45 topics.
NAME_STEMS = "Bal Cér Dov Elm Fyr Gal Hes Ilv Jor Kaï Lum Mev Nol Osk Pry".split()
NAME_ENDINGS = "a ane ec ène iel in is or ouk yn".split()
TOPIC_STEMS = "Astro Brumo Cyano Dendro Ferro Glypho Hélio Iso Luno".split()
TOPIC_ENDINGS = "genics graphics mechanics nomics tronics".split()
NAMES = tuple(stem + ending for stem in NAME_STEMS for ending in NAME_ENDINGS)
TOPICS = tuple(stem + ending for stem in TOPIC_STEMS for ending in TOPIC_ENDINGS)

# Data distribution: levels per topic, null rates for names, and the event time range.
LEVELS = 20
FIRST_NAME_NULL_RATE = 0.25
LAST_NAME_NULL_RATE = 0.2575
SPAN_DAYS = 365

ROWS_PER_TASK = 10_000_000


def school_dataset_generate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    students: int | None = None,
    enrolments: int | None = None,
    connection_logs: int | None = None,
    names: Sequence[str] = NAMES,
    topics: Sequence[str] = TOPICS,
    seed: int = 1,
    end: str = "2026-01-01",
) -> DataFrame:
    """Generate, write and validate the four school tables, and return the union of their rows.

    Each row count defaults to that of the matching feed, producing an anonymous substitute of the same size.
    """

    def resolve_row_count(name: str, requested_count: int | None) -> int:
        return (
            read_feed(spark, data_dir, name).count()
            if requested_count is None
            else requested_count
        )

    students = resolve_row_count("students", students)
    courses = len(topics) * LEVELS
    generated = {
        "students": generate_students(spark, students, names, seed),
        "courses": generate_courses(spark, topics),
        "enrolments": generate_enrolments(
            spark, resolve_row_count("enrolments", enrolments), students, seed, end
        ),
        "connection_logs": generate_logs(
            spark,
            resolve_row_count("connection_logs", connection_logs),
            students,
            courses,
            seed,
            end,
        ),
    }
    tables = get_or_create_school_tables(spark, resolve_output_folder(spark, out_dir))
    for stage in LOAD_STAGES:
        run_concurrently(
            spark, *(partial(tables[name].replace, generated[name]) for name in stage)
        )
    stored = {name: table.read() for name, table in tables.items()}
    validate_tables(stored)
    return union_all(with_table_name(name, df) for name, df in stored.items()).select(
        "table_name",
        "student_id",
        "course_id",
        "first_name",
        "last_name",
        "subject",
        "event_at",
        "status",
    )


def generate_students(
    spark: SparkSession, count: int, names: Sequence[str], seed: int
) -> DataFrame:
    """Generate students with ids 1 to ``count`` and about 25% nulls in each name column."""
    row_id = F.col("id")
    return _row_numbers(spark, count).select(
        row_id.alias("student_id"),
        choose_word(
            names, uniform(f"{seed}:first_name", row_id), FIRST_NAME_NULL_RATE
        ).alias("first_name"),
        choose_word(
            names, uniform(f"{seed}:last_name", row_id), LAST_NAME_NULL_RATE
        ).alias("last_name"),
    )


def generate_courses(spark: SparkSession, topics: Sequence[str]) -> DataFrame:
    """Generate one course per topic and level, assigning ids by level and then by topic."""
    index = F.col("id") - 1
    topic = word_at(topics, index % len(topics) + 1)
    level = floor_div(index, len(topics)) + 1
    subject = F.concat(topic, F.lit(" "), level.cast("string"))
    return _row_numbers(spark, len(topics) * LEVELS).select(
        F.col("id").alias("course_id"), subject.alias("subject")
    )


def generate_enrolments(
    spark: SparkSession, count: int, students: int, seed: int, end: str
) -> DataFrame:
    """Generate random enrolment events, about half active, with unique timestamps in the year before ``end``."""
    return _row_numbers(spark, count).select(
        _random_timestamp_before(end, f"{seed}:enrolled_at").alias("enrolled_at"),
        _random_foreign_key(students, f"{seed}:enrolled_student").alias("student_id"),
        (uniform(f"{seed}:status", F.col("id")) < 0.5).alias("status"),
    )


def generate_logs(
    spark: SparkSession, count: int, students: int, courses: int, seed: int, end: str
) -> DataFrame:
    """Generate logs for random students and courses, with unique timestamps in the year before ``end``."""
    return _row_numbers(spark, count).select(
        _random_foreign_key(students, f"{seed}:logged_student").alias("student_id"),
        _random_foreign_key(courses, f"{seed}:logged_course").alias("course_id"),
        _random_timestamp_before(end, f"{seed}:logged_at").alias("logged_at"),
    )


def _row_numbers(spark: SparkSession, count: int) -> DataFrame:
    num_tasks = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=min(num_tasks, count // 10_000 + 1))


def _random_foreign_key(parents: int, seed: str) -> Column:
    return scale_and_round(uniform(seed, F.col("id")), 1, parents)


def _random_timestamp_before(end: str, seed: str) -> Column:
    return add_micros(
        timestamp_ntz_literal(end),
        -1 - unique_random_micros(seed, F.col("id"), SPAN_DAYS * DAY_S),
    )
