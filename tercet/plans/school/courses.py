"""Course ranking, clustering and recommendations based on student activity."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.times import DAY_S, timestamp_ntz_literal, timestamp_ntz_bucket
from tercet.operators.frames import union_all
from tercet.operators.graphs import find_connected_components, page_rank
from tercet.operators.ordering import top_n_per_group
from tercet.operators.overlap import (
    recommend_from_neighbours,
    count_co_occurrences,
    recommend_from_ranking,
)
from tercet.operators.sequences import with_previous_row
from tercet.plans.school.rules import read_valid_connections
from tercet.sources.feeds import read_feed
from tercet.sources.tables import publish
from tercet.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

# Added to a course's student count when computing neighbour weights, to down-weight courses with few students.
AUDIENCE_SMOOTHING = 10
# Each student's history is sorted in time buckets of this length, which are split further for high-volume accounts.
BUCKET_S = 90 * DAY_S


def course_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by PageRank over students' course-to-course transitions."""
    connections = read_valid_connections(spark, data_dir).dropna().distinct()
    bucket = timestamp_ntz_bucket(F.col("logged_at"), BUCKET_S)
    lagged = with_previous_row(
        connections, ["student_id"], ["logged_at", "course_id"], bucket
    )
    transitions = lagged.selectExpr(
        "previous.course_id AS source", "course_id AS target"
    ).filter("source <> target")
    edges = checkpoint(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    scores = page_rank(
        read_feed(spark, data_dir, "courses").select(F.col("course_id").alias("node")),
        edges,
    )
    inbound_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return scores.join(inbound_counts, "node", "left").selectExpr(
        "node AS course_id", "coalesce(moves_in, 0) AS moves_in", "score"
    )


def course_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each course to its nearest neighbour and cluster the courses into connected components.

    Neighbours are ranked by the exact Jaccard similarity of their student sets; ties go to the lower id.
    """
    baskets = checkpoint(_build_baskets(read_valid_connections(spark, data_dir)))
    student_counts = _count_students_per_course(baskets)
    co_occurrences = (
        count_co_occurrences(baskets)
        .join(student_counts, "item")
        .join(student_counts.toDF("other", "other_audience"), "other")
    )
    similarity = F.expr("shared / (audience + other_audience - shared)")
    nearest = top_n_per_group(co_occurrences, ["item"], [similarity.desc(), "other"], 1)
    courses = read_feed(spark, data_dir, "courses").select(
        F.col("course_id").alias("node")
    )
    edges = checkpoint(
        courses.join(
            nearest.selectExpr("item AS node", "other AS link"), "node", "left"
        )
    )
    components = find_connected_components(edges)
    component_stats = components.groupBy("root").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return (
        edges.join(components, "node")
        .join(component_stats, "root")
        .selectExpr(
            "node AS course_id", "link AS nearest_course_id", "family_id", "family_size"
        )
    )


def course_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2025-10-01",
    top_n: int = 5,
) -> DataFrame:
    """Recommend new courses to each student, training only on connections before ``train_before``.

    The item-to-item model, published as ``course_neighbours``, weights each course pair by the smoothed fraction of
    the first course's students who also use the second. A recommendation's score is the sum of those weights over the
    student's courses. Popular courses fill any remaining slots, with negative scores. The recommendations are
    published along with ``recommendation_hits``: hit counts from the cutoff on for them and for a popularity baseline.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    connections = read_valid_connections(spark, data_dir)
    cutoff = timestamp_ntz_literal(train_before)
    baskets = checkpoint(
        _build_baskets(connections.filter(F.col("logged_at") < cutoff))
    )
    student_counts = checkpoint(_count_students_per_course(baskets))
    co_occurrences = count_co_occurrences(baskets).join(student_counts, "item")
    neighbour = F.struct(
        "other",
        (F.col("shared") / (F.col("audience") + AUDIENCE_SMOOTHING)).alias("weight"),
    )
    model = co_occurrences.groupBy("item").agg(
        F.collect_list(neighbour).alias("neighbours")
    )
    personalised = recommend_from_neighbours(
        baskets, publish(model, f"{out_dir}/course_neighbours"), top_n
    )

    catalogue = (
        read_feed(spark, data_dir, "courses")
        .selectExpr("course_id AS item")
        .join(student_counts, "item", "left")
    )
    popular = recommend_from_ranking(
        baskets, catalogue.orderBy(F.desc("audience"), "item"), top_n
    )
    candidates = union_all(
        [personalised, popular.withColumn("score", -F.col("rank_no"))]
    )
    candidates = candidates.groupBy("owner", "other").agg(F.max("score").alias("score"))
    top_candidates = top_n_per_group(
        candidates, ["owner"], [F.desc("score"), "other"], top_n
    )

    renames = {"owner": "student_id", "other": "course_id"}
    top_candidates = top_candidates.select(
        "owner", "rank_no", "other", "score"
    ).withColumnsRenamed(renames)
    recommendations = publish(top_candidates, f"{out_dir}/course_recommendations")
    hits = _count_hits(
        recommendations,
        popular.withColumnsRenamed(renames),
        connections.filter(F.col("logged_at") >= cutoff),
    )
    log.info(
        "course suggestions: %s",
        publish(hits, f"{out_dir}/recommendation_hits").first().asDict(),
    )
    return recommendations


def _build_baskets(connections: DataFrame) -> DataFrame:
    """Collect each student's set of courses. Sets are built before the shuffle and bounded by the catalogue size."""
    per_student = connections.groupBy(F.col("student_id").alias("owner"))
    return per_student.agg(F.sort_array(F.collect_set("course_id")).alias("items"))


def _count_students_per_course(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("audience"))
    )


def _count_hits(
    recommendations: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> DataFrame:
    join_keys = ["student_id", "course_id"]
    combined = union_all(
        [
            recommendations.withColumn("learnt", F.lit(True)),
            baseline.withColumn("learnt", F.lit(False)),
        ]
    )
    hits = combined.join(holdout.select(join_keys).distinct(), join_keys)
    return hits.selectExpr(
        "count_if(learnt) AS hits", "count_if(NOT learnt) AS baseline_hits"
    )
