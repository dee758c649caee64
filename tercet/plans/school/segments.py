"""Cluster students by their monthly connection patterns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.operators.frames import with_column_no_pushdown
from tercet.sources.feeds import read_feeds
from tercet.sources.tables import publish
from tercet.sources.workspace import checkpoint, resolve_output_folder

MONTHS = range(1, 13)

Centroids = Sequence[Sequence[float]]


def student_activity_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Segment students with k-means on their monthly connection distribution, and publish the centroids.

    This separates steady users, late starters and drop-outs. Segments are numbered in order of their lowest
    student id, and ``distance`` is the Euclidean distance from a student's profile to their segment's centroid.
    """
    profiles = checkpoint(
        build_monthly_profiles(
            *read_feeds(spark, data_dir, "connection_logs", "students")
        )
    )
    assigned = with_column_no_pushdown(
        profiles,
        "cluster",
        _nearest_centroid(_fit_centroids(profiles, segments, seed))["position"],
    )
    mean_profile = F.array(*(F.avg(F.element_at("profile", month)) for month in MONTHS))
    means = assigned.groupBy("cluster").agg(
        F.min("student_id").alias("first_id"), mean_profile.alias("centre")
    )
    sorted_means = means.agg(
        F.sort_array(F.collect_list(F.struct("first_id", "cluster", "centre"))).alias(
            "all"
        )
    )
    numbered = sorted_means.select(F.posexplode("all")).selectExpr(
        "pos + 1 AS segment", "col.cluster", "col.centre"
    )
    centroids = publish(
        numbered, f"{resolve_output_folder(spark, out_dir)}/segment_centres"
    )
    distance = F.sqrt(_squared_distance(F.col("centre")))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of students.
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "student_id", "connection_count", "segment", distance.alias("distance")
    )


def build_monthly_profiles(logs: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each known student's ``connection_count`` and ``profile``, its fraction per month (Jan to Dec)."""
    monthly_fractions = F.array(
        *(F.expr(f"count_if(month = {month}) / count(*)") for month in MONTHS)
    )
    by_student = (
        logs.dropna()
        .withColumn("month", F.month("logged_at"))
        .distinct()
        .groupBy("student_id")
    )
    profiles = by_student.agg(
        F.count("*").alias("connection_count"), monthly_fractions.alias("profile")
    )
    return profiles.join(students.select("student_id"), "student_id")


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> Centroids:
    """Fit ``k`` centroids with no empty clusters, or one per distinct profile if there are fewer than ``k``."""
    distinct_sample = profiles.select("profile").distinct().take(k + 1)
    if len(distinct_sample) <= k or k == 1:
        return [row["profile"] for row in distinct_sample[:k]]
    model = KMeans(k=k, seed=seed, maxIter=60, tol=1e-3).fit(
        profiles.select(array_to_vector("profile").alias("features"))
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
    return reseed_empty_clusters(
        profiles, [centroid.tolist() for centroid, size in clusters if size], k
    )


def reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each cluster that k-means left empty with the profile farthest from its nearest centroid."""
    while len(centroids) < k:
        farthest = profiles.agg(
            F.max_by("profile", _nearest_centroid(centroids)["squared_distance"])
        ).first()[0]
        centroids = [*centroids, farthest]
        non_empty_clusters = (
            profiles.select(_nearest_centroid(centroids)["position"])
            .distinct()
            .collect()
        )
        centroids = [centroids[position] for (position,) in sorted(non_empty_clusters)]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the ``squared_distance`` and ``position`` of the centroid nearest to ``profile``."""

    def to_distance_struct(centroid: Column, position: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("squared_distance"),
            position.alias("position"),
        )

    return F.array_min(
        F.transform(
            F.lit(list(centroids)).cast("array<array<double>>"), to_distance_struct
        )
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
