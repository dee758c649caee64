"""Queries on the typed position table, and range lookups on both the table and the document collection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tercet.functions.times import timestamp_ntz_bucket
from tercet.functions.variants import as_number, as_string
from tercet.operators.documents import at, with_parsed_json
from tercet.operators.frames import with_column_no_pushdown
from tercet.operators.layout import RangeIndex
from tercet.operators.loading import compute_idempotency_token, deduplicate_by_key
from tercet.operators.ordering import with_global_row_number, with_running_total
from tercet.operators.sequences import with_previous_row
from tercet.plans.documents.positions import LATITUDE
from tercet.sources.feeds import list_feed_files, read_feed
from tercet.sources.workspace import resolve_output_folder

GAP_BUCKET_S = 600
EARTH_RADIUS_KM = 6371


def position_table_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column: str = "latitude",
    threshold: float = 0.0,
) -> DataFrame:
    """Create or refresh a range index (a sorted copy) of the position table, and return the rows above a threshold."""
    index = get_table_index(
        spark, data_dir, column, resolve_output_folder(spark, out_dir)
    )
    return index.create().above(threshold).select("id", "latitude", "longitude", "ts")


def collection_path_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path: str = LATITUDE,
    threshold: float = 0.0,
) -> DataFrame:
    """Create or refresh the collection's range index on a JSON path, and return the documents above a threshold.

    Only JSON numbers match. The indexed value is returned in a column named after the last path segment.
    """
    index = get_json_path_index(
        spark, data_dir, path, resolve_output_folder(spark, out_dir)
    )
    return (
        index.create()
        .above(threshold)
        .withColumnRenamed("promoted", path.rpartition(".")[2])
    )


def position_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's longest gap between position readings; a gap belongs to the day it starts on.

    Intraday gaps are computed in parallel. Only one row per day is then sorted globally, to find the gap between
    that day's last reading and the next day's first.
    """

    def build_gap_struct(start: Column, end: Column) -> Column:
        """Build a struct that sorts by gap duration descending, then by start time ascending."""
        sort_key = F.struct(
            (start - end).alias("minus_length"),
            start.alias("gap_start"),
            end.alias("gap_end"),
        )
        return F.when(start < end, sort_key)

    timestamps = (
        read_feed(spark, data_dir, "position_rows")
        .select("ts", F.to_date("ts").alias("day"))
        .dropna()
        .distinct()
    )
    lagged_timestamps = with_previous_row(
        timestamps, ["day"], ["ts"], timestamp_ntz_bucket(F.col("ts"), GAP_BUCKET_S)
    )
    daily_stats = lagged_timestamps.groupBy("day").agg(
        F.count("previous").alias("gaps_inside"),
        F.min(build_gap_struct(F.col("previous.ts"), F.col("ts"))).alias(
            "longest_inside"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    daily_with_next_ts = daily_stats.withColumn(
        "next_ts", F.lead("first_ts").over(Window.orderBy("day"))
    )
    longest_gaps = daily_with_next_ts.select(
        "day",
        (F.col("gaps_inside") + F.isnotnull("next_ts").cast("int")).alias("gap_count"),
        F.least(
            "longest_inside", build_gap_struct(F.col("last_ts"), F.col("next_ts"))
        ).alias("gap"),
    ).filter("gap_count > 0")
    duration_s = _interval_to_seconds(-F.col("gap.minus_length"))
    return longest_gaps.select(
        "day",
        "gap_count",
        "gap.gap_start",
        "gap.gap_end",
        duration_s.alias("gap_seconds"),
    )


def position_ground_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the satellite's ground track, with each segment's distance, speed and orbit number.

    A segment connects two consecutive readings. Rows with a null timestamp, out-of-range coordinates or the import's
    default position (0, 0) are dropped. The rest are deduplicated by timestamp, keeping the lowest id. An orbit
    begins at each northward equator crossing.
    """
    valid_positions = read_feed(spark, data_dir, "position_rows").filter(
        "ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        " AND (latitude <> 0 OR longitude <> 0)"
    )
    readings = with_global_row_number(
        deduplicate_by_key(valid_positions.drop("message"), ["ts"], "id"),
        ["ts"],
        "place",
    )
    segment_starts = readings.selectExpr(
        "place + 1 AS place", "struct(id, ts, latitude, longitude) AS start"
    )
    is_northward_crossing = F.expr("int(start.latitude < 0 AND latitude >= 0)")
    segments = with_running_total(
        readings.join(segment_starts, "place"),
        "place",
        is_northward_crossing,
        "orbit_no",
    )

    def haversine(column: str) -> Column:
        return F.sin(F.radians(F.col(column) - F.col(f"start.{column}")) / 2) ** 2

    cos_lat_product = F.cos(F.radians("latitude")) * F.cos(F.radians("start.latitude"))
    half_chord = F.sqrt(
        F.least(
            haversine("latitude") + cos_lat_product * haversine("longitude"), F.lit(1.0)
        )
    )
    distance_km = 2 * EARTH_RADIUS_KM * F.asin(half_chord)
    duration_s = _interval_to_seconds(F.col("ts") - F.col("start.ts"))
    return segments.select(
        "id",
        "ts",
        F.col("start.id").alias("previous_id"),
        duration_s.alias("seconds"),
        distance_km.alias("distance_km"),
        (distance_km / duration_s).alias("km_per_second"),
        "orbit_no",
    )


def get_table_index(
    spark: SparkSession, data_dir: str, column: str, out_dir: str
) -> RangeIndex:
    """Return the position table's range index on ``column``."""
    version = compute_idempotency_token(
        list_feed_files(spark, data_dir, "position_rows")
    )
    positions = read_feed(spark, data_dir, "position_rows")
    return RangeIndex(
        positions, version, column, "id", f"{out_dir}/position_rows_by_{column}"
    )


def get_json_path_index(
    spark: SparkSession, data_dir: str, path: str, out_dir: str, of_text: bool = False
) -> RangeIndex:
    """Return the collection's range index on a JSON path, whose value is extracted into the ``promoted`` column.

    Indexes JSON numbers by default, or strings if ``of_text`` is set.
    """
    version = compute_idempotency_token(
        list_feed_files(spark, data_dir, "position_docs")
    )
    parsed_docs = with_parsed_json(read_feed(spark, data_dir, "position_docs"), "doc")
    value, index_name = (
        (as_string(at(path)), f"text_{path}")
        if of_text
        else (as_number(at(path)), path)
    )
    keyed_docs = with_column_no_pushdown(parsed_docs, "promoted", value).drop("json")
    return RangeIndex(
        keyed_docs,
        version,
        "promoted",
        "ingest_seq",
        f"{out_dir}/position_docs_by_{index_name}",
    )


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)").cast("double")
