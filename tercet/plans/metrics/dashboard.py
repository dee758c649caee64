"""Publish all dashboard panels to a single table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.times import instant, to_utc_date
from tercet.operators.loading import replace_where
from tercet.operators.series import STEP_S, deduplicate_samples
from tercet.operators.sizing import repartition_if_small
from tercet.plans.metrics.panels import (
    PANELS,
    select_panel_samples,
    compute_panel_series,
)
from tercet.plans.metrics.scrapes import ingest_scrapes, scrape_tables
from tercet.sources.feeds import open_feed, read_feed
from tercet.sources.tables import Table
from tercet.sources.workspace import resolve_output_folder

DASHBOARD_SCHEMA = (
    "panel string, series string, eval_ts timestamp, value double, day date"
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    step_s: int = STEP_S,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute all eight panels from stored samples, publish them as one table, and return it.

    With ``start`` or ``end`` (ISO timestamps, UTC by default), the refresh is incremental: only steps in
    [start, end) are recomputed and overwritten, reading only the samples within their lookback window.
    """
    samples = open_feed(spark, data_dir, "metric_samples")
    return refresh_dashboard(
        samples, resolve_output_folder(spark, out_dir), step_s, start, end
    )


def scrapes_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, step_s: int = STEP_S
) -> DataFrame:
    """Run the end-to-end pipeline: ingest raw scrapes into the samples table, then refresh the dashboard table.

    Both stages are idempotent, so the job is safe to rerun after an interruption at any point.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    samples_table, quarantine = scrape_tables(spark, out_dir)
    ingest_scrapes(read_feed(spark, data_dir, "scrapes"), samples_table, quarantine)
    return refresh_dashboard(samples_table.read(), out_dir, step_s)


def refresh_dashboard(
    samples: DataFrame,
    out_dir: str,
    step_s: int = STEP_S,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard table's steps in [start, end) in a single commit, and return the full table."""
    table = Table(
        samples.sparkSession,
        f"{out_dir}/dashboard",
        DASHBOARD_SCHEMA,
        "day",
        sort_by=["panel", "eval_ts"],
    )
    start_ts, end_ts = (
        datetime.fromisoformat(bound) if bound else None for bound in (start, end)
    )
    lookback = timedelta(seconds=max(panel.reach_s for panel in PANELS))
    samples_in_range = samples.filter(
        _in_time_range(samples, "ts", start_ts and start_ts - lookback, end_ts)
    )
    panel_series = compute_panel_series(
        deduplicate_samples(
            select_panel_samples(repartition_if_small(samples_in_range), PANELS)
        ),
        PANELS,
        step_s,
    )
    dashboard_rows = panel_series.drop("rank_no").withColumn(
        "day", to_utc_date("eval_ts")
    )
    if start or end:
        replace_where(
            table,
            dashboard_rows,
            _in_time_range(dashboard_rows, "eval_ts", start_ts, end_ts),
        )
    else:
        table.replace(dashboard_rows)
    return table.read().drop("day")


def _in_time_range(
    df: DataFrame, ts_column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Build a predicate for ``ts_column`` in [start, end). Also filter on ``day``, if present, to prune partitions."""
    time_filter = F.lit(True)
    partition_filter = F.lit(True)
    if start:
        time_filter &= F.col(ts_column) >= instant(start)
        partition_filter &= F.col("day") >= to_utc_date(instant(start))
    if end:
        time_filter &= F.col(ts_column) < instant(end)
        partition_filter &= F.col("day") <= to_utc_date(instant(end))
    return time_filter & partition_filter if "day" in df.columns else time_filter
