"""Streaming jobs for metric samples, rates, panels and gauges. Results stay exact with arbitrarily late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.labels import LABEL_FINGERPRINT_COLUMNS, label
from tercet.functions.times import MICROS_PER_SECOND
from tercet.operators.series import (
    LOOKBACK_S,
    fingerprint_samples,
    instant_values,
    rates,
)
from tercet.plans.metrics import names, panels
from tercet.plans.metrics.scrapes import TARGET_LABELS, ingest_scrapes, scrape_tables
from tercet.plans.metrics.series import RATE_RANGES_S
from tercet.sources.feeds import FeedStream, get_feed_columns, stream_table, stream_feed
from tercet.sources.tables import Table
from tercet.sources.workspace import resolve_output_folder
from tercet.streaming.live_view import LiveView
from tercet.streaming.runner import MicroBatch, Stage, build_landing_stages, run_stages

GAUGES_SCHEMA = "labels_hi bigint, labels_lo bigint, series string, metric string, ts timestamp, value double"
LATEST_SAMPLE_AGGS = {"ts": "max(ts)", "value": "max(struct(ts, value)).value"}


def stream_scrape_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming scrapes into the samples table and return its counts per target and metric."""
    ingest = _build_ingest_stage(
        stream_feed(spark, data_dir, "scrapes", files_per_batch),
        resolve_output_folder(spark, out_dir),
    )
    run_stages(ingest, interval_s=interval_s)
    per_target = ingest.target.read().groupBy(
        *(label(name).alias(name) for name in TARGET_LABELS), "metric"
    )
    return per_target.agg(
        F.count("*").alias("sample_count"),
        F.count_distinct(*LABEL_FINGERPRINT_COLUMNS).alias("series_count"),
        F.max("ts").alias("last_ts"),
    )


def stream_counter_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return sliding one- and five-minute counter rates, summed per metric and instance."""

    def sum_rates(points: DataFrame) -> DataFrame:
        groups = rates(points, RATE_RANGES_S).groupBy(
            "metric", "instance", "range_s", "eval_ts"
        )
        return groups.agg(F.sum("value").alias("rate_sum"))

    view = LiveView(
        stream_feed(spark, data_dir, "metric_samples", files_per_batch),
        lambda samples: fingerprint_samples(
            samples.filter(names.is_counter()), "instance"
        ),
        sum_rates,
        max(RATE_RANGES_S),
        f"{resolve_output_folder(spark, out_dir)}/counter_rates",
        group="instance",
    )
    return view.run(interval_s=interval_s)


def stream_window_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
    range_s: int = 60,
    step_s: int = 60,
) -> DataFrame:
    """Maintain and return the rate of each counter series at each step from streaming samples."""
    view = LiveView(
        stream_feed(spark, data_dir, "metric_samples", files_per_batch),
        lambda samples: fingerprint_samples(
            samples.filter(names.is_counter()), text=True
        ),
        lambda points: rates(points, [range_s], step_s),
        range_s,
        f"{resolve_output_folder(spark, out_dir)}/window_rates",
        group=LABEL_FINGERPRINT_COLUMNS[0],
    )
    return view.run(interval_s=interval_s).select(
        "metric", "series", "eval_ts", "value"
    )


def stream_window_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
    lookback_s: int = LOOKBACK_S,
    step_s: int = 60,
) -> DataFrame:
    """Maintain and return the value of each gauge series at each step from streaming samples."""
    view = LiveView(
        stream_feed(spark, data_dir, "metric_samples", files_per_batch),
        lambda samples: fingerprint_samples(
            samples.filter(names.is_gauge()), text=True
        ),
        lambda points: instant_values(points, step_s, lookback_s),
        lookback_s,
        f"{resolve_output_folder(spark, out_dir)}/window_values",
        group=LABEL_FINGERPRINT_COLUMNS[0],
    )
    return view.run(interval_s=interval_s).select(
        "metric", "series", "eval_ts", "value"
    )


def stream_cpu_busy_percent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the CPU panel from streaming samples and return its rows."""
    return stream_panel(
        spark, data_dir, out_dir, interval_s, files_per_batch, panels.CPU.name
    )


def stream_top_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return the ten most expensive statement texts at each step from streaming samples."""
    return stream_panel(
        spark,
        data_dir,
        out_dir,
        interval_s,
        files_per_batch,
        panels.TOP_STATEMENTS.name,
    )


def stream_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
    name: str = panels.CONNECTIONS.name,
) -> DataFrame:
    """Maintain the named panel (open connections by default) from streaming samples and return its rows."""
    panel = {panel.name: panel for panel in panels.PANELS}[name]
    samples = stream_feed(spark, data_dir, "metric_samples", files_per_batch)
    view = _build_panels_view(
        samples, [panel], f"{resolve_output_folder(spark, out_dir)}/{name}"
    )
    return panels.to_panel_schema(view.run(interval_s=interval_s), panel)


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain all eight panels from a single stream of samples and return the dashboard's rows."""
    samples = stream_feed(spark, data_dir, "metric_samples", files_per_batch)
    view = _build_panels_view(
        samples,
        panels.PANELS,
        f"{resolve_output_folder(spark, out_dir)}/live_dashboard",
    )
    return view.run(interval_s=interval_s).drop("rank_no")


def stream_scrapes_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Land scrapes, then update the samples table and all eight panels, each streaming from its upstream table.

    A late scrape corrects the panel rows that are already published. Returns the dashboard's rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    feed = stream_feed(spark, data_dir, "scrapes", files_per_batch)
    landing, scrapes = build_landing_stages(
        feed, f"{out_dir}/scrapes", deliveries, files_per_batch, "instance", "ts"
    )
    ingest = _build_ingest_stage(scrapes, out_dir)
    samples = stream_table(
        ingest.target, get_feed_columns("metric_samples"), files_per_batch
    )
    view = _build_panels_view(samples, panels.PANELS, f"{out_dir}/live_dashboard")
    return view.run(*landing, ingest, interval_s=interval_s).drop("rank_no")


def stream_latest_gauges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return the latest sample of each gauge series. Samples may arrive out of order.

    A gauge is current if its sample's age, relative to the latest sample of any gauge, is less than the lookback.
    """
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/latest_gauges",
        GAUGES_SCHEMA,
        fold=LATEST_SAMPLE_AGGS,
    )

    def write_batch(batch: MicroBatch) -> None:
        table.append(
            fingerprint_samples(batch.rows.filter(names.is_gauge()), text=True),
            batch.token,
        )

    samples = stream_feed(spark, data_dir, "metric_samples", files_per_batch)
    run_stages(Stage(samples, write_batch, table), interval_s=interval_s)
    latest = table.read()
    age = latest.agg(F.max(F.unix_micros("ts"))).scalar() - F.unix_micros("ts")
    return latest.select(
        "metric",
        "series",
        "ts",
        "value",
        (age < LOOKBACK_S * MICROS_PER_SECOND).alias("is_current"),
    )


def _build_ingest_stage(scrapes: FeedStream, out_dir: str) -> Stage:
    samples_table, quarantine = scrape_tables(scrapes.stream.sparkSession, out_dir)
    return Stage(
        scrapes,
        lambda batch: ingest_scrapes(batch.rows, samples_table, quarantine),
        samples_table,
    )


def _build_panels_view(
    source: FeedStream, selected_panels: Sequence[panels.Panel], path: str
) -> LiveView:
    """Build the panels' view. Fleet-wide series are stored as per-instance sums, so only affected instances recompute."""
    lookback_s = max(panel.reach_s for panel in selected_panels)

    def select_samples(samples: DataFrame) -> DataFrame:
        return panels.select_panel_samples(samples, selected_panels, "instance")

    if all(
        panel.legend in ("instance", panels.ALL_LABELS) and not panel.ranked
        for panel in selected_panels
    ):
        return LiveView(
            source,
            select_samples,
            lambda points: panels.compute_panel_series(points, selected_panels),
            lookback_s,
            path,
            "series",
        )
    return LiveView(
        source,
        select_samples,
        lambda points: panels.sum_operands(points, selected_panels, by=["instance"]),
        lookback_s,
        path,
        group="instance",
        combine=lambda sums: panels.apply_panel_formulas(
            panels.roll_up_operand_sums(sums), selected_panels
        ),
    )
