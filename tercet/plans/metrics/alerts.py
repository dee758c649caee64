"""Alerting jobs: sustained CPU load, memory exhaustion forecasts and time series anomaly detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tercet.functions.labels import LABEL_FINGERPRINT_COLUMNS
from tercet.functions.times import MICROS_PER_SECOND, timestamp_bucket
from tercet.operators.frames import cached, union_all
from tercet.operators.joins import skew_safe_join
from tercet.operators.sequences import with_previous_row
from tercet.operators.series import (
    STEP_S,
    samples_to_points,
    matches_selector,
    match_vectors,
    series_columns,
)
from tercet.plans.metrics import names
from tercet.plans.metrics.panels import cpu_busy_percent
from tercet.sources.feeds import read_feed
from tercet.sources.tables import publish
from tercet.sources.workspace import checkpoint, resolve_output_folder

SIGNAL_BUCKET_S = 300
LATENCY_SIGNAL = "statement_ms_per_call"

# Between its 10th and 90th percentile, a normal distribution spans this many standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563
# Minimum readings needed for a baseline, and minimum spread as a fraction of the series' mean absolute value.
MIN_READINGS = 5
MIN_RELATIVE_SPREAD = 0.02


def cpu_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 80.0,
    for_s: int = 120,
    step_s: int = STEP_S,
) -> DataFrame:
    """Find the periods in which a host's CPU usage stayed above a threshold for at least ``for_s`` seconds.

    Each host's window partition has at most one row per step, regardless of the number of cores or samples.
    """
    high_cpu_steps = cpu_busy_percent(spark, data_dir, step_s).filter(
        F.col("busy_percent") > threshold
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("instance").orderBy("eval_ts"))
        .cast("bigint")
    )
    # Gaps and islands: time minus row_number * step_s is constant over consecutive steps, so it identifies an episode.
    episode_steps = high_cpu_steps.withColumn(
        "episode", F.unix_seconds("eval_ts") - row_number * step_s
    )
    episodes = episode_steps.groupBy("instance", "episode").agg(
        F.min("eval_ts").alias("started_at"),
        F.max("eval_ts").alias("ended_at"),
        F.count("*").alias("step_count"),
        F.max("busy_percent").alias("peak_percent"),
    )
    return episodes.filter((F.col("step_count") - 1) * step_s >= for_s).drop("episode")


def memory_trend_forecast(
    spark: SparkSession, data_dir: str, horizon_s: int = 3600
) -> DataFrame:
    """Forecast each host's available memory ``horizon_s`` seconds past its last sample using linear regression."""
    samples = read_feed(spark, data_dir, "metric_samples").filter(
        matches_selector(names.MEMORY_AVAILABLE)
    )
    # Use offsets from a timestamp near the data, since epoch seconds in a double would lose microsecond precision.
    origin_micros = samples.agg(F.max(F.unix_micros("ts"))).scalar()
    points = samples_to_points(samples, text=True).withColumn(
        "second", (F.unix_micros("ts") - origin_micros) / MICROS_PER_SECOND
    )
    slope = F.regr_slope("value", "second")
    forecasts = points.groupBy(*LABEL_FINGERPRINT_COLUMNS, "series").agg(
        F.count("*").alias("sample_count"),
        slope.alias("bytes_per_second"),
        (
            F.avg("value") + slope * (F.max("second") + horizon_s - F.avg("second"))
        ).alias("forecast_bytes"),
    )
    return forecasts.filter("sample_count >= 2").drop(*LABEL_FINGERPRINT_COLUMNS)


def metric_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Flag readings where a series' rate, latency or gauge value deviates strongly from its baseline.

    ``score`` is a robust z-score (distance from the series' median in robust standard deviations), so a spike does
    not inflate its own baseline. Writes the anomalies and ``series_baselines``, which has a row for every series
    and records the reason for any that could not be scored.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    with cached(
        compute_signals(read_feed(spark, data_dir, "metric_samples"))
    ) as signals:
        baselines = publish(fit_baselines(signals), f"{out_dir}/series_baselines")
        return publish(
            flag_anomalies(signals, baselines, threshold), f"{out_dir}/anomalies"
        )


def compute_signals(samples: DataFrame) -> DataFrame:
    """Compute a signal value per point: the rate since the previous point for counters, or the raw value otherwise.

    Statements also get a per-call latency signal. The value is null at a counter's first point, as is the
    latency of an idle statement.
    """
    counters = samples_to_points(samples.filter(names.is_counter()), text=True)
    lagged_counters = with_previous_row(
        counters,
        series_columns(counters),
        ["ts"],
        timestamp_bucket("ts", SIGNAL_BUCKET_S),
    )
    increase = F.expr("IF(value < previous.value, value, value - previous.value)")
    elapsed_s = (F.unix_micros("ts") - F.unix_micros("previous.ts")) / MICROS_PER_SECOND
    rates = checkpoint(
        lagged_counters.withColumn("value", increase / elapsed_s)
        .drop("previous")
        .withColumnRenamed("ts", "eval_ts")
    )
    gauges = samples_to_points(
        samples.filter(~names.is_counter()), text=True
    ).withColumnRenamed("ts", "eval_ts")
    statement_rates = rates.filter(F.col("metric").startswith(names.STATEMENT_PREFIX))
    latency = match_vectors(
        statement_rates,
        names.STATEMENT_TIME,
        names.STATEMENT_CALLS,
        [*LABEL_FINGERPRINT_COLUMNS, "series"],
    ).withColumns(
        {"metric": F.lit(LATENCY_SIGNAL), "value": F.try_divide("left", "right")}
    )
    signals = union_all([rates, gauges, latency]).withColumnRenamed("metric", "signal")
    signal_id = F.concat_ws(":", *LABEL_FINGERPRINT_COLUMNS, "signal").alias(
        "signal_id"
    )
    return signals.select(signal_id, "signal", "series", "eval_ts", "value")


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's median (``typical``) and ``spread``, with an ``unscored_reason`` if they are unreliable."""
    deciles = F.percentile_approx("value", [0.1, 0.5, 0.9], 1000)
    min_spread = MIN_RELATIVE_SPREAD * F.avg(F.abs("value"))
    baselines = signals.groupBy("signal_id", "signal", "series").agg(
        F.count("value").alias("reading_count"),
        deciles[1].alias("typical"),
        F.greatest(
            (deciles[2] - deciles[0]) / INTERDECILE_RANGE_SIGMAS, min_spread
        ).alias("spread"),
    )
    unscored_reason = F.when(
        F.col("reading_count") < MIN_READINGS, "too_few_readings"
    ).when(F.col("spread") == 0, "always_zero")
    return baselines.withColumn("unscored_reason", unscored_reason)


def flag_anomalies(
    signals: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Return readings whose absolute z-score exceeds ``threshold``. Baselines may come from an earlier period."""
    valid_baselines = baselines.filter("unscored_reason IS NULL").select(
        "signal_id", "typical", "spread"
    )
    scored_signals = skew_safe_join(signals, valid_baselines, "signal_id").selectExpr(
        "signal",
        "series",
        "eval_ts",
        "value",
        "typical",
        "(value - typical) / spread AS score",
    )
    return scored_signals.filter(F.abs("score") > threshold)
