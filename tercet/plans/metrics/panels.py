"""Definitions of the eight dashboard panels, a shared query plan for any subset of them, and one job per panel."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.labels import (
    LABEL_FINGERPRINT_COLUMNS,
    label,
    canonicalise_labels,
    format_labels,
)
from tercet.functions.numbers import ieee_divide
from tercet.operators.frames import union_all
from tercet.operators.ordering import top_n_per_group
from tercet.operators.series import (
    LOOKBACK_S,
    STEP_S,
    samples_to_points,
    deduplicate_samples,
    fingerprint_samples,
    instant_values,
    matches_selector,
    match_vectors,
    rates,
)
from tercet.plans.metrics import names
from tercet.sources.feeds import read_feed

TOP_COUNT = 10
ALL_LABELS = "series"


@dataclass(frozen=True)
class Panel:
    """A dashboard chart: a formula over one or two metrics, evaluated per output series and step.

    Attributes:
        name: The panel's name in the dashboard table.
        value: The name of the value column when the panel is computed on its own.
        metrics: The operands. An output series has no value at a step where one of them is missing.
        formula: Takes each operand, summed over the input series of an output series.
        range_s: The rate window in seconds, or None to use the operands' instant values.
        legend: The label that identifies each output series, ``ALL_LABELS``, or None for a single series.
        only: Label values that an input series must match.
        paired: Whether an input series is included only when the other operand has one with the same labels.
        averaged: Whether operands are averaged over the input series instead of summed.
        ranked: Whether only the top ``TOP_COUNT`` output series are kept at each step.
    """

    name: str
    value: str
    metrics: tuple[str, ...]
    formula: Callable[..., Column] = lambda operand: operand
    range_s: int | None = None
    legend: str | None = None
    only: Mapping[str, str] = field(default_factory=dict)
    paired: bool = False
    averaged: bool = False
    ranked: bool = False

    @property
    def reach_s(self) -> int:
        """The number of seconds after its timestamp that a sample still affects the panel."""
        return self.range_s or LOOKBACK_S


CPU = Panel(
    name="cpu_busy_percent",
    value="busy_percent",
    metrics=(names.CPU_SECONDS,),
    formula=lambda idle: (1 - idle) * 100,
    range_s=60,
    legend="instance",
    only={"mode": "idle"},
    averaged=True,
)
MEMORY = Panel(
    name="memory_used_percent",
    value="used_percent",
    metrics=(names.MEMORY_TOTAL, names.MEMORY_AVAILABLE),
    formula=lambda total, available: ieee_divide(total - available, total) * 100,
    legend=ALL_LABELS,
    paired=True,
)
CONNECTIONS = Panel(
    name="active_connections", value="connections", metrics=(names.CONNECTIONS,)
)
CACHE = Panel(
    name="cache_hit_ratio",
    value="hit_ratio",
    metrics=(names.BLOCKS_HIT, names.BLOCKS_READ),
    formula=lambda hits, reads: ieee_divide(hits, hits + reads),
    range_s=300,
)
TRANSACTIONS = Panel(
    name="transactions_per_second",
    value="per_second",
    metrics=(names.COMMITS, names.ROLLBACKS),
    formula=add,
    range_s=60,
    paired=True,
)
QUERY_TIME = Panel(
    name="mean_query_ms",
    value="mean_ms",
    metrics=(names.STATEMENT_TIME, names.STATEMENT_CALLS),
    formula=ieee_divide,
    range_s=300,
)
DISK = Panel(
    name="disk_bytes_per_second",
    value="bytes_per_second",
    metrics=(names.DISK_READ, names.DISK_WRITTEN),
    formula=add,
    range_s=60,
    legend=ALL_LABELS,
    paired=True,
)
TOP_STATEMENTS = Panel(
    name="top_statements",
    value="ms_per_second",
    metrics=(names.STATEMENT_TIME,),
    range_s=300,
    legend="query_text",
    ranked=True,
)

PANELS = (
    CPU,
    MEMORY,
    CONNECTIONS,
    CACHE,
    TRANSACTIONS,
    QUERY_TIME,
    DISK,
    TOP_STATEMENTS,
)


def cpu_busy_percent(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute each host's CPU utilisation percentage from the mean one-minute idle rate of its cores."""
    return compute_panel(read_feed(spark, data_dir, "metric_samples"), CPU, step_s)


def memory_used_percent(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute each host's memory utilisation percentage."""
    return compute_panel(read_feed(spark, data_dir, "metric_samples"), MEMORY, step_s)


def active_connections(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute the total open connections across all servers and databases."""
    return compute_panel(
        read_feed(spark, data_dir, "metric_samples"), CONNECTIONS, step_s
    )


def cache_hit_ratio(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute the fleet-wide ratio of block hits to hits plus reads over five minutes; NaN when idle."""
    return compute_panel(read_feed(spark, data_dir, "metric_samples"), CACHE, step_s)


def transactions_per_second(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute commits plus rollbacks per second across the databases that report both."""
    return compute_panel(
        read_feed(spark, data_dir, "metric_samples"), TRANSACTIONS, step_s
    )


def mean_query_ms(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute the fleet-wide execution time per call over five minutes, as a ratio of sums."""
    return compute_panel(
        read_feed(spark, data_dir, "metric_samples"), QUERY_TIME, step_s
    )


def disk_bytes_per_second(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute read plus write throughput for each disk that reports both."""
    return compute_panel(read_feed(spark, data_dir, "metric_samples"), DISK, step_s)


def top_statements(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Rank the top ten query texts at each step by execution time per second over five minutes."""
    return compute_panel(
        read_feed(spark, data_dir, "metric_samples"), TOP_STATEMENTS, step_s
    )


def cache_hit_ratio_by_database(
    spark: SparkSession, data_dir: str, step_s: int = STEP_S
) -> DataFrame:
    """Compute the cache hit ratio per server and database."""
    db_key = ("instance", "datname")
    samples = read_feed(spark, data_dir, "metric_samples").filter(
        matches_selector(*CACHE.metrics)
    )
    sums = match_vectors(
        rates(samples_to_points(samples, *db_key), [CACHE.range_s], step_s),
        *CACHE.metrics,
        db_key,
    )
    return sums.select(
        *db_key,
        "eval_ts",
        CACHE.formula(F.col("left"), F.col("right")).alias(CACHE.value),
    )


def compute_panel(samples: DataFrame, panel: Panel, step_s: int = STEP_S) -> DataFrame:
    """Compute one panel from raw samples and return it in the panel's output schema."""
    return to_panel_schema(
        compute_panel_series(
            deduplicate_samples(select_panel_samples(samples, [panel])), [panel], step_s
        ),
        panel,
    )


def to_panel_schema(panel_series: DataFrame, panel: Panel) -> DataFrame:
    """Convert a single panel's ``compute_panel_series`` result to that panel's output schema."""
    legend = [F.col("series").alias(panel.legend)] if panel.legend else []
    value = F.col("value").alias(panel.value)
    return panel_series.select(
        ["eval_ts", *legend, value, "rank_no"]
        if panel.ranked
        else [*legend, "eval_ts", value]
    )


def select_panel_samples(
    samples: DataFrame, panels: Sequence[Panel], *labels: str
) -> DataFrame:
    """Select and fingerprint the samples the panels use, adding the legend as ``series`` and any extra ``labels``.

    Panels that share a metric must have the same ``only`` filter and must not specify conflicting legends.
    """
    legends = [
        F.when(
            matches_selector(*panel.metrics),
            (
                format_labels(canonicalise_labels("labels"))
                if panel.legend == ALL_LABELS
                else label(panel.legend)
            ),
        )
        for panel in panels
        if panel.legend
    ]
    selected = samples.filter(
        reduce(
            or_, (matches_selector(*panel.metrics, **panel.only) for panel in panels)
        )
    )
    return fingerprint_samples(
        selected, F.coalesce(*legends, F.lit("")).alias("series"), *labels
    )


def compute_panel_series(
    points: DataFrame, panels: Sequence[Panel], step_s: int = STEP_S
) -> DataFrame:
    """Compute ``(panel, series, eval_ts, value)`` for all given panels, with ``rank_no`` if any is ranked.

    Counters are resampled in one pass and gauges in another, regardless of the number of panels.
    """
    return apply_panel_formulas(sum_operands(points, panels, step_s), panels)


def sum_operands(
    points: DataFrame,
    panels: Sequence[Panel],
    step_s: int = STEP_S,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the ``left`` and ``right`` operands per output series, step and ``by``; ``members`` counts left input series."""
    is_left = reduce(
        or_,
        (
            (F.col("panel") == panel.name) & matches_selector(panel.metrics[0])
            for panel in panels
        ),
    )
    is_paired = _matches_panels(panels, lambda panel: panel.paired)
    series = F.when(
        _matches_panels(panels, lambda panel: panel.legend), F.col("series")
    ).otherwise("")
    match_keys = (
        F.when(is_paired, F.col(column)).alias(column)
        for column in LABEL_FINGERPRINT_COLUMNS
    )
    sums = (
        _resample_to_grid(points, panels, step_s)
        .groupBy(*match_keys, *by, "eval_ts", "panel", series.alias("series"))
        .agg(
            F.sum(F.when(is_left, F.col("value"))).alias("left"),
            F.sum(F.when(~is_left, F.col("value"))).alias("right"),
            F.count_if(is_left).alias("members"),
        )
        .filter(~is_paired | (F.isnotnull("left") & F.isnotnull("right")))
        .drop(*LABEL_FINGERPRINT_COLUMNS)
    )
    return (
        sums
        if all(panel.legend == ALL_LABELS for panel in panels if panel.paired)
        else roll_up_operand_sums(sums, by)
    )


def roll_up_operand_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up a ``sum_operands`` result over the labels that aren't in ``by``."""
    totals = (F.sum(name).alias(name) for name in ("left", "right", "members"))
    return sums.groupBy(*by, "eval_ts", "panel", "series").agg(*totals)


def apply_panel_formulas(sums: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Apply each panel's formula and ranking to operand sums that are fully aggregated per output series and step."""
    needs_right = _matches_panels(panels, lambda panel: len(panel.metrics) == 2)
    complete_sums = sums.filter(
        F.isnotnull("left") & (F.isnotnull("right") | ~needs_right)
    )
    values = []
    for panel in panels:
        operands = [F.col(side) for side in ("left", "right")[: len(panel.metrics)]]
        operands = (
            [operand / F.col("members") for operand in operands]
            if panel.averaged
            else operands
        )
        values.append(F.when(F.col("panel") == panel.name, panel.formula(*operands)))
    panel_series = complete_sums.select(
        "panel", "series", "eval_ts", F.coalesce(*values).alias("value")
    )
    if not any(panel.ranked for panel in panels):
        return panel_series
    # Put each series of an unranked panel in its own group so the top-N filter never drops it.
    unranked_key = F.when(
        ~_matches_panels(panels, lambda panel: panel.ranked), F.col("series")
    )
    return top_n_per_group(
        panel_series,
        ["eval_ts", "panel", unranked_key],
        [F.desc("value"), "series"],
        TOP_COUNT,
    )


def _resample_to_grid(
    points: DataFrame, panels: Sequence[Panel], step_s: int
) -> DataFrame:
    """Compute the required rates and instant values, emitting each once per ``panel`` that uses it."""

    def select_points(panel_subset: Sequence[Panel]) -> DataFrame:
        return points.filter(
            matches_selector(
                *(metric for panel in panel_subset for metric in panel.metrics)
            )
        )

    def tag_with_panel(panel: Panel) -> Column:
        return F.when(
            matches_selector(*panel.metrics)
            & F.col("range_s").eqNullSafe(panel.range_s),
            panel.name,
        )

    vectors = []
    if panel_subset := [panel for panel in panels if panel.range_s]:
        vector = rates(
            select_points(panel_subset),
            [panel.range_s for panel in panel_subset],
            step_s,
        )
        # Catalyst pushes this filter below the aggregation, so unused ranges are never computed.
        vectors.append(
            vector.filter(F.coalesce(*map(tag_with_panel, panel_subset)).isNotNull())
        )
    if panel_subset := [panel for panel in panels if not panel.range_s]:
        vectors.append(
            instant_values(select_points(panel_subset), step_s).withColumn(
                "range_s", F.lit(None)
            )
        )
    return (
        union_all(vectors)
        .withColumn("panel", F.explode(F.array(*map(tag_with_panel, panels))))
        .dropna(subset="panel")
    )


def _matches_panels(
    panels: Sequence[Panel], predicate: Callable[[Panel], object]
) -> Column:
    return F.col("panel").isin([panel.name for panel in panels if predicate(panel)])
