"""Labelled time series on a regular grid of evaluation times.

*Samples* are raw ``(metric, labels, ts, value)`` rows. *Points* are deduplicated samples: one finite ``value``
per series and ``ts``, with all other columns forming the series key. A *vector* has ``eval_ts`` in place of ``ts``,
at multiples of a step from the epoch.

Series are partitioned into blocks of steps, and points near the end of a block are replicated to the next. Blocks
are therefore independent, and no task needs the whole of a long or dense series. When a burst skews a block, the
points are first downsampled in parallel to the few that give the same result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tercet.functions.labels import (
    LABEL_FINGERPRINT_COLUMNS,
    fingerprint,
    label,
    canonicalise_labels,
    format_labels,
)
from tercet.functions.numbers import ceil_div, floor_div, is_finite
from tercet.functions.times import MICROS_PER_SECOND
from tercet.operators.bursts import split_skewed_buckets
from tercet.operators.sizing import repartition_if_large, repartition_if_small

STEP_S = 15
LOOKBACK_S = 300

# Block length as a multiple of the longest lookback. About one point in this many is replicated to the next block.
LOOKBACKS_PER_BLOCK = 4
# Partition count multiplier: each task holds a summary per range and step in addition to its points.
BLOCK_WEIGHT = 2


def matches_selector(*metrics: str, **labels: str) -> Column:
    """Return a predicate for samples that belong to one of ``metrics`` and have the given label values."""
    condition = F.col("metric").isin(*metrics)
    for name, value in labels.items():
        condition &= label(name) == value
    return condition


def fingerprint_samples(
    samples: DataFrame, *labels: str | Column, text: bool = False
) -> DataFrame:
    """Keep finite samples and replace their label map with its fingerprint and the requested labels.

    Each label is a name or an aliased expression over the map. With ``text``, a ``series`` column holds
    the full label set as a string.
    """
    entries = F.col("_entries")
    label_columns = [
        label(name).alias(name) if isinstance(name, str) else name for name in labels
    ]
    finite_samples = samples.filter(is_finite("value"))
    if text:
        label_columns.append(format_labels(entries).alias("series"))
        finite_samples = repartition_if_small(finite_samples)
    canonical = finite_samples.withColumn("_entries", canonicalise_labels("labels"))
    return canonical.select(
        *fingerprint(entries), *label_columns, "metric", "ts", "value"
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate fingerprinted samples into points, keeping the maximum value per series and timestamp."""
    keys = [*series_columns(samples), "ts"]
    return (
        repartition_if_large(samples, keys)
        .groupBy(*keys)
        .agg(F.max("value").alias("value"))
    )


def samples_to_points(
    samples: DataFrame, *labels: str, text: bool = False
) -> DataFrame:
    """Convert samples to points. See ``fingerprint_samples`` for the arguments."""
    return deduplicate_samples(fingerprint_samples(samples, *labels, text=text))


def series_columns(points: DataFrame) -> list[str]:
    """Return the columns that form the series key."""
    return [name for name in points.columns if name not in ("ts", "value")]


def instant_values(
    points: DataFrame, step_s: int = STEP_S, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return each series' latest ``value`` in (T - lookback, T] at every step T, with its ``sample_ts``."""
    series_keys = series_columns(points)
    grid = _EvaluationGrid(step_s, [lookback_s])
    block_window = Window.partitionBy(*series_keys, "_block").orderBy("_at")
    valid_until = F.least(
        F.lead("_at").over(block_window), F.col("_at") + lookback_s * MICROS_PER_SECOND
    )
    steps = grid.steps_before(grid.in_blocks(points), valid_until)
    return steps.select(
        *series_keys,
        F.timestamp_micros("_end").alias("eval_ts"),
        F.timestamp_micros("_at").alias("sample_ts"),
        "value",
    )


def rates(
    points: DataFrame, ranges_s: Sequence[int], step_s: int = STEP_S
) -> DataFrame:
    """Compute each counter's per-second rate over (T - range, T] as ``value``, per ``range_s`` and step T.

    Only the first point, last point and counter resets of each range are aggregated, so the cost barely
    grows with the number of ranges that overlap a point. All ranges share one shuffle.
    """
    series_keys = series_columns(points)
    grid = _EvaluationGrid(step_s, ranges_s)
    block_window = Window.partitionBy(*series_keys, "_block").orderBy("_at")
    with_neighbours = grid.in_blocks(points).withColumns(
        {
            "_position": F.sum("_stands_for").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_previous_at": F.lag("_at").over(block_window),
            "_lost": F.coalesce("_lost", _counter_reset_correction(block_window)),
            "_next_at": F.lead("_at").over(block_window),
        }
    )
    per_range = with_neighbours.withColumn(
        "range_s", F.explode(F.lit(sorted(set(ranges_s))))
    )
    range_micros = F.col("range_s").cast("bigint") * MICROS_PER_SECOND
    is_first = F.coalesce(
        F.col("_previous_at") + range_micros <= F.col("_end"), F.lit(True)
    )
    is_last = F.expr("_next_at IS NULL OR _next_at > _end")
    is_reset = ~is_first & F.expr("_lost <> 0")
    summaries = (
        grid.steps_before(per_range, F.col("_at") + range_micros)
        .filter(is_first | is_last | is_reset)
        .groupBy(*series_keys, "_block", "range_s", F.col("_end").alias("end_at"))
        .agg(
            F.expr("max(_position) - min(_position) + 1 AS point_count"),
            F.min("_at").alias("first_at"),
            F.max("_at").alias("last_at"),
            F.max(F.when(is_first, F.col("value"))).alias("first_value"),
            F.max(F.when(is_last, F.col("value"))).alias("last_value"),
            F.sum(F.when(is_reset, F.col("_lost")).otherwise(0.0)).alias(
                "lost_in_resets"
            ),
        )
    )
    return with_extrapolated_rate(summaries).select(
        *series_keys, "range_s", "eval_ts", "value"
    )


def with_extrapolated_rate(summaries: DataFrame) -> DataFrame:
    """Add ``eval_ts`` and the rate ``value`` to range summaries, dropping those with a single point.

    A summary has ``range_s``, ``point_count``, ``first_value``, ``last_value``, ``lost_in_resets`` and the
    epoch microseconds ``first_at``, ``last_at`` and ``end_at``. The increase is extrapolated to each range boundary,
    but by only half the mean sample interval if the boundary is 1.1 intervals or more away, and never back past the
    time at which the counter would have been zero. The 1.1 threshold uses integer arithmetic, so ties are exact.
    """
    with_increase = summaries.filter("point_count >= 2").selectExpr(
        "*",
        "last_value - first_value + lost_in_resets AS _increase",
        "(last_at - first_at) / 1e6 AS _span",
        "(11 * (last_at - first_at) - 1) DIV (10L * (point_count - 1)) AS _longest_near_edge",
        f"first_at - (end_at - range_s * {MICROS_PER_SECOND}L) AS _to_start",
        "end_at - last_at AS _to_end",
    )
    extrapolated = with_increase.selectExpr(
        "*",
        "IF(_to_start <= _longest_near_edge, _to_start / 1e6, _span / (point_count - 1) / 2) AS _head",
        "IF(_to_end <= _longest_near_edge, _to_end / 1e6, _span / (point_count - 1) / 2) AS _tail",
        "IF(_increase > 0 AND first_value >= 0, _span * first_value / _increase, NULL) AS _to_zero",
    )
    return extrapolated.selectExpr(
        "*",
        "timestamp_micros(end_at) AS eval_ts",
        "_increase * (_span + least(_head, _to_zero) + _tail) / _span / range_s AS value",
    )


def match_vectors(
    vector: DataFrame,
    left: str,
    right: str,
    by: Sequence[str] = LABEL_FINGERPRINT_COLUMNS,
) -> DataFrame:
    """Sum two metrics into ``left`` and ``right`` columns for each group and step that has both.

    The default grouping, by label set, matches series one-to-one without a self-join.
    """
    sides = {"left": left, "right": right}
    sums = (
        F.sum(F.when(matches_selector(metric), F.col("value"))).alias(side)
        for side, metric in sides.items()
    )
    return (
        vector.groupBy(*by, "eval_ts")
        .agg(*sums)
        .filter(F.isnotnull("left") & F.isnotnull("right"))
    )


def _counter_reset_correction(window: WindowSpec) -> Column:
    """Return the previous value if the counter decreased (a reset), otherwise 0."""
    previous = F.lag("value").over(window)
    return F.when(F.col("value") < previous, previous).otherwise(0.0)


class _EvaluationGrid:
    """Evaluation times T spaced ``step_s`` apart, with a window (T - lookback, T] for each of ``lookbacks_s``."""

    def __init__(self, step_s: int, lookbacks_s: Sequence[int]):
        if min(step_s, *lookbacks_s) <= 0:
            raise ValueError("steps, ranges and lookbacks must be positive")
        self._step = step_s * MICROS_PER_SECOND
        self._reach = max(lookbacks_s) * MICROS_PER_SECOND
        self._block = self._step * max(
            1, LOOKBACKS_PER_BLOCK * self._reach // self._step
        )
        # Cells are sized by the GCD so that no range boundary falls inside one.
        self._cell = math.gcd(step_s, *lookbacks_s) * MICROS_PER_SECOND

    def in_blocks(self, points: DataFrame) -> DataFrame:
        """Replicate each ``_thinned`` point to every ``_block`` it affects, with epoch microseconds in ``_at``."""
        micros = F.col("_at")
        blocks = F.sequence(
            floor_div(micros, self._block),
            floor_div(micros + (self._reach - 1), self._block),
        )
        with_micros = (
            self._thinned(points).withColumn("_at", F.unix_micros("ts")).drop("ts")
        )
        replicated = with_micros.withColumn("_block", F.explode(blocks))
        return repartition_if_large(
            replicated, [*series_columns(points), "_block"], BLOCK_WEIGHT
        )

    def steps_before(self, points: DataFrame, until: Column) -> DataFrame:
        """Explode each point into one row per step ``_end`` of its block in [``_at``, ``until``)."""
        block_start = F.col("_block") * self._block
        first_step = F.greatest(
            ceil_div(F.col("_at"), self._step) * self._step, block_start
        )
        spans = points.withColumns(
            {
                "_first": first_step,
                "_last": F.least(until, block_start + self._block) - 1,
            }
        )
        steps = F.sequence("_first", "_last", F.lit(self._step))
        return spans.filter("_first <= _last").withColumn("_end", F.explode(steps))

    def _thinned(self, points: DataFrame) -> DataFrame:
        """If there is skew, split series at skew splits and cell boundaries and keep only each segment's endpoints.

        On the last point, ``_stands_for`` counts the points after the first and ``_lost`` sums their reset corrections.
        """
        series_keys = series_columns(points)
        micros = F.unix_micros("ts")
        split_id = split_skewed_buckets(
            points, series_keys, "ts", floor_div(micros, self._block)
        )
        if split_id is None:
            return points.withColumns(
                {"_stands_for": F.lit(1), "_lost": F.lit(None).cast("double")}
            )
        segment_window = Window.partitionBy(*series_keys, "_stretch").orderBy("ts")
        segmented = points.withColumn(
            "_stretch", ceil_div(micros, self._cell) + split_id
        )
        ranked = repartition_if_large(
            segmented, [*series_keys, "_stretch"]
        ).withColumns(
            {
                "_before": F.row_number().over(segment_window) - 1,
                "_is_last": F.lead("ts").over(segment_window).isNull(),
                "_lost": _counter_reset_correction(segment_window),
            }
        )
        correction = F.sum("_lost").over(
            segment_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        totals = {
            "_stands_for": F.greatest("_before", F.lit(1)),
            "_lost": F.when(F.col("_before") > 0, correction),
        }
        return (
            ranked.withColumns(totals)
            .filter("_before = 0 OR _is_last")
            .select(*points.columns, *totals)
        )
