"""An incrementally maintained view over a stream of samples that stays exact with arbitrarily late data.

A watermark would drop late samples and delay the most recent steps. Instead, points are stored on arrival, and
each micro-batch uses the batch operators to recompute only the groups and steps that its points affect.
Cross-group results are stored as partial sums per group, and only the affected steps are re-aggregated.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.functions.labels import LABEL_FINGERPRINT_COLUMNS
from tercet.functions.numbers import floor_div
from tercet.functions.times import (
    DAY_S,
    MIN_EPOCH_MICROS,
    MAX_EPOCH_MICROS,
    MICROS_PER_SECOND,
)
from tercet.operators.frames import cached
from tercet.operators.joins import skew_safe_join
from tercet.operators.series import deduplicate_samples
from tercet.operators.sizing import estimate_num_partitions
from tercet.sources.feeds import SCHEMAS, FeedStream
from tercet.sources.tables import Table
from tercet.streaming.runner import MicroBatch, Stage, run_stages

# Tables are partitioned by period. A period spans this many lookback windows, but at least MIN_PERIOD_S.
LOOKBACKS_PER_PERIOD = 3
MIN_PERIOD_S = 600

IN_TIME_RANGE = (
    "(unix_micros(eval_ts) >= _from AND unix_micros(eval_ts) < _until) IS TRUE"
)

Transform = Callable[[DataFrame], DataFrame]


class LiveView:
    """A materialized view at ``path`` that matches a batch computation over all samples received so far.

    Args:
        samples: The input stream. If it is backed by a table, history is read from that table instead of copied.
        identify: Selects the relevant samples and fingerprints their series.
        evaluate: Transforms points into rows with an ``eval_ts``.
        lookback_s: The lookback in seconds. A row may depend only on points in this window up to its ``eval_ts``.
        group: A non-null grouping column of both points and rows. A row may depend only on points in its group.
        combine: Aggregates rows across groups for each step. If omitted, the per-group rows are the result.
    """

    def __init__(
        self,
        samples: FeedStream,
        identify: Transform,
        evaluate: Transform,
        lookback_s: int,
        path: str,
        group: str,
        combine: Transform | None = None,
    ):
        spark = samples.stream.sparkSession
        self._samples = samples
        self._identify = identify
        self._evaluate = evaluate
        self._combine = combine
        self._group = group
        self._reach = lookback_s * MICROS_PER_SECOND
        self._period = (
            max(MIN_PERIOD_S, LOOKBACKS_PER_PERIOD * lookback_s) * MICROS_PER_SECOND
        )
        # limit(0) tells Spark that the DataFrame is empty, so deriving the schemas does not trigger a job.
        points = self._identified(
            spark.createDataFrame([], SCHEMAS["metric_samples"]).limit(0)
        )
        evaluated = self._evaluated(points)
        self._points = Table(
            spark, f"{path}_points", points.schema, "period", gather=False
        )
        self._groups = Table(
            spark, f"{path}_by_{group}" if combine else path, evaluated.schema, "period"
        )
        self._results = (
            Table(spark, path, self._combined(evaluated).schema, "period")
            if combine
            else self._groups
        )

    def run(self, *upstream: Stage, interval_s: float | None = None) -> DataFrame:
        """Run the upstream stages and this view's stream, then return the current result."""
        run_stages(
            *upstream,
            Stage(self._samples, self._take, self._results),
            interval_s=interval_s,
        )
        return self._results.read().drop("period")

    def _take(self, batch: MicroBatch) -> None:
        # With a table source, even an invalid value must trigger a refresh: it may have overwritten a valid one.
        samples = (
            batch.rows.withColumn("value", F.lit(0.0))
            if self._samples.table
            else batch.rows
        )
        with cached(self._identified(samples)) as new_points:
            if not self._samples.table:
                self._points.append(_repartition_by_time(new_points), batch.token)
            last_period = floor_div(
                F.unix_micros("ts") + (self._reach - 1), self._period
            )
            exploded_points = new_points.withColumn(
                "period", F.explode(F.array("period", last_period))
            )
            with cached(self._spans(exploded_points, "period")) as period_ranges:
                if stale_ranges := period_ranges.collect():
                    periods, starts, ends = map(set, zip(*stale_ranges, strict=True))
                    self._refresh(
                        self._spans(new_points, self._group),
                        period_ranges,
                        periods,
                        min(starts),
                        max(ends),
                    )

    def _refresh(
        self,
        group_ranges: DataFrame,
        period_ranges: DataFrame,
        periods: set[int],
        start: int,
        end: int,
    ) -> None:
        """Recompute and replace the steps in each ``[_from, _until)`` time range within the given periods."""
        is_stale = F.col("period").isin(periods) & _in_time_range("eval_ts", start, end)

        def refresh_table(
            table: Table,
            ranges: DataFrame,
            inputs: DataFrame,
            input_filter: str,
            compute: Transform,
        ) -> None:
            def filter_by_range(df: DataFrame, predicate: str) -> DataFrame:
                joined = skew_safe_join(
                    df, ranges, ranges.columns[0], "left", sample_from=inputs
                )
                return joined.filter(predicate).select(df.columns)

            if table.is_blank():
                table.append(compute(inputs).filter(is_stale))
                return
            # Materialize the cache so the joins are planned with the actual, small size of the ranges.
            ranges.count()
            recomputed = filter_by_range(
                compute(filter_by_range(inputs, input_filter)).filter(is_stale),
                IN_TIME_RANGE,
            )
            outdated = filter_by_range(
                table.read_with_files(periods).filter(is_stale), IN_TIME_RANGE
            )
            table.revise(
                recomputed,
                outdated,
                lambda existing: filter_by_range(existing, f"NOT ({IN_TIME_RANGE})"),
            )

        affects_range = (
            f"unix_micros(ts) > _from - {self._reach} AND unix_micros(ts) < _until"
        )
        with cached(group_ranges):
            history = self._history(
                periods | {period - 1 for period in periods}, start - self._reach, end
            )
            refresh_table(
                self._groups, group_ranges, history, affects_range, self._evaluated
            )
        if self._combine:
            refresh_table(
                self._results,
                period_ranges,
                self._groups.read(periods).filter(is_stale),
                IN_TIME_RANGE,
                self._combined,
            )

    def _spans(self, points: DataFrame, key: str) -> DataFrame:
        ts_micros = F.unix_micros("ts")
        return points.groupBy(key).agg(
            F.min(ts_micros).alias("_from"),
            (F.max(ts_micros) + self._reach).alias("_until"),
        )

    def _history(self, periods: set[int], start: int, end: int) -> DataFrame:
        source_table = self._samples.table
        time_filter = _in_time_range("ts", start, end)
        if not source_table:
            return self._points.read(periods).filter(time_filter)
        offsets = [*range(0, self._period, DAY_S * MICROS_PER_SECOND), self._period - 1]
        timestamps = (
            period * self._period + offset for period in periods for offset in offsets
        )
        days = {
            date(1970, 1, 1)
            + timedelta(microseconds=min(max(ts, MIN_EPOCH_MICROS), MAX_EPOCH_MICROS))
            for ts in timestamps
        }
        samples = source_table.read(
            days if source_table.partition_by == "day" else None
        ).filter(time_filter)
        return self._identified(samples).filter(F.col("period").isin(periods))

    def _identified(self, samples: DataFrame) -> DataFrame:
        return self._with_period(self._identify(samples), "ts")

    def _evaluated(self, points: DataFrame) -> DataFrame:
        return self._with_period(
            self._evaluate(deduplicate_samples(points.drop("period"))), "eval_ts"
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._with_period(self._combine(df), "eval_ts")

    def _with_period(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn("period", floor_div(F.unix_micros(time_col), self._period))


def _repartition_by_time(points: DataFrame) -> DataFrame:
    """Range-partition a large backlog by time, since each task sorts its output and writes one file per period."""
    num_partitions = estimate_num_partitions(points)
    return (
        points.repartitionByRange(
            num_partitions, "period", *LABEL_FINGERPRINT_COLUMNS, "ts"
        )
        if num_partitions
        else points
    )


def _in_time_range(time_col: str, start: int, end: int) -> Column:
    return (F.col(time_col) >= F.timestamp_micros(F.lit(start))) & (
        F.col(time_col) < F.timestamp_micros(F.lit(end))
    )
