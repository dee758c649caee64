"""Mixing sources to target weights by systematic sampling.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy counts. The
intervals are shifted by one random offset, and a document is sampled once for every integer in its interval, so its
copy count is the expected value rounded down or up. Since documents are ordered by size, the rounding errors of
similar documents cancel out and each source's sampled word count is close to its target.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tercet.llm.corpus import unique_column_name, settle

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Copy counts use fixed-point integers at this scale, so that sums don't depend on the order of addition.
FIXED_POINT_SCALE = 2**30
SIZE_CLASSES_PER_DOUBLING = 8


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    plan_col: str = "mix",
) -> DataFrame:
    """Add a struct with each document's ``size`` in words, ``source_size``, source ``target`` and number of ``copies``.

    The word budget, ``share`` times the total word count, is split across sources by ``weights`` (a mapping, or a
    DataFrame of ``source`` and ``weight``). Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed to the other sources by weight.

    Prefix sums are computed in two levels: totals per stratum (source, size class and hash bucket), and running sums
    within each stratum. The bucket count scales with the square root of the row count, so neither level puts a whole
    source in one task. The result depends on the rows and ``seed``, not on row order or partitioning.

    Null is treated as a regular source. A source with no positive weight or no words gets no copies. Null and empty
    texts have size 0 and are sampled like any other document. Duplicate rows count as separate documents, and ids may
    be null. An empty table yields no rows. An existing ``plan_col`` column is replaced.
    """
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    temp_cols = [
        unique_column_name(docs, f"{plan_col}_{name}")
        for name in ("size", "draw", "stratum", "line")
    ]
    size_col, hash_col, stratum_col, sampling_col = temp_cols
    num_buckets = math.isqrt(docs.count()) // 4 + 1
    sized_df = docs.withColumns(
        {
            size_col: word_count(text_col),
            hash_col: F.xxhash64(id_col, text_col, F.lit(seed)),
        }
    )
    stratified_df = sized_df.withColumn(
        stratum_col,
        F.struct(
            _source_key(source_col).alias("source"),
            F.floor(F.log2(F.col(size_col) + 1) * SIZE_CLASSES_PER_DOUBLING).alias(
                "size_class"
            ),
            F.pmod(hash_col, F.lit(num_buckets)).alias("stripe"),
        ),
    )
    totals = stratified_df.groupBy(F.col(stratum_col).alias("stratum")).agg(
        F.count("*").alias("docs"), F.sum(size_col).alias("size")
    )
    strata = settle(totals.withColumn("source", F.col("stratum.source")))
    offsets_df = _compute_sampling_offsets(
        strata,
        _compute_source_targets(strata, weights, share, max_copies),
        max_copies,
        seed,
    ).toDF(stratum_col, sampling_col)

    stratum_window = Window.partitionBy(stratum_col).orderBy(size_col, id_col, hash_col)
    expected_copies = F.col(sampling_col)["expected"]
    end = F.col(sampling_col)["start"] + F.sum(expected_copies).over(
        stratum_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    plan = F.struct(
        F.col(size_col).alias("size"),
        F.col(sampling_col)["source_size"].alias("source_size"),
        F.col(sampling_col)["target"].alias("target"),
        (_floor_copies(end) - _floor_copies(end - expected_copies))
        .cast("int")
        .alias("copies"),
    )
    return (
        stratified_df.join(offsets_df, stratum_col)
        .withColumn(plan_col, plan)
        .drop(*temp_cols)
    )


def mix(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float], **options
) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` by its copy count from ``plan_mix`` with ``options``."""
    plan_col = unique_column_name(docs, "mix")
    planned_df = plan_mix(docs, weights, plan_col=plan_col, **options)
    return planned_df.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key by wrapping the source in a struct."""
    return F.struct(F.col(source_col).cast("string").alias("name"))


def _floor_copies(position: Column) -> Column:
    return F.shiftright(position, FIXED_POINT_SCALE.bit_length() - 1)


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling.

    The number of words per unit of weight is raised until the budget is allocated or every weighted source is capped.
    """
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    valid_weights = valid_weights.groupBy(_source_key("source").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = strata.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = settle(
        sizes.join(valid_weights, "source", "left").fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * level, cap).alias("target"),
            )
        level = next_level


def _compute_sampling_offsets(
    strata: DataFrame, targets: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Return each stratum with a struct of its fractional offset and its source's sampling rate, size and target."""
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    rates_df = strata.join(
        targets.withColumn("expected", F.round(rate * FIXED_POINT_SCALE).cast("long")),
        "source",
    )
    length = F.col("docs") * F.col("expected") % FIXED_POINT_SCALE
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(FIXED_POINT_SCALE))
    start = (
        offset
        + F.sum(length).over(Window.partitionBy("source").orderBy("stratum"))
        - length
    ) % FIXED_POINT_SCALE
    return rates_df.select(
        "stratum", F.struct(start.alias("start"), "expected", "source_size", "target")
    )
