"""Exact substring deduplication using a distributed suffix sort.

Suffixes are shuffled in runs (see ``suffix_runs``) and range-partitioned into buckets by their leading bytes, using
sampled boundaries. Each bucket is sorted with multikey quicksort, which makes duplicates adjacent. Suffixes that share
a prefix with a boundary are then compared across buckets by re-sorting only those suffixes on a longer prefix. This
handles skew: a passage that fills a third of the corpus is spread over as many buckets as needed, and no task holds
more than one bucket in memory.

Hashes are used only to filter out runs with a unique prefix and to partition the rest. Every duplicate is confirmed by
comparing bytes.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.llm.batches import limit_batch_bytes
from tercet.llm.corpus import document_key, unique_column_name, settle
from tercet.llm.suffix_runs import GRAM_BYTES, Run, split_into_runs, search_bucket
from tercet.operators.frames import union_all
from tercet.operators.joins import semi_join_parent
from tercet.operators.ordering import with_global_row_number

RUN_SCHEMA = "doc struct<id:long,text_hash:long>, start long, windows long, before long, lead long, core long, data binary"
SORT_KEY = ("lead", "core", "salt")
SAMPLES_PER_BUCKET = 32
# Caps the broadcast bucket boundaries at 96 MB. Beyond this limit, buckets get larger instead.
MAX_BUCKETS = 2**22
# With more buckets than this, each task processes several buckets sequentially.
MAX_TASKS = 2**16
# Each cross-boundary pass shrinks the range of anchor offsets by this factor.
NARROWING_FACTOR = 8
RUNS_PER_BATCH = 2**13


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_runs: int = 2**15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed``, the maximal removed spans as UTF-8 byte offsets ``start`` and ``end``, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span boundary may split a character. All occurrences are removed, including
    those that overlap or are in the same document, and matches never cross document boundaries. ``bucket_runs`` limits
    how much data a task holds in memory and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept unchanged. Identical rows count as
    duplicates, and ids may be null. Empty input returns no rows. Existing ``removed`` and ``kept`` columns are
    overwritten.
    """
    if min_bytes < GRAM_BYTES or bucket_runs < SAMPLES_PER_BUCKET:
        raise ValueError(
            f"min_bytes must be at least {GRAM_BYTES}, and bucket_runs at least {SAMPLES_PER_BUCKET}"
        )
    limit_batch_bytes(docs.sparkSession)
    key = document_key(id_col, text_col)
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(key.alias("doc"), content.alias("text")).filter(
        F.length("text") >= min_bytes
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("end")
    )
    spans = (
        _find_duplicate_runs(texts, min_bytes, bucket_runs)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(span)))
    )

    key_col = unique_column_name(docs, "doc")
    spans_col = unique_column_name(docs, "found")
    joined = docs.withColumn(key_col, key).join(
        spans.toDF(key_col, spans_col), key_col, "left"
    )
    result = F.arrow_udf(
        _remove_spans, "removed array<struct<start:long,end:long>>, kept binary"
    )(content, spans_col)
    return joined.withColumns(
        {"removed": result["removed"], "kept": result["kept"]}
    ).drop(key_col, spans_col)


def _find_duplicate_runs(
    texts: DataFrame, window_size: int, bucket_runs: int
) -> DataFrame:
    """Return runs whose windows cover exactly the duplicated bytes."""
    anchor_range = window_size - max(window_size // 4, GRAM_BYTES) + 1
    candidates = settle(_extract_run_positions(texts, window_size, anchor_range))
    duplicates = [candidates.filter(F.col("core").isNull())]
    candidates = candidates.filter(F.col("core").isNotNull())
    candidates = semi_join_parent(
        candidates,
        candidates.groupBy("core").count().filter(F.col("count") > 1),
        "core",
    )
    # Rebalance to avoid small files: the join's partitions are sized for all runs, but few runs remain after it.
    candidates = settle(candidates.hint("rebalance", "doc"))
    has_data = False
    sc = texts.sparkSession.sparkContext
    while num_runs := candidates.count():
        next_range = math.ceil(anchor_range / NARROWING_FACTOR)
        boundaries = sc.broadcast(
            _sample_bucket_boundaries(
                candidates, num_runs, max(bucket_runs, num_runs // MAX_BUCKETS)
            )
        )
        bucketed = _with_bucket(candidates, boundaries)
        runs = bucketed if has_data else _attach_run_data(bucketed, texts, window_size)
        results = settle(
            _search_buckets(runs, boundaries, window_size, anchor_range, next_range)
        )
        duplicates.append(results.filter(F.col("core").isNull()))
        candidates = results.filter(F.col("core").isNotNull())
        anchor_range = next_range
        has_data = True
    return union_all(duplicates)


def _extract_run_positions(
    texts: DataFrame, window_size: int, anchor_range: int
) -> DataFrame:
    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_run_batches(
                batch["doc"],
                split_into_runs(batch["text"].to_pylist(), window_size, anchor_range),
            )

    return texts.mapInArrow(extract_runs, RUN_SCHEMA)


def _attach_run_data(
    positions: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    def attach_data(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, run_lists = batch["text"].to_pylist(), batch["wanted"]
            all_runs = pa.RecordBatch.from_struct_array(run_lists.flatten())
            all_doc_indices = run_lists.value_parent_indices()
            for offset in range(0, len(all_runs), RUNS_PER_BATCH):
                runs = all_runs.slice(offset, RUNS_PER_BATCH)
                doc_indices = all_doc_indices.slice(offset, RUNS_PER_BATCH)
                starts = runs["start"].to_numpy()
                spans = zip(
                    doc_indices.to_numpy(),
                    starts,
                    starts + runs["windows"].to_numpy() + window_size - 1,
                    strict=True,
                )
                data = pa.array(
                    [contents[doc_index][start:end] for doc_index, start, end in spans],
                    pa.binary(),
                )
                yield runs.append_column(
                    "doc", batch["doc"].take(doc_indices)
                ).append_column("data", data)

    numeric_cols = positions.drop("doc", "data").columns
    runs_by_doc = positions.groupBy("doc").agg(
        F.collect_set(F.struct(*numeric_cols)).alias("wanted")
    )
    return texts.join(runs_by_doc, "doc").mapInArrow(
        attach_data, positions.select(*numeric_cols, "doc", "data").schema
    )


def _salt() -> Column:
    """Return the salt at the end of the sort key, which lets identical suffixes span multiple buckets."""
    return F.xxhash64("doc", "start").alias("salt")


def _sample_bucket_boundaries(
    runs: DataFrame, num_runs: int, bucket_runs: int
) -> np.ndarray:
    """Return the sort keys at which buckets start, sorting the sample on the cluster and collecting only those keys."""
    if num_runs <= bucket_runs:
        return _build_sort_keys(*np.empty((len(SORT_KEY), 0), np.int64))
    sample = runs.select("lead", "core", _salt()).filter(
        F.pmod("salt", F.lit(bucket_runs)) < SAMPLES_PER_BUCKET
    )
    boundaries = with_global_row_number(sample, SORT_KEY, "place").filter(
        F.col("place") % SAMPLES_PER_BUCKET == 0
    )
    return np.sort(_build_sort_keys(*boundaries.select(*SORT_KEY).toArrow().columns))


def _build_sort_keys(*columns: pa.Array) -> np.ndarray:
    return np.rec.fromarrays([np.asarray(column) for column in columns], names=SORT_KEY)


def _with_bucket(runs: DataFrame, boundaries: Broadcast) -> DataFrame:
    @F.arrow_udf("int")
    def bucket_udf(lead: pa.Array, core: pa.Array, salt: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries.value, _build_sort_keys(lead, core, salt), "right"
            ),
            pa.int32(),
        )

    return runs.withColumn("bucket", bucket_udf("lead", "core", _salt()))


def _search_buckets(
    runs: DataFrame,
    boundaries: Broadcast,
    window_size: int,
    anchor_range: int,
    next_range: int,
) -> DataFrame:
    def search(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        is_at_boundary = np.isin(
            bucket["core"],
            boundaries.value["core"][max(bucket_id - 1, 0) : bucket_id + 1],
        )
        results = search_bucket(
            bucket, is_at_boundary, window_size, anchor_range, next_range
        )
        return pa.Table.from_batches(
            _build_run_batches(bucket["doc"].combine_chunks(), results)
        )

    # Assign buckets round-robin, since hash partitioning would give some tasks several and others none.
    num_tasks = min(len(boundaries.value) + 1, MAX_TASKS)
    return (
        runs.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(search, RUN_SCHEMA)
    )


def _build_run_batches(
    doc_keys: pa.Array, runs: Iterator[Run]
) -> Iterator[pa.RecordBatch]:
    """Yield runs as one or more record batches, resolving each run's ``doc`` index against ``doc_keys``."""
    while True:
        chunk = list(islice(runs, RUNS_PER_BATCH))
        *numeric_cols, data = (
            zip(*chunk, strict=True) if chunk else [()] * len(Run._fields)
        )
        indices, *numeric_cols = (
            pa.array(column, pa.int64()) for column in numeric_cols
        )
        yield pa.record_batch(
            [doc_keys.take(indices), *numeric_cols, pa.array(data, pa.binary())],
            list(Run._fields),
        )
        if len(chunk) < RUNS_PER_BATCH:
            return


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), sorted_spans.to_pylist(), strict=True):
        removed_spans, segments, prev_end = [], [], 0
        for span in spans or ():
            if span["start"] > prev_end or not removed_spans:
                segments.append(text[prev_end : span["start"]])
                removed_spans.append(span)
            removed_spans[-1]["end"] = prev_end = max(prev_end, span["end"])
        results.append(
            {"removed": removed_spans, "kept": b"".join([*segments, text[prev_end:]])}
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
    )
