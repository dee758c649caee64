"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages but the last preserve their input columns, including any extra ones.

Texts are never truncated. Null text is treated as empty and stays null, and all other columns are nullable too.
Duplicate rows are treated as separate documents, so they get the same score and deduplication keeps one of them.
Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.llm import jobs
from tercet.llm.byte_level import Vocabulary
from tercet.llm.corpus import unique_column_name, read_table, materialise_parquet
from tercet.llm.mixing import mix
from tercet.llm.quality import drop_low_quality
from tercet.llm.sanitise import sanitise
from tercet.llm.simhash import drop_near_duplicates
from tercet.operators.sizing import repartition_if_small
from tercet.sources.workspace import resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(docs, jobs.train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and recompute ``n_chars`` for modified texts."""
    spans_col = unique_column_name(docs, "spans")
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        sanitise(docs, spans_col=spans_col)
        .withColumn("n_chars", n_chars)
        .drop(spans_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their ``doc_id``."""
    return mix(docs, jobs.assign_cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and compute digests of the token ids and the decoded text."""
    return jobs.compute_round_trip_digests(docs, Vocabulary())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", remove_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each to ``<out_dir>/<stage name>`` for the next to read."""
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_parquet(
            stage(spark, repartition_if_small(docs), sf_dir), f"{output_folder}/{name}"
        )
    return docs
