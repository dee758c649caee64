"""Jobs that run each operator on its full table with production settings and report metrics per input row.

Each job takes the folder containing the ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet tables. Large
outputs are reported as digests so that runs are cheap to compare; call the operator directly for texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.llm import bpe, mixing, quality, simhash, token_store, warc
from tercet.llm.additive_model import AdditiveModel
from tercet.llm.byte_level import Vocabulary
from tercet.llm.collision_search import approximate_neighbours
from tercet.llm.corpus import read_documents, read_table
from tercet.llm.hamming_search import find_hamming_neighbours, binary_quantise
from tercet.llm.sanitise import SPAN_KINDS, sanitise
from tercet.llm.suffix_dedup import remove_duplicate_substrings
from tercet.operators.ordering import with_global_row_number
from tercet.sources.workspace import resolve_output_folder

QUERY_STRIDE = 100
FOLDS = 5
WEIGHT_CYCLE = 3


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the approximate ``k`` nearest embeddings by Euclidean distance for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors, select_query_vectors(vectors), k)


def sign_code_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest binary-quantised embeddings by Hamming distance for each id divisible by 100."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", binary_quantise(F.col("embedding")).alias("code")
    )
    return find_hamming_neighbours(codes, select_query_vectors(codes), k)


def page_archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to Zstandard WARC files, then read them back and report each record's metadata."""
    folder = resolve_output_folder(spark, out_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as entropy-coded token ids, then read back each one's offset, token count and checksum."""
    folder = resolve_output_folder(spark, out_dir)
    token_store.write_texts(
        read_table(spark, data_dir, "documents"), folder, Vocabulary(tokenizer_path)
    )
    tokens_df = token_store.read_ids(spark, folder)
    return tokens_df.select(
        "doc_id", "start", _count("ids").alias("n_tokens"), "ids_crc32"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and spans of PII and identifying terms in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    *pii_kinds, term_kind = SPAN_KINDS
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in pii_kinds),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        _count(filter_spans(term_kind)).alias("n_term"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the held-out fold."""
    docs = read_documents(spark, data_dir)
    scored_df = quality.score_quality(docs, train_quality_model(docs, data_dir))
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and of the decoded text."""
    return compute_round_trip_digests(
        read_documents(spark, data_dir), Vocabulary(tokenizer_path)
    ).drop("ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled per document for a corpus-sized mix weighted by ``assign_cyclic_weights``."""
    docs = read_documents(spark, data_dir)
    plans = mixing.plan_mix(docs, assign_cyclic_weights(docs)).select("doc_id", "mix.*")
    sampled_words = F.col("size") * F.col("copies")
    return plans.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Report how much substring deduplication removes from each document, and a digest of the remaining text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def select_query_vectors(vectors: DataFrame) -> DataFrame:
    """Select the rows that the search jobs use as queries."""
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def is_held_out() -> Column:
    """Return whether a document is in the fold (one of five) held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def train_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality model on ``docs``, excluding the held-out labels."""
    return quality.fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place", start=0
    )
    return sources.select("source", (F.col("place") % WEIGHT_CYCLE + 1).alias("weight"))


def compute_round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ``ids``, their count and digest, and the digest of the decoded text."""
    return bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")
