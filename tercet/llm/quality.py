"""Document quality classifier: an additive model over document-level text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.llm.additive_model import AdditiveModel, fit_additive_model
from tercet.llm.batches import limit_batch_bytes
from tercet.llm.corpus import unique_column_name, to_valid_utf8
from tercet.llm.text_features import Features, build_feature_matrix

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_interactions: int = 6,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Train a binary quality classifier on at most ``max_examples`` labelled documents.

    The examples with the smallest id hashes are sampled. Only that sample is broadcast, featurised and collected, so
    the corpus is scanned but not shuffled. The text is the model's only input.

    Labels that are null, are neither 0 nor 1, or have no matching document are ignored. Duplicate rows count as
    separate examples. With no examples, the model scores every text 0.5.
    """
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(build_feature_matrix(texts.to_pylist())), pa.list_(pa.float64())
        )

    id_hash = F.xxhash64("id", F.lit(seed))
    typed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    sampled_labels = (
        typed_labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(id_hash, "label")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    examples = texts.select(
        id_hash.alias("draw"), "label", extract_features("text").alias("features")
    )
    # Apply the limit again, since duplicate document ids can fan out the join.
    examples = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(Features._fields))
    )
    return fit_additive_model(
        feature_matrix, examples["label"].to_numpy(), num_interactions
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add each text's predicted probability of label 1 as ``score_col``, without a shuffle.

    Null, empty and blank texts are all scored as a text with no words. Identical texts get identical scores, and an
    existing ``score_col`` column is replaced.
    """
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(build_feature_matrix(texts.to_pylist())))

    return docs.withColumn(score_col, predict_scores(to_valid_utf8(text_col)))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = QUALITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, leaving their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, text_col, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def explain_model(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return the model's lookup tables with one row per cell: ``features``, their ``upper_bounds`` and ``log_odds``."""
    cells = [
        (
            [Features._fields[feature_index] for feature_index in term.features],
            [
                float(np.append(bin_edges, np.inf)[bin_index])
                for bin_edges, bin_index in zip(term.edges, cell, strict=True)
            ],
            float(log_odds),
        )
        for term in model.terms
        for cell, log_odds in np.ndenumerate(term.table)
    ]
    return spark.createDataFrame(
        cells, "features array<string>, upper_bounds array<double>, log_odds double"
    )
