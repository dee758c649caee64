"""Predict whether a student's next enrolment event will be active, based on their earlier activity."""

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tercet.functions.times import timestamp_ntz_literal
from tercet.operators.frames import cached, union_all
from tercet.sources.feeds import read_feeds
from tercet.sources.tables import open_table, publish
from tercet.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

# Time constants of the exponential decay features derived from the days since the last connection.
RECENCY_DAYS = (7, 30, 90)
# Probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-6


def enrolment_status_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2025-10-01",
) -> DataFrame:
    """Train a logistic regression on enrolment events before ``train_before`` and score the remaining events.

    Saves the model and writes the ``status_model_report`` table with the model path, its log loss on the
    scored events, and the log loss of a baseline that always predicts the training set's active rate.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    examples = checkpoint(
        build_examples(*read_feeds(spark, data_dir, "enrolments", "connection_logs"))
    )
    is_training = F.col("enrolled_at") < timestamp_ntz_literal(train_before)
    model = _train(examples.filter(is_training))
    scored = score_examples(model, examples.filter(~is_training))

    model_path = f"{out_dir}/status_models/{uuid.uuid4().hex}"
    active_rate = (
        examples.filter(is_training)
        .selectExpr("coalesce(avg(CAST(status AS INT)), 0.5D)")
        .first()[0]
    )
    report = scored.agg(
        F.lit(model_path).alias("model_path"),
        F.count("*").alias("scored_count"),
        _log_loss(F.col("probability")).alias("log_loss"),
        _log_loss(_clip_probability(F.lit(active_rate))).alias("constant_log_loss"),
    )
    model.save(model_path)
    log.info(
        "status model: %s",
        publish(report, f"{out_dir}/status_model_report").first().asDict(),
    )
    return scored


def load_status_model(spark: SparkSession, out_dir: str) -> LogisticRegressionModel:
    """Load the model saved in ``out_dir`` by the latest completed run."""
    report = open_table(spark, f"{out_dir}/status_model_report").read()
    return LogisticRegressionModel.load(report.first()["model_path"])


def build_examples(enrolments: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each distinct enrolment event with its ``status`` label and ``features`` from strictly earlier days.

    Activity is aggregated per student and day, so even the busiest account has at most one window row per day.
    """
    events = enrolments.dropna().withColumn(
        "day", F.unix_date(F.to_date("enrolled_at"))
    )
    connections = logs.select(
        "student_id", F.unix_date(F.to_date("logged_at")).alias("day")
    ).dropna()
    daily_activity = (
        union_all([events, connections])
        .groupBy("student_id", "day")
        .agg(
            F.expr("bool_or(status IS NULL) AS connected"),
            F.expr("bool_or(status) AS joined"),
            F.expr("bool_or(NOT status) AS withdrew"),
        )
    )
    prior_days = (
        Window.partitionBy("student_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day = F.col("day")
    history = daily_activity.select(
        "student_id",
        "day",
        F.isnotnull("joined").alias("has_event"),
        (day - F.max(F.when(F.col("connected"), day)).over(prior_days)).alias(
            "idle_days"
        ),
        F.last(F.when(F.col("joined"), 1.0).when(F.col("withdrew"), -1.0), True)
        .over(prior_days)
        .alias("last_status"),
        *(
            F.count_if(name).over(prior_days).alias(f"{name}_days")
            for name in ("connected", "joined", "withdrew")
        ),
    )
    features = history.filter("has_event").select(
        "student_id", "day", F.array(*_feature_columns()).alias("features")
    )
    labelled = events.groupBy("student_id", "day", "enrolled_at").agg(
        F.max("status").alias("status")
    )
    return labelled.join(features, ["student_id", "day"]).drop("day")


def score_examples(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict the ``probability`` that each example is active, strictly between 0 and 1.

    The coefficients are applied as a column expression. ``model.transform`` would serialise the training summary
    with every task, which fails in a session that has used an ``Observation``.
    """
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    probability = _clip_probability(
        1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
    return examples.select(
        "student_id", "enrolled_at", "status", probability.alias("probability")
    )


def _feature_columns() -> list[Column]:
    return [
        *(
            F.coalesce(F.exp(-F.col("idle_days") / days), F.lit(0.0))
            for days in RECENCY_DAYS
        ),
        F.isnull("idle_days").cast("double"),
        F.log1p("connected_days"),
        F.coalesce("last_status", F.lit(0.0)),
        F.log1p("joined_days") - F.log1p("withdrew_days"),
    ]


def _train(examples: DataFrame) -> LogisticRegressionModel:
    # Add one all-zero example per class to keep the fit finite when the training set is tiny or has a single class.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("status"),
        F.array_repeat(F.lit(0.0), len(_feature_columns())).alias("features"),
    )
    training_df = union_all([examples, pseudo_examples]).select(
        F.col("status").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    with cached(training_df):
        return LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(training_df)


def _clip_probability(probability: Column) -> Column:
    return F.greatest(
        F.least(probability, F.lit(1 - PROBABILITY_EPSILON)), F.lit(PROBABILITY_EPSILON)
    )


def _log_loss(probability: Column) -> Column:
    return -F.avg(
        F.log(F.when(F.col("status"), probability).otherwise(1 - probability))
    )
