"""Logistic regression models for fraud and payment failure, evaluated on a time-based train/test split."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tillwatch.functions.payments import failed, is_successful
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.models.features import build_payment_features
from tillwatch.scratch import checkpoint

log = logging.getLogger(__name__)

_L2_REG_PARAM = 0.01
_MIN_PROBABILITY = 1e-6


class ScoringResult(NamedTuple):
    """Scores for transactions at or after the cutoff, with evaluation metrics."""

    rows: DataFrame
    quality: dict[str, float | None]


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review outcome for each transaction as `label` (1 for fraud)."""
    latest_outcome = max_by("is_fraud", struct("reviewed_at", "review_id"))
    return (
        reviews.dropna(subset="is_fraud")
        .groupBy("transaction_id")
        .agg(latest_outcome.cast("double").alias("label"))
    )


def predict_fraud_scores(
    transactions: DataFrame, reviews: DataFrame, cutoff: datetime, model_path: str
) -> ScoringResult:
    """Train on reviewed transactions before `cutoff`, and predict a `fraud_score` (0 to 1) for all from `cutoff` on."""
    examples = build_payment_features(transactions).join(
        get_fraud_labels(reviews), "transaction_id", "left"
    )
    scored, _ = _train_and_score(examples, cutoff, model_path)
    labelled = scored.dropna()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    metrics = {
        "area_under_roc": (
            evaluator.evaluate(labelled)
            if _has_both_labels(_compute_positive_rate(labelled))
            else None
        )
    }
    log.info("Fraud model on later transactions: %s", metrics)
    return ScoringResult(
        scored.select("transaction_id", col("score").alias("fraud_score")), metrics
    )


def predict_failure_probabilities(
    transactions: DataFrame, cutoff: datetime, model_path: str
) -> ScoringResult:
    """Train on finished payments created before `cutoff`, and predict `failure_probability` for those from `cutoff` on."""
    examples = (
        build_payment_features(transactions)
        .where(failed() | is_successful())
        .withColumn("label", failed().cast("double"))
    )
    scored, base_rate = _train_and_score(examples, cutoff, model_path)

    def log_loss(probability: Column) -> Column:
        return avg(
            -F.log(when(col("label") == 1, probability).otherwise(1 - probability))
        )

    losses = scored.agg(
        log_loss(col("score")).alias("log_loss"),
        log_loss(_clip_probability(lit(base_rate))).alias("constant_log_loss"),
    )
    metrics = losses.first().asDict()
    log.info("Failure model on later transactions: %s", metrics)
    return ScoringResult(
        scored.select("transaction_id", col("score").alias("failure_probability")),
        metrics,
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to the output of `build_payment_features`, adding a `score` strictly between 0 and 1."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _add_feature_vector(examples)
    )
    return predictions.select(
        *examples.columns,
        _clip_probability(vector_to_array("probability")[1]).alias("score")
    )


def _train_and_score(
    examples: DataFrame, cutoff: datetime, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train and save a model. Return the test rows with `label` and `score`, and the training set's positive rate."""
    is_before_cutoff = col("created_at") < timestamp_ntz_literal(cutoff)
    train_df = checkpoint(
        _add_feature_vector(
            examples.where(is_before_cutoff & col("label").isNotNull())
        ).select("vector", "label")
    )
    positive_rate = _compute_positive_rate(train_df)
    if not _has_both_labels(positive_rate):
        # Training needs both classes. Fall back to one zero vector per class, which yields a constant score.
        zero_vector = array_to_vector(
            array_repeat(lit(0.0), len(examples.schema["features"].dataType))
        )
        train_df = examples.sparkSession.range(2).select(
            zero_vector.alias("vector"), col("id").alias("label")
        )
    LogisticRegression(featuresCol="vector", regParam=_L2_REG_PARAM, tol=1e-4).fit(
        train_df
    ).save(model_path)
    return (
        checkpoint(
            score(examples.where(~is_before_cutoff), model_path).select(
                "transaction_id", "label", "score"
            )
        ),
        positive_rate,
    )


def _add_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("vector", array_to_vector(array("features.*")))


def _compute_positive_rate(labelled: DataFrame) -> float | None:
    return labelled.agg(avg("label")).first()[0]


def _has_both_labels(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
