"""Models trained on the stored transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import anomalies, linkage, scoring, zones
from tillwatch.plans.backtest import backtest_thresholds
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import fraud_reviews, stored_transactions

# Models train on transactions before this cutoff and score those at or after it.
TRAINING_CUT = datetime(2023, 9, 1)


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions from the cutoff onward with a fraud model trained on analyst labels."""
    stored = stored_transactions(spark, data_dir)
    reviews = fraud_reviews(spark, data_dir)
    return scoring.predict_fraud_scores(
        stored, reviews, TRAINING_CUT, new_scratch_path(spark, "fraud-model")
    ).rows


def failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each payment from the cutoff onward."""
    stored = stored_transactions(spark, data_dir)
    return scoring.predict_failure_probabilities(
        stored, TRAINING_CUT, new_scratch_path(spark, "failure-model")
    ).rows


def location_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payment locations into 20 zones and assign a zone to each transaction with coordinates."""
    stored = stored_transactions(spark, data_dir)
    centroids = zones.zone_table(spark, new_scratch_path(spark, "zones"))
    zones.fit_zones(stored, centroids)
    return zones.assign_zones(stored, centroids)


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by an anomaly score based on their locations, hours, amounts and failures."""
    return anomalies.compute_anomaly_scores(stored_transactions(spark, data_dir))


def resolve_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each email to its most likely user identity."""
    return linkage.resolve_identities(stored_transactions(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the distance and hotspot rules, reporting detected fraud and false positives per threshold."""
    labels = scoring.get_fraud_labels(fraud_reviews(spark, data_dir))
    return backtest_thresholds(stored_transactions(spark, data_dir), labels)
