"""Queries on linked user identities."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import identities
from tillwatch.sources.dataset import fraud_reviews, stored_transactions


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers shared by multiple users."""
    return identities.shared_phones(stored_transactions(spark, data_dir))


def similar_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of emails that share a phone number and have an edit distance of one."""
    return identities.find_similar_emails(stored_transactions(spark, data_dir))


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into identity rings: connected components linked by shared phone numbers."""
    return identities.find_identity_rings(stored_transactions(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user, phone and agent by propagating risk from confirmed fraud."""
    return identities.propagate_risk(
        stored_transactions(spark, data_dir), fraud_reviews(spark, data_dir)
    )
