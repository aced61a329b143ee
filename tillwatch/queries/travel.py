"""Geospatial queries on users' transaction locations."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import reports, travel
from tillwatch.plans.loading import get_new_rows
from tillwatch.queries.workspace import get_clean_staged_rows
from tillwatch.scratch import checkpoint, new_scratch_path
from tillwatch.sources.dataset import stored_transactions


def distant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with transactions more than 5 km apart, sorted by descending distance."""
    return reports.distant_users(stored_transactions(spark, data_dir))


def max_distance_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact maximum distance for every user with two or more distinct timestamps, for threshold tuning."""
    return reports.user_distances(
        stored_transactions(spark, data_dir), far_meters=-math.inf
    )


def distant_user_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farthest pair of transactions for each distant user."""
    return travel.find_distant_user_evidence(stored_transactions(spark, data_dir))


def approx_distant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's maximum distance to within 1%."""
    return travel.estimate_max_distances(stored_transactions(spark, data_dir))


def refresh_distant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved distant-user report with the new staged rows, marking newly flagged users."""
    stored = stored_transactions(spark, data_dir)
    report = travel.distant_users_table(spark, new_scratch_path(spark, "distant-users"))
    report.replace(reports.user_distances(stored))
    new_rows = checkpoint(
        get_new_rows(get_clean_staged_rows(spark, data_dir), stored).select(
            *stored.columns
        )
    )
    return travel.refresh_distant_users(report, stored.union(new_rows), new_rows)


def far_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of transaction pairs over 5 km apart, to separate outliers from regular travel."""
    return travel.count_far_pairs_per_user(stored_transactions(spark, data_dir))


def geodesic_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and elapsed time between each user's consecutive transactions."""
    return travel.compute_hops(stored_transactions(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive transactions by a user that are too far apart for the elapsed time."""
    return travel.detect_impossible_travel(stored_transactions(spark, data_dir))


def unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions more than 5 km from all of the user's previous locations."""
    return travel.detect_new_locations(stored_transactions(spark, data_dir))


def user_home_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's home location."""
    return travel.estimate_home_locations(stored_transactions(spark, data_dir))


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely false positives: transactions far from home that would be near it with lat and lon swapped."""
    return travel.detect_swapped_coordinates(stored_transactions(spark, data_dir))


def co_located_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who transact within 100 metres and 10 minutes of each other."""
    return travel.find_co_located_users(stored_transactions(spark, data_dir))
