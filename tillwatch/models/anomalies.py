"""Unsupervised anomaly detection on user behaviour.

A user's score is the Mahalanobis distance of their profile from the mean, which also detects unusual
combinations of ordinary values. The mean and covariance are fitted twice, the second time excluding
the outliers from the first fit, so that outliers cannot mask each other.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from tillwatch.functions.coordinates import get_normalized_point, to_unit_vector
from tillwatch.functions.geodesy import EQUATOR_RADIUS
from tillwatch.functions.payments import failed
from tillwatch.models.features import is_night, log_scaled_amount
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.scratch import checkpoint

_INLIER_FRACTION = 0.95
# Added to the denominator of each rate so that a single transaction cannot produce an extreme value.
_PRIOR_ROWS = 4
# Added to every variance to avoid division by zero when a feature is constant across inliers.
_MIN_VARIANCE = 1e-3


def build_user_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each user's `transaction_count` and `habits` (a struct of numeric features) in a single aggregation."""
    spread_km = sqrt(
        sum(var_pop(axis) for axis in to_unit_vector(*get_normalized_point()).values())
    ) * (EQUATOR_RADIUS / 1000)
    smoothed_count = count("*") + _PRIOR_ROWS
    features = {
        "volume": log(count("*")),
        "places": log1p(zeroifnull(spread_km)),
        "night_hours": count_if(is_night()) / smoothed_count,
        "failures": count_if(failed()) / smoothed_count,
        "usual_amount": avg(log_scaled_amount()),
        "largest_amount": F.max(log_scaled_amount()),
    }
    profile = struct(*[value.alias(name) for name, value in features.items()])
    return transactions.groupBy("email").agg(
        count("*").alias("transaction_count"), profile.alias("habits")
    )


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return each user's `anomaly_score`, rank by score (`position`) and top contributing feature (`main_signal`)."""
    profiles = checkpoint(build_user_profiles(transactions))
    feature_names = profiles.schema["habits"].dataType.names
    initial_scores = _score_profiles(profiles, feature_names, fitted_on=profiles)
    threshold = initial_scores.agg(
        percentile_approx("anomaly_score", _INLIER_FRACTION)
    ).first()[0]
    scored = _score_profiles(
        profiles,
        feature_names,
        fitted_on=initial_scores.where(col("anomaly_score") <= lit(threshold)),
    )

    with_sort_keys = scored.withColumns(
        {"everyone": lit(0), "calm": -col("anomaly_score")}
    )
    ranked = (
        OrderedGroups.of(with_sort_keys, ["everyone"], ["calm", "email"])
        .running_sum(position=lit(1))
        .rows
    )
    return ranked.select(
        "email", "position", "anomaly_score", "main_signal", "transaction_count"
    )


def _score_profiles(
    profiles: DataFrame, feature_names: Sequence[str], fitted_on: DataFrame
) -> DataFrame:
    values = [col("habits")[name] for name in feature_names]
    moments = [*map(avg, values), *[covar_pop(a, b) for a in values for b in values]]
    mean, covariance = np.split(
        np.nan_to_num(np.array(fitted_on.agg(*moments).first(), dtype=float)),
        [len(feature_names)],
    )
    precision = np.linalg.inv(
        covariance.reshape(len(feature_names), -1)
        + _MIN_VARIANCE * np.eye(len(feature_names))
    )
    deviations = [
        value - feature_mean for value, feature_mean in zip(values, mean.tolist())
    ]

    def compute_contribution(
        name: str, deviation: Column, weights: list[float]
    ) -> Column:
        contribution = deviation * sum(
            other * weight for other, weight in zip(deviations, weights)
        )
        return struct(contribution.alias("share"), lit(name).alias("habit"))

    contributions = array(
        *map(compute_contribution, feature_names, deviations, precision.tolist())
    )
    squared_distance = sum(col("shares")[i].share for i in range(len(feature_names)))
    return profiles.withColumn("shares", contributions).withColumns(
        {
            "anomaly_score": sqrt(F.abs(squared_distance)),
            "main_signal": array_max("shares").habit,
        }
    )
