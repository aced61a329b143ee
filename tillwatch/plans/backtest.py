"""Backtest the distance and hotspot report thresholds against analysts' fraud labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.functions.coordinates import get_grid_cell
from tillwatch.functions.payments import failed
from tillwatch.plans.reports import FAILURE_THRESHOLD, FAR_METERS, user_distances
from tillwatch.scratch import checkpoint

# Multipliers for a report's default threshold: powers of two from 0.5 to 1,024.
THRESHOLD_FACTORS = tuple(2**power / 2 for power in range(12))


def backtest_thresholds(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute flagged row counts and fraud precision and recall for each `rule` and `threshold`.

    A rule flags all rows of any user or grid cell that its report would list. `labels` provides a `label`
    (1 for fraud) for a subset of `transaction_id`s. User and cell metrics are computed once for all thresholds.
    """
    labelled = transactions.join(labels, "transaction_id", "left")
    labelled = checkpoint(labelled.select("email", "status", *get_grid_cell(), "label"))
    label = col("label")
    counts = (
        count("*").alias("rows"),
        count_if(label == 1).alias("fraud"),
        count_if(label == 0).alias("honest"),
    )
    distances = user_distances(transactions, FAR_METERS * min(THRESHOLD_FACTORS)).toDF(
        "email", "measure"
    )
    user_stats = labelled.groupBy("email").agg(*counts).join(distances, "email", "left")
    cell_stats = labelled.groupBy("grid_lat", "grid_lon").agg(
        *counts, count_if(failed()).alias("measure")
    )
    results = _evaluate_rule("distant_users", user_stats, FAR_METERS).union(
        _evaluate_rule("failure_hotspots", cell_stats, FAILURE_THRESHOLD)
    )
    true_positives = col("caught")
    return results.withColumns(
        {
            "fraud_precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
            "fraud_recall": try_divide(true_positives, true_positives + col("missed")),
        }
    )


def _evaluate_rule(
    rule: str, group_stats: DataFrame, base_threshold: float
) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    def evaluate_threshold(threshold: int) -> Column:
        is_flagged = zeroifnull("measure") > threshold
        return struct(
            lit(rule).alias("rule"),
            lit(threshold).cast("long").alias("threshold"),
            sum_if("rows", is_flagged).alias("flagged_rows"),
            sum_if("fraud", is_flagged).alias("caught"),
            sum_if("honest", is_flagged).alias("false_alarms"),
            sum_if("fraud", ~is_flagged).alias("missed"),
        )

    metrics = array(
        *[
            evaluate_threshold(int(base_threshold * factor))
            for factor in THRESHOLD_FACTORS
        ]
    )
    return group_stats.agg(metrics.alias("outcomes")).select(inline("outcomes"))
