"""Sessionisation of activity intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.operators.ordered import OrderedGroups


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each group's intervals (`started_at`, `ended_at`) that are at most `max_gap` apart, summing other columns.

    An interval can be a single event or a session, so late-arriving events can be merged into existing sessions.
    """
    measure_fields = intervals.drop(*keys, "started_at", "ended_at").schema
    measure_sums = {
        field.name: F.sum(field.name).cast(field.dataType) for field in measure_fields
    }
    aggregates = {"ended_at": F.max("ended_at"), **measure_sums}
    continues_session = col("started_at") - col("_active_until") <= lit(max_gap)
    new_session_start = when(continues_session, None).otherwise(col("started_at"))
    return (
        OrderedGroups.of(intervals, keys, ["started_at"])
        .merged_ties(**aggregates)
        .max_before(_active_until=col("ended_at"))
        .max_before(_opened_at=new_session_start)
        .rows.groupBy(
            *keys, coalesce(new_session_start, "_opened_at").alias("started_at")
        )
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
