"""Detect short-term patterns in a stream of stored transactions. Out-of-order and late rows are never dropped."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.types import LongType

from tillwatch.functions.payments import failed, is_successful, sum_or_zero
from tillwatch.functions.times import to_epoch_micros, timedelta_to_micros
from tillwatch.operators.filters import prune_by_batch
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.sessions import merge_sessions
from tillwatch.plans.behaviour import PAYMENT_KEYS, match_failures_to_retries
from tillwatch.plans.reports import FAILURE_THRESHOLD
from tillwatch.schema import AMOUNT_TYPE, TEXT_TYPE, TIMESTAMP_TYPE, TOTAL_TYPE, record
from tillwatch.scratch import checkpoint
from tillwatch.sources.tables import Table
from tillwatch.streaming.job import StreamJob

_COUNT_TYPE = LongType()
_ALERT_SCHEMA = record(
    agent_name=TEXT_TYPE,
    window_start=TIMESTAMP_TYPE,
    failed_count=_COUNT_TYPE,
    failed_amount=TOTAL_TYPE,
)
_SESSION_SCHEMA = record(
    email=TEXT_TYPE,
    started_at=TIMESTAMP_TYPE,
    ended_at=TIMESTAMP_TYPE,
    transaction_count=_COUNT_TYPE,
    failed_count=_COUNT_TYPE,
    success_amount=TOTAL_TYPE,
)
_ATTEMPT_SCHEMA = record(
    transaction_id=TEXT_TYPE,
    email=TEXT_TYPE,
    phone_number=TEXT_TYPE,
    amount=AMOUNT_TYPE,
    status=TEXT_TYPE,
    created_at=TIMESTAMP_TYPE,
)
_FAILURE_SCHEMA = record(
    failed_id=TEXT_TYPE, retry_id=TEXT_TYPE, wait_micros=_COUNT_TYPE
)

# One day at the default slot length of 15 minutes.
_SLOTS_PER_PERIOD = 96


class FailureBurstsStream(StreamJob):
    """Maintain one row in `alerts` for each agent and sliding window with more than `threshold` failures.

    Counts are held in streaming state. There is no watermark, so windows are never evicted;
    use the RocksDB state store, as `build_session` does, to keep the state off-heap.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        threshold: int = FAILURE_THRESHOLD,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        self.alerts = Table(
            spark, f"{output_dir}/alerts", _ALERT_SCHEMA, ["agent_name", "window_start"]
        )
        self.threshold = threshold
        self.window = window("created_at", length, slide)

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            df.where(failed())
            .groupBy("agent_name", self.window)
            .agg(
                count("*").alias("failed_count"),
                sum_or_zero("amount").alias("failed_amount"),
            )
            .where(col("failed_count") > self.threshold)
            .withColumn("window_start", col("window.start"))
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        # State is committed only when the batch is evaluated, so materialise it even if the write is skipped.
        self.alerts.merge(checkpoint(batch_df), label)


class UserSessionsStream(StreamJob):
    """Group each user's transactions into `sessions`, splitting on inactivity longer than `gap`.

    Spark's session windows require a watermark, which drops late rows. Instead, each batch is merged with
    the stored sessions it may overlap, superseding any that it extends or bridges. Sessions are bucketed
    by user, so a small batch reads few of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        self.sessions = Table(
            spark,
            f"{output_dir}/sessions",
            _SESSION_SCHEMA,
            ["email", "started_at"],
            bucketed_by=["email"],
        )
        self.gap = gap

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(col("created_at").isNotNull()).select(
            "email",
            col("created_at").alias("started_at"),
            col("created_at").alias("ended_at"),
            lit(1).alias("transaction_count"),
            when(failed(), 1).otherwise(0).alias("failed_count"),
            zeroifnull(when(is_successful(), col("amount"))).alias("success_amount"),
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        gap = lit(self.gap)
        bounds_df = batch_df.groupBy("email").agg(
            F.min("started_at").alias("earliest"), F.max("ended_at").alias("latest")
        )
        is_within_gap = (col("earliest") - col("ended_at") <= gap) & (
            col("started_at") - col("latest") <= gap
        )
        stored_df = self.sessions.read_near(batch_df, ["email"])
        affected_df = checkpoint(
            lookup_join(stored_df, bounds_df, ["email"])
            .where(is_within_gap)
            .select(*batch_df.columns)
        )

        intervals_df = affected_df.withColumn("arrivals", lit(0)).union(
            batch_df.withColumn("arrivals", lit(1).cast(_COUNT_TYPE))
        )
        merged_df = checkpoint(merge_sessions(intervals_df, ["email"], self.gap))
        superseded_df = affected_df.join(
            merged_df, list(self.sessions.keys), "left_anti"
        )
        self.sessions.merge(
            merged_df.where(col("arrivals") > 0), label, removing=superseded_df
        )


class FailedRetriesStream(StreamJob):
    """Record every failed payment in `failures`, along with its successful retry within `retry_window`, if any.

    Each batch is matched against stored attempts for the same payments in the same or adjacent time slots.
    Attempts are clustered by `period`, a range of consecutive slots, so unrelated periods are pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        retry_window: timedelta = timedelta(minutes=15),
    ):
        self.attempts = Table(
            spark,
            f"{output_dir}/attempts",
            record(_ATTEMPT_SCHEMA, period=_COUNT_TYPE),
            arranged_by=["period"],
        )
        self.failures = Table(
            spark, f"{output_dir}/failures", _FAILURE_SCHEMA, ["failed_id"]
        )
        self.within = retry_window

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(
            (failed() | is_successful()) & col("created_at").isNotNull()
        ).select(*_ATTEMPT_SCHEMA.names)

    def process(self, batch_df: DataFrame, label: str) -> None:
        slot = self._slot()
        # Read before appending so only earlier attempts are searched. A replayed batch also finds its
        # own rows, but duplicates do not affect the matches.
        history_df = self.attempts.read()
        appended_df = self.attempts.append(
            batch_df.withColumn("period", _slot_to_period(slot)), label
        )
        periods_df = appended_df.select(
            explode(array(_slot_to_period(slot - 1), _slot_to_period(slot + 1))).alias(
                "period"
            )
        )
        pruned_df = prune_by_batch(history_df, periods_df, "period")
        batch_slots_df = appended_df.select(
            *PAYMENT_KEYS, slot.alias("slot")
        ).distinct()
        search_slots_df = batch_slots_df.withColumn(
            "slot", explode(array(*[col("slot") + offset for offset in (-1, 0, 1)]))
        )
        candidates_df = lookup_join(
            pruned_df.withColumn("slot", slot),
            search_slots_df,
            search_slots_df.columns,
            "left_semi",
        )
        incoming_df = appended_df.withColumn("fresh", col("transaction_id").isNotNull())
        attempts_df = incoming_df.unionByName(
            candidates_df, allowMissingColumns=True
        ).select(*_ATTEMPT_SCHEMA.names, "fresh")
        matched_df = match_failures_to_retries(
            checkpoint(attempts_df), self.within, keeping=["fresh"]
        )

        # Slots are read in full, so any matched retry is the earliest. An older failure at the boundary
        # may have a retry outside the slots that were read, so leave its stored row unchanged.
        self.failures.merge(
            matched_df.where(col("fresh") | col("retry_id").isNotNull()), label
        )

    def _slot(self) -> Column:
        return floor(
            to_epoch_micros(col("created_at")) / timedelta_to_micros(self.within)
        )


def _slot_to_period(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_PERIOD)
