"""Streaming jobs that incrementally maintain the three fraud reports.

State is kept in tables rather than Spark's state store: it never expires, the state for a single key
can be too large for one task, and each batch only needs to read the keys it affects.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    to_date,
)
from pyspark.sql.types import DateType, DoubleType, LongType

from tillwatch.functions.coordinates import has_location, get_grid_cell
from tillwatch.functions.payments import failed
from tillwatch.operators.joins import join_on
from tillwatch.plans import reports
from tillwatch.plans.loading import deduplicate_keep_first
from tillwatch.plans.travel import distant_users_table, update_distant_users
from tillwatch.plans.validation import get_clean_rows
from tillwatch.plans.versions import apply_deltas
from tillwatch.schema import (
    COORDINATE_TYPE,
    STORED_SCHEMA,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    TOTAL_TYPE,
    record,
)
from tillwatch.scratch import checkpoint
from tillwatch.sources.tables import Table
from tillwatch.sources.transactions import TransactionTable
from tillwatch.streaming.job import StreamJob


class DistantUsersStream(StreamJob):
    """Maintain the distant-users `report` over all stored transactions seen so far, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        far_meters: float = reports.FAR_METERS,
    ):
        history_schema = record(
            email=TEXT_TYPE,
            lat=COORDINATE_TYPE,
            lon=COORDINATE_TYPE,
            created_at=TIMESTAMP_TYPE,
        )
        self.history = Table(
            spark, f"{output_dir}/history", history_schema, bucketed_by=["email"]
        )
        self.report = distant_users_table(spark, f"{output_dir}/report")
        self.far_meters = far_meters

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(has_location() & col("created_at").isNotNull()).select(
            *self.history.schema.names
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Only the earliest and latest timestamps at each location determine whether two locations form a pair.
        time_bounds = array_distinct(array(F.min("created_at"), F.max("created_at")))
        locations_df = batch_df.groupBy("email", "lat", "lon").agg(
            explode(time_bounds).alias("created_at")
        )
        appended_df = self.history.append(locations_df, label)
        update_distant_users(
            self.report,
            self.history.read_near(appended_df, ["email"]),
            appended_df,
            label,
            self.far_meters,
        )


class FailureHotspotsStream(StreamJob):
    """Count distinct failed transactions per grid cell and day from a stream of staged rows.

    Rows received more than `max_delay` after creation are routed to `late` instead. Lateness is evaluated
    per row; a watermark would make it depend on batch boundaries and clock skew in other rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_delay: timedelta = timedelta(hours=48),
    ):
        key_schema = record(
            day=DateType(), grid_lat=DoubleType(), grid_lon=DoubleType()
        )
        self.late = Table(
            spark,
            f"{output_dir}/late",
            record(
                record(row_id=LongType(), received_at=TIMESTAMP_TYPE), STORED_SCHEMA
            ),
        )
        self.seen = Table(
            spark, f"{output_dir}/seen", record(key_schema, transaction_id=TEXT_TYPE)
        )
        counts_schema = record(key_schema, failed_transaction_count=LongType())
        self.counts = Table(
            spark, f"{output_dir}/counts", counts_schema, key_schema.names
        )
        self.max_delay = max_delay

    def hotspots(self, threshold: int = reports.FAILURE_THRESHOLD) -> DataFrame:
        """Return the grid cells and days with more than `threshold` failures so far."""
        return self.counts.read().where(col("failed_transaction_count") > threshold)

    def prepare(self, df: DataFrame) -> DataFrame:
        return get_clean_rows(df.where(failed() & col("created_at").isNotNull()))

    def process(self, batch_df: DataFrame, label: str) -> None:
        batch_df = checkpoint(batch_df)
        is_late = col("received_at") - col("created_at") > lit(self.max_delay)
        self.late.append(batch_df.where(is_late), label)

        on_time_df = batch_df.where(~is_late).select(
            to_date("created_at").alias("day"), *get_grid_cell(), "transaction_id"
        )
        # On-time rows are recent, so this filter prunes nearly all of the history.
        recent_df = self.seen.read().where(
            col("day") >= lit(on_time_df.agg(F.min("day")).first()[0])
        )
        unseen_df = self.seen.append(
            join_on(on_time_df.distinct(), recent_df, on_time_df.columns, "left_anti"),
            label,
        )
        deltas_df = unseen_df.groupBy(*self.counts.keys).agg(
            count("*").alias("failed_transaction_count")
        )
        self.counts.merge(apply_deltas(self.counts, deltas_df), label)


class TopAgentsStream(StreamJob):
    """Append new transactions to a table and refresh its top-agents leaderboard, `board`.

    Staged rows must arrive in `row_id` order. Totals are computed for a fixed `as_of` time; to advance
    the one-year window, start a job with a new output directory.
    """

    def __init__(
        self,
        transactions: TransactionTable,
        output_dir: str,
        as_of: datetime,
        limit: int = reports.AGENT_LIMIT,
    ):
        schema = record(agent_name=TEXT_TYPE, total_transaction_amount=TOTAL_TYPE)
        self.transactions = transactions
        self.totals = Table(
            transactions.spark, f"{output_dir}/totals", schema, ["agent_name"]
        )
        self.board = Table(
            transactions.spark, f"{output_dir}/board", schema, ["agent_name"]
        )
        self.as_of = as_of
        self.limit = limit
        if not self.board.exists():
            self.totals.replace(
                reports.compute_agent_totals(
                    reports.read_past_year(transactions, as_of), as_of
                )
            )
            self._publish(None)

    def prepare(self, df: DataFrame) -> DataFrame:
        return get_clean_rows(df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        table = self.transactions.guarded()
        deduplicated_df = checkpoint(deduplicate_keep_first(batch_df))
        appended_df = table.append(
            deduplicated_df.join(
                table.ids_among(deduplicated_df), "transaction_id", "left_anti"
            ),
            label,
        )
        self.totals.merge(
            apply_deltas(
                self.totals, reports.compute_agent_totals(appended_df, self.as_of)
            ),
            label,
        )
        self._publish(label)

    def _publish(self, label: str | None) -> None:
        self.board.replace(
            reports.select_top_agents(self.totals.read(), self.limit), label
        )
