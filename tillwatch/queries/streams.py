"""Streaming jobs replayed over a data folder's tables in several batches, with a restart after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import to_epoch_micros
from tillwatch.plans.loading import ledger_table
from tillwatch.plans.rejects import quarantine_table
from tillwatch.queries.workspace import AS_OF, create_working_table
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import (
    csv_lines,
    staging_transactions,
    stored_transactions,
)
from tillwatch.streaming.activity import (
    FailedRetriesStream,
    FailureBurstsStream,
    UserSessionsStream,
)
from tillwatch.streaming.loading import (
    IngestStream,
    QuarantineStream,
    UpsertStream,
    open_accepted_table,
)
from tillwatch.streaming.replay import replay_deliveries, replay_rows
from tillwatch.streaming.reports import (
    DistantUsersStream,
    FailureHotspotsStream,
    TopAgentsStream,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files from a watched folder and return the transaction table."""
    folder = new_scratch_path(spark, "ingest-stream")
    job = IngestStream(
        create_working_table(spark, data_dir), ledger_table(spark, f"{folder}/ledger")
    )
    replay_deliveries(job, csv_lines(spark, data_dir), folder)
    return job.table.read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows into accepted and error tables and return their row counts per load."""
    folder = new_scratch_path(spark, "quarantine-stream")
    job = QuarantineStream(
        open_accepted_table(spark, f"{folder}/accepted"),
        quarantine_table(spark, f"{folder}/errors"),
    )
    replay_rows(job, staging_transactions(spark, data_dir), folder)
    return job.counts_by_load()


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an out-of-order stream of staged versions and return the transaction table."""
    job = UpsertStream(create_working_table(spark, data_dir))
    replay_rows(
        job,
        staging_transactions(spark, data_dir),
        new_scratch_path(spark, "upsert-stream"),
    )
    return job.table.read()


def stream_distant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored transactions and return the distant-user report."""
    folder = new_scratch_path(spark, "distant-users-stream")
    job = DistantUsersStream(spark, folder)
    replay_rows(job, stored_transactions(spark, data_dir), folder)
    return job.report.read()


def stream_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return grid cells and days with over two distinct failures, excluding late data."""
    folder = new_scratch_path(spark, "hotspots-stream")
    job = FailureHotspotsStream(spark, folder)
    replay_rows(
        job,
        staging_transactions(spark, data_dir),
        folder,
        order=to_epoch_micros(col("received_at")),
    )
    return job.hotspots()


def stream_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return the agent leaderboard."""
    folder = new_scratch_path(spark, "top-agents-stream")
    job = TopAgentsStream(create_working_table(spark, data_dir), folder, AS_OF)
    replay_rows(job, staging_transactions(spark, data_dir), folder, order=col("row_id"))
    return job.board.read()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for agents with more than two failures in a one-hour sliding window."""
    folder = new_scratch_path(spark, "bursts-stream")
    job = FailureBurstsStream(spark, folder)
    replay_rows(job, stored_transactions(spark, data_dir), folder)
    return job.alerts.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's transactions and return failure counts and amounts per session."""
    folder = new_scratch_path(spark, "sessions-stream")
    job = UserSessionsStream(spark, folder)
    replay_rows(job, stored_transactions(spark, data_dir), folder)
    return job.sessions.read()


def stream_failed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failure to its successful retry, if any, to distinguish recovered payments from lost ones."""
    folder = new_scratch_path(spark, "retries-stream")
    job = FailedRetriesStream(spark, folder)
    replay_rows(job, stored_transactions(spark, data_dir), folder)
    return job.failures.read()
