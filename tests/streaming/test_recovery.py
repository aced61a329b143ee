"""Tests that a stream restarted after a mid-batch failure produces the same output as an uninterrupted run."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support.build import staged, stored
from tests.support.compare import assert_same_rows, get_sorted_values
from tillwatch.plans.loading import ledger_table
from tillwatch.sources.transactions import TransactionTable
from tillwatch.streaming.activity import (
    FailedRetriesStream,
    FailureBurstsStream,
    UserSessionsStream,
)
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.loading import UpsertStream
from tillwatch.streaming.reports import (
    DistantUsersStream,
    FailureHotspotsStream,
    TopAgentsStream,
)

NOON = datetime(2024, 1, 2, 12)


def at(offset_minutes: int, **overrides) -> dict:
    return {
        "transaction_id": f"T{offset_minutes}",
        "created_at": NOON + timedelta(minutes=offset_minutes),
        **overrides,
    }


class BatchFeeder:
    """Feeds a streaming job one micro-batch at a time."""

    def __init__(self, base_dir, monkeypatch):
        self.inbox = str(base_dir / "inbox")
        self.progress = str(base_dir / "progress")
        self.monkeypatch = monkeypatch
        self.compact_every = None

    def send(self, job: StreamJob, batch_df: DataFrame) -> None:
        batch_df.write.mode("append").parquet(self.inbox)
        self.stream = batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
            self.inbox
        )
        self.resume(job)

    def resume(self, job: StreamJob) -> None:
        job.start(
            self.stream, self.progress, compact_every=self.compact_every
        ).awaitTermination()

    def send_and_replay(self, job: StreamJob, batch_df: DataFrame) -> None:
        """Fail the job after its writes finish but before Spark commits the batch, then restart it."""
        original_process = type(job).process

        def process_then_fail(*args) -> None:
            original_process(*args)
            raise InterruptedError("stopped by the test")

        with self.monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(type(job), "process", process_then_fail)
            self.send(job, batch_df)
        self.resume(job)


@pytest.fixture
def feed(tmp_path, monkeypatch) -> BatchFeeder:
    return BatchFeeder(tmp_path, monkeypatch)


@pytest.fixture
def table(spark, tmp_path):
    table = TransactionTable(spark, str(tmp_path / "transactions"))
    table.append(stored(spark, {}))
    return table


def test_upsert_breaks_ties_by_row_id_across_batches_and_compactions(
    spark, feed, table
):
    job, feed.compact_every = UpsertStream(table), 1
    for row_id in (5, 3, 4):
        feed.send(
            job,
            staged(
                spark,
                {
                    "transaction_id": "T0",
                    "row_id": row_id,
                    "agent_name": f"row {row_id}",
                },
            ),
        )
    assert all("-replace-" in file for file in table.read().inputFiles())
    feed.send_and_replay(
        job, staged(spark, {"transaction_id": "T0", "updated_at": "2020-01-01"})
    )
    assert get_sorted_values(table.read(), "agent_name") == ["row 3"]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, tmp_path, monkeypatch, table
):
    for name in ("old", "new"):
        BatchFeeder(tmp_path / name, monkeypatch).send(
            UpsertStream(table), staged(spark, {"transaction_id": name})
        )
    assert get_sorted_values(table.read(), "transaction_id") == ["T0", "new", "old"]


def test_distant_users_history_survives_restart(spark, tmp_path, feed, stop_after):
    job = DistantUsersStream(spark, str(tmp_path))
    feed.send(job, stored(spark, at(0, lat=0, lon=0), at(0, lat=0, lon=2)))
    assert job.report.read().isEmpty()
    with stop_after(1):
        feed.send(job, stored(spark, at(-999, lat=0, lon=1)))
    feed.resume(job)
    assert_same_rows(
        job.report.read(), [("user@x.example", 111319.491)], tolerance=0.001
    )


def test_hotspots_deduplicate_and_quarantine_late_rows(
    spark, tmp_path, feed, stop_after
):
    job = FailureHotspotsStream(spark, str(tmp_path))
    failure = {"status": "Failed", "created_at": "2024-01-01"}
    with stop_after(2):
        feed.send(
            job,
            staged(
                spark,
                failure,
                failure,
                failure | {"created_at": "2023-12-31T23:59:59.999999"},
            ),
        )
    feed.resume(job)
    feed.send_and_replay(
        job, staged(spark, failure, failure | {"transaction_id": "third"})
    )
    assert_same_rows(job.hotspots(), [(date(2024, 1, 1), 12.0, 76.5, 3)])
    assert get_sorted_values(job.late.read(), "transaction_id") == ["S2"]


def test_top_agents_count_each_transaction_once(
    spark, tmp_path, feed, table, stop_after
):
    with stop_after(3):
        feed.send(
            TopAgentsStream(table, str(tmp_path), NOON),
            staged(spark, {"amount": 1}, {"transaction_id": "T0"}),
        )
    job = TopAgentsStream(table, str(tmp_path), NOON)
    feed.resume(job)
    assert_same_rows(job.board.read(), [("Desk", 11)])
    feed.send_and_replay(job, staged(spark, {"amount": 500}, {"amount": 2}))
    assert_same_rows(job.board.read(), [("Desk", 13)])


def test_failure_burst_counts_survive_replay(spark, tmp_path, feed):
    job = FailureBurstsStream(spark, str(tmp_path))
    feed.send_and_replay(
        job,
        stored(
            spark,
            at(59, status="Failed"),
            at(60, status="Failed"),
            at(10, status="Failed"),
        ),
    )
    feed.send(job, stored(spark, at(0, status="Failed", amount=None)))
    assert_same_rows(job.alerts.read(), [("Desk", NOON, 3, 20)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )


def test_late_row_merges_two_sessions(spark, tmp_path, feed):
    job = UserSessionsStream(spark, str(tmp_path))
    feed.send(job, stored(spark, at(0), at(60, status="Failed")))
    assert job.sessions.read().count() == 2
    feed.send_and_replay(job, stored(spark, at(30)))
    assert_same_rows(
        job.sessions.read(),
        [("user@x.example", NOON, NOON + timedelta(hours=1), 3, 1, 20)],
    )


def test_earlier_retry_replaces_later_match_without_affecting_other_matches(
    spark, tmp_path, feed, stop_after
):
    job = FailedRetriesStream(spark, str(tmp_path))
    feed.send(
        job,
        stored(spark, at(0, status="Failed"), at(15), at(29, status="Failed"), at(31)),
    )
    with stop_after(1):
        feed.send(job, stored(spark, at(5), at(-11, status="Failed")))
    feed.resume(job)
    assert_same_rows(
        job.failures.read().drop("wait_micros"),
        [("T0", "T5"), ("T29", "T31"), ("T-11", None)],
    )


def test_retries_match_across_midnight_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    job = FailedRetriesStream(spark, str(tmp_path))
    feed.send(job, stored(spark, at(715, status="Failed"), at(7925)))
    feed.send(job, stored(spark, at(725), at(7915, status="Failed")))
    assert_same_rows(
        job.failures.read().drop("wait_micros"), [("T715", "T725"), ("T7915", "T7925")]
    )
