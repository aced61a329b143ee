"""Shared fixtures: a default local Spark session, and variants that trigger large-data code paths on small inputs."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tillwatch import limits
from tillwatch.session import build_session
from tillwatch.sources.folders import Location
from tillwatch.sources.tables import Table, WriteConflictError

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session in a DST time zone whose low limits force group splitting, salted joins and tree search."""
    session = spark.newSession()
    session.conf.set(limits.SKEW_THRESHOLD_ROWS.setting, 40)
    session.conf.set(limits.BROADCAST_THRESHOLD_BYTES.setting, 0)
    session.conf.set(limits.ID_BUCKETS.setting, 3)
    session.conf.set(limits.WHOLE_FILE_BYTES.setting, 0)
    session.conf.set(limits.LOCATIONS_PER_BLOCK.setting, 6)
    session.conf.set(limits.MAX_EDGES_PER_TASK.setting, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def many_files(spark) -> SparkSession:
    """Return a session that spreads even small writes over 16 files, so file skipping is observable."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that fails a job after `writes` commits, leaving the next write's files on disk."""

    @contextmanager
    def inject_failure(writes: int):
        original_publish = Location.publish
        attempts = count()

        def publish(version: Location, content: bytes) -> None:
            if next(attempts) >= writes:
                raise InterruptedError("stopped by the test")
            original_publish(version, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "publish", publish)
            yield

    return inject_failure


@pytest.fixture
def overtaken_by(monkeypatch):
    """Return a context manager that forces a write conflict by running another job ahead of table method `before`."""

    @contextmanager
    def inject_write_conflict(concurrent_job, before: str):
        original_write = getattr(Table, before)

        def conflicting_write(*args):
            patch.undo()
            concurrent_job()
            return original_write(*args)

        with monkeypatch.context() as patch, pytest.raises(WriteConflictError):
            patch.setattr(Table, before, conflicting_write)
            yield

    return inject_write_conflict
