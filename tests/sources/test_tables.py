"""Tests for atomic table writes."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from tests.support.build import make_df, stored
from tests.support.compare import assert_same_rows, get_sorted_values, executed_plan
from tillwatch import limits
from tillwatch.schema import FIELDS
from tillwatch.sources.folders import Location
from tillwatch.sources.tables import Table, WriteConflictError
from tillwatch.sources.transactions import TransactionTable

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "a table"), StructType.fromDDL(SCHEMA), keys=["key"]
    )


def rows(table: Table, *values: tuple):
    return make_df(table.spark, SCHEMA, values)


def test_create_preserves_existing_rows(table):
    assert not table.exists() and table.read().isEmpty()
    table.create().append(rows(table, ("a", 1)))
    assert_same_rows(table.create().read(), [("a", 1)])


def test_last_write_wins_before_and_after_compaction(table):
    table.append(
        rows(table, ("kept", 1), ("changed", 1), ("removed", 1), ("back", 1), (None, 1))
    )
    table.merge(
        rows(table, ("changed", 2), (None, 2)),
        removing=rows(table, ("removed", 0), ("back", 0), (None, 0)),
    )
    table.append(rows(table, ("new", 3)))
    table.merge(rows(table, ("back", 4), ("changed", None)))
    expected = [("kept", 1), ("changed", None), (None, 2), ("new", 3), ("back", 4)]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)


def test_remove_deletes_keys_and_allows_reinsertion(table):
    table.append(rows(table, ("a", 1), ("b", 1), ("c", 1)))
    table.remove(rows(table, ("a", 0), ("b", 0), ("absent", 0)))
    table.append(rows(table, ("b", 2)))
    assert_same_rows(table.read(), [("b", 2), ("c", 1)])


def test_labelled_write_is_idempotent(table):
    table.append(rows(table, ("a", 1)), "batch-1")
    assert_same_rows(table.append(rows(table, ("b", 2)), "batch-1"), [("a", 1)])
    table.compact()
    table.append(rows(table, ("c", 3)), "batch-1")
    assert get_sorted_values(table.read(), "key") == ["a"]


def test_write_reads_one_manifest_and_compaction_shrinks_it(table, monkeypatch):
    for i in range(5):
        table.append(rows(table, (str(i), 1)))
    original_read, opened_paths = Location.read, []
    monkeypatch.setattr(
        Location,
        "read",
        lambda location: opened_paths.append(location.path) or original_read(location),
    )
    table.append(rows(table, ("a", 1)))
    assert len(opened_paths) == 1
    table.compact()
    table.append(rows(table, ("b", 1)))
    assert [
        sum(map(len, json.loads(Path(opened_paths[index]).read_text()).values()))
        for index in (0, -1)
    ] == [5, 1]


def test_failed_and_uncommitted_writes_are_not_visible(table, stop_after):
    table.append(rows(table, ("a", 1)))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            rows(table, ("b", 2)).withColumn("value", raise_error("broken row"))
        )
    with stop_after(0):
        table.append(rows(table, ("c", 3)))
    table.append(rows(table, ("d", 4)))
    assert get_sorted_values(table.read(), "key") == ["a", "d"]


def test_reads_have_snapshot_isolation(table):
    table.append(rows(table, ("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(table, ("b", 2)))
    assert (
        get_sorted_values(snapshot_df, "key"),
        get_sorted_values(table.read(), "key"),
    ) == (["a"], ["b"])


def test_provenance_is_hidden_and_survives_compaction(spark, tmp_path):
    table = TransactionTable(spark, str(tmp_path))
    table.append(stored(spark, {}).withColumn("source", lit("monday.csv")))
    table.compact()
    assert tuple(table.read().columns) == FIELDS
    assert get_sorted_values(table.with_provenance().read(), "source") == ["monday.csv"]


def test_create_rejects_untracked_parquet_files(spark, tmp_path):
    stored(spark, {}).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not written as a table"):
        TransactionTable(spark, str(tmp_path / "plain")).create()


@pytest.mark.parametrize(("memory", "sorts"), [(1000, False), (0, True)])
def test_id_lookup_does_not_shuffle_bucketed_side(
    spark, tmp_path, stop_after, memory, sorts
):
    session = spark.newSession()
    session.conf.set(limits.ID_BUCKETS.setting, 3)
    session.conf.set(limits.BROADCAST_THRESHOLD_BYTES.setting, memory)

    def make_transactions(*ids: str):
        return stored(session, *[{"transaction_id": txn_id} for txn_id in ids])

    table = TransactionTable(session, str(tmp_path / "it's [a], table")).create()
    table.append(make_transactions("a", "b"))
    with stop_after(0):
        table.append(make_transactions("never marked"))
    table.merge(make_transactions("c"))
    existing_ids_df = table.ids_among(
        make_transactions("a", "a", "c", "new", "never marked")
    )
    assert get_sorted_values(existing_ids_df, "transaction_id") == ["a", "c"]
    bucketed_side_plan = executed_plan(existing_ids_df).split("Bucketed: true")[0]
    assert "Exchange" not in bucketed_side_plan
    assert ("Sort" in bucketed_side_plan) == sorts
    assert session.catalog.listTables() == []


def test_id_lookup_finds_ids_written_without_bucketing(spark, cramped, tmp_path):
    TransactionTable(spark, str(tmp_path)).append(stored(spark, {}))
    table = TransactionTable(cramped, str(tmp_path))
    assert get_sorted_values(
        table.ids_among(stored(cramped, {})), "transaction_id"
    ) == ["T0"]
    table.compact()
    assert "Bucketed: true" in executed_plan(table.ids_among(stored(cramped, {})))


def test_read_near_filters_by_batch_keys_before_shuffling_changes(table):
    table.append(rows(table, ("a", 1), ("b", 1)))
    table.merge(rows(table, ("a", 2), ("c", 2)))
    matched_df = table.read_near(rows(table, ("a", 0), ("absent", 0)))
    assert_same_rows(matched_df, [("a", 2)])
    assert "LeftSemi" in executed_plan(matched_df).split("partial_min_by")[-1]


def test_changes_above_broadcast_threshold_use_bloom_filter(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_THRESHOLD_BYTES.setting, 64)
    table = Table(session, str(tmp_path), StructType.fromDDL(SCHEMA), keys=["key"])
    initial_values = dict.fromkeys([None, *map(str, range(500))], 1)
    upserts = dict.fromkeys([None, *map(str, range(450, 520))], 2)
    table.append(rows(table, *initial_values.items(), ("removed", 1)))
    table.merge(rows(table, *upserts.items()), removing=rows(table, ("removed", 0)))
    assert_same_rows(table.read(), (initial_values | upserts).items())
    assert "bit_or" in executed_plan(table.read())


def test_guarded_write_commits_nothing_on_conflict(table):
    guarded_table = table.guarded()
    table.append(rows(table, ("a", 1)))
    with pytest.raises(WriteConflictError):
        guarded_table.append(rows(table, ("a", 2)))
    table.guarded().append(rows(table, ("b", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_compaction_preserves_concurrent_appends(table, overtaken_by):
    table.append(rows(table, ("a", 1)))
    with overtaken_by(lambda: table.append(rows(table, ("b", 2))), before="replace"):
        table.compact()
    assert get_sorted_values(table.read(), "key") == ["a", "b"]
