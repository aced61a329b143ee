"""Transaction versioning: deduplication, upserts, status history and comparison of deduplication policies."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DateType, LongType

from tillwatch.functions.fields import join_matching_names
from tillwatch.functions.payments import is_successful, sum_or_zero
from tillwatch.functions.times import to_epoch_micros
from tillwatch.operators.joins import join_on, prefilter_by_keys
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.picks import first_per_key
from tillwatch.plans.loading import get_new_rows
from tillwatch.plans.reports import is_successful_in_period
from tillwatch.schema import FIELDS, TEXT_TYPE, TOTAL_TYPE, record
from tillwatch.scratch import checkpoint, observe_metrics
from tillwatch.sources.tables import Table

log = logging.getLogger(__name__)

_ID_COLUMN = "transaction_id"
# The only stored columns needed to decide whether an incoming version supersedes a row.
_COMPARISON_COLUMNS = (_ID_COLUMN, "updated_at", "merged_from")


def get_latest_versions(incoming: DataFrame) -> DataFrame:
    """Return each id's latest row by `updated_at` (nulls last, then lowest `row_id`) with a `versions` count."""
    newest_first = [
        col("updated_at").isNull(),
        -to_epoch_micros(col("updated_at")),
        "row_id",
    ]
    return first_per_key(
        incoming.select(*FIELDS, "row_id"),
        [_ID_COLUMN],
        newest_first,
        count_as="versions",
    )


def get_upsert_changes(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter the output of `get_latest_versions` to inserts and updates, with the stored row as `previous`.

    On an `updated_at` tie the stored row is kept, unless its `merged_from` column holds a later `row_id`.
    When that column is present, the result is independent of the order in which batches are merged.
    """
    merged_from = (
        col("merged_from")
        if "merged_from" in stored.columns
        else lit(None).cast("long")
    )
    stored_row = struct(
        *[name for name in FIELDS if name in stored.columns],
        merged_from.alias("row_id")
    )
    current = stored.select(_ID_COLUMN, stored_row.alias("previous"))
    updated_at = col("updated_at")
    previous = col("previous")
    should_upsert = (
        previous.isNull()
        | (updated_at > previous.updated_at)
        | (updated_at.isNotNull() & previous.updated_at.isNull())
        | (
            updated_at.eqNullSafe(previous.updated_at)
            & (col("row_id") < previous.row_id)
        )
    )
    return (
        candidates.join(current, _ID_COLUMN, "left")
        .where(should_upsert)
        .withColumnRenamed("row_id", "merged_from")
    )


def upsert(incoming: DataFrame, table: Table, label: str | None = None) -> DataFrame:
    """Upsert clean rows into the table, keeping the latest version. Return each changed id's `merge_action`."""
    table = table.guarded()
    changes, counts = _compute_pending_changes(
        incoming,
        table,
        [name for name in _COMPARISON_COLUMNS if name in table.schema.names],
    )
    table.merge(changes, label)
    log.info("Inserted %(inserted)d rows and updated %(updated)d", counts)
    return changes.select(
        _ID_COLUMN,
        when(isnull("previous"), "inserted").otherwise("updated").alias("merge_action"),
    )


def daily_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the table of successful payment counts and amounts per agent and day."""
    schema = record(
        agent_name=TEXT_TYPE,
        day=DateType(),
        success_count=LongType(),
        success_amount=TOTAL_TYPE,
    )
    return Table(spark, path, schema, keys=["agent_name", "day"])


def upsert_with_daily_totals(
    incoming: DataFrame, table: Table, totals: Table, label: str
) -> None:
    """Upsert clean rows and update `totals` incrementally. The first call backfills `totals` from the table.

    The totals are written first: if the job stops between the two writes, a retry finds the same
    changes, and `label` acts as an idempotency key to prevent double counting.
    """
    if not totals.exists():
        totals.replace(_aggregate_daily_totals(table.read().withColumn("sign", lit(1))))
    table, totals = table.guarded(), totals.guarded()
    changes, _ = _compute_pending_changes(incoming, table)
    updated_totals = checkpoint(
        apply_deltas(totals, _aggregate_daily_totals(_to_signed_rows(changes)))
    )
    has_zero_count = col("success_count") == 0
    totals.merge(
        updated_totals.where(~has_zero_count),
        label,
        removing=updated_totals.where(has_zero_count),
    )
    table.merge(changes, label)


def apply_deltas(totals: Table, deltas: DataFrame) -> DataFrame:
    """Add `deltas` to the totals and return only the affected rows. A sum of nulls stays null."""
    deltas = checkpoint(deltas)
    matched_totals = join_on(totals.read_near(deltas), deltas, totals.keys, "left_semi")
    sums = [
        F.sum(name).alias(name)
        for name in totals.schema.names
        if name not in totals.keys
    ]
    return matched_totals.unionByName(deltas).groupBy(*totals.keys).agg(*sums)


def compare_dedup_policies(
    incoming: DataFrame, stored: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return agents whose yearly total differs between keep-first and keep-latest deduplication."""
    incoming = checkpoint(incoming.select("row_id", *FIELDS))

    def weight_amounts(
        df: DataFrame, first_weight: Column | int, latest_weight: Column | int
    ) -> DataFrame:
        first = col("amount") * first_weight
        latest = col("amount") * latest_weight
        return df.where(is_successful_in_period(as_of)).select(
            "agent_name", first.alias("first"), latest.alias("latest")
        )

    changes = get_upsert_changes(
        get_latest_versions(incoming), prefilter_by_keys(stored, incoming, [_ID_COLUMN])
    )
    contributions = (
        weight_amounts(stored, 1, 1)
        .union(weight_amounts(get_new_rows(incoming, stored), 1, 0))
        .union(weight_amounts(_to_signed_rows(changes), 0, col("sign")))
    )
    totals = contributions.groupBy("agent_name").agg(
        sum_or_zero("first").alias("first_total"),
        sum_or_zero("latest").alias("latest_total"),
    )
    return totals.withColumn(
        "difference", col("latest_total") - col("first_total")
    ).where(col("difference") != 0)


def find_version_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the number of distinct versions and the differing columns for each duplicated id."""
    incoming = checkpoint(incoming.select(*FIELDS))
    existing = prefilter_by_keys(stored, incoming, [_ID_COLUMN])
    combined = incoming.withColumn("is_stored", lit(False)).unionByName(
        existing.withColumn("is_stored", lit(True))
    )
    versions = combined.groupBy(*FIELDS).agg(
        count("*").alias("copies"), bool_or("is_stored").alias("is_stored")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    per_id = versions.groupBy(_ID_COLUMN).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_versions"),
        join_matching_names(
            {name: has_conflict(name) for name in FIELDS if name != _ID_COLUMN}
        ).alias("differing_columns"),
        bool_or("is_stored").alias("is_stored"),
    )
    return per_id.where(col("row_count") > 1)


def status_history(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Build each transaction's SCD Type 2 status history, numbered by `version`. Current rows have a null `valid_to`."""
    columns = [_ID_COLUMN, "updated_at", "status"]
    staged = checkpoint(incoming.select(*columns, "row_id"))
    combined = staged.unionByName(
        stored.select(*columns), allowMissingColumns=True
    ).dropna(subset="updated_at")
    # A stored row has a null row_id, so it sorts first among versions with the same timestamp.
    status_events = combined.withColumn("claim", struct("row_id", "status"))
    status = col("claim.status")
    periods = (
        OrderedGroups.of(status_events, [_ID_COLUMN], ["updated_at"])
        .merged_ties(claim=F.min("claim"))
        .previous(before=struct(status))
        .where(~col("before").eqNullSafe(struct(status)))
        .running_sum(version=lit(1))
        .following(valid_to=col("updated_at"))
    )
    valid_from = col("updated_at").alias("valid_from")
    return periods.rows.select(
        _ID_COLUMN, col("version").cast("int"), status, valid_from, "valid_to"
    )


def _compute_pending_changes(
    incoming: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> tuple[DataFrame, dict]:
    """Return upsert changes with `inserted` and `updated` counts, reading `columns` (default: all) from the table."""
    latest, latest_metrics = observe_metrics(
        get_latest_versions(incoming), rows=count("*")
    )
    candidates = checkpoint(latest)
    stored = table.read_near(
        candidates, columns=columns, row_count=latest_metrics.get["rows"]
    )
    action_counts = {
        "inserted": count_if(isnull("previous")),
        "updated": count("previous"),
    }
    changes, change_metrics = observe_metrics(
        get_upsert_changes(candidates, stored), **action_counts
    )
    return checkpoint(changes), change_metrics.get


def _to_signed_rows(changes: DataFrame) -> DataFrame:
    """Expand changes into new rows (`sign` 1) and retractions of the rows they replace (`sign` -1)."""
    added = struct(*FIELDS, lit(1).alias("sign"))
    retracted = col("previous").dropFields("row_id").withField("sign", lit(-1))
    return changes.select(inline(array_compact(array(added, retracted))))


def _aggregate_daily_totals(signed_rows: DataFrame) -> DataFrame:
    return (
        signed_rows.where(is_successful() & col("created_at").isNotNull())
        .groupBy("agent_name", to_date("created_at").alias("day"))
        .agg(
            F.sum("sign").alias("success_count"),
            sum_or_zero(col("amount") * col("sign")).alias("success_amount"),
        )
    )
