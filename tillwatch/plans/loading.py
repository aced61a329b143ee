"""Load deliveries into the transaction table.

Each load is atomic: it stores all of its new rows or, if it has a fault, none. Rows are deduplicated
by id, keeping the stored row if there is one and otherwise the first valid row, so loads are idempotent.

Load functions return a *load summary*: one row per load with its `records`, `valid_records`,
`inserted_rows` and `error`, which describes the first fault and is null for a successful load. Every
summary is also written as Parquet, and its path is logged if any load failed.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType

from tillwatch.limits import BROADCAST_THRESHOLD_BYTES
from tillwatch.operators.joins import lookup_join, prefilter_by_keys
from tillwatch.operators.picks import first_per_key
from tillwatch.plans.validation import validate_records, validate_staged
from tillwatch.schema import FIELDS, TEXT_TYPE, record
from tillwatch.scratch import (
    checkpoint,
    new_scratch_path,
    observe_metrics,
    temporary_path,
)
from tillwatch.sources.database import DatabaseTable
from tillwatch.sources.deliveries import (
    DeliveryFolder,
    assembled_records,
    delivery_order,
)
from tillwatch.sources.folders import Location
from tillwatch.sources.layouts import SortedCopies
from tillwatch.sources.tables import Table
from tillwatch.sources.transactions import TransactionTable

log = logging.getLogger(__name__)

DELIVERIES_PER_BATCH = 1000

_ID_COLUMN = "transaction_id"
# Upper bound on file name length across file systems.
_NAME_BYTES = 1024


def load_csv(
    source: DeliveryFolder, table: TransactionTable, receipts: Table | None = None
) -> DataFrame:
    """Load every delivery in a folder, creating the table if needed. Return the load summary by `delivery`.

    If `receipts` is given (see `receipts_table`), overwrite it with the outcome of each file and record.
    """
    with _Staging.of_lines(source.read_lines()) as staging:
        return staging.store(table, receipts=receipts)


def load_lines(
    lines: DataFrame, table: TransactionTable, label: str | None = None
) -> DataFrame:
    """Load the lines of complete deliveries, as read by `DeliveryFolder`. Return the load summary by `delivery`."""
    with _Staging.of_lines(lines) as staging:
        return staging.store(table, label)


def load_staged(staged: DataFrame, table: TransactionTable) -> DataFrame:
    """Load staged rows in `row_id` order. Return the load summary by `load_id`."""
    with _Staging.of_rows(staged) as staging:
        return staging.store(table)


def load_csv_into_database(source: DeliveryFolder, table: DatabaseTable) -> DataFrame:
    """Like `load_csv`, but into a database table in one transaction. Log total inserts; per-file counts are unknown."""
    with _Staging.of_lines(source.read_lines()) as staging:
        return staging.store_in_database(table)


def load_staged_into_database(staged: DataFrame, table: DatabaseTable) -> DataFrame:
    """Like `load_staged`, but into a database table in one transaction. Log total inserts; per-load counts are unknown."""
    with _Staging.of_rows(staged) as staging:
        return staging.store_in_database(table)


def get_failed_loads(load_summary: DataFrame) -> DataFrame:
    """Return the failed loads in a load summary or ledger, each with its `error`."""
    return load_summary.where(col("error").isNotNull()).select(
        load_summary.columns[0], "error"
    )


def receipts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of load outcomes for each delivery (as record 0) and each record of a loaded delivery.

    A delivery is 'unreadable', 'unstorable' or 'loaded'.
    A record is 'invalid', 'already_stored', 'duplicate' or 'inserted'.
    """
    key_schema = record(delivery=TEXT_TYPE, record_no=LongType())
    return Table(
        spark,
        path,
        record(key_schema, transaction_id=TEXT_TYPE, outcome=TEXT_TYPE),
        key_schema.names,
    )


def reconcile_row_counts(load_summary: DataFrame) -> DataFrame:
    """Break down the staged rows of each `load_id` in a load summary into invalid, duplicate and inserted counts."""
    is_loaded = col("error").isNull()
    return load_summary.select(
        "load_id",
        is_loaded.alias("loaded"),
        col("records").alias("staged_rows"),
        (col("records") - col("valid_records")).alias("invalid_rows"),
        when(is_loaded, col("valid_records") - col("inserted_rows"))
        .otherwise(0)
        .alias("duplicate_rows"),
        "inserted_rows",
    )


def deduplicate_keep_first(clean_rows: DataFrame) -> DataFrame:
    """Keep the first clean row for each id, counting the dropped duplicates in `skipped_copies`."""
    deduplicated = first_per_key(
        clean_rows.select("row_id", *FIELDS),
        [_ID_COLUMN],
        ["row_id"],
        count_as="copies",
    )
    return deduplicated.select(
        *FIELDS, "row_id", (col("copies") - 1).alias("skipped_copies")
    )


def get_new_rows(clean_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate with `deduplicate_keep_first` and return the rows whose id is not already stored."""
    return exclude_stored_ids(checkpoint(deduplicate_keep_first(clean_rows)), stored)


def exclude_stored_ids(
    rows: DataFrame, stored: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose id is not stored. Pass their upstream DataFrame as `among` if it is cheaper to read."""
    return rows.join(
        prefilter_by_keys(
            stored.select(_ID_COLUMN), rows if among is None else among, [_ID_COLUMN]
        ),
        _ID_COLUMN,
        "left_anti",
    )


def get_versions_of_new_ids(clean_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Like `exclude_stored_ids`, for rows that are expensive to compute and may repeat an id any number of times."""
    clean_rows = checkpoint(clean_rows)
    existing_ids = prefilter_by_keys(
        stored.select(_ID_COLUMN), clean_rows, [_ID_COLUMN]
    ).join(clean_rows.select(_ID_COLUMN).distinct(), _ID_COLUMN)
    return lookup_join(clean_rows, existing_ids, [_ID_COLUMN], "left_anti")


def find_unloaded_rows(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the staged rows whose id is still missing after loading, with the `cause`: 'invalid' or 'load_failed'.

    `stored` may be the table from before or after the load.
    """
    validated = checkpoint(
        validate_staged(staged).select(
            "row_id", "load_id", _ID_COLUMN, "valid", "fault"
        )
    )
    with_fault_counts = lookup_join(
        validated,
        validated.groupBy("load_id").agg(count("fault").alias("faults")),
        ["load_id"],
    )
    id_status = with_fault_counts.groupBy(_ID_COLUMN).agg(
        bool_or(col("valid") & (col("faults") == 0)).alias("loaded")
    )
    missing_ids = exclude_stored_ids(
        id_status.where(~col("loaded")), stored, among=validated
    )
    cause = when(col("valid"), "load_failed").otherwise("invalid")
    return lookup_join(validated, missing_ids, [_ID_COLUMN], "left_semi").select(
        "row_id", "load_id", _ID_COLUMN, cause.alias("cause")
    )


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the persistent table of processed deliveries. `outcome` is 'loaded' or 'failed'."""
    schema = record(
        delivery=TEXT_TYPE,
        outcome=TEXT_TYPE,
        records=LongType(),
        inserted_rows=LongType(),
        error=TEXT_TYPE,
    )
    return Table(spark, path, schema, keys=["delivery"])


def build_ledger_entries(load_summary: DataFrame) -> DataFrame:
    """Convert a load summary by `delivery` to ledger entries by adding `outcome`."""
    return load_summary.withColumn(
        "outcome", when(col("error").isNull(), "loaded").otherwise("failed")
    )


@dataclass(frozen=True)
class ResumableLoad:
    """A batched load of many deliveries that can be interrupted at any point and resumed.

    Rows are stored before their delivery is recorded in the ledger. An interruption between the two
    is safe: the delivery is reprocessed without inserting anything, and its rows are still counted
    because the table tracks the provenance of each row.
    """

    source: DeliveryFolder
    table: TransactionTable
    ledger: Table

    def run(self, batch_size: int = DELIVERIES_PER_BATCH) -> DataFrame:
        """Load the deliveries that are not yet in the ledger. Return the full ledger."""
        for delivery_names in self.pending(batch_size):
            self.record(self.store(delivery_names))
        return self.ledger.read()

    def pending(self, batch_size: int) -> Iterator[Sequence[str]]:
        """Return batches of unprocessed delivery names, in delivery order."""
        unprocessed = (
            self.source.names()
            .join(self.ledger.read(), "delivery", "left_anti")
            .orderBy(*delivery_order())
        )
        return batched(
            (row.delivery for row in unprocessed.toLocalIterator()), batch_size
        )

    def store(self, delivery_names: Sequence[str]) -> DataFrame:
        """Store the rows of the given deliveries. Return their load summary."""
        return load_lines(self.source.read_lines(delivery_names), self.table)

    def record(self, load_summary: DataFrame) -> None:
        """Append processed deliveries to the ledger, counting their inserted rows regardless of which run wrote them."""
        name_range = load_summary.agg(F.min("delivery"), F.max("delivery")).first()
        rows = (
            self.table.with_provenance()
            .read()
            .where(col("source").between(*name_range))
        )
        counts = rows.groupBy(col("source").alias("delivery")).agg(
            count("*").alias("inserted_rows")
        )
        updated_summary = (
            load_summary.drop("inserted_rows")
            .join(counts, "delivery", "left")
            .fillna({"inserted_rows": 0})
        )
        self.ledger.append(build_ledger_entries(updated_summary))


class _Staging:
    """Validated rows, written once as Parquet so that each later pass reads only the columns it needs.

    `load_column` identifies a row's load and `position` its position within it. `order` is the global sort order.
    """

    def __init__(
        self,
        validated: DataFrame,
        path: str,
        load_column: str,
        position: str,
        order: Sequence[Column | str],
    ):
        metrics = {"valid": count_if("valid"), "faults": count("fault")}
        self._rows, self._counts = _write_with_metrics(validated, path, **metrics)
        self._load = load_column
        self._position = position
        self._order = order

    @classmethod
    @contextmanager
    def of_lines(cls, lines: DataFrame) -> Iterator["_Staging"]:
        """Validate and stage delivery lines for the duration of a `with` block."""
        with temporary_path(lines.sparkSession, "staging") as path:
            with assembled_records(lines) as records:
                validated = validate_records(records).select(
                    "delivery", "record_no", "line_no", *FIELDS, "valid", "fault"
                )
                staging = cls(
                    validated,
                    path,
                    "delivery",
                    "line_no",
                    [*delivery_order(), "line_no"],
                )
            yield staging

    @classmethod
    @contextmanager
    def of_rows(cls, staged: DataFrame) -> Iterator["_Staging"]:
        """Validate and stage typed rows for the duration of a `with` block."""
        with temporary_path(staged.sparkSession, "staging") as path:
            validated = validate_staged(staged).select(
                "load_id", "row_id", *FIELDS, "valid", "fault"
            )
            yield cls(validated, path, "load_id", "row_id", ["row_id"])

    def store(
        self,
        table: TransactionTable,
        label: str | None = None,
        receipts: Table | None = None,
    ) -> DataFrame:
        """Append the new rows to the table and its sorted copies. Return the load summary."""
        table = table.create().guarded()
        existing_ids = table.ids_among(self._rows.where("valid"), self._counts["valid"])
        # Existing ids have null sort keys, so they sort first and take precedence over incoming rows.
        deduplicated = first_per_key(
            self._accepted().unionByName(existing_ids, allowMissingColumns=True),
            [_ID_COLUMN],
            self._order,
        )
        new_rows = deduplicated.where(col(self._position).isNotNull()).withColumn(
            "source", col(self._load)
        )
        written = table.with_provenance().append(new_rows, label)
        if (sorted_copies := SortedCopies(table.spark, table.path)).exist():
            sorted_copies.refresh()
        if receipts:
            receipts.replace(self._receipts(deduplicated))

        source = (
            col("source").cast(self._rows.schema[self._load].dataType).alias(self._load)
        )
        combined = self._rows.unionByName(
            written.select(source, lit(True).alias("new")), allowMissingColumns=True
        )
        load_summary = combined.groupBy(self._load).agg(
            *self._verdict(), count("new").alias("inserted_rows")
        )
        path = f"{table.path}/accounts/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        return _report_load_summary(
            load_summary, path, coalesce(F.sum("inserted_rows"), lit(0))
        )

    def store_in_database(self, table: DatabaseTable) -> DataFrame:
        """Insert the new rows into a database table. Return the load summary, without `inserted_rows`."""
        inserted_count = table.create().insert_new(
            first_per_key(self._accepted(), [_ID_COLUMN], self._order)
        )
        load_summary = self._rows.groupBy(self._load).agg(*self._verdict())
        return _report_load_summary(
            load_summary, new_scratch_path(table.spark, "account"), lit(inserted_count)
        )

    def _loaded(self) -> DataFrame:
        """Return the rows of the loads that did not fail."""
        failed_loads = self._rows.where(col("fault").isNotNull()).select(self._load)
        if self._counts["faults"] * _NAME_BYTES <= BROADCAST_THRESHOLD_BYTES.of(
            failed_loads
        ):
            return self._rows.join(broadcast(failed_loads), self._load, "left_anti")
        return lookup_join(
            self._rows, failed_loads.distinct(), [self._load], "left_anti"
        )

    def _accepted(self) -> DataFrame:
        return self._loaded().where("valid").drop("valid", "fault")

    def _verdict(self) -> list[Column]:
        position = self._position
        first_fault = F.min(when(col("fault").isNotNull(), struct(position, "fault")))
        error = concat(
            lit(f"{position} "),
            first_fault[position].cast("string"),
            lit(": "),
            first_fault.fault,
        )
        return [
            count("valid").alias("records"),
            count_if("valid").alias("valid_records"),
            error.alias("error"),
        ]

    def _receipts(self, deduplicated: DataFrame) -> DataFrame:
        is_unreadable = bool_or(
            col("fault").isNotNull() & ~coalesce("valid", lit(False))
        )
        file_outcome = (
            when(is_unreadable, "unreadable")
            .when(count("fault") > 0, "unstorable")
            .otherwise("loaded")
        )
        file_receipts = self._rows.groupBy("delivery").agg(
            lit(0).alias("record_no"), file_outcome.alias("outcome")
        )

        record_key = struct("delivery", "record_no")
        records = (
            self._loaded()
            .where(col("record_no") > 0)
            .select("delivery", "record_no", _ID_COLUMN, "valid")
        )
        record_outcome = (
            when(~col("valid"), "invalid")
            .when(isnull("winner.delivery"), "already_stored")
            .when(col("winner") != record_key, "duplicate")
            .otherwise("inserted")
        )
        joined = lookup_join(
            records,
            deduplicated.select(_ID_COLUMN, record_key.alias("winner")),
            [_ID_COLUMN],
            "left",
        )
        return file_receipts.unionByName(
            joined.withColumn("outcome", record_outcome), allowMissingColumns=True
        )


def _write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write `rows` to a new Parquet folder. Return the rows read back and the metrics observed during the write."""
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(path)
    folder = Location(rows.sparkSession, path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder.literal),
        observation.get,
    )


def _report_load_summary(
    load_summary: DataFrame, path: str, inserted_count: Column
) -> DataFrame:
    load_summary, totals = _write_with_metrics(
        load_summary,
        path,
        inserted=inserted_count,
        failed=count("error"),
        loads=count("*"),
    )
    log.info("Inserted %(inserted)d rows; %(failed)d of %(loads)d loads failed", totals)
    if totals["failed"]:
        log.warning(
            "%d loads stored nothing. Each is listed with its error in %s",
            totals["failed"],
            path,
        )
    return load_summary
