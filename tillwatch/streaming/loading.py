"""Streaming ingestion of deliveries, with the same rules and results as the batch loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillwatch.plans.loading import build_ledger_entries, load_lines
from tillwatch.plans.validation import get_clean_rows, rejected_rows, valid_rows
from tillwatch.plans.versions import upsert
from tillwatch.schema import LINEAGE_SCHEMA, STAGED_SCHEMA, record
from tillwatch.sources.tables import Table
from tillwatch.sources.transactions import TransactionTable
from tillwatch.streaming.job import StreamJob


@dataclass(frozen=True)
class IngestStream(StreamJob):
    """Ingest each CSV delivery from `DeliveryFolder.stream_lines` once. Invalid deliveries are recorded and skipped."""

    table: TransactionTable
    ledger: Table

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.ledger.append(
            build_ledger_entries(load_lines(batch_df, self.table, label)), label
        )


@dataclass(frozen=True)
class QuarantineStream(StreamJob):
    """Route each staged row to exactly one table: `accepted` with normalised contact fields, or `errors` unchanged."""

    accepted: Table
    errors: Table

    def counts_by_load(self) -> DataFrame:
        """Return each load's current count of accepted rows and counts of rejected rows by reason."""
        df = self.errors.read().unionByName(
            self.accepted.read(), allowMissingColumns=True
        )
        reason = col("reject_reason")
        return df.groupBy("load_id").agg(
            count_if(reason.isNull()).alias("accepted_rows"),
            count_if(reason == "phone").alias("phone_rejects"),
            count_if(reason == "email").alias("email_rejects"),
            count_if(reason == "phone,email").alias("both_rejects"),
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.accepted.append(valid_rows(batch_df), label)
        self.errors.append(rejected_rows(batch_df), label)


@dataclass(frozen=True)
class UpsertStream(StreamJob):
    """Upsert staged rows into `table`, keeping the latest version of each transaction regardless of arrival order."""

    table: TransactionTable

    def prepare(self, df: DataFrame) -> DataFrame:
        return get_clean_rows(df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        upsert(batch_df, self.table.with_provenance(), label)


def open_accepted_table(spark: SparkSession, path: str) -> Table:
    """Open the table of accepted rows. Contact fields are normalised, but IDs and timestamps are not yet validated."""
    return Table(spark, path, record(LINEAGE_SCHEMA, STAGED_SCHEMA), ["row_id"])
