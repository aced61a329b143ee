"""The persistent table of payment transactions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import LongType, StructType

from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.limits import BROADCAST_THRESHOLD_BYTES, ID_BUCKETS
from tillwatch.operators.filters import build_pruning_predicate
from tillwatch.operators.joins import join_on, build_key_prefilter
from tillwatch.schema import STORED_SCHEMA, TEXT_TYPE, record
from tillwatch.sources.buckets import read_bucketed, write_bucketed
from tillwatch.sources.folders import Location
from tillwatch.sources.tables import TOMBSTONE_COLUMN, Table

# The load that inserted a row, and the staged row it was merged from.
_PROVENANCE_SCHEMA = record(source=TEXT_TYPE, merged_from=LongType())

_ID_SCHEMA = record(transaction_id=TEXT_TYPE)
# Estimated size of one ID in a hash table.
_ID_BYTES = 100


@dataclass(frozen=True)
class TransactionTable(Table):
    """A table with one row per `transaction_id`, clustered for lookups by status and time.

    Spark's Parquet reader supports data skipping on dates but not on TIMESTAMP_NTZ, so the files also
    store the date of `created_at`.
    """

    schema: StructType = STORED_SCHEMA
    keys: Sequence[str] = ("transaction_id",)
    arranged_by: Sequence[str] = ("status", "created_at")
    provenance: StructType = _PROVENANCE_SCHEMA

    def during(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        bookmark: list[str] | None = None,
    ) -> DataFrame:
        """Read rows created from `start` (inclusive) to `end` (exclusive), skipping data for other dates.

        If `bookmark` is given, only rows appended after it are considered.
        """
        table = self._with_derived()
        created_at = col("created_at")
        created_on = col("created_on")
        df = table.read() if bookmark is None else table.appended_after(bookmark)
        if start:
            df = df.where(
                (created_on >= to_date(timestamp_ntz_literal(start)))
                & (created_at >= timestamp_ntz_literal(start))
            )
        if end:
            df = df.where(
                (created_on <= to_date(timestamp_ntz_literal(end)))
                & (created_at < timestamp_ntz_literal(end))
            )
        return df.select(*self.schema.names)

    def read_near(
        self,
        batch_df: DataFrame,
        keys: Sequence[str] | None = None,
        columns: Sequence[str] | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Like `Table.read_near`, but scan the keys first and read the other columns only for matching dates.

        Reading a few explicit `columns` costs little more than the key scan, so a large batch reads both in one pass.
        """
        keys = keys or self.keys
        output_columns = columns or self.schema.names
        row_count = batch_df.count() if row_count is None else row_count
        candidates_df = self._with_only(*keys, *output_columns)._resolved(
            build_key_prefilter(batch_df, keys, row_count), join_on
        )
        date_predicate = build_pruning_predicate(
            candidates_df, "created_on", possible_values=row_count if columns else 0
        )
        return candidates_df.where(date_predicate).select(*output_columns)

    def ids_among(self, batch_df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Return a superset of the stored IDs that appear in `batch_df`, which should be cheap to read.

        With a bucketed ID index, only the batch is shuffled, regardless of its size. Without one,
        the stored IDs avoid a shuffle as long as the batch is small enough to broadcast.
        """
        row_count = batch_df.count() if row_count is None else row_count
        num_buckets = ID_BUCKETS.of(batch_df)
        segment_dirs = [segment.folder for segment in self._version().live]
        if not (
            num_buckets
            and segment_dirs
            and all(
                (self._id_copy(num_buckets) / name).exists() for name in segment_dirs
            )
        ):
            return build_key_prefilter(batch_df, self.keys, row_count)(
                self.read().select(*self.keys)
            )
        fits_in_memory = (
            row_count / num_buckets * _ID_BYTES
            <= BROADCAST_THRESHOLD_BYTES.of(batch_df)
        )
        batch_ids_df = (
            batch_df.select(*self.keys).distinct().repartition(num_buckets, *self.keys)
        )
        stored_ids_df = read_bucketed(
            self._id_copy(num_buckets), segment_dirs, _ID_SCHEMA, num_buckets
        )
        return stored_ids_df.join(
            batch_ids_df.hint("shuffle_hash" if fits_in_memory else "merge"),
            _ID_SCHEMA.names,
            "left_semi",
        )

    def _id_copy(self, num_buckets: int) -> Location:
        return self._root / f"ids-in-{num_buckets}-buckets"

    def _save(self, df: DataFrame, segment_dir: str) -> None:
        super()._save(df, segment_dir)
        num_buckets = ID_BUCKETS.of(df)
        # Writes with deletes are not indexed, which disables the ID index until the next compaction.
        if num_buckets and TOMBSTONE_COLUMN not in df.columns:
            ids_df = self.spark.read.schema(_ID_SCHEMA).parquet(
                (self._root / segment_dir).literal
            )
            write_bucketed(
                ids_df, self._id_copy(num_buckets) / segment_dir, num_buckets
            )

    def _derived(self) -> dict[str, Column]:
        return {"created_on": to_date("created_at")}
