"""Parquet tables with atomic, idempotent writes.

Each write creates a segment in a new subdirectory and is committed once a numbered version file lists it.
Files are never overwritten or deleted, so an interrupted write is either fully committed or not visible.
A table supports concurrent readers but only one writer at a time. As a safeguard, a write fails if
another writer has already committed the same version number.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from itertools import count, takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, pmod, split, substring_index
from pyspark.sql.types import BooleanType, LongType, StructType

from tillwatch.operators.filters import build_pruning_predicate
from tillwatch.operators.joins import join_on, build_key_prefilter, sparse_join
from tillwatch.operators.picks import first_per_key
from tillwatch.schema import record
from tillwatch.sources.folders import Location

# Flags the rows of a merge that represent deletes.
TOMBSTONE_COLUMN = "_removed"

_KEY_BUCKET_COLUMN = "key_bucket"
_NUM_KEY_BUCKETS = 2**16


class WriteConflictError(RuntimeError):
    """Another job committed to the table first. This write was not committed, and the job is safe to retry."""


class _WriteMode(StrEnum):
    APPEND = "append"
    MERGE = "merge"
    REPLACE = "replace"


class _Segment(NamedTuple):
    """The data directory of a single write. Its name is prefixed with the version number that added it."""

    folder: str
    kind: str
    label: str | None


class _Version(NamedTuple):
    """A snapshot after `number` commits: the `live` segments and the most recently `replaced` labelled segments."""

    number: int
    live: list[_Segment]
    replaced: list[_Segment]

    def after(self, segment: _Segment) -> "_Version":
        if segment.kind != _WriteMode.REPLACE:
            return _Version(self.number + 1, [*self.live, segment], self.replaced)
        return _Version(
            self.number + 1,
            [segment],
            [old for old in self.live if old.label] or self.replaced,
        )

    def as_json(self) -> bytes:
        return json.dumps({"live": self.live, "replaced": self.replaced}).encode()


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at `path`, with `keys` as its primary key.

    Each write is range-partitioned and sorted by `arranged_by`, so lookups can skip most files and pages.
    If `bucketed_by` is set, writes are sorted by a hash of those columns instead, so `read_near` can prune
    buckets. For a table with `keys`, `bucketed_by` must be a subset of them.

    A write's `label` is an idempotency key: a replayed write is skipped, even after a compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    arranged_by: Sequence[str] = ()
    provenance: StructType = field(default_factory=StructType)
    bucketed_by: Sequence[str] = field(default=(), kw_only=True)
    expected_writes: int | None = field(default=None, kw_only=True)

    def guarded(self) -> Self:
        """Return an optimistically locked handle for one read-modify-write. It fails if another write commits first."""
        return replace(self, expected_writes=self._last_number())

    def with_provenance(self) -> Self:
        """Return a view that exposes the hidden `provenance` columns, which are null in rows written without them."""
        return replace(self, schema=record(self.schema, self.provenance))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._version_file(1).exists()

    def create(self) -> Self:
        """Create an empty table with this schema if it does not exist. Existing rows are preserved."""
        if self._root.holds("*.parquet"):
            raise ValueError(
                f"The files in {self.path} were not written as a table. Append them to a new one."
            )
        if not self.exists():
            self._write(self._scan([], self.schema), _WriteMode.APPEND, None)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table does not exist. Later writes do not affect it."""
        return self._resolved(lambda df: df, sparse_join)

    def mark(self) -> list[str]:
        """Return the live segment names as a bookmark for `appended_after`."""
        return [segment.folder for segment in self._version().live]

    def appended_after(self, bookmark: list[str]) -> DataFrame:
        """Read rows appended since a `bookmark` of this table or its replication source. Older files are skipped."""
        segments = self._version().live
        seen = segments[: len(bookmark)]
        unseen = segments[len(bookmark) :]
        is_valid_bookmark = bookmark in (
            [segment.folder for segment in seen],
            [segment.label for segment in seen],
        )
        if not is_valid_bookmark or any(
            segment.kind != _WriteMode.APPEND for segment in unseen
        ):
            raise ValueError(
                f"{self.path} was merged into or rewritten after the mark. Read it whole."
            )
        return self._scan(unseen, self.schema)

    def read_near(
        self,
        batch_df: DataFrame,
        keys: Sequence[str] | None = None,
        columns: Sequence[str] | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Read a superset of the rows that match `batch_df` on `keys`, shuffling few non-matching rows.

        `keys` may be some or all of the table's keys. If they include `bucketed_by`, a small batch reads only
        its own buckets. Pass `columns` to read a subset of columns, and the batch's `row_count` if it is known.
        """
        keys = keys or self.keys
        columns = columns or self.schema.names
        prefilter, bucket_predicate = build_key_prefilter(
            batch_df, keys, row_count
        ), lit(True)
        if self.bucketed_by and set(self.bucketed_by) <= set(keys):
            bucket_predicate = build_pruning_predicate(
                batch_df.withColumns(self._derived()), _KEY_BUCKET_COLUMN
            )
        candidates_df = self._with_only(*keys, *columns)._resolved(
            lambda df: prefilter(df.where(bucket_predicate)), join_on
        )
        return candidates_df.select(*columns)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, whose keys must be new, and return them as read back from storage."""
        return self._write(self._typed(df), _WriteMode.APPEND, label)

    def merge(
        self, df: DataFrame, label: str | None = None, removing: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removing`, then upsert `df`. Only the changes are written."""
        changes_df = self._typed(df)
        if removing is not None:
            tombstones_df = removing.select(
                *self.keys, lit(True).alias(TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, _WriteMode.MERGE, label)

    def remove(self, df: DataFrame, label: str | None = None) -> None:
        """Delete the keys in `df`. Only their tombstones are written."""
        self.merge(self._scan([], self.schema), label, removing=df)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return the rows as read back from storage."""
        return self._write(self._typed(df), _WriteMode.REPLACE, label)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single segment, so reads no longer need to merge changes."""
        self.guarded().replace(self.with_provenance().read())

    def catch_up_with(self, source: "Table") -> None:
        """Replicate `source` incrementally, copying only the missing segments in this table's own sort order."""
        replicated = {segment.label for segment in self._version().live}
        for segment in source._version().live:
            if segment.folder not in replicated:
                df = source._scan(
                    [segment], record(self.schema, **{TOMBSTONE_COLUMN: BooleanType()})
                )
                self._write(df, _WriteMode(segment.kind), label=segment.folder)

    def has_caught_up_with(self, source: "Table") -> bool:
        """Return whether this table is an up-to-date replica of `source`."""
        return [segment.label for segment in self._version().live] == [
            segment.folder for segment in source._version().live
        ]

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _derived(self) -> dict[str, Column]:
        """Return the hidden derived columns, which are stored only to enable data skipping."""
        return (
            {_KEY_BUCKET_COLUMN: pmod(F.hash(*self.bucketed_by), lit(_NUM_KEY_BUCKETS))}
            if self.bucketed_by
            else {}
        )

    def _with_derived(self) -> Self:
        return replace(
            self,
            schema=record(
                self._scan([], self.schema).withColumns(self._derived()).schema
            ),
        )

    def _with_only(self, *names: str) -> Self:
        """Project to the keys, derived columns and `names`.

        Changes are deduplicated as whole rows, which prevents Spark's own column pruning.
        """
        required_names = {*self.keys, *self._derived(), *names}
        columns = [
            column
            for column in self._with_derived().schema
            if column.name in required_names
        ]
        return replace(self, schema=StructType(columns))

    def _version_file(self, number: int) -> Location:
        return self._root / "versions" / f"{number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest version number by binary search. Versions are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version(self) -> _Version:
        if not (number := self._last_number()):
            return _Version(0, [], [])
        manifest = json.loads(self._version_file(number).read())
        return _Version(
            number,
            *(
                [_Segment(*entry) for entry in manifest[key]]
                for key in ("live", "replaced")
            ),
        )

    def _resolved(
        self,
        prefilter: Callable[[DataFrame], DataFrame],
        join_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        """Merge on read: apply each key's latest change to the last full write and the appends that followed it."""
        segments = self._version().live
        base_segments = list(
            takewhile(lambda segment: segment.kind != _WriteMode.MERGE, segments)
        )
        base_df = prefilter(self._scan(base_segments, self.schema))
        delta_segments = segments[len(base_segments) :]
        if not delta_segments:
            return base_df
        segment_dir = element_at(split("_metadata.file_path", "/"), -2)
        changes_df = self._scan(
            delta_segments, record(self.schema, **{TOMBSTONE_COLUMN: BooleanType()})
        )
        changes_df = prefilter(
            changes_df.withColumn(
                "_age", -substring_index(segment_dir, "-", 1).cast(LongType())
            )
        )
        latest_df = first_per_key(
            changes_df, self.keys, ["_age", TOMBSTONE_COLUMN]
        ).where(col(TOMBSTONE_COLUMN).isNull())
        unchanged_df = join_fn(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.select(*self.schema.names))

    def _scan(self, segments: Sequence[_Segment], schema: StructType) -> DataFrame:
        if not segments:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[(self._root / segment.folder).literal for segment in segments]
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        missing_provenance = set(self.provenance.names) - set(df.columns)
        columns = [
            column
            for column in self.with_provenance().schema
            if column.name not in missing_provenance
        ]
        return df.select(
            *[col(column.name).cast(column.dataType) for column in columns]
        )

    def _write(self, df: DataFrame, mode: _WriteMode, label: str | None) -> DataFrame:
        version = self._version()
        segment = next(
            (
                segment
                for segment in [*version.live, *version.replaced]
                if label and segment.label == label
            ),
            None,
        )
        if segment is None:
            conflict = WriteConflictError(
                f"Another job wrote to {self.path} first. Run this one again."
            )
            if self.expected_writes not in (None, version.number):
                raise conflict
            segment = _Segment(
                f"{version.number + 1:010d}-{mode}-{uuid.uuid4().hex[:12]}", mode, label
            )
            self._save(df, segment.folder)
            try:
                self._version_file(version.number + 1).publish(
                    version.after(segment).as_json()
                )
            except FileExistsError:
                raise conflict from None
        return self._scan([segment], self.schema)

    def _save(self, df: DataFrame, segment_dir: str) -> None:
        df = df.withColumns(self._derived())
        if cluster_columns := (
            [_KEY_BUCKET_COLUMN] if self.bucketed_by else self.arranged_by
        ):
            # End the sort order with the row's key, so a skewed value is spread across many files.
            sort_columns = [*cluster_columns, *(self.keys or self.schema.names)]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        df.write.parquet((self._root / segment_dir).path)
