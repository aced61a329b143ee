"""Equi-joins for skewed keys. All joins are null-safe: a null key matches a null key."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwatch.limits import BROADCAST_THRESHOLD_BYTES, SKEW_THRESHOLD_ROWS
from tillwatch.operators.bloom import BloomFilter
from tillwatch.scratch import checkpoint, observe_metrics

# Maximum number of hot groups tracked individually. Beyond it, all other groups are salted like the smallest tracked one.
MAX_HOT_GROUPS = 5_000
# Beyond this many salt buckets in total, the bucket size grows instead of the bucket count.
MAX_SALT_BUCKETS = 20_000

# A prefilter grows with its lookup, so it only pays off when the input has at least this many rows per lookup row.
_MIN_ROWS_PER_FILTER_KEY = 4
_SAMPLED_ROWS_PER_HOT_GROUP = 100
_WORD_BYTES = 8


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same names on both sides."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class HotGroups:
    """The skewed key groups of a DataFrame that are too large for one task.

    Groups are estimated from a sample and identified by key hash. An inaccurate estimate or a hash
    collision affects only partitioning, never the result.
    """

    keys: Sequence[str]
    sizes: dict[int, int]
    piece_rows: int
    # Upper bound on the row count of any hot group omitted from `sizes`, or 0 if none are omitted.
    unlisted_size: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_cost: int = 1
    ) -> "HotGroups":
        """Detect hot groups in one pass over `keys`. Each row counts as `row_cost` rows towards the skew threshold."""
        rows_per_bucket = max(SKEW_THRESHOLD_ROWS.of(rows) // row_cost, 1)
        fraction = min(_SAMPLED_ROWS_PER_HOT_GROUP / rows_per_bucket, 1.0)
        counts = (
            rows.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
        )
        largest_groups = (
            counts.where(col("count") > rows_per_bucket * fraction)
            .orderBy(desc("count"))
            .take(MAX_HOT_GROUPS)
        )
        sizes = {
            key_hash: round(count / fraction) for key_hash, count in largest_groups
        }
        if len(sizes) < MAX_HOT_GROUPS:
            return cls(
                keys,
                sizes,
                max(rows_per_bucket, sum(sizes.values()) // MAX_SALT_BUCKETS),
            )
        return cls(
            keys,
            sizes,
            max(rows_per_bucket, rows.count() // MAX_SALT_BUCKETS),
            unlisted_size=min(sizes.values()),
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows that may belong to a hot group."""
        if not self or self.unlisted_size:
            return lit(bool(self))
        # Build a single SQL expression, since `isin` would make a JVM call for every value.
        keys = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{value}L" for value in self.sizes)
        return expr(f"xxhash64({keys}) IN ({hashes})")

    @property
    def salt(self) -> list[str]:
        """The salt columns added by `spread` and `copied`, to be included in the join keys."""
        return ["_salt"] if self else []

    def spread(self, rows: DataFrame) -> DataFrame:
        """Distribute each hot group across its salt buckets. The salt is a row hash, so task retries are deterministic."""
        return self._salted(
            rows, lambda num_buckets: pmod(xxhash64(*rows.columns), num_buckets)
        )

    def copied(self, right: DataFrame) -> DataFrame:
        """Replicate the right-side rows of each hot group once per salt bucket."""
        return self._salted(
            right, lambda num_buckets: explode(sequence(lit(0), num_buckets - 1))
        )

    def join(
        self, rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a salted `join_on`. `keys` must include the group keys.

        The sort-merge hint prevents Spark from broadcasting based on a size estimate alone.
        """
        _require_same_types(rows, right, self.keys)
        joined = join_on(
            self.spread(rows),
            self.copied(right).hint("merge"),
            [*keys, *self.salt],
            how,
        )
        return joined.drop(*self.salt)

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if not self:
            return df
        bucket_counts = [
            math.ceil(size / self.piece_rows) for size in self.sizes.values()
        ]
        buckets_df = df.sparkSession.createDataFrame(
            pa.table({"_hash": list(self.sizes), "_pieces": bucket_counts})
        )
        # Safe to broadcast: `buckets_df` has at most MAX_HOT_GROUPS rows.
        with_buckets = df.withColumn("_hash", xxhash64(*self.keys)).join(
            broadcast(buckets_df), "_hash", "left"
        )
        default_bucket_count = lit(
            max(math.ceil(self.unlisted_size / self.piece_rows), 1)
        )
        return with_buckets.select(
            *df.columns,
            salt_fn(coalesce("_pieces", default_bucket_count)).alias(*self.salt),
        )


class Lookup:
    """A checkpointed lookup table with a measured size, for joining to larger, possibly skewed DataFrames."""

    def __init__(self, rows: DataFrame):
        rows, size_metrics = observe_metrics(rows, **_size_aggregates(rows))
        self.rows = checkpoint(rows)
        self.row_count = size_metrics.get["rows"]
        self.size_bytes = size_metrics.get["bytes"]

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        **column_renames: str,
    ) -> DataFrame:
        """Join the lookup to `rows`, using a broadcast join if it is small enough and a salted join otherwise.

        `column_renames` applies to the lookup's columns. A salted semi join prefilters `rows` if they far
        outnumber the lookup's rows. Similarly sized inputs are shuffled without prefiltering.
        """
        lookup = self.rows.withColumnsRenamed(column_renames)
        if self.size_bytes <= BROADCAST_THRESHOLD_BYTES.of(rows):
            return join_on(rows, broadcast(lookup), keys, how)
        # Detect skew first: the prefilter keeps or drops whole groups, and every job reading its output rebroadcasts it.
        hot_groups = HotGroups.find(rows, keys)
        if (
            how == "left_semi"
            and rows.count() >= self.row_count * _MIN_ROWS_PER_FILTER_KEY
        ):
            rows = build_key_prefilter(lookup, keys, self.row_count)(rows)
        return hot_groups.join(rows, lookup, keys, how)

    def attach_to_few(
        self, table: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `attach`, but for a wide table that is cheap to scan and has many unmatched rows.

        Above the broadcast threshold, a Bloom filter avoids shuffling most of the unmatched rows.
        """
        if self.size_bytes <= BROADCAST_THRESHOLD_BYTES.of(table):
            return self.attach(table, keys, how)
        return _join_with_bloom_filter(
            table,
            self.rows,
            keys,
            how,
            self.row_count,
            lambda rows: self.attach(rows, keys, how),
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a single-use `Lookup`."""
    return Lookup(lookup).attach(rows, keys, how)


def sparse_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Left or anti join a table that is unique on `keys` to a much smaller batch. Both should be cheap to scan.

    If the batch is too large to broadcast, the table is scanned twice instead of fully shuffled:
    only rows that pass a Bloom filter are joined, and the rest bypass the shuffle.
    """
    row_count, size_bytes = batch.agg(*_size_aggregates(batch).values()).first()
    if size_bytes <= BROADCAST_THRESHOLD_BYTES.of(batch):
        return join_on(table, broadcast(batch), keys, how)
    hinted_batch = batch.hint("merge")
    return _join_with_bloom_filter(
        table,
        batch,
        keys,
        how,
        row_count,
        lambda rows: join_on(rows, hinted_batch, keys, how),
    )


def _join_with_bloom_filter(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    how: str,
    row_count: int,
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `join_fn` to rows that pass the batch's Bloom filter, or to all rows if no selective filter can be broadcast."""
    bloom = BloomFilter.within_limit(batch, keys, row_count)
    if bloom is None:
        return join_fn(table)
    _require_same_types(table, batch, keys)
    joined = join_fn(bloom.candidates(table))
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom.ruled_out(table), allowMissingColumns=True)


def build_key_prefilter(
    batch: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a prefilter that keeps rows whose keys may occur in `batch`, which should be cheap to scan.

    It reduces the shuffle of a large table, but allows false positives, so an exact join must follow.
    Small batches broadcast their key hashes, and batches up to 32 times as large use a Bloom filter.
    Beyond that, all rows are kept.
    """
    row_count = batch.count() if row_count is None else row_count

    def prefilter(table: DataFrame) -> DataFrame:
        _require_same_types(table, batch, keys)
        if row_count * 2 * _WORD_BYTES <= BROADCAST_THRESHOLD_BYTES.of(batch):
            hashes = batch.select(xxhash64(*keys).alias("_hash"))
            return table.join(
                broadcast(hashes), xxhash64(*keys) == col("_hash"), "left_semi"
            )
        bloom = BloomFilter.within_limit(batch, keys, row_count)
        return bloom.candidates(table) if bloom else table

    return prefilter


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a single-use prefilter from `build_key_prefilter` to `table`."""
    return build_key_prefilter(batch, keys)(table)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if join key types differ. Equal values of different types hash differently, so matches would be lost."""
    for key in keys:
        if dict(left.dtypes)[key] != dict(right.dtypes)[key]:
            raise TypeError(f"Join key {key} must have the same type on both sides")


def _size_aggregates(rows: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for the row count and estimated size in bytes."""
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return {
        "rows": F.count("*"),
        "bytes": coalesce(F.sum(row_bytes + _WORD_BYTES), lit(0)),
    }


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    word_size = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            word_size,
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value) + word_size, word_size)
    return word_size
