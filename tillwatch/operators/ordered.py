"""Skew-tolerant window functions.

A standard window sorts a whole group in one task. Here, each hot group is range-partitioned at
sampled boundaries into slices that are windowed independently. One summary row per slice then
propagates state across slices. Without hot groups, the plan is a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.operators.joins import HotGroups, lookup_join

_SLICE = "_slice"
_SAMPLED_ROWS_PER_SLICE = 16
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `hot.keys` and sorted by `order`, ascending with nulls first.

    Window methods add one column per keyword argument, and chained calls share one shuffle.
    Rows with equal sort keys stay in the same slice, so end `order` with a unique column
    or call `merged_ties` first.
    """

    sliced: DataFrame
    order: Sequence[str]
    hot: HotGroups

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group `df` by `keys` and sort each group by `order`. `df` is scanned more than once."""
        return cls.around(HotGroups.find(df, keys), df, order)

    @classmethod
    def around(
        cls, hot_groups: HotGroups, df: DataFrame, order: Sequence[str]
    ) -> "OrderedGroups":
        """Like `of`, but with precomputed hot groups."""
        return cls(
            _add_slice_id(df, hot_groups, order) if hot_groups else df,
            order,
            hot_groups,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by `condition`. Subsequent operations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def merged_ties(self, **aggregates: Column) -> "OrderedGroups":
        """Aggregate rows with equal group and sort keys into one row.

        Each aggregate must read the column it replaces and be safe to reapply, like a sum. Only hot
        groups are pre-aggregated before the shuffle, which subsequent operations need anyway.
        """

        def aggregate_ties(df: DataFrame) -> DataFrame:
            return df.groupBy(*self._parts(), *self.order).agg(
                *[value.alias(name) for name, value in aggregates.items()]
            )

        df, is_hot = (
            self.sliced.select(*self._parts(), *self.order, *aggregates),
            self.hot.holds_row(),
        )
        if self.hot:
            df = df.where(~is_hot).unionByName(aggregate_ties(df.where(is_hot)))
        return replace(self, sliced=aggregate_ties(df.repartition(*self._parts())))

    def previous(self, **values: Column) -> "OrderedGroups":
        """Add the previous row's values (lag), or null on a group's first row. Wrap nullable values in a struct."""
        sort_key = struct(*self.order)
        return self._scan(
            values, _lag, lambda value: max_by(value, sort_key), _lag, coalesce
        )

    def following(self, **values: Column) -> "OrderedGroups":
        """Add the next row's values (lead), or null on a group's last row. Wrap nullable values in a struct."""
        sort_key = struct(*self.order)
        return self._scan(
            values, _lead, lambda value: min_by(value, sort_key), _lead, coalesce
        )

    def running_sum(self, **values: Column) -> "OrderedGroups":
        """Add cumulative sums of non-null values, up to and including the current row."""
        return self._scan(
            values,
            _running_inclusive(F.sum),
            F.sum,
            _running_exclusive(F.sum),
            lambda local_sum, offset: local_sum + zeroifnull(offset),
        )

    def max_before(self, **values: Column) -> "OrderedGroups":
        """Add the maximum over all preceding rows, or null if there is none."""
        return self._scan(
            values,
            _running_exclusive(F.max),
            F.max,
            _running_exclusive(F.max),
            greatest,
        )

    def min_before(self, **values: Column) -> "OrderedGroups":
        """Add the minimum over all preceding rows, or null if there is none."""
        return self._scan(
            values, _running_exclusive(F.min), F.min, _running_exclusive(F.min), least
        )

    def runs(self, max_rows: int, index_col: str, *aggregates: Column) -> DataFrame:
        """Aggregate chunks of at most `max_rows` consecutive rows, numbered from 0 within each group in `index_col`."""
        row_index = row_number().over(self._window()) - 1
        chunks = (
            self.sliced.withColumn(index_col, floor(row_index / max_rows))
            .groupBy(*self._parts(), index_col)
            .agg(*aggregates)
        )
        if not self.hot:
            return chunks
        numbered = (
            replace(self, sliced=chunks, order=[index_col])
            .running_sum(_runs=lit(1))
            .rows
        )
        return numbered.withColumn(index_col, col("_runs") - 1).drop("_runs")

    def _parts(self) -> list[str]:
        return [*self.hot.keys, _SLICE] if self.hot else list(self.hot.keys)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._parts()).orderBy(*self.order)

    def _scan(
        self,
        values: Mapping[str, Column],
        within_slice_fn: WindowFunction,
        summary_fn: Callable[[Column], Column],
        across_slices_fn: WindowFunction,
        combine_fn: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        window = self._window()
        windowed = self.sliced.withColumns(
            {name: within_slice_fn(value, window) for name, value in values.items()}
        )
        if not self.hot:
            return replace(self, sliced=windowed)

        carry_cols = {name: f"_carried_{name}" for name in values}
        summaries = (
            self.sliced.where(self.hot.holds_row())
            .groupBy(*self._parts())
            .agg(
                *[
                    summary_fn(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self.hot.keys).orderBy(_SLICE)
        carry_df = summaries.withColumns(
            {
                name: across_slices_fn(col(name), summary_window)
                for name in carry_cols.values()
            }
        )
        joined = lookup_join(windowed, carry_df, self._parts(), "left")
        combined = joined.withColumns(
            {
                name: combine_fn(col(name), col(carry_col))
                for name, carry_col in carry_cols.items()
            }
        )
        return replace(self, sliced=combined.drop(*carry_cols.values()))


def _add_slice_id(
    df: DataFrame, hot_groups: HotGroups, order: Sequence[str]
) -> DataFrame:
    """Add a slice ID that is non-decreasing in each hot group's sort order, and 0 for other groups.

    The range boundaries are embedded as a literal, so slicing is deterministic across tasks and
    retries. Their number is bounded by the salt bucket limit, regardless of data size.
    """
    sort_key = struct(xxhash64(*hot_groups.keys).alias("_hash"), *order)
    samples_per_slice = min(_SAMPLED_ROWS_PER_SLICE, hot_groups.piece_rows)
    sample = (
        df.where(hot_groups.holds_row())
        .sample(samples_per_slice / hot_groups.piece_rows, seed=0)
        .select(sort_key.alias("position"))
    )
    # The sample has about `samples_per_slice` rows per slice, so pick boundaries at that interval.
    boundaries_df = sample.agg(
        F.filter(
            sort_array(collect_list("position")),
            lambda _, i: i % samples_per_slice == 0,
        ).alias("cuts")
    )
    boundaries_json, num_boundaries = boundaries_df.select(
        to_json("cuts", _JSON_OPTIONS), size("cuts")
    ).first()
    boundaries = from_json(
        lit(boundaries_json), boundaries_df.schema["cuts"].dataType, _JSON_OPTIONS
    )

    # Binary search for the number of boundaries at or before the row, unrolled to stay in generated code.
    slice_id = col(_SLICE)
    df = df.withColumns(
        {"_position": when(hot_groups.holds_row(), sort_key), _SLICE: lit(0)}
    )
    for stride in (1 << bit for bit in reversed(range(num_boundaries.bit_length()))):
        at_or_after_boundary = col("_position") >= get(
            boundaries, slice_id + (stride - 1)
        )
        df = df.withColumn(
            _SLICE, slice_id + when(at_or_after_boundary, stride).otherwise(0)
        )
    return df.drop("_position")


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _running_inclusive(agg_fn: Callable[[Column], Column]) -> WindowFunction:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _running_exclusive(agg_fn: Callable[[Column], Column]) -> WindowFunction:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
