"""Predicate pushdown control: keep filters above expensive projections, or push them into the scan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct

_MAX_LISTED_VALUES = 1000
# Parquet skips data by individual value for IN lists up to this size, but only by min and max for longer ones.
_VALUES_PER_LIST = 10


def add_pushdown_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Return the same rows, but make downstream filters read the given columns instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the column expressions, which multiplies
    the work across several projections. It does not push down filters on a generator's output.
    """
    with_barrier = df.select(
        *df.drop(*col_names).columns, inline(array(struct(*col_names)))
    )
    return with_barrier.select(*df.columns)


def build_pruning_predicate(
    batch: DataFrame, col_name: str, possible_values: int = 0
) -> Column:
    """Build a predicate that matches at least every value of `col_name` in `batch`, including null.

    At low cardinality the predicate lists the values, so a scan can skip other files and pages.
    Otherwise it is always true. If the batch is expensive to read, pass an upper bound on its
    cardinality as `possible_values`; the batch is not read when that bound exceeds the limit.
    """
    if possible_values > _MAX_LISTED_VALUES:
        return lit(True)
    values = [
        value
        for (value,) in batch.select(col_name)
        .distinct()
        .orderBy(col_name)
        .take(_MAX_LISTED_VALUES + 1)
    ]
    if len(values) > _MAX_LISTED_VALUES:
        return lit(True)
    predicate = _build_in_predicate(
        col(col_name), [value for value in values if value is not None]
    )
    return predicate | isnull(col_name) if None in values else predicate


def prune_by_batch(table: DataFrame, batch: DataFrame, col_name: str) -> DataFrame:
    """Filter `table` to a superset of the rows whose `col_name` value occurs in `batch`."""
    return table.where(build_pruning_predicate(batch, col_name))


def _build_in_predicate(column: Column, values: Sequence) -> Column:
    """Build an IN predicate for sorted, distinct `values`, using range checks to short-circuit most comparisons."""
    if len(values) <= _VALUES_PER_LIST:
        return column.isin(values)
    in_range = column.between(values[0], values[-1])
    if _is_consecutive(values):
        return in_range
    mid = len(values) // 2
    return in_range & (
        _build_in_predicate(column, values[:mid])
        | _build_in_predicate(column, values[mid:])
    )


def _is_consecutive(values: Sequence) -> bool:
    """Return whether sorted, distinct `values` are consecutive integers or dates."""
    first = values[0]
    last = values[-1]
    expected_span = len(values) - 1
    if type(first) is date:
        return (last - first).days == expected_span
    return type(first) is int and last - first == expected_span
