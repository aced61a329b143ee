"""Helpers for order-independent row comparison and query plan inspection."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*result.to_pydict().values()))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order.

    Floats may differ by the absolute `tolerance` or by a small relative error.
    """
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value, tolerance) for value in expected_row
            )
    assert len(actual) == len(expected)


def get_sorted_values(rows: DataFrame, column_name: str) -> list:
    """Return the sorted values of one column."""
    return sorted(rows.select(column_name).toArrow()[0].to_pylist())


def executed_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_operator_output_rows(rows: DataFrame, operator: str) -> int:
    """Execute a DataFrame and count the output rows of plan nodes whose name starts with `operator`."""
    metric = "pythonNumRowsReceived" if "Python" in operator else "numOutputRows"

    def count_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        node_row_count = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_row_count + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return count_rows(rows._jdf.queryExecution().executedPlan())


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and count the rows read from Parquet files after data skipping."""
    return count_operator_output_rows(rows, "Scan parquet")


def _approx_if_float(value, tolerance: float):
    return (
        pytest.approx(value, abs=tolerance, rel=1e-12)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 3) for value in row if isinstance(value, float)
    ]
