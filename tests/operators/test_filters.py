"""Tests for pruning filters that are pushed down to the scan."""

import pytest
from pyspark.sql.functions import col, expr, when

from tests.support.compare import get_sorted_values, count_scanned_rows
from tillwatch.operators.filters import build_pruning_predicate, prune_by_batch

DATE_EXPR = "date_add(DATE '2023-01-01', int(id))"


def test_small_batch_is_pushed_down_and_large_batch_skips_pruning(spark, tmp_path):
    spark.range(3000, numPartitions=60).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    pruned_df = prune_by_batch(table_df, spark.range(0, 3000, 100), "id")
    assert get_sorted_values(pruned_df, "id") == list(range(0, 3000, 100))
    assert count_scanned_rows(pruned_df) == 1500
    assert prune_by_batch(table_df, spark.range(2000), "id").count() == 3000
    assert prune_by_batch(table_df, spark.range(0), "id").isEmpty()


@pytest.mark.parametrize("value", ["id", DATE_EXPR])
def test_contiguous_values_are_pushed_down_as_one_range_predicate(
    spark, tmp_path, value
):
    spark.range(3000, numPartitions=6).withColumn("value", expr(value)).write.parquet(
        str(tmp_path / "table")
    )
    table_df = spark.read.parquet(str(tmp_path / "table"))
    predicate = build_pruning_predicate(
        table_df.where("id BETWEEN 500 AND 999"), "value"
    )
    assert len(str(predicate)) < 100
    assert get_sorted_values(table_df.where(predicate), "id") == list(range(500, 1000))
    assert count_scanned_rows(table_df.where(predicate)) == 500


@pytest.mark.parametrize(
    "value", ["id", DATE_EXPR, "string(id)", "if(id = 3, double('NaN'), id / 2)"]
)
def test_pruning_is_exact_with_gaps_duplicates_and_nulls(spark, value):
    table_df = spark.range(-50, 200).withColumn(
        "value", when(col("id") != 0, expr(value))
    )
    batch_df = table_df.where("id BETWEEN -20 AND 60 AND id != 17 OR id % 7 = 0")
    assert get_sorted_values(
        prune_by_batch(table_df, batch_df.union(batch_df), "value"), "id"
    ) == get_sorted_values(batch_df, "id")
    assert get_sorted_values(
        prune_by_batch(table_df, table_df.where("id = 0"), "value"), "id"
    ) == [0]
