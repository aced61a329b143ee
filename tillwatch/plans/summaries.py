"""Aggregate transaction activity over time, with subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, DoubleType, LongType

from tillwatch.functions.coordinates import has_location, get_grid_cell
from tillwatch.functions.times import truncate_to_month
from tillwatch.schema import TOTAL_TYPE, record
from tillwatch.sources.tables import Table

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def build_activity_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up transaction counts, exact user counts and amounts by month, status and agent.

    `level` is the number of those dimensions that a row is grouped by.
    """
    dimensions = ["month", "status", "agent_name"]
    # Pre-aggregate by user so that the rollup expands far fewer rows.
    by_user = (
        transactions.withColumn("month", truncate_to_month(col("created_at")))
        .groupBy(*dimensions, "email")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    measures = {
        "transaction_count": F.sum("rows"),
        "user_count": count_distinct("email"),
        "total_amount": F.sum("amount").cast(TOTAL_TYPE),
    }
    level = (len(dimensions) - bit_count(grouping_id())).alias("level")
    rolled_up = by_user.rollup(*dimensions).agg(
        level, *[expr.alias(name) for name, expr in measures.items()]
    )
    return rolled_up.select("level", *dimensions, *measures)


def user_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `user_sketches`."""
    key_schema = record(grid_lat=DoubleType(), grid_lon=DoubleType(), month=DateType())
    return Table(
        spark,
        path,
        record(key_schema, transaction_count=LongType(), users=BinaryType()),
        key_schema.names,
    )


def user_sketches(transactions: DataFrame) -> DataFrame:
    """Return the row count and a bounded-size, mergeable HyperLogLog sketch of `users` per grid cell and month."""
    # Hash the email first because sketches ignore empty strings.
    user_sketch = hll_sketch_agg(xxhash64("email"), _SKETCH_BITS)
    return (
        transactions.where(has_location() & col("created_at").isNotNull())
        .groupBy(*get_grid_cell(), truncate_to_month(col("created_at")).alias("month"))
        .agg(count("*").alias("transaction_count"), user_sketch.alias("users"))
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per cell and month, and per cell over all time (`month` null), from the sketches alone."""
    all_time = sketches.groupBy("grid_lat", "grid_lon").agg(
        F.sum("transaction_count").alias("transaction_count"),
        hll_union_agg("users").alias("users"),
    )
    combined = sketches.unionByName(all_time, allowMissingColumns=True)
    return combined.withColumn("approx_users", hll_sketch_estimate("users")).drop(
        "users"
    )
