"""Lookups served from sorted copies of the transaction table."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence

from tillwatch.plans.loading import load_lines
from tillwatch.queries.workspace import deliveries_and_table
from tillwatch.schema import FAILED, SUCCESS
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import stored_transactions
from tillwatch.sources.layouts import Box, Search, SortedCopies, SpatialCopy

DECCAN_BOX = Box(south=12, north=21, west=75, east=81)

# One lookup for each access pattern supported by the sorted copies.
DEFAULT_LOOKUPS = {
    "created_at": Search(since=datetime(2023, 6, 1), before=datetime(2023, 7, 1)),
    "status": Search(status=FAILED),
    "agent_name": Search(agent_name="Quorvane Online Desk"),
    "lat_lon": Search(area=Box(south=15, north=16.5, west=76.5, east=78)),
    "status_created_at": Search(status=SUCCESS, since=datetime(2023, 12, 1)),
    "email": Search(email="walkin@counter.example"),
}


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted copies and return the row count and total amount for each of the six default lookups."""
    copies = SortedCopies(spark, new_scratch_path(spark, "sorted-copies"))
    copies.write(stored_transactions(spark, data_dir))
    totals = count("*").alias("row_count"), F.sum("amount").alias("total_amount")
    results = {name: copies.lookup(search) for name, search in DEFAULT_LOOKUPS.items()}
    return reduce(
        DataFrame.union,
        [df.agg(lit(name).alias("lookup"), *totals) for name, df in results.items()],
    )


def lookups_after_load(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Search] = DEFAULT_LOOKUPS
) -> DataFrame:
    """Load the input files in two batches, in name order, and return every lookup's matches after each batch."""
    results = []
    with deliveries_and_table(spark, data_dir) as (source, table):
        copies = SortedCopies(spark, table.path)
        copies.refresh()
        file_names = sorted(name for (name,) in source.names().collect())
        midpoint = (len(file_names) + 1) // 2
        high_water_mark = None
        for run, batch in enumerate(
            (file_names[:midpoint], file_names[midpoint:]), start=1
        ):
            load_lines(source.read_lines(batch), table)
            # Loads are append-only, so each match is read once and emitted for this run and any later run.
            runs = explode(sequence(lit(run), lit(2))).alias("run")
            for name, search in lookups.items():
                results.append(
                    copies.lookup(search, after=high_water_mark).select(
                        runs, lit(name).alias("lookup"), "*"
                    )
                )
            high_water_mark = table.mark()
    return reduce(DataFrame.union, results)


def spatial_layout(
    spark: SparkSession, data_dir: str, box: Box = DECCAN_BOX
) -> DataFrame:
    """Write a copy sorted by location and find the transactions in `box`."""
    spatial_copy = SpatialCopy(spark, new_scratch_path(spark, "spatial-copy"))
    spatial_copy.replace(stored_transactions(spark, data_dir))
    return spatial_copy.search(box)
