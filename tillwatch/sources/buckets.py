"""Bucketed Parquet folders that can be joined on their bucket columns without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each call registers a uniquely named external
table and then drops it. Dropping the table does not affect the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.folders import Location


def write_bucketed(rows: DataFrame, folder: Location, num_buckets: int) -> None:
    """Write `rows` to a new folder, bucketed by all columns with one file per bucket."""
    writer = rows.repartition(num_buckets, *rows.columns).write.bucketBy(
        num_buckets, *rows.columns
    )
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        # Spark reads the new table back and would otherwise interpret its path as a glob pattern.
        writer.option("__globPaths__", False).saveAsTable(
            table_name, format="parquet", path=folder.qualified()
        )


def read_bucketed(
    parent: Location, folders: Sequence[str], schema: StructType, num_buckets: int
) -> DataFrame:
    """Read folders written by `write_bucketed` under `parent`, with one partition per bucket."""
    path_glob = (
        Location(parent.spark, parent.qualified())
        .any_of(folders)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_catalog_table(parent.spark) as table_name:
        parent.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(schema.names)}) INTO {num_buckets} BUCKETS LOCATION '{path_glob}'"
        )
        return parent.spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
