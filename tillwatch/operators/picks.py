"""First-row and top-N selection per key. Both operators reduce each group map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order` (nulls first). Optionally add the group size as `count_as`."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order))
    deduplicated = df.groupBy(*keys).agg(
        first_row.alias("_row"), count("*").alias("_n")
    )
    return deduplicated.select(
        *keys, "_row.*", *([col("_n").alias(count_as)] if count_as else [])
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `position`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", row_number).where(col("position") <= limit)
