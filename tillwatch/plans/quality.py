"""Data quality checks for delivered and stored data."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    conv,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    to_date,
    unhex,
    when,
    zeroifnull,
)

from tillwatch.functions.coordinates import has_location
from tillwatch.functions.fields import strip_carriage_return
from tillwatch.functions.times import parse_timestamp, timestamp_ntz_literal
from tillwatch.limits import get_shuffle_partitions
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.plans.staging import is_header
from tillwatch.schema import FAILED, SUCCESS, TEXT_TYPE
from tillwatch.scratch import checkpoint

_ID_COLUMN = "transaction_id"


def audit_ids(tables: Mapping[str, DataFrame], stored: str) -> DataFrame:
    """Return exact counts per table of rows, null, distinct and repeated ids, and ids also in the table named `stored`."""
    tagged_ids = [
        df.select(_ID_COLUMN, lit(index).alias("table"))
        for index, df in enumerate(tables.values())
    ]
    count_exprs = [
        count_if(col("table") == index).alias(name) for index, name in enumerate(tables)
    ]
    counts_per_id = (
        reduce(DataFrame.union, tagged_ids).groupBy(_ID_COLUMN).agg(*count_exprs)
    )
    has_id = col(_ID_COLUMN).isNotNull()

    def build_table_metrics(name: str) -> Column:
        row_count = col(name)
        return struct(
            lit(name).alias("table_name"),
            zeroifnull(F.sum(row_count)).alias("total_rows"),
            zeroifnull(F.sum(when(~has_id, row_count))).alias("null_ids"),
            count_if(has_id & (row_count > 0)).alias("distinct_ids"),
            count_if(has_id & (row_count > 1)).alias("repeated_ids"),
            count_if(has_id & (row_count > 0) & (col(stored) > 0)).alias("stored_ids"),
        )

    return counts_per_id.agg(
        array(*map(build_table_metrics, tables)).alias("audits")
    ).select(inline("audits"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: null count, exact distinct count, highest value frequency and text length range."""
    value, count = col("value"), col("count")
    text_columns = [name for name in columns if df.schema[name].dataType == TEXT_TYPE]
    length = when(col("column_name").isin(text_columns), F.length(value))
    histogram = _unpivot_columns(df, columns).groupBy("column_name", value).count()
    one_row = df.sparkSession.range(1, numPartitions=1)
    placeholder_rows = one_row.select(explode(lit(list(columns))), lit(None), lit(0))
    return (
        histogram.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Return each column's values that occur in more than a `support` fraction of rows, with their counts.

    A bounded-size Misra-Gries summary finds candidates with no false negatives. A second pass
    counts only those candidates, so the many rare values are never shuffled.
    """
    text_df = df.select(*[col(name).cast(TEXT_TYPE) for name in columns])
    # Each partition sends one summary to a single merge, so cap the partitions at the shuffle partition count.
    summary = text_df.coalesce(get_shuffle_partitions(df)).freqItems(
        list(columns), support / 2
    )
    candidates = summary.toDF(*columns).unpivot(
        [], list(columns), "column_name", "values"
    )
    candidates = candidates.select(
        "column_name", explode("values").alias("value")
    ).dropna()
    keys = ["column_name", "value"]
    occurrences = lookup_join(
        _unpivot_columns(df, columns), candidates, keys, "left_semi"
    )
    value_counts = occurrences.groupBy(*keys).agg(F.count("*").alias("approx_count"))
    return value_counts.where(col("approx_count") > support * df.count())


def find_value_problems(
    transactions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Find stored values that pass validation but distort the reports. Return one row per transaction and `problem`."""
    agent = col("agent_name")
    amount = col("amount")
    status = col("status")
    created_at = col("created_at")
    lat = col("lat")
    lon = col("lon")
    checks = {
        "missing_agent": agent.isNull() | (agent == ""),
        "missing_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "miswritten_status": ~status.isin(SUCCESS, FAILED)
        & status.rlike(rf"(?i)\A *(?:{SUCCESS}|{FAILED}) *\z"),
        "missing_time": created_at.isNull(),
        "future_time": created_at > timestamp_ntz_literal(as_of),
        "updated_before_created": col("updated_at") < created_at,
        "missing_location": ~has_location(),
        "zero_location": (lat == 0) & (lon == 0),
        "location_out_of_range": (F.abs(lat) > 90) | (F.abs(lon) > 180),
    }
    problem = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return transactions.select(_ID_COLUMN, problem.alias("problem")).where(
        col("problem").isNotNull()
    )


def compute_arrival_lateness(staged: DataFrame) -> DataFrame:
    """Return the distribution of calendar days from payment to delivery. Unparseable timestamps are grouped under null."""
    days_late = datediff(
        to_date("received_at"), to_date(parse_timestamp(col("created_at")))
    )
    counts = staged.groupBy(days_late.alias("days_late")).agg(
        F.count("*").alias("row_count"), count_distinct("load_id").alias("load_count")
    )
    # The window holds only one row per `days_late` value, regardless of how many rows were staged.
    has_days_late = col("days_late").isNotNull()
    window = Window.partitionBy(has_days_late)
    cumulative_share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return counts.withColumn("cumulative_share", when(has_days_late, cumulative_share))


def detect_resent_files(lines: DataFrame) -> DataFrame:
    """Count each archived file's records seen in earlier files. For a duplicate file, `copy_of` identifies the original.

    Records are compared by the SHA-256 of their raw text.
    """
    digest = unhex(sha2(strip_carriage_return(col("line")), 256))
    records = checkpoint(
        lines.where(~is_header()).select("file_id", "line_no", digest.alias("digest"))
    )
    fingerprints = checkpoint(_compute_file_fingerprints(records))
    originals = fingerprints.groupBy("records", "fingerprint").agg(
        F.min("file_id").alias("original")
    )
    return (
        lines.select("file_id")
        .distinct()
        .join(
            lookup_join(fingerprints, originals, ["records", "fingerprint"]),
            "file_id",
            "left",
        )
        .join(_count_new_records(records), "file_id", "left")
        .select(
            "file_id",
            zeroifnull("records").alias("records"),
            (zeroifnull("records") - zeroifnull("unseen")).alias("seen_records"),
            when(col("original") < col("file_id"), col("original")).alias("copy_of"),
        )
    )


def _count_new_records(records: DataFrame) -> DataFrame:
    """Count each file's records that appear in no earlier file. Counting these avoids a join on the record text."""
    first_occurrences = (
        records.groupBy("digest", "file_id")
        .count()
        .groupBy("digest")
        .agg(
            F.min("file_id").alias("file_id"), min_by("count", "file_id").alias("count")
        )
    )
    return first_occurrences.groupBy("file_id").agg(F.sum("count").alias("unseen"))


def _compute_file_fingerprints(records: DataFrame) -> DataFrame:
    """Compute a 180-bit fingerprint of each file's records and their order, using an order-independent aggregate."""
    numbered = (
        OrderedGroups.of(records, ["file_id"], ["line_no"])
        .running_sum(position=lit(1))
        .rows
    )
    position = col("position").cast("string").cast("binary")
    hashed = numbered.withColumn("hex", sha2(concat("digest", position), 256))
    hash_parts = [
        bit_xor(conv(substring("hex", start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31)
    ]
    return hashed.groupBy("file_id").agg(
        F.count("*").alias("records"), array(*hash_parts).alias("fingerprint")
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to text and unpivot them into (`column_name`, `value`) rows."""
    return df.select(*[col(name).cast(TEXT_TYPE) for name in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
