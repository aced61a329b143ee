"""Helpers for adding result columns to documents with arbitrary schemas and to rows in heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.operators.joins import join_on

# Composite key that identifies documents even with null or duplicate IDs. Rows with the same key are one document.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Each salt bucket is tracked by one bit of a 64-bit mask.
_NUM_SALT_BUCKETS = 64


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand `struct_col` into columns, replacing any with the same name. Downstream filters reuse the values."""
    fields = inline(array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def stash_columns(df: DataFrame, /, **working_cols: Column | str) -> DataFrame:
    """Add `working_cols` and give all input columns positional names to avoid name collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *[f"_input{i}" for i in range(len(df.columns))], *working_cols
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the stashed columns of `original_df`. `result_cols` replace columns of the same name or are appended."""
    pending = {name.lower(): col(name) for name in result_cols}
    restored = [
        pending.pop(name.lower(), col(f"_input{i}").alias(name))
        for i, name in enumerate(original_df.columns)
    ]
    return df.select(*restored, *pending.values())


def with_document_key(docs: DataFrame) -> DataFrame:
    """Stash the input columns and add the `DOCUMENT_KEY` columns and `text`."""
    return stash_columns(docs, doc_id="doc_id", text_hash=xxhash64("text"), text="text")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregates, like a window function but without moving a whole group to one task.

    Groups are partially aggregated before the shuffle, and the join is salted on `salt_cols`. Aggregates
    are replicated only to the salt buckets their group uses. AQE splits any bucket that is still too
    large. If `having` is given, only groups that satisfy it get aggregates. `df` is read twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    salt_mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), col("_salt"))
    ).alias("_salts")
    groups = salted.groupBy(*keys).agg(
        salt_mask, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    if having is not None:
        groups = groups.where(having)
    salts = F.filter(
        sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)),
        lambda salt: getbit("_salts", salt) == 1,
    )
    replicated = groups.select(*keys, *aggregates, explode(salts).alias("_salt"))
    return join_on(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_rows` labelled documents, sampled by ID hash.

    Null IDs and null labels are ignored. If an ID has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
