"""Readers for the corpus tables, each stored as `<table>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

_NUM_FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with their language and source."""
    return _read(
        spark,
        data_dir,
        "documents",
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return _read(spark, data_dir, "pages", "page_id long, url string, html string")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) quality and toxicity labels, which cover a subset of the documents."""
    return _read(spark, data_dir, "labels", "doc_id long, quality int, toxic int")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set for classifier evaluation. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the holdout set."""
    return labels(spark, data_dir).where(~is_held_out())


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
