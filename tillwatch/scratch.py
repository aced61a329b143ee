"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import normpath
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.sources.folders import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and use it for checkpoints. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tillwatch-")
    folder = folder.rstrip("/")
    if normpath(urlparse(folder).path) not in (checkpoint_dir or ""):
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an output path in a temporary subfolder of the shared folder. The subfolder is deleted on exit."""
    with Location(spark, get_shared_folder(spark)).temporary_folder(purpose) as folder:
        yield (folder / purpose).path


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to `rows`. Reading the observation blocks until the first action computes them."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        observation,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and truncate the lineage."""
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed = rows.checkpoint()
    execution = checkpointed._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the estimate soon
    # has millions of digits and takes longer to compute than the data, so drop it once it is too large to be useful.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), checkpointed._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
