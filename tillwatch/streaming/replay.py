"""Replay static data through a streaming job for backfills or testing.

Batches are moved into the input directory one at a time. The job stops after each batch and restarts
for the next using only its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod

from tillwatch.sources.deliveries import DeliveryFolder, restore_archive
from tillwatch.sources.folders import Location
from tillwatch.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    work_dir: str,
    order: Column | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream `df` through `job`, batched by ascending numeric `order` or else by row hash. `work_dir` must be new."""
    root = Location(df.sparkSession, work_dir)
    batch_number = (
        pmod(F.hash(*df.columns), lit(num_batches))
        if order is None
        else _assign_batch_numbers(df, order, num_batches)
    )
    df.withColumn("batch", batch_number).write.partitionBy("batch").parquet(
        (root / "waiting").path
    )
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    _run_batches(job, root, num_batches, reader.parquet)


def replay_deliveries(
    job: StreamJob,
    lines_df: DataFrame,
    work_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream archived CSV files (`file_id`, `line_no`, `line`) through `job` in order, without splitting any file."""
    root = Location(lines_df.sparkSession, work_dir)
    batched_df = lines_df.withColumn(
        "batch", _assign_batch_numbers(lines_df, col("file_id"), num_batches)
    )
    restore_archive(batched_df, (root / "waiting").path, group_by=["batch"])
    _run_batches(
        job,
        root,
        num_batches,
        lambda input_dir: DeliveryFolder(root.spark, f"{input_dir}/*").stream_lines(),
    )


def _assign_batch_numbers(df: DataFrame, order: Column, num_batches: int) -> Column:
    """Assign ascending batch numbers by approximate quantiles of `order`, giving batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = df.agg(percentile_approx(order, quantiles, 100)).first()[0] or []
    return sum(((order > boundary).cast("int") for boundary in boundaries[:-1]), lit(0))


def _run_batches(
    job: StreamJob,
    root: Location,
    num_batches: int,
    read_stream: Callable[[str], DataFrame],
) -> None:
    input_dir = root / "inbox"
    input_dir.make_folder()
    for partition in (f"batch={batch_number}" for batch_number in range(num_batches)):
        if (root / "waiting" / partition).exists():
            (root / "waiting" / partition).move_to(input_dir / partition)
            job.start(
                read_stream(input_dir.path), (root / "progress").path
            ).awaitTermination()
