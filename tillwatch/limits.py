"""Size thresholds at which operators switch strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class IntConfig:
    """An integer setting that can be overridden per session like any other Spark config."""

    setting: str
    default: int

    def of(self, source: DataFrame | SparkSession) -> int:
        """Return the effective value for the given session or DataFrame's session."""
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        return int(spark.conf.get(self.setting, str(self.default)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which is independent of the current executor count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Groups with more rows than this are treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = IntConfig("spark.tillwatch.hotGroupRows", 25_000)

# Maximum measured size of the broadcast side of a join.
BROADCAST_THRESHOLD_BYTES = IntConfig(
    "spark.tillwatch.broadcastBytes", 64 * 1024 * 1024
)

# Bucket count for the copy of their ids that transaction tables maintain for large loads. 0 disables the copy.
ID_BUCKETS = IntConfig("spark.tillwatch.idBuckets", 0)

# Larger input files are checked for bare CR line endings before reading, so they can still be split across tasks.
WHOLE_FILE_BYTES = IntConfig("spark.tillwatch.wholeFileBytes", 16 * 1024 * 1024)

# Maximum number of locations that distance searches pack into one row.
LOCATIONS_PER_BLOCK = IntConfig("spark.tillwatch.blockPlaces", 4096)

# Distributed graph contraction runs until this many edges remain, then a single task finishes the work.
MAX_EDGES_PER_TASK = IntConfig("spark.tillwatch.taskEdges", 200_000)
