"""Geographic zones learnt by spherical k-means, as an alternative to the fixed grid."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    desc,
)
from pyspark.sql.types import DoubleType, IntegerType

from tillwatch.functions.coordinates import (
    vector_to_lat_lon,
    snap_to_grid,
    to_unit_vector,
)
from tillwatch.operators.filters import add_pushdown_barrier
from tillwatch.plans.reports import filter_with_location
from tillwatch.schema import record
from tillwatch.scratch import checkpoint
from tillwatch.sources.tables import Table

DEFAULT_ZONE_COUNT = 20

_AXES = ("x", "y", "z")
_TRAINING_CELL_DEGREES = 0.05
_CONVERGENCE_RADIANS = math.radians(0.05)
# Half the convergence angle, expressed as a cosine distance.
_FIT_TOLERANCE = 1 - math.cos(_CONVERGENCE_RADIANS / 2)
# Treat points less than about a millimetre apart, such as longitudes 180 and -180, as identical.
_SQUARED_DISTANCE_EPSILON = 1e-20


def zone_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores each zone's centroid."""
    return Table(
        spark,
        path,
        record(zone=IntegerType(), zone_lat=DoubleType(), zone_lon=DoubleType()),
        ["zone"],
    )


def fit_zones(
    transactions: DataFrame, zones: Table, num_zones: int = DEFAULT_ZONE_COUNT
) -> None:
    """Fit and save `num_zones` k-means centroids, or one per distinct point if there are fewer points.

    Most iterations run on small grid cells, whose number is bounded regardless of the row count.
    The centroids are then refined on exact locations until they converge and no zone is empty.
    """
    lat, lon = col("lat"), col("lon")
    locations = (
        filter_with_location(transactions)
        .groupBy(lat, lon)
        .agg(count("*").alias("weight"))
    )
    locations = checkpoint(locations.withColumns(to_unit_vector(lat, lon)))
    if locations.isEmpty():
        zones.replace(zones.read().limit(0))
        return

    centroids = _refine_centroids(
        locations, _fit_on_cells(locations, num_zones), num_zones
    )
    vectors = zones.spark.createDataFrame(
        pa.table({"zone": range(len(centroids)), **dict(zip(_AXES, centroids.T))})
    )
    zone_lat, zone_lon = vector_to_lat_lon(*map(col, _AXES))
    zones.replace(vectors.withColumns({"zone_lat": zone_lat, "zone_lon": zone_lon}))


def assign_zones(transactions: DataFrame, zones: Table) -> DataFrame:
    """Assign each transaction that has a location to the saved zone with the nearest centroid."""
    zones_df = zones.read()
    centroids = (
        zones_df.orderBy("zone")
        .select(*to_unit_vector(col("zone_lat"), col("zone_lon")).values())
        .collect()
    )
    points = filter_with_location(transactions).withColumns(
        to_unit_vector(col("lat"), col("lon"))
    )
    assigned = _assign_nearest_centroid(points, np.array(centroids))
    # Safe to broadcast: the table has only one row per zone.
    return assigned.join(broadcast(zones_df), "zone").select(
        "transaction_id", *zones_df.columns
    )


def _fit_on_cells(locations: DataFrame, num_zones: int) -> np.ndarray:
    cell_keys = [
        snap_to_grid(col(axis), _TRAINING_CELL_DEGREES) for axis in ("lat", "lon")
    ]
    cells = (
        locations.groupBy(*cell_keys)
        .agg(*_weighted_sums())
        .select("weight", array_to_vector(array(*_AXES)).alias("features"))
    )
    kmeans = KMeans(
        k=num_zones,
        distanceMeasure="cosine",
        weightCol="weight",
        seed=0,
        tol=_FIT_TOLERANCE,
        maxIter=100,
    )
    return np.array(kmeans.fit(checkpoint(cells)).clusterCenters())


def _refine_centroids(
    locations: DataFrame, centroids: np.ndarray, num_zones: int
) -> np.ndarray:
    """Run Lloyd's algorithm. It terminates because every iteration reduces the sum of squared distances."""
    while True:
        assigned = _assign_nearest_centroid(locations, centroids)
        sums = np.array(
            assigned.groupBy("zone")
            .agg(*_weighted_sums())
            .select("zone", *_AXES)
            .orderBy("zone")
            .take(num_zones)
        )
        means = sums[:, 1:] / np.linalg.norm(sums[:, 1:], axis=1, keepdims=True)
        if len(means) < num_zones:
            farthest_points = assigned.where(
                col("squared") > _SQUARED_DISTANCE_EPSILON
            ).orderBy(desc("squared"), *_AXES)
            if seeds := farthest_points.select(*_AXES).take(num_zones - len(means)):
                centroids = np.vstack([centroids[sums[:, 0].astype(int)], seeds])
                continue
        if (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() < _CONVERGENCE_RADIANS
        ):
            return centroids
        centroids = means


def _assign_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as `zone` and the squared distance to it as `squared`."""

    def squared_distance(centroid: list[float]) -> Column:
        offsets = [col(axis) - value for axis, value in zip(_AXES, centroid)]
        return sum(offset * offset for offset in offsets)

    distances = array(*map(squared_distance, centroids.tolist())).cast("array<double>")
    with_distances = points.withColumn("distances", distances).withColumn(
        "squared", array_min("distances")
    )
    zone = array_position("distances", col("squared")) - 1
    return add_pushdown_barrier(
        with_distances.withColumn("zone", zone.cast("int")), "zone", "squared"
    )


def _weighted_sums() -> list[Column]:
    return [
        *[F.sum(col(axis) * col("weight")).alias(axis) for axis in _AXES],
        F.sum("weight").alias("weight"),
    ]
