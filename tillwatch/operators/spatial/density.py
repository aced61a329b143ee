"""Exact grid-based DBSCAN (Gan and Tao, "DBSCAN revisited", 2015).

Cells are sized so that all points in a cell are neighbours. Every point in a dense cell is a core
point and needs no neighbour search, and clusters are connected components of cells rather than rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists, greatest, lit, sqrt, struct

from tillwatch.functions import geodesy
from tillwatch.functions.coordinates import to_unit_vector
from tillwatch.operators.components import with_component
from tillwatch.operators.joins import Lookup, lookup_join
from tillwatch.operators.spatial.grid import Grid, circle_join
from tillwatch.operators.spatial.nearest import find_nearest_neighbours
from tillwatch.scratch import checkpoint

_LOCATION_COLUMNS = ["lat", "lon"]


def cluster_by_density(
    df: DataFrame, key: str, eps_meters: float, min_neighbours: int
) -> DataFrame:
    """Cluster (`key`, `lat`, `lon`) rows with DBSCAN, adding `is_core` and `cluster_id`.

    A core row has at least `min_neighbours` other rows within `eps_meters`. A cluster's ID is the
    smallest key among its core rows. Border rows get the smallest neighbouring cluster ID, and noise
    rows get null.
    """
    grid = Grid.within(eps_meters)
    locations = df.groupBy(*_LOCATION_COLUMNS).agg(
        count("*").alias("weight"), F.min(key).alias(key)
    )
    locations = checkpoint(
        locations.withColumn("cell", grid.cell(col("lat"), col("lon")))
    )

    sparse_cells = (
        locations.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .where(col("n") <= min_neighbours)
    )
    sparse_locations = lookup_join(locations, sparse_cells, ["cell"], "left_semi")
    circles = sparse_locations.select(
        col("lat").alias("centre_lat"),
        col("lon").alias("centre_lon"),
        lit(eps_meters).alias("radius_meters"),
    )
    neighbours = checkpoint(circle_join(locations.drop(key), circles, grid))
    centre = [col("centre_lat").alias("lat"), col("centre_lon").alias("lon")]
    non_core = Lookup(
        neighbours.groupBy(*centre)
        .agg(F.sum("weight").alias("n"))
        .where(col("n") <= min_neighbours)
    )

    core_points = non_core.attach(locations, _LOCATION_COLUMNS, "left_anti")
    core_neighbours = non_core.attach(
        neighbours, _LOCATION_COLUMNS, "left_anti"
    ).select(*centre, "cell")
    members = core_points.select(
        *_LOCATION_COLUMNS, "cell", lit(True).alias("is_core")
    ).union(core_neighbours.select("*", lit(False)))
    labels = (
        lookup_join(
            members, _cluster_core_cells(core_points, key, grid, eps_meters), ["cell"]
        )
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.max("is_core").alias("is_core"), F.min("cluster_id").alias("cluster_id"))
    )
    return lookup_join(df, labels, _LOCATION_COLUMNS, "left").fillna({"is_core": False})


def _cluster_core_cells(
    core_points: DataFrame, key: str, grid: Grid, eps_meters: float
) -> DataFrame:
    """Assign a `cluster_id` to every `cell` that contains a core point.

    `rim` holds a cell's extreme points: the minimum and maximum along each axis. These resolve nearly
    every cell pair, because either two extreme points are neighbours or the bounding boxes are too far
    apart. A point-level search runs only for the remaining pairs whose cells are not already connected.
    """
    extreme_points = [
        agg_func(struct(coord.alias("value"), *_LOCATION_COLUMNS))
        for coord in _unit_vector_columns()
        for agg_func in (F.min, F.max)
    ]
    cells = checkpoint(
        core_points.groupBy("cell").agg(
            F.min(key).alias(key), array(*extreme_points).alias("rim")
        )
    )
    pairs = checkpoint(_find_nearby_cell_pairs(cells, grid, eps_meters))
    edges = pairs.where("rims_touch").select("a", "b")
    components = with_component(cells.drop("rim"), "cell", edges)

    unresolved_pairs = pairs.where(~col("rims_touch"))
    for side in ("a", "b"):
        unresolved_pairs = unresolved_pairs.join(
            components.select("cell", "component").toDF(side, f"component_{side}"), side
        )
    unresolved_pairs = Lookup(
        unresolved_pairs.where(col("component_a") != col("component_b"))
    )
    if unresolved_pairs.size_bytes:
        components = with_component(
            cells.drop("rim"),
            "cell",
            edges.union(
                _find_connected_cell_pairs(unresolved_pairs, core_points, eps_meters)
            ),
        )

    cluster_ids = components.groupBy("component").agg(F.min(key).alias("cluster_id"))
    return lookup_join(components, cluster_ids, ["component"]).select(
        "cell", "cluster_id"
    )


def _find_nearby_cell_pairs(
    cells: DataFrame, grid: Grid, eps_meters: float
) -> DataFrame:
    """Find cell pairs `a` < `b` whose bounding boxes are within `eps_meters`.

    `rims_touch` is true if an extreme point of `a` is guaranteed to be within `eps_meters` of one of `b`.
    """
    extremes_a = col("rim_a")
    extremes_b = col("rim_b")
    candidates = grid.cover(
        cells.select("cell", "rim").toDF("a", "rim_a"),
        extremes_a[0].lat,
        extremes_a[0].lon,
        lit(2 * eps_meters),
    )
    extremes_within_eps = exists(
        extremes_a,
        lambda p: exists(
            extremes_b,
            lambda q: geodesy.at_most_meters(p.lat, p.lon, q.lat, q.lon) <= eps_meters,
        ),
    )
    return (
        candidates.withColumnRenamed("cell", "b")
        .where(col("a") < col("b"))
        .join(cells.select("cell", "rim").toDF("b", "rim_b"), "b")
        .where(_min_box_distance(extremes_a.value, extremes_b.value) <= eps_meters)
        .select(
            "a",
            "b",
            extremes_a.value.alias("box_a"),
            extremes_b.value.alias("box_b"),
            extremes_within_eps.alias("rims_touch"),
        )
    )


def _find_connected_cell_pairs(
    pairs: Lookup, core_points: DataFrame, eps_meters: float
) -> DataFrame:
    """Find cell pairs where a core point of `a` is within `eps_meters` of a core point of `b`.

    Only points near the other cell's bounding box are searched.
    """
    point_box = array(
        *[coord for coord in _unit_vector_columns() for _ in ("low", "high")]
    )

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        joined = pairs.attach(core_points.withColumnRenamed("cell", side), [side])
        candidates = joined.where(
            _min_box_distance(point_box, col(f"box_{other_side}")) <= eps_meters
        )
        return candidates.select(struct("a", "b").alias("group"), *_LOCATION_COLUMNS)

    return find_nearest_neighbours(
        get_candidate_points("a", "b"), get_candidate_points("b", "a"), reach=eps_meters
    ).select("group.*")


def _unit_vector_columns() -> list[Column]:
    return list(to_unit_vector(col("lat"), col("lon")).values())


def _min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the distance between two bounding boxes, each given as min and max along three axes."""
    gaps = [
        greatest(
            box_a[min_idx] - box_b[min_idx + 1],
            box_b[min_idx] - box_a[min_idx + 1],
            lit(0),
        )
        for min_idx in (0, 2, 4)
    ]
    return (
        sqrt(sum(gap * gap for gap in gaps)) * geodesy.MIN_CURVATURE_RADIUS
        - geodesy.DISTANCE_TOLERANCE_METERS
    )
