"""K-nearest-neighbour search over each group's locations, with no search radius required."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, when

from tillwatch.functions import geodesy
from tillwatch.limits import LOCATIONS_PER_BLOCK
from tillwatch.operators.joins import HotGroups, lookup_join
from tillwatch.operators.picks import top_per_key
from tillwatch.operators.spatial.blocks import BlockTree, pack_locations
from tillwatch.scratch import checkpoint

# A query point is compared with every child of a node it expands and every location in a block it reaches.
_FANOUT = 32


def find_nearest_neighbours(
    queries: DataFrame,
    locations: DataFrame,
    limit: int = 1,
    ties: Sequence[str] = ("curve",),
    reach: float = math.inf,
) -> DataFrame:
    """Join each query point to the `limit` nearest locations in its group within `reach` meters.

    `queries` must be distinct (`group`, `lat`, `lon`) rows. Each match adds `place`, `meters` and
    `position`; `ties` lists the location fields used as tie-breakers. If `queries` has a `before`
    column, `locations` must come from `aggregate_locations`, and only those first observed strictly
    before that time are eligible. `locations` is read more than once.
    """
    has_cutoff = "before" in queries.columns
    locations = locations.withColumns(
        {"weight": lit(1)} | ({} if has_cutoff else {"first": lit(0), "last": lit(0)})
    )
    fanout = min(_FANOUT, LOCATIONS_PER_BLOCK.of(locations))
    blocks = checkpoint(pack_locations(locations, fanout))
    tree = BlockTree(blocks, fanout)
    query_keys = queries.columns

    def is_before_cutoff(time: Column) -> Column:
        return time < col("before") if has_cutoff else lit(True)

    roots = checkpoint(
        queries.withColumns({"node": lit(0).cast("long"), "reach": lit(float(reach))})
    )
    frontier = roots
    for height in tree.heights():
        expanded = lookup_join(frontier, tree.children(height), ["group", "node"])
        circle = col("circle")
        expanded = expanded.select(
            *query_keys, "reach", explode("circles").alias("circle")
        ).where(is_before_cutoff(circle.first))
        min_eligible_count = when(
            is_before_cutoff(circle.last), circle.weight
        ).otherwise(1)
        frontier = checkpoint(
            _prune_circles(
                _add_candidate_distances(expanded, circle, circle.radius),
                query_keys,
                min_eligible_count,
                limit,
            )
        )

    # Queries on single-block groups bypass the tree traversal.
    frontier = roots.withColumn("alone", lit(True)).unionByName(
        frontier.withColumn("alone", lit(False))
    )
    join_keys = ["group", "node", "alone"]
    candidate_blocks = HotGroups.find(frontier, join_keys, fanout).join(
        frontier, blocks.select(*join_keys, "points"), join_keys
    )
    location = col("place")
    candidates = candidate_blocks.select(
        *query_keys, "reach", explode("points").alias("place")
    ).where(is_before_cutoff(location.first))
    matches = (
        _add_candidate_distances(candidates, location, lit(0))
        .where(col("meters") <= reach)
        .drop("reach")
    )
    return top_per_key(
        matches, query_keys, ["meters", *[location[name] for name in ties]], limit
    )


def _add_candidate_distances(
    candidates: DataFrame, target: Column, radius: Column
) -> DataFrame:
    """Add the distance (`meters`) to each target's centre, dropping targets whose lower bound exceeds `reach`."""
    endpoints = col("lat"), col("lon"), target.lat, target.lon
    prefiltered = candidates.where(
        geodesy.at_least_meters(*endpoints) - radius <= col("reach")
    )
    return prefiltered.withColumn("meters", geodesy.distance_meters(*endpoints))


def _prune_circles(
    circles: DataFrame,
    query_keys: Sequence[str],
    min_eligible_count: Column,
    limit: int,
) -> DataFrame:
    """Tighten each query's `reach` to a radius guaranteed to contain `limit` locations, and prune circles beyond it."""
    min_distance = col("meters") - col("circle.radius")
    max_distance = col("meters") + col("circle.radius")
    query_window = Window.partitionBy(*query_keys)
    has_enough_neighbours = (
        F.sum(min_eligible_count).over(query_window.orderBy(max_distance)) >= limit
    )
    return (
        circles.withColumn("suffices", when(has_enough_neighbours, max_distance))
        .withColumn("reach", least("reach", F.min("suffices").over(query_window)))
        .where(min_distance <= col("reach"))
        .select(*query_keys, "circle.node", "reach")
    )
