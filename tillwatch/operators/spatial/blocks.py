"""Pack each group's locations into spatially compact blocks of bounded size.

Supports all-pairs queries over a group's locations without materialising the pairs. Neighbouring
blocks are summarised in a tree of bounding circles. A search starts at the root, which covers the
whole group, and expands only the nodes whose distance bounds are inconclusive (Gray and Moore,
"N-body problems in statistical learning", 2000). Each level of the traversal is an equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    greatest,
    hypot,
    lit,
    radians,
    size,
    sort_array,
    struct,
)

from tillwatch.functions import geodesy
from tillwatch.functions.coordinates import z_order_index
from tillwatch.limits import get_shuffle_partitions
from tillwatch.operators.joins import HotGroups, Lookup
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.scratch import checkpoint

# Comparing two blocks costs about as much as shuffling this many ordinary rows.
_BLOCK_PAIR_COST = 200


def aggregate_locations(observations: DataFrame) -> DataFrame:
    """Aggregate observations by (`group`, `lat`, `lon`) into a count (`weight`) and the `first` and `last` `time`."""
    return observations.groupBy("group", "lat", "lon").agg(
        count("*").alias("weight"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )


def pack_locations(locations: DataFrame, block_size: int) -> DataFrame:
    """Split each group's locations into blocks of at most `block_size` along a Z-order curve.

    Each block has its `group`, its index (`node`), its `points`, their summary statistics, and an
    `alone` flag that is true if the block is known to contain the whole group.
    """
    return _pack_blocks(_order_by_curve(locations), block_size)


def pack_observations(observations: DataFrame, block_size: int) -> DataFrame:
    """Combine `aggregate_locations` and `pack_locations` in a single shuffle.

    If observations have an `id`, each location also gets `first_visit` and `last_visit` structs of (`time`, `id`).
    """
    initial_stats = _initial_location_stats()
    agg_funcs = {"weight": F.sum, "first": F.min, "last": F.max}
    if "id" in observations.columns:
        initial_stats |= dict.fromkeys(
            ("first_visit", "last_visit"), struct("time", "id")
        )
        agg_funcs |= {"first_visit": F.min, "last_visit": F.max}
    ordered = _order_by_curve(observations.withColumns(initial_stats))
    return _pack_blocks(
        ordered.merged_ties(
            **{name: agg_func(name) for name, agg_func in agg_funcs.items()}
        ),
        block_size,
    )


def pack_in_time_order(
    observations: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Pack observations that share `keys` into time-ordered blocks.

    Each block has at most `block_size` `points` (`time`, `lat`, `lon`, `weight`) and a bounding `circle`.
    """
    ordered = OrderedGroups.of(
        observations.withColumns(_initial_location_stats()),
        keys,
        ["time", "lat", "lon"],
    )
    merged = ordered.merged_ties(
        weight=F.sum("weight"), first=F.min("first"), last=F.max("last")
    )
    points = sort_array(collect_list(struct("time", "lat", "lon", "weight")))
    blocks = merged.runs(
        block_size,
        "node",
        points.alias("points"),
        *_summary_aggregates("lat", "lat", "lon", "lon"),
    )
    return blocks.select(*keys, "points", _bounding_circle().alias("circle"))


def compute_bounding_circles(observations: DataFrame) -> DataFrame:
    """Compute a bounding `circle` (`lat`, `lon`, `radius`) around all observations of each `group`."""
    bounding_boxes = (
        observations.withColumns(_initial_location_stats())
        .groupBy("group")
        .agg(*_summary_aggregates("lat", "lat", "lon", "lon"))
    )
    return bounding_boxes.select("group", _bounding_circle().alias("circle"))


def bounding_radius() -> Column:
    """Return an upper bound on the distance from a bounding box's centre to any point inside it.

    The distance is measured along a straight line in latitude/longitude space.
    """
    south, north, west, east = (
        col(edge) for edge in ("south", "north", "west", "east")
    )
    max_lon_scale = cos(radians(greatest(south, -north, lit(0))))
    half_diagonal = radians(hypot(north - south, (east - west) * max_lon_scale)) / 2
    return (
        half_diagonal * geodesy.MAX_CURVATURE_RADIUS + geodesy.DISTANCE_TOLERANCE_METERS
    )


class BlockTree:
    """A tree of bounding circles over the groups that span multiple blocks. Blocks are the leaves, at height 0."""

    def __init__(self, blocks: DataFrame, fanout: int):
        """Build the tree from `blocks`, which must be the checkpointed output of one of the packing functions."""
        self._fanout = fanout
        leaf_blocks = blocks.where(~col("alone"))
        self.blocks = leaf_blocks.select("group", "node", "points")
        self._summaries = leaf_blocks.drop("points", "alone")
        max_node = leaf_blocks.agg(F.max("node")).first()[0]
        self.depth = 0
        if max_node is not None:
            self._summaries = checkpoint(self._summaries)
            self.depth = 1
            while fanout**self.depth <= max_node:
                self.depth += 1

    def heights(self) -> range:
        """Return the levels below the roots, top down. The range is empty if no group spans multiple blocks."""
        return range(self.depth - 1, -1, -1)

    def children(self, height: int) -> DataFrame:
        """Return each `node` one level above `height` with an array of at most `fanout` child `circles`."""
        grouped = self._summaries.groupBy(
            "group", expr(f"node div {self._fanout**height}").alias("node")
        )
        nodes = (
            grouped.agg(*_summary_aggregates("south", "north", "west", "east"))
            if height
            else self._summaries
        )
        parents = nodes.groupBy(
            "group", expr(f"node div {self._fanout}").alias("parent")
        )
        return parents.agg(
            collect_list(_bounding_circle("node")).alias("circles")
        ).withColumnRenamed("parent", "node")

    def root_pairs(self) -> DataFrame:
        """Return each group's root paired with itself, as (`group`, `left_node`, `right_node`)."""
        roots = self._summaries.where(col("node") == 0)
        return roots.select(
            "group", col("node").alias("left_node"), col("node").alias("right_node")
        )

    def open_pairs(self, pairs: DataFrame, height: int) -> DataFrame:
        """Expand node pairs into pairs of their child circles (`left`, `right`) at `height`.

        `least` and `most` are lower and upper bounds on the distance between their locations. Each
        unordered pair appears once. A block is not paired with itself, since callers search within
        each block as they pack it.
        """
        children = Lookup(self.children(height))
        # All pairs of a group descend from one row, so repartition at every level to avoid skew.
        keys = ["group", "left_node", "right_node"]
        expanded = pairs.select(*keys).repartition(get_shuffle_partitions(pairs), *keys)
        for side in ("left", "right"):
            expanded = children.attach(
                expanded, ["group", f"{side}_node"], node=f"{side}_node", circles=side
            )
        left, right = col("left"), col("right")
        expanded = expanded.withColumn("left", explode(left)).withColumn(
            "right", explode(right)
        )
        expanded = expanded.where(
            left.node <= right.node if height else left.node < right.node
        )
        with_distances = expanded.withColumn(
            "apart", geodesy.distance_meters(left.lat, left.lon, right.lat, right.lon)
        )
        bounds = {
            "left_node": left.node,
            "right_node": right.node,
            "least": col("apart") - left.radius - right.radius,
            "most": col("apart") + left.radius + right.radius,
        }
        return checkpoint(with_distances.withColumns(bounds).drop("apart"))

    def with_points(self, pairs: DataFrame) -> DataFrame:
        """Add `left_points` and `right_points` to block pairs, handling skew from blocks that appear in many pairs."""
        tiles = pairs
        for side in ("left", "right"):
            join_keys = ["group", f"{side}_node"]
            blocks = self.blocks.withColumnsRenamed(
                {"node": f"{side}_node", "points": f"{side}_points"}
            )
            tiles = HotGroups.find(pairs, join_keys, _BLOCK_PAIR_COST).join(
                tiles, blocks, join_keys
            )
        return tiles


def _initial_location_stats() -> dict[str, Column]:
    return {"weight": lit(1), "first": col("time"), "last": col("time")}


def _order_by_curve(df: DataFrame) -> OrderedGroups:
    with_z_order = df.withColumn("curve", z_order_index(col("lat"), col("lon")))
    return OrderedGroups.of(with_z_order, ["group"], ["curve", "lat", "lon"])


def _pack_blocks(ordered: OrderedGroups, block_size: int) -> DataFrame:
    # Each collected list covers one run, so it is bounded at `block_size` locations.
    points = sort_array(
        collect_list(struct("curve", *ordered.rows.drop("group", "curve").columns))
    )
    blocks = ordered.runs(
        block_size,
        "node",
        points.alias("points"),
        *_summary_aggregates("lat", "lat", "lon", "lon"),
    )
    return blocks.withColumn(
        "alone",
        ~ordered.hot.holds_row() & (col("node") == 0) & (size("points") < block_size),
    )


def _summary_aggregates(south: str, north: str, west: str, east: str) -> list[Column]:
    return [
        F.min(south).alias("south"),
        F.max(north).alias("north"),
        F.min(west).alias("west"),
        F.max(east).alias("east"),
        F.sum("weight").alias("weight"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _bounding_circle(*extra_columns: str) -> Column:
    return struct(
        *extra_columns,
        ((col("south") + col("north")) / 2).alias("lat"),
        ((col("west") + col("east")) / 2).alias("lon"),
        bounding_radius().alias("radius"),
        "weight",
        "first",
        "last",
    )
