"""How many pairs of a group's sightings lie far apart, counted without forming the pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, shiftright, when

from tillwatch.functions import geodesy
from tillwatch.limits import LOCATIONS_PER_BLOCK
from tillwatch.operators.spatial.blocks import (
    BlockTree,
    bounding_radius,
    pack_observations,
)
from tillwatch.scratch import checkpoint

_FANOUT = 16
_STRIP_POINTS = 16
# Pairs of strips are worked off in portions of this size, which bounds a task's memory.
_CHUNK_SIZE = 8_192


def count_far_pairs(sightings: DataFrame, meters: float) -> DataFrame:
    """For sightings (`group`, `lat`, `lon`, `time`), each group's unordered `far_pairs` above `meters`.

    Times play no part. Two circles wholly beyond the limit add the product of their weights.
    A group without far pairs has no row.
    """
    points = col("points")
    blocks = pack_observations(sightings, LOCATIONS_PER_BLOCK.of(sightings))
    blocks = blocks.where(~col("alone") | (2 * bounding_radius() > meters))
    counted = blocks.withColumn(
        "far_pairs", shiftright(_far_pair_count_column(points, points, meters), 1)
    )
    counted = checkpoint(counted.withColumn("points", when(~col("alone"), points)))
    counts = counted.select("group", "far_pairs")

    tree = BlockTree(counted, _FANOUT)
    pairs = tree.root_pairs()
    for height in tree.heights():
        pairs = tree.open_pairs(pairs, height)
        all_far = pairs.where(col("least") > meters)
        counts = counts.union(
            all_far.select("group", col("left.weight") * col("right.weight"))
        )
        pairs = pairs.where(lit(meters).between(col("least"), col("most"))).drop(
            "left", "right"
        )
    if tree.depth:
        tiles = tree.with_points(pairs)
        counts = counts.union(
            tiles.select(
                "group",
                _far_pair_count_column(col("left_points"), col("right_points"), meters),
            )
        )
    return (
        counts.groupBy("group")
        .agg(F.sum("far_pairs").alias("far_pairs"))
        .where(col("far_pairs") > 0)
    )


def _far_pair_count_column(left: Column, right: Column, meters: float) -> Column:
    """The pairs of one sighting from each block that are more than `meters` apart."""

    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(count_far_pairs_between_blocks(left, right, meters))

    return arrow_udf(count, "long")(left, right)


def count_far_pairs_between_blocks(
    left_blocks: pa.Array, right_blocks: pa.Array, meters: float
) -> np.ndarray:
    """Inside a task, the far pairs between each two blocks. All blocks of a batch advance together, strip by strip."""
    left = _split_into_strips(left_blocks)
    right = _split_into_strips(right_blocks)
    ends = np.cumsum(left.per_block * right.per_block)
    totals = np.zeros(len(ends), np.int64)
    for start in range(0, ends[-1], _CHUNK_SIZE):
        number = np.arange(start, min(start + _CHUNK_SIZE, ends[-1]))
        tile = ends.searchsorted(number, side="right")
        a, b = np.divmod(ends[tile] - 1 - number, right.per_block[tile])
        np.add.at(
            totals,
            tile,
            _count_far_pairs_between_strips(
                left, left.first[tile] + a, right, right.first[tile] + b, meters
            ),
        )
    return totals


class _Strips(NamedTuple):
    """Blocks cut into runs of consecutive points, each inside a ball. A short run is filled with weightless copies."""

    first: np.ndarray
    per_block: np.ndarray
    degrees: np.ndarray
    xyz: np.ndarray
    weight: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


def _split_into_strips(blocks: pa.Array) -> _Strips:
    lat, lon, weight = (
        blocks.flatten().field(name).to_numpy() for name in ("lat", "lon", "weight")
    )
    sizes = blocks.value_lengths().to_numpy().astype(np.int64)
    per_block = -(-sizes // _STRIP_POINTS)
    first = np.cumsum(per_block) - per_block
    block = np.repeat(np.arange(len(sizes)), per_block)[:, None]
    offset = (
        np.arange(len(block))[:, None] - first[block]
    ) * _STRIP_POINTS + np.arange(_STRIP_POINTS)
    point = (np.cumsum(sizes) - sizes)[block] + np.minimum(offset, sizes[block] - 1)
    xyz = geodesy.to_ecef(lat, lon)[point]
    centre = xyz.mean(axis=1)
    radius = np.linalg.norm(xyz - centre[:, None], axis=2).max(axis=1)
    weight = np.where(offset < sizes[block], weight[point], 0)
    return _Strips(
        first,
        per_block,
        np.column_stack([lat, lon])[point],
        xyz,
        weight,
        centre,
        radius,
    )


def _count_far_pairs_between_strips(
    left: _Strips, a: np.ndarray, right: _Strips, b: np.ndarray, meters: float
) -> np.ndarray:
    """The far pairs between strips `a` and `b`. Points meet only where the balls lie about `meters` apart."""
    surely_near, surely_far = geodesy.chord_bounds(meters)
    apart = np.linalg.norm(left.centre[a] - right.centre[b], axis=1)
    spread = left.radius[a] + right.radius[b]
    beyond = apart - spread > surely_far
    counts = np.where(
        beyond, left.weight[a].sum(axis=1) * right.weight[b].sum(axis=1), 0
    )

    edge = ~beyond & (apart + spread > surely_near)
    a, b = a[edge], b[edge]
    own = left.xyz[a] - left.centre[a, None]
    other = right.xyz[b] - left.centre[a, None]
    squared = (
        (own**2).sum(axis=2)[:, :, None]
        + (other**2).sum(axis=2)[:, None]
        - 2 * own @ other.swapaxes(1, 2)
    )
    far = squared > surely_far**2
    pair, i, j = np.nonzero(~far & (squared > max(surely_near, 0) ** 2))
    far[pair, i, j] = (
        geodesy.geodesic_meters(
            *left.degrees[a[pair], i].T, *right.degrees[b[pair], j].T
        )
        > meters
    )
    counts[edge] = np.einsum("pi,pij,pj->p", left.weight[a], far, right.weight[b])
    return counts
