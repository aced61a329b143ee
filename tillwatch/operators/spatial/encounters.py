"""Spatiotemporal self-join that finds different groups observed close together in space and time.

Each group's observations in a space-time bucket are packed into blocks, and the join runs on blocks.
Two high-volume groups at one location therefore produce a few joined rows, not one per observation pair.
"""

from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, floor, sequence

from tillwatch.functions import geodesy
from tillwatch.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from tillwatch.limits import LOCATIONS_PER_BLOCK
from tillwatch.operators.joins import HotGroups
from tillwatch.operators.spatial.blocks import pack_in_time_order
from tillwatch.operators.spatial.grid import Grid
from tillwatch.scratch import checkpoint

# Bucket size as a multiple of the distance and time thresholds. Wider buckets replicate fewer rows;
# narrower ones produce fewer false candidates.
_BUCKET_WIDTHS = 3
# Blocks in dense buckets have a high join fan-out, so those buckets are salted at a lower row count.
_BLOCK_COST = 25
_BUCKET_KEYS = ["cell", "slot"]


def encounters(
    observations: DataFrame, max_meters: float, max_gap: timedelta
) -> DataFrame:
    """Find group pairs `a` < `b` observed within `max_meters` and `max_gap` of each other.

    `observations` has columns (`group`, `lat`, `lon`, `time`). Each pair is returned with its number
    of `encounters` and its `first_met` and `last_met` timestamps.
    """
    gap_micros = timedelta_to_micros(max_gap)

    def count_encounters(
        left_blocks: pa.Array, right_blocks: pa.Array, all_in_range: pa.Array
    ) -> pa.Array:
        return _count_tile_encounters(
            _unpack_tile_points(left_blocks),
            _unpack_tile_points(right_blocks),
            all_in_range.to_numpy(zero_copy_only=False),
            max_meters,
            gap_micros,
        )

    count_encounters_udf = arrow_udf(
        count_encounters, "encounters long, first long, last long"
    ).asNondeterministic()
    tiles = _find_candidate_block_pairs(
        observations.withColumn("time", to_epoch_micros(col("time"))),
        max_meters,
        gap_micros,
    )
    return (
        tiles.select(
            "a",
            "b",
            count_encounters_udf("guest_points", "host_points", "all_near").alias(
                "met"
            ),
        )
        .where(col("met.encounters") > 0)
        .groupBy("a", "b")
        .agg(
            F.sum("met.encounters").alias("encounters"),
            from_epoch_micros(F.min("met.first")).alias("first_met"),
            from_epoch_micros(F.max("met.last")).alias("last_met"),
        )
    )


def _find_candidate_block_pairs(
    observations: DataFrame, max_meters: float, gap_micros: int
) -> DataFrame:
    """Find the block pairs (tiles) that may contain an encounter.

    Left (`guest`) blocks are replicated to every bucket in range; right (`host`) blocks keep their own bucket.
    """
    grid = Grid(_BUCKET_WIDTHS * max(max_meters, 1))
    left, right = col("guest"), col("host")

    def to_time_slot(time: Column) -> Column:
        return floor(time / (_BUCKET_WIDTHS * max(gap_micros, 1)))

    bucketed = observations.withColumns(
        {"cell": grid.cell(col("lat"), col("lon")), "slot": to_time_slot(col("time"))}
    )
    blocks = checkpoint(
        pack_in_time_order(
            bucketed, ["group", *_BUCKET_KEYS], LOCATIONS_PER_BLOCK.of(observations)
        )
    )
    right_blocks = blocks.withColumnsRenamed(
        {"group": "b", "circle": "host", "points": "host_points"}
    )
    left_blocks = blocks.drop(*_BUCKET_KEYS).withColumnsRenamed(
        {"group": "a", "circle": "guest", "points": "guest_points"}
    )
    left_blocks = grid.cover(
        left_blocks, left.lat, left.lon, left.radius + max_meters
    ).withColumn(
        "slot",
        explode(
            sequence(
                to_time_slot(left.first - gap_micros),
                to_time_slot(left.last + gap_micros),
            )
        ),
    )

    centres = (left.lat, left.lon, right.lat, right.lon)
    radius_sum = left.radius + right.radius
    within_time_gap = (left.first - right.last <= gap_micros) & (
        right.first - left.last <= gap_micros
    )
    return (
        HotGroups.find(left_blocks, _BUCKET_KEYS, _BLOCK_COST)
        .join(left_blocks, right_blocks, _BUCKET_KEYS)
        .where(
            (col("a") < col("b"))
            & within_time_gap
            & (geodesy.at_least_meters(*centres) - radius_sum <= max_meters)
        )
        .withColumn(
            "all_near", geodesy.at_most_meters(*centres) + radius_sum <= max_meters
        )
    )


class _TilePoints(NamedTuple):
    """Flattened points for one side of a batch of tiles, ordered by tile and then by time."""

    tile: np.ndarray
    time: np.ndarray
    weight: np.ndarray
    place: np.ndarray
    xyz: np.ndarray


def _unpack_tile_points(blocks: pa.Array) -> _TilePoints:
    time, weight, lat, lon = (
        blocks.flatten().field(name).to_numpy()
        for name in ("time", "weight", "lat", "lon")
    )
    tile_idx = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
    return _TilePoints(
        tile_idx, time, weight, np.array([lat, lon]), geodesy.to_ecef(lat, lon)
    )


def _count_tile_encounters(
    left: _TilePoints,
    right: _TilePoints,
    all_in_range: np.ndarray,
    max_meters: float,
    gap_micros: int,
) -> pa.Array:
    """Return the encounter count and the first and last encounter time for each tile.

    For tiles flagged in `all_in_range`, distance checks are skipped and the matches in each left
    point's time window are counted with a prefix sum.
    """
    counts, first_times, last_times = (
        np.full(len(all_in_range), initial) for initial in (0, 2**62, -(2**62))
    )
    weight_prefix_sums = np.append(0, np.cumsum(right.weight))

    def accumulate_matches(
        indices: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> None:
        np.add.at(
            counts,
            left.tile[indices],
            left.weight[indices]
            * (weight_prefix_sums[end] - weight_prefix_sums[start]),
        )
        np.minimum.at(
            first_times,
            left.tile[indices],
            np.minimum(left.time[indices], right.time[start]),
        )
        np.maximum.at(
            last_times,
            left.tile[indices],
            np.maximum(left.time[indices], right.time[end - 1]),
        )

    ranges = _find_time_window_ranges(left, right, gap_micros)
    skip_distance_check = all_in_range[left.tile[ranges[0]]]
    accumulate_matches(*ranges[:, skip_distance_check])
    left_idx, right_idx, right_end = ranges[:, ~skip_distance_check]
    while len(left_idx):
        in_range = _are_within_distance(left, left_idx, right, right_idx, max_meters)
        accumulate_matches(
            left_idx[in_range], right_idx[in_range], right_idx[in_range] + 1
        )
        left_idx, right_idx, right_end = np.array([left_idx, right_idx + 1, right_end])[
            :, right_idx + 1 < right_end
        ]
    return pa.StructArray.from_arrays(
        [counts, first_times, last_times], names=["encounters", "first", "last"]
    )


def _find_time_window_ranges(
    left: _TilePoints, right: _TilePoints, gap_micros: int
) -> np.ndarray:
    """Find the range of right points in the same tile within `gap_micros` of each left point.

    Returns one column (left index, right start, exclusive right end) per non-empty range.
    """
    # Offset the tiles into disjoint ranges of one time axis so that a single binary search covers them all.
    tile_origins = left.time[np.flatnonzero(np.diff(left.tile, prepend=-1))]
    left_times = left.time - tile_origins[left.tile]
    right_times = right.time - tile_origins[right.tile]
    stride = 2 * (max(left_times.max(), np.abs(right_times).max()) + gap_micros + 1)
    left_times = left_times + stride * left.tile
    right_times = right_times + stride * right.tile
    start = np.searchsorted(right_times, left_times - gap_micros)
    end = np.searchsorted(right_times, left_times + gap_micros, side="right")
    return np.array([np.arange(len(left_times)), start, end])[:, start < end]


def _are_within_distance(
    left: _TilePoints,
    left_idx: np.ndarray,
    right: _TilePoints,
    right_idx: np.ndarray,
    max_meters: float,
) -> np.ndarray:
    lower_bound, upper_bound = geodesy.chord_bounds(max_meters)
    chord = np.linalg.norm(left.xyz[left_idx] - right.xyz[right_idx], axis=1)
    in_range = chord <= lower_bound
    borderline = (chord > lower_bound) & (chord <= upper_bound)
    if borderline.any():
        in_range[borderline] = (
            geodesy.geodesic_meters(
                *left.place[:, left_idx[borderline]],
                *right.place[:, right_idx[borderline]]
            )
            <= max_meters
        )
    return in_range
