"""Per-group geometric median: the point that minimises the mean distance to the group's rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
)

from tillwatch.functions import geodesy
from tillwatch.functions.coordinates import vector_to_lat_lon, to_unit_vector
from tillwatch.operators.joins import lookup_join
from tillwatch.scratch import checkpoint

_AXES = ("x", "y", "z")

# A coreset cell's size is 2^-4 to 2^-5 of its distance from the approximate centre, and at least a few centimetres.
_CELL_OCTAVES = 4
_INNERMOST_RADIANS = 1e-7

# Two locations of almost equal weight take a few thousand iterations to converge. Far more would indicate a bug.
_MAX_STEPS = 200_000
# Distances are clamped to at least this fraction of the mean to keep the weights finite.
_SMOOTHING = 1e-3
# At this gradient norm, the mean distance exceeds its minimum by at most twice this fraction.
_GRADIENT_TOLERANCE = 1e-3
_GLOBAL_START_POINTS = 1024
_SAMPLED_START_POINTS = 256


def compute_geometric_medians(rows: DataFrame) -> DataFrame:
    """Compute each group's `weight`, `median_lat`, `median_lon` and `mean_meters` from (`group`, `lat`, `lon`) rows.

    The mean distance to the returned median is within one percent of the optimum. `mean_meters` is exact.
    """
    locations = checkpoint(
        rows.groupBy("group", "lat", "lon").agg(count("*").alias("weight"))
    )
    points = sort_array(collect_list(struct(*_AXES, "weight")))
    coresets = (
        _build_coreset(locations, rows).groupBy("group").agg(points.alias("points"))
    )
    median_udf = arrow_udf(medians_of_vectors, "x double, y double, z double")
    median_vectors = coresets.select("group", median_udf("points").alias("median"))
    median_lat, median_lon = vector_to_lat_lon(*[col("median")[axis] for axis in _AXES])
    medians = median_vectors.select(
        "group", median_lat.alias("median_lat"), median_lon.alias("median_lon")
    )

    distance = geodesy.distance_meters(
        col("lat"), col("lon"), col("median_lat"), col("median_lon")
    )
    mean_distance = F.sum(col("meters") * col("weight")) / F.sum("weight")
    with_distances = lookup_join(locations, medians, ["group"]).withColumn(
        "meters", distance
    )
    return with_distances.groupBy(*medians.columns).agg(
        F.sum("weight").alias("weight"), mean_distance.alias("mean_meters")
    )


def medians_of_vectors(groups: pa.Array) -> pa.Array:
    """Compute the geometric median of each list of (`x`, `y`, `z`, `weight`) as a unit vector. Runs on executors."""
    sizes = groups.value_lengths().to_numpy()
    flattened = groups.flatten()
    offsets = np.cumsum(sizes) - sizes
    points = _normalize_vectors(
        np.column_stack([flattened.field(axis).to_numpy() for axis in _AXES])
    )
    raw_weights = flattened.field("weight").to_numpy()
    weights = raw_weights / np.repeat(np.add.reduceat(raw_weights, offsets), sizes)

    mean_vectors = (
        np.add.reduceat(points * weights[:, None], offsets) + 1e-12 * points[offsets]
    )
    medians, mean_angles = _run_weiszfeld(
        points, weights, sizes, _normalize_vectors(mean_vectors)
    )

    # Any better solution lies within twice the mean distance, and spherical distance is convex up to 90 degrees.
    max_angles = np.maximum.reduceat(
        _central_angle(points, np.repeat(medians, sizes, axis=0)), offsets
    )
    needs_restart = max_angles + 2 * mean_angles > np.pi / 2
    if needs_restart.any():
        group_slices = [
            slice(offset, offset + size)
            for offset, size in zip(offsets[needs_restart], sizes[needs_restart])
        ]
        restart_centres = np.array(
            [
                _choose_initial_centre(points[group_slice], weights[group_slice])
                for group_slice in group_slices
            ]
        )
        point_mask = np.repeat(needs_restart, sizes)
        restart_medians, restart_mean_angles = _run_weiszfeld(
            points[point_mask],
            weights[point_mask],
            sizes[needs_restart],
            restart_centres,
        )
        medians[needs_restart] = np.where(
            (restart_mean_angles < mean_angles[needs_restart])[:, None],
            restart_medians,
            medians[needs_restart],
        )
    return pa.StructArray.from_arrays(list(medians.T), names=_AXES)


def _build_coreset(places: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a coreset of weighted vectors for each group, with a size bound independent of the group's size.

    Locations are aggregated into cells that grow with their distance from an approximate centre
    (Har-Peled and Mazumdar, "On coresets for k-means and k-median clustering", 2004). The ring radius
    doubles 25 times from the innermost ring to the whole globe, with a few thousand cells per ring.
    """
    unit_vector = to_unit_vector(col("lat"), col("lon"))
    vectors = places.withColumns(unit_vector).select("group", *_AXES, "weight")
    approx_centre = struct(
        *[
            percentile_approx(coord, 0.5, 100).alias(axis)
            for axis, coord in unit_vector.items()
        ]
    )
    centres = rows.groupBy("group").agg(approx_centre.alias("rough"))
    with_centres = lookup_join(vectors, centres, ["group"])
    offsets = [col(axis) - col("rough")[axis] for axis in _AXES]
    ring = floor(
        log2(
            greatest(
                sqrt(sum(offset * offset for offset in offsets)),
                lit(_INNERMOST_RADIANS),
            )
        )
    )
    cell = [floor(offset / F.pow(2, ring - _CELL_OCTAVES)) for offset in offsets]
    centroid = [
        (F.sum(col(axis) * col("weight")) / F.sum("weight")).alias(axis)
        for axis in _AXES
    ]
    coreset = with_centres.groupBy("group", ring, *cell).agg(
        *centroid, F.sum("weight").alias("weight")
    )
    return coreset.select(*vectors.columns)


def _run_weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm on the sphere to convergence and return each group's centre and mean angle."""
    mean_angles = np.empty(len(sizes))
    active_groups = np.arange(len(sizes))
    for _ in range(_MAX_STEPS):
        offsets = np.cumsum(sizes) - sizes
        point_centres = np.repeat(centres[active_groups], sizes, axis=0)
        angles = _central_angle(points, point_centres)
        mean_angles[active_groups] = np.add.reduceat(weights * angles, offsets)
        inverse_distance_weights = weights / np.maximum(
            angles, np.repeat(_SMOOTHING * mean_angles[active_groups] + 1e-9, sizes)
        )
        tangents = _normalize_vectors(points - point_centres * np.cos(angles)[:, None])
        neg_gradient = np.add.reduceat(
            tangents * (inverse_distance_weights * angles)[:, None], offsets
        )
        centres[active_groups] = _normalize_vectors(
            centres[active_groups]
            + neg_gradient / np.add.reduceat(inverse_distance_weights, offsets)[:, None]
        )

        unconverged = np.linalg.norm(neg_gradient, axis=1) > _GRADIENT_TOLERANCE
        if not unconverged.any():
            return centres, mean_angles
        point_mask = np.repeat(unconverged, sizes)
        points = points[point_mask]
        weights = weights[point_mask]
        sizes = sizes[unconverged]
        active_groups = active_groups[unconverged]
    raise ArithmeticError(
        f"The medians of {len(active_groups)} groups did not settle in {_MAX_STEPS} steps"
    )


def _choose_initial_centre(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pick the point with the lowest mean distance from a global Fibonacci lattice and a weighted sample of `points`."""
    azimuth = np.arange(_GLOBAL_START_POINTS) * np.pi * (3 - np.sqrt(5))
    z = np.linspace(-1, 1, _GLOBAL_START_POINTS)
    lattice = np.column_stack(
        [np.sqrt(1 - z**2) * np.cos(azimuth), np.sqrt(1 - z**2) * np.sin(azimuth), z]
    )
    sample_idx = np.unique(
        np.searchsorted(
            np.cumsum(weights),
            (np.arange(_SAMPLED_START_POINTS) + 0.5) / _SAMPLED_START_POINTS,
        )
    )
    candidates = np.vstack([lattice, points[sample_idx]])
    chunks = np.array_split(candidates, len(points) // 1000 + 1)
    return candidates[
        np.concatenate(
            [np.arccos(np.clip(chunk @ points.T, -1, 1)) @ weights for chunk in chunks]
        ).argmin()
    ]


def _central_angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(a - b, axis=1) / 2, 1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-100)
