"""Geodesic distance on the WGS84 ellipsoid.

The exact distance requires root finding, which column expressions cannot express, so it runs in an Arrow
UDF. `central_angle` bounds it to within one percent inside the JVM, so jobs use that as a prefilter.

The series expansions are from T. Vincenty, "Direct and inverse solutions of geodesics on the ellipsoid
with application of nested equations" (1975).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, asin, cos, radians, sin, sqrt
from pyspark.sql.types import DoubleType

# WGS84 ellipsoid parameters, with radii in meters.
EQUATOR_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATOR_RADIUS * (1 - FLATTENING)

# The radius of curvature is smallest north-south at the equator and largest at the poles.
MIN_CURVATURE_RADIUS = POLAR_RADIUS**2 / EQUATOR_RADIUS
MAX_CURVATURE_RADIUS = EQUATOR_RADIUS**2 / POLAR_RADIUS

# Widen bounds by this margin so floating-point error cannot change the result of a comparison.
DISTANCE_TOLERANCE_METERS = 0.001

_FIXED_POINT_STEPS = 5
_BISECTION_STEPS = 70
_CONVERGENCE_RADIANS = 1e-12


def central_angle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the central angle between two points in radians, using the haversine formula.

    Multiplying it by the minimum and maximum radii of curvature bounds the geodesic distance.
    """
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    # Scaling keeps antipodal points within the domain of asin and, unlike `least`, preserves nulls.
    return 2 * asin(sqrt(haversine) * (1 - 1e-15))


def at_least_meters(*ends: Column) -> Column:
    """Return a lower bound on the distance between two points given as (lat1, lon1, lat2, lon2)."""
    return central_angle(*ends) * MIN_CURVATURE_RADIUS - DISTANCE_TOLERANCE_METERS


def at_most_meters(*ends: Column) -> Column:
    """Return an upper bound on the distance between two points given as (lat1, lon1, lat2, lon2)."""
    return central_angle(*ends) * MAX_CURVATURE_RADIUS + DISTANCE_TOLERANCE_METERS


def distance_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the geodesic distance between two normalized points to within 0.1 mm, or null if either is missing."""

    def geodesic(
        lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
    ) -> pa.Array:
        ends = np.array(
            [
                degrees.to_numpy(zero_copy_only=False)
                for degrees in (lat1, lon1, lat2, lon2)
            ]
        )
        null_mask = np.isnan(ends).any(axis=0)
        meters = np.zeros(len(null_mask))
        meters[~null_mask] = geodesic_meters(*ends[:, ~null_mask])
        return pa.array(meters, mask=null_mask)

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return arrow_udf(geodesic, DoubleType()).asNondeterministic()(
        lat1, lon1, lat2, lon2
    )


def geodesic_meters(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute `distance_meters` on NumPy arrays inside a task.

    Solves for the supplement of the longitude difference on the auxiliary sphere (pi minus the difference).
    Uses fixed-point iteration, falling back to bisection for nearly antipodal points.
    """
    lon_diff = np.abs(lon2 - lon1)
    target_supplement = np.radians(np.abs(180 - lon_diff))
    reduced_lat1 = _reduced_latitude(lat1)
    reduced_lat2 = _reduced_latitude(lat2)
    # Opposite latitudes can have two shortest paths. A micrometer-scale perturbation breaks the tie.
    sin_lat_sum = np.where(
        reduced_lat1 == -reduced_lat2, 1e-12, np.sin(reduced_lat1 + reduced_lat2)
    )
    ends = np.array(
        [
            np.sin(reduced_lat1),
            np.cos(reduced_lat1),
            np.sin(reduced_lat2),
            np.cos(reduced_lat2),
            sin_lat_sum,
        ]
    )

    supplement = target_supplement
    for _ in range(_FIXED_POINT_STEPS):
        previous = supplement
        supplement = target_supplement - _longitude_correction(
            *_solve_auxiliary_arc(ends, supplement)
        )
    needs_bisection = (np.abs(supplement - previous) > _CONVERGENCE_RADIANS) | (
        supplement < 0
    )
    if needs_bisection.any():
        supplement[needs_bisection] = _bisect_shortfall(
            ends[:, needs_bisection], target_supplement[needs_bisection]
        )

    is_same_point = (lat1 == lat2) & ((lon_diff % 360 == 0) | (np.abs(lat1) == 90))
    return np.where(
        is_same_point, 0.0, _geodesic_length(*_solve_auxiliary_arc(ends, supplement))
    )


def to_ecef(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert points to rows of Earth-centered, Earth-fixed (ECEF) x, y and z coordinates, in meters."""
    reduced_lat = _reduced_latitude(lat)
    lam = np.radians(lon)
    axis_distance = EQUATOR_RADIUS * np.cos(reduced_lat)
    return np.column_stack(
        [
            axis_distance * np.cos(lam),
            axis_distance * np.sin(lam),
            POLAR_RADIUS * np.sin(reduced_lat),
        ]
    )


def arc_bounds(chord: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the geodesic distance for a given chord length."""
    lower = 2 * MAX_CURVATURE_RADIUS * np.arcsin(chord / (2 * MAX_CURVATURE_RADIUS))
    sin_half_angle = chord / (2 * MIN_CURVATURE_RADIUS)
    upper = np.where(
        sin_half_angle < 1,
        2 * MIN_CURVATURE_RADIUS * np.arcsin(np.minimum(sin_half_angle, 1)),
        np.pi * EQUATOR_RADIUS,
    )
    return lower - DISTANCE_TOLERANCE_METERS, upper + DISTANCE_TOLERANCE_METERS


def chord_bounds(meters: float) -> tuple[float, float]:
    """Return lower and upper bounds on the chord length for a given geodesic distance.

    Chords up to the lower bound span at most `meters` on the surface; those above the upper bound span more.
    """
    lower, upper = (
        2 * r * np.sin(min(meters / (2 * r), np.pi / 2))
        for r in (MIN_CURVATURE_RADIUS, MAX_CURVATURE_RADIUS)
    )
    return lower - DISTANCE_TOLERANCE_METERS, upper + DISTANCE_TOLERANCE_METERS


def _reduced_latitude(lat):
    phi = np.radians(lat)
    return np.arctan2((1 - FLATTENING) * np.sin(phi), np.cos(phi))


def _solve_auxiliary_arc(ends, supplement):
    """Return the auxiliary-sphere arc, its sine and cosine, the sine of its equatorial azimuth and its midpoint term."""
    sin1, cos1, sin2, cos2, sin_lat_sum = ends
    versine = 2 * np.sin(supplement / 2) ** 2
    east = cos2 * np.sin(supplement)
    north = sin_lat_sum - sin1 * cos2 * versine
    sin_arc = np.sqrt(east**2 + north**2)
    cos_arc = sin1 * sin2 + cos1 * cos2 * (versine - 1)
    sin_azimuth = cos1 * east / np.maximum(sin_arc, 1e-100)
    cos_2sigma_m = np.clip(
        cos_arc - 2 * sin1 * sin2 / np.maximum(1 - sin_azimuth**2, 1e-100), -1, 1
    )
    return np.arctan2(sin_arc, cos_arc), sin_arc, cos_arc, sin_azimuth, cos_2sigma_m


def _longitude_correction(arc, sin_arc, cos_arc, sin_azimuth, cos_2sigma_m):
    """Return a geodesic's longitude difference on the auxiliary sphere minus that on the ellipsoid."""
    cos_sq_azimuth = 1 - sin_azimuth**2
    c = FLATTENING / 16 * cos_sq_azimuth * (4 + FLATTENING * (4 - 3 * cos_sq_azimuth))
    return (
        (1 - c)
        * FLATTENING
        * sin_azimuth
        * (arc + c * sin_arc * (cos_2sigma_m + c * cos_arc * (2 * cos_2sigma_m**2 - 1)))
    )


def _geodesic_length(arc, sin_arc, cos_arc, sin_azimuth, cos_2sigma_m):
    u2 = (1 - sin_azimuth**2) * (EQUATOR_RADIUS**2 / POLAR_RADIUS**2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    inner_term = cos_arc * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_arc**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return POLAR_RADIUS * a * (arc - b * sin_arc * (cos_2sigma_m + b / 4 * inner_term))


def _bisect_shortfall(ends, target_supplement):
    low = np.maximum(target_supplement - FLATTENING * np.pi, 0)
    high = target_supplement
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        exceeds_target = (
            mid + _longitude_correction(*_solve_auxiliary_arc(ends, mid))
            > target_supplement
        )
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    return (low + high) / 2
