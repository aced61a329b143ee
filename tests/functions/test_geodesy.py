"""Tests for geodesic distances against published arc lengths and numerical integration."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support.build import make_df
from tests.support.compare import collect_rows
from tillwatch.functions import geodesy

HALF_MERIDIAN_METERS = 20003931.459

points = st.tuples(
    st.integers(-90_000_000, 90_000_000), st.integers(-180_000_000, 180_000_000)
).map(lambda microdegrees: (microdegrees[0] / 1e6, microdegrees[1] / 1e6))


def meters(start, end) -> float:
    return geodesy.geodesic_meters(*np.array([[*start, *end]], dtype=float).T)[0]


def integrate_geodesic_distance(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Bisect on the starting azimuth and integrate numerically, as in Karney, "Algorithms for geodesics" (2013)."""
    f = geodesy.FLATTENING
    reduced_lats = np.arctan((1 - f) * np.tan(np.radians([lat1, lat2])))
    beta1, beta2 = np.where(
        np.abs(reduced_lats[0]) >= np.abs(reduced_lats[1]),
        reduced_lats,
        reduced_lats[::-1],
    )
    beta1, beta2 = -np.abs(beta1), np.where(beta1 > 0, -beta2, beta2)
    target_dlon = np.radians(180 - np.abs(180 - np.abs(lon2 - lon1)))
    nodes, weights = np.polynomial.legendre.leggauss(24)
    low = np.zeros(len(target_dlon))
    high = np.full(len(target_dlon), np.pi)
    for _ in range(60):
        azimuth = (low + high) / 2
        clairaut = np.sin(azimuth) * np.cos(beta1)
        north1 = np.cos(azimuth) * np.cos(beta1)
        north2 = np.sqrt(north1**2 + np.sin(beta1 - beta2) * np.sin(beta1 + beta2))
        arc1 = np.arctan2(np.sin(beta1), north1)
        arc2 = np.arctan2(np.sin(beta2), north2)
        arc_nodes = (arc1 + arc2)[:, None] / 2 + (arc2 - arc1)[:, None] / 2 * nodes
        integrand = np.sqrt(
            1
            + (1 / (1 - f) ** 2 - 1)
            * (1 - clairaut[:, None] ** 2)
            * np.sin(arc_nodes) ** 2
        )
        dlon = np.arctan2(clairaut * np.sin(beta2), north2) - np.arctan2(
            clairaut * np.sin(beta1), north1
        )
        dlon -= (
            f
            * clairaut
            * (arc2 - arc1)
            / 2
            * ((2 - f) / (1 + (1 - f) * integrand) @ weights)
        )
        low = np.where(dlon < target_dlon, azimuth, low)
        high = np.where(dlon < target_dlon, high, azimuth)
    return geodesy.POLAR_RADIUS * (arc2 - arc1) / 2 * (integrand @ weights)


def generate_point_pairs(
    spread: float, antipodal: bool, count: int = 3000
) -> np.ndarray:
    rng = np.random.default_rng(1)
    lat = rng.uniform(-90, 90, count)
    lon = rng.uniform(-180, 180, count)
    dlat, dlon = rng.normal(0, spread, (2, count))
    dlat[::10] = 0
    other_lat, other_lon = (-lat, lon + 180) if antipodal else (lat, lon)
    return np.round(
        [
            lat,
            lon,
            np.clip(other_lat + dlat, -90, 90),
            (other_lon + dlon + 180) % 360 - 180,
        ],
        6,
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ((0, 0), (0, 1), 111319.491),
        ((0, 0), (1, 0), 110574.389),
        ((0, 0), (90, 0), 10001965.729),
        ((0, 0), (0, 179), 179 * 111319.490793),
        ((0, 0), (0, 180), HALF_MERIDIAN_METERS),
        ((90, 5), (-90, 77), HALF_MERIDIAN_METERS),
        ((33, 20), (-33, -160), HALF_MERIDIAN_METERS),
        ((-30, 0), (29.9, 179.8), 19989832.828),
        ((0, 179.99), (0, -179.99), 2226.390),
        ((12, 77), (12.045, 77), 4978.011),
    ],
)
def test_matches_known_distances(start, end, expected):
    assert meters(start, end) == pytest.approx(expected, abs=0.001)


@pytest.mark.parametrize(
    ("start", "end"), [((12, 77), (12, 77)), ((5, 180), (5, -180)), ((90, 1), (90, 2))]
)
def test_coincident_points_have_zero_distance(start, end):
    assert meters(start, end) == 0


@pytest.mark.parametrize("opposite", [False, True])
@pytest.mark.parametrize("spread", [1e-5, 0.01, 0.5, 5, 60])
def test_distance_matches_integration_and_is_within_chord_bounds(spread, opposite):
    pairs = generate_point_pairs(spread, opposite)
    distances = geodesy.geodesic_meters(*pairs)
    assert np.abs(distances - integrate_geodesic_distance(*pairs)).max() < 0.0005
    chords = np.linalg.norm(
        geodesy.to_ecef(*pairs[:2]) - geodesy.to_ecef(*pairs[2:]), axis=1
    )
    lower, upper = geodesy.arc_bounds(chords)
    assert ((lower <= distances) & (distances <= upper)).all()


@settings(deadline=None, database=None, derandomize=True)
@given(points, points, points)
def test_distance_is_a_metric(a, b, c):
    assert meters(a, b) == pytest.approx(meters(b, a), abs=1e-4)
    assert meters(a, c) <= min(meters(a, b) + meters(b, c), HALF_MERIDIAN_METERS) + 1e-3


def test_column_bounds_contain_exact_distance(spark):
    pairs = np.hstack(
        [
            generate_point_pairs(spread, antipodal, 300)
            for spread in (1e-6, 0.1, 40)
            for antipodal in (False, True)
        ]
    )
    df = make_df(
        spark,
        "a double, b double, c double, d double",
        [*pairs.T.tolist(), (1.0, None, 2.0, 3.0)],
    )
    coord_cols = [col(name) for name in "abcd"]
    distance_fns = (
        geodesy.at_least_meters,
        geodesy.distance_meters,
        geodesy.at_most_meters,
    )
    *valid_rows, null_row = collect_rows(
        df.select(*[fn(*coord_cols).alias(fn.__name__) for fn in distance_fns])
    )
    assert all(lower <= exact <= upper for lower, exact, upper in valid_rows)
    assert null_row == (None, None, None)
