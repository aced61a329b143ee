"""Tests comparing spatial searches with brute force on worst-case point distributions for pruning."""

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import brute_force as brute
from tests.support.build import make_df
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    count_operator_output_rows,
)
from tillwatch import limits
from tillwatch.functions.geodesy import geodesic_meters
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.operators.spatial.blocks import aggregate_locations
from tillwatch.operators.spatial.density import cluster_by_density
from tillwatch.operators.spatial.encounters import encounters
from tillwatch.operators.spatial.grid import Grid, circle_join
from tillwatch.operators.spatial.median import compute_geometric_medians
from tillwatch.operators.spatial.nearest import find_nearest_neighbours
from tillwatch.operators.spatial.pair_counts import count_far_pairs

NUM_POINTS = 300
TOLERANCE_METERS = 0.001


def generate_point_sets() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 2 * np.pi, NUM_POINTS)

    def sample_around(*centres: tuple[float, float], spread: float) -> np.ndarray:
        return np.resize(centres, (NUM_POINTS, 2)) + rng.normal(
            0, spread, (NUM_POINTS, 2)
        )

    point_sets = {
        "town": sample_around((20, 78), spread=0.03),
        "ring": (20, 78)
        + 0.0235
        * np.column_stack([np.sin(angles), np.cos(angles) / np.cos(np.radians(20))]),
        "opposite towns": sample_around((20, 78), (-20, -102), spread=0.05),
        "three continents": sample_around((0, 0), (0, 120), (0, -120), spread=0.5),
        "worst at the mean": sample_around((5, 0), (5, 120), (5, -120), spread=0),
        "date line": sample_around((-16, 180), spread=0.03),
        "pole": np.column_stack(
            [90 - np.abs(rng.normal(0, 0.04, NUM_POINTS)), np.degrees(angles)]
        ),
        "globe": np.column_stack(
            [np.degrees(np.arcsin(rng.uniform(-1, 1, NUM_POINTS))), np.degrees(angles)]
        ),
        "one stray": np.vstack([sample_around((20, 78), spread=0.001)[1:], (21, 78)]),
        "few places": np.round(sample_around((20, 78), spread=0.05), 1),
        "one place": sample_around((20, 78), spread=0),
        "one other time": sample_around((20, 78), spread=1),
        "one time": sample_around((20, 78), spread=1),
    }
    return {name: wrap_longitudes(points) for name, points in point_sets.items()}


def wrap_longitudes(points: np.ndarray) -> np.ndarray:
    return np.round(
        np.column_stack([points[:, 0], (points[:, 1] + 180) % 360 - 180]), 6
    )


POINT_SETS = generate_point_sets()
TIMES = {name: np.arange(NUM_POINTS) * 7 % 40 for name in POINT_SETS} | {
    "one other time": (np.arange(NUM_POINTS) == 5).astype(int),
    "one time": np.zeros(NUM_POINTS, int),
}


@pytest.fixture(scope="module")
def meters() -> dict[str, np.ndarray]:
    return {
        name: brute.distances(points, points) for name, points in POINT_SETS.items()
    }


@pytest.fixture(scope="module", params=[4096, 11], ids=["one block", "many blocks"])
def sightings(request, spark):
    session = spark.newSession()
    session.conf.set(limits.LOCATIONS_PER_BLOCK.setting, request.param)
    rows = [
        (name, *point, int(time))
        for name in POINT_SETS
        for point, time in zip(POINT_SETS[name].tolist(), TIMES[name])
    ]
    return make_df(session, "group string, lat double, lon double, time long", rows)


@pytest.fixture(scope="module")
def largest(meters) -> dict[str, float]:
    pair_distances = {
        name: meters[name][times[:, None] != times] for name, times in TIMES.items()
    }
    return {
        name: float(distances.max())
        for name, distances in pair_distances.items()
        if len(distances)
    }


@pytest.mark.parametrize("limit", [5000, 19_995_000])
def test_far_pair_counts(sightings, meters, limit):
    expected = [
        (name, int(np.triu(distances > limit).sum()))
        for name, distances in meters.items()
    ]
    assert_same_rows(
        count_far_pairs(sightings, limit),
        [(name, count) for name, count in expected if count],
    )


def test_nearest_neighbours_among_earlier_locations(sightings):
    origins = [(20, 78), (-20, -102), (90, 0), (-16, -179.99)]
    probes = [
        (name, *map(float, origin), cutoff)
        for name in POINT_SETS
        for origin in origins
        for cutoff in (0, 1, 30)
    ]
    expected = []
    for name, lat, lon, cutoff in probes:
        earlier_points = np.unique(POINT_SETS[name][TIMES[name] < cutoff], axis=0)
        nearest_distances = sorted(
            brute.distances([(lat, lon)], earlier_points)[0].tolist()
        )[:3]
        expected += [
            (name, lat, lon, cutoff, *ranked)
            for ranked in enumerate(nearest_distances, start=1)
        ]
    probes = make_df(
        sightings.sparkSession,
        "group string, lat double, lon double, before long",
        probes,
    )
    neighbours_df = find_nearest_neighbours(
        probes, aggregate_locations(sightings), limit=3
    )
    assert_same_rows(
        neighbours_df.select(*probes.columns, "position", "meters"),
        expected,
        TOLERANCE_METERS,
    )


def test_geometric_medians_minimize_mean_distance_within_tolerance(sightings):
    candidates = np.vstack([points[::6] for points in POINT_SETS.values()])
    for name, lat, lon, weight, mean_distance in collect_rows(
        compute_geometric_medians(sightings)
    ):
        expected_mean, *candidate_means = brute.distances(
            [(lat, lon), *candidates], POINT_SETS[name]
        ).mean(axis=1)
        assert (weight, mean_distance) == (
            NUM_POINTS,
            pytest.approx(expected_mean, abs=TOLERANCE_METERS),
        )
        assert mean_distance <= min(candidate_means) * 1.005 + 1


@pytest.mark.parametrize(
    ("side", "radius"), [(1000, 4000), (50_000, 4000), (900_000, 7_000_000)]
)
def test_circle_join_matches_points_across_poles_and_the_date_line(spark, side, radius):
    points = np.vstack([POINT_SETS[name] for name in ("date line", "pole", "globe")])
    points_df = make_df(
        spark,
        "id long, lat double, lon double",
        [(i, *point) for i, point in enumerate(points.tolist())],
    )
    circles_df = points_df.where("id % 30 = 0").toDF(
        "circle", "centre_lat", "centre_lon"
    )
    joined_df = circle_join(
        points_df, circles_df.withColumn("radius_meters", lit(radius)), Grid(side)
    )
    expected = np.argwhere(brute.distances(points, points[::30]) <= radius) * (1, 30)
    assert_same_rows(joined_df.select("id", "circle"), expected.tolist())


@pytest.mark.parametrize("min_neighbours", [2, 30])
def test_dbscan_matches_brute_force_on_barely_connected_blobs(spark, min_neighbours):
    rng = np.random.default_rng(3)
    blobs = np.repeat(rng.uniform(-0.25, 0.25, (45, 2)), 25, axis=0) + rng.normal(
        0, 0.004, (45 * 25, 2)
    )
    points = wrap_longitudes(
        np.vstack([blobs, rng.uniform(-0.4, 0.4, (60, 2))]) + (10, 180)
    )
    points_df = make_df(
        spark,
        "id long, lat double, lon double",
        [(i, *point) for i, point in enumerate(points.tolist())],
    )
    clustered_df = cluster_by_density(points_df, "id", 5000, min_neighbours).select(
        "id", "is_core", "cluster_id"
    )
    assert_same_rows(
        clustered_df,
        brute.find_dbscan_clusters(
            list(range(len(points))), points, 5000, min_neighbours
        ),
    )


@pytest.mark.parametrize(("gap", "clusters"), [(4999, 1), (5001, 2)])
def test_dbscan_connects_cells_through_non_extreme_points(spark, gap, clusters):
    # Two arrow-shaped clusters face each other diagonally. Their closest points are not the min or max on any axis.
    arrow = np.array(
        [(0, 0), (100, -600), (-600, 100), (-700, -700), (150, -900), (-900, 150)]
    )
    offsets = np.vstack([arrow - gap / np.sqrt(8), gap / np.sqrt(8) - arrow]) + (
        0,
        7060,
    )
    points = wrap_longitudes(offsets / (110574.389, 111319.491) + (0, 45))
    points_df = make_df(
        spark,
        "id long, lat double, lon double",
        [(i, *point) for i, point in enumerate(points.tolist())],
    )
    assert (
        cluster_by_density(points_df, "id", 5000, 2)
        .select("cluster_id")
        .distinct()
        .count()
        == clusters
    )


def test_encounters_between_point_sets_match_brute_force(sightings):
    start = datetime(1969, 12, 31, 23, 59, 40)
    one_second = timedelta(seconds=1)
    expected = []
    for a, b in combinations(sorted(POINT_SETS), 2):
        i, j = np.nonzero(np.abs(TIMES[a][:, None] - TIMES[b]) <= 3)
        in_range = geodesic_meters(*POINT_SETS[a][i].T, *POINT_SETS[b][j].T) <= 2600
        if seconds := [
            *TIMES[a][i[in_range]].tolist(),
            *TIMES[b][j[in_range]].tolist(),
        ]:
            expected.append(
                (
                    a,
                    b,
                    int(in_range.sum()),
                    start + min(seconds) * one_second,
                    start + max(seconds) * one_second,
                )
            )
    timestamped_df = sightings.withColumn(
        "time", timestamp_ntz_literal(start) + lit(one_second) * col("time")
    )
    assert_same_rows(encounters(timestamped_df, 2600, 3 * one_second), expected)


def test_billions_of_encounters_are_counted_without_materializing_pairs(spark):
    start, group_size = datetime(2023, 1, 1), 60_000
    time_col = timestamp_ntz_literal(start) + lit(timedelta(milliseconds=1)) * col("id")
    df = spark.range(2 * group_size).withColumns(
        {"group": col("id") % 2, "lat": lit(1.0), "lon": lit(2.0)}
    )
    encounters_df = encounters(
        df.withColumn("time", time_col), 100, timedelta(minutes=10)
    )
    assert collect_rows(encounters_df) == [
        (0, 1, group_size**2, start, start + timedelta(milliseconds=2 * group_size - 1))
    ]


def test_circle_join_runs_python_udf_only_on_boundary_points(spark):
    points_df = make_df(
        spark, "lat double, lon double", [(0.0, step / 10_000) for step in range(1000)]
    )
    circles_df = make_df(
        spark,
        "centre_lat double, centre_lon double, radius_meters int",
        [(0.0, 0.0, 10_000)],
    )
    joined_df = circle_join(points_df, circles_df, Grid(50_000))
    assert 0 < count_operator_output_rows(joined_df, "ArrowEvalPython") < 20
    assert joined_df.count() == 899
