"""Tests for executor-side spatial routines, using thousands of random groups from metre to global scale."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import brute_force as brute
from tillwatch.operators.spatial import median as median_search
from tillwatch.operators.spatial.median import medians_of_vectors
from tillwatch.operators.spatial.pair_counts import count_far_pairs_between_blocks


def normalize_points(points: np.ndarray) -> np.ndarray:
    return np.round(
        np.column_stack(
            [np.clip(points[:, 0], -90, 90), (points[:, 1] + 180) % 360 - 180]
        ),
        6,
    )


def generate_clustered_points(rng: np.random.Generator) -> np.ndarray:
    """Generate a few point clusters with random spread and separation, sometimes antipodal."""
    origin = np.array([rng.uniform(-90, 90), rng.uniform(-180, 180)])
    centres = origin + rng.normal(size=(rng.integers(1, 5), 2)) * 10 ** rng.uniform(
        -5, 2.3
    )
    if rng.random() < 0.2:
        centres[0] = (-origin[0], origin[1] + 180)
    sampled_centres = rng.choice(centres, rng.integers(1, 30))
    return normalize_points(
        sampled_centres
        + rng.normal(size=sampled_centres.shape) * 10 ** rng.uniform(-7, 1)
    )


def test_far_pair_counts_per_tile_match_brute_force():
    rng = np.random.default_rng(0)
    tiles = [
        (group, group[::2])
        for group in (generate_clustered_points(rng) for _ in range(1500))
    ]

    def build_blocks(side: int) -> pa.Array:
        weighted_blocks = [enumerate(tile[side], start=1) for tile in tiles]
        return pa.array(
            [
                [{"lat": lat, "lon": lon, "weight": n} for n, (lat, lon) in block]
                for block in weighted_blocks
            ]
        )

    far_pairs = [np.argwhere(brute.distances(*tile) > 5000) + 1 for tile in tiles]
    assert count_far_pairs_between_blocks(
        build_blocks(0), build_blocks(1), 5000
    ).tolist() == [pairs.prod(axis=1).sum() for pairs in far_pairs]


def test_median_raises_when_it_does_not_converge(monkeypatch):
    vectors = pa.array(
        [
            [
                {"x": 1.0, "y": 0.0, "z": 0.0, "weight": 501},
                {"x": 1.0, "y": 0.1, "z": 0.0, "weight": 499},
            ]
        ]
    )
    assert medians_of_vectors(vectors)[0]["y"].as_py() < 0.001
    monkeypatch.setattr(median_search, "_MAX_STEPS", 600)
    with pytest.raises(ArithmeticError, match="did not settle"):
        medians_of_vectors(vectors)


def test_median_cost_is_within_half_a_percent_of_local_search():
    rng = np.random.default_rng(0)
    groups = [generate_clustered_points(rng) for _ in range(400)]
    group_weights = [
        rng.choice([1, 1, 1, 2, 3, 50, 51], len(points)) for points in groups
    ]

    def to_unit_vectors(points: np.ndarray, weights: np.ndarray) -> list[dict]:
        lat, lon = np.radians(points).T
        columns = (
            np.cos(lat) * np.cos(lon),
            np.cos(lat) * np.sin(lon),
            np.sin(lat),
            weights,
        )
        return [dict(zip(("x", "y", "z", "weight"), row)) for row in zip(*columns)]

    medians = medians_of_vectors(
        pa.array(list(map(to_unit_vectors, groups, group_weights)))
    ).to_pylist()
    for points, weights, median in zip(groups, group_weights, medians):
        x, y, z = median.values()
        candidates = np.vstack(
            [np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]), points]
        )
        costs = np.average(brute.distances(candidates, points), axis=1, weights=weights)
        median_cost = costs[0]
        for step_degrees in median_cost / 100_000 * 0.3 ** np.arange(3):
            best = candidates[costs.argmin()]
            candidates = np.vstack(
                [best, normalize_points(best + rng.normal(size=(40, 2)) * step_degrees)]
            )
            costs = np.average(
                brute.distances(candidates, points), axis=1, weights=weights
            )
        assert median_cost <= costs.min() * 1.005 + 0.5
