"""Tests for connected components and propagation on edge-case graph topologies."""

import random

import pytest

from tests.support import brute_force as brute
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, collect_rows
from tillwatch.operators.components import connected_components
from tillwatch.operators.propagation import propagate


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_connected_components_on_long_chain_star_and_random_edges(request, session):
    rng = random.Random(0)
    chain = rng.sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1300)] * 2,
        *[tuple(rng.sample(range(2000, 2200), 2)) for _ in range(100)],
    ]
    labels = collect_rows(
        connected_components(
            make_df(request.getfixturevalue(session), "a long, b long", edges)
        )
    )
    actual = [
        sorted(node for node, _ in members)
        for members in brute.group_by(labels, lambda row: row[1]).values()
    ]
    expected = brute.find_connected_components(
        {node for edge in edges for node in edge}, edges
    ).values()
    assert sorted(actual) == sorted(map(sorted, set(map(frozenset, expected))))


@pytest.mark.parametrize(
    ("steps", "expected"),
    [(1, (0.5, 0.0, 0.25)), (2, (0.625, 0.125, 0.125)), (3, (0.5625, 0.0625, 0.1875))],
)
def test_propagation_stops_after_odd_and_even_numbers_of_steps(spark, steps, expected):
    edges_df = make_df(
        spark,
        "left string, right string, seed double",
        [("a", "hub", 1.0), ("b", "hub", 0.0)],
    )
    assert_same_rows(
        propagate(edges_df, steps, damping=0.5), zip(("a", "b", "hub"), expected)
    )
