"""Tests that signature-based similarity joins match a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, explode, lit

from tests.support.brute_force import one_edit_apart
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, collect_rows
from tillwatch.operators.similarity import (
    one_edit_pairs,
    one_swap_pairs,
    find_similar_sets,
)


def generate_texts_with_typos() -> list[str]:
    """Generate unrelated words with one typo variant each, for every edit type and position, plus very short words."""
    rng = random.Random(0)
    texts = {"".join(rng.choices("a𝒶", k=rng.randrange(5))) for _ in range(60)}
    for length in (7, 16):
        for pos in range(length + 1):
            inserted, replaced, swapped = (
                "".join(rng.choices("abcdefghijklm", k=length)) for _ in range(3)
            )
            texts |= {inserted, inserted[:pos] + "é" + inserted[pos:]}
            texts |= {replaced, replaced[:pos] + "é" + replaced[pos + 1 :]}
            texts |= {
                swapped,
                swapped[:pos] + swapped[pos : pos + 2][::-1] + swapped[pos + 2 :],
            }
    return sorted(texts)


def one_swap_apart(a: str, b: str) -> bool:
    return any(
        a[:pos] + a[pos : pos + 2][::-1] + a[pos + 2 :] == b for pos in range(len(a))
    )


@pytest.mark.parametrize(
    ("pairs", "related"),
    [(one_edit_pairs, one_edit_apart), (one_swap_pairs, one_swap_apart)],
)
def test_typos_are_found_at_every_position(spark, pairs, related):
    texts = generate_texts_with_typos()
    df = make_df(
        spark, "group int, text string", [*[(1, text) for text in texts], (2, "a")]
    )
    assert_same_rows(
        pairs(df), [(1, a, b) for a, b in combinations(texts, 2) if related(a, b)]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_jaccard_is_exact_for_small_sets_that_all_share_a_member(spark, threshold):
    rng = random.Random(0)
    sets = {
        owner: {0, *rng.sample(range(1, 25), rng.randrange(2, 14))}
        for owner in range(120)
    }
    members_df = make_df(
        spark,
        "owner int, member int",
        [(owner, member) for owner in sets for member in sets[owner]] * 2,
    )
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 5]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
    ]
    assert_same_rows(
        find_similar_sets(members_df, threshold, min_size=5),
        [pair for pair in pairs if pair[2] >= threshold],
    )


def test_jaccard_estimate_is_close_for_sets_exceeding_sketch_size(spark):
    offsets = create_map(*map(lit, ("a", 0, "b", 35_000, "c", 80_000)))
    members_df = (
        spark.range(65_000)
        .select("id", explode(offsets))
        .selectExpr("key AS owner", "id + value AS member")
    )
    assert collect_rows(
        find_similar_sets(members_df, 0.3, min_size=5, margin=0.04)
    ) == [("a", "b", pytest.approx(0.3, abs=0.04))]
