"""Identity resolution for emails, using the record-linkage model of Fellegi and Sunter (1969).

Candidate pairs are generated by string similarity and scored on shared phones, agents and locations.
The weights are learnt from the data: non-match agreement rates (u-probabilities) are measured on
random pairs, and match agreement rates (m-probabilities) are estimated by expectation maximisation.
A shared phone alone never links two emails, since household members often share one.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tillwatch.functions.coordinates import has_location, get_grid_cell
from tillwatch.limits import SKEW_THRESHOLD_ROWS
from tillwatch.operators.components import with_component
from tillwatch.operators.joins import HotGroups, Lookup, lookup_join
from tillwatch.operators.similarity import one_edit_pairs, one_swap_pairs
from tillwatch.scratch import checkpoint

log = logging.getLogger(__name__)

_COMPARISON_FIELDS = ("phone", "agent", "place")
_LOCATION_CELL_DEGREES = 0.05
_EM_ITERATIONS = 100


def resolve_identities(
    transactions: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Map each `email` to a `person_id`, which is that person's most active email.

    `match_probability` is the highest probability among the email's accepted links, or null if it has none.
    """
    users = checkpoint(
        transactions.groupBy("email").agg(F.count("*").alias("rows_of_user"))
    )
    candidates = _find_candidate_pairs(users).withColumn("proposed", lit(True))
    pairs = candidates.unionByName(
        _sample_random_pairs(users).withColumn("proposed", lit(False))
    )
    pairs = _add_agreement_pattern(
        _orient_pairs_by_row_count(pairs, users), transactions
    )
    probability = lit(_estimate_match_probabilities(pairs).tolist())[col("agreement")]
    links = pairs.where(col("proposed") & (probability >= min_probability)).withColumn(
        "probability", probability
    )

    linked_emails = links.select(explode(array("a", "b")).alias("email"), "probability")
    max_probabilities = linked_emails.groupBy("email").agg(
        F.max("probability").alias("match_probability")
    )
    members = with_component(users, "email", links.select("a", "b"))
    people = members.groupBy("component").agg(
        _most_active_email().alias("person_id"),
        F.count("*").alias("person_emails"),
        F.sum("rows_of_user").alias("person_transactions"),
    )
    resolved = lookup_join(members, people, ["component"]).drop(
        "rows_of_user", "component"
    )
    return resolved.join(max_probabilities, "email", "left")


def _most_active_email() -> Column:
    return min_by("email", struct(-col("rows_of_user"), "email"))


def _find_candidate_pairs(users: DataFrame) -> DataFrame:
    """Return email pairs that are one edit or transposition apart, or share a local part ignoring separators."""
    texts = users.select(lit(0).alias("group"), col("email").alias("text"))
    normalized = users.withColumn(
        "mailbox", translate(substring_index("email", "@", 1), "._-", "")
    )
    mailbox_stats = normalized.groupBy("mailbox").agg(
        _most_active_email().alias("main"), F.count("*").alias("n")
    )
    variants = lookup_join(
        normalized, mailbox_stats.where(col("n") > 1), ["mailbox"]
    ).where(col("email") != col("main"))
    typo_pairs = one_edit_pairs(texts).union(one_swap_pairs(texts)).drop("group")
    return typo_pairs.union(
        variants.select(least("email", "main"), greatest("email", "main"))
    ).distinct()


def _sample_random_pairs(users: DataFrame) -> DataFrame:
    """Sample about one pair per user by pairing adjacent emails in hash order, within evenly sized, bounded buckets."""
    num_buckets = users.count() // SKEW_THRESHOLD_ROWS.of(users) + 1
    window = Window.partitionBy(pmod(F.hash("email"), lit(num_buckets))).orderBy(
        xxhash64("email"), "email"
    )
    return users.select(
        col("email").alias("a"), lead("email").over(window).alias("b")
    ).dropna()


def _orient_pairs_by_row_count(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Make `a` the email with fewer rows, since only the field values of `a` are replicated for each pair."""
    row_counts = Lookup(users)
    pairs = checkpoint(pairs)
    for side in ("a", "b"):
        pairs = row_counts.attach(
            pairs, [side], email=side, rows_of_user=f"rows_{side}"
        )
    ordered_pair = when(col("rows_a") <= col("rows_b"), array("a", "b")).otherwise(
        array("b", "a")
    )
    return checkpoint(
        pairs.select(ordered_pair[0].alias("a"), ordered_pair[1].alias("b"), "proposed")
    )


def _add_agreement_pattern(pairs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add an `agreement` bitmask, with a bit set for each comparison field where the two emails share a value."""
    grid_cell = when(
        has_location(), struct(*get_grid_cell(_LOCATION_CELL_DEGREES)).cast("string")
    )
    values = posexplode(array("phone_number", "agent_name", grid_cell)).alias(
        "trait", "value"
    )
    field_values = checkpoint(transactions.select("email", values).dropna().distinct())
    pair_values = lookup_join(
        field_values.withColumnRenamed("email", "a"), pairs, ["a"]
    )
    hot_groups = HotGroups.find(pair_values, ["b"])
    shared = hot_groups.join(
        pair_values,
        field_values.withColumnRenamed("email", "b"),
        ["b", "trait", "value"],
        "left_semi",
    )
    bits = shared.select(
        *pairs.columns, expr("shiftleft(1, trait)").alias("bit")
    ).union(pairs.select("*", lit(0)))
    return checkpoint(
        bits.groupBy(*pairs.columns).agg(bit_or("bit").alias("agreement"))
    )


def _estimate_match_probabilities(pairs: DataFrame) -> np.ndarray:
    """Estimate the probability that a candidate pair is a match, for each agreement pattern."""
    patterns = (
        np.arange(2 ** len(_COMPARISON_FIELDS))[:, None]
        >> np.arange(len(_COMPARISON_FIELDS))
    ) & 1
    counts = np.zeros((2, len(patterns)))
    for is_candidate, agreement, count in (
        pairs.groupBy("proposed", "agreement").count().take(counts.size)
    ):
        counts[int(is_candidate), agreement] = count
    random_counts, candidate_counts = counts

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(patterns, rates, 1 - rates).prod(axis=1)

    u_probs = (random_counts @ patterns + 0.1) / (random_counts.sum() + 1)
    prior = 0.5
    m_probs = np.full(len(_COMPARISON_FIELDS), 0.9)
    for _ in range(_EM_ITERATIONS):
        joint_match_prob = prior * likelihood(m_probs)
        posterior = joint_match_prob / (
            joint_match_prob + (1 - prior) * likelihood(u_probs)
        )
        matches = candidate_counts * posterior
        # Smooth with a pseudo-count of ten pairs so the match class does not drift into a second non-match class.
        prior = (matches.sum() + 1) / (candidate_counts.sum() + 2)
        m_probs = (matches @ patterns + 9) / (matches.sum() + 10)
    log.info(
        "Agreement on %s: %s within a person, %s by chance",
        _COMPARISON_FIELDS,
        m_probs.round(3),
        u_probs.round(5),
    )
    return posterior
