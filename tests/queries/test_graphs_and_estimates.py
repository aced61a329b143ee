"""Tests comparing graph queries with brute-force results and approximate queries with exact values."""

import math
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tillwatch.queries import agents, behaviour, identities


def collect_distinct_by_key(rows, key_column: str, value_column: str) -> dict[str, set]:
    groups = brute.group_by(rows, lambda row: getattr(row, key_column))
    return {
        key: {getattr(row, value_column) for row in group_rows}
        for key, group_rows in groups.items()
    }


@pytest.mark.parametrize("query", [identities.similar_emails])
def test_similar_emails_match_brute_force(result, data):
    phones = collect_distinct_by_key(data.stored, "email", "phone_number")
    candidate_pairs = [
        (a, b, len(phones[a] & phones[b]))
        for a, b in combinations(sorted(phones), 2)
        if phones[a] & phones[b]
    ]
    assert_same_rows(
        result, [pair for pair in candidate_pairs if brute.one_edit_apart(*pair[:2])]
    )


@pytest.mark.parametrize("query", [identities.identity_rings])
def test_identity_rings_match_connected_components(result, data):
    edges = {(row.email, row.phone_number) for row in data.stored}
    emails, phones = map(set, zip(*edges))
    components = brute.find_connected_components(emails | phones, edges)
    ring_emails = {email: components[email] & emails for email in emails}
    expected = [
        (email, min(ring), len(ring), len(components[email] & phones))
        for email, ring in ring_emails.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [identities.risk_propagation])
def test_risk_propagation_matches_twenty_synchronous_iterations(result, data):
    fraud_ids = {
        row.transaction_id for row in data.sql("FROM fraud_reviews") if row.is_fraud
    }
    seeds = {
        ("email", row.email) for row in data.stored if row.transaction_id in fraud_ids
    }
    adjacency = {}
    for row in data.stored:
        for neighbour in [("phone", row.phone_number), ("agent", row.agent_name)][
            : 1 + (row.agent_name is not None)
        ]:
            adjacency.setdefault(("email", row.email), set()).add(neighbour)
            adjacency.setdefault(neighbour, set()).add(("email", row.email))
    risk = {node: float(node in seeds) for node in adjacency}
    for _ in range(20):
        risk = {
            node: 0.15 * (node in seeds) + 0.85 * fmean(map(risk.get, neighbours))
            for node, neighbours in adjacency.items()
        }
    assert_same_rows(result, [(*node, score) for node, score in risk.items()])


def group_successful_by_agent(data) -> dict:
    successful_rows = [
        row for row in data.stored if row.status == "Success" and row.amount is not None
    ]
    return brute.group_by(successful_rows, lambda row: row.agent_name)


@pytest.mark.parametrize("query", [agents.agent_volume_forecast])
def test_forecast_matches_least_squares_fit(result, data):
    payments_by_agent = group_successful_by_agent(data)
    for agent, _, trend, forecast in collect_rows(result):
        monthly_totals = np.zeros(12)
        for row in payments_by_agent[agent]:
            if row.created_at and row.created_at.year == 2023:
                monthly_totals[row.created_at.month - 1] += float(row.amount)
        coefficients = np.polyfit(np.arange(1, 13), monthly_totals, 1)
        assert (trend, forecast) == pytest.approx(
            (coefficients[0], np.polyval(coefficients, 13)), rel=1e-9, abs=1e-4
        )


@pytest.mark.parametrize("query", [agents.approx_amount_quantiles])
def test_quantiles_are_observed_amounts_within_rank_tolerance(result, data):
    amounts = {
        agent: sorted(row.amount for row in rows)
        for agent, rows in group_successful_by_agent(data).items()
    }
    assert_same_rows(
        result.select([0, 1]),
        [(agent, len(values)) for agent, values in amounts.items()],
    )
    for agent, count, *estimates in collect_rows(result):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in amounts[agent][max(min_rank, 1) - 1 : max_rank]


@pytest.mark.parametrize("query", [agents.approx_agent_overlap])
def test_agent_overlap_is_exact_for_small_user_sets(result, data):
    users = collect_distinct_by_key(data.stored, "agent_name", "email")
    eligible_agents = sorted(
        agent
        for agent, emails in users.items()
        if agent is not None and len(emails) >= 5
    )
    pairs = [
        (a, b, len(users[a] & users[b]) / len(users[a] | users[b]))
        for a, b in combinations(eligible_agents, 2)
    ]
    assert_same_rows(result, [pair for pair in pairs if pair[2] >= 0.26])


@pytest.mark.parametrize("query", [behaviour.approx_distinct_users])
def test_distinct_user_counts_are_within_five_percent(result, data):
    timestamped_rows = [
        row for row in brute.filter_with_location(data.stored) if row.created_at
    ]
    groups = brute.group_by(
        timestamped_rows,
        lambda row: (*brute.cell(row), row.created_at.date().replace(day=1)),
    )
    groups |= brute.group_by(timestamped_rows, lambda row: (*brute.cell(row), None))
    assert_same_rows(
        result.drop_columns("approx_users"),
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for *key, _, estimate in collect_rows(result):
        assert estimate >= 1
        assert estimate == pytest.approx(
            len({row.email for row in groups[tuple(key)]}), rel=0.05, abs=2
        )
