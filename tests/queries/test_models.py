"""Tests that evaluate models on held-out data."""

import numpy as np
import pytest

from tests.support import brute_force as brute
from tests.support.compare import collect_rows
from tillwatch.queries import models
from tillwatch.queries.models import TRAINING_CUT

LATEST_LABELS_SQL = """
    SELECT transaction_id, first(is_fraud ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS is_fraud
    FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY transaction_id"""

# The edge-case dataset is random, so only the sample dataset has a learnable signal.
sample_data_only = pytest.mark.parametrize("case", ["sample"])


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positive, negative = (
        np.array([score for score, label in scores_and_labels if label == target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def to_unit_vectors(points) -> np.ndarray:
    lat, lon = np.radians(np.array(points)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def get_completed_transactions(data, later: bool) -> list:
    completed_rows = [
        row
        for row in data.stored
        if row.created_at and row.status in ("Success", "Failed")
    ]
    return [row for row in completed_rows if (row.created_at >= TRAINING_CUT) == later]


@pytest.mark.parametrize("query", [models.fraud_scores])
class TestFraudScores:
    def test_scores_each_holdout_transaction_once(self, result, data):
        holdout_ids = [
            row.transaction_id
            for row in data.stored
            if row.created_at and row.created_at >= TRAINING_CUT
        ]
        assert sorted(result["transaction_id"].to_pylist()) == sorted(holdout_ids)
        assert all(0 <= score <= 1 for _, score in collect_rows(result))

    @sample_data_only
    def test_holdout_auc_meets_threshold(self, result, data):
        labels = dict(data.sql(LATEST_LABELS_SQL))
        assert (
            area_under_roc(
                [
                    (score, labels[txn_id])
                    for txn_id, score in collect_rows(result)
                    if txn_id in labels
                ]
            )
            >= 0.75
        )


@pytest.mark.parametrize("query", [models.failure_model])
class TestFailureModel:
    def test_scores_each_completed_holdout_transaction_once(self, result, data):
        holdout_ids = [
            row.transaction_id for row in get_completed_transactions(data, later=True)
        ]
        assert sorted(result["transaction_id"].to_pylist()) == sorted(holdout_ids)
        assert all(0 < probability < 1 for _, probability in collect_rows(result))

    @sample_data_only
    def test_log_loss_is_lower_than_constant_baseline(self, result, data):
        probabilities = dict(collect_rows(result))
        holdout_rows = get_completed_transactions(data, later=True)
        is_failed = np.array([row.status == "Failed" for row in holdout_rows])
        base_rate = np.mean(
            [
                row.status == "Failed"
                for row in get_completed_transactions(data, later=False)
            ]
        )

        def log_loss(predicted) -> float:
            return -np.log(np.where(is_failed, predicted, 1 - predicted)).mean()

        assert log_loss(
            np.array([probabilities[row.transaction_id] for row in holdout_rows])
        ) <= 0.99 * log_loss(base_rate)


@pytest.mark.parametrize("query", [models.location_zones])
class TestZones:
    def test_centroids_are_zone_means_and_rows_are_assigned_to_nearest(
        self, result, data
    ):
        points = {
            row.transaction_id: brute.point(row)
            for row in brute.filter_with_location(data.stored)
        }
        assert sorted(result["transaction_id"].to_pylist()) == sorted(points)
        zones = brute.group_by(collect_rows(result), lambda row: row[1:])
        assert len(zones) == len({zone for zone, _, _ in zones}) == 20
        centroids = to_unit_vectors([centroid for _, *centroid in zones])
        for zone_index, zone_rows in enumerate(zones.values()):
            vectors = to_unit_vectors([points[row[0]] for row in zone_rows])
            mean = vectors.sum(axis=0) / np.linalg.norm(vectors.sum(axis=0))
            assert np.degrees(np.linalg.norm(mean - centroids[zone_index])) <= 0.1
            angles = np.degrees(np.arccos(np.clip(vectors @ centroids.T, -1, 1)))
            assert (angles[:, zone_index] <= angles.min(axis=1) + 1e-5).all()

    @sample_data_only
    def test_inertia_is_well_below_single_cluster_baseline(self, result, data):
        points = {
            row.transaction_id: brute.point(row)
            for row in brute.filter_with_location(data.stored)
        }
        vectors = to_unit_vectors([points[row[0]] for row in collect_rows(result)])
        centroids = to_unit_vectors([row[2:] for row in collect_rows(result)])
        assert ((vectors - centroids) ** 2).sum() <= (
            (vectors - vectors.mean(axis=0)) ** 2
        ).sum() / 5


@pytest.mark.parametrize("query", [models.user_anomaly_scores])
class TestAnomalyScores:
    def test_all_users_are_ranked_by_score(self, result, data):
        emails, ranks, scores, *_ = zip(*collect_rows(result.sort_by("position")))
        assert sorted(emails) == sorted({row.email for row in data.stored})
        assert ranks == tuple(range(1, len(emails) + 1))
        assert list(scores) == sorted(scores, reverse=True)

    @sample_data_only
    def test_unsupervised_scores_rank_repeat_fraud_users_higher(self, result, data):
        labels = dict(data.sql(LATEST_LABELS_SQL))
        frauds_by_user = brute.group_by(
            [row for row in data.stored if labels.get(row.transaction_id)],
            lambda row: row.email,
        )
        scores_and_labels = [
            (score, len(frauds_by_user.get(email, [])) > 1)
            for email, _, score, *_ in collect_rows(result)
        ]
        assert area_under_roc(scores_and_labels) >= 0.75


@pytest.mark.parametrize("query", [models.resolve_user_identities])
class TestIdentities:
    def test_each_email_resolves_to_exactly_one_identity(self, result, data):
        counts = {
            email: len(rows)
            for email, rows in brute.group_by(
                data.stored, lambda row: row.email
            ).items()
        }
        assert sorted(result["email"].to_pylist()) == sorted(counts)
        for (canonical_email, email_count, txn_count), members in brute.group_by(
            collect_rows(result), lambda row: row[1:4]
        ).items():
            member_counts = {row[0]: counts[row[0]] for row in members}
            assert (email_count, txn_count, member_counts[canonical_email]) == (
                len(member_counts),
                sum(member_counts.values()),
                max(member_counts.values()),
            )

    @sample_data_only
    def test_merges_email_typos_but_not_distinct_users_sharing_a_phone(
        self, result, data
    ):
        canonical_emails = {row[0]: row[1] for row in collect_rows(result)}
        shared_phone_pairs = data.sql(
            """
            WITH contacts AS (SELECT DISTINCT email, phone_number FROM stored_transactions)
            SELECT a.email AS a, b.email AS b, damerau_levenshtein(a.email, b.email) AS edits
            FROM contacts a JOIN contacts b USING (phone_number) WHERE a.email < b.email"""
        )
        assert (
            np.mean(
                [
                    canonical_emails[a] == canonical_emails[b]
                    for a, b, edits in shared_phone_pairs
                    if edits == 1
                ]
            )
            >= 0.95
        )
        assert (
            np.mean(
                [
                    canonical_emails[a] == canonical_emails[b]
                    for a, b, edits in shared_phone_pairs
                    if edits > 4
                ]
            )
            <= 0.01
        )
