"""Tests for model inputs, data leakage and behaviour on very small datasets."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support.build import make_df, stored
from tests.support.compare import assert_same_rows, get_sorted_values, collect_rows
from tillwatch.models import anomalies, linkage, scoring, zones
from tillwatch.models.features import build_payment_features

TRAINING_CUTOFF = datetime(2023, 9, 1)


def make_payments(count: int, **fields) -> list[dict]:
    """Generate hourly payments centred on the training cutoff, where large amounts tend to fail."""
    rng = random.Random(0)
    rows = []
    for hour in range(-count // 2, count // 2):
        amount = rng.choice([10, 9000])
        status = "Failed" if rng.random() < amount / 10_000 else "Success"
        rows.append(
            {
                "created_at": TRAINING_CUTOFF + timedelta(hours=hour),
                "amount": amount,
                "status": status,
                **fields,
            }
        )
    return rows


def test_features_do_not_leak_own_status_or_concurrent_and_future_payments(spark):
    *history, last = make_payments(20)
    original_df = stored(spark, *history, last | {"status": "Success"})
    modified_df = stored(
        spark,
        *history,
        last | {"status": "Failed"},
        last,
        last | {"created_at": datetime.max},
    )
    assert (
        build_payment_features(original_df)
        .drop("status")
        .exceptAll(build_payment_features(modified_df).drop("status"))
        .isEmpty()
    )


def test_saved_model_reproduces_scores_and_beats_constant_baseline(spark, tmp_path):
    payments_df = stored(spark, *make_payments(200))
    model_path = str(tmp_path / "model")
    result = scoring.predict_failure_probabilities(
        payments_df, TRAINING_CUTOFF, model_path
    )
    assert result.quality["log_loss"] < result.quality["constant_log_loss"]
    rescored_df = scoring.score(build_payment_features(payments_df), model_path).join(
        result.rows, "transaction_id", "left_semi"
    )
    assert_same_rows(rescored_df.select("transaction_id", "score"), result.rows)


def test_holdout_labels_do_not_leak_and_single_class_yields_constant_score(
    spark, tmp_path
):
    payments = make_payments(40)
    review_rows = [
        (i, f"T{i}", None, i >= 20 and payment["amount"] > 10)
        for i, payment in enumerate(payments)
    ]
    schema = "review_id long, transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean"
    reviews_df = make_df(spark, schema, review_rows)
    result = scoring.predict_fraud_scores(
        stored(spark, *payments), reviews_df, TRAINING_CUTOFF, str(tmp_path / "model")
    )
    assert get_sorted_values(result.rows, "fraud_score") == [0.5] * 20
    assert result.quality == {"area_under_roc": 0.5}


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        ([(5, 180), (5, -180)], 1),
        ([(0, 0), (0, 180), (0, 0)], 2),
        ([(12, f"77.0000{step:02d}") for step in range(25)], 20),
    ],
)
def test_zone_count_is_min_of_twenty_and_distinct_points(
    spark, tmp_path, places, expected
):
    payments_df = stored(spark, *[{"lat": lat, "lon": lon} for lat, lon in places])
    centroid_table = zones.zone_table(spark, str(tmp_path))
    zones.fit_zones(payments_df, centroid_table)
    zone_ids = get_sorted_values(
        zones.assign_zones(payments_df, centroid_table), "zone"
    )
    assert (len(zone_ids), len(set(zone_ids)), centroid_table.read().count()) == (
        len(places),
        expected,
        expected,
    )


def test_anomalous_user_ranks_first_with_expected_main_signal(spark):
    rng = random.Random(0)
    normal_payments = [
        {
            "email": f"user{user_id}",
            "amount": rng.randrange(50, 500),
            "created_at": TRAINING_CUTOFF + timedelta(hours=12),
        }
        for user_id in range(80)
        for _ in range(rng.randrange(3, 9))
    ]
    night_payments = [
        {"email": "owl", "amount": 200 + 40 * step, "created_at": TRAINING_CUTOFF}
        for step in range(5)
    ]
    ranked_df = anomalies.compute_anomaly_scores(
        stored(spark, *normal_payments, *night_payments)
    )
    assert collect_rows(
        ranked_df.where("position = 1").select("email", "main_signal")
    ) == [("owl", "night_hours")]


def test_identity_resolution_requires_similar_email_and_shared_attributes(spark):
    def make_user(email: str, profile_id: int) -> dict:
        return {
            "email": email,
            "phone_number": f"9{profile_id:09d}",
            "agent_name": f"Desk {profile_id}",
            "lat": profile_id,
        }

    rng = random.Random(0)
    unrelated_users = [
        make_user(f"{rng.getrandbits(60):x}@x.example", profile_id)
        for profile_id in range(10, 70)
    ]
    email_variants = [
        "asha.rao@x.example",
        "asha.roa@x.example",
        "asha.ra@x.example",
        "asharao@other.example",
    ]
    partial_matches = [
        make_user("vikram@x.example", 1),
        make_user("usha.rao@x.example", 2),
    ]
    payments_df = stored(
        spark,
        *unrelated_users,
        *partial_matches,
        *[make_user(email, 1) for email in [email_variants[0], *email_variants]],
    )
    linked_df = linkage.resolve_identities(payments_df).where("person_emails > 1")
    assert_same_rows(
        linked_df.select("email", "person_id"),
        [(email, email_variants[0]) for email in email_variants],
    )
