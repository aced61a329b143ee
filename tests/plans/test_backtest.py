"""Tests for backtesting thresholds against labels, with hand-computed expected counts."""

from tests.support.build import make_df, stored
from tests.support.compare import collect_rows
from tillwatch.plans.backtest import backtest_thresholds

LABEL_SCHEMA = "transaction_id string, label double"


def test_rules_flag_every_row_of_a_user_or_cell_above_the_threshold(spark):
    transactions_df = stored(
        spark,
        {"email": "11 km", "lat": 0, "lon": 0, "status": "Failed"},
        {"email": "11 km", "lat": 0, "lon": 0.1, "status": "Failed"},
        {"email": "11 km", "lat": None, "created_at": None},
        {"email": "at home", "lat": 0, "lon": 0},
        *[{"email": "nowhere", "lon": None, "status": "Failed"}] * 3,
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [("T0", 0.0), ("T2", 1.0), ("T3", 1.0), ("unknown", 1.0)]
    )
    actual = {
        (rule, threshold): metrics
        for rule, threshold, *metrics in collect_rows(
            backtest_thresholds(transactions_df, labels_df)
        )
    }
    assert len(actual) == 24
    assert (
        actual["distant_users", 2_500]
        == actual["distant_users", 10_000]
        == [3, 1, 1, 1, 0.5, 0.5]
    )
    assert (
        actual["distant_users", 20_000]
        == actual["distant_users", 5_120_000]
        == [0, 0, 0, 2, None, 0]
    )
    assert actual["failure_hotspots", 1] == [7, 2, 1, 0, 2 / 3, 1]
    assert actual["failure_hotspots", 2] == [4, 1, 0, 1, 1, 0.5]
    assert actual["failure_hotspots", 4] == [0, 0, 0, 2, None, 0]


def test_empty_input_returns_a_row_for_every_threshold(spark):
    actual = collect_rows(
        backtest_thresholds(stored(spark), make_df(spark, LABEL_SCHEMA, []))
    )
    assert [row[2:] for row in actual] == [(0, 0, 0, 0, None, None)] * 24
