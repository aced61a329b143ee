"""Tests for the edge cases and query plans of the three fraud reports."""

import re
from datetime import datetime, timedelta

import pytest

from tests.support.build import stored
from tests.support.compare import (
    assert_same_rows,
    get_sorted_values,
    executed_plan,
    collect_rows,
)
from tillwatch.plans import reports, travel

AS_OF = datetime(2024, 1, 31)
YEAR_BEFORE = datetime(2023, 1, 31)


def visits(email: str, *locations: tuple, **fields) -> list[dict]:
    return [
        {"email": email, "lat": lat, "lon": lon, **fields} for lat, lon in locations
    ]


def test_distant_users_pairs_all_distinct_timestamps_and_uses_ellipsoidal_distance(
    spark,
):
    df = stored(
        spark,
        *visits("small steps", (12, 77), (12.023, 77), (12.046, 77)),
        *visits("far only on a sphere", (12, 77), (12.045, 77)),
        *visits("near only on a sphere", (0, 0), (0, 0.04494)),
        *visits("date line", (0, 179.99), (0, -179.99)),
        *visits("opposite", (0, 0), (0, 180)),
        *visits("same time", (0, 0), (50, 50), created_at=AS_OF),
        *visits("no time", (0, 0), (50, 50), created_at=None),
        *visits("half a place", (0, 0), (None, 50)),
        *visits("one row", (0, 0)),
    )
    emails, meters = zip(*collect_rows(reports.distant_users(df)))
    assert emails == ("opposite", "small steps", "near only on a sphere")
    assert meters == pytest.approx((20003931.459, 5088.634, 5002.698), abs=0.001)


def test_hotspots_need_more_failures_than_the_threshold(spark):
    locations = (
        [(12, 77)] * 2
        + [(95, 190)] * 3
        + [(None, 1), (1, None), (None, None), (None, 2)]
    )
    df = stored(
        spark,
        *visits("a", *locations, status="Failed"),
        *visits("a", *[(12, 77)] * 3, status="failed"),
    )
    assert collect_rows(reports.failure_hotspots(df)) == [
        (None, None, 4),
        (85.5, -169.5, 3),
    ]
    assert collect_rows(reports.failure_hotspots(df, threshold=1))[2:] == [
        (12, 76.5, 2)
    ]


def test_top_agents_includes_the_cutoff_and_sorts_null_totals_first(spark):
    df = stored(
        spark,
        {
            "agent_name": "too old",
            "created_at": YEAR_BEFORE - timedelta(microseconds=1),
        },
        {"agent_name": None, "created_at": YEAR_BEFORE},
        {"agent_name": "future", "created_at": AS_OF + timedelta(days=400)},
        {"agent_name": "", "amount": 25},
        {"agent_name": "", "amount": -15},
        {"agent_name": "no amounts", "amount": None},
        {"agent_name": "miswritten", "status": "Success "},
    )
    expected = [("no amounts", None), ("", 10), ("future", 10), (None, 10)]
    assert collect_rows(reports.top_agents(df, as_of=AS_OF)) == expected
    assert collect_rows(reports.top_agents(df, limit=2, as_of=AS_OF)) == expected[:2]


def test_top_agents_as_of_defaults_to_now(spark):
    ages = {"recent": 360, "old": 370}
    rows = [
        {"agent_name": name, "created_at": datetime.now() - timedelta(days)}
        for name, days in ages.items()
    ]
    assert get_sorted_values(
        reports.top_agents(stored(spark, *rows)), "agent_name"
    ) == ["recent"]


def test_grouped_reports_push_down_filters_and_avoid_python_udfs(spark, tmp_path):
    rows = [{"agent_name": f"Desk {i}"} for i in range(60)] + [{"status": "Failed"}] * 3
    stored(spark, *rows).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    agents_plan, hotspots_plan = map(
        executed_plan,
        (reports.top_agents(df, as_of=AS_OF), reports.failure_hotspots(df)),
    )
    assert (
        "TakeOrderedAndProject" in agents_plan
        and "EqualTo(status,Success), GreaterThanOrEqual(created_at" in agents_plan
    )
    assert "EqualTo(status,Failed)" in hotspots_plan
    assert re.findall(r"(\w+):(?:string|decimal)", hotspots_plan) == [
        "status",
        "lat",
        "lon",
    ]
    assert "Python" not in agents_plan + hotspots_plan


def test_incremental_refresh_recomputes_only_users_with_new_rows(spark, tmp_path):
    df = stored(
        spark, *visits("untouched", (0, 0), (0, 1)), *visits("touched", (0, 0), (1, 0))
    )
    report_table = travel.distant_users_table(spark, str(tmp_path))
    refreshed_df = travel.refresh_distant_users(
        report_table, df, added=df.where("transaction_id = 'T3'")
    )
    assert_same_rows(
        refreshed_df, [("touched", 110574.389, None, True)], tolerance=0.001
    )


def test_swapped_coordinates_flags_only_outliers_fixed_by_swapping_lat_and_lon(spark):
    home_locations = [(12, 95), (12.01, 95), (12, 95.01), (12.01, 95.01)]
    df = stored(
        spark,
        *visits("a", (95, 12), (51, 0), (95, None), *home_locations),
        *visits("on the diagonal", (40, 40), (40, 40), (40.1, 40)),
        *visits("one row", (95, 12)),
    )
    assert get_sorted_values(
        travel.detect_swapped_coordinates(df), "transaction_id"
    ) == ["T0"]
