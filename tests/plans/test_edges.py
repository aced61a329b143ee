"""Hand-computed edge cases for the follow-up reports: boundaries, ties, nulls and the date line."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.build import make_df, staged, stored
from tests.support.compare import assert_same_rows
from tillwatch.plans import agents, behaviour, hotspots, quality, versions
from tillwatch.plans.validation import get_clean_rows

MONDAY = datetime(2024, 1, 1)
AS_OF = datetime(2024, 1, 31)
ONE_MICROSECOND = timedelta(microseconds=1)


def on(days: float, **fields) -> dict:
    return {"created_at": MONDAY + timedelta(days), **fields}


def day(days: int) -> date:
    return (MONDAY + timedelta(days)).date()


def failures(count: int, **fields) -> list[dict]:
    return [{"status": "Failed", **fields}] * count


def test_surge_must_exceed_three_times_the_28_day_mean(spark):
    df = stored(
        spark,
        *failures(28, lat=0, **on(-28)),
        *failures(3, lat=0, **on(0)),
        *failures(27, lat=3, **on(-28)),
        *failures(1, lat=3, **on(-29)),
        *failures(3, lat=3, **on(0)),
        *failures(2, lat=6, **on(0)),
        *failures(3, lat=None, **on(0)),
    )
    expected = [
        (0.0, 76.5, day(-28), 28, 0),
        (3.0, 76.5, day(-28), 27, 1),
        (3.0, 76.5, day(0), 3, 27),
    ]
    assert_same_rows(hotspots.detect_failure_surges(df), expected)


def test_hotspot_agent_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    tied_rows = [
        row
        for name in ("a", None, "B", "z", "z")
        for row in failures(1, agent_name=name)
    ]
    df = stored(
        spark, *tied_rows, *failures(2, lat=30), *failures(3, lat=None, agent_name=None)
    )
    expected = [
        (12.0, 76.5, 1, "z", 2, 0.4),
        (12.0, 76.5, 2, "B", 1, 0.2),
        (12.0, 76.5, 3, "a", 1, 0.2),
    ]
    assert_same_rows(
        hotspots.rank_hotspot_agents(df), [*expected, (None, None, 1, None, 3, 1.0)]
    )


def test_regions_connect_cells_diagonally_and_across_the_date_line(spark):
    adjacent_cells = [(0.0, 178.5), (1.5, -180.0), (1.5, 180.0), (3.0, -178.5)]
    hotspot_rows = [
        row
        for lat, lon in [*adjacent_cells, (6, -178.5), (None, 0)]
        for row in failures(3, lat=lat, lon=lon)
    ]
    df = stored(spark, *hotspot_rows, *failures(2, lat=4.5, lon=-178.5))
    expected = [(*cell, 0.0, 178.5, 4, 12) for cell in adjacent_cells] + [
        (6.0, -178.5, 6.0, -178.5, 1, 3)
    ]
    assert_same_rows(hotspots.group_hotspots_into_regions(df), expected)


def test_failure_rates_snap_raw_points_to_each_grid_size_rounding_half_to_even(spark):
    location = {"lat": 0.75, "lon": 0}
    df = stored(
        spark,
        *failures(2, **location),
        {"lat": 0.76, "lon": 0},
        location | {"status": "Pending"},
        {"lat": None},
    )
    coarse_rates = [(1.5, 0.0, 0.0, 2, 2, 1, 1.0), (1.5, 1.5, 0.0, 1, 0, 0, 0.0)]
    fine_rates = [(size, 0.75, 0.0, 3, 2, 1, 2 / 3) for size in (0.375, 0.09375)]
    assert_same_rows(hotspots.compute_failure_rates(df), coarse_rates + fine_rates)


def test_weekly_ranking_starts_on_monday_and_keeps_previous_ranks_outside_top_50(spark):
    sunday_rows = [
        {"agent_name": f"{i:02}", "created_at": MONDAY - ONE_MICROSECOND}
        for i in range(50)
    ]
    later_rows = (
        on(0, agent_name=None),
        on(1, amount=None),
        on(7, agent_name="00", amount=-1),
    )
    df = stored(spark, *sunday_rows, on(-7, agent_name=None), *later_rows)
    expected = [(day(-7), i + 1, f"{i:02}", 10, None) for i in range(50)]
    expected += [(day(0), 1, None, 10, 51), (day(7), 1, "00", -1, None)]
    assert_same_rows(agents.rank_agents_weekly(df), expected)


def test_rolling_totals_use_7_and_365_calendar_day_windows(spark):
    amounts = {0: 1, 6: 10, 7: 100, 364: 1000, 365: None}
    df = stored(
        spark,
        *[on(days, amount=amount, agent_name=None) for days, amount in amounts.items()],
    )
    totals = {
        0: (1, 1, 1),
        6: (10, 11, 11),
        7: (100, 110, 111),
        364: (1000, 1000, 1111),
        365: (0, 1000, 1110),
    }
    assert_same_rows(
        agents.compute_rolling_totals(df),
        [(None, day(days), *sums) for days, sums in totals.items()],
    )


def test_outlier_must_be_strictly_outside_the_iqr_fence(spark):
    amounts = {
        "on the fence": [None, -1, 2, 3, 4, "10.00"],
        None: [None, -1, 2, 3, 4, "10.01"],
    }
    payments = [
        {"agent_name": name, "amount": amount}
        for name in amounts
        for amount in amounts[name]
    ]
    assert_same_rows(
        agents.find_amount_outliers(stored(spark, *payments)),
        [("T11", None, Decimal("10.01"), 2, 4)],
    )


def test_name_variants_differ_only_in_case_and_whitespace(spark):
    names = ["a b", "A B", "a\t\r\nb ", "a.b", "á b", "é", "É", "é", "", " ", None]
    df = stored(spark, *[{"agent_name": name} for name in names])
    expected = [(name, "A B", 1) for name in names[:3]] + [("é", "é", 2), ("É", "é", 1)]
    assert_same_rows(agents.find_name_variants(df), expected)


def test_streak_requires_three_failures_and_ends_on_any_other_status(spark):
    statuses = ["Failed"] * 2 + ["failed"] + ["Failed"] * 3 + [None] + ["Failed"] * 3
    df = stored(
        spark,
        *[on(i // 2, status=status, email="u") for i, status in enumerate(statuses)],
    )
    first_start, first_end, second_start, second_end = (
        MONDAY + timedelta(days) for days in (1, 2, 3, 4)
    )
    expected = [
        ("T3", "u", 3, first_start, first_end, "T6", None),
        ("T7", "u", 3, second_start, second_end, None, None),
    ]
    assert_same_rows(behaviour.find_failure_streaks(df), expected)


def test_double_charge_window_is_sixty_seconds_inclusive(spark):
    one_minute = timedelta(seconds=60)
    times = [
        MONDAY,
        MONDAY,
        MONDAY + one_minute,
        MONDAY + 2 * one_minute + ONE_MICROSECOND,
    ]
    payments = [
        {"created_at": time, "agent_name": None, "email": "u"} for time in times
    ]
    df = stored(spark, *payments, on(0, email="u"), on(0, amount=0), on(0, amount=0))
    assert_same_rows(
        behaviour.find_double_charges(df),
        [("T1", "T0", "u", 10, 0), ("T2", "T1", "u", 10, 60_000_000)],
    )


def test_status_history_prefers_stored_version_and_orders_late_arrivals_by_update_time(
    spark,
):
    updates = [
        (4, None),
        (0, "loses"),
        (3, None),
        (3, "loses"),
        (1, "Success"),
        (2, "Pending"),
    ]
    changes = [
        {"transaction_id": "T0", "updated_at": str(day(days)), "status": status}
        for days, status in updates
    ]
    clean_df = get_clean_rows(staged(spark, *changes, {"updated_at": None}))
    v2_start = MONDAY + timedelta(2)
    v3_start = MONDAY + timedelta(3)
    expected = [
        ("T0", 1, "Success", MONDAY, v2_start),
        ("T0", 2, "Pending", v2_start, v3_start),
        ("T0", 3, None, v3_start, None),
    ]
    assert_same_rows(
        versions.status_history(clean_df, stored(spark, {"updated_at": MONDAY})),
        expected,
    )


def test_version_conflicts_ignore_formatting_but_not_nulls(spark):
    duplicate = {
        "transaction_id": "S0",
        "email": " USER@x.example",
        "phone_number": "+91 98765 43210",
    }
    change = {
        "transaction_id": "T0",
        "created_at": "2024-01-02",
        "updated_at": "2024-01-02",
        "lat": None,
        "amount": 9,
    }
    clean_df = get_clean_rows(staged(spark, {}, duplicate, change, {}))
    expected = [("S0", 2, 1, None, False), ("T0", 2, 2, "amount,lat", True)]
    assert_same_rows(
        versions.find_version_conflicts(clean_df, stored(spark, {})), expected
    )


def test_keep_latest_policy_changes_totals_only_for_strictly_newer_versions(spark):
    changes = [
        {"transaction_id": "T0", "agent_name": None, "created_at": "2023-01-31"},
        {
            "transaction_id": "T1",
            "agent_name": "too old",
            "created_at": "2023-01-30T23:59:59.999999",
        },
        {"transaction_id": "T2", "agent_name": "tied", "updated_at": "2024-01-01"},
    ]
    stored_df = stored(spark, *[{"updated_at": MONDAY}] * 3)
    impact_df = versions.compare_dedup_policies(
        get_clean_rows(staged(spark, *changes)), stored_df, AS_OF
    )
    assert_same_rows(impact_df, [("Desk", 30, 10, -20), (None, 0, 10, 10)])


def test_duplicate_file_requires_same_records_in_same_order(spark):
    files = {
        1: ["head", "a", "b"],
        2: ["other", "a\r", "b\r"],
        3: ["a", "b", "a"],
        4: ["", "A", "c", "c"],
    }
    files |= {5: ["no records"], 6: ["no records"]}
    lines = [
        (file_id, *numbered_line)
        for file_id, texts in files.items()
        for numbered_line in enumerate(texts, start=1)
    ]
    actual_df = quality.detect_resent_files(
        make_df(spark, "file_id long, line_no long, line string", lines)
    )
    expected = [
        (1, 2, 0, None),
        (2, 2, 2, 1),
        (3, 2, 2, None),
        (4, 3, 0, None),
        (5, 0, 0, None),
        (6, 0, 0, None),
    ]
    assert_same_rows(actual_df, expected)


def test_lateness_counts_calendar_days(spark):
    times = [
        "2024-01-02T23:59:59.999999",
        "2024-01-02",
        "2024-01-03T23:00:00",
        "2024-01-04",
        "soon",
        None,
    ]
    staged_df = staged(
        spark,
        *[{"created_at": time, "load_id": min(i, 1)} for i, time in enumerate(times)],
    )
    expected = [(-1, 1, 1, 0.25), (0, 1, 1, 0.5), (1, 2, 2, 1.0), (None, 2, 1, None)]
    assert_same_rows(quality.compute_arrival_lateness(staged_df), expected)


def test_quality_checks_accept_boundary_values_and_flag_invalid_values(spark):
    invalid_rows = {
        "missing_agent": {"agent_name": ""},
        "missing_amount": {"amount": None},
        "negative_amount": {"amount": "-0.01"},
        "miswritten_status": {"status": " FAILED"},
        "missing_time": {"created_at": None},
        "future_time": {"created_at": AS_OF + ONE_MICROSECOND, "updated_at": None},
        "updated_before_created": {
            "created_at": AS_OF,
            "updated_at": AS_OF - ONE_MICROSECOND,
        },
        "zero_location": {"lat": 0, "lon": 0},
        "location_out_of_range": {"lat": "90.000001", "lon": None},
    }
    valid_row = {
        "agent_name": " ",
        "amount": 0,
        "status": None,
        "created_at": AS_OF,
        "updated_at": AS_OF,
    }
    df = stored(
        spark, *invalid_rows.values(), valid_row, {"lat": -90, "lon": 180}, {"lat": 0}
    )
    expected = [(f"T{i}", problem) for i, problem in enumerate(invalid_rows)]
    assert_same_rows(
        quality.find_value_problems(df, AS_OF), [*expected, ("T8", "missing_location")]
    )
