"""Tests for distance queries, validated against brute-force pairwise results."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows
from tillwatch.queries import agents, hotspots, loads_sql, streams, travel
from tillwatch.queries.workspace import AS_OF

TOLERANCE_METERS = 0.001


def failures(data) -> list:
    return [
        row for row in brute.filter_with_location(data.stored) if row.status == "Failed"
    ]


@pytest.mark.parametrize("query", [travel.distant_users])
def test_distant_users_are_sorted_by_distance_descending(result, data):
    assert_same_rows(
        result, brute.compute_max_distances(data.stored).items(), TOLERANCE_METERS
    )
    distances = result["max_distance_meters"].to_pylist()
    assert distances == sorted(distances, reverse=True)


@pytest.mark.parametrize("query", [travel.max_distance_per_user])
def test_max_distance_includes_stationary_users(result, data):
    assert_same_rows(
        result,
        brute.compute_max_distances(data.stored, beyond=-1).items(),
        TOLERANCE_METERS,
    )


@pytest.mark.parametrize("query", [streams.stream_distant_users])
def test_streaming_distant_users_match_batch_report(result, data):
    assert_same_rows(
        result, brute.compute_max_distances(data.stored).items(), TOLERANCE_METERS
    )


@pytest.mark.parametrize("query", [travel.distant_user_evidence])
def test_evidence_is_chronological_pair_at_max_distance(result, data):
    assert_same_rows(
        result.select([0, 1]),
        brute.compute_max_distances(data.stored).items(),
        TOLERANCE_METERS,
    )
    rows_by_id = {row.transaction_id: row for row in data.stored}
    for email, meters, earlier_id, later_id in collect_rows(result):
        earlier = rows_by_id[earlier_id]
        later = rows_by_id[later_id]
        assert earlier.email == later.email == email
        assert earlier.created_at < later.created_at
        assert brute.distances(
            [brute.point(earlier)], [brute.point(later)]
        ) == pytest.approx(meters, abs=TOLERANCE_METERS)


@pytest.mark.parametrize("query", [travel.approx_distant_users])
def test_estimated_distances_are_within_one_percent(result, data):
    estimates = {email: meters for email, meters, _ in collect_rows(result)}
    assert len(estimates) == result.num_rows
    assert estimates == pytest.approx(
        brute.compute_max_distances(data.stored, beyond=-1), rel=0.01
    )
    assert all(
        flagged == (meters > 5000) for _, meters, flagged in collect_rows(result)
    )


@pytest.mark.parametrize("query", [travel.refresh_distant_users])
def test_incremental_refresh_matches_full_recompute(result, data):
    old_distances = brute.compute_max_distances(data.stored)
    new_distances = brute.compute_max_distances(
        data.stored + data.sql(loads_sql.NEW_RECORDS)
    )
    expected = [
        (email, meters, old_distances.get(email), email not in old_distances)
        for email, meters in new_distances.items()
    ]
    assert_same_rows(result, expected, TOLERANCE_METERS)


@pytest.mark.parametrize("query", [travel.far_pair_counts])
def test_far_pair_counts_match_brute_force(result, data):
    expected = [
        (
            email,
            int(earlier_mask.sum()),
            int((meters[earlier_mask] > 5000).sum()),
            float((meters[earlier_mask] > 5000).mean()),
        )
        for email, (_, meters, earlier_mask) in brute.build_user_histories(
            data.stored
        ).items()
        if earlier_mask.any()
    ]
    assert_same_rows(result, expected)


def compute_expected_hops(data):
    for email, (rows, meters, _) in brute.build_user_histories(data.stored).items():
        yield rows[0].transaction_id, email, None, None, None
        for i, (previous, row) in enumerate(zip(rows, rows[1:])):
            elapsed_micros = (row.created_at - previous.created_at) // timedelta(
                microseconds=1
            )
            yield row.transaction_id, email, previous.transaction_id, elapsed_micros, float(
                meters[i, i + 1]
            )


@pytest.mark.parametrize("query", [travel.geodesic_hops])
def test_geodesic_hops_match_brute_force(result, data):
    assert_same_rows(result, compute_expected_hops(data), TOLERANCE_METERS)


@pytest.mark.parametrize("query", [travel.impossible_travel])
def test_impossible_travel_matches_brute_force(result, data):
    hops = [
        (*ids, meters, meters * 3.6e6 / micros if micros else None)
        for *ids, micros, meters in compute_expected_hops(data)
        if meters
    ]
    assert_same_rows(
        result,
        [hop for hop in hops if hop[3] > 5000 and (hop[4] is None or hop[4] > 900)],
        TOLERANCE_METERS,
    )


@pytest.mark.parametrize("query", [travel.unknown_locations])
def test_unknown_locations_match_brute_force(result, data):
    expected = [
        (row.transaction_id, email, float(min_distance))
        for email, (rows, meters, earlier_mask) in brute.build_user_histories(
            data.stored
        ).items()
        for row, min_distance in zip(
            rows, np.where(earlier_mask, meters, np.inf).min(axis=0)
        )
        if 5000 < min_distance < np.inf
    ]
    assert_same_rows(result, expected, TOLERANCE_METERS)


@pytest.mark.parametrize("query", [travel.user_home_locations])
def test_home_location_minimises_mean_distance_within_one_percent(result, data):
    rows_by_user = brute.group_by(
        brute.filter_with_location(data.stored), lambda row: row.email
    )
    assert_same_rows(
        result.select([0, 1]),
        [(email, len(rows)) for email, rows in rows_by_user.items()],
    )
    rng = np.random.default_rng(0)
    for email, _, lat, lon, mean_distance in collect_rows(result):
        assert abs(lat) <= 90 and abs(lon) <= 180
        points = [brute.point(row) for row in rows_by_user[email]]
        perturbed = (lat, lon) + rng.normal(size=(60, 2)) * np.geomspace(1e-5, 90, 60)[
            :, None
        ]
        candidates = points[:60] + [
            (np.clip(raw_lat, -90, 90), (raw_lon + 180) % 360 - 180)
            for raw_lat, raw_lon in perturbed
        ]
        home_mean, *candidate_means = brute.distances(
            [(lat, lon), *candidates], points
        ).mean(axis=1)
        assert mean_distance == pytest.approx(home_mean, abs=TOLERANCE_METERS)
        assert mean_distance <= min(candidate_means) * 1.01 + 1


@pytest.mark.parametrize("case", ["sample"])
@pytest.mark.parametrize("query", [travel.swapped_coordinates])
def test_flags_rows_whose_swapped_coordinates_are_near_most_user_locations(
    result, data
):
    flagged_ids = set(result["transaction_id"].to_pylist())
    expected_ids = set()
    for rows in brute.group_by(
        brute.filter_with_location(data.stored), lambda row: row.email
    ).values():
        swapped_points = [
            brute.point(row._replace(lat=row.lon, lon=row.lat)) for row in rows
        ]
        points = list(map(brute.point, rows))
        meters = brute.distances(swapped_points, points)
        swapped_mask = ((meters < 20_000).mean(axis=1) > 0.5) & (
            meters.diagonal() > 600_000
        )
        expected_ids |= {
            row.transaction_id
            for row, is_swapped in zip(rows, swapped_mask)
            if is_swapped
        }
    assert expected_ids and expected_ids <= flagged_ids
    # Towns in the sample data have lat < lon, so swapped rows have lat > lon.
    assert all(lat > lon for _, _, lat, lon, *_ in collect_rows(result))


@pytest.mark.parametrize("query", [travel.co_located_users])
def test_co_located_users_match_brute_force(result, data):
    rows = sorted(
        (row for row in brute.filter_with_location(data.stored) if row.created_at),
        key=lambda row: row.created_at,
    )
    timestamps = np.array([row.created_at for row in rows], "datetime64[us]")
    window_ends = np.searchsorted(
        timestamps, timestamps + np.timedelta64(10, "m"), side="right"
    )
    co_located_pairs = [
        (row, other)
        for i, row in enumerate(rows)
        if (
            candidates := [
                other for other in rows[i : window_ends[i]] if other.email != row.email
            ]
        )
        for other, meters in zip(
            candidates,
            brute.distances([brute.point(row)], list(map(brute.point, candidates)))[0],
        )
        if meters <= 100
    ]
    expected = [
        (
            *emails,
            len(pairs),
            min(a.created_at for a, _ in pairs),
            max(b.created_at for _, b in pairs),
        )
        for emails, pairs in brute.group_by(
            co_located_pairs, lambda pair: tuple(sorted(row.email for row in pair))
        ).items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [hotspots.failure_clusters])
def test_failure_clusters_match_brute_force(result, data):
    ids = [row.transaction_id for row in failures(data)]
    points = list(map(brute.point, failures(data)))
    assert_same_rows(
        result, brute.find_dbscan_clusters(ids, points, 5000, min_neighbours=2)
    )


@pytest.mark.parametrize("query", [hotspots.area_activity])
def test_area_activity_matches_brute_force(result, data):
    rows = brute.filter_with_location(data.stored)
    points = list(map(brute.point, rows))
    expected = []
    for area in data.sql("FROM watch_areas"):
        has_geometry = None not in (area.lat, area.lon, area.radius_meters)
        distances = (
            brute.distances([brute.point(area)], points)[0] if has_geometry else []
        )
        area_rows = [
            row for row, meters in zip(rows, distances) if meters <= area.radius_meters
        ]
        successful_amount = sum(
            (row.amount or 0 for row in area_rows if row.status == "Success"),
            Decimal("0.00"),
        )
        failed_count = sum(row.status == "Failed" for row in area_rows)
        expected.append(
            (
                area.area_id,
                len(area_rows),
                failed_count,
                len({row.email for row in area_rows}),
                successful_amount,
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [hotspots.nearest_failures])
def test_nearest_failures_match_brute_force(result, data):
    ids = [row.transaction_id for row in failures(data)]
    points = list(map(brute.point, failures(data)))
    rows_by_area = brute.group_by(sorted(collect_rows(result)), lambda row: row[0])
    areas = brute.filter_with_location(data.sql("FROM watch_areas"))
    assert set(rows_by_area) == {area.area_id for area in areas}
    for area in areas:
        expected_distances = dict(
            zip(ids, brute.distances([brute.point(area)], points)[0])
        )
        _, ranks, nearest_ids, meters = zip(*rows_by_area[area.area_id])
        assert ranks == tuple(range(1, 11))
        assert len(set(nearest_ids)) == 10
        assert meters == pytest.approx(
            sorted(expected_distances.values())[:10], abs=TOLERANCE_METERS
        )
        assert meters == pytest.approx(
            [expected_distances[txn_id] for txn_id in nearest_ids], abs=TOLERANCE_METERS
        )


@pytest.mark.parametrize("query", [agents.agent_scorecard])
def test_agent_scorecard_matches_brute_force(result, data):
    distant_users = brute.compute_max_distances(data.stored)
    hotspot_cells = {
        cell
        for cell, count in Counter(map(brute.cell, failures(data))).items()
        if count > 2
    }
    expected = []
    for agent, rows in brute.group_by(data.stored, lambda row: row.agent_name).items():
        failed_rows = [row for row in rows if row.status == "Failed"]
        users = {row.email for row in rows}
        recent_rows = [
            row
            for row in rows
            if row.created_at and row.created_at >= AS_OF - timedelta(days=365)
        ]
        amounts = [
            row.amount
            for row in recent_rows
            if row.status == "Success" and row.amount is not None
        ]
        agent_hotspots = hotspot_cells.intersection(
            map(brute.cell, brute.filter_with_location(failed_rows))
        )
        counts = map(
            len,
            (rows, failed_rows, users, users & distant_users.keys(), agent_hotspots),
        )
        expected.append((agent, *counts, sum(amounts) if amounts else None))
    assert_same_rows(result, expected)


def pad_to_union_schema(
    distant_users, failure_hotspots, top_agents
) -> dict[str, list[tuple]]:
    return {
        "distant_users": [(*row, *[None] * 5) for row in distant_users],
        "failure_hotspots": [
            (None, None, *row, None, None) for row in failure_hotspots
        ],
        "top_agents": [(*[None] * 5, *row) for row in top_agents],
    }
