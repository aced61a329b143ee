"""Tests that queries handle empty input tables without errors."""

import pytest

from tests.support.compare import collect_rows
from tillwatch.queries import (
    agents,
    hotspots,
    identities,
    layouts,
    models,
    quality,
    streams,
    travel,
)

pytestmark = pytest.mark.parametrize("case", ["empty"])


@pytest.mark.parametrize(
    "query",
    [
        travel.far_pair_counts,
        travel.unknown_locations,
        travel.user_home_locations,
        hotspots.failure_clusters,
        hotspots.nearest_failures,
        agents.approx_agent_overlap,
        identities.identity_rings,
        quality.approx_heavy_hitters,
        streams.stream_ingest,
        streams.stream_top_agents,
        models.fraud_scores,
        models.location_zones,
        models.user_anomaly_scores,
        models.resolve_user_identities,
    ],
)
def test_eager_queries_return_no_rows(result):
    assert result.num_rows == 0


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (quality.load_audit, 3),
        (quality.column_profile, 10),
        (layouts.clustered_layout, 6),
    ],
)
def test_fixed_size_results_have_zero_counts(result, size):
    assert result.num_rows == size
    assert all(row[1] == 0 and not any(row[1:]) for row in collect_rows(result))
