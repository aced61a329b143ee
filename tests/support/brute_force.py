"""Brute-force reference implementations that compare all pairs."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import numpy as np

from tillwatch.functions.geodesy import geodesic_meters


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    """Group rows by a key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def filter_with_location(rows: Iterable) -> list:
    """Return the rows that have both coordinates."""
    return [row for row in rows if row.lat is not None and row.lon is not None]


def point(row) -> tuple[float, float]:
    """Return a row's coordinates, iteratively normalized to the valid range."""
    lat, lon = row.lat, row.lon
    while abs(lat) > 90:
        lat = (180 if lat > 0 else -180) - lat
    while abs(row.lon) > 180 and not -180 < lon <= 180:
        lon += -360 if lon > 0 else 360
    return float(lat), float(lon)


def cell(row) -> tuple[float, float]:
    """Return the center of a row's grid cell."""
    return tuple(round(degrees / 1.5) * 1.5 for degrees in point(row))


def distances(
    left_points: list[tuple[float, float]], right_points: list[tuple[float, float]]
) -> np.ndarray:
    """Return the pairwise distance matrix for two lists of points, in meters."""
    a = np.array(left_points).reshape(-1, 2)
    b = np.array(right_points).reshape(-1, 2)
    return geodesic_meters(
        *np.repeat(a, len(b), axis=0).T, *np.tile(b, (len(a), 1)).T
    ).reshape(len(a), len(b))


def build_user_histories(
    rows: Iterable,
) -> dict[str, tuple[list, np.ndarray, np.ndarray]]:
    """Return each user's time-ordered rows, distance matrix and mask of pairs where row i strictly precedes row j.

    Rows without a location or timestamp are excluded.
    """
    valid_rows = [row for row in filter_with_location(rows) if row.created_at]
    valid_rows.sort(key=lambda row: (row.created_at, row.transaction_id))
    histories = {}
    for email, user_rows in group_by(valid_rows, lambda row: row.email).items():
        points = [point(row) for row in user_rows]
        times = np.array([row.created_at for row in user_rows], "datetime64[us]")
        histories[email] = user_rows, distances(points, points), times[:, None] < times
    return histories


def compute_max_distances(rows: Iterable, beyond: float = 5000) -> dict[str, float]:
    """Return each user's maximum distance between rows with different timestamps, if it exceeds `beyond`."""
    max_distances = {
        email: meters[is_earlier].max(initial=-np.inf)
        for email, (_, meters, is_earlier) in build_user_histories(rows).items()
    }
    return {
        email: float(meters)
        for email, meters in max_distances.items()
        if meters > beyond
    }


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def find_dbscan_clusters(
    ids: list, points, radius_meters: float, min_neighbours: int
) -> list[tuple]:
    """Return (ID, is core, cluster label) for each point.

    The label is the smallest core ID in the point's own or adjacent clusters, or None for noise.
    """
    adjacency = distances(points, points) <= radius_meters
    is_core = adjacency.sum(axis=1) > min_neighbours
    clusters = find_connected_components(
        np.flatnonzero(is_core), np.argwhere(adjacency & is_core & is_core[:, None])
    )
    labels = {
        member: min(ids[j] for j in cluster) for member, cluster in clusters.items()
    }
    return [
        (
            point_id,
            bool(is_core[i]),
            min(
                (labels[j] for j in np.flatnonzero(adjacency[i] & is_core)),
                default=None,
            ),
        )
        for i, point_id in enumerate(ids)
    ]


def one_edit_apart(a: str, b: str) -> bool:
    """Check whether two strings have a Levenshtein distance of exactly one."""
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
