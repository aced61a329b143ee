"""Reference SQL for the grid cell queries. Distance-based queries are tested by brute force instead."""

from tillwatch.queries.workspace_sql import PLACED_CTE, snap_to_grid_sql

_HOTSPOTS = f"""{PLACED_CTE},
hotspots AS (
    SELECT grid_lat, grid_lon, count(*) AS failed_transaction_count
    FROM placed WHERE status = 'Failed' GROUP BY ALL HAVING count(*) > 2)"""

FAILURE_HOTSPOTS = f"WITH {_HOTSPOTS} SELECT * FROM hotspots"

FAILURES_PER_CELL = f"""
WITH {PLACED_CTE}
SELECT grid_lat, grid_lon, count(*) AS failed_transaction_count FROM placed WHERE status = 'Failed' GROUP BY ALL"""

SNAP_TO_GRID = f"WITH {PLACED_CTE} SELECT transaction_id, point_lat, point_lon, grid_lat, grid_lon FROM placed"

CELL_FAILURE_RATES = f"""
WITH {PLACED_CTE},
zoomed AS (
    SELECT status, email, point_lat, point_lon, unnest([1.5, 0.375, 0.09375])::DOUBLE AS cell_size
    FROM placed WHERE status IN ('Success', 'Failed') AND point_lat IS NOT NULL)
SELECT cell_size, {snap_to_grid_sql("point_lat", "cell_size")} AS grid_lat, {snap_to_grid_sql("point_lon", "cell_size")} AS grid_lon,
    count(*) AS transaction_count, count(*) FILTER (status = 'Failed') AS failed_count,
    count(DISTINCT email) FILTER (status = 'Failed') AS failed_users, failed_count / transaction_count AS failure_rate
FROM zoomed
GROUP BY cell_size, grid_lat, grid_lon"""

HOTSPOT_SURGES = f"""
WITH {PLACED_CTE},
failures AS (
    SELECT grid_lat, grid_lon, created_at::DATE AS day FROM placed
    WHERE status = 'Failed' AND grid_lat IS NOT NULL AND created_at IS NOT NULL),
days AS (
    SELECT grid_lat, grid_lon, day, count(*) AS failed_count,
        (SELECT count(*) FROM failures earlier
            WHERE earlier.grid_lat = failures.grid_lat AND earlier.grid_lon = failures.grid_lon
                AND failures.day - earlier.day BETWEEN 1 AND 28) AS prior_count
    FROM failures GROUP BY grid_lat, grid_lon, day)
SELECT * FROM days WHERE failed_count > 2 AND 28 * failed_count > 3 * prior_count"""

HOTSPOT_AGENTS = f"""
WITH {PLACED_CTE},
counts AS (
    SELECT grid_lat, grid_lon, agent_name, count(*) AS failed_count FROM placed WHERE status = 'Failed' GROUP BY ALL)
SELECT grid_lat, grid_lon,
    (row_number() OVER (cell ORDER BY failed_count DESC, agent_name NULLS LAST))::INTEGER AS position,
    agent_name, failed_count, failed_count / sum(failed_count) OVER cell AS failure_share
FROM counts
WINDOW cell AS (PARTITION BY grid_lat, grid_lon)
QUALIFY position <= 3 AND sum(failed_count) OVER cell > 2"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {_HOTSPOTS},
reach (grid_lat, grid_lon, lat, lon, failures) AS (
    SELECT grid_lat, grid_lon, * FROM hotspots WHERE grid_lat IS NOT NULL
    UNION
    SELECT reach.grid_lat, reach.grid_lon, beside.*
    FROM reach JOIN hotspots beside
        ON abs(beside.grid_lat - lat) <= 1.5 AND 180 - abs(180 - abs(beside.grid_lon - lon)) <= 1.5)
SELECT grid_lat, grid_lon, min(lat) AS region_lat, first(lon ORDER BY lat, lon) AS region_lon,
    count(*) AS region_cells, sum(failures)::BIGINT AS region_failures
FROM reach
GROUP BY grid_lat, grid_lon"""
