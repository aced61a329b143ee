"""Reference SQL for the lookups, run against the base table."""

from tillwatch.queries.loads_sql import CSV_LOAD
from tillwatch.queries.workspace_sql import FIELDS, PLACED_CTE

_CONDITIONS = {
    "created_at": "date_trunc('month', created_at) = DATE '2023-06-01'",
    "status": "status = 'Failed'",
    "agent_name": "agent_name = 'Quorvane Online Desk'",
    "lat_lon": "lat BETWEEN 15 AND 16.5 AND lon BETWEEN 76.5 AND 78",
    "status_created_at": "status = 'Success' AND created_at >= TIMESTAMP '2023-12-01'",
    "email": "email = 'walkin@counter.example'",
}

LOOKUP_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{lookup}' AS lookup, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM stored_transactions WHERE {condition}"""
    for lookup, condition in _CONDITIONS.items()
)

MATCHES_AFTER_EACH_LOAD = f"""
WITH {CSV_LOAD},
halves AS (SELECT file_id, ntile(2) OVER (ORDER BY file_id) AS added_in FROM preflight),
target AS (
    SELECT run::INTEGER AS run, {FIELDS}
    FROM (SELECT 0 AS added_in, {FIELDS} FROM stored_transactions
        UNION ALL SELECT added_in, {FIELDS} FROM inserted JOIN halves USING (file_id))
    JOIN range(1, 3) runs(run) ON added_in <= run)
""" + " UNION ALL ".join(
    f"SELECT run, '{lookup}' AS lookup, {FIELDS} FROM target WHERE {condition}"
    for lookup, condition in _CONDITIONS.items()
)

TRANSACTIONS_IN_BOX = f"""
WITH {PLACED_CTE}
SELECT {FIELDS} FROM placed WHERE point_lat BETWEEN 12 AND 21 AND point_lon BETWEEN 75 AND 81"""
