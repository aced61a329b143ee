"""SQL equivalents of the queries on transaction versions."""

from tillwatch import schema
from tillwatch.queries.workspace_sql import CLEAN_CTES, SUCCESS_IN_YEAR_FILTER, FIELDS

_DIFFERING_FIELDS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in schema.FIELDS[1:]
)

DEDUP_FIRST = f"""
WITH {CLEAN_CTES}
SELECT {FIELDS}, row_id, count(*) OVER (PARTITION BY transaction_id) - 1 AS skipped_copies
FROM clean
QUALIFY row_id = min(row_id) OVER (PARTITION BY transaction_id)"""

DEDUP_LATEST = f"""
WITH {CLEAN_CTES}
SELECT {FIELDS}, row_id, count(*) OVER (PARTITION BY transaction_id) AS versions
FROM clean
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, row_id) = 1"""

UPSERT_LATEST = f"""
WITH {CLEAN_CTES}
SELECT {FIELDS},
    CASE WHEN row_id IS NULL THEN 'kept'
        WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM latest_wins"""

AGENT_DAILY_TOTALS = f"""
WITH {CLEAN_CTES}
SELECT agent_name, created_at::DATE AS day, count(*) AS success_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS success_amount
FROM latest_wins
WHERE status = 'Success' AND created_at IS NOT NULL
GROUP BY ALL"""

STATUS_HISTORY = f"""
WITH {CLEAN_CTES},
versions AS (
    SELECT * FROM pooled WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY row_id NULLS FIRST) = 1),
changes AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY transaction_id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history)
SELECT transaction_id, (row_number() OVER history)::INTEGER AS version, status, updated_at AS valid_from,
    lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY transaction_id ORDER BY updated_at)"""

DUPLICATE_CONFLICTS = f"""
WITH {CLEAN_CTES}
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ({FIELDS})) AS distinct_versions,
    nullif(concat_ws(',', {_DIFFERING_FIELDS_SQL}), '') AS differing_columns, bool_or(row_id IS NULL) AS is_stored
FROM pooled
GROUP BY transaction_id
HAVING count(*) > 1"""

DEDUP_POLICY_IMPACT = f"""
WITH {CLEAN_CTES},
both_tables AS (
    SELECT 'first' AS winner, {FIELDS} FROM stored_transactions
    UNION ALL SELECT 'first', {FIELDS} FROM first_new
    UNION ALL SELECT 'latest', {FIELDS} FROM latest_wins)
SELECT agent_name,
    coalesce(sum(amount) FILTER (winner = 'first'), 0)::DECIMAL(22, 2) AS first_total,
    coalesce(sum(amount) FILTER (winner = 'latest'), 0)::DECIMAL(22, 2) AS latest_total,
    (latest_total - first_total)::DECIMAL(23, 2) AS difference
FROM both_tables
WHERE {SUCCESS_IN_YEAR_FILTER}
GROUP BY agent_name
HAVING difference <> 0"""
