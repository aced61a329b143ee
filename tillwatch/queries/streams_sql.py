"""Batch SQL that computes the expected final output of each streaming job."""

from tillwatch.queries.agents_sql import build_top_agents_sql
from tillwatch.queries.workspace_sql import CLEAN_CTES, FIELDS, placed

REJECTS_BY_LOAD = f"""
WITH {CLEAN_CTES}
SELECT load_id, count(*) FILTER (valid) AS accepted_rows,
    count(*) FILTER (valid_email AND NOT valid_phone) AS phone_rejects,
    count(*) FILTER (valid_phone AND NOT valid_email) AS email_rejects,
    count(*) FILTER (NOT valid_phone AND NOT valid_email) AS both_rejects
FROM checked
GROUP BY load_id"""

TABLE_AT_LATEST_VERSIONS = f"WITH {CLEAN_CTES} SELECT {FIELDS} FROM latest_wins"

DAILY_HOTSPOTS = f"""
WITH {CLEAN_CTES}
SELECT created_at::DATE AS day, grid_lat, grid_lon, count(DISTINCT transaction_id) AS failed_transaction_count
FROM {placed("clean")}
WHERE status = 'Failed' AND received_at <= created_at + INTERVAL 48 HOURS
GROUP BY ALL
HAVING failed_transaction_count > 2"""

TOP_AGENTS_AFTER_LOAD = f"""
WITH {CLEAN_CTES}, loaded AS (SELECT {FIELDS} FROM stored_transactions UNION ALL SELECT {FIELDS} FROM first_new)
{build_top_agents_sql("loaded")}"""

FAILURE_BURSTS = """
SELECT agent_name, window_start, count(*) AS failed_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS failed_amount
FROM (
    SELECT agent_name, amount,
        time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM stored_transactions WHERE status = 'Failed' AND created_at IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 2"""

USER_SESSIONS = """
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY email ORDER BY created_at) + INTERVAL 30 MINUTES AS opens
    FROM stored_transactions WHERE created_at IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY email ORDER BY created_at) AS session FROM marked)
SELECT email, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS transaction_count,
    count(*) FILTER (status = 'Failed') AS failed_count,
    coalesce(sum(amount) FILTER (status = 'Success'), 0)::DECIMAL(22, 2) AS success_amount
FROM numbered
GROUP BY email, session"""

FAILED_RETRIES = """
SELECT failure.transaction_id AS failed_id, retry.transaction_id AS retry_id,
    epoch_us(retry.created_at) - epoch_us(failure.created_at) AS wait_micros
FROM stored_transactions failure
LEFT JOIN stored_transactions retry
    ON retry.status = 'Success' AND retry.email = failure.email AND retry.phone_number = failure.phone_number
        AND retry.amount = failure.amount AND retry.created_at > failure.created_at
        AND retry.created_at <= failure.created_at + INTERVAL 15 MINUTES
WHERE failure.status = 'Failed' AND failure.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY failed_id ORDER BY retry.created_at, retry_id) = 1"""
