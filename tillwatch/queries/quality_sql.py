"""SQL equivalents of the data quality checks."""

from tillwatch import schema
from tillwatch.queries.workspace_sql import CLEAN_CTES

LOAD_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) - count(transaction_id) AS null_ids,
        count(DISTINCT transaction_id) AS distinct_ids,
        count(DISTINCT transaction_id) FILTER (copies > 1) AS repeated_ids,
        count(DISTINCT transaction_id) FILTER (transaction_id IN (SELECT transaction_id FROM stored_transactions))
            AS stored_ids
    FROM (SELECT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS copies FROM {table})"""
    for table in ("stored_transactions", "staging_transactions", "error_transactions")
)

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
        coalesce(max(copies), 0) AS top_count, min(width)::INTEGER AS min_length, max(width)::INTEGER AS max_length
    FROM (
        SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS copies,
            {f"length({name})" if name in schema.MAX_TEXT_LENGTHS else "NULL"} AS width
        FROM staging_transactions)""" for name in schema.FIELDS)

HEAVY_HITTERS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS value, count(*) AS approx_count
    FROM staging_transactions
    WHERE {name} IS NOT NULL
    GROUP BY {name}
    HAVING count(*) * 500 > (SELECT count(*) FROM staging_transactions)"""
    for name in ("transaction_id", "agent_name", "email", "phone_number")
)

STORED_VALUE_CHECKS = " UNION ALL ".join(
    f"SELECT transaction_id, '{problem}' AS problem FROM stored_transactions WHERE {condition}"
    for problem, condition in {
        "missing_agent": "coalesce(agent_name, '') = ''",
        "missing_amount": "amount IS NULL",
        "negative_amount": "amount < 0",
        "miswritten_status": """status NOT IN ('Success', 'Failed')
            AND translate(trim(status, ' '), 'SUCEFAILD', 'sucefaild') IN ('success', 'failed')""",
        "missing_time": "created_at IS NULL",
        "future_time": "created_at > TIMESTAMP '2024-01-31'",
        "updated_before_created": "updated_at < created_at",
        "missing_location": "lat IS NULL OR lon IS NULL",
        "zero_location": "lat = 0 AND lon = 0",
        "location_out_of_range": "lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180",
    }.items()
)

ARRIVAL_LATENESS = f"""
WITH {CLEAN_CTES},
delays AS (SELECT load_id, (received_at::DATE - created_at::DATE)::INTEGER AS days_late FROM checked)
SELECT days_late, count(*) AS row_count, count(DISTINCT load_id) AS load_count,
    (SELECT nullif(count(*), 0) FROM delays sooner WHERE sooner.days_late <= delays.days_late)
        / (SELECT count(days_late) FROM delays) AS cumulative_share
FROM delays
GROUP BY days_late"""

RESENT_FILES = r"""
WITH texts AS (
    SELECT file_id, line_no, if(line_no <> 1, regexp_replace(line, '\r$', ''), NULL) AS record FROM csv_lines),
marked AS (SELECT *, file_id > min(file_id) OVER (PARTITION BY record) AS seen FROM texts),
files AS (
    SELECT file_id, count(record) AS records, count(record) FILTER (seen) AS seen_records,
        list(record ORDER BY line_no) FILTER (line_no <> 1) AS body
    FROM marked GROUP BY file_id)
SELECT file_id, records, seen_records,
    if(records > 0, nullif(min(file_id) OVER (PARTITION BY body), file_id), NULL) AS copy_of
FROM files"""
