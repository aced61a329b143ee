"""Reference SQL for the expected result of each load."""

from tillwatch.queries.cleaning_sql import RECORDS
from tillwatch.queries.workspace_sql import CLEAN_CTES, FIELDS

CSV_LOAD = f"""{RECORDS},
winners AS (
    SELECT file_id, {FIELDS} FROM checked_records JOIN preflight USING (file_id) WHERE valid AND loadable
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_id, line_no) = 1),
inserted AS (SELECT * FROM winners ANTI JOIN stored_transactions USING (transaction_id))"""

_STAGED_LOAD = f"""{CLEAN_CTES},
loads AS (SELECT load_id, NOT bool_or(faulty) AS loaded FROM checked GROUP BY load_id),
inserted AS (
    SELECT row_id, {FIELDS}
    FROM checked JOIN loads USING (load_id) ANTI JOIN stored_transactions USING (transaction_id)
    WHERE valid AND loaded
    QUALIFY row_id = min(row_id) OVER (PARTITION BY transaction_id))"""

_TABLE = (
    f"SELECT {FIELDS} FROM stored_transactions UNION ALL SELECT {FIELDS} FROM inserted"
)

TABLE_AFTER_CSV_LOAD = f"WITH {CSV_LOAD} {_TABLE}"

TABLE_AFTER_STAGED_LOAD = f"WITH {_STAGED_LOAD} {_TABLE}"

INITIAL_LOAD = f"""
WITH {CSV_LOAD}
SELECT (SELECT count(*) FROM preflight WHERE loadable) AS loaded_files,
    (SELECT count(*) FROM preflight WHERE NOT loadable) AS failed_files,
    count(*) AS total_rows, count(DISTINCT transaction_id) AS distinct_ids, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM winners"""

LEDGER = f"""
WITH {CSV_LOAD}
SELECT file_id, if(loadable, 'loaded', 'failed') AS outcome, records, count(transaction_id) AS inserted_rows
FROM preflight LEFT JOIN inserted USING (file_id)
GROUP BY ALL"""

LOAD_STAGED = f"""
WITH {_STAGED_LOAD}
SELECT load_id, loaded, count(*) AS staged_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (valid AND loaded AND inserted.transaction_id IS NULL) AS duplicate_rows,
    count(inserted.transaction_id) AS inserted_rows
FROM checked JOIN loads USING (load_id) LEFT JOIN inserted USING (row_id)
GROUP BY ALL"""

NEW_RECORDS = f"WITH {CLEAN_CTES} SELECT * FROM first_new"

VERSIONS_NOT_STORED = f"""
WITH {CLEAN_CTES}
SELECT {FIELDS}, row_id FROM clean ANTI JOIN stored_transactions USING (transaction_id)"""

UNLOADED_ROWS = f"""
WITH {_STAGED_LOAD}, target AS ({_TABLE})
SELECT row_id, load_id, transaction_id, if(valid, 'load_failed', 'invalid') AS cause
FROM checked ANTI JOIN target USING (transaction_id)"""
