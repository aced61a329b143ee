"""Reference SQL for the cleaning queries."""

from tillwatch import schema
from tillwatch.queries.workspace_sql import CLEAN_CTES, FIELDS, checked

_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(schema.FIELDS))


def _unquote_field(name: str) -> str:
    return f"""CASE WHEN parts.{name} LIKE '"%' THEN replace(parts.{name}[2:-2], '""', '"')
        ELSE nullif(parts.{name}, '') END AS {name}"""


def _typed(name: str) -> str:
    if max_length := schema.MAX_TEXT_LENGTHS.get(name):
        return f"CASE WHEN trim(substr({name}, {max_length + 1}), ' ') = '' THEN substr({name}, 1, {max_length}) END"
    return rf"""CASE WHEN regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(try_cast({name} AS DECIMAL(38, 20)) AS {schema.STAGED_SCHEMA[name].dataType.simpleString()}) END"""


def _name_if_cast_fails(name: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL AND {_typed(name)} IS NULL THEN '{name}' END"


RECORDS = rf"""
scanned AS (
    SELECT file_id, line_no, malformed, {", ".join(map(_unquote_field, schema.FIELDS))}
    FROM (
        SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS record,
            NOT regexp_full_match(record, '{_RECORD_PATTERN}') AS malformed,
            regexp_extract(record, '^{_RECORD_PATTERN}$', {list(schema.FIELDS)}) AS parts
        FROM csv_lines WHERE line_no <> 1)),
typed AS (
    SELECT file_id, line_no, {", ".join(f"{_typed(name)} AS {name}" for name in schema.FIELDS)},
        nullif(concat_ws(',', {", ".join(map(_name_if_cast_fails, schema.FIELDS))}), '') AS bad_columns
    FROM scanned WHERE NOT malformed),
checked_records AS {checked("typed WHERE bad_columns IS NULL")},
preflight AS (
    SELECT file_id, count(malformed) AS records, count(*) FILTER (malformed) AS malformed_records,
        count(typed.bad_columns) AS mistyped_records, count(*) FILTER (valid) AS valid_records,
        count(*) FILTER (valid AND checked_records.transaction_id IS NULL) AS missing_ids,
        count(*) FILTER (valid AND unreadable) AS bad_times,
        malformed_records + mistyped_records + missing_ids + bad_times = 0 AS loadable
    FROM csv_lines
    LEFT JOIN scanned USING (file_id, line_no)
    LEFT JOIN typed USING (file_id, line_no)
    LEFT JOIN checked_records USING (file_id, line_no)
    GROUP BY file_id)"""

CSV_SCAN = f"WITH {RECORDS} SELECT * FROM scanned"

TYPED_STAGING = f"WITH {RECORDS} SELECT * FROM typed"

CSV_PREFLIGHT = f"WITH {RECORDS} SELECT * FROM preflight"

CSV_FAULTS = f"""
WITH {RECORDS}
SELECT file_id, line_no, 'malformed record' AS fault FROM scanned WHERE malformed
UNION ALL SELECT file_id, line_no, 'bad value in ' || bad_columns FROM typed WHERE bad_columns IS NOT NULL
UNION ALL SELECT file_id, line_no, if(transaction_id IS NULL, 'no transaction id', 'unreadable time')
FROM checked_records WHERE faulty"""

NORMALIZE_PHONE = f"WITH {CLEAN_CTES} SELECT row_id, phone_number, valid_phone AS is_valid FROM checked"

NORMALIZE_EMAIL = (
    f"WITH {CLEAN_CTES} SELECT row_id, email, valid_email AS is_valid FROM checked"
)

PARSE_TIMESTAMPS = (
    f"WITH {CLEAN_CTES} SELECT row_id, created_at, updated_at, unreadable FROM checked"
)

VALID_RECORDS = f"""
WITH {CLEAN_CTES}
SELECT row_id, {FIELDS}
FROM (SELECT * EXCLUDE (email, phone_number) FROM staging_transactions)
JOIN (SELECT row_id, email, phone_number FROM checked WHERE valid) USING (row_id)"""

STAGED_PREFLIGHT = f"""
WITH {CLEAN_CTES}
SELECT load_id, count(*) AS staged_rows, count(*) FILTER (valid) AS valid_rows,
    count(*) FILTER (valid AND transaction_id IS NULL) AS missing_ids,
    count(*) FILTER (valid AND unreadable) AS bad_times, missing_ids + bad_times = 0 AS loadable
FROM checked
GROUP BY load_id"""

CLEAN_RECORDS = f"WITH {CLEAN_CTES} SELECT row_id, {FIELDS} FROM clean"
