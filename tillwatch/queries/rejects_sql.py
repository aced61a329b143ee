"""SQL equivalents of the queries on rejected rows."""

from tillwatch.queries.cleaning_sql import RECORDS
from tillwatch.queries.workspace_sql import CLEAN_CTES, FIELDS, checked

QUARANTINE_INVALID = f"""
WITH {CLEAN_CTES}
SELECT row_id, load_id, {FIELDS},
    CASE WHEN valid_email THEN 'phone' WHEN valid_phone THEN 'email' ELSE 'phone,email' END AS reject_reason
FROM staging_transactions JOIN (SELECT row_id, valid_phone, valid_email FROM checked WHERE NOT valid) USING (row_id)"""

REJECTED_RECORDS = rf"""
WITH {RECORDS},
positions AS (
    SELECT file_id, line_no,
        sum(height) OVER (PARTITION BY file_id ORDER BY line_no <> 1, line_no) - height
            + if(bool_or(line_no = 1) OVER (PARTITION BY file_id), 1, 2) AS starts_on
    FROM (SELECT *, len(regexp_extract_all(line || chr(10), '\r\n|\r|\n')) AS height FROM csv_lines)),
invalid AS (SELECT file_id, line_no, valid_phone, valid_email FROM checked_records WHERE NOT valid)
SELECT file_id, starts_on::BIGINT AS line_no, {FIELDS},
    CASE WHEN valid_email THEN 'phone' WHEN valid_phone THEN 'email' ELSE 'phone,email' END AS reject_reason
FROM typed JOIN invalid USING (file_id, line_no) JOIN positions USING (file_id, line_no)"""

REJECT_RATES_BY_AGENT = f"""
WITH {CLEAN_CTES}
SELECT agent_name, count(*) AS staged_rows, count(*) FILTER (NOT valid_phone) AS bad_phones,
    count(*) FILTER (NOT valid_email) AS bad_emails, count(*) FILTER (NOT valid) AS rejected_rows,
    rejected_rows / staged_rows AS reject_rate,
    coalesce(sum(amount) FILTER (NOT valid), 0)::DECIMAL(22, 2) AS rejected_amount
FROM checked
GROUP BY agent_name"""

SUGGEST_PHONE_FIXES = f"""
WITH known AS (SELECT email, count(DISTINCT phone_number) AS phones FROM stored_transactions GROUP BY email)
SELECT error_id, rejected.email, source.transaction_id AS source_id, source.phone_number AS suggested_phone,
    coalesce(phones, 0) AS known_phones
FROM {checked("error_transactions")} rejected
LEFT JOIN known ON known.email = rejected.email
LEFT JOIN stored_transactions source ON source.email = rejected.email AND source.created_at <= rejected.created_at
WHERE valid_email AND NOT valid_phone
QUALIFY row_number() OVER (PARTITION BY error_id ORDER BY source.created_at DESC, source.transaction_id DESC) = 1"""

REPLAY_CORRECTIONS = f"""
WITH fixes AS (
    SELECT * FROM error_corrections
    QUALIFY row_number() OVER (PARTITION BY error_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1),
fixed AS (
    SELECT rejected.* REPLACE (
        coalesce(fixes.email, rejected.email) AS email,
        coalesce(fixes.phone_number, rejected.phone_number) AS phone_number)
    FROM error_transactions rejected JOIN fixes USING (error_id))
SELECT error_id, transaction_id, email, phone_number,
    CASE WHEN NOT valid THEN 'invalid' WHEN faulty THEN 'unstorable'
        WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions)
            OR error_id > min(error_id) OVER (PARTITION BY transaction_id, valid, faulty) THEN 'duplicate'
        ELSE 'inserted' END AS outcome
FROM {checked("fixed")}"""
