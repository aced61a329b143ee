"""Reference SQL for the user activity queries."""

TRANSACTION_VELOCITY = """
SELECT transaction_id, count(*) OVER last_hour AS hour_count, count(*) OVER last_day AS day_count,
    count(*) FILTER (status = 'Failed') OVER last_day AS day_failures,
    coalesce(sum(amount) OVER last_day, 0)::DECIMAL(22, 2) AS day_amount
FROM stored_transactions
WHERE created_at IS NOT NULL
WINDOW last_hour AS (PARTITION BY email ORDER BY epoch_us(created_at) RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY email ORDER BY epoch_us(created_at) RANGE 86399999999 PRECEDING)"""

FAILURE_STREAKS = """
WITH numbered AS (
    SELECT *, row_number() OVER history AS step, lead(transaction_id) OVER history AS id_after,
        lead(status) OVER history AS status_after
    FROM stored_transactions WHERE created_at IS NOT NULL
    WINDOW history AS (PARTITION BY email ORDER BY created_at, transaction_id)),
failed AS (
    SELECT *, step - row_number() OVER (PARTITION BY email ORDER BY step) AS streak
    FROM numbered WHERE status = 'Failed')
SELECT first(transaction_id ORDER BY step) AS first_id, email, count(*) AS failures, min(created_at) AS started_at,
    max(created_at) AS ended_at, last(id_after ORDER BY step) AS next_id,
    last(status_after ORDER BY step) AS next_status
FROM failed
GROUP BY email, streak
HAVING count(*) > 2"""

DOUBLE_CHARGES = """
SELECT transaction_id, lag(transaction_id) OVER repeats AS previous_id, email, amount,
    epoch_us(created_at) - epoch_us(lag(created_at) OVER repeats) AS gap_micros
FROM stored_transactions
WHERE status = 'Success' AND amount > 0 AND created_at IS NOT NULL
WINDOW repeats AS (PARTITION BY email, phone_number, agent_name, amount ORDER BY created_at, transaction_id)
QUALIFY gap_micros <= 60000000"""

ACTIVITY_ROLLUP = """
SELECT (3 - grouping(month) - grouping(status) - grouping(agent_name))::INTEGER AS level, month, status, agent_name,
    count(*) AS transaction_count, count(DISTINCT email) AS user_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM stored_transactions)
GROUP BY ROLLUP (month, status, agent_name)
HAVING count(*) > 0"""
