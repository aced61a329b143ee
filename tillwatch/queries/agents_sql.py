"""Reference SQL for the agent queries."""

from tillwatch.queries.workspace_sql import SUCCESS_IN_YEAR_FILTER


def build_top_agents_sql(source: str) -> str:
    """Build SQL selecting the top 50 agents in `source` by yearly successful payment total."""
    return f"""
    SELECT agent_name, sum(amount)::DECIMAL(22, 2) AS total_transaction_amount
    FROM {source}
    WHERE {SUCCESS_IN_YEAR_FILTER}
    GROUP BY agent_name
    QUALIFY row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, agent_name NULLS LAST) <= 50"""


TOP_AGENTS = build_top_agents_sql("stored_transactions")

YEARLY_TOTALS = f"""
SELECT agent_name, sum(amount)::DECIMAL(22, 2) AS total_transaction_amount
FROM stored_transactions
WHERE {SUCCESS_IN_YEAR_FILTER}
GROUP BY agent_name"""

TOP_AGENTS_WEEKLY = """
WITH totals AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, agent_name, sum(amount)::DECIMAL(22, 2) AS total
    FROM stored_transactions
    WHERE status = 'Success' AND created_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY total DESC, agent_name NULLS LAST))::INTEGER AS place
    FROM totals)
SELECT this.week_start, this.place AS position, this.agent_name, this.total AS total_transaction_amount,
    earlier.place AS previous_position
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.week_start = this.week_start - 7 AND earlier.agent_name IS NOT DISTINCT FROM this.agent_name
WHERE this.place <= 50"""

AGENT_ROLLING_TOTALS = """
WITH daily AS (
    SELECT agent_name, created_at::DATE AS day, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS day_amount
    FROM stored_transactions WHERE status = 'Success' AND created_at IS NOT NULL GROUP BY ALL)
SELECT *,
    (sum(day_amount) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22, 2) AS week_amount,
    (sum(day_amount) OVER (days RANGE INTERVAL 364 DAYS PRECEDING))::DECIMAL(22, 2) AS year_amount
FROM daily
WINDOW days AS (PARTITION BY agent_name ORDER BY day)"""

AMOUNT_OUTLIERS = """
WITH sorted AS (
    SELECT agent_name AS agent, list(amount ORDER BY amount) AS amounts
    FROM stored_transactions WHERE amount IS NOT NULL GROUP BY ALL),
quartiles AS (
    SELECT agent, amounts[(len(amounts) + 3) // 4] AS lower_quartile,
        amounts[(3 * len(amounts) + 3) // 4] AS upper_quartile
    FROM sorted)
SELECT transaction_id, agent_name, amount, lower_quartile, upper_quartile
FROM stored_transactions JOIN quartiles ON agent IS NOT DISTINCT FROM agent_name
WHERE amount > 4 * upper_quartile - 3 * lower_quartile"""

AGENT_VOLUME_FORECAST = """
SELECT agent_name, count(DISTINCT month(created_at))::INTEGER AS active_months,
    sum(amount * (2 * month(created_at) - 13))::DOUBLE / 286 AS monthly_trend,
    sum(amount)::DOUBLE / 12 + monthly_trend * 6.5 AS forecast_amount
FROM stored_transactions
WHERE status = 'Success' AND amount IS NOT NULL AND year(created_at) = 2023
GROUP BY agent_name"""

AGENT_NAME_VARIANTS = r"""
WITH spellings AS (
    SELECT agent_name, trim(regexp_replace(lower(agent_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS form,
        count(*) AS row_count
    FROM stored_transactions GROUP BY agent_name)
SELECT agent_name, first_value(agent_name) OVER (PARTITION BY form ORDER BY row_count DESC, agent_name) AS main_name,
    row_count
FROM spellings
WHERE form <> ''
QUALIFY count(*) OVER (PARTITION BY form) > 1"""
