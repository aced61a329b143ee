"""Common table expressions shared by the other SQL modules. Input tables are referenced by their dataset names."""

FIELDS = "transaction_id, agent_name, amount, status, created_at, updated_at, lat, lon, email, phone_number"
SUCCESS_IN_YEAR_FILTER = "status = 'Success' AND created_at >= TIMESTAMP '2023-01-31'"


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6}(Z|[+-]\d\d:\d\d)?)?)?"
    return rf"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({column}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""


def checked(source: str) -> str:
    """Build a subquery that normalizes `source` to the stored format and adds validation flags."""
    return rf"""(
    SELECT *, coalesce(phone_number >= '6', false) AS valid_phone,
        coalesce(regexp_full_match(email, '[\pL\p{{Nd}}_.-]+@[\pL\p{{Nd}}_.-]+\.[\pL\p{{Nd}}_]+'), false)
            AS valid_email,
        valid_phone AND valid_email AS valid,
        valid AND (transaction_id IS NULL OR unreadable) AS faulty
    FROM (
        SELECT * EXCLUDE (digits, created, updated) REPLACE (
            created AS created_at, updated AS updated_at, lower(trim(email, ' ')) AS email,
            nullif(regexp_extract(digits, CASE
                WHEN phone_number LIKE '91%' OR phone_number LIKE '+91%' THEN '^..(.{{10}})'
                WHEN phone_number LIKE '0%' THEN '^.(.{{10}})'
                ELSE '^(.{{10}})$' END, 1), '') AS phone_number),
            (created IS NULL) <> (created_at IS NULL) OR (updated IS NULL) <> (updated_at IS NULL) AS unreadable
        FROM (
            SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
                {_parse_timestamp_sql("created_at")} AS created, {_parse_timestamp_sql("updated_at")} AS updated
            FROM {source})))"""


CLEAN_CTES = f"""
checked AS {checked("staging_transactions")},
clean AS (SELECT row_id, received_at, {FIELDS} FROM checked WHERE valid AND NOT faulty),
first_new AS (
    SELECT {FIELDS}, row_id, count(*) OVER (PARTITION BY transaction_id) - 1 AS skipped_copies
    FROM clean ANTI JOIN stored_transactions USING (transaction_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY transaction_id)),
pooled AS (SELECT {FIELDS}, row_id FROM clean UNION ALL SELECT {FIELDS}, NULL FROM stored_transactions),
latest_wins AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, row_id NULLS FIRST) = 1)"""


def snap_to_grid_sql(degrees: str, cell_size: str = "1.5") -> str:
    """Build an expression that rounds `degrees` to the nearest multiple of `cell_size`, with ties to even."""
    return f"round_even({degrees} / {cell_size}::DOUBLE, 0) * {cell_size}::DOUBLE + 0.0::DOUBLE"


def placed(source: str) -> str:
    """Build a subquery that adds normalized coordinates and the grid cell to each row of `source`."""
    return f"""(
    SELECT *,
        ((lat % 360) + 360) % 360 AS north, ((lon % 360) + 360) % 360 AS east,
        (CASE WHEN lon IS NULL THEN NULL WHEN north <= 90 THEN north WHEN north <= 270 THEN 180 - north
            ELSE north - 360 END)::DOUBLE AS point_lat,
        (CASE WHEN lat IS NULL THEN NULL WHEN lon = -180 THEN lon WHEN east <= 180 THEN east
            ELSE east - 360 END)::DOUBLE AS point_lon,
        {snap_to_grid_sql("point_lat")} AS grid_lat, {snap_to_grid_sql("point_lon")} AS grid_lon
    FROM {source})"""


PLACED_CTE = f"placed AS {placed('stored_transactions')}"
