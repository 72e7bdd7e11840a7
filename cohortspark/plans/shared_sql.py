"""DuckDB subqueries and expressions shared by multiple jobs."""

# day_key parsed as a date (null if invalid), and its yyyyMM prefix.
DAY = """CASE WHEN length(day_key::VARCHAR) = 8 AND day_key > 0
    THEN try(make_date(day_key // 10000, day_key // 100 % 100, day_key % 100)) END"""
MONTH_DIGITS = "left(day_key::VARCHAR, 6)"

ELIGIBLE_STATUSES = """(
    SELECT * FROM daily_user_info
    WHERE day_key >= 20250301 AND app_id = 7101 AND is_water = '不是水'
)"""

STATUS_RANK = (
    "CASE user_type WHEN 'nuu' THEN 1 WHEN 'ruu' THEN 2 WHEN 'ouu' THEN 3 ELSE 4 END"
)

REGULAR_STATUSES = f"""(
    SELECT *, {DAY} AS d FROM daily_user_info
    WHERE is_water = '不是水' AND user_id IS NOT NULL AND app_id IS NOT NULL AND d IS NOT NULL
)"""

APP_USER_MONTHS = f"""(
    SELECT app_id, user_id, date_trunc('month', d)::DATE AS m, min({STATUS_RANK}) AS status_rank
    FROM {REGULAR_STATUSES} GROUP BY ALL
)"""

ACTIVE_DAYS = f"""(
    SELECT DISTINCT user_id, {DAY} AS d FROM user_active WHERE user_id IS NOT NULL AND d IS NOT NULL
)"""

DATED_REGISTRATIONS = f"""(
    SELECT user_id, country_name, {DAY} AS reg_date FROM user_reg
    WHERE user_id IS NOT NULL AND reg_date IS NOT NULL
)"""

MEMBERS = f"""(
    SELECT *, strftime(reg_date, '%Y%m') AS reg_month FROM {DATED_REGISTRATIONS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reg_date, country_name NULLS LAST) = 1
)"""

DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM game_events)"

CALENDAR = """(
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-01-31', INTERVAL 1 DAY))::DATE
        AS activity_date
)"""

MILESTONES = "(SELECT unnest([1, 3, 7, 14, 30, 60, 90]) AS n)"

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def number(cell: str) -> str:
    """Build SQL that parses a string as a finite double, or null if invalid."""
    value = f"TRY_CAST({cell} AS DOUBLE)"
    is_number = f"regexp_full_match({cell}, {DECIMAL_PATTERN}) AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def integer_sql(cell: str) -> str:
    """Build SQL that parses a string as a 64-bit integer, or null if invalid."""
    is_integer = f"regexp_full_match({cell}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({cell} AS BIGINT) END"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimal places."""
    return f"((100000 * {numerator} // nullif({denominator}, 0) + 5) // 10) / 100"


def event_property_sql(key: str) -> str:
    """Build SQL that extracts a ``props`` field as a string, or null if the JSON is malformed."""
    return f"CASE WHEN json_valid(props) THEN json_extract_string(props, '$.{key}') END"
