"""DuckDB SQL equivalents of the extract jobs, using their default parameters."""

from cohortspark.plans.kpi_reports_sql import MONTHLY_COMPOSITION
from cohortspark.plans.shared_sql import (
    ACTIVE_DAYS,
    DECIMAL_PATTERN,
    MEMBERS,
    MONTH_DIGITS,
    integer_sql,
    percent_sql,
)

ITEM_USE_LOG = """
SELECT event_id, user_id, event_time, part_date, props FROM game_events
WHERE event_name = 'item_use'
"""

ACTIVE_DAY_DISTRIBUTION = f"""
SELECT month, active_days, count(*) AS users
FROM (
    SELECT {MONTH_DIGITS} AS month, user_id, count(*) AS active_days
    FROM (SELECT DISTINCT user_id, day_key FROM user_active)
    WHERE user_id IS NOT NULL AND day_key >= 20250301 GROUP BY ALL
)
GROUP BY ALL
"""

MONTHLY_KPIS = f"""
WITH visits AS (SELECT * FROM {ACTIVE_DAYS} WHERE d >= DATE '2025-03-01'),
engagement AS (
    SELECT strftime(d, '%Y%m') AS month, count(DISTINCT user_id) AS users,
        count(*) / max(day(last_day(d))) AS dau
    FROM visits GROUP BY ALL
),
acquisition AS (
    SELECT reg_month AS month, count(*) AS signups, {percent_sql("count(d)", "count(*)")} AS d1_rr
    FROM {MEMBERS} m LEFT JOIN visits v ON v.user_id = m.user_id AND d = reg_date + 1
    WHERE reg_month >= '202503' GROUP BY ALL
)
SELECT month, coalesce(mau, 0) AS mau, coalesce(nuu, 0) AS nuu, coalesce(ruu, 0) AS ruu,
    coalesce(ouu, 0) AS ouu, coalesce(users, 0) AS all_app_users, coalesce(dau, 0) AS mean_dau,
    dau / users AS stickiness, coalesce(signups, 0) AS registrations, d1_rr
FROM (SELECT * FROM ({MONTHLY_COMPOSITION}) WHERE mau > 0)
FULL JOIN engagement USING (month) FULL JOIN acquisition USING (month)
"""

EXPORT_TOTALS = """
WITH totals AS (
    SELECT count(*) AS row_count, count(props) AS with_props, count(nullif(props, '')) AS with_text,
        coalesce(sum(length(concat(event_name, props))), 0)::BIGINT AS text_chars,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
    FROM game_events
)
SELECT format, 'exported' AS status, row_count,
    row_count - if(format = 'json', with_props, with_text) AS null_props, text_chars, amount_total
FROM (SELECT *, unnest(['csv', 'tsv', 'txt', 'json']) AS format FROM totals)
UNION ALL BY NAME
SELECT 'pdf' AS format, 'unsupported' AS status
"""


def _first_array_sql(*field_names: str) -> str:
    cases = " ".join(
        f"WHEN json_array_length(body, '$.{name}') > 0 THEN json_extract(body, '$.{name}')"
        for name in field_names
    )
    return f"CASE {cases} END"


_USABLE_RESPONSES = f"""(
    SELECT response_id, fetch_id,
        json_extract_string({_first_array_sql("header", "columns", "headers")}, '$[*]') AS header,
        json_extract({_first_array_sql("rows", "result", "results", "list")}, '$[*]') AS elements
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document,
            if(json_exists(document, '$.data'), json_extract(document, '$.data'), document) AS body
        FROM envelopes WHERE http_status = 200 AND content_type ILIKE '%json%'
    )
    WHERE header IS NOT NULL AND elements IS NOT NULL
)"""

RESULT_CELLS = f"""
WITH final AS (
    SELECT * FROM {_USABLE_RESPONSES}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY fetch_id)
),
result_rows AS (
    SELECT fetch_id, response_id, header, unnest(elements) AS element,
        generate_subscripts(elements, 1)::INT AS row_no
    FROM final
)
SELECT fetch_id, row_no, column_no, response_id, header[column_no] AS column_name,
    json_extract_string(element, '$[' || (column_no - 1) || ']') AS cell
FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no FROM result_rows)
"""


def _column_value_sql(name: str) -> str:
    return (
        f"json_extract(element, '$[' || (list_position(header, '{name}') - 1) || ']')"
    )


TYPED_RESULT_ROWS = f"""
WITH texts AS (
    SELECT response_id, row_no, fetch_id, {_column_value_sql("#user_id")} ->> '$' AS account,
        {_column_value_sql("#event_name")} AS event, {_column_value_sql("$part_date")} ->> '$' AS filed,
        {_column_value_sql("amount")} ->> '$' AS money
    FROM (
        SELECT response_id, fetch_id, header, unnest(elements) AS element,
            generate_subscripts(elements, 1)::INT AS row_no
        FROM {_USABLE_RESPONSES}
    )
)
SELECT response_id, row_no, fetch_id, {integer_sql("account")} AS user_id,
    CASE WHEN json_type(event) = 'VARCHAR' THEN event ->> '$' END AS event_name,
    CASE WHEN length(filed) = 10 THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS part_date,
    CASE WHEN regexp_full_match(money, {DECIMAL_PATTERN}) THEN TRY_CAST(money AS DECIMAL(12, 2)) END
        AS amount
FROM texts
"""
