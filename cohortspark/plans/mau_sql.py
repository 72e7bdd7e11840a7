"""The MAU forecasts in DuckDB SQL, with their default parameters."""

from cohortspark.plans.ltv_sql import SHEET_DAY
from cohortspark.plans.shared_sql import ACTIVE_DAYS, APP_USER_MONTHS, MEMBERS, number

_RATES = ["nuu_retention_rate", "ouu_retention_rate", "ruu_retention_rate"]
_MEASURES = ["nuu", "ouu", "ruu", *_RATES]

_SHEET_DATE = r"""
CASE WHEN regexp_full_match(data_date, ' *\d{4}(-\d\d|-\d\d-\d\d|/\d\d/\d\d) *')
    THEN try_strptime(trim(data_date), ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m'])::DATE END"""

CLEAN_SHEETS = f"""
SELECT row_id, segment_id,
    (row_number() OVER (PARTITION BY segment_id ORDER BY data_date, row_id))::INT AS seq,
    data_date, {", ".join(f"coalesce({number(m)}, 0) AS {m}" for m in _MEASURES)}, note
FROM (SELECT * REPLACE ({_SHEET_DATE} AS data_date) FROM mau_input) WHERE data_date IS NOT NULL
"""

SHEET_QUALITY = f"""
WITH cells AS (
    SELECT 'ltv' AS model, cohort_id AS series_id, ({SHEET_DAY})::VARCHAR AS period,
        [{number("actual_rr")}, {number("actual_arpu")}] AS measures
    FROM ltv_input
    UNION ALL
    SELECT 'mau', segment_id, ({_SHEET_DATE})::VARCHAR, [{", ".join(map(number, _MEASURES))}]
    FROM mau_input
)
SELECT model, series_id, count(*) AS input_rows, count(period) AS kept_rows,
    sum(if(period IS NULL, 0, len(measures) - list_count(measures)))::BIGINT AS zero_filled,
    count(period) - count(DISTINCT period) AS repeated_periods
FROM cells GROUP BY ALL
"""

BASELINES = f"""
SELECT segment_id, count(*)::INT AS baseline_rows, avg(nuu) AS avg_nuu,
    avg(nuu_retention_rate) AS avg_nuu_rr, avg(ouu_retention_rate) AS avg_ouu_rr,
    avg(ruu_retention_rate) AS avg_ruu_rr, arg_max(data_date, seq) AS last_date,
    arg_max(nuu + ouu + ruu, seq) AS last_mau
FROM (SELECT * FROM ({CLEAN_SHEETS}) QUALIFY seq > max(seq) OVER (PARTITION BY segment_id) - 6)
GROUP BY ALL
"""


def _twelve_month_forecast_sql(keys: str) -> str:
    """Build the ``forecast`` CTE from ``base`` (keys, avg_nuu, avg_ouu_rr, last_date, last_mau)."""
    return f"""
steps AS (
    SELECT {keys}, avg_ouu_rr, 0 AS months_ahead, last_date AS data_date, avg_nuu::DOUBLE AS nuu,
        0::DOUBLE AS ouu, last_mau::DOUBLE AS mau
    FROM base
    UNION ALL
    SELECT {keys}, avg_ouu_rr, months_ahead + 1, (data_date + INTERVAL 1 MONTH)::DATE, nuu,
        mau * avg_ouu_rr, 1.1 * nuu + mau * avg_ouu_rr
    FROM steps WHERE months_ahead < 12
),
forecast AS (SELECT *, 0.1 * nuu AS ruu FROM steps WHERE months_ahead > 0)"""


MAU_FORECAST = f"""
WITH RECURSIVE history AS ({CLEAN_SHEETS}), base AS ({BASELINES}), {_twelve_month_forecast_sql("segment_id")}
SELECT * EXCLUDE (row_id), nuu + ouu + ruu AS mau, false AS is_predicted FROM history
UNION ALL BY NAME
SELECT segment_id, last_seq + months_ahead AS seq, data_date, nuu, ouu, ruu, mau,
    true AS is_predicted
FROM forecast JOIN (SELECT segment_id, max(seq) AS last_seq FROM history GROUP BY ALL)
    USING (segment_id)
"""

GROWTH_SCENARIOS = f"""
WITH RECURSIVE base AS (
    SELECT * REPLACE (avg_nuu * growth AS avg_nuu)
    FROM (SELECT *, unnest([0.8, 1.0, 1.2]) AS growth FROM ({BASELINES}))
), {_twelve_month_forecast_sql("segment_id, growth")}
SELECT segment_id, growth, months_ahead, data_date, nuu, mau FROM forecast
"""

FORECAST_BACKTEST = f"""
WITH history AS (
    SELECT segment_id, seq, nuu + ouu + ruu AS actual, 1.1 * avg(nuu) OVER recent AS inflow,
        avg(ouu_retention_rate) OVER recent AS r
    FROM ({CLEAN_SHEETS})
    WINDOW recent AS (PARTITION BY segment_id ORDER BY seq ROWS 5 PRECEDING)
),
origins AS (
    SELECT segment_id, seq, inflow + r * actual AS m1, inflow + r * m1 AS m2, inflow + r * m2 AS m3
    FROM history WHERE seq >= 6
),
errors AS (
    SELECT o.segment_id, h.seq - o.seq AS horizon, actual,
        abs([m1, m2, m3][horizon] - actual) AS miss
    FROM origins o JOIN history h ON h.segment_id = o.segment_id AND h.seq - o.seq BETWEEN 1 AND 3
)
SELECT segment_id, horizon, count(*) AS origins, avg(miss) AS mean_abs_error,
    sum(miss) / nullif(sum(abs(actual)), 0) AS weighted_error
FROM errors GROUP BY ALL
"""

MONTHLY_FLOWS = f"""
WITH months AS {APP_USER_MONTHS}
SELECT a.app_id, a.m AS data_date,
    count(*) FILTER (a.status_rank = 1) AS nuu, count(*) FILTER (a.status_rank = 3) AS ouu,
    count(*) FILTER (a.status_rank = 2) AS ruu, count(*) AS mau,
    count(b.m) FILTER (a.status_rank = 1) / nullif(nuu, 0) AS nuu_retention_rate,
    count(b.m) FILTER (a.status_rank = 3) / nullif(ouu, 0) AS ouu_retention_rate,
    count(b.m) FILTER (a.status_rank = 2) / nullif(ruu, 0) AS ruu_retention_rate
FROM months a LEFT JOIN months b
    ON b.app_id = a.app_id AND b.user_id = a.user_id AND b.m = a.m + INTERVAL 1 MONTH
WHERE a.m < (SELECT max(m) FROM months) GROUP BY a.app_id, a.m
"""

APP_FORECAST = f"""
WITH RECURSIVE flows AS ({MONTHLY_FLOWS}),
base AS (
    SELECT app_id, avg(nuu) AS avg_nuu, avg(coalesce(ouu_retention_rate, 0)) AS avg_ouu_rr,
        max(data_date) AS last_date, arg_max(nuu + ouu + ruu, data_date) AS last_mau
    FROM (
        SELECT * FROM flows QUALIFY rank() OVER (PARTITION BY app_id ORDER BY data_date DESC) <= 6
    ) GROUP BY ALL
), {_twelve_month_forecast_sql("app_id")}
SELECT app_id, data_date, nuu, ouu, ruu, mau, true AS is_predicted FROM forecast
UNION ALL
SELECT app_id, data_date, nuu, ouu, ruu, nuu + ouu + ruu, false FROM flows
"""

COUNTRY_FORECAST = f"""
WITH RECURSIVE gaps AS (
    SELECT *, d - lag(d) OVER (PARTITION BY user_id ORDER BY d) AS gap FROM {ACTIVE_DAYS}
),
months AS (
    SELECT user_id, date_trunc('month', d)::DATE AS m, bool_or(gap IS NULL) AS is_new,
        NOT is_new AND max(gap) <= 30 AS is_old
    FROM gaps GROUP BY user_id, m
),
flows AS (
    SELECT country_name, a.m, count(*) AS users, count(*) FILTER (a.is_new) AS new_users,
        coalesce(avg((b.m IS NOT NULL)::INT) FILTER (a.is_old), 0) AS rate
    FROM months a LEFT JOIN {MEMBERS} USING (user_id)
    LEFT JOIN months b ON b.user_id = a.user_id AND b.m = a.m + INTERVAL 1 MONTH
    WHERE a.m BETWEEN DATE '2025-07-01' AND DATE '2025-12-01' GROUP BY ALL
),
base AS (
    SELECT country_name, sum(new_users) / 6 AS avg_nuu, sum(rate) / 6 AS avg_ouu_rr,
        DATE '2025-12-01' AS last_date, sum(if(month(m) = 12, users, 0)) AS last_mau
    FROM flows GROUP BY country_name
), {_twelve_month_forecast_sql("country_name")}
SELECT country_name, data_date, nuu, ouu, ruu, mau FROM forecast
"""

MARKOV_FORECAST = f"""
WITH RECURSIVE months AS {APP_USER_MONTHS},
users AS (SELECT app_id, user_id, min(m) AS first_month, list(m) AS seen FROM months GROUP BY ALL),
states AS (
    SELECT app_id, user_id, n, (DATE '2025-07-01' + to_months(n::INT))::DATE AS m,
        CASE WHEN m = first_month THEN 'nuu' WHEN NOT list_contains(seen, m) THEN 'dormant'
            WHEN list_contains(seen, (m - INTERVAL 1 MONTH)::DATE) THEN 'ouu'
            ELSE 'ruu' END AS state
    FROM (SELECT *, unnest(range(7)) AS n FROM users) WHERE m >= first_month
),
slots AS (
    SELECT app_id, unnest(['nuu', 'ouu', 'ruu', 'dormant']) AS state
    FROM (SELECT DISTINCT app_id FROM months)
),
observed AS (
    SELECT a.app_id, a.state, b.state AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.app_id, a.state) AS p
    FROM states a JOIN states b ON b.app_id = a.app_id AND b.user_id = a.user_id AND b.n = a.n + 1
    GROUP BY a.app_id, a.state, b.state
),
moves AS (
    SELECT app_id, state, coalesce(target, 'dormant') AS target, coalesce(p, 1) AS p,
        0::DOUBLE AS inflow
    FROM slots LEFT JOIN observed USING (app_id, state)
    UNION ALL
    SELECT app_id, state, state, 0, count(*) FILTER (state = 'nuu' AND n > 0) / 6
    FROM slots LEFT JOIN states USING (app_id, state) GROUP BY app_id, state
),
chain AS (
    SELECT app_id, state, 0 AS months_ahead, (count(*) FILTER (n = 6))::DOUBLE AS users
    FROM slots LEFT JOIN states USING (app_id, state) GROUP BY app_id, state
    UNION ALL
    SELECT app_id, target, months_ahead + 1, sum(users * p + inflow)
    FROM chain JOIN moves USING (app_id, state) WHERE months_ahead < 12
    GROUP BY app_id, target, months_ahead
)
SELECT app_id, months_ahead, sum(users) FILTER (state = 'nuu') AS nuu,
    sum(users) FILTER (state = 'ouu') AS ouu, sum(users) FILTER (state = 'ruu') AS ruu,
    sum(users) FILTER (state = 'dormant') AS dormant, nuu + ouu + ruu AS mau
FROM chain WHERE months_ahead > 0 GROUP BY app_id, months_ahead
"""
