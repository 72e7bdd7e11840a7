"""DuckDB reference queries for the activity analyses, using their default parameters."""

from cohortspark.plans.shared_sql import (
    ACTIVE_DAYS,
    APP_USER_MONTHS,
    CALENDAR,
    DAY,
    MEMBERS,
    REGULAR_STATUSES,
)

CLASSIFIED_DAYS = f"""
SELECT user_id, strftime(d, '%Y%m%d')::INT AS day_key,
    (d - lag(d) OVER (PARTITION BY user_id ORDER BY d))::INT AS gap_days,
    CASE WHEN gap_days IS NULL THEN 'nuu' WHEN gap_days > 30 THEN 'ruu' ELSE 'ouu' END AS user_type
FROM {ACTIVE_DAYS}
"""

ROLLING_USERS = f"""
SELECT activity_date,
    count(DISTINCT user_id) FILTER (d = activity_date) AS dau,
    count(DISTINCT user_id) FILTER (d >= activity_date - 6) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    dau / nullif(users_30d, 0) AS stickiness
FROM {CALENDAR} LEFT JOIN {ACTIVE_DAYS} ON d BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
"""

SOURCE_COMPARISON = f"""
SELECT coalesce(e.d, w.d) AS activity_date,
    count(*) FILTER (e.d IS NOT NULL AND w.d IS NOT NULL) AS in_both,
    count(*) FILTER (w.d IS NULL) AS events_only,
    count(*) FILTER (e.d IS NULL) AS warehouse_only
FROM (SELECT DISTINCT user_id, part_date AS d FROM game_events WHERE user_id IS NOT NULL) e
FULL JOIN {ACTIVE_DAYS} w ON e.user_id = w.user_id AND e.d = w.d
GROUP BY ALL
"""

LOAD_DELAYS = f"""
WITH loads AS (
    SELECT 'daily_user_info' AS source, user_id, day_key, loaded_at FROM daily_user_info
    UNION ALL SELECT 'user_active', user_id, day_key, loaded_at FROM user_active
    UNION ALL SELECT 'user_reg', user_id, day_key, loaded_at FROM user_reg
),
delays AS (
    SELECT source, loaded_at::DATE - ({DAY}) AS delay FROM loads WHERE user_id IS NOT NULL
    UNION ALL SELECT 'game_events', received_at::DATE - part_date FROM game_events
)
SELECT source, delay::INT AS delay_days, count(*) AS row_count, arrived_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY delay) AS arrived_share
    FROM delays WHERE delay IS NOT NULL
)
GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""
WITH states AS (
    SELECT app_id, user_id, m, ['nuu', 'ruu', 'ouu', 'other'][status_rank] AS status
    FROM {APP_USER_MONTHS}
),
former AS (SELECT * REPLACE ((m + INTERVAL 1 MONTH)::DATE AS m) FROM states)
SELECT app_id, strftime(m, '%Y%m') AS month, coalesce(former.status, 'inactive') AS from_status,
    coalesce(states.status, 'inactive') AS to_status, count(*) AS users
FROM states FULL JOIN former USING (app_id, user_id, m)
WHERE m > (SELECT min(m) FROM states) AND m <= (SELECT max(m) FROM states)
GROUP BY ALL
"""

DECLINE_BREAKDOWN = f"""
WITH months AS (SELECT DATE '2025-07-01' + to_months(n::INT) AS m FROM range(6) t(n)),
users AS (
    SELECT strftime(m, '%Y%m') AS month, user_id, bool_or(d < m) AS was, bool_or(d >= m) AS now
    FROM months JOIN {ACTIVE_DAYS} ON d >= m - INTERVAL 1 MONTH AND d < m + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT month, country_name, count(*) FILTER (was) AS previous_users,
    count(*) FILTER (NOT now) AS lost,
    count(*) FILTER (NOT was AND reg_month = month) AS gained_new,
    count(*) FILTER (NOT was AND reg_month IS DISTINCT FROM month) AS gained_other,
    count(*) FILTER (now) AS active_users
FROM users LEFT JOIN {MEMBERS} USING (user_id) GROUP BY ALL
"""

# Exact baseline counts for the two approximate jobs.
EXACT_PERIOD_USERS = f"""
SELECT app_id, period, period_start, count(DISTINCT user_id) AS users
FROM (
    SELECT *, date_trunc(period, d)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM {REGULAR_STATUSES})
)
GROUP BY period, period_start, ROLLUP (app_id)
"""

EXACT_TRAILING_USERS = f"""
SELECT country_name, activity_date, count(DISTINCT user_id) AS users
FROM {CALENDAR} JOIN {ACTIVE_DAYS} ON d BETWEEN activity_date - 29 AND activity_date
LEFT JOIN {MEMBERS} USING (user_id) GROUP BY ALL
"""
