"""DuckDB SQL equivalents of the monthly user KPI reports, using their default parameters."""

from cohortspark.plans.shared_sql import ELIGIBLE_STATUSES, MONTH_DIGITS, STATUS_RANK

MONTHLY_ACTIVE_USERS = f"""
SELECT {MONTH_DIGITS} AS month, count(DISTINCT user_id) AS mau FROM {ELIGIBLE_STATUSES} GROUP BY ALL
"""

USERS_BY_TYPE = f"""
SELECT (day_key // 100)::BIGINT AS month, user_type, count(DISTINCT user_id) AS users
FROM {ELIGIBLE_STATUSES} GROUP BY ALL
"""

USER_MONTH_STATUS = f"""
SELECT {MONTH_DIGITS} AS month, user_id, min({STATUS_RANK}) AS status_rank
FROM {ELIGIBLE_STATUSES} WHERE user_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_COMPOSITION = f"""
WITH nested AS (
    SELECT {MONTH_DIGITS} AS month,
        count(DISTINCT user_id) FILTER (user_type = 'nuu') AS first_class,
        count(DISTINCT user_id) FILTER (user_type IN ('nuu', 'ruu')) AS two_classes,
        count(DISTINCT user_id) FILTER (user_type IN ('nuu', 'ruu', 'ouu')) AS three_classes,
        count(DISTINCT user_id) AS mau
    FROM {ELIGIBLE_STATUSES} GROUP BY ALL
)
SELECT month, first_class AS nuu, two_classes - first_class AS ruu,
    three_classes - two_classes AS ouu, mau
FROM nested
"""

USERS_BY_COUNTRY = f"""
WITH visits AS (
    SELECT {MONTH_DIGITS} AS month, user_id FROM user_active
    WHERE day_key BETWEEN 20250701 AND 20251231
)
SELECT month, country_name, count(DISTINCT user_id) AS active_users
FROM visits LEFT JOIN user_reg USING (user_id) GROUP BY ALL
"""

REPORT_RECONCILIATION = f"""
WITH users AS (
    SELECT {MONTH_DIGITS} AS month, user_id,
        count(DISTINCT [user_type]) FILTER (is_water = '不是水') AS types,
        min({STATUS_RANK}) FILTER (is_water = '不是水') AS status_rank
    FROM daily_user_info
    WHERE day_key >= 20250301 AND app_id = 7101 AND user_id IS NOT NULL GROUP BY ALL
)
SELECT month, count(status_rank) AS mau, sum(types)::BIGINT AS type_total,
    count(*) FILTER (types >= 2) AS multi_type_users,
    count(*) FILTER (status_rank < 4) AS classified_users,
    count(*) - count(status_rank) AS excluded_users
FROM users GROUP BY ALL
"""

MAU_SNAPSHOTS = f"""
WITH runs AS (SELECT TIMESTAMP '2025-11-01 08:00' + to_months(n::INT) AS run FROM range(4) t(n)),
seen AS (
    SELECT run, {MONTH_DIGITS} AS month, count(DISTINCT user_id) AS mau
    FROM runs JOIN {ELIGIBLE_STATUSES} ON loaded_at <= run GROUP BY ALL
)
SELECT s.run::DATE AS run_date, s.month, s.mau, s.mau - p.mau AS added
FROM seen s LEFT JOIN seen p ON p.month = s.month AND p.run = s.run - INTERVAL 1 MONTH
"""
