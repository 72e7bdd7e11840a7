"""The retention reports in DuckDB SQL, with their default parameters."""

from cohortspark.plans.shared_sql import (
    ACTIVE_DAYS,
    DATED_REGISTRATIONS,
    DAY,
    MEMBERS,
    MONTH_DIGITS,
    percent_sql,
)

NEXT_DAY_RETENTION = f"""
WITH signups AS (
    SELECT {MONTH_DIGITS} AS reg_month, country_name, user_id, ({DAY}) + 1 AS d FROM user_reg
    WHERE day_key >= 20250301 AND country_name IN ('泰国', '菲律宾', '美国')
)
SELECT reg_month, country_name, count(DISTINCT signups.user_id) AS nuu,
    {percent_sql("count(DISTINCT visits.user_id)", "nuu")} AS d1_rr
FROM signups LEFT JOIN {ACTIVE_DAYS} visits USING (user_id, d)
GROUP BY reg_month, country_name
"""

DAY_N_RETENTION = f"""
WITH signups AS (
    SELECT *, strftime(reg_date, '%Y%m') AS reg_month, unnest([1, 3, 7, 14, 30, 60, 90]) AS n
    FROM {DATED_REGISTRATIONS} WHERE reg_date >= DATE '2025-03-01'
)
SELECT reg_month, country_name, n, count(DISTINCT s.user_id) AS nuu,
    count(DISTINCT s.user_id) FILTER (reg_date + n <= DATE '2026-01-31') AS mature_users,
    count(DISTINCT v.user_id) AS retained, {percent_sql("retained", "nuu")} AS retention_pct
FROM signups s LEFT JOIN {ACTIVE_DAYS} v ON v.user_id = s.user_id AND d = reg_date + n
GROUP BY reg_month, country_name, n
"""

RETENTION_CHANGES = f"""
WITH groups AS (
    SELECT date_trunc('month', reg_date) AS m, country_name, count(DISTINCT r.user_id) AS users,
        count(DISTINCT v.user_id) AS stayed, users - stayed AS gone, stayed / users AS rate
    FROM {DATED_REGISTRATIONS} r
    LEFT JOIN {ACTIVE_DAYS} v ON v.user_id = r.user_id AND d = reg_date + 1
    WHERE reg_date BETWEEN DATE '2025-03-01' AND DATE '2026-01-30' GROUP BY m, country_name
)
SELECT strftime(g.m, '%Y%m') AS reg_month, g.country_name, 1 AS n, g.users AS nuu, g.rate,
    p.rate AS previous_rate,
    (g.rate - p.rate) * sqrt(
        g.users * p.users * (g.users + p.users)
            / nullif((g.stayed + p.stayed) * (g.gone + p.gone), 0)
    ) AS z_score
FROM groups g LEFT JOIN groups p
    ON p.country_name IS NOT DISTINCT FROM g.country_name AND p.m = g.m - INTERVAL 1 MONTH
"""

COHORT_TRIANGLE = f"""
WITH ages AS (
    SELECT *,
        unnest(range(date_diff('month', reg_date, DATE '2026-01-31') + 1))::INT AS months_since
    FROM {MEMBERS} WHERE reg_month BETWEEN '202503' AND '202601'
)
SELECT reg_month, months_since, count(DISTINCT a.user_id) AS cohort_users,
    count(DISTINCT v.user_id) AS active_users,
    {percent_sql("active_users", "cohort_users")} AS retention_pct
FROM ages a LEFT JOIN {ACTIVE_DAYS} v
    ON v.user_id = a.user_id AND date_diff('month', reg_date, d) = months_since
GROUP BY reg_month, months_since
"""

# Ground-truth labels for the users scored by the retention model.
DECEMBER_OUTCOMES = f"""
SELECT user_id, (count(*) FILTER (year(d) = 2025))::INT AS active_days,
    bool_or(year(d) = 2026) AS stayed
FROM {ACTIVE_DAYS} WHERE d BETWEEN DATE '2025-12-01' AND DATE '2026-01-31'
GROUP BY user_id HAVING active_days > 0
"""
