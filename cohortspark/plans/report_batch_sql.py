"""The built-in SQL library reports and their expected batch results, in DuckDB SQL."""

from cohortspark.plans.shared_sql import DISTINCT_EVENTS, MEMBERS, event_property_sql

ACCOUNT_DIRECTORY = f"""
SELECT user_id, reg_date, country_name, min(part_date) AS first_seen, max(part_date) AS last_seen
FROM game_events FULL JOIN {MEMBERS} USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

_LTV_COLUMNS = ", ".join(
    f"coalesce(sum(amount) FILTER (part_date < reg_date + {days}), 0) / new_users AS ltv_{days}"
    for days in (1, 7, 30, 90)
)

COHORT_REVENUE = f"""
SELECT reg_date, count(DISTINCT m.user_id) AS new_users, {_LTV_COLUMNS}
FROM {MEMBERS} m LEFT JOIN {DISTINCT_EVENTS} e ON e.user_id = m.user_id AND part_date >= reg_date
GROUP BY reg_date
"""

DAILY_TOTALS = f"""
SELECT part_date, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (amount > 0) AS payers,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
    payers / nullif(active_users, 0) AS pay_rate, revenue / nullif(active_users, 0) AS arpu,
    revenue / nullif(payers, 0) AS arppu
FROM {DISTINCT_EVENTS} GROUP BY part_date
"""

GACHA_PULLS = f"""
SELECT strftime(part_date, '%Y%m') AS month, {event_property_sql("item_id")} AS item_id, count(*) AS pulls,
    count(DISTINCT user_id) AS players,
    coalesce(sum(TRY_CAST({event_property_sql("qty")} AS BIGINT)), 0)::BIGINT AS quantity
FROM {DISTINCT_EVENTS} WHERE event_name = 'gacha' GROUP BY ALL
"""

LIBRARY_OUTCOMES = f"""
SELECT 'csv' AS format, task_name, 'exported' AS status, row_count, NULL::VARCHAR AS error
FROM (
    SELECT 'account_directory' AS task_name, count(*) AS row_count FROM ({ACCOUNT_DIRECTORY})
    UNION ALL SELECT 'cohort_revenue', count(*) FROM ({COHORT_REVENUE})
    UNION ALL SELECT 'daily_totals', count(*) FROM ({DAILY_TOTALS})
    UNION ALL SELECT 'gacha_pulls', count(*) FROM ({GACHA_PULLS})
)
"""
