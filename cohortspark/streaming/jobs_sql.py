"""DuckDB SQL for the expected contents of the streaming tables once all rows have arrived.

The MAU and composition streams converge to their batch reports and reuse those queries.
"""

from cohortspark.plans.logs_sql import search_hits_sql
from cohortspark.plans.shared_sql import (
    ACTIVE_DAYS,
    DATED_REGISTRATIONS,
    DISTINCT_EVENTS,
    REGULAR_STATUSES,
    percent_sql,
)

CLOSING_MAU = f"""
WITH kept AS (
    SELECT *, (last_day(d) + 36)::TIMESTAMP AS closing FROM {REGULAR_STATUSES}
)
SELECT app_id, strftime(d, '%Y%m') AS month,
    count(DISTINCT user_id) FILTER (loaded_at < closing) AS mau,
    count(*) FILTER (loaded_at >= closing) AS late_rows,
    max(closing) <= (SELECT max(loaded_at) FROM kept) AS is_closed
FROM kept GROUP BY app_id, month
"""

DAILY_NEXT_DAY_RETENTION = f"""
SELECT reg_date, country_name, count(DISTINCT r.user_id) AS nuu,
    count(DISTINCT v.user_id) AS retained, {percent_sql("retained", "nuu")} AS d1_rr
FROM {DATED_REGISTRATIONS} r LEFT JOIN {ACTIVE_DAYS} v ON v.user_id = r.user_id AND d = reg_date + 1
WHERE reg_date >= DATE '2025-03-01' GROUP BY reg_date, country_name
"""

RETURNING_USERS = f"""
SELECT user_id, d AS return_date, lag(d) OVER (PARTITION BY user_id ORDER BY d) AS previous_date,
    (d - previous_date)::INT AS gap_days
FROM {ACTIVE_DAYS} QUALIFY gap_days > 30
"""

DAILY_PAYMENTS = f"""
SELECT part_date, count(*) FILTER (amount > 0) AS payments, count(*) FILTER (amount < 0) AS refunds,
    count(DISTINCT user_id) FILTER (amount > 0) AS payers, sum(amount)::DECIMAL(22, 2) AS revenue
FROM {DISTINCT_EVENTS} WHERE amount <> 0 GROUP BY ALL
"""

HIT_COUNTS = f"""
SELECT target_id, event_name, column_name, count(*) AS hits FROM {search_hits_sql("ticket")} GROUP BY ALL
"""
