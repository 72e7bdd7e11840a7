"""DuckDB SQL for the expected contents of the incremental tables once all batches are loaded."""

from cohortspark.plans.shared_sql import (
    ACTIVE_DAYS,
    DISTINCT_EVENTS,
    MEMBERS,
    REGULAR_STATUSES,
    STATUS_RANK,
)

EVENT_PARTITIONS = f"""
SELECT part_date, count(*) AS event_count,
    count(*) FILTER (received_at::DATE > part_date) AS late_events,
    count(DISTINCT user_id) AS users, max(received_at) AS last_received
FROM {DISTINCT_EVENTS} GROUP BY ALL
"""

MONTHLY_STATUSES = f"""
SELECT app_id, strftime(d, '%Y%m') AS month, user_id, min({STATUS_RANK}) AS status_rank,
    min(day_key) AS first_day, max(day_key) AS last_day
FROM {REGULAR_STATUSES} GROUP BY ALL
"""

COHORT_ACTIVITY = f"""
SELECT reg_date, (d - reg_date + 1)::INT AS num_day, count(*) AS active_users
FROM {MEMBERS} JOIN {ACTIVE_DAYS} USING (user_id) WHERE num_day BETWEEN 1 AND 90 GROUP BY ALL
"""
