"""The revenue reports in DuckDB SQL, with their default parameters."""

from cohortspark.plans.shared_sql import (
    ACTIVE_DAYS,
    DISTINCT_EVENTS,
    MEMBERS,
    MILESTONES,
)

DAILY_REVENUE = f"""
SELECT part_date, country_name, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (amount > 0) AS payers,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
    revenue::DOUBLE / nullif(active_users, 0) AS arpu
FROM {DISTINCT_EVENTS} LEFT JOIN {MEMBERS} USING (user_id)
GROUP BY part_date, country_name
"""

REALIZED_LTV = f"""
WITH spending AS (
    SELECT reg_month, country_name, n AS milestone_day, m.user_id, coalesce(sum(amount), 0) AS spend
    FROM {MEMBERS} m JOIN {MILESTONES} ON reg_date + n - 1 <= DATE '2026-01-31'
    LEFT JOIN {DISTINCT_EVENTS} e
        ON e.user_id = m.user_id AND part_date >= reg_date AND part_date < reg_date + n
    WHERE reg_date >= DATE '2025-03-01' GROUP BY ALL
)
SELECT reg_month, country_name, milestone_day, count(*) AS users,
    count(*) FILTER (spend > 0) AS payers, sum(spend)::DECIMAL(22, 2) AS revenue,
    sum(spend)::DOUBLE / count(*) AS ltv
FROM spending GROUP BY ALL
"""

# Exact monthly spend per payer, whose percentiles approx_spend_quantiles estimates.
MONTHLY_PAYER_SPEND = f"""
SELECT strftime(part_date, '%Y%m') AS month, user_id, sum(amount) AS spend
FROM {DISTINCT_EVENTS} WHERE user_id IS NOT NULL GROUP BY ALL HAVING spend > 0
"""

# Actual revenue for the users in the LTV model's training and scoring sets.
NEW_USER_REVENUE = f"""
SELECT user_id,
    coalesce(sum(amount) FILTER (part_date - reg_date BETWEEN 0 AND 6), 0) AS revenue_7d,
    coalesce(sum(amount) FILTER (part_date - reg_date BETWEEN 0 AND 89), 0)::DOUBLE AS revenue_90d,
    reg_month <= '202505' AS is_training
FROM {MEMBERS} LEFT JOIN {DISTINCT_EVENTS} USING (user_id)
WHERE reg_month BETWEEN '202501' AND '202505' OR reg_month IN ('202509', '202510')
GROUP BY ALL
"""

ITEM_USAGE = f"""
WITH kept AS (
    SELECT *, if(json_valid(props), props, NULL) AS details
    FROM {DISTINCT_EVENTS} WHERE event_name IN ('gacha', 'item_use', 'gift')
),
members AS (
    SELECT event_id, j.key, j.type, j.value FROM kept, json_each(details) j
    QUALIFY row_number() OVER (PARTITION BY event_id, j.key ORDER BY j.id DESC) = 1
),
readable AS (
    SELECT i.event_id, i.value ->> '$' AS item_id,
        CASE WHEN q.type IS NULL THEN 1
            WHEN q.type LIKE '%BIGINT' THEN TRY_CAST(q.value::VARCHAR AS INT) END AS qty
    FROM members i LEFT JOIN members q ON q.event_id = i.event_id AND q.key = 'qty'
    WHERE i.key = 'item_id' AND i.type = 'VARCHAR' AND item_id <> '' AND qty IS NOT NULL
)
SELECT strftime(part_date, '%Y%m') AS month, event_name, item_id, count(*) AS event_count,
    count(DISTINCT user_id) AS users, sum(qty)::BIGINT AS quantity
FROM kept LEFT JOIN readable USING (event_id) GROUP BY ALL
"""

REVENUE_FORECAST = f"""
WITH users AS (
    SELECT *, datediff('month', DATE '2026-01-01', reg_date) AS born FROM {MEMBERS} WHERE born <= 0
),
visits AS (
    SELECT DISTINCT user_id, datediff('month', DATE '2026-01-01', d) AS m, 1 AS seen
    FROM {ACTIVE_DAYS}
),
spending AS (
    SELECT user_id, datediff('month', DATE '2026-01-01', part_date) AS m, sum(amount) AS spend
    FROM {DISTINCT_EVENTS} GROUP BY ALL
),
ages AS (
    SELECT country_name, m - born AS age, avg(coalesce(seen, 0)) AS r, avg(coalesce(spend, 0)) AS v
    FROM (SELECT *, unnest(range(greatest(born, -12), 1)) AS m FROM users)
    LEFT JOIN visits USING (user_id, m) LEFT JOIN spending USING (user_id, m) GROUP BY ALL
),
cohorts AS (
    SELECT country_name, born, 1::DOUBLE AS size FROM users
    UNION ALL
    SELECT country_name, unnest(range(1, 13)), size
    FROM (SELECT country_name, count(*) FILTER (born >= -5) / 6 AS size FROM users GROUP BY ALL)
)
SELECT c.country_name, (DATE '2026-01-01' + to_months(m::INT))::DATE AS data_date,
    sum(size) FILTER (born = m) AS nuu, coalesce(sum(size * r), 0) AS mau,
    coalesce(sum(size * v), 0) AS revenue
FROM (SELECT *, unnest(range(greatest(born, 1), 13)) AS m FROM cohorts) c
ASOF LEFT JOIN ages a ON a.country_name IS NOT DISTINCT FROM c.country_name AND m - born >= age
GROUP BY ALL
"""
