-- The daily dashboard line: active users, payers, pay rate, revenue, and revenue per user and payer.
WITH distinct_events AS (
    -- Only events that move money need their ID to be counted once; the rest merge at the source.
    SELECT DISTINCT part_date, user_id, IF(amount <> 0, event_id, NULL) AS payment_id, amount
    FROM game_events
),
user_days AS (
    SELECT part_date, user_id, SUM(amount) AS spend, MAX(amount) > 0 AS paid
    FROM distinct_events
    GROUP BY part_date, user_id
),
days AS (
    SELECT
        part_date,
        COUNT(user_id) AS active_users,
        COUNT(user_id) FILTER (WHERE paid) AS payers,
        CAST(COALESCE(SUM(spend), 0) AS DECIMAL(22, 2)) AS revenue
    FROM user_days
    GROUP BY part_date
)
SELECT
    *,
    TRY_DIVIDE(payers, active_users) AS pay_rate,
    TRY_DIVIDE(CAST(revenue AS DOUBLE), active_users) AS arpu,
    TRY_DIVIDE(CAST(revenue AS DOUBLE), payers) AS arppu
FROM days;
