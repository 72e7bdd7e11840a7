-- Revenue so far per new user, within their first 1, 7, 30 and 90 days, by day of registration.
WITH members AS (
    SELECT user_id, MIN(TRY_TO_DATE(CAST(day_key AS STRING), 'yyyyMMdd')) AS reg_date
    FROM user_reg
    WHERE day_key BETWEEN 10000101 AND 99991231 AND user_id IS NOT NULL
    GROUP BY user_id
),
daily_spend AS (
    SELECT user_id, part_date, SUM(amount) AS spend
    FROM (SELECT DISTINCT event_id, user_id, part_date, amount FROM game_events WHERE amount <> 0)
    GROUP BY user_id, part_date
),
member_spend AS (
    SELECT
        reg_date,
        SUM(spend) FILTER (WHERE part_date = reg_date) AS day_1,
        SUM(spend) FILTER (WHERE DATEDIFF(part_date, reg_date) BETWEEN 0 AND 6) AS day_7,
        SUM(spend) FILTER (WHERE DATEDIFF(part_date, reg_date) BETWEEN 0 AND 29) AS day_30,
        SUM(spend) FILTER (WHERE DATEDIFF(part_date, reg_date) BETWEEN 0 AND 89) AS day_90
    FROM members
    LEFT JOIN daily_spend USING (user_id)
    WHERE reg_date IS NOT NULL
    GROUP BY user_id, reg_date
)
SELECT
    reg_date,
    COUNT(*) AS new_users,
    CAST(COALESCE(SUM(day_1), 0) AS DOUBLE) / COUNT(*) AS ltv_1,
    CAST(COALESCE(SUM(day_7), 0) AS DOUBLE) / COUNT(*) AS ltv_7,
    CAST(COALESCE(SUM(day_30), 0) AS DOUBLE) / COUNT(*) AS ltv_30,
    CAST(COALESCE(SUM(day_90), 0) AS DOUBLE) / COUNT(*) AS ltv_90
FROM member_spend
GROUP BY reg_date;
