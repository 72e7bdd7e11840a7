-- The monthly KPIs on one line: the main app's user classes, and for all apps together the
-- active users, mean daily users, stickiness, registrations and next-day retention.
DECLARE OR REPLACE VARIABLE start_day INT DEFAULT 20250301;
DECLARE OR REPLACE VARIABLE main_app BIGINT DEFAULT 7101;

WITH user_classes AS (
    SELECT
        CAST(LEFT(CAST(day_key AS STRING), 6) AS INT) AS month,
        user_id,
        BOOL_OR(user_type <=> 'nuu') AS is_new,
        BOOL_OR(user_type <=> 'ruu') AS is_returning,
        BOOL_OR(user_type <=> 'ouu') AS is_old
    FROM daily_user_info
    WHERE day_key >= start_day AND app_id = main_app AND is_water = '不是水'
        AND user_id IS NOT NULL
    GROUP BY ALL
),
composition AS (
    SELECT
        month,
        COUNT(*) AS mau,
        COUNT_IF(is_new) AS nuu,
        COUNT_IF(is_returning AND NOT is_new) AS ruu,
        COUNT_IF(is_old AND NOT is_returning AND NOT is_new) AS ouu
    FROM user_classes
    GROUP BY month
),
visits AS (
    SELECT DISTINCT user_id, TRY_TO_DATE(CAST(day_key AS STRING), 'yyyyMMdd') AS day
    FROM user_active
    WHERE day_key BETWEEN start_day AND 99991231 AND user_id IS NOT NULL
),
engagement AS (
    SELECT
        YEAR(month_start) * 100 + MONTH(month_start) AS month,
        COUNT(*) AS all_app_users,
        SUM(days) / DAY(LAST_DAY(month_start)) AS mean_dau
    FROM (
        SELECT TRUNC(day, 'month') AS month_start, user_id, COUNT(*) AS days
        FROM visits
        WHERE day IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY month_start
),
first_days AS (
    SELECT user_id, MIN(TRY_TO_DATE(CAST(day_key AS STRING), 'yyyyMMdd')) AS day
    FROM user_reg
    WHERE day_key BETWEEN 10000101 AND 99991231 AND user_id IS NOT NULL
    GROUP BY user_id
),
acquisition AS (
    SELECT
        YEAR(f.day) * 100 + MONTH(f.day) AS month,
        COUNT(*) AS registrations,
        CAST(ROUND(100.0 * COUNT(v.user_id) / COUNT(*), 2) AS DOUBLE) AS d1_rr
    FROM first_days f
    LEFT JOIN visits v ON v.user_id = f.user_id AND v.day = DATE_ADD(f.day, 1)
    WHERE f.day >= TO_DATE(CAST(start_day AS STRING), 'yyyyMMdd')
    GROUP BY ALL
)
SELECT
    CAST(month AS STRING) AS month,
    COALESCE(mau, 0) AS mau,
    COALESCE(nuu, 0) AS nuu,
    COALESCE(ruu, 0) AS ruu,
    COALESCE(ouu, 0) AS ouu,
    COALESCE(all_app_users, 0) AS all_app_users,
    COALESCE(mean_dau, 0) AS mean_dau,
    mean_dau / all_app_users AS stickiness,
    COALESCE(registrations, 0) AS registrations,
    d1_rr
FROM composition
FULL JOIN engagement USING (month)
FULL JOIN acquisition USING (month)
ORDER BY month;
