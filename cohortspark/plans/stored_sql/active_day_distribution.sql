-- How many users were active on one day of a month, on two days, and so on.
DECLARE OR REPLACE VARIABLE start_day INT DEFAULT 20250301;

CREATE OR REPLACE TEMPORARY VIEW monthly_days AS
SELECT
    LEFT(CAST(day_key AS STRING), 6) AS month,
    user_id,
    COUNT(DISTINCT day_key) AS active_days
FROM user_active
WHERE user_id IS NOT NULL AND day_key >= start_day
GROUP BY ALL;

SELECT month, active_days, COUNT(*) AS users
FROM monthly_days
GROUP BY ALL;
