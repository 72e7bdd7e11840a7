-- Maps every account ID to what the event store and the registration table know about it.
-- Accounts known to only one of the two have nulls for the other.
WITH seen AS (
    SELECT user_id, MIN(part_date) AS first_seen, MAX(part_date) AS last_seen
    FROM game_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
registrations AS (
    SELECT user_id, country_name, TRY_TO_DATE(CAST(day_key AS STRING), 'yyyyMMdd') AS reg_date
    FROM user_reg
    WHERE day_key BETWEEN 10000101 AND 99991231 AND user_id IS NOT NULL
),
registered AS (
    SELECT
        user_id,
        MIN(reg_date) AS reg_date,
        MIN_BY(country_name, STRUCT(reg_date, country_name IS NULL, country_name)) AS country_name
    FROM registrations
    WHERE reg_date IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, reg_date, country_name, first_seen, last_seen
FROM seen
FULL JOIN registered USING (user_id);
