-- What the gacha hands out: pulls, players and quantity for each month and item.
-- Pulls whose details are missing or cut off appear under a null item.
WITH pulls AS (
    SELECT DISTINCT
        event_id,
        user_id,
        DATE_FORMAT(part_date, 'yyyyMM') AS month,
        details.item_id,
        TRY_CAST(details.qty AS BIGINT) AS qty
    FROM game_events
    LATERAL VIEW JSON_TUPLE(props, 'item_id', 'qty') details AS item_id, qty
    WHERE event_name = 'gacha'
)
SELECT
    month,
    item_id,
    COUNT(*) AS pulls,
    COUNT(DISTINCT user_id) AS players,
    COALESCE(SUM(qty), 0) AS quantity
FROM pulls
GROUP BY month, item_id;
