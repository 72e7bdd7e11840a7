-- Every use of an item, as delivered; support searches this log for accounts and item codes.
SELECT
    event_id,
    "#user_id" AS user_id,
    "#event_time" AS event_time,
    "$part_date" AS part_date,
    props
FROM game_events
WHERE "#event_name" = 'item_use';
