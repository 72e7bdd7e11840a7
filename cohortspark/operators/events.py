"""Filter the event table and aggregate item usage from its JSON properties."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.dates import format_month
from cohortspark.functions.json_values import with_json_value

RECENT_DAYS = 7
# Events whose JSON properties reference an item.
ITEM_EVENTS = ("gacha", "item_use", "gift")


def filter_recent_events(
    events: DataFrame, as_of: date | None = None, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return events from ``lookback_days`` before ``as_of`` (default: today), with no upper bound.

    The filter uses only ``part_date``, so older partitions are pruned.
    """
    return events.filter(
        F.col("part_date") >= (as_of or date.today()) - timedelta(lookback_days)
    )


def aggregate_item_usage(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events, users and quantity per month, item event and ``item_id``.

    ``props`` must be a JSON object with a non-empty string ``item_id`` and an optional ``qty``,
    a plain 32-bit integer that defaults to 1. Invalid events are grouped under a null ``item_id``.
    """
    raw_item_id, raw_qty = (
        F.try_variant_get("details", path, "variant") for path in ("$.item_id", "$.qty")
    )
    item_id = F.when(
        F.schema_of_variant(raw_item_id) == "STRING", raw_item_id.try_cast("string")
    )
    is_integer = F.schema_of_variant(raw_qty) == "BIGINT"
    quantity = F.when(raw_qty.isNull(), 1).when(is_integer, raw_qty.try_cast("int"))
    is_valid = (F.col("item_id") != "") & F.col("quantity").isNotNull()
    keys = ["month", "event_name", "item_id"]
    return (
        with_json_value(
            events.filter(F.col("event_name").isin(*ITEM_EVENTS)), "props", "details"
        )
        .withColumns(
            {
                "month": format_month("part_date"),
                "item_id": item_id,
                "quantity": quantity,
            }
        )
        .withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("item_id", "quantity")}
        )
        # Deduplicate redelivered events after parsing to avoid shuffling the JSON payload.
        .select(*keys, "event_id", "user_id", "quantity")
        .distinct()
        .groupBy(keys)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
            F.sum("quantity").alias("quantity"),
        )
    )
