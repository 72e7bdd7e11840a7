"""Data quality checks: report reconciliation, source comparison and arrival delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.dates import month_start, day_key_to_month_str
from cohortspark.functions.day_sets import day_bitmask, has_day
from cohortspark.functions.numbers import ratio
from cohortspark.functions.statuses import STATUS_RANKS
from cohortspark.operators.calendars import expand
from cohortspark.operators.users import REGULAR_ACCOUNT_FLAG, with_date


def reconcile_reports(
    statuses: DataFrame, account_flag: str = REGULAR_ACCOUNT_FLAG
) -> DataFrame:
    """Reconcile the different totals that the monthly reports produce from the same rows.

    ``type_total`` is the sum of the by-type report, which exceeds ``mau`` because of
    ``multi_type_users``. ``classified_users`` is the sum of the composition report's classes.
    ``excluded_users`` have no row matching ``account_flag``, so they appear in no report.
    """
    user_types = statuses.filter(F.col("user_id").isNotNull()).select(
        day_key_to_month_str("day_key").alias("month"),
        "user_id",
        "user_type",
        F.col("is_water").eqNullSafe(account_flag).alias("eligible"),
    )
    is_classified = F.col("eligible") & F.col("user_type").isin(*STATUS_RANKS)
    user_months = (
        user_types.distinct()
        .groupBy("month", "user_id")
        .agg(
            F.count_if("eligible").alias("types"),
            F.count_if(is_classified).alias("classes"),
        )
    )
    return user_months.groupBy("month").agg(
        F.count_if(F.col("types") > 0).alias("mau"),
        F.sum("types").alias("type_total"),
        F.count_if(F.col("types") > 1).alias("multi_type_users"),
        F.count_if(F.col("classes") > 0).alias("classified_users"),
        F.count_if(F.col("types") == 0).alias("excluded_users"),
    )


def compare_sources(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Count daily users found in the event store only, the warehouse only, or both."""
    event_activity = events.filter(F.col("user_id").isNotNull()).select(
        "user_id", "part_date"
    )
    warehouse_activity = with_date(activity).select("user_id", "activity_date")
    in_events = has_day("month", "event_days", "activity_date")
    in_warehouse = has_day("month", "warehouse_days", "activity_date")
    return (
        event_activity.unionByName(warehouse_activity, allowMissingColumns=True)
        .groupBy(
            "user_id",
            month_start(F.coalesce("part_date", "activity_date")).alias("month"),
        )
        .agg(
            day_bitmask("part_date").alias("event_days"),
            day_bitmask("activity_date").alias("warehouse_days"),
        )
        .withColumn("days", F.col("event_days").bitwiseOR(F.col("warehouse_days")))
        .transform(expand)
        .groupBy("activity_date")
        .agg(
            F.count_if(in_events & in_warehouse).alias("in_both"),
            F.count_if(~in_warehouse).alias("events_only"),
            F.count_if(~in_events).alias("warehouse_only"),
        )
    )


def compute_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Count rows per ``source`` and arrival delay, in days from ``day`` to ``arrived``.

    ``arrived_share`` is the cumulative fraction of the source's rows received within that delay.
    """
    delay = F.datediff(F.col("arrived").cast("date"), "day").alias("delay_days")
    source_window = Window.partitionBy("source")
    row_count_sum = F.sum("row_count")
    running_total = row_count_sum.over(source_window.orderBy("delay_days"))
    return (
        arrivals.groupBy("source", delay)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "arrived_share", ratio(running_total, row_count_sum.over(source_window))
        )
    )
