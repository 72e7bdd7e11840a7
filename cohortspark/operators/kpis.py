"""Exact counts of active users.

Every count first deduplicates its input to one row per user and period. That step is keyed by
user, so a large month or country causes no skew; later stages shuffle only partial counts. The
monthly reports take the month from the day key's digits, as the warehouse's own reports do, so
an invalid date such as 31 April still counts toward April.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.dates import day_key_to_month_int, day_key_to_month_str
from cohortspark.functions.numbers import zero_if_null, ratio
from cohortspark.functions.statuses import STATUS_RANKS, status_rank
from cohortspark.operators.calendars import build_activity_calendars, expand_with_gaps
from cohortspark.operators.users import filter_date_range

# Trailing window sizes for the rolling counts, in days.
ROLLING_WINDOWS = {"dau": 1, "users_7d": 7, "users_30d": 30}


def count_monthly_active_users(statuses: DataFrame) -> DataFrame:
    """Count distinct users per month."""
    month = day_key_to_month_str("day_key").alias("month")
    return statuses.groupBy(month).agg(F.count_distinct("user_id").alias("mau"))


def count_users_by_type(statuses: DataFrame) -> DataFrame:
    """Count distinct users per month and daily type. A user counts under every type they had."""
    month = day_key_to_month_int("day_key").alias("month")
    return statuses.groupBy(month, "user_type").agg(
        F.count_distinct("user_id").alias("users")
    )


def compute_monthly_ranks(statuses: DataFrame) -> DataFrame:
    """Return the minimum ``status_rank`` per user and month. Null user IDs are grouped together."""
    return statuses.groupBy(
        day_key_to_month_str("day_key").alias("month"), "user_id"
    ).agg(F.min(status_rank("user_type")).alias("status_rank"))


def compute_monthly_composition(statuses: DataFrame) -> DataFrame:
    """Count monthly users by mutually exclusive status. ``mau`` includes unclassified users."""
    status_counts = [
        F.count(F.when(F.col("status_rank") == rank, F.col("user_id"))).alias(name)
        for name, rank in STATUS_RANKS.items()
    ]
    return (
        compute_monthly_ranks(statuses)
        .groupBy("month")
        .agg(*status_counts, F.count("user_id").alias("mau"))
    )


def count_users_by_country(activity: DataFrame, registrations: DataFrame) -> DataFrame:
    """Count distinct users per month and registration country.

    A user registered in two countries counts in both. Unregistered users have a null country.
    """
    user_months = activity.select(
        day_key_to_month_str("day_key").alias("month"), "user_id"
    ).distinct()
    countries = registrations.select("user_id", "country_name").distinct()
    return (
        user_months.join(countries, "user_id", "left")
        .groupBy("month", "country_name")
        .agg(F.count("user_id").alias("active_users"))
    )


def compute_mau_snapshots(
    statuses: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Compute MAU from the rows loaded as of each run time (indexed by ``run``) in one pass."""
    cutoffs = F.lit([run_time.isoformat() for run_time in run_times]).cast(
        "array<timestamp_ntz>"
    )
    return (
        statuses.filter(F.col("loaded_at") <= F.array_max(cutoffs))
        .groupBy(day_key_to_month_str("day_key").alias("month"), "user_id")
        .agg(F.min("loaded_at").alias("first_load"))
        .select("*", F.posexplode(cutoffs).alias("run", "cutoff"))
        .filter(F.col("first_load") <= F.col("cutoff"))
        .groupBy("run", "month")
        .agg(F.count("user_id").alias("mau"))
    )


def compute_restatements(snapshots: DataFrame) -> DataFrame:
    """Compute ``added``, the change in each month's MAU since the previous ``run_date``."""
    month_window = Window.partitionBy("month").orderBy("run_date")
    return snapshots.withColumn("added", F.col("mau") - F.lag("mau").over(month_window))


def compute_rolling_active_users(
    activity: DataFrame, start: date, end: date
) -> DataFrame:
    """Count exact daily, 7-day and 30-day active users for every date from ``start`` to ``end``.

    Each user is counted on their earliest active day in a window: the one whose previous active
    day falls outside it. Plain counts grouped by date and gap therefore replace distinct counts
    over thirty copies of the activity.
    """
    max_window = max(ROLLING_WINDOWS.values())
    calendars = build_activity_calendars(
        filter_date_range(activity, start - timedelta(max_window - 1), end)
    )
    gap_counts = (
        expand_with_gaps(calendars)
        .groupBy("activity_date", F.least("gap_days", F.lit(max_window)).alias("gap"))
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_window - 1))))
        .withColumn("activity_date", F.date_add("activity_date", "age"))
        .filter(F.col("activity_date").between(start, end))
    )
    date_spine = activity.sparkSession.range(
        0, (end - start).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("activity_date"))

    def count_users_in_window(window_days: int) -> Column:
        is_earliest = F.col("age").between(window_days - F.col("gap"), window_days - 1)
        return zero_if_null(F.sum(F.when(is_earliest, F.col("count"))))

    return (
        gap_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(
            *(
                count_users_in_window(days).alias(name)
                for name, days in ROLLING_WINDOWS.items()
            )
        )
        .withColumn("stickiness", ratio("dau", "users_30d"))
    )
