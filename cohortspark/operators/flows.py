"""Month-over-month user status transitions.

Daily rows are aggregated to one row per user and month before window functions compare adjacent
months, so the size of each window partition is bounded by the number of months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_values
from cohortspark.functions.dates import format_month, month_start
from cohortspark.functions.statuses import (
    NEW,
    OLD,
    RETURNING,
    STATUS_RANKS,
    status_name,
    status_rank,
)
from cohortspark.operators.users import with_adjacent_month_flags
from cohortspark.sources.workspace import materialize

INACTIVE = "inactive"


def rank_user_months(daily_statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each user's active months with the minimum ``status_rank`` and adjacent-month flags."""
    user_months = daily_statuses.groupBy(
        *keys, "user_id", month_start("activity_date").alias("month")
    ).agg(F.min(status_rank("user_type")).alias("status_rank"))
    return with_adjacent_month_flags(user_months, keys)


def compute_monthly_flows(daily_statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the MAU model's input: monthly user counts and next-month retention per status.

    The retention rate is null for a status with no users. The latest month's rates are 0 because
    the following month is not in the data yet; see ``drop_latest_month``.
    """
    status_filters = {
        name: F.col("status_rank") == STATUS_RANKS[name]
        for name in (NEW, OLD, RETURNING)
    }
    retained_flag = F.col("stays_active").cast("int")
    return (
        rank_user_months(daily_statuses, keys)
        .groupBy(*keys, F.col("month").alias("data_date"))
        .agg(
            *(
                F.count_if(has_status).alias(name)
                for name, has_status in status_filters.items()
            ),
            F.count("*").alias("mau"),
            *(
                F.avg(F.when(has_status, retained_flag)).alias(f"{name}_retention_rate")
                for name, has_status in status_filters.items()
            ),
        )
    )


def drop_latest_month(flows: DataFrame) -> DataFrame:
    """Drop the latest month across all series, as its unknown rates would bias forecasts low."""
    flows = materialize(flows)
    return flows.filter(F.col("data_date") < flows.select(F.max("data_date")).scalar())


def count_transitions(daily_statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count users per month by their previous and current month's status.

    A user is 'inactive' in a month with no rows. Inactive-to-inactive transitions are not counted.
    """
    user_window = Window.partitionBy(*keys, "user_id").orderBy("month")
    user_months = rank_user_months(daily_statuses, keys).withColumn(
        "previous_rank", F.lag("status_rank").over(user_window)
    )

    def build_transition(
        month: Column, from_status: Column, to_status: Column
    ) -> Column:
        return F.struct(
            month.alias("month"),
            from_status.alias("from_status"),
            to_status.alias("to_status"),
        )

    status = status_name("status_rank")
    previous_status = F.when(
        F.col("was_active"), status_name("previous_rank")
    ).otherwise(INACTIVE)
    inflow = build_transition(F.col("month"), previous_status, status)
    churn = build_transition(F.add_months("month", 1), status, F.lit(INACTIVE))
    transitions = F.when(F.col("stays_active"), F.array(inflow)).otherwise(
        F.array(inflow, churn)
    )
    counts = materialize(
        user_months.select(*keys, F.inline(transitions))
        .groupBy(*keys, "month", "from_status", "to_status")
        .agg(F.count("*").alias("users"))
    )
    # Exclude the boundary months: all users appear to activate in the first month of the data
    # and to churn after the last.
    min_month, max_month = (
        counts.select(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    return counts.filter(
        (F.col("month") > min_month) & (F.col("month") < max_month)
    ).withColumn("month", format_month("month"))


def compute_decline_breakdown(
    calendars: DataFrame, registrations: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Break down each country's change in active users into churn, new users and other gains.

    ``registrations`` has one row per registered user; unmatched users get a null country.
    """
    user_months = with_adjacent_month_flags(calendars).join(
        registrations, "user_id", "left"
    )
    is_new = month_start("reg_date").eqNullSafe(F.col("month"))
    was_inactive = ~F.col("was_active")
    counts = user_months.groupBy("country_name", "month").agg(
        F.count("*").alias("users"),
        F.count_if(~F.col("stays_active")).alias("leaving"),
        F.count_if(was_inactive & is_new).alias("new"),
        F.count_if(was_inactive & ~is_new).alias("other"),
    )

    # Each month's counts feed its own row (age 0) and, as lagged values, the next month's (age 1).
    def sum_at_lag(column: str, lag: int) -> Column:
        return F.sum(F.when(F.col("age") == lag, F.col(column)).otherwise(0))

    return (
        counts.withColumn("age", explode_values([0, 1]))
        .withColumn("month", F.add_months("month", "age"))
        .filter(F.col("month").between(first_month.replace(day=1), last_month))
        .groupBy(format_month("month").alias("month"), "country_name")
        .agg(
            sum_at_lag("users", 1).alias("previous_users"),
            sum_at_lag("leaving", 1).alias("lost"),
            sum_at_lag("new", 0).alias("gained_new"),
            sum_at_lag("other", 0).alias("gained_other"),
            sum_at_lag("users", 0).alias("active_users"),
        )
    )
