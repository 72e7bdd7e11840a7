"""Daily and cohort revenue metrics. Amounts are summed as decimals; refunds are negative."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.numbers import money_sum, ratio
from cohortspark.operators.calendars import build_calendars, expand
from cohortspark.operators.retention import MILESTONE_DAYS
from cohortspark.operators.users import compute_daily_spend


def compute_daily_revenue(events: DataFrame, members: DataFrame) -> DataFrame:
    """Compute active users, payers, revenue and ARPU per ``part_date`` and country.

    ``members`` has one row per registered user. Events with an unregistered or null user are
    grouped under a null country.
    """
    visits = expand(
        build_calendars(events, "part_date").join(members, "user_id", "left")
    )
    daily_spend = compute_daily_spend(events).join(members, "user_id", "left")
    return (
        visits.withColumns(
            {"part_date": F.col("activity_date"), "is_visit": F.lit(True)}
        )
        .unionByName(daily_spend, allowMissingColumns=True)
        .groupBy("part_date", "country_name")
        .agg(
            F.count(F.when(F.col("is_visit"), F.col("user_id"))).alias("active_users"),
            F.count(F.when(F.col("paid"), F.col("user_id"))).alias("payers"),
            money_sum("spend").alias("revenue"),
        )
        .withColumn("arpu", ratio("revenue", "active_users"))
    )


def compute_realized_ltv(
    members: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of: date,
    milestones: Sequence[int] = MILESTONE_DAYS,
) -> DataFrame:
    """Compute each cohort's revenue per user over its first N days, for each milestone N.

    Only users who completed N days by ``as_of`` are counted, so recent cohorts are not understated.
    """
    num_day = F.datediff("part_date", "reg_date") + 1
    periods = [
        F.struct(
            F.lit(days).alias("milestone_day"),
            F.sum(F.when(num_day.between(1, days), F.col("spend"))).alias("spend"),
        )
        for days in dict.fromkeys(milestones)
    ]
    return (
        members.join(compute_daily_spend(events), "user_id", "left")
        .groupBy(*dict.fromkeys(["user_id", "reg_date", *keys]))
        .agg(F.array(*periods).alias("periods"))
        .select("*", F.inline("periods"))
        .filter(F.date_add("reg_date", F.col("milestone_day") - 1) <= as_of)
        .groupBy(*keys, "milestone_day")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("spend") > 0).alias("payers"),
            money_sum("spend").alias("revenue"),
        )
        .withColumn("ltv", ratio("revenue", "users"))
    )
