"""Daily and monthly retention of new users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_range
from cohortspark.functions.dates import (
    day_key_to_date,
    format_month,
    month_start,
    day_key_to_month_str,
    calendar_months_between,
)
from cohortspark.functions.day_sets import has_day
from cohortspark.functions.numbers import zero_if_null, percent, ratio
from cohortspark.operators.calendars import build_activity_calendars, expand
from cohortspark.operators.users import compute_daily_spend

# The days on which retention and lifetime value are commonly compared.
MILESTONE_DAYS = (1, 3, 7, 14, 30, 60, 90)


def compute_exact_day_retention(
    registrations: DataFrame,
    activity: DataFrame,
    days: Sequence[int] = MILESTONE_DAYS,
    as_of: date = date.max,
) -> DataFrame:
    """Compute day-n retention per ``reg_month``, country and ``n`` in ``days``.

    A user counts once in every group they registered in, and is retained if active exactly n days
    after any of their registrations there. The denominator ``nuu`` includes users too new to have
    reached day n; ``mature_users`` counts those who had by ``as_of``. Each registration joins
    only to the few monthly calendars of its user that overlap the range of ``days``.
    """
    signups = (
        registrations.select("user_id", "day_key", "country_name")
        .distinct()
        .withColumns(
            {
                "reg_month": day_key_to_month_str("day_key"),
                "reg_date": day_key_to_date("day_key"),
            }
        )
    )
    calendars = build_activity_calendars(activity).withColumnRenamed(
        "user_id", "visitor_id"
    )
    user_id = F.col("user_id")
    join_condition = (user_id == F.col("visitor_id")) & F.col("month").between(
        month_start(F.date_add("reg_date", min(days))),
        F.date_add("reg_date", max(days)),
    )
    outcomes = [
        F.struct(
            F.lit(n).alias("n"),
            F.bool_or(has_day("month", "days", F.date_add("reg_date", n))).alias(
                "seen"
            ),
            (F.date_add(F.min("reg_date"), n) <= as_of).alias("mature"),
        )
        for n in dict.fromkeys(days)
    ]
    cohort_keys = ["reg_month", "country_name"]
    return (
        signups.join(calendars, join_condition, "left")
        .groupBy(*cohort_keys, user_id)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*cohort_keys, user_id, F.inline("outcomes"))
        .groupBy(*cohort_keys, "n")
        .agg(
            F.count(user_id).alias("nuu"),
            F.count(F.when(F.col("mature"), user_id)).alias("mature_users"),
            F.count(F.when(F.col("seen"), user_id)).alias("retained"),
        )
        .withColumn("retention_pct", percent("retained", "nuu"))
    )


def compute_monthly_changes(retention: DataFrame) -> DataFrame:
    """Compare each country's retention with that of the previous calendar month.

    ``retention`` comes from ``compute_exact_day_retention``. ``z_score`` is the change in standard
    errors (a two-proportion z-test); an absolute value above about 2 is statistically significant.
    """
    window = Window.partitionBy("country_name", "n").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    previous_counts = F.when(
        is_consecutive, F.lag(F.struct("nuu", "retained")).over(window)
    )
    users = F.col("nuu")
    previous_users = F.col("before.nuu")
    pooled_rate = ratio(
        F.col("retained") + F.col("before.retained"), users + previous_users
    )
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / users + 1 / previous_users)
    )
    return (
        retention.filter(users > 0)
        .withColumn("month", day_key_to_date(F.concat("reg_month", F.lit("01"))))
        .withColumn("before", previous_counts)
        .withColumn("rate", ratio("retained", users))
        .withColumn("previous_rate", ratio(F.col("before.retained"), previous_users))
        .withColumn(
            "z_score", ratio(F.col("rate") - F.col("previous_rate"), standard_error)
        )
        .select(
            "reg_month", "country_name", "n", "nuu", "rate", "previous_rate", "z_score"
        )
    )


def build_cohort_triangle(
    members: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Count each monthly cohort's active users in every month through the month of ``as_of``.

    ``members`` has one row per user, with their ``reg_date``.
    """
    cohort_age = calendar_months_between("cohort", F.lit(as_of))
    members = members.select("user_id", month_start("reg_date").alias("cohort")).filter(
        cohort_age >= 0
    )
    cohort_sizes = (
        members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), cohort_age)))
    )
    active_counts = (
        build_activity_calendars(activity)
        .join(members, "user_id")
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("months_since")
        )
        .count()
    )
    return cohort_sizes.join(active_counts, ["cohort", "months_since"], "left").select(
        format_month("cohort").alias("reg_month"),
        "months_since",
        "cohort_users",
        zero_if_null("count").alias("active_users"),
        percent(zero_if_null("count"), "cohort_users").alias("retention_pct"),
    )


def build_daily_curves(
    members: DataFrame,
    activity: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    horizon: int,
    as_of: date,
) -> DataFrame:
    """Build the LTV model's input: each cohort's retention and ARPU on days 1 to ``horizon``.

    ``members`` has one row per user, with ``reg_date`` (their day 1) and the cohort's ``keys``.
    The retention denominator is the number of members who have reached that day by ``as_of``.
    ARPU is revenue per active member, because the model multiplies it by retention. Both are
    null on days that no member has reached.
    """
    is_mature = F.date_add("reg_date", F.col("num_day") - 1) <= as_of
    mature_counts = (
        members.groupBy(*dict.fromkeys([*keys, "reg_date"]))
        .count()
        .withColumn("num_day", explode_range(horizon))
        .select(*keys, "num_day", F.when(is_mature, F.col("count")).alias("reached"))
    )
    spend_by_day = (
        compute_daily_spend(events)
        .groupBy("user_id", month_start("part_date").alias("month"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("part_date", "spend"))).alias(
                "spend"
            )
        )
    )
    day = F.col("activity_date")
    active_user_days = (
        build_activity_calendars(activity)
        .join(spend_by_day, ["user_id", "month"], "left")
        .join(members, "user_id")
        .transform(expand)
        .withColumn("num_day", F.datediff(day, "reg_date") + 1)
        .filter(F.col("num_day").between(1, horizon) & (day <= as_of))
        .select(
            *keys, "num_day", "user_id", F.try_element_at("spend", day).alias("spend")
        )
    )
    arpu = F.when(
        F.col("reached_users") > 0, zero_if_null(ratio("revenue", "active_users"))
    )
    return (
        mature_counts.unionByName(active_user_days, allowMissingColumns=True)
        .groupBy(*keys, "num_day")
        .agg(
            zero_if_null(F.sum("reached")).alias("reached_users"),
            F.count("user_id").alias("active_users"),
            F.sum("spend").alias("revenue"),
        )
        .withColumns(
            {"actual_rr": ratio("active_users", "reached_users"), "actual_arpu": arpu}
        )
        .drop("revenue")
    )
