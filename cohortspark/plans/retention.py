"""Retention reports and the next-month retention model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.dates import shift_month
from cohortspark.operators import learning, retention, users
from cohortspark.plans.defaults import (
    AS_OF,
    KEY_MARKETS,
    PERIOD_END,
    START_DATE,
    START_DAY,
)
from cohortspark.plans.delivery import export_report
from cohortspark.plans.inputs import read_members
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import new_scratch_path, materialize


def day1_retention_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    countries: Sequence[str] = KEY_MARKETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export monthly new-user counts and day-1 retention percentages for the given countries."""
    date_filter = F.col("day_key") >= start_day
    registrations = read_table(spark, data_dir, "user_reg").filter(
        date_filter & F.col("country_name").isin(list(countries))
    )
    activity = read_table(spark, data_dir, "user_active").filter(date_filter)
    report = retention.compute_exact_day_retention(
        registrations, activity, days=[1]
    ).select("reg_month", "country_name", "nuu", F.col("retention_pct").alias("d1_rr"))
    return export_report(
        report, "day1_retention", output_dir, ["reg_month", "country_name"]
    )


def day_n_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    days: Sequence[int] = retention.MILESTONE_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute exact-day retention by registration month and country for each of ``days``."""
    date_filter = F.col("day_key") >= start_day
    registrations = users.with_date(
        read_table(spark, data_dir, "user_reg").filter(date_filter)
    )
    activity = read_table(spark, data_dir, "user_active").filter(date_filter)
    return retention.compute_exact_day_retention(registrations, activity, days, as_of)


def retention_change_check(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 1,
    start: date = START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Test month-over-month changes in each country's day-n retention for significance.

    Users who have not reached day n by ``as_of`` are excluded to avoid a false latest-month drop.
    """
    registrations = read_table(spark, data_dir, "user_reg")
    mature_users = users.with_date(
        users.filter_date_range(registrations, start, as_of - timedelta(n))
    )
    activity = users.filter_date_range(
        read_table(spark, data_dir, "user_active"), start, as_of
    )
    return retention.compute_monthly_changes(
        retention.compute_exact_day_retention(mature_users, activity, [n])
    )


def monthly_cohort_retention(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE, as_of: date = AS_OF
) -> DataFrame:
    """Build the cohort triangle: active users by cohort month and months since registration."""
    members = read_members(spark, data_dir)
    activity = users.filter_date_range(
        read_table(spark, data_dir, "user_active"), start
    )
    return retention.build_cohort_triangle(
        members.filter(F.col("reg_date") >= start), activity, as_of
    )


def next_month_retention_model(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = PERIOD_END,
    model_path: str | None = None,
) -> DataFrame:
    """Train on earlier months and predict retention probability for users active in ``month``.

    Data dated after ``month`` is not read, which prevents leakage of future information.
    """
    model_path = model_path or new_scratch_path(spark, "stay-model")
    month, month_end = month.replace(day=1), shift_month(month, 1) - timedelta(1)
    activity, registrations = (
        users.filter_date_range(read_table(spark, data_dir, name), last=month_end)
        for name in ("user_active", "user_reg")
    )
    features = materialize(
        learning.build_user_month_features(
            activity, users.get_first_registrations(registrations)
        )
    )
    learning.train_retention_model(features.filter(F.col("month") < month), model_path)
    predictions = learning.predict_retention(
        features.filter(F.col("month") == month), model_path
    )
    return predictions.select("user_id", "active_days", "p_active")
