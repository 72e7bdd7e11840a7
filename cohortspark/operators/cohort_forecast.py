"""Forecast users and revenue per country from registration cohort age curves.

Months are offsets from the last observed month (month 0). Raw rows are aggregated to user-months
before the join, and later steps have one row per country and month or cohort age.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_range, union_all
from cohortspark.functions.dates import calendar_months_between, shift_month
from cohortspark.functions.numbers import zero_if_null, ratio
from cohortspark.operators.users import get_distinct_payments, with_date

# Number of recent months averaged to get the baseline size of future cohorts.
BASELINE_MONTHS = 6


def forecast_by_cohort_age(
    registrations: DataFrame,
    activity: DataFrame,
    events: DataFrame,
    last_month: date,
    observed_months: int,
    horizon_months: int,
    growth_factor: float,
) -> DataFrame:
    """Forecast monthly ``nuu``, ``mau`` and ``revenue`` per country over ``horizon_months``.

    ``activity`` and ``events`` cover the ``observed_months`` up to ``last_month``, and
    ``registrations`` holds the users registered by the end of that month. The active-user rate and
    revenue per registered user are computed for each cohort age. An unobserved age falls back to
    the nearest lower observed age.
    """

    def month_offset(date_col: str) -> Column:
        return calendar_months_between(F.lit(last_month), date_col)

    # Wrap the country in a struct to make the join key null-safe.
    country = F.struct("country_name").alias("country")
    registrations = registrations.select(
        "user_id", country, month_offset("reg_date").alias("born")
    )
    cohorts = registrations.groupBy("country", "born").agg(F.count("*").alias("size"))
    age = F.col("month") - F.col("born")

    visits = with_date(activity).withColumns(
        {"month": month_offset("activity_date"), "seen": F.lit(1)}
    )
    payments = get_distinct_payments(events).withColumn(
        "month", month_offset("part_date")
    )
    user_months = (
        union_all([visits, payments])
        .groupBy("user_id", "month")
        .agg(F.max("seen").alias("active"), F.sum("amount").alias("spend"))
        .join(registrations, "user_id")
    )
    observed_offsets = F.sequence(F.lit(1 - observed_months), F.lit(0))
    cohort_months = cohorts.withColumn("month", F.explode(observed_offsets))
    per_user_metrics = [
        ratio(zero_if_null(F.sum(name)), F.sum("size")).alias(name)
        for name in ("active", "spend")
    ]
    curves = (
        union_all([cohort_months, user_months])
        .groupBy("country", age.alias("age"))
        .agg(*per_user_metrics)
        .filter("age >= 0")
        .groupBy("country")
        .agg(F.collect_list(F.struct("age", "active", "spend")).alias("curve"))
    )

    recent_registrations = F.sum(
        F.when(F.col("born") > -BASELINE_MONTHS, F.col("size"))
    )
    expected_size = zero_if_null(recent_registrations) / BASELINE_MONTHS * growth_factor
    future_cohorts = cohorts.groupBy("country").agg(expected_size.alias("size"))
    curve_point = F.array_max(F.filter("curve", lambda point: point["age"] <= age))
    return (
        union_all(
            [cohorts, future_cohorts.withColumn("born", explode_range(horizon_months))]
        )
        .withColumn("month", explode_range(horizon_months))
        .filter("born <= month")
        .join(curves, "country")
        .withColumn("point", curve_point)
        .withColumn(
            "data_date", F.add_months(F.lit(shift_month(last_month, 0)), "month")
        )
        .groupBy("country.country_name", "data_date")
        .agg(
            F.sum(F.when(age == 0, F.col("size"))).alias("nuu"),
            zero_if_null(F.sum(F.col("size") * F.col("point.active"))).alias("mau"),
            zero_if_null(F.sum(F.col("size") * F.col("point.spend"))).alias("revenue"),
        )
    )
