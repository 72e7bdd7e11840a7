"""Revenue and item usage reports, the revenue forecast, and the early LTV model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.dates import shift_month
from cohortspark.operators import learning, revenue, sketches, users
from cohortspark.operators.cohort_forecast import forecast_by_cohort_age
from cohortspark.operators.events import aggregate_item_usage
from cohortspark.operators.mau import FORECAST_MONTHS
from cohortspark.plans.defaults import AS_OF, START_DATE
from cohortspark.plans.delivery import export_report
from cohortspark.plans.inputs import read_new_users_and_events, read_members
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import new_scratch_path, materialize


def daily_revenue_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export daily active users, payers, revenue and revenue per active user, by country."""
    members = read_members(spark, data_dir)
    report = revenue.compute_daily_revenue(
        read_table(spark, data_dir, "game_events"), members
    )
    return export_report(report, "daily_revenue", output_dir)


def item_usage_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export monthly gacha draws, uses and gifts per item, parsed from event properties."""
    return export_report(
        aggregate_item_usage(read_table(spark, data_dir, "game_events")),
        "item_usage",
        output_dir,
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: date = AS_OF,
    observed_months: int = 13,
    months: int = FORECAST_MONTHS,
    growth: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each country's revenue and active-user forecast, based on cohort age.

    Rates by cohort age are estimated from the ``observed_months`` ending with ``last_month``.
    ``growth`` scales the number of new users in each forecast month.
    """
    if observed_months < 1:
        raise ValueError(f"At least one month must be observed, got {observed_months}")
    start_date = shift_month(last_month, 1 - observed_months)
    end_date = shift_month(last_month, 1) - timedelta(1)
    forecast = forecast_by_cohort_age(
        materialize(
            read_members(spark, data_dir).filter(F.col("reg_date") <= end_date)
        ),
        users.filter_date_range(
            read_table(spark, data_dir, "user_active"), start_date, end_date
        ),
        read_table(spark, data_dir, "game_events").filter(
            F.col("part_date").between(start_date, end_date)
        ),
        last_month,
        observed_months,
        months,
        growth,
    )
    return export_report(
        forecast, "revenue_forecast", output_dir, ["country_name", "data_date"]
    )


def realized_ltv(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE, as_of: date = AS_OF
) -> DataFrame:
    """Compute realized LTV per new user at each milestone day, for comparison with projections."""
    members, events = read_new_users_and_events(spark, data_dir, start, as_of)
    return revenue.compute_realized_ltv(
        members, events, ["reg_month", "country_name"], as_of
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly spend per payer to show its skew."""
    return sketches.estimate_spend_percentiles(
        read_table(spark, data_dir, "game_events")
    )


def early_ltv_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_first: date = date(2025, 1, 1),
    train_last: date = date(2025, 5, 31),
    score_first: date = date(2025, 9, 1),
    score_last: date = date(2025, 10, 31),
    model_path: str | None = None,
) -> DataFrame:
    """Predict new users' 90-day revenue from first-week features, for an early LTV estimate.

    Train on users who registered in the training range and score those who registered in the
    scoring range. All training users should have at least 90 days of history.
    """
    model_path = model_path or new_scratch_path(spark, "value-model")
    is_training = F.col("reg_date").between(train_first, train_last)
    is_scoring = F.col("reg_date").between(score_first, score_last)
    start_date = min(train_first, score_first)
    feature_end_date = max(train_last, score_last) + timedelta(learning.OBSERVED_DAYS)
    end_date = max(feature_end_date, train_last + timedelta(learning.TARGET_DAYS))

    members, events = read_new_users_and_events(spark, data_dir, start_date, end_date)
    activity = users.filter_date_range(
        read_table(spark, data_dir, "user_active"), start_date, feature_end_date
    )
    features = materialize(
        learning.build_first_week_features(
            members.filter(is_training | is_scoring), activity, events
        )
    )
    learning.train_ltv_model(features.filter(is_training), model_path)
    predictions = learning.predict_ltv(features.filter(is_scoring), model_path)
    return predictions.select("user_id", "revenue_7d", "predicted_revenue_90d")
