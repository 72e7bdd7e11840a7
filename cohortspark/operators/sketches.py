"""Approximate metrics from bounded-size sketches, where exact counts would rescan the raw data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_values
from cohortspark.functions.dates import format_month
from cohortspark.functions.numbers import money_sum
from cohortspark.operators.users import get_distinct_payments

# A HyperLogLog sketch with 2^13 buckets takes 8 KB and has a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of a percentile is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

PERIODS = ("week", "month", "quarter")


def build_daily_sketches(user_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of distinct users per ``keys`` and ``activity_date``."""
    return user_days.groupBy(*keys, "activity_date").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )


def roll_up_sketches(
    sketches: DataFrame, key: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Estimate distinct users per calendar period and ``key``, with totals under a null key."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("activity_date", period).alias("period_start"),
        )
        for period in periods
    ]
    period_cols = ["period", "period_start"]
    return (
        sketches.select(key, "sketch", F.inline(F.array(*period_starts)))
        .groupingSets([[key, *period_cols], period_cols], key, *period_cols)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_estimate"))
    )


def estimate_trailing_users(
    sketches: DataFrame,
    keys: Sequence[str],
    first: date,
    last: date,
    window_days: int = 30,
) -> DataFrame:
    """Estimate distinct users per date in a range over a trailing window, omitting empty ones."""
    return (
        sketches.withColumn("age", explode_values(range(window_days)))
        .withColumn("activity_date", F.date_add("activity_date", "age"))
        .filter(F.col("activity_date").between(first, last))
        .groupBy(*keys, "activity_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_estimate"))
    )


def estimate_spend_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly spend percentiles among users with positive net spend in that month."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.approx_percentile("spend", fractions, PERCENTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        get_distinct_payments(events.filter(F.col("user_id").isNotNull()))
        .groupBy(format_month("part_date").alias("month"), "user_id")
        .agg(money_sum("amount").alias("spend"))
        .filter(F.col("spend") > 0)
        .groupBy("month")
        .agg(F.count("*").alias("payers"), estimates.alias("estimates"))
        .select(
            "month",
            "payers",
            F.explode(percentile_map).alias("percentile", "spend_estimate"),
        )
        .select("month", "percentile", "payers", "spend_estimate")
    )
