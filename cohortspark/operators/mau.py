"""Forecasts of monthly active users (MAU), for any number of segments at once.

The standard model sums three terms: new users at their recent monthly average, returning users
as a fixed share of new users, and the previous month's MAU times old users' recent retention.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_range, named, require_columns
from cohortspark.functions.dates import (
    calendar_months_between,
    shift_month,
    add_months_iteratively,
)
from cohortspark.functions.numbers import zero_if_null, ratio
from cohortspark.operators.series import Series, unpack_series_key, get_last_rows
from cohortspark.operators.series_parts import POSITION, SERIES_KEY
from cohortspark.operators.users import with_adjacent_month_flags

# Default assumptions: the number of baseline rows, the forecast horizon in months, and the ratio
# of returning users to new users.
BASELINE_ROWS = 6
FORECAST_MONTHS = 12
RETURNING_RATIO = 0.1

_MEAN_RATES = {
    "avg_nuu_rr": "nuu_retention_rate",
    "avg_ouu_rr": "ouu_retention_rate",
    "avg_ruu_rr": "ruu_retention_rate",
}


def compute_baseline(
    history: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute each segment's baseline from its last six rows: the means, last date and last MAU."""
    recent_rows = get_last_rows(history, keys, order_by, BASELINE_ROWS)
    return (
        recent_rows.groupBy(*map(named, keys))
        .agg(*_baseline_aggregates(history))
        .filter(F.col("baseline_rows") > 0)
    )


def compute_calendar_baseline(
    flows: DataFrame, keys: Sequence[str], last_month: date
) -> DataFrame:
    """Compute the baseline from the six calendar months up to ``last_month``.

    Months without activity count as 0.
    """
    last_month = last_month.replace(day=1)
    month = F.col("data_date")
    return (
        flows.filter(
            month.between(shift_month(last_month, 1 - BASELINE_ROWS), last_month)
        )
        .groupBy(*keys)
        .agg(
            (F.sum("nuu") / BASELINE_ROWS).alias("avg_nuu"),
            (zero_if_null(F.sum("ouu_retention_rate")) / BASELINE_ROWS).alias(
                "avg_ouu_rr"
            ),
            F.lit(last_month).alias("last_date"),
            F.sum(F.when(month == last_month, F.col("mau")).otherwise(0.0)).alias(
                "last_mau"
            ),
        )
    )


def project_mau(
    baselines: DataFrame,
    months: int = FORECAST_MONTHS,
    growth: Column | float = 1.0,
    returning_ratio: float = RETURNING_RATIO,
) -> DataFrame:
    """Expand each baseline to one row per ``months_ahead``, with its date and forecast counts.

    ``growth`` scales the new users once; it does not compound.
    """
    new_users = F.col("nuu")
    rate = F.col("avg_ouu_rr")
    months_ahead = F.col("months_ahead")
    previous_mau = _mau_after(
        months_ahead - 1, F.col("last_mau"), new_users, rate, returning_ratio
    )
    return (
        baselines.withColumn("months_ahead", explode_range(months))
        .withColumn("data_date", add_months_iteratively("last_date", months_ahead))
        .withColumn("nuu", F.col("avg_nuu") * growth)
        .withColumns({"ouu": previous_mau * rate, "ruu": new_users * returning_ratio})
        .withColumn("mau", _total_mau())
    )


def build_history_and_forecast(
    series: Series,
    months: int = FORECAST_MONTHS,
    growth: float = 1.0,
    returning_ratio: float = RETURNING_RATIO,
) -> DataFrame:
    """Union all rows of validated monthly sheets with each segment's forecast.

    ``seq`` numbers a segment's rows and ``is_predicted`` flags the forecast rows. Rates and
    extra columns are null on forecast rows.
    """
    history = series.to_frame(position="seq")
    require_columns(history, ["ouu_retention_rate"], "The MAU forecast's input")
    keys = [named(key) for key in series.keys]
    baselines = (
        get_last_rows(history, series.keys, ["seq"], BASELINE_ROWS)
        .groupBy(*keys)
        .agg(*_baseline_aggregates(history), F.max("seq").alias("last_seq"))
        .filter(F.col("baseline_rows") > 0)
    )
    forecast = project_mau(baselines, months, growth, returning_ratio).select(
        *keys,
        (F.col("last_seq") + F.col("months_ahead")).alias("seq"),
        "data_date",
        "nuu",
        "ouu",
        "ruu",
        "mau",
        F.lit(True).alias("is_predicted"),
    )
    return history.withColumns(
        {"mau": _total_mau(), "is_predicted": F.lit(False)}
    ).unionByName(forecast, allowMissingColumns=True)


def backtest_mau(
    series: Series,
    horizons: Sequence[int] = (1, 2, 3),
    returning_ratio: float = RETURNING_RATIO,
) -> DataFrame:
    """Forecast from every row with a full baseline and compare the results with actual MAU."""
    horizons = sorted(set(horizons))

    def build_window_columns(window) -> dict[str, Column]:
        baseline_window = window.rowsBetween(1 - BASELINE_ROWS, 0)
        outcomes = [
            F.struct(
                F.lit(h).alias("horizon"),
                F.lead(_total_mau(), h).over(window).alias("actual"),
            )
            for h in horizons
        ]
        return {
            "_new": F.avg("nuu").over(baseline_window),
            "_rate": F.avg("ouu_retention_rate").over(baseline_window),
            "_outcomes": F.array(*outcomes),
        }

    origins = series.with_sliding(
        build_window_columns, reach=max(BASELINE_ROWS, *horizons)
    ).rows
    predicted_mau = _mau_after(
        F.col("horizon"), F.col("start"), F.col("_new"), F.col("_rate"), returning_ratio
    )
    return (
        origins.filter(F.col(POSITION) >= BASELINE_ROWS)
        .select(
            SERIES_KEY,
            "_new",
            "_rate",
            _total_mau().alias("start"),
            F.inline("_outcomes"),
        )
        .filter(F.col("actual").isNotNull())
        .withColumn("error", F.abs(predicted_mau - F.col("actual")))
        .groupBy(SERIES_KEY, "horizon")
        .agg(
            F.count("*").alias("origins"),
            F.avg("error").alias("mean_abs_error"),
            ratio(F.sum("error"), F.sum(F.abs("actual"))).alias("weighted_error"),
        )
        .select(
            *unpack_series_key(series.keys),
            "horizon",
            "origins",
            "mean_abs_error",
            "weighted_error",
        )
    )


def markov_forecast(
    calendars: DataFrame,
    keys: Sequence[str],
    last_month: date,
    months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast MAU from observed transitions between the new, old, returning and dormant states.

    An active user is either retained as an old user or becomes dormant; a dormant user either
    reactivates or stays dormant. Transition probabilities are pooled over the six transitions up
    to ``last_month``, and new users keep arriving at that period's mean rate. The number of
    returning users therefore grows with the dormant population instead of being a fixed share.
    """
    age = calendar_months_between("month", F.lit(last_month))
    user_months = with_adjacent_month_flags(calendars, keys)
    states = {
        "nuu": F.col("is_first"),
        "ouu": F.col("was_active"),
        "ruu": ~F.col("is_first") & ~F.col("was_active"),
    }
    is_source = age.between(1, BASELINE_ROWS)
    is_target = age.between(0, BASELINE_ROWS - 1)
    # Dormant months have no rows, so subtract active months from the months since first activity.
    total_source_months = F.when(
        states["nuu"] & (age > 0), F.least(age, F.lit(BASELINE_ROWS))
    )
    dormant_months = F.sum(total_source_months) - F.count_if(is_source)
    dormant_users = F.count_if(states["nuu"] & (age >= 0)) - F.count_if(age == 0)
    retained = F.col("stays_active").cast("int")
    chains = user_months.groupBy(*keys).agg(
        F.struct(
            *(
                F.count_if(s & (age == 0)).cast("double").alias(n)
                for n, s in states.items()
            ),
            dormant_users.cast("double").alias("dormant"),
        ).alias("start"),
        F.struct(
            *(
                zero_if_null(F.avg(F.when(s & is_source, retained))).alias(n)
                for n, s in states.items()
            )
        ).alias("stay"),
        zero_if_null(
            ratio(F.count_if(states["ruu"] & is_target), dormant_months)
        ).alias("wake"),
        (F.count_if(states["nuu"] & is_target) / BASELINE_ROWS).alias("arrivals"),
    )

    def apply_transition(acc: Column, _: Column) -> Column:
        retention_rates = F.col("stay")
        reactivation_rate = F.col("wake")
        churned = sum(acc[state] * (1 - retention_rates[state]) for state in states)
        return F.struct(
            F.col("arrivals").alias("nuu"),
            sum(acc[state] * retention_rates[state] for state in states).alias("ouu"),
            (acc["dormant"] * reactivation_rate).alias("ruu"),
            (churned + acc["dormant"] * (1 - reactivation_rate)).alias("dormant"),
        )

    state_counts = F.aggregate(
        F.array_repeat(F.lit(0), "months_ahead"), "start", apply_transition
    )
    return (
        chains.withColumn("months_ahead", explode_range(months))
        .select(*keys, "months_ahead", F.inline(F.array(state_counts)))
        .withColumn("mau", _total_mau())
    )


def _total_mau() -> Column:
    return F.col("nuu") + F.col("ouu") + F.col("ruu")


def _baseline_aggregates(history: DataFrame) -> list[Column]:
    """Build aggregates over a segment's most recent rows, as returned by ``get_last_rows``."""
    return [
        F.count("*").cast("int").alias("baseline_rows"),
        F.avg("nuu").alias("avg_nuu"),
        *(
            F.avg(rate).alias(name)
            for name, rate in _MEAN_RATES.items()
            if rate in history.columns
        ),
        F.max("data_date").alias("last_date"),
        F.min_by(_total_mau(), "rows_back").alias("last_mau"),
    ]


def _mau_after(
    steps: Column,
    start_mau: Column,
    new_users: Column,
    rate: Column,
    returning_ratio: float,
) -> Column:
    """Compute MAU after ``steps`` months of the standard model."""
    return F.aggregate(
        F.array_repeat(F.lit(0), steps),
        start_mau.cast("double"),
        lambda mau, _: new_users + mau * rate + new_users * returning_ratio,
    )
