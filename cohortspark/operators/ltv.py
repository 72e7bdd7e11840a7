"""The lifetime value (LTV) model, applied to any number of cohorts at once.

Retention follows a power law fitted to each cohort. Revenue per active user (ARPU) follows its
own trailing mean, corrected for the projection's cumulative error against the actuals. LTV is
the running sum of their product.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_values, named
from cohortspark.functions.numbers import decimal_literal, zero_if_null, ratio
from cohortspark.functions.power_law import fit_power_curve, power_curve
from cohortspark.operators.retention import MILESTONE_DAYS
from cohortspark.operators.series import Series, unpack_series_key, with_series_key
from cohortspark.operators.series_parts import LENGTH, POSITION, SERIES_KEY

# Default assumptions: the acquisition cost per new user and the ratio of net to gross revenue.
DEFAULT_ECPNU = 50.0
DEFAULT_NET_RATE = 0.35
# Number of preceding rows in the trailing ARPU average.
ARPU_WINDOW = 7

PROJECTED_COLUMNS = ("predicted_rr", "predicted_arpu", "predicted_ltv", "required_ltv")
FITTED = "fitted"
TOO_FEW = "too_few"
NO_MINIMUM = "no_minimum"


def fit_retention(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ``actual_rr = a * (num_day - 1)^b`` to each cohort's observed rates after day 1.

    ``fit_status`` is 'too_few' with fewer than two distinct days and 'no_minimum' if there is no
    unique best fit, as when all rates are 0. ``a`` and ``b`` are null in both cases.
    """
    status = (
        F.when(F.size("points") < 2, TOO_FEW)
        .when(F.isnull("curve"), NO_MINIMUM)
        .otherwise(FITTED)
    )
    return (
        _aggregate_daily_points(with_series_key(curves, keys))
        .withColumn("curve", fit_power_curve(F.col("points")))
        .withColumns(
            {"fit_points": _count_observations("points"), "fit_status": status}
        )
        .select(
            *unpack_series_key(keys), "fit_points", "fit_status", "curve.a", "curve.b"
        )
    )


def backtest_retention(
    curves: DataFrame, keys: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Fit each cohort on the days up to each cutoff and compute the RMSE on its later days."""

    def add_squared_errors(acc: Column, point: Column) -> Column:
        residual = point["mean"] - power_curve(
            point["x"], F.col("curve.a"), F.col("curve.b")
        )
        return acc + point["count"] * (residual * residual + point["variance"])

    sum_squared_errors = F.aggregate("test", F.lit(0.0), add_squared_errors)
    return (
        _aggregate_daily_points(with_series_key(curves, keys))
        .withColumn("cutoff_day", explode_values(cutoffs))
        .withColumn(
            "train", F.filter("points", lambda point: point["x"] < F.col("cutoff_day"))
        )
        .withColumn(
            "test", F.filter("points", lambda point: point["x"] >= F.col("cutoff_day"))
        )
        .filter(F.size("test") > 0)
        # Drop failed fits with a generator; a filter on the result would evaluate the fit again.
        .withColumn(
            "curve",
            F.explode(F.array_compact(F.array(fit_power_curve(F.col("train"))))),
        )
        .select(
            *unpack_series_key(keys),
            "cutoff_day",
            _count_observations("train").alias("train_points"),
            _count_observations("test").alias("test_points"),
            F.sqrt(sum_squared_errors / _count_observations("test")).alias("rmse"),
        )
    )


def project_arpu(series: Series) -> Series:
    """Add ``trailing_arpu``, ``running_arpu`` and ``predicted_arpu``.

    The first row's prediction is its actual value. Later rows use the trailing mean times
    ``2 - P / A``, where P and A are the cumulative predicted and actual ARPU of the preceding
    rows. Rows without an actual value, and rows before any revenue, are not corrected. Windows
    count rows, not days.
    """
    actual = F.col("actual_arpu")
    cum_actual = F.col("_actual_so_far")
    series = series.with_sliding(
        lambda window: {
            "trailing_arpu": zero_if_null(
                F.avg(actual).over(window.rowsBetween(-ARPU_WINDOW, -1))
            )
        },
        reach=ARPU_WINDOW,
    ).with_sum_before("_actual_so_far", actual)

    base = F.when(F.col(POSITION) == 1, zero_if_null(actual)).otherwise(
        F.col("trailing_arpu")
    )
    can_correct = actual.isNotNull() & (cum_actual > 0)
    # Adding a corrected prediction turns P into (1 - base / A) * P + 2 * base.
    series = series.with_state_before(
        "_predicted_so_far",
        scale=F.when(can_correct, 1 - base / cum_actual).otherwise(1.0),
        shift=F.when(can_correct, 2 * base).otherwise(base),
    )
    correction = F.when(
        can_correct, 2 - F.col("_predicted_so_far") / cum_actual
    ).otherwise(1.0)
    return series.with_columns(
        {
            "running_arpu": cum_actual + zero_if_null(actual),
            "predicted_arpu": base * correction,
        }
    ).drop("_actual_so_far", "_predicted_so_far")


def project_ltv(
    series: Series, ecpnu: float = DEFAULT_ECPNU, net_rate: float = DEFAULT_NET_RATE
) -> Series:
    """Add the four ``PROJECTED_COLUMNS`` to validated cohort sheets.

    A cohort whose retention cannot be fitted keeps its actual rates. ``required_ltv`` is the LTV
    curve rescaled to end at break-even, ``ecpnu / net_rate``; it is null for a cohort whose final
    LTV is not positive.
    """
    if net_rate == 0:
        raise ValueError(
            "The net rate cannot be 0: no revenue would ever pay the cost back"
        )

    def fit_curves(df: DataFrame) -> DataFrame:
        curve = fit_power_curve(F.col("points"))
        return _aggregate_daily_points(df).select(
            SERIES_KEY, LENGTH, curve.alias("_curve")
        )

    sheet_columns = series.rows.drop(*PROJECTED_COLUMNS).columns
    retention = (
        F.when(F.isnull("_curve"), zero_if_null("actual_rr"))
        .when(F.col("num_day") == 1, 1.0)
        .otherwise(
            power_curve(F.col("num_day") - 1, F.col("_curve.a"), F.col("_curve.b"))
        )
    )
    ltv_increment = F.col("predicted_arpu") * F.col("predicted_rr")
    final_ltv = F.col("_final_ltv")
    return (
        project_arpu(series)
        .with_summary(fit_curves, of=series)
        .with_columns({"predicted_rr": retention})
        .with_sum_before("_earned_so_far", ltv_increment)
        .with_columns({"predicted_ltv": F.col("_earned_so_far") + ltv_increment})
        .with_last("_final_ltv", "predicted_ltv")
        .with_columns(
            {
                "required_ltv": F.when(
                    final_ltv > 0, ecpnu / net_rate * F.col("predicted_ltv") / final_ltv
                )
            }
        )
        .select(*sheet_columns, *PROJECTED_COLUMNS)
    )


def backtest_ltv(
    curves: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cutoffs: Sequence[int],
) -> DataFrame:
    """Project each cohort from the days up to each cutoff and compare LTV on its ``last_day``.

    Only rows with both retention and ARPU are used; ``actual_ltv`` is the sum of their products.
    """
    rate = F.col("actual_rr")
    arpu = F.col("actual_arpu")
    is_train = F.col("num_day") <= F.col("cutoff_day")
    masked_curves = (
        curves.filter(rate.isNotNull() & arpu.isNotNull())
        .withColumns({"earned": rate * arpu, "cutoff_day": explode_values(cutoffs)})
        .withColumns(
            {"actual_rr": F.when(is_train, rate), "actual_arpu": F.when(is_train, arpu)}
        )
    )
    predicted = F.col("predicted_ltv")
    actual = F.col("actual_ltv")
    return (
        project_ltv(Series.of(masked_curves, [*keys, "cutoff_day"], order_by))
        .rows.groupBy(SERIES_KEY)
        .agg(
            F.max("num_day").alias("last_day"),
            F.max_by(predicted, POSITION).alias("predicted_ltv"),
            F.sum("earned").alias("actual_ltv"),
        )
        .select(f"{SERIES_KEY}.*", "last_day", predicted, actual)
        .filter(F.col("last_day") > F.col("cutoff_day"))
        .withColumn("relative_error", ratio(predicted - actual, F.abs(actual)))
    )


def select_milestones(
    projection: Series,
    days: Sequence[int] = MILESTONE_DAYS,
    columns: Sequence[str] = ("num_day", *PROJECTED_COLUMNS),
) -> DataFrame:
    """Select ``columns`` from each cohort's row nearest each milestone day (earliest on ties)."""
    nearest_rows = [
        F.min_by(
            F.struct(F.lit(day).alias("milestone_day"), *map(named, columns)),
            F.struct(F.abs(F.col("num_day") - day), POSITION),
        )
        for day in dict.fromkeys(days)
    ]
    return (
        projection.rows.groupBy(SERIES_KEY)
        .agg(F.array(*nearest_rows).alias("nearest"))
        .select(*unpack_series_key(projection.keys), F.inline("nearest"))
    )


def compute_payback(
    projection: Series, costs: Sequence[float], net_rates: Sequence[Decimal | float]
) -> DataFrame:
    """Compute the payback day and final return ratio per cohort, acquisition cost and net rate."""
    ltv = F.col("predicted_ltv")
    scenarios = [
        F.struct(
            F.lit(cost).alias("ecpnu"),
            decimal_literal(rate).alias("net_rate"),
            F.min(F.when(ltv * float(rate) >= cost, F.col("num_day"))).alias(
                "payback_day"
            ),
            (F.max_by(ltv, POSITION) * float(rate) / cost).alias("return_ratio"),
        )
        for cost in costs
        for rate in net_rates
    ]
    return (
        projection.rows.groupBy(SERIES_KEY)
        .agg(F.array(*scenarios).alias("scenarios"))
        .select(*unpack_series_key(projection.keys), F.inline("scenarios"))
    )


def _aggregate_daily_points(df: DataFrame) -> DataFrame:
    """Return one row per series, with its ``LENGTH`` and observed rates after day 1 as ``points``.

    The count, mean and variance of each day's rates are sufficient to compute squared errors, so
    only one point is collected per cohort and day, however many rows share that day.
    """
    rate = F.when(F.col("num_day") > 1, F.col("actual_rr"))
    point = F.when(F.col("count") > 0, F.struct("x", "count", "mean", "variance"))
    return (
        df.groupBy(SERIES_KEY, (F.col("num_day") - 1).alias("x"))
        .agg(
            F.count("*").alias("rows"),
            F.count(rate).alias("count"),
            F.avg(rate).alias("mean"),
            F.var_pop(rate).alias("variance"),
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.sum("rows").alias(LENGTH),
            F.sort_array(F.collect_list(point)).alias("points"),
        )
    )


def _count_observations(points_col: str) -> Column:
    return F.aggregate(
        points_col, F.lit(0).cast("long"), lambda acc, point: acc + point["count"]
    )
