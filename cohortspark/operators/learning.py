"""Per-user ML predictions, as an alternative to the standard models' single mean for all users.

Both models are regularised linear models. Spark fits them from sums over the rows, in a few
passes and without sampling, so the same data gives the same model regardless of partitioning.
"""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.dates import calendar_months_between
from cohortspark.functions.day_sets import earliest_day, has_day, latest_day
from cohortspark.functions.numbers import money_sum, zero_if_null
from cohortspark.operators.calendars import build_activity_calendars
from cohortspark.operators.users import compute_daily_spend, with_adjacent_month_flags
from cohortspark.sources.workspace import materialize

# A new user's value over TARGET_DAYS is predicted from their first OBSERVED_DAYS.
OBSERVED_DAYS = 7
TARGET_DAYS = 90

# Floating-point summation order only affects digits beyond this precision.
_SCORE_DECIMALS = 6


def build_user_month_features(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Build one row per user and active ``month``, with ``features`` as of the month's end.

    ``label`` is 1 if the user is active in the next month. ``members`` has one row per
    registered user.
    """
    month_end = F.last_day("month")
    last_seen = latest_day("month", "days")
    last_week_bits = F.call_function(
        "shiftright", F.col("days"), F.dayofmonth(month_end) - 7
    )
    user_months = build_activity_calendars(activity).withColumns(
        {
            "active_days": F.bit_count("days"),
            "last_week_days": F.bit_count(last_week_bits),
            "idle_days": F.datediff(month_end, last_seen),
            "span_days": F.datediff(last_seen, earliest_day("month", "days")),
        }
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    tenure = calendar_months_between("reg_date", "month")
    counts = [
        F.col("active_days"),
        F.col("last_week_days"),
        F.col("idle_days"),
        F.col("span_days"),
        F.when(F.col("was_active"), F.lag("active_days").over(user_window)),
        F.sum("active_days").over(preceding_window),
        F.count("*").over(preceding_window),
        F.when(tenure > 0, tenure),
    ]
    features = [
        *map(F.log1p, counts),
        F.col("idle_days"),
        tenure == 0,
        F.col("is_first"),
    ]
    return (
        with_adjacent_month_flags(user_months)
        .join(members, "user_id", "left")
        .select(
            "user_id",
            "month",
            "active_days",
            _feature_array(features),
            F.col("stays_active").cast("double").alias("label"),
        )
    )


def train_retention_model(user_months: DataFrame, model_path: str) -> None:
    """Fit a logistic model to months whose outcome is known, and save it to a new path."""
    # One retained and one churned example with all-zero features keep tiny datasets fittable.
    _train(user_months, "binomial", model_path, prior_labels=[0.0, 1.0])


def predict_retention(user_months: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_active``, the probability of being active next month, using a saved model."""
    return _score(user_months, model_path, {"p_active": F.col("prediction")})


def build_first_week_features(
    members: DataFrame, activity: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one row per member, with ``revenue_7d`` and ``features`` from their first week only.

    ``label`` is the revenue from the rest of their first 90 days.
    """
    num_day = F.datediff("part_date", "reg_date") + 1
    in_first_week = num_day.between(1, OBSERVED_DAYS)
    in_label_period = num_day.between(OBSERVED_DAYS + 1, TARGET_DAYS)
    active_day_numbers = [
        F.when(
            F.bool_or(has_day("month", "days", F.date_add("reg_date", offset))),
            offset + 1,
        )
        for offset in range(OBSERVED_DAYS)
    ]
    facts = build_activity_calendars(activity).unionByName(
        compute_daily_spend(events), allowMissingColumns=True
    )
    users = (
        members.join(facts, "user_id", "left")
        .groupBy("user_id", "reg_date")
        .agg(
            money_sum(F.when(in_first_week, F.col("spend"))).alias("revenue_7d"),
            money_sum(F.when(in_label_period, F.col("spend")))
            .cast("double")
            .alias("label"),
            F.count_if(in_first_week & F.col("paid")).alias("paying_days"),
            sum(day.isNotNull().cast("int") for day in active_day_numbers).alias(
                "active_days"
            ),
            F.greatest(F.lit(0), *active_day_numbers).alias("last_day"),
        )
    )
    # Users only keep spending while active, so add spending-engagement interaction terms.
    engagement = [F.col("active_days"), F.col("last_day")]
    spending = [
        F.greatest(F.col("revenue_7d").cast("double"), F.lit(0.0)),
        F.col("paying_days"),
    ]
    features = [*engagement, *spending, *(s * e for s in spending for e in engagement)]
    return users.select(
        "user_id", "reg_date", "revenue_7d", _feature_array(features), "label"
    )


def train_ltv_model(users: DataFrame, model_path: str) -> None:
    """Fit later revenue to first-week features of users with 90 days' tenure; save the model."""
    _train(users, "gaussian", model_path, prior_labels=[0.0])


def predict_ltv(users: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_revenue_90d``: first-week revenue plus a saved model's prediction."""
    predicted_revenue = F.col("revenue_7d").cast("double") + F.greatest(
        "prediction", F.lit(0.0)
    )
    return _score(users, model_path, {"predicted_revenue_90d": predicted_revenue})


def _feature_array(features: list[Column]) -> Column:
    values = F.array(*(zero_if_null(feature.cast("double")) for feature in features))
    return values.alias("features", metadata={"width": len(features)})


def _train(
    df: DataFrame, family: str, model_path: str, prior_labels: list[float]
) -> None:
    df = df.select("features", "label")
    num_features = df.schema["features"].metadata["width"]
    prior = df.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features).alias("features"),
        F.explode(F.lit(prior_labels)).alias("label"),
    )
    # Features have low cardinality, so aggregate identical vectors into one weighted example.
    groups = materialize(
        df.unionByName(prior)
        .groupBy("features")
        .agg(F.avg("label").alias("label"), F.count("*").alias("users"))
    )
    # Normalise the weights: large counts give the solver an extreme starting point and it diverges.
    total_weight = groups.select(F.sum("users")).first()[0]
    examples = groups.withColumns(
        {
            "features": array_to_vector("features"),
            "share": F.col("users") / total_weight,
        }
    )
    glm = GeneralizedLinearRegression(
        family=family, weightCol="share", regParam=1e-3, tol=1e-8
    )
    glm.fit(examples).save(model_path)


def _score(df: DataFrame, model_path: str, outputs: Mapping[str, Column]) -> DataFrame:
    model = GeneralizedLinearRegressionModel.load(model_path)
    scored = model.transform(df.withColumn("features", array_to_vector("features")))
    return scored.withColumns(
        {name: F.round(value, _SCORE_DECIMALS) for name, value in outputs.items()}
    )
