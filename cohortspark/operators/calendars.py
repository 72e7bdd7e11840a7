"""Activity calendars: one row per ``user_id`` and ``month``, with a bitmask of active ``days``.

Raw rows are aggregated map-side, which avoids skew: even a bot with a third of all rows reduces
to one row per month. Joins and windows by user then shuffle monthly rather than daily rows, and
``expand`` restores the daily rows afterwards without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.dates import date_to_day_key, month_start
from cohortspark.functions.day_sets import MAX_DAYS, day_bit, day_bitmask, latest_day
from cohortspark.functions.statuses import NEW, OLD, RETURNING
from cohortspark.operators.users import with_date

# A user counts as returning after an activity gap of more than this many days.
RETURN_GAP_DAYS = 30


def build_calendars(
    df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the dates in ``date_col`` into one calendar per ``keys``, user and month."""
    by_month = df.groupBy(*keys, "user_id", month_start(date_col).alias("month"))
    return by_month.agg(day_bitmask(date_col).alias("days"))


def build_activity_calendars(activity: DataFrame) -> DataFrame:
    """Build calendars from ``day_key``, skipping rows without a user or a valid date."""
    return build_calendars(with_date(activity), "activity_date")


def expand(calendars: DataFrame) -> DataFrame:
    """Explode each calendar into one row per ``activity_date``."""
    return (
        calendars.withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.lit(MAX_DAYS - 1)))
        )
        .filter(F.getbit("days", "_offset") == 1)
        .withColumn("activity_date", F.date_add("month", "_offset"))
        .drop("_offset")
    )


def expand_with_gaps(calendars: DataFrame) -> DataFrame:
    """Apply ``expand`` and add ``gap_days`` since the user's previous active day (null if none)."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    earlier_days = F.col("days").bitwiseAND(
        day_bit(F.datediff("activity_date", "month")) - 1
    )
    previous_active_date = F.coalesce(
        latest_day("month", earlier_days), "_before_month"
    )
    return (
        calendars.withColumn(
            "_before_month", F.lag(latest_day("month", "days")).over(user_window)
        )
        .transform(expand)
        .withColumn("gap_days", F.datediff("activity_date", previous_active_date))
        .drop("_before_month")
    )


def classify_days(calendars: DataFrame, gap_days: int = RETURN_GAP_DAYS) -> DataFrame:
    """Derive a ``user_type`` for each active day, for sources that do not provide one.

    A user is new on their first active day, returning if their previous active day was more than
    ``gap_days`` earlier, and old otherwise.
    """
    gap = F.col("gap_days")
    user_type = F.when(gap.isNull(), NEW).when(gap > gap_days, RETURNING).otherwise(OLD)
    return expand_with_gaps(calendars).withColumns(
        {"day_key": date_to_day_key("activity_date"), "user_type": user_type}
    )
