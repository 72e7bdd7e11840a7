"""User-level facts that feed the reports and models.

Raw rows are pre-aggregated before any join or sort by user. This leaves at most one row per user
and calendar day, regardless of how many rows bots or duplicate loads produce.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.dates import to_day_key, parse_day_key

# The ``is_water`` value for a regular account; any other value means flagged or unknown.
REGULAR_ACCOUNT_FLAG = "不是水"


def filter_eligible_statuses(
    statuses: DataFrame,
    start_day: int,
    app_id: int,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
) -> DataFrame:
    """Filter daily statuses for a KPI report by start day, app and account flag."""
    return statuses.filter(
        (F.col("day_key") >= start_day)
        & (F.col("app_id") == app_id)
        & (F.col("is_water") == account_flag)
    )


def filter_date_range(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter ``day_key`` to an inclusive date range. The predicate is pushed down to the scan."""
    if first is not None:
        df = df.filter(F.col("day_key") >= to_day_key(first))
    if last is not None:
        df = df.filter(F.col("day_key") <= to_day_key(last))
    return df


def with_date(df: DataFrame, name: str = "activity_date") -> DataFrame:
    """Parse ``day_key`` into a date column, dropping rows with an invalid date or a null user."""
    is_valid, parsed_date = parse_day_key("day_key")
    return df.filter(F.col("user_id").isNotNull() & is_valid).withColumn(
        name, parsed_date
    )


def filter_regular_statuses(
    statuses: DataFrame, account_flag: str = REGULAR_ACCOUNT_FLAG
) -> DataFrame:
    """Return daily statuses with ``account_flag``, a non-null user and app, and a valid date."""
    return with_date(
        statuses.filter(
            (F.col("is_water") == account_flag) & F.col("app_id").isNotNull()
        )
    )


def with_adjacent_month_flags(
    user_months: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Flag each user's first month, and whether they are active in the previous and next months."""
    window = Window.partitionBy(*keys, "user_id").orderBy("month")
    prev_month = F.lag("month").over(window)
    next_month = F.lead("month").over(window)
    return user_months.withColumns(
        {
            "is_first": prev_month.isNull(),
            "was_active": prev_month.eqNullSafe(F.add_months("month", -1)),
            "stays_active": next_month.eqNullSafe(F.add_months("month", 1)),
        }
    )


def get_first_registrations(registrations: DataFrame) -> DataFrame:
    """Return the ``reg_date`` and ``country_name`` of each user's first registration.

    Multiple registrations are deduplicated by earliest date. Ties are broken by country name in
    ascending order, nulls last.
    """
    first_registration = F.min(
        F.struct(
            "reg_date", F.isnull("country_name").alias("no_country"), "country_name"
        )
    )
    return (
        with_date(registrations, "reg_date")
        .groupBy("user_id")
        .agg(first_registration.alias("first"))
        .select("user_id", "first.reg_date", "first.country_name")
    )


def get_distinct_payments(events: DataFrame) -> DataFrame:
    """Return events with a nonzero amount, deduplicating redelivered events."""
    return (
        events.filter(F.col("amount") != 0)
        .select("event_id", "user_id", "part_date", "amount")
        .distinct()
    )


def compute_daily_spend(events: DataFrame) -> DataFrame:
    """Compute net ``spend`` per ``user_id`` and ``part_date``; ``paid`` flags any purchase."""
    return (
        get_distinct_payments(events)
        .groupBy("user_id", "part_date")
        .agg(F.sum("amount").alias("spend"), (F.max("amount") > 0).alias("paid"))
    )
