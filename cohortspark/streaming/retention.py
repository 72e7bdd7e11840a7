"""Incrementally update next-day retention and returning users from streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.dates import format_month, month_start
from cohortspark.functions.day_sets import day_bitmask, has_day
from cohortspark.functions.numbers import percent
from cohortspark.operators.calendars import RETURN_GAP_DAYS
from cohortspark.operators.users import with_date
from cohortspark.sources.workspace import cached
from cohortspark.streaming.runner import StreamJob


def track_next_day_retention(
    registrations: DataFrame, activity: DataFrame, job: StreamJob
) -> DataFrame:
    """Maintain new user and next-day retained user counts per ``reg_date`` and country.

    Either side of a match can be arbitrarily late, so a stream-stream join would buffer every raw
    row indefinitely. Instead, both streams are aggregated into one small state row per user and
    month. Each batch upserts its users' registrations and recomputes the affected months.
    """
    registrations_table = job.table(
        "registrations",
        "user_id bigint, reg_date date, country_name string, came_back boolean, month string",
        partition_by="month",
    )
    retention_table = job.table(
        "next_day_retention",
        "reg_date date, country_name string, nuu bigint, retained bigint, d1_rr double",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys = ["user_id", "reg_date", "country_name", "month"]
        with cached(batch_df):
            affected_months = registrations_table.merge(
                batch_df, keys, [F.bool_or("came_back").alias("came_back")]
            )
        recomputed_df = (
            registrations_table.read(affected_months)
            .groupBy("reg_date", "country_name")
            .agg(F.count("*").alias("nuu"), F.count_if("came_back").alias("retained"))
            .withColumn("d1_rr", percent("retained", "nuu"))
        )
        unchanged_df = retention_table.read().filter(
            ~format_month("reg_date").isin(affected_months)
        )
        retention_table.replace(unchanged_df.unionByName(recomputed_df))

    job.run(_match_next_day(registrations, activity), apply_batch)
    return retention_table.read()


def track_returns(
    activity: DataFrame, job: StreamJob, gap_days: int = RETURN_GAP_DAYS
) -> DataFrame:
    """Maintain the dates on which users returned after a gap of more than ``gap_days``.

    State is each user's set of active dates, bounded by the number of calendar days. A late date
    can add, change or retract a return, but never an earlier one. Returns for a batch's users are
    therefore recomputed from the months of their new dates onward. Only those partitions are read,
    and only the ones in which a return changed are rewritten.
    """
    table = job.table(
        "returns",
        "user_id bigint, return_date date, previous_date date, gap_days int, month string",
        partition_by="month",
    )

    def apply_batch(histories: DataFrame, batch_id: int) -> None:
        with cached(histories):
            affected_day = F.explode(
                F.filter("days", lambda day: day >= F.col("changed_from"))
            )
            days_df = histories.select(affected_day.alias("day"))
            affected_months = table.partitions_of(
                days_df.withColumn("month", format_month("day"))
            )
            recomputed_df = _find_returns(histories, gap_days).filter(
                F.col("month").isin(affected_months)
            )
            existing_df = table.read(affected_months).join(
                histories, "user_id", "left_semi"
            )
            diff_df = (
                recomputed_df.unionByName(existing_df)
                .groupBy(recomputed_df.columns)
                .count()
                .filter("count = 1")
            )
            if changed_months := table.partitions_of(diff_df):
                other_users_df = table.read(changed_months).join(
                    histories, "user_id", "left_anti"
                )
                table.replace(
                    other_users_df.unionByName(
                        recomputed_df.filter(F.col("month").isin(changed_months))
                    ),
                    changed_months,
                )

    job.run(_track_activity_histories(activity), apply_batch)
    return table.read().drop("month")


def _track_activity_histories(activity: DataFrame) -> DataFrame:
    """Stream each user's active ``days`` and ``changed_from``, their earliest date in the batch."""
    # In a stream this is the batch timestamp. If the clock moves back, all days count as changed.
    batch_sort_key = -F.unix_micros(F.current_timestamp())
    changed_from = F.when(
        F.col("newest.batch") == batch_sort_key, F.col("newest.activity_date")
    )
    return (
        with_date(activity)
        .withColumn("batch", batch_sort_key)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_set("activity_date")).alias("days"),
            F.min(F.struct("batch", "activity_date")).alias("newest"),
        )
        .select(
            "user_id",
            "days",
            F.coalesce(changed_from, F.get("days", 0)).alias("changed_from"),
        )
    )


def _match_next_day(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Stream registrations with a ``came_back`` flag, re-emitted whenever it may have changed."""
    signups = with_date(registrations, "reg_date").select(
        "user_id", F.struct("reg_date", "country_name").alias("signup")
    )
    visits = with_date(activity).select(
        "user_id", F.date_sub("activity_date", 1).alias("eve")
    )
    return (
        signups.unionByName(visits, allowMissingColumns=True)
        .groupBy(
            "user_id", month_start(F.coalesce("signup.reg_date", "eve")).alias("month")
        )
        .agg(F.collect_set("signup").alias("signups"), day_bitmask("eve").alias("eves"))
        .select("*", F.inline("signups"))
        .select(
            "user_id",
            "reg_date",
            "country_name",
            has_day("month", "eves", "reg_date").alias("came_back"),
            format_month("month").alias("month"),
        )
    )


def _find_returns(histories: DataFrame, gap_days: int) -> DataFrame:
    date_pairs = F.transform(
        "days",
        lambda day, index: F.struct(
            day.alias("return_date"), F.get("days", index - 1).alias("previous_date")
        ),
    )
    return (
        histories.select("user_id", F.inline(date_pairs))
        .withColumn("gap_days", F.datediff("return_date", "previous_date"))
        .filter(F.col("gap_days") > gap_days)
        .withColumn("month", format_month("return_date"))
    )
