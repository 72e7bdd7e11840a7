"""Incrementally update monthly user counts from a stream of daily statuses."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.dates import format_month, month_start, day_key_to_month_str
from cohortspark.functions.numbers import zero_if_null
from cohortspark.functions.statuses import STATUS_RANKS
from cohortspark.sources.workspace import cached
from cohortspark.streaming.flags import deduplicate_stream, track_flag_changes
from cohortspark.streaming.runner import StreamJob, make_increment_handler

logger = logging.getLogger(__name__)

LATENESS_DAYS = 35

_SECONDS_PER_DAY = 86_400


def track_mau(statuses: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain the exact distinct user count per month, however late rows arrive."""
    table = job.table("mau", "month string, mau bigint")

    def compute_deltas(first_seen_df: DataFrame) -> DataFrame:
        return first_seen_df.groupBy("month").agg(F.count("user_id").alias("mau"))

    user_months = statuses.withColumn("month", day_key_to_month_str("day_key"))
    job.run(
        deduplicate_stream(user_months, ["month", "user_id"]),
        make_increment_handler(table, ["month"], compute_deltas),
    )
    return table.read()


def track_composition(statuses: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain monthly counts per exclusive user class. Promoted users leave their old class."""
    table = job.table(
        "composition", "month string, nuu bigint, ruu bigint, ouu bigint, mau bigint"
    )
    flags = {name: F.col("user_type") == name for name in STATUS_RANKS}
    user_class = F.coalesce(*(F.when(F.col(name), name) for name in STATUS_RANKS))

    def sum_weights(is_member: Column) -> Column:
        return F.sum(
            F.when(is_member & F.col("user_id").isNotNull(), F.col("weight")).otherwise(
                0
            )
        )

    def compute_deltas(changes: DataFrame) -> DataFrame:
        return changes.groupBy("month").agg(
            *(sum_weights(user_class == name).alias(name) for name in STATUS_RANKS),
            sum_weights(F.col("seen")).alias("mau"),
        )

    user_months = statuses.withColumn("month", day_key_to_month_str("day_key"))
    changes = track_flag_changes(
        user_months, ["month", "user_id"], {**flags, "seen": F.lit(True)}
    )
    job.run(changes, make_increment_handler(table, ["month"], compute_deltas))
    return table.read()


def track_closing_mau(
    statuses: DataFrame, job: StreamJob, lateness_days: int = LATENESS_DAYS
) -> DataFrame:
    """Maintain each app's MAU, closing each month ``lateness_days`` after it ends.

    ``statuses`` are dated rows that arrive in ``loaded_at`` order. Rows loaded after their
    month closes go to the side table ``late_rows`` and do not change its MAU. Spark's
    watermark evicts a closed month's users from the state store, which keeps state bounded.

    A row that was loaded on time but arrives after a later load has closed its month can no longer
    be counted. It also goes to the side table, marked ``out_of_order``, and a warning is logged.
    """
    mau_table = job.table("mau", "app_id bigint, month string, closes date, mau bigint")
    dated_df = statuses.withColumns(
        {
            "month": format_month("activity_date"),
            "closes": F.date_add(
                F.add_months(month_start("activity_date"), 1), lateness_days
            ),
            "loaded": F.col("loaded_at").cast("date"),
        }
    )
    is_late = F.col("loaded") >= F.col("closes")
    late_candidates = dated_df.withColumn("out_of_order", ~is_late)
    late_table = job.table("late_rows", late_candidates.schema.toNullable().toDDL())

    # A user's state must expire when the month closes, measured in load time: a future-dated row
    # must not close any month. Each load therefore also emits a heartbeat, a row with no app whose
    # ``closes`` is the load date. Spark uses the minimum of the two watermarks.
    users = _with_close_date_watermark(
        dated_df.filter(~is_late).select("app_id", "month", "closes", "user_id")
    )
    heartbeats = _with_close_date_watermark(
        dated_df.select(F.col("loaded").alias("closes"))
    )
    first_seen_df = deduplicate_stream(
        users.unionByName(heartbeats, allowMissingColumns=True), users.columns
    )
    keys = ["app_id", "month", "closes"]
    is_heartbeat = F.col("app_id").isNull()

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(keys).agg(F.count("user_id").alias("mau"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        (last_heartbeat,) = (
            mau_table.read().filter(is_heartbeat).select(F.max("closes")).first()
        )
        was_closed = (
            F.col("closes") <= last_heartbeat if last_heartbeat else F.lit(False)
        )
        is_side_output = F.col("out_of_order").isNotNull() & (is_late | was_closed)
        is_counted = F.col("out_of_order").isNull() & ~was_closed
        with cached(batch_df.filter(is_side_output | is_counted)) as filtered_df:
            late_table.append(filtered_df.filter(is_side_output), batch_id)
            make_increment_handler(mau_table, keys, compute_deltas)(
                filtered_df.filter(is_counted), batch_id
            )
            if last_heartbeat and (
                out_of_order_count := filtered_df.filter("out_of_order").count()
            ):
                logger.warning(
                    "%d rows came out of order after their month had closed",
                    out_of_order_count,
                )

    job.run(
        first_seen_df.unionByName(late_candidates, allowMissingColumns=True),
        apply_batch,
    )

    mau_df = mau_table.read()
    latest_load = mau_df.filter(is_heartbeat).select(F.max("closes")).scalar()
    return (
        mau_df.filter(~is_heartbeat)
        .unionByName(late_table.read().groupBy(keys).count(), allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            zero_if_null(F.sum("mau")).alias("mau"),
            zero_if_null(F.sum("count")).alias("late_rows"),
        )
        .withColumn("is_closed", F.col("closes") <= latest_load)
        .drop("closes")
    )


def _with_close_date_watermark(df: DataFrame) -> DataFrame:
    """Add a watermark on the ``closes`` date that is independent of the time zone."""
    utc_midnight = F.timestamp_seconds(
        F.unix_date("closes").cast("long") * _SECONDS_PER_DAY
    )
    return df.withColumn("expires", utc_midnight).withWatermark("expires", "0 seconds")
