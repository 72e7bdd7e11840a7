"""Jobs that incrementally update stored tables. Each returns the current state of its table.

A ``stream_`` job reads its input directory as a file stream. Pass the same ``job_dir`` to resume
from its checkpoint; without one the job starts from scratch in the shared checkpoint directory.
With an ``interval`` it runs until stopped.

A ``load_`` job applies one batch, a data directory containing only new rows, and is idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import users
from cohortspark.operators.calendars import RETURN_GAP_DAYS
from cohortspark.operators.id_search import SearchTargets
from cohortspark.plans.defaults import APP_ID, START_DAY, TICKET_LIST
from cohortspark.sources.tables import read_search_ids, read_raw_table, read_table
from cohortspark.sources.workspace import new_scratch_path
from cohortspark.streaming import id_hits, monthly_users, retention, revenue
from cohortspark.streaming.loads import (
    CohortActivityTable,
    EventTable,
    MonthlyStatusTable,
)
from cohortspark.streaming.runner import (
    StreamJob,
    read_table_stream,
    read_new_file_paths,
)


def stream_mau(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update one app's exact monthly active user count as daily statuses arrive."""
    statuses = read_table_stream(spark, data_dir, "daily_user_info")
    eligible = users.filter_eligible_statuses(statuses, start_day, app_id)
    return monthly_users.track_mau(
        eligible, _create_stream_job(spark, job_dir, interval)
    )


def stream_monthly_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly new, returning and old user counts as incoming rows reclassify users."""
    statuses = read_table_stream(spark, data_dir, "daily_user_info")
    eligible = users.filter_eligible_statuses(statuses, start_day, app_id)
    return monthly_users.track_composition(
        eligible, _create_stream_job(spark, job_dir, interval)
    )


def stream_mau_closing(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness_days: int = monthly_users.LATENESS_DAYS,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each app's MAU until the month closes, routing late rows to a side table.

    The table's files must arrive in ``loaded_at`` order, as nightly loads do. Rows from a file that
    arrives after their month has closed also go to the side table, and a warning is logged.
    """
    statuses = users.filter_regular_statuses(
        read_table_stream(spark, data_dir, "daily_user_info")
    )
    return monthly_users.track_closing_mau(
        statuses, _create_stream_job(spark, job_dir, interval), lateness_days
    )


def stream_day1_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update next-day retention by matching the registration and activity streams."""
    registrations = read_table_stream(spark, data_dir, "user_reg").filter(
        F.col("day_key") >= start_day
    )
    activity = read_table_stream(spark, data_dir, "user_active").filter(
        F.col("day_key") > start_day
    )
    job = _create_stream_job(spark, job_dir, interval)
    return retention.track_next_day_retention(registrations, activity, job)


def stream_returning_users(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_days: int = RETURN_GAP_DAYS,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track users who return after a long inactivity gap, correcting for late-arriving rows."""
    activity = read_table_stream(spark, data_dir, "user_active")
    return retention.track_returns(
        activity, _create_stream_job(spark, job_dir, interval), gap_days
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily revenue, refunds and payers, deduplicating redelivered events."""
    events = read_table_stream(spark, data_dir, "game_events")
    return revenue.track_revenue(events, _create_stream_job(spark, job_dir, interval))


def stream_id_search(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = TICKET_LIST,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update hit counts for the identifiers in a search list as log records arrive."""
    return id_hits.track_record_hits(
        read_table_stream(spark, data_dir, "log_records"),
        partial(read_table, spark, data_dir, "log_files"),
        SearchTargets.of(spark, read_search_ids(spark, data_dir, list_name)),
        _create_stream_job(spark, job_dir, interval),
    )


def stream_log_search(
    spark: SparkSession,
    folder: str,
    *,
    ids: Sequence[str] | DataFrame,
    pattern: str = "*.[cC][sS][vV]",
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update identifier hit counts as fully written CSV logs arrive in a directory tree."""
    paths = read_new_file_paths(spark, folder, pattern)
    return id_hits.track_file_hits(
        paths,
        SearchTargets.of(spark, ids),
        _create_stream_job(spark, job_dir, interval),
    )


def load_events(spark: SparkSession, batch_dir: str, *, table_dir: str) -> DataFrame:
    """Merge a batch of events into the date-partitioned table and summarize its partitions."""
    table = EventTable(spark, table_dir)
    table.load(read_raw_table(spark, batch_dir, "game_events"))
    return table.summary()


def load_monthly_statuses(
    spark: SparkSession, batch_dir: str, *, table_dir: str
) -> DataFrame:
    """Upsert a batch of daily statuses into the monthly user status table."""
    table = MonthlyStatusTable(spark, table_dir)
    table.load(read_table(spark, batch_dir, "daily_user_info"))
    return table.read()


def load_cohort_activity(
    spark: SparkSession, batch_dir: str, *, table_dir: str, batch_id: int
) -> DataFrame:
    """Apply a numbered batch of registrations and activity to the stored daily cohort counts."""
    table = CohortActivityTable(spark, table_dir)
    registrations = read_table(spark, batch_dir, "user_reg")
    table.load(registrations, read_table(spark, batch_dir, "user_active"), batch_id)
    return table.read()


def _create_stream_job(
    spark: SparkSession, job_dir: str | None, interval: str | None
) -> StreamJob:
    return StreamJob(spark, job_dir or new_scratch_path(spark, "stream"), interval)
