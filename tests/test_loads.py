"""Tests for stored tables and their incremental loads."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortspark.plans.shared_sql import DISTINCT_EVENTS
from cohortspark.sources.files import FileSystemClient
from cohortspark.sources.stored_table import StoredTable
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import create_small_df
from cohortspark.streaming import jobs, loads_sql
from cohortspark.streaming.loads import CohortActivityTable, EventTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    partitions_read,
    physical_plan,
    fetch_sql_rows,
    stop_after,
    fail_after_commit,
    read_table_rows,
    write_table,
)

COUNTS_SCHEMA = "month string, name string, n bigint"


@pytest.fixture(scope="module")
def batches(odd_dir, tmp_path_factory) -> list[str]:
    """Split the edge-case tables into three batch directories, not in chronological order."""
    batch_dirs = [tmp_path_factory.mktemp("batch") for _ in range(3)]
    for name in ("game_events", "daily_user_info", "user_reg", "user_active"):
        rows = read_table_rows(odd_dir, name)
        for batch_id, batch_dir in enumerate(batch_dirs):
            write_table(batch_dir / f"{name}.parquet", name, rows[batch_id::3])
    return list(map(str, batch_dirs))


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batch(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, partition_by="month")

    def merge_batch(batch_id: int, *rows: tuple) -> None:
        table.add(
            create_small_df(spark, rows, COUNTS_SCHEMA),
            ["month", "name"],
            batch_id,
            F.col("n") > 0,
        )

    merge_batch(0, ("01", "a", 1), ("02", None, 1), ("03", "a", 1))
    january_dirs = table.folders(["01"])
    snapshot_df = table.read()
    for _ in range(2):
        merge_batch(1, ("02", None, 5), ("02", "b", 1), ("03", "a", -1))

    assert_same_rows(table.read(), [("01", "a", 1), ("02", None, 6), ("02", "b", 1)])
    assert table.folders(["01"]) == january_dirs
    assert_same_rows(snapshot_df.select("n"), [(1,)] * 3)


def test_new_events_are_deduplicated_with_single_shuffle(spark, batches, tmp_path):
    table = EventTable(spark, str(tmp_path))
    first_df, second_df = (
        read_table(spark, batch_dir, "game_events") for batch_dir in batches[:2]
    )
    table.load(first_df)
    new_events_df = table.new_events(first_df.union(second_df).union(second_df))
    assert physical_plan(new_events_df).count("Exchange") == 1
    assert_same_rows(new_events_df, second_df.subtract(first_df).collect())


def test_uncommitted_update_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(create_small_df(spark, [("01", "a", 1)], COUNTS_SCHEMA))
    with stop_after(StoredTable, "_write"):
        table.replace(create_small_df(spark, [("01", "a", 2)], COUNTS_SCHEMA))
    assert_same_rows(table.read(), [("01", "a", 1)])
    assert len(table.unused_folders()) == 1


def test_event_load_is_idempotent_across_replays_and_failure(
    spark, odd_dir, batches, tmp_path
):
    def load_batch(batch_id: int):
        return jobs.load_events(spark, batches[batch_id], table_dir=str(tmp_path))

    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("part_date=*/*.parquet"))

    load_batch(0)
    initial_files = list_data_files()
    load_batch(0)
    assert list_data_files() == initial_files
    with stop_after(FileSystemClient, "move", calls=20):
        load_batch(1)
    load_batch(1)

    assert_matches_sql(load_batch(2), odd_dir, loads_sql.EVENT_PARTITIONS)
    assert list_data_files() > initial_files
    stored_df = spark.read.parquet(str(tmp_path))
    expected = fetch_sql_rows(
        odd_dir, f"SELECT {', '.join(stored_df.columns)} FROM {DISTINCT_EVENTS}"
    )
    assert_same_rows(stored_df, expected)


def test_batch_with_mismatched_schema_is_rejected(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "game_events").withColumn(
        "amount", F.lit("1.00")
    )
    with pytest.raises(ValueError, match="amount:string"):
        EventTable(spark, str(tmp_path)).load(events_df)


def test_monthly_status_load_is_idempotent(spark, odd_dir, batches, tmp_path):
    for batch_id in (2, 0, 2, 1):
        statuses_df = jobs.load_monthly_statuses(
            spark, batches[batch_id], table_dir=str(tmp_path)
        )
    assert_matches_sql(statuses_df, odd_dir, loads_sql.MONTHLY_STATUSES)


def test_cohort_counts_are_correct_after_failure_and_replay(
    spark, odd_dir, batches, tmp_path
):
    def load_batch(batch_id: int):
        return jobs.load_cohort_activity(
            spark, batches[batch_id], table_dir=str(tmp_path), batch_id=batch_id
        )

    load_batch(0)
    with fail_after_commit():
        load_batch(1)
    for batch_id in (1, 1, 2):
        counts_df = load_batch(batch_id)
    assert_matches_sql(counts_df, odd_dir, loads_sql.COHORT_ACTIVITY)


def test_earlier_registration_reassigns_user_cohort(spark, tmp_path):
    table = CohortActivityTable(spark, str(tmp_path))

    def make_days_df(*day_keys: int):
        return create_small_df(
            spark, [(1, key) for key in day_keys], "user_id bigint, day_key int"
        )

    table.load(make_days_df(), make_days_df(20250305), batch_id=0)
    assert_same_rows(table.read(), [])
    table.load(make_days_df(20250305), make_days_df(), batch_id=1)
    assert_same_rows(table.read(), [(date(2025, 3, 5), 1, 1)])
    table.load(make_days_df(20250227), make_days_df(20250305), batch_id=2)
    assert_same_rows(table.read(), [(date(2025, 2, 27), 7, 1)])


def test_incremental_load_prunes_unaffected_month_partitions(spark, tmp_path):
    table = CohortActivityTable(spark, str(tmp_path))

    def make_days_df(*user_days: tuple[int, int]):
        return create_small_df(spark, user_days, "user_id bigint, day_key int")

    activity = [(1, 20250110), (1, 20250301), (2, 20250701), (2, 20251201)]
    table.load(
        make_days_df((1, 20250110), (2, 20250701)), make_days_df(*activity), batch_id=0
    )
    with partitions_read("calendars") as reads:
        table.load(make_days_df((2, 20250630)), make_days_df((1, 20250302)), batch_id=1)
    assert reads == [{"month=2025-03-01", "month=2025-07-01"}]
    jan_cohort = date(2025, 1, 10)
    jun_cohort = date(2025, 6, 30)
    assert_same_rows(
        table.read(),
        [
            (jan_cohort, 1, 1),
            (jan_cohort, 51, 1),
            (jan_cohort, 52, 1),
            (jun_cohort, 2, 1),
        ],
    )
