"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from cohortspark.plans import kpi_reports_sql
from cohortspark.streaming import jobs, jobs_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    partitions_read,
    fail_after_commit,
    read_table_rows,
    write_table,
)

STREAM_JOB_CASES = {
    jobs.stream_mau: (["daily_user_info"], kpi_reports_sql.MONTHLY_ACTIVE_USERS),
    jobs.stream_monthly_composition: (
        ["daily_user_info"],
        kpi_reports_sql.MONTHLY_COMPOSITION,
    ),
    jobs.stream_mau_closing: (["daily_user_info"], jobs_sql.CLOSING_MAU),
    jobs.stream_day1_retention: (
        ["user_reg", "user_active"],
        jobs_sql.DAILY_NEXT_DAY_RETENTION,
    ),
    jobs.stream_returning_users: (["user_active"], jobs_sql.RETURNING_USERS),
    jobs.stream_daily_revenue: (["game_events"], jobs_sql.DAILY_PAYMENTS),
    jobs.stream_id_search: (["log_records"], jobs_sql.HIT_COUNTS),
}


def append_input_file(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    write_table(
        table_dir / f"load-{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


@pytest.mark.parametrize("job", STREAM_JOB_CASES)
def test_stream_recovers_from_mid_batch_failure(spark, odd_dir, tmp_path, job):
    table_names, reference_sql = STREAM_JOB_CASES[job]
    for static_table in ("log_files.parquet", "search_ids.parquet"):
        shutil.copytree(Path(odd_dir, static_table), tmp_path / static_table)
    tables = {name: read_table_rows(odd_dir, name) for name in table_names}
    if job is jobs.stream_mau_closing:
        tables["daily_user_info"].sort(key=lambda row: row["loaded_at"])

    def append_chunk_and_run(index: int):
        for name, rows in tables.items():
            append_input_file(
                tmp_path,
                name,
                rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3],
            )
        return job(spark, str(tmp_path), job_dir=str(tmp_path / "job"))

    append_chunk_and_run(0)
    with fail_after_commit():
        append_chunk_and_run(1)
    assert_matches_sql(append_chunk_and_run(2), odd_dir, reference_sql)


def test_closing_month_finalizes_count_and_evicts_user_state(spark, tmp_path):
    def append_and_run(loaded_at: datetime, *user_days: tuple[int, int]):
        common_fields = {"app_id": 1, "is_water": "不是水", "loaded_at": loaded_at}
        rows = [
            common_fields | {"user_id": user_id, "day_key": day_key}
            for user_id, day_key in user_days
        ]
        append_input_file(tmp_path, "daily_user_info", rows)
        return jobs.stream_mau_closing(
            spark, str(tmp_path), lateness_days=3, job_dir=str(tmp_path / "job")
        )

    append_and_run(datetime(2025, 1, 10), (1, 20250109), (9, 20300101))
    before_close_df = append_and_run(
        datetime(2025, 2, 3, 23, 59), (2, 20250109)
    ).filter("month = '202501'")
    assert_same_rows(before_close_df, [(1, "202501", 2, 0, False)])

    after_close_df = append_and_run(
        datetime(2025, 2, 4), (3, 20250109), (3, 20250109), (3, 20250203)
    )
    assert_same_rows(
        after_close_df,
        [
            (1, "202501", 2, 2, True),
            (1, "202502", 1, 0, False),
            (1, "203001", 1, 0, False),
        ],
    )
    late_df = spark.read.parquet(str(tmp_path / "job" / "late_rows"))
    assert_same_rows(late_df.select("user_id", "day_key"), [(3, 20250109)] * 2)
    state_df = spark.read.load(
        str(tmp_path / "job" / "checkpoints" / "main"), "statestore"
    )
    users_df = state_df.select("key.month", "key.user_id").dropna()
    assert_same_rows(users_df, [("202502", 3), ("203001", 9)])


def test_out_of_order_row_is_counted_or_routed_to_late_rows(spark, tmp_path, caplog):
    def append_and_run(user_id: int, loaded_at: datetime):
        row = {
            "user_id": user_id,
            "day_key": int(f"{loaded_at:%Y%m%d}"),
            "loaded_at": loaded_at,
        }
        append_input_file(
            tmp_path, "daily_user_info", [row | {"app_id": 1, "is_water": "不是水"}]
        )
        return jobs.stream_mau_closing(
            spark, str(tmp_path), job_dir=str(tmp_path / "job")
        )

    for user_id, month in enumerate([6, 1, 5, 1]):
        result_df = append_and_run(user_id, datetime(2025, month, 10))
    assert_same_rows(
        result_df,
        [
            (1, "202501", 0, 2, True),
            (1, "202505", 1, 0, False),
            (1, "202506", 1, 0, False),
        ],
    )
    late_df = spark.read.parquet(str(tmp_path / "job" / "late_rows"))
    assert_same_rows(late_df.select("user_id", "out_of_order"), [(1, True), (3, True)])
    assert "1 rows came out of order" in caplog.text


def test_returning_users_update_prunes_earlier_month_partitions(spark, tmp_path):
    def append_and_run(*day_keys: int):
        append_input_file(
            tmp_path,
            "user_active",
            [{"user_id": 1, "day_key": day_key} for day_key in day_keys],
        )
        return jobs.stream_returning_users(
            spark, str(tmp_path), job_dir=str(tmp_path / "job")
        )

    append_and_run(20250101, 20250301, 20250601, 20251001)
    with partitions_read("returns") as partition_reads:
        returns_df = append_and_run(20250801)
    assert set().union(*partition_reads[:-1]) == {"month=202510"}
    assert sorted(row.gap_days for row in returns_df.collect()) == [59, 61, 61, 92]


def test_record_arriving_before_header_is_counted_once(spark, tmp_path):
    append_input_file(
        tmp_path, "search_ids", [{"list_name": "ticket", "target_id": "77"}]
    )

    def append_and_run(headers: list[int], records: list[int]) -> list[int]:
        if headers:
            append_input_file(
                tmp_path,
                "log_files",
                [{"file_id": file_id, "header_line": "id"} for file_id in headers],
            )
        if records:
            append_input_file(
                tmp_path,
                "log_records",
                [{"file_id": file_id, "record_text": "77"} for file_id in records],
            )
        hits_df = jobs.stream_id_search(
            spark, str(tmp_path), job_dir=str(tmp_path / "job")
        )
        return [row.hits for row in hits_df.collect()]

    assert append_and_run(headers=[1], records=[1, 2]) == [1]
    assert append_and_run(headers=[2], records=[]) == [2]
    assert append_and_run(headers=[], records=[2]) == [3]


def test_late_activity_updates_and_retracts_returning_user_rows(spark, tmp_path):
    def append_and_run(*day_keys: int) -> list[int]:
        append_input_file(
            tmp_path,
            "user_active",
            [{"user_id": 1, "day_key": day_key} for day_key in day_keys],
        )
        returns_df = jobs.stream_returning_users(
            spark, str(tmp_path), job_dir=str(tmp_path / "job")
        )
        return [row.gap_days for row in returns_df.collect()]

    assert append_and_run(20250101, 20250220) == [50]
    assert append_and_run(20250111) == [40]
    assert append_and_run(20250201) == []


def test_each_log_file_is_searched_once_regardless_of_age(spark, tmp_path):
    def write_log_and_run(relative_path: str, text: str, age_days: int):
        path = tmp_path / "logs [1]" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        mtime = path.stat().st_mtime - age_days * 86_400
        os.utime(path, (mtime, mtime))
        return jobs.stream_log_search(
            spark, str(tmp_path / "logs [1]"), ids=["77"], job_dir=str(tmp_path / "job")
        )

    write_log_and_run("a.csv", "id,event_name\n77,login\n", age_days=0)
    write_log_and_run("a.csv.tmp", "id,event_name\n77,login\n", age_days=0)
    hits_df = write_log_and_run(
        "old runs/b 100%.CSV", 'a_typ,id\nlogin,"1\n77",77\n', age_days=400
    )
    assert_same_rows(
        hits_df, [("77", "login", "id", 2), ("77", "login", "Column_2", 1)]
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    row = {"day_key": 20250301, "app_id": 7101, "is_water": "不是水"}
    append_input_file(tmp_path, "daily_user_info", [row | {"user_id": 1}])
    write_table(tmp_path / "next.parquet", "daily_user_info", [row | {"user_id": 2}])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.stream_mau, spark, str(tmp_path), interval="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "next.parquet").rename(
                tmp_path / "daily_user_info.parquet/next.parquet"
            )
            # Call twice: the first call may return after a listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(future.result(), [("202503", 2)])
