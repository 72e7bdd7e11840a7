"""Tests for user counts and retention on small datasets with hand-calculated results."""

from datetime import date, datetime

import pytest

from cohortspark.operators import calendars, kpis, retention, users
from cohortspark.plans import kpi_reports
from cohortspark.plans import retention as retention_jobs
from cohortspark.sources.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    get_single_export,
    read_delimited,
    write_table,
)

ACTIVITY_SCHEMA = "user_id bigint, day_key int"
REGISTRATIONS_SCHEMA = "user_id bigint, day_key int, country_name string"


@pytest.fixture
def statuses(spark):
    rows = [
        (20250301, 1, "nuu"),
        (20250302, 1, "ouu"),
        (20250401, 1, "ouu"),
        (20250305, 2, "ouu"),
        (20250320, 2, "ruu"),
        (20250310, 3, "ouu"),
        (20250311, 4, None),
        (20250312, None, "nuu"),
        (20250501, None, "nuu"),
    ]
    return create_small_df(
        spark, rows * 2, "day_key int, user_id bigint, user_type string"
    )


@pytest.fixture
def registrations(spark):
    rows = [
        (1, 20250331, "TH"),
        (2, 20250301, "TH"),
        (3, 20250301, "TH"),
        (4, 20250302, "US"),
    ]
    return create_small_df(spark, rows * 2, REGISTRATIONS_SCHEMA)


@pytest.fixture
def activity(spark):
    rows = [(1, 20250401), (1, 20250401), (2, 20250303), (4, 20250303), (9, 20250303)]
    return create_small_df(spark, rows, ACTIVITY_SCHEMA)


def test_mau_is_zero_for_month_with_only_null_user_ids(statuses):
    expected = [("202503", 4), ("202504", 1), ("202505", 0)]
    assert_same_rows(kpis.count_monthly_active_users(statuses), expected)


def test_user_is_counted_under_each_type_but_once_in_composition(statuses):
    march_df = kpis.count_users_by_type(statuses).filter("month = 202503").drop("month")
    assert_same_rows(march_df, [("nuu", 1), ("ouu", 3), ("ruu", 1), (None, 1)])
    assert_same_rows(
        kpis.compute_monthly_composition(statuses),
        [("202503", 1, 1, 1, 4), ("202504", 0, 0, 1, 1), ("202505", 0, 0, 0, 0)],
    )


def test_unregistered_users_have_null_country(activity, registrations):
    assert_same_rows(
        kpis.count_users_by_country(activity, registrations),
        [
            ("202503", "TH", 1),
            ("202503", "US", 1),
            ("202503", None, 1),
            ("202504", "TH", 1),
        ],
    )


def test_exact_day_retention_across_month_boundaries(activity, registrations):
    retention_df = retention.compute_exact_day_retention(
        registrations, activity, [1, 2], date(2025, 4, 1)
    )
    assert_same_rows(
        retention_df,
        [
            ("202503", "TH", 1, 3, 3, 1, 33.33),
            ("202503", "TH", 2, 3, 2, 1, 33.33),
            ("202503", "US", 1, 1, 1, 1, 100.0),
            ("202503", "US", 2, 1, 1, 0, 0.0),
        ],
    )


def test_first_registration_breaks_ties_by_min_non_null_country(spark):
    rows = [
        (1, 20250302, "A"),
        (1, 20250301, None),
        (1, 20250301, "C"),
        (1, 20250301, "B"),
    ]
    rows += [
        (1, 20250231, "A"),
        (2, 20250301, None),
        (2, 20250302, "A"),
        (None, 20250301, "A"),
    ]
    assert_same_rows(
        users.get_first_registrations(
            create_small_df(spark, rows, REGISTRATIONS_SCHEMA)
        ),
        [(1, date(2025, 3, 1), "B"), (2, date(2025, 3, 1), None)],
    )


def test_user_is_returning_only_when_gap_exceeds_threshold(spark):
    day_keys = [20241231, 20250101, 20250111, 20250111, 20250122, 20250230, 20250501]
    calendars_df = calendars.build_activity_calendars(
        create_small_df(spark, [(1, d) for d in day_keys], ACTIVITY_SCHEMA)
    )
    assert_same_rows(
        calendars.classify_days(calendars_df, gap_days=10).select(
            "day_key", "gap_days", "user_type"
        ),
        [
            (20241231, None, "nuu"),
            (20250101, 1, "ouu"),
            (20250111, 10, "ouu"),
            (20250122, 11, "ruu"),
            (20250501, 99, "ruu"),
        ],
    )


def test_report_applies_filter_parameters(spark, tmp_path):
    row = {"user_id": 1, "day_key": 20240105, "app_id": 9, "is_water": "是水"}
    excluded_rows = [
        row | {"user_id": 2} | override
        for override in ({"app_id": 1}, {"day_key": 20240104})
    ]
    write_table(
        tmp_path / "daily_user_info.parquet", "daily_user_info", [row, *excluded_rows]
    )
    filters = {"start_day": 20240105, "app_id": 9, "account_flag": "是水"}

    kpi_reports.mau_report(
        spark, str(tmp_path), **filters, output_dir=str(tmp_path / "out")
    )

    export_path = get_single_export(tmp_path / "out", "mau_report_????????_??????.csv")
    assert read_delimited(export_path) == (["month", "mau"], [["202401", "1"]])


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (kpi_reports.country_mau_report, lambda row: (row[0], -int(row[2]))),
        (kpi_reports.monthly_composition_report, lambda row: row[0]),
        (retention_jobs.day1_retention_report, lambda row: row[:2]),
    ],
)
def test_report_exports_preserve_sort_order(spark, odd_dir, tmp_path, job, order):
    report_df = job(spark, odd_dir, output_dir=str(tmp_path))
    header, rows = read_delimited(get_single_export(tmp_path))
    assert (header, len(rows)) == (report_df.columns, report_df.count())
    assert rows == sorted(rows, key=order)


def test_rerun_leaves_earlier_exports_unchanged(spark, tmp_path):
    def write_user_row(user_id: int, loaded_at: datetime) -> None:
        row = {
            "user_id": user_id,
            "day_key": 20250301,
            "app_id": 7101,
            "is_water": "不是水",
        }
        path = tmp_path / "daily_user_info.parquet" / f"{user_id}.parquet"
        write_table(path, "daily_user_info", [row | {"loaded_at": loaded_at}])

    def run_snapshots(*run_times: datetime):
        return kpi_reports.scheduled_mau_snapshots(
            spark, str(tmp_path), run_times=run_times, output_dir=str(tmp_path / "out")
        )

    april = datetime(2025, 4, 1, 8)
    may = datetime(2025, 5, 1, 8)
    write_user_row(1, april)
    write_user_row(2, may)
    run_snapshots(april)
    write_user_row(3, april)

    assert_same_rows(
        run_snapshots(april, may),
        [(april.date(), "202503", 1, None), (may.date(), "202503", 3, 2)],
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "mau_report_20250401_080000.csv",
        "mau_report_20250501_080000.csv",
    ]
