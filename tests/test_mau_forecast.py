"""Tests for the MAU forecast model on small input datasets."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.operators import mau, validation
from cohortspark.plans import mau as jobs
from cohortspark.plans import mau_sql
from cohortspark.sources.workspace import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    write_table_as_csv,
)

SHEET_SCHEMA = "data_date date, nuu int, ouu int, ruu int, ouu_retention_rate double"
HISTORY = [
    (date(2024, 1, 1), 999, 100, 10, 0.9),
    (date(2024, 2, 1), 110, 400, 20, 0.4),
    (date(2024, 3, 1), 120, 420, 20, 0.6),
    (date(2024, 4, 1), 130, 440, 30, 0.5),
    (date(2024, 5, 1), 140, 460, 30, 0.5),
    (date(2024, 6, 1), 150, 480, 40, 0.4),
    (date(2024, 7, 1), 160, 500, 40, 0.6),
]


def run_forecast(spark, rows, **assumptions):
    series = validation.build_mau_series(create_small_df(spark, rows, SHEET_SCHEMA))
    return mau.build_history_and_forecast(series, **assumptions)


def test_forecast_uses_last_six_rows_as_baseline(spark):
    forecast_df = run_forecast(spark, HISTORY[::-1], months=3, growth=1.2).filter(
        "is_predicted"
    )
    assert_same_rows(
        forecast_df.select(
            "seq", "data_date", "nuu", "ouu", "ruu", "mau", "ouu_retention_rate"
        ),
        [
            (8, date(2024, 8, 1), 162.0, 350.0, 16.2, 528.2, None),
            (9, date(2024, 9, 1), 162.0, 264.1, 16.2, 442.3, None),
            (10, date(2024, 10, 1), 162.0, 221.15, 16.2, 399.35, None),
        ],
    )


def test_zero_months_returns_history_and_empty_history_returns_no_rows(spark):
    assert_same_rows(
        run_forecast(spark, HISTORY, months=0).select("is_predicted"), [(False,)] * 7
    )
    assert run_forecast(spark, [(None, 1, 1, 1, 0.5)]).collect() == []


@given(
    st.lists(
        st.tuples(st.floats(0, 1e6), st.floats(0, 1.5), st.floats(0, 1e7)), min_size=20
    )
)
def test_projection_matches_closed_form(spark, baselines):
    rows = [
        (segment, date(2025, 1, 1), *values) for segment, values in enumerate(baselines)
    ]
    schema = "segment int, last_date date, avg_nuu double, avg_ouu_rr double, last_mau double"
    expected = [
        (
            segment,
            horizon,
            rate**horizon * last_mau
            + 1.25 * avg_nuu * sum(rate**k for k in range(horizon)),
        )
        for segment, (avg_nuu, rate, last_mau) in enumerate(baselines)
        for horizon in range(1, 13)
    ]
    projection_df = mau.project_mau(
        create_small_df(spark, rows, schema), returning_ratio=0.25
    )
    assert_same_rows(projection_df.select("segment", "months_ahead", "mau"), expected)


def test_retention_rate_is_optional_for_validation_but_required_for_forecast(spark):
    input_df = create_small_df(spark, HISTORY, SHEET_SCHEMA).drop("ouu_retention_rate")
    series = validation.build_mau_series(input_df)
    assert series.row_count == 7
    with pytest.raises(ValueError, match="ouu_retention_rate"):
        mau.build_history_and_forecast(series)
    with pytest.raises(ValueError, match="data_date, ruu"):
        validation.build_mau_series(input_df.drop("data_date", "ruu"))


def test_forecast_report_from_csv_matches_reference_sql(spark, data_dir, tmp_path):
    report_df = jobs.mau_forecast_report(
        spark, write_table_as_csv(data_dir, "mau_input", tmp_path)
    )
    assert_matches_sql(report_df, data_dir, mau_sql.MAU_FORECAST)


def test_preview_shows_last_rows_of_one_segment(spark):
    rows = [("long", *row) for row in HISTORY] + [("brief", *HISTORY[0])]
    series = validation.build_mau_series(
        create_small_df(spark, rows, f"name string, {SHEET_SCHEMA}"), ["name"]
    )
    report_df = mau.build_history_and_forecast(series)

    def get_preview_row_numbers(df) -> list[int]:
        return [row.seq for row in jobs.preview_segment(df, ["name"]).rows]

    assert get_preview_row_numbers(report_df) == list(range(1, 14))
    assert get_preview_row_numbers(report_df.filter("name = 'long'")) == list(
        range(5, 20)
    )


def test_stored_monthly_flows_are_valid_forecast_input(spark, odd_dir, tmp_path):
    jobs.monthly_user_flows(spark, odd_dir, table_dir=str(tmp_path / "flows"))
    report_df = jobs.mau_forecast_report(
        spark, str(tmp_path / "flows"), keys=["app_id"]
    )
    compared_cols = ["app_id", "data_date", "nuu", "ouu", "ruu", "mau", "is_predicted"]
    assert_same_rows(
        report_df.select(compared_cols), fetch_sql_rows(odd_dir, mau_sql.APP_FORECAST)
    )
