"""Tests for the LTV model on small cohorts."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.operators import ltv, validation
from cohortspark.plans import ltv as jobs
from cohortspark.plans import ltv_sql
from cohortspark.sources.workspace import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_single_export,
    read_delimited,
    write_table_as_csv,
)

SHEET_SCHEMA = "num_day int, actual_rr double, actual_arpu double"
CURVES_SCHEMA = "cohort string, num_day int, actual_rr double"
YOUNG_COHORT = [(1, 1.0, 2.0), (2, 0.5, 1.0), (3, 0.4, 3.0), (4, 0.3, 2.0)]
YOUNG_COHORT += [(5, None, None), (6, float("nan"), None)]


def run_ltv_projection(spark, rows, keep_blanks=False, **assumptions):
    series = validation.build_ltv_series(
        create_small_df(spark, rows, SHEET_SCHEMA), keep_blanks=keep_blanks
    )
    return ltv.project_ltv(series, **assumptions)


def fit(spark, cohorts: dict[str, list]):
    rows = [
        (name, day, rate) for name, points in cohorts.items() for day, rate in points
    ]
    fits_df = ltv.fit_retention(create_small_df(spark, rows, CURVES_SCHEMA), ["cohort"])
    return {row.cohort: row for row in fits_df.collect()}


def test_keep_blanks_treats_blank_days_as_missing(spark):
    actual_df = run_ltv_projection(spark, YOUNG_COHORT, keep_blanks=True).to_frame()
    expected = [
        (1, 1.000000, 2.000000, 2.000000, 54.925822),
        (2, 0.506323, 2.000000, 3.012645, 82.736003),
        (3, 0.376992, 1.000000, 3.389637, 93.089305),
        (4, 0.317250, 2.333333, 4.129887, 113.418722),
        (5, 0.280697, 2.000000, 4.691281, 128.836221),
        (6, 0.255270, 2.000000, 5.201821, 142.857143),
    ]
    assert_same_rows(
        actual_df.select("num_day", *ltv.PROJECTED_COLUMNS), expected, tolerance=1e-5
    )


def test_blank_days_count_as_zero_by_default(spark):
    actual_df = run_ltv_projection(spark, YOUNG_COHORT).to_frame()
    expected = [
        (1, 1.000000, 2.000000, 2.000000, 67.360647),
        (2, 0.543430, 2.000000, 3.086860, 103.966452),
        (3, 0.275304, 1.000000, 3.362164, 113.238769),
        (4, 0.184950, 2.333333, 3.793714, 127.773502),
        (5, 0.139470, 2.166667, 4.095898, 137.951179),
        (6, 0.112048, 1.300000, 4.241561, 142.857143),
    ]
    assert_same_rows(
        actual_df.select("num_day", *ltv.PROJECTED_COLUMNS), expected, tolerance=1e-5
    )


@given(
    st.lists(
        st.tuples(st.floats(0.01, 2), st.floats(-4, 4), st.integers(2, 40)), min_size=25
    )
)
def test_fit_recovers_power_law_parameters(spark, curve_params):
    cohorts = {
        str(index): [(x + 1, a * x**b) for x in range(1, days + 1)]
        for index, (a, b, days) in enumerate(curve_params)
    }
    fits = fit(spark, cohorts)
    for name, (a, b, _) in zip(cohorts, curve_params):
        assert (fits[name].a, fits[name].b) == pytest.approx((a, b), abs=1e-7)


def test_fit_error_is_no_worse_than_grid_search(spark):
    rng, cohorts = np.random.default_rng(3), {}
    for index in range(60):
        days = rng.integers(2, 40, size=25)
        rates = (
            0.5 * (days - 1.0) ** -0.5 * rng.uniform(0, 2, 25) * (rng.random(25) < 0.7)
        )
        cohorts[str(index)] = list(zip(days.tolist(), rates.tolist()))

    for name, fitted in fit(spark, cohorts).items():
        days, rates = np.array(cohorts[name]).T
        powers = (days - 1) ** np.linspace(-10, 10, 20_001)[:, None]
        min_sse = (
            rates @ rates - (powers @ rates) ** 2 / (powers**2).sum(axis=1)
        ).min()
        assert (
            (rates - fitted.a * (days - 1) ** fitted.b) ** 2
        ).sum() <= min_sse + 1e-12


def test_fit_status_flags_cohorts_that_cannot_be_fitted(spark):
    fits = fit(
        spark,
        {
            "day 1 only": [(1, 1.0)],
            "one day, twice": [(2, 0.4), (2, 0.5), (3, None)],
            "all zero": [(2, 0.0), (3, 0.0)],
            "gone at once": [(2, 0.4), (3, 0.0), (4, 0.0)],
            "too steep": [(2, 0.5), (3, 0.5 * 2**-11)],
            None: [(2, 0.4), (3, 0.2)],
        },
    )
    assert {
        name: (row.fit_points, row.fit_status, row.b) for name, row in fits.items()
    } == {
        "day 1 only": (0, "too_few", None),
        "one day, twice": (2, "too_few", None),
        "all zero": (2, "no_minimum", None),
        "gone at once": (3, "no_minimum", None),
        "too steep": (2, "no_minimum", None),
        None: (2, "fitted", pytest.approx(-1)),
    }


def test_predicted_arpu_is_zero_after_seven_blank_rows(spark):
    rows = [(1, 1.0, 3.0), *((day, None, None) for day in range(2, 11))]
    series = validation.build_ltv_series(
        create_small_df(spark, rows, SHEET_SCHEMA), keep_blanks=True
    )
    actual = ltv.project_arpu(series).to_frame().orderBy("num_day").collect()
    assert [row.predicted_arpu for row in actual] == [3.0] * 8 + [0.0] * 2


def test_select_milestones_breaks_ties_by_earlier_row(spark):
    projection = run_ltv_projection(
        spark, [(4, 0.2, 1.0), (2, 0.6, 1.0)], ecpnu=8, net_rate=0.5
    )
    milestones_df = ltv.select_milestones(projection, days=[1, 3, 90])
    assert_same_rows(
        milestones_df.select("milestone_day", "num_day", "required_ltv"),
        [(1, 2, 12.0), (3, 2, 12.0), (90, 4, 16.0)],
    )


def test_sheet_without_valid_rows_returns_empty_report(spark):
    assert (
        run_ltv_projection(spark, [(0, 1.0, 1.0), (None, 1.0, 1.0)])
        .to_frame()
        .collect()
        == []
    )


def test_invalid_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="net rate"):
        run_ltv_projection(spark, YOUNG_COHORT, net_rate=0)
    (tmp_path / "sheet.csv").write_text("actual_rr\n0.5\n")
    with pytest.raises(ValueError, match="num_day, actual_arpu"):
        jobs.ltv_report(spark, str(tmp_path / "sheet.csv"))


def test_clean_ltv_input_preserves_extra_columns_and_logs_row_count(
    spark, tmp_path, caplog
):
    schema = f"`a.b` string, row_id bigint, cohort_id bigint, {SHEET_SCHEMA}"
    rows = [("kept", 1, 1, 2, None, 1.0), ("dropped", 2, 1, 0, 0.5, 1.0)]
    create_small_df(spark, rows, schema).write.parquet(
        str(tmp_path / "ltv_input.parquet")
    )

    jobs.clean_ltv_input(spark, str(tmp_path), table_dir=str(tmp_path / "clean"))

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean")), [(1, 1, 1, 2, 0.0, 1.0, "kept")]
    )
    assert "kept 1 rows" in caplog.text


def test_ltv_report_from_csv_matches_reference_sql(spark, data_dir, tmp_path):
    csv_path = write_table_as_csv(data_dir, "ltv_input", tmp_path)
    report_df = jobs.ltv_report(spark, csv_path, output_dir=str(tmp_path / "out"))
    assert_matches_sql(report_df, data_dir, ltv_sql.LTV_FORECAST)
    assert (
        len(read_delimited(get_single_export(tmp_path / "out"))[1]) == report_df.count()
    )


def test_stored_cohort_curves_are_valid_ltv_report_input(spark, odd_dir, tmp_path):
    table_dir = str(tmp_path / "curves")
    keys = ["reg_month", "country_name"]
    curves_df = jobs.cohort_curves(spark, odd_dir, horizon=5, table_dir=table_dir)
    actual_df = jobs.ltv_report(spark, table_dir, keys=keys, keep_blanks=True)
    expected_df = ltv.project_ltv(
        validation.build_ltv_series(curves_df, keys, keep_blanks=True)
    ).to_frame()
    columns = [*keys, "num_day", *ltv.PROJECTED_COLUMNS]
    assert_same_rows(actual_df.select(columns), expected_df.select(columns))
