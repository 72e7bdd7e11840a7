"""Tests that Series results are the same with and without block partitioning."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import ltv, mau, validation
from cohortspark.operators.series import Series
from cohortspark.plans import ltv_sql, mau_sql
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import create_small_df
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("block_rows", "broadcast_keys"),
    [(1000, 9), (4, 9), (4, 1)],
    ids=["all whole", "long ones in blocks", "all in blocks"],
)
def test_series_operations_match_python_reference(
    spark, monkeypatch, block_rows, broadcast_keys
):
    monkeypatch.setattr(
        "cohortspark.operators.series.MAX_BROADCAST_KEYS", broadcast_keys
    )
    rng, rows, expected = Random(1), [], []
    for key, length in {"long": 70, "full block": 4, None: 9, "single": 1}.items():
        values = [rng.uniform(-1, 1) for _ in range(length)]
        states = list(
            accumulate(values, lambda state, value: value * state + 1, initial=0.0)
        )
        for i, value in enumerate(values):
            rows.append((key, i * 10, value))
            window_sum = sum(values[max(i - 5, 0) : i + 3])
            prefix_sum = sum(values[:i], 0.0)
            expected.append((key, i + 1, window_sum, prefix_sum, states[i], values[-1]))
    rng.shuffle(rows)

    input_df = create_small_df(spark, rows, "key string, time int, x double")
    series = (
        Series.of(input_df, ["key"], ["time"], block_rows=block_rows)
        .with_sliding(
            lambda window: {"around": F.sum("x").over(window.rowsBetween(-5, 2))}, 5
        )
        .with_sum_before("before", "x")
        .with_state_before("state", scale=F.col("x"), shift=F.lit(1.0))
        .with_last("last", "x")
    )
    result_df = series.to_frame("seq").select(
        "key", "seq", "around", "before", "state", "last"
    )
    assert_same_rows(result_df, expected)


def test_block_partitioned_ltv_forecast_matches_reference_sql(spark, odd_dir):
    input_df = validation.type_ltv_sheets(read_table(spark, odd_dir, "ltv_input"))
    series = Series.of(input_df, ["cohort_id"], ["num_day", "row_id"], block_rows=10)
    assert_matches_sql(
        ltv.project_ltv(series).to_frame(), odd_dir, ltv_sql.LTV_FORECAST
    )


def test_block_partitioned_mau_backtest_matches_reference_sql(spark, odd_dir):
    input_df = validation.type_mau_sheets(read_table(spark, odd_dir, "mau_input"))
    series = Series.of(input_df, ["segment_id"], ["data_date", "row_id"], block_rows=8)
    assert_matches_sql(mau.backtest_mau(series), odd_dir, mau_sql.FORECAST_BACKTEST)
