"""Tests comparing approximate aggregates with exact results and predictions with actual outcomes."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest

from cohortspark.functions.columns import explode_range
from cohortspark.operators import learning
from cohortspark.plans import (
    activity,
    activity_sql,
    retention,
    retention_sql,
    revenue,
    revenue_sql,
)
from cohortspark.plans.inputs import read_members
from cohortspark.sources.tables import read_table, table_path
from cohortspark.sources.workspace import materialize
from tests.support import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def rewrite_tables(spark, data_dir: str, target_dir, filters: dict[str, str]) -> str:
    """Write filtered, repartitioned copies of the given tables and return their directory."""
    for name, condition in filters.items():
        df = read_table(spark, data_dir, name).filter(condition)
        df.repartition(3).write.parquet(table_path(str(target_dir), name))
    return str(target_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (activity.approx_active_user_rollup, activity_sql.EXACT_PERIOD_USERS),
        (activity.approx_rolling_active_users, activity_sql.EXACT_TRAILING_USERS),
    ],
    ids=["calendar periods", "trailing days"],
)
def test_user_estimates_are_within_five_percent(spark, tables, job, sql):
    exact = {row[:-1]: row[-1] for row in fetch_sql_rows(tables, sql)}
    estimates = job(spark, tables).collect()
    assert_same_rows([row[:-1] for row in estimates], list(exact))
    errors = [
        abs(r[-1] - exact[r[:-1]]) / max(0.05 * exact[r[:-1]], 2) for r in estimates
    ]
    assert fmean(error <= 1 for error in errors) >= 0.99
    assert max(errors) <= 2


def test_stored_sketches_reproduce_rollup_after_repeated_load(spark, odd_dir, tmp_path):
    expected = activity.approx_active_user_rollup(
        spark, odd_dir, summary_dir=str(tmp_path)
    ).collect()
    activity.approx_active_user_rollup(spark, odd_dir, summary_dir=str(tmp_path))
    assert_same_rows(activity.stored_user_rollup(spark, str(tmp_path)), expected)


def test_spend_percentiles_are_within_rank_tolerance(spark, tables):
    spend_by_month = defaultdict(list)
    for month, _, spend in fetch_sql_rows(tables, revenue_sql.MONTHLY_PAYER_SPEND):
        spend_by_month[month].append(spend)
    rows = revenue.approx_spend_quantiles(spark, tables).collect()
    assert_same_rows(
        [r[:2] for r in rows], [(m, p) for m in spend_by_month for p in (50, 90, 99)]
    )
    for month, percentile, payers, estimate in rows:
        values = sorted(spend_by_month[month])
        assert payers == len(values) and values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * payers + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * payers - 1


def test_retention_model_outperforms_constant_baseline(spark, large_sample_dir):
    outcomes = fetch_sql_rows(large_sample_dir, retention_sql.DECEMBER_OUTCOMES)
    labels = {user_id: outcome for user_id, _, outcome in outcomes}
    scored = retention.next_month_retention_model(spark, large_sample_dir).collect()
    assert_same_rows([row[:2] for row in scored], [row[:2] for row in outcomes])

    base_rate = fmean(labels.values())
    brier_score = fmean((row.p_active - labels[row.user_id]) ** 2 for row in scored)
    assert brier_score <= 0.75 * base_rate * (1 - base_rate)


def test_retention_model_is_stable_with_replicated_training_data(
    spark, large_sample_dir, tmp_path
):
    activity_df = read_table(spark, large_sample_dir, "user_active")
    features_df = learning.build_user_month_features(
        activity_df, read_members(spark, large_sample_dir)
    )
    features_df = materialize(features_df.filter("month < '2026-01-01'"))

    def train_and_predict(copies: int):
        path = str(tmp_path / str(copies))
        learning.train_retention_model(
            features_df.withColumn("copy", explode_range(copies)), path
        )
        return learning.predict_retention(features_df, path).select(
            "user_id", "month", "p_active"
        )

    assert_same_rows(train_and_predict(50), train_and_predict(1), tolerance=0.02)


def test_retention_model_has_no_future_data_leakage(spark, odd_dir, tmp_path):
    cutoff = "day_key <= 20251231"
    truncated_dir = rewrite_tables(
        spark, odd_dir, tmp_path, {"user_active": cutoff, "user_reg": cutoff}
    )
    scored = retention.next_month_retention_model(spark, odd_dir).collect()
    assert scored and all(0 <= row.p_active <= 1 for row in scored)
    assert_same_rows(retention.next_month_retention_model(spark, truncated_dir), scored)


def test_ltv_model_outperforms_mean_baseline_and_identifies_top_spenders(
    spark, large_sample_dir
):
    users = fetch_sql_rows(large_sample_dir, revenue_sql.NEW_USER_REVENUE)
    training_mean = fmean(value for _, _, value, is_training in users if is_training)
    actual = {
        user_id: value for user_id, _, value, is_training in users if not is_training
    }
    scored = revenue.early_ltv_model(spark, large_sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in scored], [u[:2] for u in users if u[0] in actual]
    )

    mae = fmean(abs(row.predicted_revenue_90d - actual[row.user_id]) for row in scored)
    assert mae <= 0.85 * fmean(abs(training_mean - value) for value in actual.values())
    top_decile = sorted(scored, key=lambda row: -row.predicted_revenue_90d)[
        : len(scored) // 10
    ]
    assert sum(actual[row.user_id] for row in top_decile) >= sum(actual.values()) / 2


def test_ltv_model_ignores_data_after_first_week(spark, odd_dir, tmp_path):
    filters = {
        "user_reg": "true",
        "user_active": "day_key <= 20251106",
        "game_events": "part_date <= '2025-11-06'",
    }
    scored = revenue.early_ltv_model(spark, odd_dir).collect()
    assert scored and None not in {row.predicted_revenue_90d for row in scored}
    truncated_dir = rewrite_tables(spark, odd_dir, tmp_path, filters)
    assert_same_rows(revenue.early_ltv_model(spark, truncated_dir), scored)
