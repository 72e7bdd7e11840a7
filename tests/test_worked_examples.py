"""End-to-end job tests on small tables with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from cohortspark.plans import activity, ltv, ltv_sql, mau, retention, revenue
from cohortspark.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_single_export,
    read_delimited,
    write_table_as_csv,
    write_table,
)


def write_warehouse(warehouse_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_table(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def days(day_keys_by_user: dict[int, list[int]], **common_fields) -> list[dict]:
    user_days = [
        (user_id, day_key)
        for user_id, day_keys in day_keys_by_user.items()
        for day_key in day_keys
    ]
    return [
        {"user_id": user_id, "day_key": day_key, **common_fields}
        for user_id, day_key in user_days
    ]


def make_purchase_events(*purchases: tuple[int, date, int]) -> list[dict]:
    return [
        {
            "event_id": event_id,
            "user_id": user_id,
            "part_date": day,
            "amount": Decimal(amount),
        }
        for event_id, (user_id, day, amount) in enumerate(purchases)
    ]


def test_ltv_backtest(spark, tmp_path):
    actuals = [(1, 1, 2), (2, 0.6, 2), (3, 0.3, 2), (4, 0.1, 1)]
    rows = [
        {
            "row_id": day,
            "cohort_id": 1,
            "num_day": str(day),
            "actual_rr": str(rate),
            "actual_arpu": str(arpu),
        }
        for day, rate, arpu in actuals
    ]
    result_df = ltv.ltv_forecast_backtest(
        spark, write_warehouse(tmp_path, ltv_input=rows), cutoffs=[3]
    )
    # Retention on days 2 and 3 fits 0.6 / (day - 1), so day 4 is forecast to add 0.2 * 2 to the
    # cumulative LTV of 3.8. The actual increment is 0.1 * 1.
    assert_same_rows(result_df, [(1, 3, 4, 4.2, 3.9, 0.3 / 3.9)])


def test_projected_vs_realized_ltv(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        user_reg=days({1: [20250301], 2: [20250301]}, country_name="A"),
        user_active=days({1: [20250301, 20250302], 2: [20250301]}),
        game_events=make_purchase_events(
            (2, date(2025, 3, 1), 8), (1, date(2025, 3, 2), 10)
        ),
    )
    # Day 2 is projected from 50% retention and day 1's ARPU of 4; actual revenue is 10 for two users.
    assert_same_rows(
        ltv.ltv_projected_vs_realized(spark, warehouse_dir, days=[1, 2]),
        [("A", 1, 2, 4.0, 4.0, 0.0), ("A", 2, 2, 9.0, 6.0, -3.0)],
    )


def test_retention_change(spark, tmp_path):
    signup_days = {
        user_id: [20250310 if user_id < 4 else 20250410] for user_id in range(8)
    }
    active_days = {
        0: [20250311],
        1: [20250312],
        4: [20250411],
        5: [20250411],
        6: [20250411],
    }
    immature_cohort = days({9: [20250430]})
    warehouse_dir = write_warehouse(
        tmp_path,
        user_reg=days(signup_days) + immature_cohort,
        user_active=days(active_days),
    )
    # The pooled rate is 1/2, so the standard error is sqrt(1/4 * (1/4 + 1/4)).
    assert_same_rows(
        retention.retention_change_check(spark, warehouse_dir, as_of=date(2025, 4, 30)),
        [
            ("202503", None, 1, 4, 0.25, None, None),
            ("202504", None, 1, 4, 0.75, 0.25, 2**0.5),
        ],
    )


def test_load_delays(spark, tmp_path):
    loaded_at = datetime(2025, 3, 10, 2)
    rows = days(
        {1: [20250309, 20250305, 20250231], 2: [20250309] * 2}, loaded_at=loaded_at
    )
    event = {"part_date": date(2025, 3, 10), "received_at": loaded_at}
    warehouse_dir = write_warehouse(tmp_path, user_active=rows, game_events=[event])
    assert_same_rows(
        activity.load_delay_profile(spark, warehouse_dir),
        [
            ("game_events", 0, 1, 1.0),
            ("user_active", 1, 3, 0.75),
            ("user_active", 5, 1, 1.0),
        ],
    )


def test_markov_forecast(spark, tmp_path):
    active_days = {
        1: [20251101, 20251201, 20260101],
        2: [20251101, 20260101],
        3: [20260101],
    }
    warehouse_dir = write_warehouse(
        tmp_path, daily_user_info=days(active_days, app_id=1, is_water="不是水")
    )
    # Retention is 50% for new users and 100% for existing users; all dormant users reactivated.
    # No retention was observed for returning users. Three new users in six months is 0.5 per month.
    assert_same_rows(
        mau.mau_markov_forecast(spark, warehouse_dir, months=2),
        [(1, 1, 0.5, 1.5, 0.0, 1.5, 2.0), (1, 2, 0.5, 1.75, 1.5, 0.25, 3.75)],
    )


def test_country_forecast(spark, tmp_path):
    active_days = {
        1: [20251120, 20251210, 20260105],
        2: [20251120, 20251210],
        3: [20251201],
    }
    signups = days(
        {user_id: day_keys[:1] for user_id, day_keys in active_days.items()},
        country_name="A",
    )
    warehouse_dir = write_warehouse(
        tmp_path, user_reg=signups, user_active=days(active_days)
    )
    # The six-month baseline has 3 new users. Existing-user retention is 1/2 in one month,
    # giving a mean rate of 1/12.
    assert_same_rows(
        mau.country_mau_forecast(spark, warehouse_dir, months=1),
        [("A", date(2026, 1, 1), 0.5, 3 / 12, 0.05, 0.8)],
    )


def test_revenue_forecast(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        user_reg=days({1: [20251201], 2: [20251202], 3: [20260201]}),
        user_active=days({1: [20251201, 20260110, 20260111], 2: [20251202]}),
        game_events=make_purchase_events(
            (1, date(2025, 12, 1), 12), (2, date(2026, 1, 5), 4)
        )
        * 2,
    )
    # At cohort age 0, retention is 100% and revenue per registered user is 6. At age 1 they are
    # 50% and 2, and these values carry forward to later ages.
    assert_same_rows(
        revenue.revenue_forecast(spark, warehouse_dir, months=2, growth=3.0),
        [
            (None, date(2026, 2, 1), 1.0, 2.0, 10.0),
            (None, date(2026, 3, 1), 1.0, 2.5, 12.0),
        ],
    )


def test_item_usage(spark, tmp_path):
    valid_props = [
        '{"item_id": "a"}',
        '{"item_id": "b", "qty": -4, "item_id": "\\u0061"}',
    ]
    # Synthetic event properties that are intentionally invalid.
    invalid_quantities = ["5.0", "1e2", '"5"', "null", "2147483648"]
    invalid_props = [f'{{"item_id": "a", "qty": {qty}}}' for qty in invalid_quantities]
    invalid_props += [
        '{"item_id": 7}',
        '{"item_id": ""}',
        '{"item_id": "a"} x',
        '{"item_id": "a"',
        None,
    ]
    common_fields = {"event_name": "gift", "part_date": date(2025, 3, 1), "user_id": 1}
    events = [
        common_fields | {"event_id": i, "props": props}
        for i, props in enumerate(valid_props + invalid_props)
    ]
    assert_same_rows(
        revenue.item_usage_report(
            spark, write_warehouse(tmp_path, game_events=events * 2)
        ),
        [("202503", "gift", "a", 2, 1, -3), ("202503", "gift", None, 10, 1, None)],
    )


def test_single_sheet_ltv_summary_keeps_all_columns(spark, tmp_path, caplog):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        "num_day,actual_rr,actual_arpu,a.b\n1,1,2,first\n5,0.5,2,last\n"
    )
    summary_df = ltv.ltv_summary(spark, str(csv_path), output_dir=str(tmp_path / "out"))
    later_milestones = [(day, "last", 3.0) for day in (7, 14, 30, 60, 90)]
    assert_same_rows(
        summary_df.select("milestone_day", "`a.b`", "predicted_ltv"),
        [(1, "first", 2.0), (3, "first", 2.0), *later_milestones],
    )
    assert "(7 rows, 9 columns)" in caplog.text
    assert len(read_delimited(get_single_export(tmp_path / "out"))[1]) == 2


def test_multi_sheet_ltv_summary_matches_reference_sql(spark, odd_dir, tmp_path):
    summary_df = ltv.ltv_summary(
        spark, write_table_as_csv(odd_dir, "ltv_input", tmp_path)
    )
    assert_matches_sql(summary_df, odd_dir, ltv_sql.LTV_SUMMARY)
