"""Tests comparing column expressions with plain Python equivalents."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, DoubleType, LongType

from cohortspark.functions import columns, csv_cells, dates, day_sets, numbers
from cohortspark.sources.workspace import create_small_df
from tests.support import csv_record


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression for each input value, supplied as column ``x``."""
    rows = (
        create_small_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    )
    return [result for (result,) in rows]


def test_day_key_to_date_parses_only_valid_yyyymmdd_keys(spark):
    def parse_day_key(key):
        try:
            return date.fromisoformat(str(key)) if len(str(key)) == 8 else None
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2024, 2025, 9999)
    keys = [year * 10_000 + month_day for year in years for month_day in range(1400)]
    keys += [
        None,
        0,
        -20250301,
        9990101,
        202503011,
        20259999,
        2**31 - 1,
        -(2**31),
        2**40,
    ]
    assert evaluate(spark, dates.day_key_to_date("x"), keys, "bigint") == list(
        map(parse_day_key, keys)
    )


def test_day_key_to_month_skips_date_validation(spark):
    months_col = F.struct(
        dates.day_key_to_month_str("x"), dates.day_key_to_month_int("x")
    )
    actual = evaluate(spark, months_col, [20250431, 202508011, None], "int")
    assert actual == [("202504", 202504), ("202508", 2025080), (None, None)]


def test_add_months_iteratively_carries_clamped_day_forward(spark):
    date_col = dates.add_months_iteratively(F.lit(date(2024, 1, 31)), F.col("x"))
    actual = evaluate(spark, date_col, [0, 1, 2, 13], "int")
    assert actual == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 29),
        date(2025, 2, 28),
    ]


def test_parse_sheet_date_accepts_three_formats(spark):
    valid = {" 2024-02-29 ": date(2024, 2, 29), "2024/01/05": date(2024, 1, 5)}
    valid["2024-03"] = date(2024, 3, 1)
    invalid = [
        "202503",
        "2025-02-29",
        "2025/03",
        "2025-3-1",
        "2025-03-01x",
        "2025-03\n",
        "",
        None,
    ]
    actual = evaluate(spark, dates.parse_sheet_date("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            DoubleType(),
            {" 0.31 ": 0.31, "+.5": 0.5, "3.": 3.0, "-3.1e-01": -0.31, "1e-999": 0.0},
            [
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x1p3",
                "31%",
                "0,31",
                "\t1",
                ".",
                "１",
            ],
        ),
        (
            LongType(),
            {" +7 ": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e3", "1\n"],
        ),
        (BooleanType(), {" TRUE ": True, "fAlse": False}, ["yes", "1", "t"]),
        (
            DecimalType(5, 2),
            {"1.005": Decimal("1.01"), "-1e2": Decimal(-100)},
            ["1000", "x"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2024", "2024-1-1"],
        ),
    ],
)
def test_parse_as_accepts_only_valid_values(spark, kind, good, bad):
    actual = evaluate(spark, numbers.parse_as("x", kind), [*good, *bad, "", None])
    assert actual == [*good.values(), *[None] * (len(bad) + 2)]


def test_percentages_round_half_up_exactly(spark):
    pairs = [
        [part, total] for total in (0, 3, 32, 800, 20_000) for part in range(0, 801, 3)
    ]
    expected = [
        (
            float(
                (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            if total
            else None
        )
        for part, total in pairs
    ]
    percent_col = numbers.percent(F.col("x")[0], F.col("x")[1])
    assert evaluate(spark, percent_col, pairs, "array<int>") == expected


def test_day_bitmask_membership_and_bounds(spark):
    days = [date(2025, 1, 1), date(2025, 1, 17), date(2025, 1, 31)]
    month = F.lit(date(2025, 1, 1))
    bitmask_df = create_small_df(spark, zip([*days, *days, None]), "day date").select(
        day_sets.day_bitmask("day").alias("days")
    )
    day_col = columns.explode_values(
        date(2024, 11, 25) + timedelta(n) for n in range(110)
    )
    matched_df = bitmask_df.withColumn("day", day_col).filter(
        day_sets.has_day(month, "days", "day")
    )
    assert [row.day for row in matched_df.collect()] == days

    bounds_col = F.struct(
        day_sets.earliest_day(month, "x"), day_sets.latest_day(month, "x")
    )
    assert evaluate(spark, bounds_col, [0, 0b10100, 2**31 - 1], "int") == [
        (None, None),
        (date(2025, 1, 3), date(2025, 1, 5)),
        (date(2025, 1, 1), date(2025, 1, 31)),
    ]


@given(st.lists(st.lists(st.text('a,"\n\r\\ 泰', max_size=6), min_size=1), min_size=60))
def test_split_record_round_trips_quoted_csv(spark, records):
    assert (
        evaluate(spark, csv_cells.split_record("x"), map(csv_record, records))
        == records
    )


def test_split_record_handles_long_cells_and_wide_records(spark):
    records = [['say "hi", ' * 100_000, "end"], ['"'] * 50_000]
    assert (
        evaluate(spark, csv_cells.split_record("x"), map(csv_record, records))
        == records
    )


def test_extract_event_name_uses_first_non_blank_event_cell(spark):
    def extract_events(header, rows):
        positions = csv_cells.find_event_positions(F.lit(header))
        return evaluate(
            spark, csv_cells.event_name("x", positions), rows, "array<string>"
        )

    records = [["a", "b", "c"], ["\t　", "b", " c "], ["", "b"], [" "]]
    assert extract_events(["A_TYP", "other", "#event_name"], records) == [
        "a",
        " c ",
        "Unknown",
        "Unknown",
    ]
    assert extract_events(["one", "two", "three"], records) == [
        "b",
        "b",
        "b",
        "Unknown",
    ]


def test_explode_range_yields_n_rows_and_rejects_negative_n(spark):
    assert evaluate(spark, columns.explode_range(0), ["a"]) == []
    assert evaluate(spark, columns.explode_range(2), ["a"]) == [1, 2]
    with pytest.raises(ValueError, match="negative"):
        columns.explode_range(-1)


def test_duplicate_column_names_get_numeric_suffixes():
    assert columns.deduplicate_column_names(["id", "ID", "id_2", "x"]) == [
        "id",
        "ID_2",
        "id_2_2",
        "x",
    ]
