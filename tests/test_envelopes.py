"""Tests for parsing captured responses. The malformed payloads are synthetic."""

from decimal import Decimal

import pytest

from cohortspark.operators import envelopes
from cohortspark.session import temporary_settings
from cohortspark.sources.tables import SCHEMAS
from cohortspark.sources.workspace import create_small_df
from tests.support import assert_same_rows, write_table

RESULT_JSON = '{"header": ["a", "b"], "rows": [[1, "x"]]}'


def get_usable_responses(spark, payloads):
    rows = [
        (n, n, 200, "application/json", payload) for n, payload in enumerate(payloads)
    ]
    return envelopes.parse_valid_responses(
        create_small_df(spark, rows, SCHEMAS["envelopes"])
    )


def test_valid_response_requires_header_and_rows(spark):
    valid_payloads = [
        RESULT_JSON,
        '{"data": {"columns": ["a", "b"], "rows": [], "list": [[1, "x"]]}}',
    ]
    invalid_payloads = [
        '{"header": ["a"], "rows": []}',
        '{"rows": [[1]]}',
        '{"header": ["a"], "rows": "[[1]]"}',
        '{"data": null, "header": ["a"], "rows": [[1]]}',
        f"[{RESULT_JSON}]",
        f"{RESULT_JSON},{RESULT_JSON}",
        f"{RESULT_JSON}]",
        f"{RESULT_JSON},0]",
        RESULT_JSON[:-1],
        *(
            RESULT_JSON.replace("1", number)
            for number in ("01.5", "1.", "1.5.5", "+1.5", "{1.5: 2}")
        ),
        "",
        None,
    ]
    cells_df = envelopes.explode_result_cells(
        get_usable_responses(spark, valid_payloads + invalid_payloads)
    )
    expected = [(n, "a", "1") for n in (0, 1)] + [(n, "b", "x") for n in (0, 1)]
    assert_same_rows(cells_df.select("fetch_id", "column_name", "cell"), expected)


def test_decodes_string_cells_and_keeps_other_values_as_json(spark):
    rows_json = r'["泰\n"], [true], [null], [], "no list", [[1,"a"]], [{"k":2.5}], [-7, "extra"]'
    cells_df = envelopes.explode_result_cells(
        get_usable_responses(spark, [f'{{"header": ["a"], "rows": [{rows_json}]}}'])
    )
    expected = ["泰\n", "true", None, None, None, '[1,"a"]', '{"k":2.5}', "-7"]
    assert_same_rows(cells_df.select("row_no", "cell"), list(enumerate(expected, 1)))


def test_preserves_numeric_literals_at_any_nesting_depth(spark):
    expected_by_input = {
        '{"z": 1.10, "a": [2E+1 , "3.0"]}': '{"a":[2E+1,"3.0"],"z":1.10}'
    }
    expected_by_input |= {r'"a\\", 1.0': "a\\", r'"a\", 1.50]"': 'a", 1.50]'}
    expected_by_input |= {
        literal: literal
        for literal in ("5.0", "12.50", "1e3", "-0", "-0.0", "1e999", "7" * 50)
    }
    expected_by_input |= {
        literal: literal
        for literal in ("100", "0.1", "9007199254740993", "12345678901234567890.12")
    }
    rows_json = ", ".join(f"[{raw_json}]" for raw_json in expected_by_input)
    cells_df = envelopes.explode_result_cells(
        get_usable_responses(spark, [f'{{"header": ["a"], "rows": [{rows_json}]}}'])
    )
    assert_same_rows(
        cells_df.select("row_no", "cell"),
        list(enumerate(expected_by_input.values(), 1)),
    )


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_keys_use_last_value_regardless_of_session_config(spark, allowed):
    payload = (
        '{"header": ["a"], "rows": [[0]], "rows": [[12345678901234567890.5], ["泰"]]}'
    )
    with temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        cells_df = envelopes.explode_result_cells(
            get_usable_responses(spark, [payload, f"{payload} x"])
        )
        assert_same_rows(
            cells_df.select("cell"), [("12345678901234567890.5",), ("泰",)]
        )


def test_extracts_requested_columns_with_declared_types(spark):
    payload = '{"header": ["ok", "n", "n", "s"], "rows": [[true, "7", 8, "x"], [1, 2.5, 3, 4], 5]}'
    column_specs = {
        "n": "n int",
        "s": "s string",
        "ok": "ok boolean",
        "absent": "absent date",
    }
    typed_df = envelopes.extract_typed_rows(
        get_usable_responses(spark, [payload]), column_specs
    ).select("row_no", *column_specs)
    assert_same_rows(
        typed_df, [(1, 7, "x", True, None), (2, *[None] * 4), (3, *[None] * 4)]
    )


def test_fractional_number_converts_to_decimal_but_not_string(spark):
    payload = '{"header": ["d", "s"], "rows": [[1.005, 2.50], [1e3, "2.50"]]}'
    typed_df = envelopes.extract_typed_rows(
        get_usable_responses(spark, [payload]), {"d": "d decimal(6,2)", "s": "s string"}
    )
    assert_same_rows(
        typed_df.select("d", "s"),
        [(Decimal("1.01"), None), (Decimal("1000.00"), "2.50")],
    )
