"""Tests that read exports back with Spark and with plain Python."""

import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cohortspark.operators.preview import preview
from cohortspark.sources import exports
from cohortspark.sources.exports import export, export_formats, read_export
from cohortspark.sources.workspace import create_small_df
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, read_delimited

TEXTS = [
    *EDGE_CASE_STRINGS,
    "#not a comment",
    "carriage\rreturn",
    "windows\r\nline",
    None,
]
SAMPLE_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 0, 123_456)


@pytest.fixture
def result(spark):
    rows = [
        (text, n, Decimal("-1.50"), date(2025, 1, 2), SAMPLE_TIMESTAMP)
        for n, text in enumerate(TEXTS)
    ]
    schema = (
        "`#text` string, `a.b` int, money decimal(5,2), day date, moment timestamp_ntz"
    )
    return create_small_df(spark, rows, schema)


@pytest.mark.parametrize("file_format", exports.FORMATS)
def test_every_format_round_trips(spark, result, tmp_path, file_format):
    exported = export(result, str(tmp_path), "报告 [1]", file_format)
    assert re.fullmatch(
        rf"报告 \[1\]_\d{{8}}_\d{{6}}\.{file_format}", Path(exported.path).name
    )
    assert exported.row_count == len(TEXTS)
    empty_as_null_df = result.selectExpr("nullif(`#text`, '')", "* EXCEPT (`#text`)")
    expected_df = result if file_format == "json" else empty_as_null_df
    assert_same_rows(read_export(spark, exported.path, result.schema), expected_df)


@pytest.mark.parametrize(("file_format", "separator"), exports.SEPARATORS.items())
def test_delimited_part_files_are_self_contained(
    result, tmp_path, file_format, separator
):
    exported = export(result, str(tmp_path), "texts", file_format)
    header, rows = read_delimited(exported.path, separator)
    assert header == result.columns
    assert rows == [
        [text or "", str(n), "-1.50", "2025-01-02", str(SAMPLE_TIMESTAMP)]
        for n, text in enumerate(TEXTS)
    ]


def test_json_has_one_record_per_line_with_nulls_and_unescaped_unicode(
    result, tmp_path
):
    parts = sorted(
        Path(export(result, str(tmp_path), "texts", "json").path).glob("part-*")
    )
    text = "".join(part.read_text(encoding="utf-8") for part in parts)
    assert [json.loads(line)["#text"] for line in text.splitlines()] == TEXTS
    assert "\U0001f600 泰国" in text


def test_export_handles_empty_results_and_edge_case_schemas(spark, tmp_path):
    def export_and_read(query: str):
        return read_delimited(export(spark.sql(query), str(tmp_path), "shape").path)

    assert export_and_read("SELECT 1 AS a WHERE false") == (["a"], [])
    assert export_and_read("SELECT NULL AS a") == (["a"], [[""]])
    assert export_and_read("SELECT 1 AS a, array(2) AS a") == (
        ["a", "a_2"],
        [["1", "[2]"]],
    )
    assert export_and_read("SELECT 1 AS `x,y`, 2 AS `y,z`") == (
        ["x,y", "y,z"],
        [["1", "2"]],
    )
    assert export_and_read("SELECT 1 AS `x,y` WHERE false") == (["x,y"], [])
    assert export_and_read("SELECT NULL AS `x,y`") == (["x,y"], [[""]])


def test_special_column_names_are_preserved_without_changing_rows(
    result, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "_ROWS_PER_FILE", 2)
    names = ['say "a,b"', "id", "ID", "day", "moment"]
    original, renamed = (
        export(df, str(tmp_path), "x") for df in (result, result.toDF(*names))
    )
    assert read_delimited(renamed.path) == (names, read_delimited(original.path)[1])


def test_failed_format_does_not_block_other_formats(result, tmp_path, monkeypatch):
    monkeypatch.setitem(exports.SEPARATORS, "txt", "")
    formats = [" CSV", "pdf", None, "txt", "json", "csv"]
    outcomes = export_formats(result, str(tmp_path), "x", formats)
    assert [(outcome.format, outcome.status) for outcome in outcomes] == [
        ("csv", "exported"),
        ("pdf", "unsupported"),
        ("txt", "failed"),
        ("json", "exported"),
    ]
    assert outcomes[2].error
    output_paths = sorted(tmp_path.iterdir())
    assert list(map(str, output_paths)) == [outcomes[0].path, outcomes[3].path]
    assert output_paths[0].stem == output_paths[1].stem


def test_export_prevents_overwrite_and_path_traversal(result, tmp_path):
    first_export = export(result, str(tmp_path), "../up", stamp=SAMPLE_TIMESTAMP)
    with pytest.raises(FileExistsError):
        export(result.limit(1), str(tmp_path), "../up", stamp=SAMPLE_TIMESTAMP)
    assert [str(path) for path in tmp_path.iterdir()] == [first_export.path]
    assert len(read_delimited(first_export.path)[1]) == len(TEXTS)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(exports.JOB_ERRORS):
        export(
            spark.range(3, numPartitions=1).selectExpr("1 / (id - 2)"),
            str(tmp_path),
            "x",
        )
    assert list(tmp_path.iterdir()) == []


def test_preview_truncates_to_ten_rows_and_columns_and_reports_full_shape(spark):
    df_preview = preview(spark.range(25).selectExpr(*["id"] * 12))
    assert (len(df_preview.rows), len(df_preview.rows[0])) == (10, 10)
    assert str(df_preview).endswith("(25 rows, 12 columns)")
