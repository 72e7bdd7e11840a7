"""Tests for reading CSV log files, using Python's csv module as the reference."""

import csv
import io
import json
import os
from random import Random

import pytest

from cohortspark.functions.csv_cells import split_record
from cohortspark.plans import downloads
from cohortspark.plans import logs as jobs
from cohortspark.session import temporary_settings
from cohortspark.sources import logs, sheets
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    csv_record,
    get_single_export,
    read_delimited,
    write_table_as_csv,
)

RAGGED_LOG = (
    "﻿#user_id,$part_event,#event_name,props\n"
    '4815162,login,sign_in,"{""to"":""4815162"",""x"":""4815162""}"\n'
    "14815162, ,pay,\n"
    '7,,,"gift\n4815162"\n'
    "\n"
    "8,chat,chat,hi,4815162\n"
    "9\n"
)


def write(path, content: str | bytes, modified: int | None = None) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    if modified is not None:
        os.utime(path, (modified, modified))
    return str(path)


def use_small_input_splits(spark, split_bytes: int):
    return temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        },
    )


def make_edge_case_log(line_end: str) -> str:
    rng = Random(line_end)
    cells = [text for text in EDGE_CASE_STRINGS if len(text) < 20] + [
        "\n",
        "\n\n",
        "end\n",
        '"\n',
    ]
    records = [csv_record(rng.choices(cells, k=rng.randint(2, 4))) for _ in range(300)]
    # Synthetic malformed records: quotes inside an unquoted cell, and text after a closing quote.
    records += ["", '5" disk,ok', 'a"b,"c\nd"', '"x"y,z'] * 10
    rng.shuffle(records)
    return line_end.join(['id,"two\nlines"', *records])


@pytest.mark.parametrize(
    ("line_end", "split_bytes", "broadcast_bytes"),
    [
        ("\n", 97, logs.MAX_BROADCAST_BYTES),
        ("\r\n", 131, logs.MAX_BROADCAST_BYTES),
        ("\n", 113, 0),
    ],
)
def test_records_are_reassembled_across_split_boundaries(
    spark, tmp_path, monkeypatch, line_end, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(logs, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = make_edge_case_log(line_end)
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))

    with use_small_input_splits(spark, split_bytes):
        log = logs.read_logs(spark, [write(tmp_path / "log.csv", text)])
        non_empty_df = log.records.filter("record_text <> ''")
        rows = non_empty_df.select(
            "record_id", split_record("record_text").alias("cells")
        ).collect()

    assert sorted(row.cells for row in rows) == sorted(expected)
    assert len({row.record_id for row in rows}) == log.record_count == len(expected)
    assert [row.header_line for row in log.files.collect()] == ['id,"two\nlines"']


def test_reader_prefilter_keeps_matches_spanning_splits(spark, tmp_path):
    path = write(tmp_path / "log.csv", "a,b\n" + '"needle\nhay\nhay",x\nhay,y\n' * 40)
    with use_small_input_splits(spark, 59):
        hits_df = jobs.search_log_files(spark, [path], ids=["needle"])
        assert_same_rows(hits_df, [(path, "needle", "x", "a", 40)])


@pytest.mark.parametrize("split_bytes", [64, 2**20])
def test_unclosed_quote_raises_at_any_split_size(spark, tmp_path, split_bytes):
    path = write(tmp_path / "log.csv", 'a,b\n1,"open\n' + "2,x\n" * 100)
    with use_small_input_splits(spark, split_bytes), pytest.raises(
        Exception, match="is a quote never closed"
    ):
        logs.read_logs(spark, [path])
    with use_small_input_splits(spark, split_bytes), pytest.raises(
        Exception, match="is a quote never closed"
    ):
        sheets.read_sheets(spark, path)


def test_parsed_records_are_independent_of_split_size(spark, tmp_path):
    # Fuzz the reader with synthetic, deliberately malformed files.
    rng = Random(0)
    tokens = [b'"', b'"', b",", b"\n", b"\r\n", b"\r", b"a", b" ", b"\0", b"\xff"]
    for index in range(80):
        bom = b"\xef\xbb\xbf" * (index % 4 == 0)
        content = bom + b"".join(rng.choices(tokens, k=rng.randrange(40)))
        write(tmp_path / f"folder{index % 3}" / f"{index}.csv", content)

    def read_with_split_size(split_bytes: int) -> tuple[set, list]:
        with use_small_input_splits(spark, split_bytes):
            headers_df, records_df = logs.read_headers_and_records(spark, str(tmp_path))
            non_empty_rows = records_df.filter("record_text <> ''").collect()
            return set(headers_df.filter("header_line <> ''").collect()), sorted(
                non_empty_rows
            )

    assert read_with_split_size(2**20) == read_with_split_size(11)


@pytest.mark.parametrize("split_bytes", [41, 2**20])
def test_records_and_headers_can_span_multiple_splits(spark, tmp_path, split_bytes):
    cell = "".join(f'line {n}\n\n"quoted"\r\n' for n in range(20)) + "plain\n" * 60
    header = csv_record(["id", cell])
    records = [
        csv_record(cells) for cells in (["1", cell], [cell, cell], ["3"], ["4", cell])
    ]
    path = write(tmp_path / "log.csv", "\n".join([header, *records]))
    with use_small_input_splits(spark, split_bytes):
        log = logs.read_logs(spark, [path])
        assert [
            row.record_text for row in log.records.orderBy("position").collect()
        ] == records
    assert (log.files.first().header_line, log.record_count) == (header, 4)


def test_find_latest_csv_skips_only_uncommitted_files(spark, tmp_path):
    for staging_path in ("_draft-0a1b/part-0.csv", "out/_temporary/0/part-0.csv"):
        write(tmp_path / staging_path, "a\n", modified=9000)
    names = [
        "old.csv",
        "2026.01/part-1.csv",
        "_inbox/new.csv",
        ".a/b/c.csv",
        "_new [1].csv",
    ]
    for index, name in enumerate(names):
        write(tmp_path / name, f"id,event_name\n77,{index}\n", modified=1000 + index)
        assert logs.find_latest_csv(spark, str(tmp_path)).endswith(f"{tmp_path}/{name}")
    hits_df = jobs.search_newest_log(spark, str(tmp_path), ids=["77"])
    assert_same_rows(hits_df, [("77", "4", "id", 1, 1)])


def test_reads_empty_truncated_and_invalid_utf8_logs(spark, tmp_path):
    # Simulated corruption: a download truncated mid-cell, and an invalid UTF-8 byte.
    contents = {
        "empty": "",
        "header": "a,b",
        "cut": 'a,b\n1,"id7',
        "bytes": b"a,b\n\xff,id7\n",
    }
    for name, content in contents.items():
        write(tmp_path / name, content)
    hits_df = jobs.search_log_files(
        spark, list(contents), ids=["id7"], folder=str(tmp_path)
    )
    assert_same_rows(
        hits_df.select("file_path", "hits"),
        [("empty", 0), ("header", 0), ("cut", 1), ("bytes", 1)],
    )


def test_latest_csv_is_searched_and_logged(spark, tmp_path, caplog):
    write(tmp_path / "older.csv", "a\n4815162\n", modified=1000)
    write(tmp_path / "newer.csv.tmp", "a\n4815162\n", modified=3000)
    write(tmp_path / "z" / "same time.csv", "a\n4815162\n", modified=2000)
    write(tmp_path / "east [1]" / "day=5" / "log 100%.CSV", RAGGED_LOG, modified=2000)

    hits_df = jobs.search_newest_log(
        spark, str(tmp_path), ids=["4815162", "404", "", "404"]
    )

    assert "log 100%.CSV: 5 records" in caplog.text
    assert_same_rows(
        hits_df,
        [
            ("4815162", "Unknown", "props", 1, 1),
            ("4815162", "chat", "Column_4", 1, 2),
            ("4815162", "login", "#user_id", 1, 3),
            ("4815162", "login", "props", 1, 4),
            ("4815162", "pay", "#user_id", 1, 5),
            ("404", None, None, 0, 1),
        ],
    )


def test_empty_latest_log_returns_zero_hits(spark, tmp_path):
    write(tmp_path / "empty.csv", "")
    hits_df = jobs.search_newest_log(spark, str(tmp_path), ids=["1"])
    assert_same_rows(hits_df, [("1", None, None, 0, 1)])


def test_export_directory_is_read_as_single_log(spark, tmp_path):
    write(tmp_path / "old.csv", "a\n", modified=1000)
    for part in range(3):
        write(
            tmp_path / "events.csv" / f"part-0000{part}.csv",
            "id,event_name\nid,login\n",
        )
    hits_df = jobs.search_newest_log(spark, str(tmp_path), ids=["id"])
    assert_same_rows(hits_df, [("id", "login", "id", 3, 1)])


def test_missing_logs_raise_file_not_found(spark, tmp_path):
    write(tmp_path / "notes.txt", "a\n")
    with pytest.raises(FileNotFoundError, match="no CSV file below"):
        jobs.search_newest_log(spark, str(tmp_path), ids=["1"])
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        jobs.search_log_files(spark, [str(tmp_path / "gone.csv")], ids=["1"])


def test_transcoding_applies_schema_to_matching_files_and_keeps_sources(
    spark, tmp_path, caplog
):
    text = '﻿n,ok,note\n +7 ,TRUE," a\tb\n"\nx,maybe\n\n1,true,too,long\n'
    source = write(tmp_path / "in" / "a.csv", text)
    write(tmp_path / "in" / "other.csv", "n,ok\n5,true\n")

    df = jobs.transcode_downloads(
        spark,
        [str(tmp_path / "in")],
        header="n,ok,note",
        schema="n bigint, ok boolean, note string",
        output_dir=str(tmp_path / "out"),
    )

    assert_same_rows(df, [(7, True, " a\tb\n"), (None, None, None)])
    header, rows = read_delimited(get_single_export(tmp_path / "out", "*.tsv"), "\t")
    assert (header, sorted(rows)) == (
        df.columns,
        [["", "", ""], ["7", "true", " a\tb\n"]],
    )
    assert "Left out 1 records" in caplog.text
    assert os.path.getsize(source) == len(text.encode())


def test_transcoding_infers_types_from_all_files(spark, tmp_path):
    header = "#id,price,ok,#id,a.b\n"
    paths = [
        write(tmp_path / "a.csv", header + "1,2,true,7,\n"),
        write(tmp_path / "b.csv", "﻿" + header + "2,2.5,False,x7\n"),
    ]
    df = jobs.transcode_downloads(spark, paths)
    assert dict(df.dtypes) == {
        "#id": "bigint",
        "price": "double",
        "ok": "boolean",
        "#id_2": "string",
        "a.b": "string",
    }
    assert_same_rows(df, [(1, 2.0, True, "7", None), (2, 2.5, False, "x7", None)])

    with pytest.raises(ValueError, match="different headers"):
        jobs.transcode_downloads(
            spark, [*paths, write(tmp_path / "c.csv", "other\n1\n")]
        )


def test_archive_logs_returns_file_summary(spark, tmp_path):
    path = write(tmp_path / "log.csv", RAGGED_LOG)
    summary_df = jobs.archive_logs(spark, [path], data_dir=str(tmp_path / "archive"))
    assert_same_rows(summary_df, [(path, 4, "$part_event|#event_name", 5, 1, 1, 1)])


@pytest.mark.parametrize("split_bytes", [500, 2**20])
def test_read_sheets_is_independent_of_split_size(
    spark, odd_dir, tmp_path, split_bytes
):
    write_table_as_csv(odd_dir, "ltv_input", tmp_path)
    with use_small_input_splits(spark, split_bytes):
        df = sheets.read_sheets(spark, str(tmp_path), "row_id bigint, cohort_id bigint")
        assert_matches_sql(df, odd_dir, "FROM ltv_input")

    write(
        tmp_path / "other.csv",
        "cohort_id,row_id,num_day,actual_rr,actual_arpu,note\n1,2\n",
    )
    with pytest.raises(ValueError, match="same header"):
        sheets.read_sheets(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", [9, 2**20])
def test_read_sheets_preserves_raw_values_and_reads_subdirectories(
    spark, tmp_path, split_bytes
):
    write(tmp_path / "a.csv", 'n,note\r\n1,"x\r\ny"\r\n2,\0\r\n3,""\r\n4,\r\n')
    write(tmp_path / "older" / "b.csv", "n,note\n5\n")
    with use_small_input_splits(spark, split_bytes):
        df = sheets.read_sheets(spark, str(tmp_path), "n int")
    assert_same_rows(df, [(1, "x\r\ny"), (2, "\0"), (3, ""), (4, None), (5, None)])


@pytest.mark.parametrize("split_bytes", [9, 2**20])
@pytest.mark.parametrize("name", ["_x.csv", ".x [1].csv"])
def test_read_sheets_reads_hidden_file_at_any_split_size(
    spark, tmp_path, name, split_bytes
):
    path = write(tmp_path / name, "n,note\n1,a\n2,b\n")
    with use_small_input_splits(spark, split_bytes):
        df = sheets.read_sheets(spark, path, "n int")
    assert_same_rows(df, [(1, "a"), (2, "b")])


def test_transcoding_per_file_preserves_row_order_and_infers_schema(
    spark, tmp_path, caplog
):
    csv_body = "".join(f"{n}, TRUE ,{n}, x ,  \n" for n in range(40))
    write(
        tmp_path / "east" / "a.csv",
        f"n,n,n.1,N,e\n{csv_body}\n1,true,2.5,long,,er\n40\n",
    )
    write(tmp_path / "west" / "a.csv", "only\n")
    paths = ["east/a.csv", "west/a.csv"]
    output_dir = tmp_path / "out"
    with use_small_input_splits(spark, 200):
        values_df = downloads.transcode_each_download(
            spark, paths, folder=str(tmp_path), output_dir=str(output_dir)
        )

    names = ["n", "n.2", "n.1", "N", "e"]
    expected = [(n, True, float(n), " x ", None) for n in range(40)] + [
        (40, *[None] * 4)
    ]
    parts = sorted(get_single_export(output_dir, "east*/a_*.json").glob("part-*"))
    records = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert records == [dict(zip(names, row)) for row in expected]
    header, rows = read_delimited(get_single_export(output_dir, "east*/a_*.tsv"), "\t")
    assert (header, [row[0] for row in rows]) == (names, list(map(str, range(41))))
    assert read_delimited(get_single_export(output_dir, "west*/a_*.tsv"), "\t") == (
        ["only"],
        [],
    )
    first_column_df = values_df.filter("column_no = 0").select(
        "row_no", "integer_value"
    )
    assert_same_rows(first_column_df, [(n + 1, n) for n in range(41)])
    assert "east/a.csv: left out 1 records" in caplog.text
