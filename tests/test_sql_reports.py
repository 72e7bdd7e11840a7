"""Tests for SQL queries, scripts, database reads and report batches."""

import json
import uuid
from dataclasses import replace
from datetime import date

import pytest
from cohortspark.sources.sql import run_sql, split_statements
from tests.support import (
    assert_same_rows,
    write_table,
)


@pytest.fixture(scope="module")
def accounts() -> list[tuple]:
    countries = ["泰国", "", " 美国 ", None]
    skewed_ids = [*range(-20, 200), *range(10**12, 10**12 + 60), *[7] * 30, None, None]
    return [(user_id, countries[i % 4]) for i, user_id in enumerate(skewed_ids)]


@pytest.mark.parametrize(
    ("script", "statements"),
    [
        (
            "-- a;\nSELECT 1; /* b; /* c; */ d; */ ;; SELECT 2 -- e;",
            ["SELECT 1", "SELECT 2"],
        ),
        ("SELECT 'a;''b', \"c;\", `d;`;", ["SELECT 'a;''b', \"c;\", `d;`"]),
        (r"SELECT '\';', r'\'; SELECT 2", [r"SELECT '\';', r'\'", "SELECT 2"]),
        ("SELECT /*+ COALESCE(1) */ 1 -- it's\n;", ["SELECT /*+ COALESCE(1) */ 1"]),
        ("-- nothing", []),
    ],
)
def test_split_statements_ignores_semicolons_in_quotes_and_comments(script, statements):
    assert split_statements(script) == statements


def test_script_does_not_leak_session_state(spark):
    script = """
        DECLARE least_id INT DEFAULT 2;
        SET spark.sql.session.timeZone = Asia/Bangkok;
        CREATE TEMPORARY VIEW kept AS SELECT "#id" AS id FROM numbers WHERE "#id" >= least_id;
        WITH doubled AS (SELECT id * :factor AS id FROM kept) SELECT *, 1 = 1 FROM doubled;
    """
    tables = {"numbers": spark.range(4).toDF("#id")}
    for _ in range(2):
        assert_same_rows(
            run_sql(spark, script, tables, {"factor": 2}), [(4, True), (6, True)]
        )
    assert not spark.catalog.tableExists("kept") and not spark.catalog.tableExists(
        "numbers"
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_simple_begin_end_block_result_is_evaluated_lazily(spark):
    assert run_sql(spark, "BEGIN SELECT raise_error('ran') AS x; END", {}).columns == [
        "x"
    ]
