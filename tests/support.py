"""Helpers for building small tables and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cohortspark.sources.stored_table import StoredTable
from cohortspark.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows of a warehouse table to a Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = map(str.split, SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def csv_record(cells: Sequence[str]) -> str:
    """Serialize cells as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{source}')"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def get_sql_schema(data_dir: str, sql: str) -> str:
    """Return the schema of a DuckDB query as a Spark DDL string."""
    with connect_duckdb(data_dir) as connection:
        columns = [(c[0], str(c[1]).lower()) for c in connection.sql(sql).description]
    return ", ".join(
        f"{name} {_SPARK_TYPES.get(dtype, dtype)}" for name, dtype in columns
    )


def write_table_as_csv(data_dir: str, table_name: str, output_dir: Path) -> str:
    """Write a table to a single CSV file without Spark and return its path."""
    path = output_dir / f"{table_name}.csv"
    fetch_sql_rows(data_dir, f"COPY {table_name} TO '{path}'")
    return str(path)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected, tolerance=1e-9
) -> None:
    """Assert that rows match in any order, including duplicates; floats may differ by ``tolerance``."""

    def collect_sorted(rows) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(map(tuple, rows), key=_sort_key)

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    assert ", ".join(map(" ".join, result_df.dtypes)) == get_sql_schema(data_dir, sql)
    expected = fetch_sql_rows(data_dir, sql)
    assert expected, "an empty result would prove nothing"
    assert_same_rows(result_df, expected, tolerance=1e-8)


@contextmanager
def stop_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure after ``method`` completes ``calls`` times and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)
    injected_error = InterruptedError("stopped by the test")

    def wrapper(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if next(call_counter) == calls:
            raise injected_error
        return result

    with patch.object(owner, method, wrapper), pytest.raises(
        Exception, match=str(injected_error)
    ):
        yield
    # Spark retains a streaming query's exception, whose traceback would keep this module alive until exit.
    injected_error.__traceback__ = None


def fail_after_commit() -> AbstractContextManager[None]:
    """Interrupt a job after it commits to one stored table but before it checkpoints its progress."""
    return stop_after(StoredTable, "replace")


@contextmanager
def partitions_read(table_name: str) -> Iterator[list[set[str]]]:
    """Record the partitions accessed by each read of a stored table within the block."""
    original_read = StoredTable.read
    partitions_per_read = []

    def read_spy(table: StoredTable, partitions=None) -> DataFrame:
        if Path(table.path).name == table_name:
            partitions_per_read.append(
                {
                    Path(partition_dir).name
                    for partition_dir in table.folders(partitions)
                }
            )
        return original_read(table, partitions)

    with patch.object(StoredTable, "read", read_spy):
        yield partitions_per_read


def get_single_export(output_dir: Path, pattern: str = "*") -> Path:
    (path,) = [
        path for path in output_dir.glob(pattern) if not path.name.startswith(".")
    ]
    return path


def read_delimited(
    export_dir: Path | str, delimiter: str = ","
) -> tuple[list[str], list[list[str]]]:
    """Read an export's header and rows without Spark. Each part file must have a BOM and the same header."""
    csv.field_size_limit(2**24)
    headers, rows = [], []
    for part_path in sorted(Path(export_dir).glob("part-*")):
        assert part_path.read_bytes().startswith(b"\xef\xbb\xbf")
        with part_path.open(encoding="utf-8-sig", newline="") as part_file:
            header, *records = csv.reader(part_file, delimiter=delimiter)
        headers.append(header)
        rows.extend(records)
    assert all(header == headers[0] for header in headers)
    return headers[0], rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not change how rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
