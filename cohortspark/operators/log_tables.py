"""Profile and reshape ragged CSV logs that each have their own header.

Records are parsed map-side and only per-file counts are shuffled, so a very large file does not
cause skew.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortspark.functions.columns import deduplicate_column_names
from cohortspark.functions.csv_cells import (
    column_name,
    count_cells,
    event_name,
    find_event_positions,
    split_record,
    strip_bom,
)
from cohortspark.functions.numbers import zero_if_null, parse_as
from cohortspark.sources.logs import Logs

# Candidate types for cell type inference, in order of precedence.
INFERRED_TYPES = {
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
}


def parse_headers(files: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into an array of names and find its ``event_positions``."""
    return files.select(
        "file_id", "file_path", split_record(strip_bom("header_line")).alias("header")
    ).withColumn("event_positions", find_event_positions("header"))


def parse_records(logs: Logs) -> DataFrame:
    """Return non-blank records with their ``cells``, ``event_name`` and file header."""
    return (
        logs.join_files(parse_headers(logs.files))
        .filter(F.col("record_text") != "")
        .withColumn("cells", split_record("record_text"))
        .withColumn("event_name", event_name("cells", "event_positions"))
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode parsed records to one row per non-empty ``cell``, with its column number and name."""
    # Plain posexplode would add a filter on ``cells``, which parses each record again.
    return (
        records.select("*", F.posexplode_outer("cells").alias("column_no", "cell"))
        .filter(F.col("cell") != "")
        .withColumn("column_name", column_name("header", "column_no"))
    )


def count_events(logs: Logs) -> DataFrame:
    """Count records per file and event."""
    by_event = parse_records(logs).groupBy("file_path", "event_name")
    return by_event.agg(F.count("*").alias("record_count"))


def summarize_log_files(logs: Logs) -> DataFrame:
    """Return each file's column count, event columns and counts of blank and ragged records."""
    width_counts = logs.records.groupBy(
        "file_id", count_cells("record_text").alias("width")
    ).count()
    event_columns = F.array_compact(
        F.transform("event_positions", lambda i: F.get("header", i))
    )
    files = parse_headers(logs.files).withColumns(
        {
            "header_columns": F.size("header"),
            "event_columns": F.when(
                F.size(event_columns) > 0, F.array_join(event_columns, "|")
            ),
        }
    )

    def count_records_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("count"))))

    width = F.col("width")
    header_width = F.col("header_columns")
    return (
        files.join(width_counts, "file_id", "left")
        .groupBy("file_path", "header_columns", "event_columns")
        .agg(
            count_records_where(width > 0).alias("record_count"),
            count_records_where(width == 0).alias("blank_lines"),
            count_records_where((width > 0) & (width < header_width)).alias(
                "short_records"
            ),
            count_records_where(width > header_width).alias("long_records"),
        )
    )


def infer_types(logs: Logs) -> DataFrame:
    """Infer the narrowest type that fits all non-missing cells, per file and header column.

    A cell is missing if the record lacks it or it contains only spaces. A column with only
    missing cells is 'empty', and one that fits no type is 'text'.
    """
    records = logs.records.filter(F.col("record_text") != "")
    matches = [
        F.when(F.isnotnull(parse_as("cell", t)), name)
        for name, t in INFERRED_TYPES.items()
    ]
    cell_type = F.when(F.trim("cell") != "", F.coalesce(*matches, F.lit("text")))
    type_name = F.col("kind")
    column_type = (
        F.when(F.count(type_name) <= 1, F.max(type_name))
        .when(F.bool_and(type_name.isin("integer", "float")), "float")
        .otherwise("text")
    )
    cells = F.posexplode(split_record("record_text")).alias("column_no", "cell")
    column_stats = (
        records.select("file_id", cells)
        .groupBy("file_id", "column_no", cell_type.alias("kind"))
        .count()
        .groupBy("file_id", "column_no")
        .agg(
            column_type.alias("inferred_type"),
            F.sum(F.when(type_name.isNotNull(), F.col("count"))).alias("filled_cells"),
        )
    )
    return (
        parse_headers(logs.files)
        .select(
            "file_id",
            "file_path",
            F.posexplode("header").alias("column_no", "column_name"),
        )
        .join(column_stats, ["file_id", "column_no"], "left")
        .join(records.groupBy("file_id").count(), "file_id", "left")
        .fillna({"inferred_type": "empty", "filled_cells": 0, "count": 0})
        .select(
            "file_path",
            "column_no",
            "column_name",
            "inferred_type",
            "filled_cells",
            (F.col("count") - F.col("filled_cells")).alias("missing_cells"),
        )
    )


def infer_schema(log: Logs) -> StructType:
    """Infer the schema of a single log, making its header names unique."""
    columns = sorted(
        infer_types(log).select("column_no", "column_name", "inferred_type").collect()
    )
    names = deduplicate_column_names(column.column_name for column in columns)
    data_types = [
        INFERRED_TYPES.get(column.inferred_type, StringType()) for column in columns
    ]
    return StructType(list(map(StructField, names, data_types)))


def cast_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast each record's cells to the types in ``schema``, as ``cell_0``, ``cell_1`` and so on.

    Empty, absent and unparseable cells become null. The added ``is_too_long`` flags records with
    more cells than columns, whose cells may be misaligned with the schema.
    """
    columns = [
        parse_as(F.nullif(F.get("cells", i), F.lit("")), field.dataType).alias(
            f"cell_{i}"
        )
        for i, field in enumerate(schema)
    ]
    # Passing the cells through a generator keeps later filters from parsing the record again.
    cells = F.explode(F.array(split_record("record_text"))).alias("cells")
    return (
        records.filter(F.col("record_text") != "")
        .select(cells)
        .select(*columns, (F.size("cells") > len(schema)).alias("is_too_long"))
    )


def deduplicate_header_names(header: Sequence[str]) -> list[str]:
    """Suffix repeated names with .1, .2 and so on, skipping names already in the header."""
    names = []
    for name in header:
        candidates = (f"{name}.{suffix}" for suffix in count(1))
        unused_names = (c for c in candidates if c not in header and c not in names)
        names.append(next(unused_names) if name in names else name)
    return names


def add_row_numbers(records: DataFrame) -> DataFrame:
    """Add ``row_no``, which numbers each file's records from 1 in ``position`` order.

    Rows are numbered within each split, then offset by the row count of the preceding splits, to
    avoid sorting a whole file in one task.
    """
    records = records.withColumn("split", F.col("position.split"))
    keys = ["file_id", "split"]
    running_count = F.sum("count").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = (
        records.groupBy(keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("row_no"))
    )
    split_row_no = F.row_number().over(Window.partitionBy(keys).orderBy("position"))
    return (
        records.join(offsets, keys)
        .withColumn("row_no", F.col("row_no") + split_row_no)
        .drop("split")
    )


def cast_cell(cell: Column, inferred_type: str) -> Column:
    """Cast a cell to an inferred type, returning null if it is missing. Text is not trimmed."""
    non_blank = F.when(F.trim(cell) != "", cell)
    return parse_as(non_blank, INFERRED_TYPES.get(inferred_type, StringType()))


def explode_typed_values(df: DataFrame) -> DataFrame:
    """Unpivot numbered records to one row per header column, with the value in its type's column.

    Each row of ``df`` has its ``cells`` and its file's ``column_names`` and ``inferred_types``.
    """
    cell = F.get("cells", "column_no")
    type_name = F.get("inferred_types", "column_no")
    values = [
        F.when(type_name == name, cast_cell(cell, name)).alias(f"{name}_value")
        for name in ("boolean", "integer", "float", "text")
    ]
    return df.select(
        "*", F.posexplode("column_names").alias("column_no", "column_name")
    ).select(
        "file_path",
        "row_no",
        "column_no",
        "column_name",
        type_name.alias("inferred_type"),
        *values,
    )
