"""Parse the JSON responses of a SQL service into rows.

A response contains a header and rows under varying field names, optionally nested in ``data``.
Interleaved progress messages, errors and malformed payloads are skipped. Payloads are parsed once
into Spark's variant type, which distinguishes an array from a string that looks like one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortspark.functions.json_values import (
    as_sent,
    is_string,
    preserve_number_literals,
    with_json_value,
)
from cohortspark.functions.numbers import parse_as

# Candidate JSON fields for the rows and the header, in order of preference.
ROW_FIELDS = ("rows", "result", "results", "list")
HEADER_FIELDS = ("header", "columns", "headers")


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse successful JSON responses that contain a result into ``header`` names and ``rows``."""
    is_json_success = (F.col("http_status") == 200) & F.lower("content_type").contains(
        "json"
    )
    body = F.coalesce(F.try_variant_get("document", "$.data", "variant"), "document")
    result = F.struct(
        F.transform(_first_non_empty_array("body", HEADER_FIELDS), as_sent).alias(
            "header"
        ),
        _first_non_empty_array("body", ROW_FIELDS).alias("rows"),
    )
    json_responses = responses.filter(is_json_success).withColumn(
        "payload", preserve_number_literals(F.col("payload"))
    )
    # Use a generator so that Spark does not duplicate the array lookups in the filter.
    return (
        with_json_value(json_responses, "payload", "document")
        .withColumn("body", body)
        .select("fetch_id", "response_id", F.inline(F.array(result)))
        .filter(F.col("header").isNotNull() & F.col("rows").isNotNull())
    )


def get_latest_responses(valid_responses: DataFrame) -> DataFrame:
    """Return the latest valid response per fetch, which supersedes earlier partial responses."""
    recency_window = Window.partitionBy("fetch_id").orderBy(F.desc("response_id"))
    ranked = valid_responses.withColumn("recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("recency") == 1).drop("recency")


def explode_result_cells(valid_responses: DataFrame) -> DataFrame:
    """Explode responses into one row per result row and header column, both numbered from 1.

    ``cell`` holds strings as plain text and other values as JSON, with number literals preserved
    and object keys sorted. It is null if the row is too short or is not an array. Values beyond
    the last header column are dropped.
    """
    return (
        _explode_result_rows(valid_responses)
        .select("*", F.posexplode("header").alias("at", "column_name"))
        .select(
            "fetch_id",
            "row_no",
            (F.col("at") + 1).alias("column_no"),
            "response_id",
            "column_name",
            as_sent(F.get("values", "at")).alias("cell"),
        )
    )


def pivot_cells(cells: DataFrame) -> DataFrame:
    """Pivot the cells of one fetch into rows with ``row_no`` followed by the header columns."""
    header = sorted(cells.select("column_no", "column_name").distinct().collect())
    if not header:
        raise ValueError(
            "There are no cells to arrange; the fetch had no usable response"
        )
    pivoted = cells.groupBy("row_no").pivot(
        "column_no", [column_no for column_no, _ in header]
    )
    return pivoted.agg(F.first("cell")).toDF(
        "row_no", *(str(name) for _, name in header)
    )


def extract_typed_rows(
    valid_responses: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Extract typed rows from each response, resolving columns by header name, not position.

    ``column_mapping`` maps a header name to its output column's DDL, e.g. ``{"#user_id": "user_id
    bigint"}``. Quoted numbers are accepted. Missing values and type mismatches become null.
    """
    header_indices = [
        F.array_position("header", name).cast("int") - 1 for name in column_mapping
    ]
    typed_columns = []
    for index, ddl in enumerate(column_mapping.values()):
        (field,) = StructType.fromDDL(ddl)
        value = F.get("values", F.col("places")[index])
        cell = parse_as(as_sent(value), field.dataType)
        if isinstance(field.dataType, StringType):
            cell = F.when(is_string(value), cell)
        typed_columns.append(cell.alias(field.name))
    rows = _explode_result_rows(
        valid_responses.withColumn("places", F.array(*header_indices))
    )
    return rows.select("response_id", "row_no", "fetch_id", *typed_columns)


def _explode_result_rows(valid_responses: DataFrame) -> DataFrame:
    return valid_responses.select(
        "*", F.posexplode("rows").alias("row_no", "row")
    ).withColumns({"row_no": F.col("row_no") + 1, "values": _as_array(F.col("row"))})


def _as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _first_non_empty_array(body_col: str, field_names: Sequence[str]) -> Column:
    """Return the first non-empty array found under ``field_names`` in ``body_col``."""
    candidates = [
        F.when(
            F.try_variant_get(body_col, f"$.{field_name}[0]", "variant").isNotNull(),
            F.try_variant_get(body_col, f"$.{field_name}", "array<variant>"),
        )
        for field_name in field_names
    ]
    return F.coalesce(*candidates)
