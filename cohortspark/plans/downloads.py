"""Convert schemaless CSV downloads to other formats, using each file's own header."""

import logging
import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import groupby
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.csv_cells import count_cells, split_record
from cohortspark.operators import log_tables
from cohortspark.plans.delivery import resolve_output_dir
from cohortspark.sources.exports import EXPORTED, export_formats
from cohortspark.sources.logs import Logs, read_logs
from cohortspark.sources.workspace import (
    cached,
    new_scratch_path,
    create_small_df,
    write_parquet_table,
)

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_FILES = 4


def transcode_each_download(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    folder: str | None = None,
    formats: Sequence[str] = ("json", "tsv"),
    output_dir: str | None = None,
) -> DataFrame:
    """Convert each CSV download separately, inferring column types from all of its values.

    ``paths`` are relative to ``folder`` if given, and source files are left in place. Exports
    preserve row order and are written to a subdirectory of ``output_dir`` named after the source
    path. Records with more fields than the header are used for type inference but dropped from
    the output, and their count is logged. Returns one row per converted record and column.
    """
    logs = read_logs(spark, paths, folder)
    file_ids = dict(logs.files.select("file_path", "file_id").collect())
    if len(file_ids) < logs.files.count():
        raise ValueError(
            "A download's parts have different headers; name each file by itself"
        )
    # Input splits are written as they are read, so filtering by file skips most of the table.
    records, _ = write_parquet_table(
        logs.records.filter("record_text <> ''"), new_scratch_path(spark, "downloads")
    )
    logs = replace(logs, records=records)
    file_schemas = _infer_file_schemas(logs)

    schema = (
        "file_path string, column_names array<string>, inferred_types array<string>"
    )
    file_metadata = logs.files.join(
        create_small_df(spark, file_schemas, schema), "file_path"
    )
    df = logs.join_files(file_metadata)
    fits_header = count_cells("record_text") <= F.size("column_names")
    dropped_counts = dict(
        df.filter(~fits_header).groupBy("file_path").count().collect()
    )
    output_dir = resolve_output_dir(spark, output_dir)

    def convert_file(path: str, names: list[str], types: list[str]) -> None:
        file_records = records.filter(F.col("file_id") == file_ids[path])
        _export_download(
            file_records,
            names,
            types,
            f"{output_dir}/{quote(path, safe='')}.exports",
            path,
            formats,
        )
        logger.info(
            "%s: left out %d records with too many cells",
            path,
            dropped_counts.get(path, 0),
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(convert_file), *args)
            for args in file_schemas
        ]
        for future in futures:
            future.result()
    numbered_df = log_tables.add_row_numbers(df.filter(fits_header))
    return log_tables.explode_typed_values(
        numbered_df.withColumn("cells", split_record("record_text"))
    )


def _infer_file_schemas(logs: Logs) -> list[tuple[str, list[str], list[str]]]:
    """Return a ``(path, column names, inferred types)`` tuple for each file."""
    file_schemas = []
    for path, columns in groupby(
        sorted(log_tables.infer_types(logs).collect()), lambda row: row[0]
    ):
        header, types = zip(
            *((column.column_name, column.inferred_type) for column in columns)
        )
        file_schemas.append(
            (path, log_tables.deduplicate_header_names(header), list(types))
        )
    return file_schemas


def _export_download(
    records: DataFrame,
    names: Sequence[str],
    types: Sequence[str],
    output_dir: str,
    path: str,
    formats: Sequence[str],
) -> None:
    typed_cols = [
        log_tables.cast_cell(F.get("cells", i), dtype) for i, dtype in enumerate(types)
    ]
    df = (
        records.filter(count_cells("record_text") <= len(names))
        .orderBy("position")
        .select(split_record("record_text").alias("cells"))
        .select([column.alias(f"cell_{i}") for i, column in enumerate(typed_cols)])
    )
    prefix = posixpath.splitext(posixpath.basename(path))[0]
    with cached(df):
        results = export_formats(df.toDF(*names), output_dir, prefix, formats)
    if failures := [result for result in results if result.status != EXPORTED]:
        raise RuntimeError(f"{path} was not written in every format: {failures}")
