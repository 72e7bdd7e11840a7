"""Export DataFrames to timestamped paths as CSV, tab-separated text or JSON.

An export is a directory ``{prefix}_{yyyyMMdd_HHmmss}.{format}`` of part files that Spark writes in
parallel. Each part file is self-contained: delimited files start with a byte order mark (BOM) and
a header so that spreadsheets open them correctly. Output is staged and moved to its final path
only once complete, and existing exports are never overwritten.
"""

import csv
import io
import logging
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NullType, StructType, VariantType

from cohortspark.functions.columns import named, deduplicate_column_names
from cohortspark.functions.csv_cells import BYTE_ORDER_MARK
from cohortspark.sources.files import FileSystemClient, literal_path

logger = logging.getLogger(__name__)

SEPARATORS = {"csv": ",", "tsv": "\t", "txt": "\t"}
FORMATS = (*SEPARATORS, "json")
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

EXPORTED = "exported"
UNSUPPORTED = "unsupported"
FAILED = "failed"

# Exceptions raised by invalid queries or failed writes, as opposed to bugs in the calling code.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)

# The spreadsheet row limit, minus one row for the header.
_ROWS_PER_FILE = 1_048_575
# Spark's default formats would truncate timestamps to milliseconds.
_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_DELIMITED_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExportResult:
    """The outcome of exporting a DataFrame in one format."""

    format: str | None
    status: str
    path: str | None = None
    row_count: int | None = None
    error: str | None = None


def normalize_formats(formats: Iterable[str | None]) -> list[str]:
    """Trim, lowercase and deduplicate format names, preserving order."""
    return list(
        dict.fromkeys(name.strip().lower() for name in formats if name is not None)
    )


def build_export_path(
    output_dir: str, prefix: str, stamp: datetime, file_format: str
) -> str:
    """Build an export path under ``output_dir``, sanitizing ``prefix`` against path traversal."""
    safe_prefix = re.sub(r'[\\/:*?"<>|\x00-\x1f]', "_", prefix)
    return (
        f"{output_dir}/{safe_prefix}_{stamp.strftime(TIMESTAMP_FORMAT)}.{file_format}"
    )


def summarize_error(error: Exception) -> str:
    """Return the error message without the stack trace that Spark appends."""
    return re.split(r"\n\s+at |\nJVM stacktrace", str(error))[0].strip()


def export(
    df: DataFrame,
    output_dir: str,
    prefix: str,
    file_format: str = "csv",
    stamp: datetime | None = None,
) -> ExportResult:
    """Write ``df`` in one format, timestamped with the current time unless ``stamp`` is given."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unsupported format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    fs = FileSystemClient(df.sparkSession)
    stamp = stamp or _next_available_timestamp(fs, output_dir, prefix, [file_format])
    path = build_export_path(output_dir, prefix, stamp, file_format)

    observation = Observation()
    # Joins can produce duplicate column names, which would be ambiguous on read.
    names = df.columns
    names = names if len(set(names)) == len(names) else deduplicate_column_names(names)
    formatted_df = _format_timestamps(
        df.toDF(*[f"cell_{i}" for i in range(len(names))])
    )
    observed_df = formatted_df.observe(observation, F.count(F.lit(1)).alias("rows"))
    with fs.draft(output_dir) as staging_dir:
        if file_format == "json":
            _write_json(observed_df, names, staging_dir)
        else:
            _write_delimited(observed_df, names, staging_dir, SEPARATORS[file_format])
        fs.move(staging_dir, path)

    row_count = observation.get["rows"]
    logger.info("Exported %d rows to %s", row_count, path)
    return ExportResult(file_format, EXPORTED, path, row_count)


def export_formats(
    df: DataFrame, output_dir: str, prefix: str, formats: Iterable[str | None]
) -> list[ExportResult]:
    """Write ``df`` in multiple formats with a shared timestamp and return one result per format.

    Formats are written concurrently, and an unsupported or failed one does not stop the others.
    Each write recomputes ``df``, which is cheapest for a simple scan; materialize more expensive
    DataFrames first.
    """
    spark, formats = df.sparkSession, normalize_formats(formats)
    supported_formats = [name for name in formats if name in FORMATS]
    stamp = _next_available_timestamp(
        FileSystemClient(spark), output_dir, prefix, supported_formats
    )

    def try_export(file_format: str) -> ExportResult:
        if file_format not in FORMATS:
            logger.warning(
                "Skipping the unsupported format %r of %s", file_format, prefix
            )
            return ExportResult(file_format, UNSUPPORTED)
        try:
            return export(df, output_dir, prefix, file_format, stamp)
        except JOB_ERRORS as error:
            logger.error(
                "Writing %s as %s failed: %s",
                prefix,
                file_format,
                summarize_error(error),
            )
            return ExportResult(file_format, FAILED, error=summarize_error(error))

    with ThreadPoolExecutor(len(FORMATS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(try_export), name)
            for name in formats
        ]
        return [future.result() for future in futures]


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export into a DataFrame. Only JSON distinguishes empty strings from nulls."""
    file_format = path.rsplit(".", 1)[-1]
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if file_format == "json":
        return reader.json(literal_path(path))
    return reader.options(**_DELIMITED_OPTIONS).csv(
        literal_path(path), sep=SEPARATORS[file_format], multiLine=True
    )


def _next_available_timestamp(
    fs: FileSystemClient, output_dir: str, prefix: str, formats: Sequence[str]
) -> datetime:
    """Return the earliest timestamp from now that collides with no export in ``formats``."""
    stamp = datetime.now()
    while any(
        fs.exists(build_export_path(output_dir, prefix, stamp, name))
        for name in formats
    ):
        stamp += timedelta(seconds=1)
    return stamp


def _format_timestamps(df: DataFrame) -> DataFrame:
    """Cast NTZ timestamps to strings; this trims trailing zeros and is faster than a pattern."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {name: named(name).cast("string") for name in timestamp_columns}
    )


def _write_json(df: DataFrame, names: list[str], folder: str) -> None:
    options = {"ignoreNullFields": False, **_TIME_OPTIONS}
    if deduplicate_column_names(names) == names:
        df.toDF(*names).write.options(**options).json(folder)
    else:
        record = F.struct(
            *[F.col(column).alias(name) for column, name in zip(df.columns, names)]
        )
        _write_lines(df, F.to_json(record, options), "", folder, "json")


def _write_delimited(
    df: DataFrame, names: list[str], folder: str, separator: str
) -> None:
    columns = []
    for field in df.schema:
        column = named(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
            column = F.to_json(column)
        elif isinstance(field.dataType, NullType):
            column = column.cast("string")
        columns.append(column)

    # Quote empty values in single-column output, or the rows would be dropped as blank lines.
    empty_value = "" if len(names) > 1 else '""'
    options = {"sep": separator, "nullValue": empty_value, "emptyValue": empty_value}
    options |= _DELIMITED_OPTIONS | _TIME_OPTIONS
    # Spark has no option to write a BOM, so prepend it to the first column name. That name
    # must not require quoting, or the BOM would end up inside the quotes.
    if deduplicate_column_names(names) == names and not re.search(
        f'["\r\n{separator}]', names[0]
    ):
        writer = df.select(*columns).toDF(BYTE_ORDER_MARK + names[0], *names[1:]).write
        writer.options(maxRecordsPerFile=_ROWS_PER_FILE, **options).csv(folder)
    else:
        header = io.StringIO()
        csv.writer(header, delimiter=separator, lineterminator="\n").writerow(names)
        line = F.to_csv(F.struct(*columns), options)
        _write_lines(df, line, BYTE_ORDER_MARK + header.getvalue(), folder, "csv")


def _write_lines(
    df: DataFrame, line: Column, header: str, folder: str, suffix: str
) -> None:
    """Write text part files that start with ``header``, for column names Spark would alter."""
    # The lower 33 bits of this ID are the row index within the partition.
    is_first_in_file = F.monotonically_increasing_id() % 2**33 % _ROWS_PER_FILE == 0
    lines = df.select(F.concat(F.when(is_first_in_file, header).otherwise(""), line))
    lines.write.option("maxRecordsPerFile", _ROWS_PER_FILE).text(folder)
    fs = FileSystemClient(df.sparkSession)
    file_sizes = fs.sizes(folder)
    for name in fs.names(folder):
        part_path = f"{folder}/{name.removesuffix('txt')}{suffix}"
        fs.move(f"{folder}/{name}", part_path)
        if not file_sizes[name]:
            fs.write_text(part_path, header)
