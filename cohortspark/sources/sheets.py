"""Read model inputs from analysts' CSV sheets or from Parquet tables built by other jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.functions.columns import named, deduplicate_column_names
from cohortspark.functions.csv_cells import split_record, split_with_nulls, strip_bom
from cohortspark.sources.files import FileSystemClient, literal_path
from cohortspark.sources.logs import read_headers_and_records
from cohortspark.sources.workspace import materialize


def read_sheets(
    spark: SparkSession,
    path: str,
    schema_overrides: str | None = None,
    validate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a Parquet table, a CSV file, or a folder tree of CSV files with the same header.

    CSV cells are kept as raw strings for validation. ``schema_overrides`` is a DDL string of
    columns to cast, such as ``"row_id bigint"``; columns missing from the header are ignored.
    Mismatched headers fail the read instead of misaligning columns. An empty or missing cell
    is null, but a quoted empty cell is an empty string. Large files are read in parallel
    splits. CSV results are checkpointed, so parsing and ``validate`` run only once no matter
    how often the result is used.
    """
    fs = FileSystemClient(spark)
    fs.require(path, "The sheet input")
    if any(name.endswith(".parquet") for name in fs.names(path)):
        return validate(spark.read.parquet(literal_path(path)))

    header_lines, records = read_headers_and_records(spark, path)
    header = split_record(strip_bom("header_line"))
    headers = header_lines.filter("header_line <> ''").select(header).collect()
    if not headers or any(other != headers[0] for other in headers):
        raise ValueError(f"The sheets in {path} must all have the same header")
    names = deduplicate_column_names(
        name or f"_c{i}" for i, name in enumerate(headers[0][0])
    )
    records = records.filter("record_text <> ''")
    # The explode stops downstream filters from being pushed down and re-parsing the record.
    cells = records.select(
        F.explode(F.array(split_with_nulls("record_text"))).alias("cells")
    )
    parsed_df = cells.select(
        *[F.get("cells", i).alias(name) for i, name in enumerate(names)]
    )
    fields = StructType.fromDDL(schema_overrides) if schema_overrides else []
    casts = {f.name: named(f.name).cast(f.dataType) for f in fields if f.name in names}
    return materialize(validate(parsed_df.withColumns(casts)))
