"""Output helpers for exporting reports and saving tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cohortspark.sources.exports import export
from cohortspark.sources.workspace import (
    new_scratch_path,
    materialize,
    write_parquet_table,
)

logger = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new scratch path on shared storage."""
    return output_dir or new_scratch_path(spark, "output")


def export_report(
    result: DataFrame,
    prefix: str,
    output_dir: str | None,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Materialize a report, export it as CSV in the given order, and return the unsorted result."""
    result = materialize(result)
    sorted_df = result.orderBy(*order_by) if order_by else result
    export(sorted_df, resolve_output_dir(result.sparkSession, output_dir), prefix)
    return result


def save_table(df: DataFrame, name: str, table_dir: str | None) -> DataFrame:
    """Write ``df`` as a new Parquet table, in ``table_dir`` or on shared storage, and return it."""
    path = table_dir or new_scratch_path(df.sparkSession, name)
    table, row_count = write_parquet_table(df, path)
    logger.info("Stored %d rows in %s", row_count, path)
    return table
