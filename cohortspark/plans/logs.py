"""Support and audit jobs for CSV logs: ID search, profiling and format conversion."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.functions.csv_cells import strip_bom
from cohortspark.operators import accounts, id_search, log_tables
from cohortspark.operators.id_search import SearchTargets
from cohortspark.plans.defaults import TICKET_LIST, WATCHLIST
from cohortspark.plans.delivery import resolve_output_dir
from cohortspark.sources.exports import EXPORTED, export, export_formats, read_export
from cohortspark.sources.logs import (
    Logs,
    find_latest_csv,
    read_archived_logs,
    read_logs,
)
from cohortspark.sources.tables import (
    EVENT_STORE_NAMES,
    read_search_ids,
    read_table,
    table_path,
)
from cohortspark.sources.workspace import (
    new_scratch_path,
    create_small_df,
    write_parquet_table,
)

logger = logging.getLogger(__name__)

# Source header and target schema of the item-flow CSV download.
ITEM_FLOW_HEADER = "#user_id,#account_id,$part_event,#event_name,#event_time,item_id,qty,price,bound,props"
ITEM_FLOW_SCHEMA = (
    "user_id bigint, account_id bigint, part_event string, event_name string, event_time string, "
    "item_id string, qty bigint, price double, bound boolean, props string"
)


def search_newest_log(
    spark: SparkSession, folder: str, *, ids: Sequence[str] | DataFrame
) -> DataFrame:
    """Search the latest CSV log under ``folder`` and rank the match locations of each ID."""
    path = find_latest_csv(spark, folder)
    targets = SearchTargets.of(spark, ids)
    logs = read_logs(spark, [path], containing=targets.fingerprints)
    logger.info("Searching %s: %d records", path, logs.record_count)
    return id_search.rank_locations(id_search.search(logs, targets))


def search_log_files(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    ids: Sequence[str] | DataFrame,
    folder: str | None = None,
) -> DataFrame:
    """Search the given logs, parsing each with its own header, and report ID matches per file."""
    targets = SearchTargets.of(spark, ids)
    logs = read_logs(spark, paths, folder, targets.fingerprints)
    logger.info("Searching %d logs: %d records", len(paths), logs.record_count)
    return id_search.search_by_file(logs, targets, paths)


def transcode_downloads(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    header: str | None = None,
    schema: str | None = None,
    formats: Sequence[str] = ("json", "tsv"),
    output_dir: str | None = None,
) -> DataFrame:
    """Convert CSV downloads to other formats, with typed columns.

    ``paths`` are files or directories and are not modified. ``header`` selects the files with that
    header line; if omitted, all files must share one header. ``schema`` is a DDL string applied by
    position; if omitted, names come from the header and types are inferred from all values.
    Records with too many cells are dropped and their count is logged. The result is read back from
    the first export.
    """
    logs = _filter_by_header(read_logs(spark, paths), header)
    target_schema = (
        StructType.fromDDL(schema) if schema else log_tables.infer_schema(logs)
    )
    typed_df = log_tables.cast_records(logs.records, target_schema)
    typed_df, _ = write_parquet_table(
        typed_df, new_scratch_path(spark, "typed-download")
    )
    logger.info(
        "Left out %d records with too many cells",
        typed_df.filter("is_too_long").count(),
    )

    valid_df = (
        typed_df.filter(~F.col("is_too_long"))
        .drop("is_too_long")
        .toDF(*target_schema.names)
    )
    exports = export_formats(
        valid_df, resolve_output_dir(spark, output_dir), "download", formats
    )
    failures = [result for result in exports if result.status != EXPORTED]
    if failures or not exports:
        raise RuntimeError(
            f"The downloads were not written in every format: {failures}"
        )
    return read_export(spark, exports[0].path, target_schema)


def archive_logs(
    spark: SparkSession, paths: Sequence[str], *, data_dir: str
) -> DataFrame:
    """Write CSV logs to new ``log_files`` and ``log_records`` tables and summarize each file."""
    logs = read_logs(spark, paths)
    logs.records.drop("position").write.parquet(table_path(data_dir, "log_records"))
    logs.files.write.parquet(table_path(data_dir, "log_files"))
    return log_scan_summary(spark, data_dir)


def event_export_id_search(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = TICKET_LIST,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the event table as a CSV log, then search the export for the IDs in a list."""
    events = read_table(spark, data_dir, "game_events")
    event_log = events.select("user_id", "event_name", "part_date", "peer_id", "props")
    export_result = export(
        event_log.withColumnsRenamed(EVENT_STORE_NAMES),
        resolve_output_dir(spark, output_dir),
        "event_log",
    )
    targets = SearchTargets.of(spark, read_search_ids(spark, data_dir, list_name))
    logs = read_logs(spark, [export_result.path], containing=targets.fingerprints)
    return id_search.search(logs, targets)


def id_match_records(
    spark: SparkSession, data_dir: str, *, list_name: str = TICKET_LIST
) -> DataFrame:
    """Return the archived log records that contain each ID in a list, as audit evidence."""
    targets = SearchTargets.of(spark, read_search_ids(spark, data_dir, list_name))
    return id_search.get_matching_records(read_archived_logs(spark, data_dir), targets)


def watchlist_search(
    spark: SparkSession, data_dir: str, *, list_name: str = WATCHLIST
) -> DataFrame:
    """Count hits in all archived logs for a large ID list; unmatched IDs get zero counts."""
    targets = SearchTargets.of(spark, read_search_ids(spark, data_dir, list_name))
    return id_search.compute_hit_totals(read_archived_logs(spark, data_dir), targets)


def linked_account_trace(
    spark: SparkSession, data_dir: str, *, list_name: str = TICKET_LIST
) -> DataFrame:
    """Find all accounts transitively linked to the listed accounts through gift events."""
    events = read_table(spark, data_dir, "game_events")
    return accounts.find_linked_accounts(
        events, read_search_ids(spark, data_dir, list_name)
    )


def log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archived logs to one row per cell, for queries across different headers."""
    cells = log_tables.explode_cells(
        log_tables.parse_records(read_archived_logs(spark, data_dir))
    )
    return cells.select(
        "record_id", "column_no", "file_id", "column_name", "event_name", "cell"
    )


def log_scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archived log: column count, event columns, and blank and ragged records."""
    return log_tables.summarize_log_files(read_archived_logs(spark, data_dir))


def log_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archived log's records by event, using its platform-specific event column."""
    return log_tables.count_events(read_archived_logs(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the archived logs from all their records."""
    return log_tables.infer_types(read_archived_logs(spark, data_dir))


def _filter_by_header(logs: Logs, header: str | None) -> Logs:
    """Merge the files matching ``header`` into one log; if None, all must share one header."""
    files = logs.files.withColumn("header_line", strip_bom("header_line"))
    if header is None:
        headers = files.select("header_line").distinct().take(2)
        if len(headers) != 1:
            raise ValueError(
                "The downloads have different headers; name the one to convert"
            )
        header = headers[0].header_line
    records = logs.records.join(
        files.filter(F.col("header_line") == header), "file_id", "left_semi"
    )
    merged_file_df = create_small_df(
        files.sparkSession, [(0, "downloads", header)], files.schema
    )
    return Logs(merged_file_df, records.withColumn("file_id", F.lit(0)))
