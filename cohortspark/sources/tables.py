"""Read warehouse tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.files import literal_path

SCHEMAS = {
    "game_events": (
        "event_id bigint, user_id bigint, event_name string, event_time timestamp_ntz, "
        "part_date date, amount decimal(12,2), peer_id bigint, props string, "
        "received_at timestamp_ntz"
    ),
    "daily_user_info": (
        "user_id bigint, day_key int, user_type string, app_id bigint, is_water string, "
        "loaded_at timestamp_ntz"
    ),
    "user_active": "user_id bigint, day_key int, loaded_at timestamp_ntz",
    "user_reg": "user_id bigint, day_key int, country_name string, loaded_at timestamp_ntz",
    "ltv_input": (
        "row_id bigint, cohort_id bigint, num_day string, actual_rr string, actual_arpu string, "
        "note string"
    ),
    "mau_input": (
        "row_id bigint, segment_id bigint, data_date string, nuu string, ouu string, ruu string, "
        "nuu_retention_rate string, ouu_retention_rate string, ruu_retention_rate string, "
        "note string"
    ),
    "log_files": "file_id bigint, file_path string, modified_at timestamp_ntz, header_line string",
    "log_records": "record_id bigint, file_id bigint, record_text string",
    "search_ids": "entry_id bigint, list_name string, target_id string",
    "envelopes": (
        "response_id bigint, fetch_id bigint, http_status int, content_type string, payload string"
    ),
    "report_specs": (
        "spec_id bigint, task_name string, sql_text string, sql_file string, file_text string, "
        "formats array<string>, paused boolean"
    ),
}

# Tables that SQL reports can query.
SQL_TABLES = ("game_events", "daily_user_info", "user_active", "user_reg")

# Maps event table columns to their names in the event store.
EVENT_STORE_NAMES = {
    "user_id": "#user_id",
    "event_name": "#event_name",
    "event_time": "#event_time",
    "part_date": "$part_date",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(table_path(data_dir, name))
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an inferred schema, for jobs that validate the columns themselves."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_search_ids(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read the entries for ``list_name`` from the ``search_ids`` table."""
    entries = read_table(spark, data_dir, "search_ids")
    return entries.filter(entries["list_name"] == list_name)
