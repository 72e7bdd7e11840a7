"""Maintain running hit counts per identifier, event and column across all logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.id_search import SearchTargets, count_hits, find_matches
from cohortspark.sources.logs import Logs, read_logs
from cohortspark.sources.tables import SCHEMAS
from cohortspark.streaming.runner import StreamJob, make_increment_handler

_KEYS = ["target_id", "event_name", "column_name"]
_HITS_SCHEMA = "target_id string, event_name string, column_name string, hits bigint"


def track_record_hits(
    records: DataFrame,
    read_headers: Callable[[], DataFrame],
    targets: SearchTargets,
    job: StreamJob,
) -> DataFrame:
    """Count identifier hits in a stream of archived log records.

    ``read_headers`` returns the header table and is called for each batch. Records that arrive
    before their header are buffered in the ``pending`` table and searched once it arrives.
    """
    totals = job.table("id_hits", _HITS_SCHEMA)
    pending = job.table("pending", SCHEMAS["log_records"])
    headers = job.table(
        "headers", "file_id bigint, file_path string, header_line string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Snapshot the headers first so that a replay searches and buffers the same records.
        headers.replace(read_headers(), batch_id=batch_id)
        logs = Logs(headers.read(), batch_df.unionByName(pending.read())).measured()
        totals.add(count_hits(find_matches(logs, targets)), _KEYS, batch_id)
        pending.replace(logs.join_files(logs.files, "left_anti"), batch_id=batch_id)

    job.run(records, process_batch)
    # Include pending records whose header arrived after the last batch; the next one commits them.
    pending_hits = count_hits(
        find_matches(Logs(read_headers(), pending.read()), targets)
    )
    return (
        totals.read()
        .unionByName(pending_hits)
        .groupBy(_KEYS)
        .agg(F.sum("hits").alias("hits"))
    )


def track_file_hits(
    paths: DataFrame, targets: SearchTargets, job: StreamJob
) -> DataFrame:
    """Count identifier hits in the CSV logs listed by a ``read_new_file_paths`` stream."""
    totals = job.table("id_hits", _HITS_SCHEMA)

    def count_batch_hits(batch_df: DataFrame) -> DataFrame:
        new_paths = [row.path for row in batch_df.collect()]
        logs = read_logs(job.spark, new_paths, containing=targets.fingerprints)
        return count_hits(find_matches(logs, targets))

    job.run(paths, make_increment_handler(totals, _KEYS, count_batch_hits))
    return totals.read()
