"""Read file streams and run streaming queries that write to stored tables."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import temporary_settings
from cohortspark.sources.files import FileSystemClient, literal_path
from cohortspark.sources.stored_table import StoredTable
from cohortspark.sources.tables import SCHEMAS, table_path
from cohortspark.sources.workspace import is_local_mode

BatchHandler = Callable[[DataFrame, int], None]

# Input limits per micro-batch, so that a backlog is processed in bounded batches.
MAX_BATCH_BYTES = 256 * 2**30
MAX_BATCH_PATHS = 5000

# By default Spark silently skips files modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"

# State has a row for each user and period, so it belongs on disk rather than on the heap.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The state partition count is fixed on the first run, when a cluster may not have scaled up yet.
_MIN_CLUSTER_PARTITIONS = 200


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a stream, processing each file once, oldest first."""
    path = table_path(data_dir, name)
    pattern = literal_path(path)
    if FileSystemClient(spark).is_file(path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        pattern = f"{posixpath.dirname(pattern)}/{{{posixpath.basename(pattern)}}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)


def read_new_file_paths(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Stream the ``path`` of each file under ``input_dir`` whose name matches a glob pattern."""
    FileSystemClient(spark).require(input_dir, "The folder")
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .options(maxFilesPerTrigger=MAX_BATCH_PATHS, maxFileAge=_MAX_FILE_AGE)
        .load(literal_path(input_dir))
        .select("path")
    )


def make_increment_handler(
    table: StoredTable,
    keys: Sequence[str],
    compute_deltas: Callable[[DataFrame], DataFrame],
) -> BatchHandler:
    """Return a handler that adds each batch's deltas to a table's totals exactly once."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # A batch replayed after a restart must still run so that Spark commits its state.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.add(compute_deltas(batch_df), keys, batch_id)

    return apply_batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger and the storage location of its checkpoint and tables.

    Without an ``interval`` it processes all available data and returns, which suits a scheduler.
    With one, such as ``"5 minutes"``, it polls for new files until it is stopped.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return the named stored table in the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def run(self, stream_df: DataFrame, apply_batch: BatchHandler) -> None:
        """Call ``apply_batch`` with each micro-batch of new or updated rows and its batch id."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(apply_batch)
        checkpoint = f"{self.folder}/checkpoints/main"
        with temporary_settings(self.spark, self._state_settings()):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state_settings(self) -> dict[str, str]:
        """Return state store and partition defaults (one per core) for keys not already set."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        if not is_local_mode(self.spark):
            num_partitions = max(num_partitions, _MIN_CLUSTER_PARTITIONS)
        defaults = {**_STATE_STORE, "spark.sql.shuffle.partitions": str(num_partitions)}
        return {
            k: v for k, v in defaults.items() if self.spark.conf.get(k, None) is None
        }
