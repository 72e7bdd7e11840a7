"""A Parquet table with atomic updates for incremental jobs.

Overwriting a partition in place loses data if the job fails midway. Instead, each update writes
new files and then adds a small commit file listing the table's current folders. Uncommitted
updates are invisible to readers, and existing files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.sources.files import FileSystemClient, literal_path
from cohortspark.sources.workspace import create_small_df


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    last_batch_id: int = -1
    folders: list[str] = field(default_factory=list)


class StoredTable:
    """A single-writer table stored at ``path``.

    ``partition_by`` names a low-cardinality column with simple, non-null values, such as a month;
    updates rewrite only the affected partitions. Pass ``batch_id`` to make an update idempotent:
    batches that have already been committed are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._files = FileSystemClient(spark)
        versions = (
            int(name.split(".")[0]) for name in self._files.names(f"{path}/_commits")
        )
        self._seen_version = max(versions, default=0)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current data folders relative to the table, optionally filtered by partition."""
        return [
            name
            for name in self._last_commit().folders
            if self._within(name, partitions)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later updates do not affect the returned DataFrame."""
        paths = [
            literal_path(f"{self.path}/{name}") for name in self.folders(partitions)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        values = rows.select(F.col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in values.collect()]

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id <= self._last_commit().last_batch_id

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without replacing any existing files."""
        self.replace(rows, partitions=(), batch_id=batch_id)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        previous = self._last_commit()
        if batch_id is not None and batch_id <= previous.last_batch_id:
            return
        retained_folders = [
            name for name in previous.folders if not self._within(name, partitions)
        ]
        commit = _Commit(
            version=previous.version + 1,
            last_batch_id=previous.last_batch_id if batch_id is None else batch_id,
            folders=retained_folders + self._write(rows),
        )
        self._files.create_text(
            self._commit_path(commit.version), json.dumps(asdict(commit))
        )

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        aggregations: Sequence[Column],
        keep: Column | None = None,
        batch_id: int | None = None,
    ) -> list[str] | None:
        """Upsert ``updates`` by key and return the partitions that were rewritten.

        ``aggregations`` combine a key's existing row and its updates, for example with ``min``
        or ``sum``. Merged rows that fail the ``keep`` predicate are deleted. A partitioned table
        evaluates ``updates`` twice, so cache it if it is expensive to compute.
        """
        partitions = self.partitions_of(updates) if self.partition_by else None
        rows = self.read(partitions).unionByName(updates.select(*self.schema.names))
        merged = rows.groupBy(*keys).agg(*aggregations)
        self.replace(
            merged if keep is None else merged.filter(keep), partitions, batch_id
        )
        return partitions

    def add(
        self,
        deltas: DataFrame,
        keys: Sequence[str],
        batch_id: int,
        keep: Column | None = None,
    ) -> None:
        """Add ``deltas`` to the stored totals by summing every non-key column."""
        totals = [
            F.sum(name).alias(name) for name in self.schema.names if name not in keys
        ]
        self.merge(deltas, keys, totals, keep, batch_id)

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced data, which is safe to delete while no job is running."""
        all_folders = (
            name
            for write_dir in self._files.names(self.path)
            for name in self._parts_of(write_dir)
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(set(all_folders) - set(self.folders()))
        ]

    def _within(self, folder: str, partitions: Collection[str] | None) -> bool:
        return partitions is None or folder.rsplit("=", 1)[-1] in partitions

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _last_commit(self) -> _Commit:
        while self._files.exists(self._commit_path(self._seen_version + 1)):
            self._seen_version += 1
        if self._seen_version == 0:
            return _Commit()
        return _Commit(
            **json.loads(self._files.read_text(self._commit_path(self._seen_version)))
        )

    def _write(self, rows: DataFrame) -> list[str]:
        """Write rows to a new directory under the table and return the resulting data folders."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        typed_df = rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))
        typed_df.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by
        )
        return self._parts_of(write_dir)

    def _parts_of(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{partition}"
            for partition in self._files.names(f"{self.path}/{write_dir}")
        ]
