"""Shared DataFrame utilities: row keys, materialized results and skew-resistant lookup joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from cohortspark.functions.columns import named, require_columns
from cohortspark.session import temporary_settings
from cohortspark.sources.files import FileSystemClient, literal_path
from cohortspark.sources.workspace import new_scratch_path

ROW_KEY_SCHEMA = "struct<id long, tag long>"

_MAX_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# By default, Parquet buffers 100 rows in memory regardless of their size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


def row_key(*extra_columns: str) -> Column:
    """Build a document key that handles null or duplicate ``doc_id`` values.

    Keys are never null and sort by ``doc_id``, nulls last. Rows share a key if they have the same
    ``doc_id``, ``text`` and ``extra_columns`` values.
    """
    doc_id = F.col("doc_id").cast("long")
    sort_id = F.coalesce(doc_id, F.lit(_MAX_ID))
    # xxhash64 skips nulls, so also hash a null indicator for each value.
    values = [doc_id, *map(named, ["text", *extra_columns])]
    # Match the type of materialized keys, so joins avoid a cast and the extra shuffle it causes.
    return F.struct(sort_id, F.xxhash64(*values, *map(F.isnull, values))).cast(
        ROW_KEY_SCHEMA
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``, packing other columns into ``rest`` to avoid name collisions."""
    require_columns(docs, ["doc_id", "text"], "The document table")
    passthrough = F.struct(*[named(name) for name in docs.columns if name != "text"])
    text = F.col("text").cast("string")
    return docs.select(
        row_key().alias("key"), text.alias("text"), passthrough.alias("rest")
    )


def build_passthrough_schema(keyed_df: DataFrame, columns_ddl: str) -> StructType:
    """Build an output schema from the ``rest`` passthrough struct and ``columns_ddl``."""
    return StructType([keyed_df.schema["rest"], *StructType.fromDDL(columns_ddl)])


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Select ``doc_id``, the result columns, and any passthrough columns they do not replace."""
    result_columns = [
        name for name in df.columns if name not in ("key", "rest", "doc_id")
    ]
    passthrough_columns = df.schema["rest"].dataType.names
    extra_columns = [
        name
        for name in passthrough_columns
        if name.lower() not in ("doc_id", *result_columns)
    ]
    passthrough = F.col("rest")
    return df.select(
        "rest.doc_id",
        *result_columns,
        *[passthrough[name].alias(name) for name in extra_columns],
    )


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized to shared storage, with the metrics observed during the write."""

    frame: DataFrame
    figures: dict[str, int]
    _own_folder: str

    def discard(self) -> None:
        """Delete the directory written by ``materialize``. Call only after the last read."""
        fs, path = FileSystemClient(self.frame.sparkSession).resolve(self._own_folder)
        fs.delete(path, True)


_tracked_tables: ContextVar[list[Stored]] = ContextVar("recorded")


@contextmanager
def recording_stores() -> Iterator[list[Stored]]:
    """Track the results materialized within this context so they can be discarded later."""
    token = _tracked_tables.set([])
    try:
        yield _tracked_tables.get()
    finally:
        _tracked_tables.reset(token)


def materialize(
    df: DataFrame, label: str, large_rows: bool = False, **metrics: Column
) -> Stored:
    """Write ``df`` to shared storage to truncate its lineage and survive executor loss.

    ``metrics`` are sums or counts to observe during the write; a ``rows`` count is always included.
    Upstream shuffle files are released immediately. Set ``large_rows`` for megabyte-sized rows.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, label)
    metrics = {"rows": F.count(F.lit(1)), **metrics}
    observed_df = df.observe(
        observation, *[value.alias(name) for name, value in metrics.items()]
    )
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        options = _SMALL_ROW_GROUP_OPTIONS if large_rows else {}
        observed_df.write.options(**options).parquet(path, compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(literal_path(path))
    stored = Stored(
        materialized_df,
        {name: value or 0 for name, value in observation.get.items()},
        path,
    )
    _tracked_tables.get([]).append(stored)
    return stored


class LookupTable:
    """A materialized lookup table with one row per key, for joins on heavily skewed keys.

    The table is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise the input rows are salted, and each lookup row is replicated only to the salts that
    occur with its key, so neither side of either join has a hot key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], label: str) -> None:
        """Materialize ``df``, which may hold numbers, strings and structs. Keys are null-safe."""
        self._keys = list(keys)
        self._values = [name for name in df.columns if name not in keys]
        row_bytes = sum(
            _estimate_bytes(named(field.name), field.dataType) for field in df.schema
        )
        stored = materialize(df, label, bytes=F.sum(row_bytes))
        sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
        self._is_small = (
            stored.figures["bytes"] <= sql_conf.autoBroadcastJoinThreshold()
        )
        self.frame = stored.frame

    def attach(
        self,
        df: DataFrame,
        salt_columns: Sequence[str],
        on: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Join the lookup table's value columns onto ``df``.

        ``salt_columns`` should vary among rows with the same key. ``on`` names the join key
        columns of ``df`` if they differ from those of the lookup table.
        """
        keyed_df = df.withColumn("_key", _build_key_struct(on or self._keys))
        lookup_df = self.frame.select(
            _build_key_struct(self._keys).alias("_key"), *self._values
        )
        if self._is_small:
            return keyed_df.join(F.broadcast(lookup_df), "_key", how).drop("_key")
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed_df = keyed_df.withColumn(
            "_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(n_salts))
        )
        salted_lookup_df = (
            keyed_df.select("_key", "_salt").distinct().join(lookup_df, "_key")
        )
        return keyed_df.join(salted_lookup_df, ["_key", "_salt"], how).drop(
            "_key", "_salt"
        )


def bounded_sample(
    df: DataFrame, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from all of ``df``, deterministically for any partitioning."""
    id_hash = F.xxhash64(F.lit(seed), id_column)
    modulus = max(1, df.count() // (2 * size))
    return df.filter(id_hash % modulus == 0).orderBy(id_hash, *df.columns).limit(size)


def _build_key_struct(columns: Sequence[str]) -> Column:
    return F.struct(
        *[F.col(name).alias(f"part{index}") for index, name in enumerate(columns)]
    )


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 8
    return F.lit(8)
