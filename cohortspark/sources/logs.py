"""Read CSV logs as raw records, from files or from the archive tables.

A log is a CSV file, or an export folder whose part files each start with a header.

Spark's CSV reader cannot split a file with multiline cells, so a huge log would run as a single
task. This module reads files as lines, which are splittable, in two passes without shuffling the
data. The first pass determines which splits start inside a quoted cell; the second assembles lines
into records (based on Ge et al., "Speculative Distributed CSV Data Parsing", 2019). If a record
spans entire splits, the first pass is repeated to fetch their text.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions import csv_lines
from cohortspark.functions.csv_cells import ends_in_quotes, extract_header, split_file
from cohortspark.functions.numbers import zero_if_null
from cohortspark.sources.exports import FORMATS
from cohortspark.sources.files import FileSystemClient, literal_path
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import materialize, create_small_df

# Broadcast threshold for headers and split metadata, enough for about 100 TB of logs.
MAX_BROADCAST_BYTES = 256 * 2**20
# A larger record would not fit in a Spark row together with its parsed cells.
MAX_RECORD_BYTES = 2**30
# A download may be truncated mid-cell. Beyond this many lines, an unclosed quote is malformed.
MAX_PARTIAL_RECORD_LINES = 50
# Maximum input size to read in wholetext mode, regardless of the configured split size.
MAX_UNSPLIT_BYTES = 16 * 2**20

_UNTERMINATED_RECORD_ERROR = "A record in %s does not end; is a quote never closed?"


@dataclass(frozen=True)
class Logs:
    """CSV logs represented as a file metadata table and a record table.

    ``files`` has ``file_id``, ``file_path`` and ``header_line``. ``records`` has ``record_id``,
    ``file_id`` and ``record_text``, which is a complete CSV record or empty for a blank line.
    Records read from files also have ``position``, a sort key for their order within the log.
    When set, ``record_count`` is the number of non-blank records and ``file_bytes`` is an upper
    bound on the size of ``files``.
    """

    files: DataFrame
    records: DataFrame
    record_count: int | None = None
    file_bytes: int | None = None

    def measured(self) -> Self:
        """Return these logs with ``file_bytes`` set, computing it if needed."""
        if self.file_bytes is not None:
            return self
        return replace(
            self, file_bytes=self.files.select(_total_bytes(self.files)).first()[0]
        )

    def join_files(self, files_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the records to a table derived from ``files``, broadcasting it if small enough."""
        is_small = self.measured().file_bytes <= MAX_BROADCAST_BYTES
        return self.records.join(
            F.broadcast(files_df) if is_small else files_df, "file_id", how
        )


def read_archived_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Read logs from the ``log_files`` and ``log_records`` tables."""
    return Logs(
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "log_records"),
    )


def find_latest_csv(spark: SparkSession, folder: str) -> str:
    """Return the most recently modified CSV log under ``folder``; ties go to the smallest path.

    Part files in an export folder are treated as a single log, identified by the folder's path.
    """
    fs = FileSystemClient(spark)
    fs.require(folder, "The log folder")
    part_pattern = re.compile(
        rf"(\.(?:{'|'.join(FORMATS)}))/part-\d[^/]*\Z", re.IGNORECASE
    )
    logs = (
        (-mtime, part_pattern.sub(r"\1", path))
        for path, mtime in fs.modified_times(folder)
    )
    latest = min((log for log in logs if log[1].lower().endswith(".csv")), default=None)
    if latest is None:
        raise FileNotFoundError(f"There is no CSV file below {folder}")
    return latest[1]


def read_logs(
    spark: SparkSession,
    paths: Sequence[str],
    folder: str | None = None,
    containing: Sequence[str] | None = None,
) -> Logs:
    """Read the logs at ``paths``, which are relative to ``folder`` if one is given.

    ``file_path`` is the path as passed in. ``containing`` is a short list of substrings; the reader
    may skip records that contain none of them. The files must not change while they are read.
    """
    fs = FileSystemClient(spark)
    locations = {path: f"{folder}/{path}" if folder else path for path in paths}
    for location in locations.values():
        fs.require(location, "The log")
    locations = {path: fs.readable(location) for path, location in locations.items()}
    log_uris = create_small_df(
        spark,
        [(path, fs.uri(location)) for path, location in locations.items()],
        "file_path string, log_uri string",
    ).withColumn("log_uri", _normalize_uri(F.col("log_uri")))

    lines = _read_lines(spark, locations.values())
    splits, metrics = _scan_splits(lines, log_uris)
    if metrics["spanned"]:
        spanned = set(
            map(tuple, splits.filter("is_spanned").select("file", "offset").collect())
        )
        splits, metrics = _scan_splits(lines, log_uris, spanned)
    if metrics["bytes"] <= MAX_BROADCAST_BYTES:
        splits = F.broadcast(splits)
        lines = _with_split_boundaries(lines, splits)
    else:
        lines = (
            _with_split_boundaries(
                lines.withColumn("line_no", F.monotonically_increasing_id()), splits
            )
            .repartition("file", "offset")
            .sortWithinPartitions("split_id", "line_no")
        )
    empty_paths = set(locations) - {path for path, _ in metrics["headers"]}
    headers = create_small_df(
        spark,
        [*metrics["headers"], *((path, "") for path in empty_paths)],
        "file_path string, header_line string",
    ).select(_file_id().alias("file_id"), "*")
    return Logs(
        headers,
        _assemble_records(lines, splits, containing),
        metrics["records"],
        metrics["bytes"],
    )


def read_headers_and_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``header_line`` and ``record_text`` as ``read_logs`` would, except for blank lines.

    Input that fits in one split has no split boundaries to resolve, so it is parsed in one pass.
    """
    fs = FileSystemClient(spark)
    hadoop_fs, hadoop_path = fs.resolve(path)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if hadoop_fs.getContentSummary(hadoop_path).getLength() > min(
        split_bytes, MAX_UNSPLIT_BYTES
    ):
        logs = read_logs(spark, [path])
        return logs.files.select("header_line"), logs.records.select("record_text")
    readable_path = literal_path(fs.readable(path))
    text_df = spark.read.text(readable_path, wholetext=True, recursiveFileLookup=True)
    file = F.col("_metadata.file_path")
    text = F.make_valid_utf8("value")
    raw = F.col("raw")
    raw_headers = text_df.select(
        file, F.explode(F.array(extract_header(text))).alias("raw")
    )
    raw_records = text_df.select(
        file, F.posexplode(split_file(text)).alias("number", "raw")
    )
    error = F.raise_error(F.format_string(_UNTERMINATED_RECORD_ERROR, "file_path"))
    is_malformed = raw.contains("\n") & _exceeds_line_limit(raw) & ends_in_quotes(raw)
    record = F.when(is_malformed, error).otherwise(_strip_carriage_return(raw))
    headers = raw_headers.select(record.alias("header_line"))
    return headers, raw_records.filter("number > 0").select(record.alias("record_text"))


def _scan_splits(
    lines: DataFrame, log_uris: DataFrame, spanned: Collection[tuple[str, int]] = ()
) -> tuple[DataFrame, dict]:
    """Return split metadata and its ``bytes``, ``records``, ``headers`` and ``spanned`` metrics."""
    splits = _assign_splits_to_logs(_describe_splits(lines, spanned), log_uris)
    observation = Observation()
    observed_splits = splits.observe(
        observation,
        _total_bytes(splits).alias("bytes"),
        zero_if_null(F.sum("records")).alias("records"),
        F.collect_set(F.struct("file_path", "header_line")).alias("headers"),
        F.count_if("is_spanned").alias("spanned"),
    )
    return materialize(observed_splits), observation.get


def _total_bytes(df: DataFrame) -> Column:
    return zero_if_null(F.sum(F.octet_length(F.concat_ws("", *df.columns))))


def _normalize_uri(uri: Column) -> Column:
    """Normalize URIs such as ``file:///a`` to ``file:/a``."""
    return F.regexp_replace(uri, r"\A([^:/]+):///", "$1:/")


def _read_lines(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    # Both passes must produce identical splits. If unset, this value depends on the number of
    # executors, which can change between passes.
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    lines = spark.read.text(
        [literal_path(path) for path in locations],
        lineSep="\n",
        recursiveFileLookup=True,
    )
    file = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    line = F.make_valid_utf8("value")
    return lines.select(file.alias("file"), offset.alias("offset"), line.alias("line"))


def _describe_splits(
    lines: DataFrame, spanned: Collection[tuple[str, int]]
) -> DataFrame:
    """Compute each split's file header, record count and record prefix ``carried`` into it.

    ``is_spanned`` is true if a record spans the entire split or the header extends into it. The
    prefix and header are complete only if ``spanned`` lists all such splits by file and offset.
    """
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)

    # A split preserves the quote state, flips it, or resets it regardless of its initial state.
    # Its initial state is therefore the state after the last reset, with all later flips applied.
    opens_quote = F.col("if_fresh.tail").isNotNull()
    stays_quoted = F.col("if_quoted.tail").isNotNull()
    last_reset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote.cast("int") - F.col("flips")),
        ignorenulls=True,
    )
    starts_quoted = (zero_if_null(last_reset.over(preceding)) + F.col("flips")) % 2 == 1
    parse_speculatively = partial(csv_lines.read_both_ways, spanned=spanned)
    splits = (
        lines.mapInArrow(parse_speculatively, csv_lines.PARSE_STATES_SCHEMA)
        .withColumn("flips", F.count_if(opens_quote & ~stays_quoted).over(preceding))
        .withColumn("quoted", starts_quoted)
        .withColumn(
            "actual",
            F.coalesce(F.when(F.col("quoted"), F.col("if_quoted")), "if_fresh"),
        )
        .select("file", "offset", "bytes", "quoted", "actual.*")
        .withColumns(
            {
                "is_last": F.lead("offset").over(file_window).isNull(),
                "tail_before": F.lag("tail").over(file_window),
                "ended_before": F.count("first").over(preceding),
            }
        )
    )

    # Group the splits that a record spans with the split in which it ends.
    span_window = Window.partitionBy("file", "ended_before").orderBy("offset")
    span_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last = F.col("is_last")
    no_record_end = F.col("first").isNull()
    ends_record = ~no_record_end | is_last
    record_prefix = F.concat_ws("", F.collect_list("tail_before").over(span_window))
    splits = splits.withColumns(
        {
            "carried": F.when(F.col("quoted") & ends_record, record_prefix),
            "spanned_bytes": F.sum(F.when(no_record_end, F.col("bytes"))).over(
                span_window
            ),
            "has_header": ends_record & (F.col("ended_before") == 0),
        }
    )

    first_record = _strip_carriage_return(
        F.concat_ws("", "carried", F.coalesce("first", "tail"))
    )
    header = F.max(F.when(F.col("has_header"), first_record)).over(
        Window.partitionBy("file")
    )
    is_truncated = is_last & F.col("tail").isNotNull()
    partial_record = F.concat_ws("", F.when(no_record_end, F.col("carried")), "tail")
    is_malformed = is_truncated & _exceeds_line_limit(partial_record)
    message = F.format_string(_UNTERMINATED_RECORD_ERROR, "file")
    check = F.when(
        is_malformed | (F.col("spanned_bytes") > MAX_RECORD_BYTES),
        F.raise_error(message),
    )
    header_count = (F.col("has_header") & (first_record != "")).cast("int")
    return splits.select(
        "file",
        check.otherwise(F.col("offset")).alias("offset"),
        header.alias("header_line"),
        *("quoted", "carried", "has_header", "is_last"),
        (F.col("filled") + is_truncated.cast("int") - header_count).alias("records"),
        (F.col("quoted") & (no_record_end | F.col("has_header"))).alias("is_spanned"),
    )


def _assign_splits_to_logs(splits: DataFrame, log_uris: DataFrame) -> DataFrame:
    """Join each split to its log, adding IDs and ``part``, its file's path within the log."""
    uri = _normalize_uri(F.col("file"))
    depths = F.sequence(F.lit(1), F.size(F.split(uri, "/")))
    uri_prefixes = F.transform(
        depths, lambda depth: F.call_function("substring_index", uri, F.lit("/"), depth)
    )
    return (
        splits.withColumn("log_uri", F.explode(uri_prefixes))
        .join(F.broadcast(log_uris), "log_uri")
        .withColumn("part", F.substr(uri, F.length("log_uri") + 1))
        # Assign IDs after the last shuffle so that they stay unique across task retries.
        .withColumns(
            {"split_id": F.monotonically_increasing_id(), "file_id": _file_id()}
        )
    )


def _file_id() -> Column:
    return F.xxhash64("file_path", "header_line")


def _with_split_boundaries(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``split_id`` and the split's boundary flags to each line."""
    boundaries = splits.select(
        "file", "offset", "split_id", "quoted", "has_header", "is_last"
    )
    error = F.raise_error(
        F.format_string("The log %s changed while it was read", "file")
    )
    return lines.join(boundaries, ["file", "offset"], "left").withColumn(
        "split_id", F.coalesce("split_id", error)
    )


def _assemble_records(
    lines: DataFrame, splits: DataFrame, containing: Sequence[str] | None
) -> DataFrame:
    """Assemble lines into records, prepending any ``carried`` prefix to a split's first record."""
    fragments = lines.select(
        "split_id", "quoted", "has_header", "is_last", "line"
    ).mapInArrow(
        partial(csv_lines.read_records, containing=containing), csv_lines.RECORDS_SCHEMA
    )
    record_text = F.coalesce(
        F.when(F.col("continues"), F.concat("carried", "text")), "text"
    )
    split = F.struct("part", "offset").alias("split")
    return fragments.join(
        splits.select("split_id", "file_id", "carried", split), "split_id"
    ).select(
        F.monotonically_increasing_id().alias("record_id"),
        "file_id",
        _strip_carriage_return(record_text).alias("record_text"),
        F.struct("split", "number").alias("position"),
    )


def _exceeds_line_limit(record: Column) -> Column:
    return F.regexp_count(record, F.lit("\n")) > MAX_PARTIAL_RECORD_LINES


def _strip_carriage_return(record: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
