"""Read and write dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, which allows random access by offset. Small frames
compress poorly on their own, so they share a dictionary trained on the records. Each archive
embeds the dictionary in a leading skippable frame, making it self-contained.
"""

import hashlib
import posixpath
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.functions.columns import require_columns
from cohortspark.llm import warc_records as records
from cohortspark.llm.batches import CHUNK_BYTES, iter_chunks
from cohortspark.llm.frames import LookupTable, materialize
from cohortspark.sources.files import FileSystemClient, literal_path

SUFFIX = ".warc.zst"
# Maximum bytes of each sampled payload used for dictionary training.
SAMPLE_BYTES = 32 << 10

_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, archive string, offset long, length long, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 << 10,
    archive_bytes: int = 32 << 20,
    level: int = 6,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to ``output_dir``.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response record, and the others become
    revisit records that refer to it. The dictionary is trained on the first ``SAMPLE_BYTES`` of up
    to ``sample_records`` distinct payloads. Archives roll over once they reach ``archive_bytes``.
    ``output_dir`` must not already exist and only appears once the write is complete.

    A null html becomes an empty payload and a null url becomes ``about:blank``. When choosing the
    response, null ids sort last and ties are broken by url. Rows with the same id, url and html
    produce identical records. Empty input produces an empty directory. Other columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"], "The page table")
    fs = FileSystemClient(pages.sparkSession)
    output_dir = output_dir.rstrip("/")
    if fs.exists(output_dir):
        raise FileExistsError(f"Refusing to replace {output_dir}")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    records_df = _with_digests(records_df)
    payloads_df = _deduplicate_payloads(records_df)
    dictionary = _train_dictionary(
        _sample_responses(records_df, payloads_df, sample_records),
        date,
        dictionary_bytes,
    )
    compress = partial(_build_archives, dictionary, date, level, archive_bytes)
    marked_df = _mark_revisits(records_df, payloads_df, min_revisit_bytes)
    archives_df = marked_df.mapInArrow(compress, "archive binary")

    # Spark's text writer writes each value's bytes unchanged. Unlike writing files directly from
    # tasks, it supports any file system and commits output exactly once, even with task retries.
    with fs.draft(posixpath.dirname(output_dir) or ".") as staging_dir:
        text_df = archives_df.select(F.col("archive").cast("string"))
        text_df.write.option("maxRecordsPerFile", 1).text(
            staging_dir, "none", lineSep="\n"
        )
        part_files = [
            name
            for name, size in fs.sizes(staging_dir).items()
            if size and name[0] not in "_."
        ]
        archive_names = {
            part: f"pages-{index:06}{SUFFIX}"
            for index, part in enumerate(sorted(part_files))
        }
        fs.move_all(
            {
                f"{staging_dir}/{part}": f"{staging_dir}/{name}"
                for part, name in archive_names.items()
            }
        )
        fs.move(staging_dir, output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in ``input_dir``, returning one row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit, ``payload``
    is null and ``refers_to`` is the page id of the original response. ``archive``, ``offset`` and
    ``length`` locate the record's frame. Tasks load each archive fully into memory. A corrupt
    archive fails the job with an error that includes its path.
    """
    FileSystemClient(spark).require(input_dir, "The archive folder")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    archives_df = reader.load(literal_path(input_dir)).select("path", "content")
    return archives_df.mapInArrow(
        partial(_read_archive_batches, to_arrow_schema(schema)), schema
    )


def _with_digests(records_df: DataFrame) -> DataFrame:
    # WARC uses SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256.
    return records_df.withColumns(
        {
            "payload_bytes": F.octet_length("payload"),
            "sha1": F.unhex(F.sha1("payload")),
            "sha256": F.unhex(F.sha2("payload", 256)),
            "page": F.struct(F.isnull("page_id").alias("is_last"), "page_id", "url"),
        }
    )


def _deduplicate_payloads(records_df: DataFrame) -> DataFrame:
    """Return each distinct payload's digest, size, ``original`` page and number of ``copies``."""
    payloads_df = records_df.groupBy("sha256", "payload_bytes").agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    return materialize(payloads_df, "payloads").frame


def _mark_revisits(
    records_df: DataFrame, payloads_df: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Set ``original`` and null out the payload for each revisit record."""
    has_revisits = (F.col("copies") > 1) & (F.col("payload_bytes") >= min_revisit_bytes)
    originals_df = payloads_df.where(has_revisits).select("sha256", "original")
    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    return (
        LookupTable(originals_df, ["sha256"], "originals")
        .attach(records_df, ["page"])
        .withColumn("payload", F.when(~is_revisit, F.col("payload")))
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .drop("sha256", "page")
    )


def _sample_responses(
    records_df: DataFrame, payloads_df: DataFrame, sample_size: int
) -> list[tuple]:
    """Return (page_id, url, payload prefix) for up to ``sample_size`` distinct payloads."""
    # Taking the smallest digests gives a uniform sample, regardless of duplicates or partitioning.
    sample_keys_df = (
        payloads_df.select("sha256", F.col("original").alias("page"))
        .orderBy("sha256")
        .limit(sample_size)
    )
    prefixes_df = records_df.join(
        F.broadcast(sample_keys_df), ["sha256", "page"], "left_semi"
    ).select("sha256", "page_id", "url", F.substring("payload", 1, SAMPLE_BYTES))
    return [row[1:] for row in sorted(prefixes_df.distinct().collect())]


def _train_dictionary(samples: list[tuple], date: str, dictionary_bytes: int) -> bytes:
    # Training fails with too few samples, so always pad with header-only records.
    padding_samples = [(page_id, None, b"") for page_id in range(32)]
    training_records = []
    for page_id, url, payload in samples + padding_samples:
        page = {
            "page_id": page_id,
            "url": url,
            "payload": bytes(payload),
            "original": None,
        }
        page |= {"payload_bytes": len(payload), "sha1": hashlib.sha1(payload).digest()}
        training_records.append(records.build_page_record(page, date))
    return zstandard.train_dictionary(
        dictionary_bytes, training_records, k=1024, d=8
    ).as_bytes()


def _build_archives(
    dictionary: bytes,
    date: str,
    level: int,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive, omitting the trailing newline that the text writer appends."""
    compress = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary
    )
    dictionary_frame = (
        records.build_skippable_header(
            records.DICTIONARY_FRAME_MAGIC, len(compressed_dictionary)
        )
        + compressed_dictionary
    )
    # Wrap the trailing newline in a final skippable frame so that decoders ignore it.
    padding_header = records.build_skippable_header(records.PADDING_FRAME_MAGIC, 1)

    def build_archive_batch(frames: list[bytes]) -> pa.RecordBatch:
        content = b"".join(
            [
                dictionary_frame,
                compress(records.build_warcinfo_record(date)),
                *frames,
                padding_header,
            ]
        )
        return pa.record_batch({"archive": [content]})

    frames, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, "payload"):
        for page in chunk.to_pylist():
            frames.append(compress(records.build_page_record(page, date)))
            buffered_bytes += len(frames[-1])
            if buffered_bytes >= archive_bytes:
                yield build_archive_batch(frames)
                frames, buffered_bytes = [], 0
    if frames:
        yield build_archive_batch(frames)


def _read_archive_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, "content"):
        for archive in chunk.to_pylist():
            try:
                for offset, length, record in records.decompress_records(
                    archive["content"]
                ):
                    if row := _parse_record(record):
                        location = {
                            "archive": archive["path"],
                            "offset": offset,
                            "length": length,
                        }
                        rows.append(row | location)
                        buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (ValueError, struct.error, zstandard.ZstdError) as error:
                raise ValueError(f"{archive['path']} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_record(record: bytes) -> dict | None:
    warc_headers, body = records.split_message(record)
    if warc_headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = records.split_message(
        body[: int(warc_headers["content-length"])]
    )
    declared_digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
    row = {
        "page_id": _parse_optional_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
    }
    if row["record_type"] == "revisit":
        payload_bytes = _parse_optional_int(http_headers.get("content-length"))
        return row | {"payload_bytes": payload_bytes, "payload_digest": declared_digest}
    actual_digest = records.digest(payload)
    if len(declared_digest) == len(actual_digest) and declared_digest != actual_digest:
        raise ValueError(f"The payload of {row['url']} does not match its digest")
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
