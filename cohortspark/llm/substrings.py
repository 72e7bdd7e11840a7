"""Remove duplicate substrings of at least ``window`` words, using fixed-size blocks as anchors.

1. Split each text into non-overlapping blocks of half a window, so that every window contains a
   complete block. These blocks form the index.
2. Probe the index with every block-length word n-gram. A probe is a four-byte hash and needs no
   position, because each copy of a duplicate contains a block that the other copy matches.
3. Extend each matched block left and right to all windows that contain it. Duplicate extensions
   are merged into maximal spans, which are removed.

Probes and extensions are packed into one row per text chunk and hash bucket for the shuffle.
Duplicates within a chunk are resolved map-side and send a single representative to their hash
bucket, so frequent passages cannot cause skew. Pairs of occurrences are never enumerated.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import (
    iter_chunks,
    is_group_start,
    concat_ranges,
    build_struct_array,
)
from cohortspark.llm.frames import (
    ROW_KEY_SCHEMA,
    to_keyed_texts,
    build_passthrough_schema,
    materialize,
    unpack_passthrough,
)
from cohortspark.llm.words import SPANS_SCHEMA, Texts, Units, window_hashes

_POSITION_DTYPE = np.dtype([("id", "i8"), ("tag", "i8"), ("place", "i4")])
# ``settled`` marks entries that the emitting task has already identified as duplicates.
_BLOCK_DTYPE = np.dtype([("hash", "u4"), ("settled", "?"), *_POSITION_DTYPE.descr])
_EXTENSION_DTYPE = np.dtype([("check", "u8"), *_BLOCK_DTYPE.descr])
_PACKED_SCHEMA = "bucket long, is_probe boolean, pack binary"
# Maximum duplicate windows cached per task, to avoid resending a representative for every chunk.
_CACHE_SIZE = 50_000


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Remove every duplicated sequence of ``window`` words from ``docs`` (doc_id, text).

    Words are split on ASCII whitespace and are not normalized. Windows are compared by a hash of
    over 96 bits. All occurrences are removed, including the first, and duplicates within the same
    document count. The index has one bucket per ``bucket_bytes`` of text to bound task memory.

    Returns each row with the deduplicated ``text``, ``n_words``, ``n_removed`` and the maximal
    duplicate ``spans``. Other columns are passed through.

    Null text becomes an empty string, and text shorter than the window is unchanged. Duplicate
    rows match each other like any other copies.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    block = (window + 1) // 2
    keyed_df = to_keyed_texts(docs)
    total_bytes = keyed_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(total_bytes // bucket_bytes + 1, shuffle_partitions)

    index_df = _build_packed_entries(
        keyed_df.drop("rest"), partial(_emit_blocks_and_probes, block, buckets)
    )
    anchors_df = materialize(
        _select_runs(index_df, _find_matched_blocks, buckets), "anchors"
    ).frame
    # Repartition by the join key once so that both joins reuse the same shuffle.
    texts_df = keyed_df.repartition("key")
    extensions_df = _build_packed_entries(
        texts_df.join(anchors_df, "key"),
        partial(_emit_extensions, block, window, buckets),
    )
    duplicates_df = _select_runs(extensions_df, _find_duplicate_extensions, buckets)
    schema = build_passthrough_schema(
        keyed_df, f"text string, n_words long, n_removed long, spans {SPANS_SCHEMA}"
    )
    return unpack_passthrough(
        texts_df.join(duplicates_df, "key", "left").mapInArrow(
            partial(_remove_duplicate_spans, window), schema
        )
    )


def _build_packed_entries(texts_df: DataFrame, pack_chunks: Callable) -> DataFrame:
    """Pack entries per chunk. Output depends on chunking, so sort to keep retries deterministic."""
    return texts_df.sortWithinPartitions("key").mapInArrow(pack_chunks, _PACKED_SCHEMA)


def _select_runs(
    packed_df: DataFrame, select_entries: Callable[[pa.Table], np.ndarray], buckets: int
) -> DataFrame:
    """Apply ``select_entries`` to each hash bucket and group the selected positions by document.

    Consecutive positions are collapsed into runs from ``firsts`` to ``ends`` (exclusive).
    """

    def pack_selected_positions(bucket: pa.Table) -> pa.Table:
        positions = select_entries(bucket)[list(_POSITION_DTYPE.names)].astype(
            _POSITION_DTYPE
        )
        return pa.Table.from_batches(
            [_pack_entries(positions, positions["tag"].view("u8"), buckets)]
        )

    by_document = (
        packed_df.groupBy("bucket")
        .applyInArrow(pack_selected_positions, _PACKED_SCHEMA)
        .groupBy("bucket")
    )
    return by_document.applyInArrow(
        _positions_to_runs, f"key {ROW_KEY_SCHEMA}, firsts array<int>, ends array<int>"
    )


def _positions_to_runs(bucket: pa.Table) -> pa.Table:
    entries = _unpack_entries(bucket, _POSITION_DTYPE)
    order = np.lexsort([entries["place"], entries["tag"], entries["id"]])
    ids, tags, positions = (entries[field][order] for field in _POSITION_DTYPE.names)
    is_doc_start = is_group_start(ids, tags)
    is_run_start = is_doc_start | (np.diff(positions, prepend=0) > 1)
    offsets = np.append(np.flatnonzero(is_doc_start[is_run_start]), is_run_start.sum())
    return pa.table(
        {
            "key": build_struct_array(id=ids[is_doc_start], tag=tags[is_doc_start]),
            "firsts": pa.ListArray.from_arrays(offsets, positions[is_run_start]),
            "ends": pa.ListArray.from_arrays(
                offsets, positions[np.roll(is_run_start, -1)] + 1
            ),
        }
    )


def _emit_blocks_and_probes(
    block: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).words()
        hashes = window_hashes(words.hashes()[0], block)
        starts = words.window_starts(block)
        probes, counts = np.unique(hashes[starts], return_counts=True)
        yield _pack_entries(probes.astype(np.uint32), probes, buckets)

        starts = starts[words.places(starts) % block == 0]
        blocks = _build_entries(_BLOCK_DTYPE, chunk, words, starts)
        hashes = hashes[starts]
        blocks["hash"] = hashes
        blocks["settled"] = counts[np.searchsorted(probes, hashes)] > 1
        yield _pack_entries(
            blocks,
            np.where(blocks["settled"], blocks["tag"].view("u8"), hashes),
            buckets,
        )


def _find_matched_blocks(bucket: pa.Table) -> np.ndarray:
    """Return the blocks matched by a probe other than their own."""
    blocks = _unpack_entries(bucket, _BLOCK_DTYPE)
    probes = np.sort(_unpack_entries(bucket, np.uint32, is_probe=True))
    duplicate_hashes = probes[~is_group_start(probes)]
    return blocks[blocks["settled"] | np.isin(blocks["hash"], duplicate_hashes)]


def _emit_extensions(
    block: int, window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_hashes = np.empty((2, 0), np.uint64)
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).words()
        run_starts = words.listed(chunk["firsts"])
        run_ends = words.listed(chunk["ends"])
        candidate_ranges = words.merge(
            run_starts - np.minimum(words.places(run_starts), window - block), run_ends
        )
        starts = concat_ranges(
            candidate_ranges.starts, candidate_ranges.ends - candidate_ranges.starts
        )
        starts = starts[starts + window <= words.first[words.owners[starts] + 1]]
        hashes, check_hashes = (
            window_hashes(word_hashes, window)[starts] for word_hashes in words.hashes()
        )

        n_cached, combined_hashes = cached_hashes.shape[1], np.hstack(
            [cached_hashes, [hashes, check_hashes]]
        )
        is_first, is_duplicate = (
            flags[n_cached:] for flags in _flag_first_and_duplicate(*combined_hashes)
        )
        cached_hashes = combined_hashes[
            :, np.r_[np.ones(n_cached, bool), is_first & is_duplicate]
        ][:, -_CACHE_SIZE:]

        extensions = _build_entries(_EXTENSION_DTYPE, chunk, words, starts)
        extensions["settled"] = is_duplicate
        extensions["hash"], extensions["check"] = (
            hashes * is_first,
            check_hashes * is_first,
        )
        yield _pack_entries(
            extensions,
            np.where(is_first, hashes, extensions["tag"].view("u8")),
            buckets,
        )


def _find_duplicate_extensions(bucket: pa.Table) -> np.ndarray:
    """Return the extensions that occur more than once."""
    extensions = _unpack_entries(bucket, _EXTENSION_DTYPE)
    _, is_duplicate = _flag_first_and_duplicate(extensions["hash"], extensions["check"])
    return extensions[is_duplicate | extensions["settled"]]


def _remove_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).words()
        run_starts = words.listed(chunk["firsts"])
        run_ends = words.listed(chunk["ends"])
        duplicate_spans = words.merge(run_starts, run_ends - 1 + window)
        yield pa.record_batch(
            {
                "rest": chunk["rest"],
                "text": words.texts.without(*duplicate_spans.byte_ranges()),
                "n_words": words.counts,
                "n_removed": duplicate_spans.sizes(),
                "spans": duplicate_spans.spans(),
            }
        )


def _flag_first_and_duplicate(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each row and for all rows that have a duplicate."""
    order = np.lexsort(columns)
    is_start = is_group_start(*(column[order] for column in columns))
    is_first, is_duplicate = np.empty((2, len(order)), bool)
    is_first[order], is_duplicate[order] = is_start, ~(is_start & np.roll(is_start, -1))
    return is_first, is_duplicate


def _build_entries(
    dtype: np.dtype, chunk: pa.RecordBatch, words: Units, starts: np.ndarray
) -> np.ndarray:
    entries = np.zeros(len(starts), dtype)
    for field in ("id", "tag"):
        entries[field] = chunk["key"].field(field).to_numpy()[words.owners[starts]]
    entries["place"] = words.places(starts)
    return entries


def _pack_entries(
    entries: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, using the upper 32 bits of ``partition_keys``."""
    bucket_ids = ((partition_keys >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    bucket_starts = np.flatnonzero(is_group_start(bucket_ids))
    offsets = (np.append(bucket_starts, len(order)) * entries.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(entries.take(order).view(np.uint8)),
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int64),
            "is_probe": np.full(len(bucket_starts), entries.dtype == np.uint32),
            "pack": pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers),
        }
    )


def _unpack_entries(
    bucket: pa.Table, dtype: np.dtype, is_probe: bool = False
) -> np.ndarray:
    packed_entries = bucket["pack"].filter(bucket["is_probe"].to_numpy() == is_probe)
    return np.frombuffer(Texts.of(packed_entries.combine_chunks()).data, dtype)
