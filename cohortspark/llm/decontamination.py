"""Find and remove benchmark passages from training documents using one FM-index per shard.

A shard is a few megabytes of the documents that one task reads. The task indexes the shard's
words, runs a backward search for all benchmark phrases, locates the occurrences and merges them
into removal spans. Words are compared exactly, not by hash, and no document is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import require_columns
from cohortspark.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    build_list_array,
    concat_ranges,
)
from cohortspark.llm.fm_index import FMIndex
from cohortspark.llm.frames import (
    ROW_KEY_SCHEMA,
    to_keyed_texts,
    build_passthrough_schema,
    materialize,
    unpack_passthrough,
)
from cohortspark.llm.words import SPANS_SCHEMA, Texts, Units

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCHES_SCHEMA = f"key {ROW_KEY_SCHEMA}, text string, n_words long, n_hit long, spans {SPANS_SCHEMA}, item_ids array<string>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    sample_rate: int = 16,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove the phrases in ``benchmark`` (item_id, text) from ``docs`` (doc_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. An item's
    phrases are its word n-grams of length ``window``; a shorter item is a single phrase. Phrases
    are matched against the original text, not the text left after removal. The benchmark is
    broadcast in blocks of about ``benchmark_block_bytes``, with one pass over the documents per
    block.

    Returns each row with the matched words removed from ``text``, plus ``n_words``, ``n_hit``, the
    removal ``spans`` and the distinct matched ``item_ids`` as sorted strings. Other columns are
    passed through.

    A null text becomes empty. An item without words matches nothing. An item with a null id still
    matches but is omitted from ``item_ids``, and duplicate ids are listed once.
    """
    require_columns(benchmark, ["item_id", "text"], "The benchmark")
    if min(window, sample_rate) < 1:
        raise ValueError("window and sample_rate must be at least 1")
    keyed_df = to_keyed_texts(docs)
    empty_match_cols = {
        "spans": F.array().cast(SPANS_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    input_df = keyed_df.withColumns(empty_match_cols)
    matches_df = None
    for phrases in _broadcast_phrase_blocks(benchmark, window, benchmark_block_bytes):
        if matches_df is not None:
            previous_matches_df = (
                matches_df.filter("n_hit > 0")
                .select("key", *empty_match_cols)
                .dropDuplicates(["key"])
            )
            input_df = keyed_df.join(
                materialize(previous_matches_df, "benchmark-hits").frame, "key", "left"
            )
        search = partial(_search_shards, phrases, shard_bytes, sample_rate)
        matches_df = input_df.mapInArrow(
            search, build_passthrough_schema(keyed_df, _MATCHES_SCHEMA)
        )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return unpack_passthrough(matches_df.withColumn("item_ids", item_ids))


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded benchmark phrases.

    Phrase ``i`` is ``codes[ends[i] - lengths[i]:ends[i]]`` and belongs to item ``items[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Texts.of(items["text"].combine_chunks()).lower().words(SEPARATORS)
        codes, vocabulary = words.encode()
        lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        ends = concat_ranges(words.first[:-1] + lengths, phrase_counts)
        item_indices = words.owners[ends - 1]
        int32_columns = (
            column.astype(np.int32)
            for column in (ends, lengths[item_indices], item_indices)
        )
        return cls(vocabulary, codes, *int32_columns, items["item_id"].combine_chunks())


def _broadcast_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        phrases = _Phrases.of(block_df.distinct().toArrow(), window)
        yield benchmark.sparkSession.sparkContext.broadcast(vars(phrases))


def _search_shards(
    phrases: Broadcast,
    shard_bytes: int,
    sample_rate: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge one benchmark block's matches into the ``spans`` and ``item_ids`` of earlier blocks."""
    for shard in iter_chunks(batches, limit=shard_bytes):
        texts = Texts.of(shard["text"])
        words = texts.lower().words(SEPARATORS)
        starts, ends, items = _find_occurrences(
            words, _Phrases(**phrases.value), sample_rate
        )

        doc_offsets = words.first[pc.list_parent_indices(shard["spans"]).to_numpy()]
        previous_spans = shard["spans"].flatten()
        merged_spans = words.merge(
            np.concatenate(
                [starts, doc_offsets + previous_spans.field("first_word").to_numpy()]
            ),
            np.concatenate(
                [ends, doc_offsets + previous_spans.field("end_word").to_numpy()]
            ),
        )
        previous_items = [
            pc.list_parent_indices(shard["item_ids"]),
            shard["item_ids"].flatten(),
        ]
        items = pa.concat_tables(
            [items, pa.table(previous_items, schema=items.schema)]
        ).sort_by("row")
        item_ids = items["item_id"].combine_chunks()
        yield pa.record_batch(
            {
                "rest": shard["rest"],
                "key": shard["key"],
                "text": texts.without(*merged_spans.byte_ranges()),
                "n_words": words.counts,
                "n_hit": merged_spans.sizes(),
                "spans": merged_spans.spans(),
                "item_ids": build_list_array(
                    items["row"].to_numpy(), item_ids, len(texts)
                ),
            }
        )


def _find_occurrences(
    words: Units, phrases: _Phrases, sample_rate: int
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the word ranges of phrase matches in a shard and the matching (row, item_id) pairs."""
    codes, vocabulary = words.encode()
    # End each document with a unique sentinel so matches cannot cross document boundaries.
    row_indices = np.arange(len(words.texts))
    index = FMIndex(
        np.insert(codes, words.first[1:], len(vocabulary) + row_indices), sample_rate
    )
    shard_code_lookup = (
        pc.index_in(phrases.vocabulary, vocabulary).fill_null(-1).to_numpy()
    )
    low, high = index.search(
        shard_code_lookup[phrases.codes], phrases.ends, phrases.lengths
    )

    # Deduplicate matches so a phrase shared by several items is located only once.
    matched_phrases = np.flatnonzero(low < high)
    matches = np.stack(
        [low[matched_phrases], high[matched_phrases], phrases.lengths[matched_phrases]]
    )
    (low, high, lengths), phrase_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_ids = np.repeat(np.arange(len(low)), high - low)
    positions = index.locate(concat_ranges(low, high - low))
    occurrence_rows = np.searchsorted(words.first[1:] + row_indices, positions)
    starts = positions - occurrence_rows

    match_rows = _distinct_rows(match=match_ids, row=occurrence_rows)
    match_items = _distinct_rows(
        match=phrase_to_match,
        item_id=phrases.item_ids.take(phrases.items[matched_phrases]),
    )
    items = match_rows.join(match_items, "match", join_type="inner", use_threads=False)
    return starts, starts + lengths[match_ids], items.select(["row", "item_id"])


def _distinct_rows(**columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
