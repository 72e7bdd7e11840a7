"""Count tokens per document without materializing its token ids.

A tokenizer splits text into pre-tokens, then splits each pre-token into pieces independently of
its context. Piece counts are therefore computed once per distinct pre-token in the corpus, joined
to the per-document pre-token frequencies, and summed.

The join is split in two to avoid skew. The most frequent pre-tokens, up to a size limit, are
broadcast and summed map-side. The rest go through a shuffle join, which then has no hot keys.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import require_columns
from cohortspark.llm.batches import WordCache, iter_chunks
from cohortspark.llm.frames import materialize
from cohortspark.llm.pre_tokens import PreTokenizer, get_pre_tokenizer_class
from cohortspark.llm.vocabularies import broadcast_vocabulary

# One row per chunk of documents. ``frequencies`` is a sparse document-term matrix over
# ``pre_tokens``, and ``holders`` is each pre-token's document frequency within the chunk.
_CHUNKS_SCHEMA = (
    "doc_ids array<long>, n_bytes array<long>, pre_tokens array<string>, holders array<int>, "
    "frequencies binary"
)
# Each row is a document's subtotal for common pre-tokens, or one rare pre-token and its frequency.
_TERMS_SCHEMA = (
    "chunk long, row long, doc_id long, n_bytes long, pre_token string, amount long"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (doc_id, text).

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file, a ``sentencepiece`` ``.model`` file or
    a ``.tiktoken`` rank file. Counts match the library's output without added tokens, truncation
    or padding. A special token in the text counts as one token for a ``.json`` file and as ordinary
    text otherwise. At most ``max_broadcast_bytes`` of pre-tokens are broadcast; this limit does
    not affect the counts.

    Null text counts as 0. Rows with null or duplicate ids are counted separately, and other columns
    are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "The document table")
    spark = docs.sparkSession
    tokenizer_cls = get_pre_tokenizer_class(tokenizer_path)
    vocabulary_broadcast = broadcast_vocabulary(spark, tokenizer_path)

    def load_tokenizer() -> PreTokenizer:
        return tokenizer_cls(vocabulary_broadcast.value)

    load_tokenizer().require_independent_words()
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequencies_df = texts_df.mapInArrow(
        partial(_count_pre_token_frequencies, load_tokenizer), _CHUNKS_SCHEMA
    )
    chunks_df = frequencies_df.withColumn("chunk", F.monotonically_increasing_id())
    chunks_table = materialize(chunks_df, "pre-tokens", large_rows=True)
    piece_counts_df = materialize(
        chunks_table.frame.select(F.inline(F.arrays_zip("pre_tokens", "holders")))
        .groupBy(F.col("pre_tokens").alias("pre_token"))
        .agg(F.floor(4 * F.log2(F.sum("holders"))).alias("commonness"))
        .mapInArrow(
            partial(_count_pieces, load_tokenizer),
            "pre_token string, commonness long, pieces long",
        ),
        "piece-counts",
    ).frame

    is_common = F.col("commonness") > _find_rare_threshold(
        piece_counts_df, max_broadcast_bytes
    )
    common_lookup = (
        piece_counts_df.filter(is_common)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )
    emit_terms = partial(_emit_count_terms, spark.sparkContext.broadcast(common_lookup))
    terms_df = chunks_table.frame.drop("holders").mapInArrow(emit_terms, _TERMS_SCHEMA)
    # Subtotal rows have a null pre-token and never match. Salt their join key to avoid skew.
    salt = F.nvl2("pre_token", F.lit(0), F.hash("chunk", "row")).alias("salt")
    unsalted_key = F.struct("pre_token", F.lit(0).alias("salt")).alias("term")
    return (
        terms_df.withColumn("term", F.struct("pre_token", salt))
        .join(
            piece_counts_df.filter(~is_common).select(unsalted_key, "pieces"),
            "term",
            "left",
        )
        .groupBy("chunk", "row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("amount") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
        )
        .drop("chunk", "row")
    )


def _find_rare_threshold(piece_counts_df: DataFrame, budget_bytes: int) -> int:
    """Return the lowest ``commonness`` above which all pre-tokens fit in ``budget_bytes``."""
    level_sizes = (
        piece_counts_df.groupBy("commonness")
        .agg(F.sum(F.octet_length("pre_token") + 12))
        .collect()
    )
    for frequency_level, size in sorted(level_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return frequency_level
    return -1


def _count_pre_token_frequencies(
    load: Callable[[], PreTokenizer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    pre_tokenize = tokenizer.pre_tokens
    pre_token_cache = WordCache(
        lambda words: list(map(pre_tokenize, words)), pa.list_(pa.string())
    )
    for chunk in iter_chunks(batches):
        words = tokenizer.words(chunk["text"])
        word_codes, distinct_words = words.encode()
        pre_tokens_by_word = pre_token_cache(distinct_words)
        encoded = pre_tokens_by_word.flatten().dictionary_encode()
        col_indices = pa.ListArray.from_arrays(
            pre_tokens_by_word.offsets, encoded.indices
        ).take(word_codes)
        n_cols = max(len(encoded.dictionary), 1)
        row_indices = np.repeat(words.owners, col_indices.value_lengths().to_numpy())
        flat_indices, counts = np.unique(
            row_indices * n_cols + col_indices.flatten().to_numpy(), return_counts=True
        )
        list_values = {
            "doc_ids": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).fill_null(0).cast(pa.int64()),
            "pre_tokens": encoded.dictionary,
            "holders": np.bincount(flat_indices % n_cols).astype(np.int32),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_values.items()
        }
        yield pa.record_batch(
            {**columns, "frequencies": [_pack_matrix(flat_indices, counts)]}
        )


def _pack_matrix(flat_indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize delta-encoded indices and their counts, byte-shuffled to improve compression."""
    values = np.concatenate([np.diff(flat_indices, prepend=0), counts])
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    return (
        bytes([values.itemsize])
        + values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    )


def _unpack_matrix(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(packed, np.uint8)[1:].reshape(packed[0], -1)
    deltas, counts = np.frombuffer(byte_planes.T.tobytes(), f"u{packed[0]}").reshape(
        2, -1
    )
    return np.cumsum(deltas, dtype=np.int64), counts.astype(np.int64)


def _count_pieces(
    load: Callable[[], PreTokenizer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_piece_count = None
    for batch in batches:
        get_piece_count = get_piece_count or load().pieces
        counts = np.fromiter(
            map(get_piece_count, batch["pre_token"].to_numpy(False)), np.int64
        )
        yield batch.append_column("pieces", pa.array(counts))


def _emit_count_terms(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common_pre_tokens, common_piece_counts = (
        column.combine_chunks() for column in common.value.columns
    )
    for batch in batches:
        for chunk in batch.to_struct_array():
            doc_ids = chunk["doc_ids"].values
            pre_tokens = chunk["pre_tokens"].values
            flat_indices, counts = _unpack_matrix(chunk["frequencies"].as_py())
            row_indices, col_indices = np.divmod(flat_indices, max(len(pre_tokens), 1))
            common_indices = pc.index_in(common_pre_tokens, pre_tokens)
            piece_counts = np.full(len(pre_tokens), -1)
            piece_counts[common_indices.drop_null()] = common_piece_counts.filter(
                common_indices.is_valid()
            )
            pieces_per_entry = piece_counts[col_indices]
            is_rare = pieces_per_entry < 0
            subtotals = np.bincount(
                row_indices, counts * pieces_per_entry * ~is_rare, len(doc_ids)
            ).astype(np.int64)

            null_padding = pa.nulls(is_rare.sum(), pa.int64())
            null_pre_tokens = pa.nulls(len(subtotals), pre_tokens.type)
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(
                        chunk["chunk"], len(subtotals) + len(null_padding)
                    ),
                    "row": np.concatenate(
                        [np.arange(len(subtotals)), row_indices[is_rare]]
                    ),
                    "doc_id": pa.concat_arrays([doc_ids, null_padding]),
                    "n_bytes": pa.concat_arrays(
                        [chunk["n_bytes"].values, null_padding]
                    ),
                    "pre_token": pa.concat_arrays(
                        [null_pre_tokens, pre_tokens.take(col_indices[is_rare])]
                    ),
                    "amount": np.concatenate([subtotals, counts[is_rare]]),
                }
            )
