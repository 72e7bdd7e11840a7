"""Text quality filters based on tokeniser fertility, measured with public vocabularies.

Symbol-heavy and all-caps text splits into short tokens, mojibake produces byte-fallback tokens,
and keyword lists or repetitive generated text have low token entropy. Typical values vary by
language, so thresholds are derived from the corpus medians for each language and script.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import require_columns
from cohortspark.llm.batches import WordCache, iter_chunks, is_group_start
from cohortspark.llm.frames import ROW_KEY_SCHEMA, LookupTable, row_key, materialize
from cohortspark.llm.vocabularies import (
    WordEncoder,
    broadcast_vocabulary,
    get_word_encoder_loader,
)
from cohortspark.llm.words import WHITE_SPACE, Texts, Units, splitmix64, window_hashes

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

# Accepted (lower, upper) bounds for each metric, as a function of its median.
BANDS: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "chars_per_token": lambda median: (0.72 * median, 2.5 * median),
    "fallback_share": lambda median: (F.lit(0.0), 1.5 * median + 0.1),
    "entropy_ratio": lambda median: (0.92 * median, 1.5 * median),
}

# Entropy grows with text length and then plateaus. The baseline entropy for n tokens models this
# as log2(1 / (1 / n + 1 / ENTROPY_PLATEAU)).
ENTROPY_PLATEAU = 200

# Fixed limits per script, used when the corpus has too few documents to derive bounds:
# (minimum characters per token, maximum share of byte-fallback tokens).
SCRIPT_LIMITS = {
    "Other": (0.25, 1.0),
    "Latin": (1.4, 0.3),
    "Cyrillic": (1.1, 0.3),
    "Greek": (0.7, 0.3),
    "Arabic": (0.7, 0.4),
    "Hebrew": (0.7, 0.4),
    "Devanagari": (0.4, 0.9),
    "Thai": (0.4, 0.9),
    "Hangul": (0.4, 0.9),
    "Han": (0.4, 0.9),
    "Hiragana": (0.4, 0.9),
    "Katakana": (0.4, 0.9),
}
MAX_CHARS_PER_TOKEN = 8.0
ENTROPY_RATIO_LIMITS = (0.75, 1.6)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "entropy", "entropy_ratio")


def assess_quality(
    docs: DataFrame, vocabularies: Mapping[str, str], min_documents: int = 30
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of ``docs`` (doc_id, text, lang).

    ``vocabularies`` maps short names to ``.model`` or ``.tiktoken`` files. Words are split on
    ASCII whitespace and tokenised individually, so layout has no effect. Output columns:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words in 8-word windows that repeat within the text);
    * ``base_failed``: the text has fewer than 20 words, or over 30% of them are repeated;
    * ``kept``: the base rules pass and no metric is out of bounds (``reasons`` lists any that are);
    * ``script``, and for each vocabulary ``chars_per_token``, ``fallback_share``, the token
      ``entropy`` in bits, and ``entropy_ratio`` (entropy divided by a length-dependent baseline).

    Bounds are derived from the distinct texts that pass the base rules, grouped by language and
    script. Groups smaller than ``min_documents`` fall back to the script, then to ``SCRIPT_LIMITS``.

    A null text has no words and null metrics, and fails. A null language uses its script's bounds.
    Bounds are inclusive. Other input columns are ignored.
    """
    return _apply_quality_rules(docs, vocabularies, min_documents).drop("key")


def drop_low_quality(
    docs: DataFrame, vocabularies: Mapping[str, str], min_documents: int = 30
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged."""
    rejected_keys = (
        _apply_quality_rules(docs, vocabularies, min_documents)
        .filter("NOT kept")
        .select("key")
    )
    keyed_df = docs.select(row_key("lang").alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(
        materialize(rejected_keys, "rejected").frame, "key", "left_anti"
    ).select("row.*")


def _apply_quality_rules(
    docs: DataFrame, vocabularies: Mapping[str, str], min_documents: int
) -> DataFrame:
    metrics_df = materialize(_compute_metrics(docs, vocabularies), "fertility").frame
    metric_by_column = {
        f"{name}_{metric}": metric for name in vocabularies for metric in BANDS
    }
    medians = LookupTable(
        _compute_medians(metrics_df, list(metric_by_column), min_documents),
        ["script", "lang"],
        "bands",
    )
    df = medians.attach(metrics_df, ["key"]).withColumnRenamed("medians", "own_medians")
    df = df.withColumn("any_lang", F.lit(None).cast("string"))
    df = medians.attach(df, ["key"], on=["script", "any_lang"])

    def flag_outlier(column: str, metric: str) -> Column:
        fitted_bounds = BANDS[metric](F.coalesce("own_medians", "medians")[column])
        lower, upper = map(F.coalesce, fitted_bounds, _get_fixed_bounds(metric))
        return F.when(~F.col(column).between(lower, upper), column)

    reasons = F.array_compact(
        F.array(*[flag_outlier(*item) for item in metric_by_column.items()])
    )
    passes_rules = ~F.col("base_failed") & (F.size("reasons") == 0)
    metric_columns = [
        f"{name}_{metric}" for name in vocabularies for metric in _METRIC_COLUMNS
    ]
    return df.withColumn("reasons", reasons).select(
        "key",
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "reasons",
        "script",
        *metric_columns,
    )


def _compute_medians(
    metrics_df: DataFrame, columns: list[str], min_documents: int
) -> DataFrame:
    """Compute medians per language and script, plus script-level medians with a null language.

    Spark computes a median from counts of distinct values, partially aggregated before the shuffle.
    Rounding limits the cardinality to a few thousand, regardless of the number of documents.
    """
    rounded_columns = [F.round(column, 3).alias(column) for column in columns]
    valid_df = metrics_df.filter("NOT base_failed").select(
        "text_hash", "script", "lang", *rounded_columns
    )
    lang_groups = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    medians = F.struct(*[F.median(column).alias(column) for column in columns])
    return (
        valid_df.distinct()
        .withColumn("lang", lang_groups)
        .groupBy("script", "lang")
        .agg(medians.alias("medians"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _get_fixed_bounds(metric: str) -> tuple[Column, Column]:
    entries = [
        F.lit(item)
        for script, bounds in SCRIPT_LIMITS.items()
        for item in (script, list(bounds))
    ]
    limits = F.create_map(*entries)[F.col("script")]
    return {
        "chars_per_token": (limits[0], F.lit(MAX_CHARS_PER_TOKEN)),
        "fallback_share": (F.lit(0.0), limits[1]),
        "entropy_ratio": tuple(map(F.lit, ENTROPY_RATIO_LIMITS)),
    }[metric]


def _compute_metrics(docs: DataFrame, vocabularies: Mapping[str, str]) -> DataFrame:
    require_columns(docs, ["doc_id", "text", "lang"], "The document table")
    if not vocabularies:
        raise ValueError("At least one vocabulary is needed")
    files = {
        name: (
            get_word_encoder_loader(path),
            broadcast_vocabulary(docs.sparkSession, path),
        )
        for name, path in vocabularies.items()
    }
    texts_df = docs.select(
        row_key("lang").alias("key"),
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("string"),
    )
    fields = [
        f"key {ROW_KEY_SCHEMA}, doc_id long, lang string, text_hash long, script string"
    ]
    fields += [f"{column} long" for column in _COUNT_COLUMNS]
    fields += [
        f"{name}_{metric} double" for name in vocabularies for metric in _METRIC_COLUMNS
    ]
    metrics_df = texts_df.mapInArrow(
        partial(_compute_chunk_metrics, files, _build_script_table()), ", ".join(fields)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_chunk_metrics(
    files: Mapping[str, tuple[Callable[[bytes], WordEncoder], Broadcast]],
    script_table: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoders = {}
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).words()
        word_codes, distinct_words = words.encode()
        columns = {name: chunk[name] for name in chunk.column_names if name != "text"}
        columns["script"] = _detect_dominant_scripts(words.texts, script_table)
        columns |= _compute_base_counts(words, word_codes)
        for name, (load_encoder, vocab_broadcast) in files.items():
            if name not in encoders:
                encoder = load_encoder(vocab_broadcast.value)
                encoders[name] = (
                    WordCache(encoder.encode, pa.list_(pa.int32())),
                    encoder.is_fallback,
                )
            encode_words, is_fallback = encoders[name]
            tokens = encode_words(distinct_words).take(word_codes)
            metrics = _compute_fertility(
                words, tokens, is_fallback, columns["word_chars"]
            )
            for metric, values in zip(_METRIC_COLUMNS, metrics):
                columns[f"{name}_{metric}"] = pa.array(values, mask=words.counts == 0)
        yield pa.record_batch(columns)


def _compute_base_counts(words: Units, word_codes: np.ndarray) -> dict[str, np.ndarray]:
    texts = words.texts
    excluded_bytes = texts.count(WHITE_SPACE + bytes(range(0x80, 0xC0)))

    lines = texts.lines().whole_lines()
    line_codes, distinct_lines = lines.encode()
    stride = max(len(distinct_lines), 1)
    distinct_line_rows = np.unique(lines.owners * stride + line_codes) // stride
    n_dup_lines = lines.counts - np.bincount(distinct_line_rows, minlength=len(texts))

    # Include the row index in each word's hash so that windows only match within the same text.
    word_hashes = splitmix64((words.owners << 32 | word_codes).view(np.uint64))
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = window_hashes(word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(ngram_hashes)
    is_first = is_group_start(ngram_hashes[order])
    repeat_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    n_repeat_words = words.merge(repeat_starts, repeat_starts + REPEAT_WINDOW).sizes()

    word_chars = np.diff(texts.offsets) - excluded_bytes
    counts = words.counts, word_chars, texts.count(SYMBOLS), n_dup_lines, n_repeat_words
    return dict(zip(_COUNT_COLUMNS, counts))


def _compute_fertility(
    words: Units, tokens: pa.ListArray, is_fallback: np.ndarray, word_chars: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the ``_METRIC_COLUMNS`` values for each text from its per-word token ids."""
    rows = np.repeat(words.owners, tokens.value_lengths().to_numpy())
    row_token_keys = rows * len(is_fallback) + tokens.flatten().to_numpy()
    row_token_keys, counts = np.unique(row_token_keys, return_counts=True)
    rows, token_ids = np.divmod(row_token_keys, len(is_fallback))
    sum_by_row = partial(np.bincount, rows, minlength=len(words.texts))

    n_tokens = np.maximum(sum_by_row(counts), 1)
    probabilities = counts / n_tokens[rows]
    entropy = sum_by_row(-probabilities * np.log2(probabilities)).astype(float)
    entropy_ratio = entropy / -np.log2(
        1 / np.maximum(n_tokens, 2) + 1 / ENTROPY_PLATEAU
    )
    return (
        word_chars / n_tokens,
        sum_by_row(counts * is_fallback[token_ids]) / n_tokens,
        entropy,
        entropy_ratio,
    )


def _build_script_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its script index, or -1 for non-letters."""
    letters = np.array(
        [code_point for code_point in range(0x10000) if chr(code_point).isalpha()]
    )
    characters = pa.array(map(chr, letters))
    table = np.full(0x10000, -1, np.int8)
    table[letters] = 0
    for script_index, script in list(enumerate(SCRIPT_LIMITS))[1:]:
        in_script = pc.match_substring_regex(characters, rf"\p{{{script}}}")
        table[letters[in_script.to_numpy(zero_copy_only=False)]] = script_index
    return table


def _detect_dominant_scripts(texts: Texts, script_table: np.ndarray) -> pa.Array:
    """Return the script with the most letters per text. Ties follow ``SCRIPT_LIMITS`` order."""
    dominant_indices = []
    for start, end in zip(texts.offsets, texts.offsets[1:]):
        utf32_bytes = texts.data[start:end].decode(errors="replace").encode("utf-32-le")
        script_indices = script_table.take(
            np.frombuffer(utf32_bytes, np.uint32), mode="clip"
        )
        dominant_indices.append(
            np.bincount(script_indices + 1, minlength=2)[1:].argmax()
        )
    return pa.array(SCRIPT_LIMITS.keys()).take(dominant_indices)
