"""Deduplicate runs of consecutive lines using winnowing (Schleimer et al., 2003).

1. Select the minimum of each window of ``min_lines`` line hashes as its fingerprint. Identical runs
   select the same line, so no duplicate is missed. Shorter windows also count if they have at least
   ``min_words`` words or span a whole document, so every long line is a fingerprint.
2. Join each fingerprint's occurrences to its first occurrence, dropping unique fingerprints.
3. Expand each remaining occurrence to the windows that selected it, using the neighbouring line
   hashes stored with it, and join each window to the first occurrence with the same window hash.
4. Merge the duplicate windows into maximal runs and remove them.

Each occurrence is compared only with the first, using salted lookups. This avoids pairwise
comparisons and skewed tasks, even when a third of the corpus shares a line or a page.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    is_group_start,
    concat_ranges,
    build_struct_array,
)
from cohortspark.llm.frames import (
    ROW_KEY_SCHEMA,
    LookupTable,
    to_keyed_texts,
    build_passthrough_schema,
    materialize,
    unpack_passthrough,
)
from cohortspark.llm.words import Texts, Units

# Unlike a heading or a short reply, a sentence of this many words rarely repeats by chance.
MIN_WORDS = 10

# ``context`` holds the line hashes of all windows that selected the fingerprint, starting at ``place``.
_POSITIONS_SCHEMA = (
    f"key {ROW_KEY_SCHEMA}, fingerprint long, place int, context array<long>, "
    "windows array<struct<shift int, width int>>"
)
_RESULT_SCHEMA = "text string, n_lines long, n_removed long, runs array<struct<first_line long, end_line long>>"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of lines from ``docs`` (doc_id, text), keeping the first occurrence.

    A duplicate run is removed if it has at least ``min_lines`` lines or ``min_words`` words. A
    document with the same lines as an earlier one has all of them removed, regardless of length.

    An occurrence is earlier if it has a smaller document id, or precedes the run in the same
    document without overlap. Lines are split on ``\\n``, trimmed and compared by hash. Blank lines
    are not counted and do not interrupt a run; those inside a removed run are also removed.

    Returns each row with the remaining ``text``, ``n_lines``, ``n_removed`` and the removed
    ``runs`` as zero-based ranges of non-blank lines. Other columns are passed through.

    A null text becomes empty. Null ids sort last, and ties on id are broken by a hash of the text.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, got {min_lines}")
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, got {min_words}")
    keyed_df = to_keyed_texts(docs)
    positions_df = keyed_df.drop("rest").mapInArrow(
        partial(_winnow, min_lines, min_words), _POSITIONS_SCHEMA
    )
    windows_df = (
        _with_first_occurrence(positions_df, ["fingerprint"], "line-fingerprints")
        .select("key", "fingerprint", "place", "context", F.inline("windows"))
        .select(
            "key",
            "fingerprint",
            (F.col("place") + F.col("shift")).alias("place"),
            "width",
            F.xxhash64(F.slice("context", F.col("shift") + 1, F.col("width"))).alias(
                "extension"
            ),
        )
    )
    is_after_first = F.col("place") >= F.col("first.place") + F.col("width")
    line_indices = F.sequence("place", F.col("place") + F.col("width") - 1)
    duplicates_df = (
        _with_first_occurrence(windows_df, ["fingerprint", "extension"], "line-windows")
        .filter((F.col("key") != F.col("first.key")) | is_after_first)
        .select("key", F.explode(line_indices).alias("place"))
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
    )
    flagged_df = keyed_df.join(duplicates_df, "key", "left")
    return unpack_passthrough(
        flagged_df.mapInArrow(
            _remove_duplicate_lines, build_passthrough_schema(keyed_df, _RESULT_SCHEMA)
        )
    )


def _with_first_occurrence(
    positions_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Keep rows whose ``keys`` occur more than once, adding the first occurrence as ``first``."""
    positions_df = materialize(positions_df, label).frame
    first_occurrences_df = (
        positions_df.groupBy(*keys)
        .agg(
            F.min(F.struct("key", "place")).alias("first"),
            F.count("*").alias("positions"),
        )
        .filter("positions > 1")
        .drop("positions")
    )
    return LookupTable(first_occurrences_df, keys, f"first-{label}").attach(
        positions_df, ["key", "place"], how="inner"
    )


def _winnow(
    min_lines: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = Texts.of(chunk["text"]).lines()
        hashes = lines.hashes()[0].view(np.int64)
        selections = np.hstack(
            [
                [
                    _select_window_minima(hashes, starts, width),
                    starts,
                    np.full_like(starts, width),
                ]
                for width, starts in _iter_windows(lines, min_lines, min_words)
            ]
        )
        min_indices, starts, widths = selections[
            :, np.argsort(selections[0], kind="stable")
        ]
        group_starts = np.flatnonzero(is_group_start(min_indices))
        group_offsets = np.append(group_starts, len(min_indices))
        context_starts = np.minimum.reduceat(starts, group_starts)
        context_sizes = (
            np.maximum.reduceat(starts + widths, group_starts) - context_starts
        )
        context = pa.ListArray.from_arrays(
            sizes_to_offsets(context_sizes),
            hashes[concat_ranges(context_starts, context_sizes)],
        )
        shifts = starts - np.repeat(context_starts, np.diff(group_offsets))
        windows = build_struct_array(
            shift=shifts.astype(np.int32), width=widths.astype(np.int32)
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(lines.owners[context_starts]),
                "fingerprint": hashes[min_indices[group_starts]],
                "place": lines.places(context_starts).astype(np.int32),
                "context": context,
                "windows": pa.ListArray.from_arrays(group_offsets, windows),
            }
        )


def _iter_windows(
    lines: Units, min_lines: int, min_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window width with the start line indices of its eligible windows."""
    words = lines.texts.words()
    word_offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words))
    for width in range(1, min_lines):
        starts = lines.window_starts(width)
        has_min_words = word_offsets[starts + width] - word_offsets[starts] >= min_words
        is_whole_doc = lines.counts[lines.owners[starts]] == width
        yield width, starts[has_min_words | is_whole_doc]
    yield min_lines, lines.window_starts(min_lines)


def _select_window_minima(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    # Break ties with the rightmost minimum so adjacent windows tend to select the same line.
    min_indices = starts
    for shift in range(1, width):
        candidates = starts + shift
        min_indices = np.where(
            hashes[candidates] <= hashes[min_indices], candidates, min_indices
        )
    return min_indices


def _remove_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        lines = texts.lines()
        duplicate_indices = lines.listed(chunk["places"])
        runs = lines.merge(duplicate_indices, duplicate_indices + 1)
        first_lines = lines.places(runs.starts)
        byte_ranges = _line_ranges_with_newline(
            Units(texts, *runs.byte_ranges()).whole_lines()
        )
        yield pa.record_batch(
            {
                "rest": chunk["rest"],
                "text": texts.without(*byte_ranges),
                "n_lines": lines.counts,
                "n_removed": runs.sizes(),
                "runs": runs.by_text(
                    first_line=first_lines,
                    end_line=first_lines + runs.ends - runs.starts,
                ),
            }
        )


def _line_ranges_with_newline(lines: Units) -> tuple[np.ndarray, np.ndarray]:
    """Return line byte ranges including the trailing newline, or the preceding one if absent."""
    offsets = lines.texts.offsets
    has_trailing_newline = lines.ends < offsets[lines.owners + 1]
    use_preceding_newline = ~has_trailing_newline & (
        lines.starts > offsets[lines.owners]
    )
    return lines.starts - use_preceding_newline, lines.ends + has_trailing_newline
