"""Find identifiers in the cells of CSV logs.

A cell counts as one hit for each identifier it contains as a literal, case-sensitive substring.
Raw records are prefiltered so that only candidate matches are parsed into cells. The size of the
identifier list selects one of three strategies, all with the same result:

* a short list is inlined as literals in the query plan;
* a list that fits in task memory is matched in one pass by an Aho-Corasick automaton;
* a larger list stays a DataFrame and is joined with record substrings that pass a bitmap filter.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions.csv_cells import column_name
from cohortspark.operators.log_tables import parse_records
from cohortspark.sources.logs import Logs
from cohortspark.sources.workspace import materialize, create_small_df

# Above this many identifiers, the automaton is faster than one search per identifier.
MAX_LITERAL_IDS = 24
# Maximum total identifier length to push down to the log reader as a single regex.
MAX_PUSHDOWN_CHARACTERS = 20_000
# Size limits for building an automaton in each task. At these limits it uses about 150 MB.
MAX_LISTED_IDS = 400_000
MAX_LISTED_CHARACTERS = 4_000_000
# The substring bitmap filter uses one 64-bit word per identifier, capped at 8 MB.
MAX_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class SearchTargets:
    """The distinct, non-empty identifiers to search for. Whitespace is not trimmed.

    ``table`` holds them in ``target_id``. ``values`` also lists them if they fit in memory.
    """

    table: DataFrame
    values: Sequence[str] | None

    @classmethod
    def of(cls, spark: SparkSession, ids: DataFrame | Iterable[str | None]) -> Self:
        """Build search targets from a Python collection or a DataFrame's ``target_id`` column."""
        if isinstance(ids, str):
            ids = [ids]
        if isinstance(ids, DataFrame):
            non_empty_ids = ids.select("target_id").filter(F.col("target_id") != "")
            if not _fits_in_memory(non_empty_ids):
                # Spark can only split a skewed join key when this side is materialized.
                non_empty_ids = materialize(non_empty_ids.distinct())
                if not _fits_in_memory(non_empty_ids):
                    return cls(non_empty_ids, None)
            ids = [row.target_id for row in non_empty_ids.collect()]
        values = sorted({target for target in ids if target})
        targets_df = create_small_df(spark, zip(values), "target_id string")
        return cls(
            targets_df,
            values if sum(map(len, values)) <= MAX_LISTED_CHARACTERS else None,
        )

    @property
    def fingerprints(self) -> list[str] | None:
        """Substrings to push down to the reader, or None if the identifier list is too large.

        Every matching raw record contains at least one of them.
        """
        if self.values is None or sum(map(len, self.values)) > MAX_PUSHDOWN_CHARACTERS:
            return None
        return sorted(set(map(_longest_quote_free_substring, self.values)))


def find_matches(logs: Logs, targets: SearchTargets) -> DataFrame:
    """Return one row per parsed record and matching ``target_id``.

    ``hit_columns`` holds the positions of the cells that contain the identifier.
    """
    if targets.values is None:
        prefiltered = _prefilter_by_substring_join(logs.records, targets.table)
    elif len(targets.values) > MAX_LITERAL_IDS:
        prefiltered = _prefilter_by_automaton(logs.records, targets.values)
    else:
        prefiltered = _prefilter_by_literals(logs.records, targets.values)
    candidates = parse_records(replace(logs, records=prefiltered))
    positions = F.array_compact(
        F.transform(
            "cells", lambda cell, index: F.when(F.contains(cell, "target_id"), index)
        )
    )
    # A row filter would be pushed below the projections and parse each record a second time.
    non_empty_positions = F.filter(
        F.array(positions), lambda indices: F.size(indices) > 0
    )
    return candidates.withColumn("hit_columns", F.explode(non_empty_positions))


def count_hits(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``hits`` per identifier, event and column, plus any grouping columns in ``by``."""
    return (
        matches.withColumn("column_no", F.explode("hit_columns"))
        .withColumn("column_name", column_name("header", "column_no"))
        .groupBy(*by, "target_id", "event_name", "column_name")
        .agg(F.count("*").alias("hits"))
    )


def search(logs: Logs, targets: SearchTargets) -> DataFrame:
    """Count hits per identifier and location. An unmatched identifier gets one row with 0 hits."""
    counts = count_hits(find_matches(logs, targets))
    return targets.table.join(counts, "target_id", "left").fillna({"hits": 0})


def search_by_file(
    logs: Logs, targets: SearchTargets, file_paths: Sequence[str]
) -> DataFrame:
    """Count hits per identifier and location in each of ``file_paths``, with 0 hits if absent."""
    counts = count_hits(find_matches(logs, targets), by=["file_path"])
    paths = F.lit(sorted(set(file_paths))).cast("array<string>")
    file_targets = targets.table.select(
        F.explode(paths).alias("file_path"), "target_id"
    )
    return file_targets.join(counts, ["file_path", "target_id"], "left").fillna(
        {"hits": 0}
    )


def rank_locations(counts: DataFrame) -> DataFrame:
    """Add ``hit_rank``, which ranks each identifier's locations by descending hit count."""
    rank_window = Window.partitionBy("target_id").orderBy(
        F.desc("hits"), "event_name", "column_name"
    )
    return counts.withColumn("hit_rank", F.row_number().over(rank_window))


def get_matching_records(logs: Logs, targets: SearchTargets) -> DataFrame:
    """Return the matching raw records, with one row per record and identifier."""
    return find_matches(logs, targets).select(
        "target_id",
        "record_id",
        "file_path",
        F.size("hit_columns").alias("matched_cells"),
        F.array_min("hit_columns").alias("first_column_no"),
        "record_text",
    )


def compute_hit_totals(logs: Logs, targets: SearchTargets) -> DataFrame:
    """Count the matching cells, records and files per identifier, with zeros if unmatched."""
    totals = (
        find_matches(logs, targets)
        .groupBy("target_id")
        .agg(
            F.sum(F.size("hit_columns")).alias("hits"),
            F.count("*").alias("record_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
    return targets.table.join(totals, "target_id", "left").fillna(0)


def _fits_in_memory(targets_df: DataFrame) -> bool:
    id_count, char_count = targets_df.select(
        F.count("*"), F.sum(F.length("target_id"))
    ).first()
    return id_count <= MAX_LISTED_IDS and (char_count or 0) <= MAX_LISTED_CHARACTERS


def _longest_quote_free_substring(target: str) -> str:
    """Return a substring that a raw record must contain if one of its cells contains ``target``.

    CSV escaping only affects quotes, so the longest quote-free substring appears unchanged.
    """
    return max(target.split('"'), key=len) or '"'


def _prefilter_by_literals(records: DataFrame, values: Sequence[str]) -> DataFrame:
    def to_array_literal(texts: Iterable[str]) -> Column:
        return F.lit(list(texts)).cast("array<string>")

    fingerprint_map = F.map_from_arrays(
        to_array_literal(values),
        to_array_literal(map(_longest_quote_free_substring, values)),
    )
    return records.select(
        "*", F.explode(fingerprint_map).alias("target_id", "fingerprint")
    ).filter(F.contains("record_text", "fingerprint"))


def _prefilter_by_automaton(records: DataFrame, values: Sequence[str]) -> DataFrame:
    """Prefilter records with an Aho-Corasick automaton.

    Each batch's bytes are scanned in a single call, so Python only iterates over the matches.
    """

    @F.arrow_udf("array<string>")
    def find_candidate_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for target in values:
            fingerprint = (
                _longest_quote_free_substring(target).encode().decode("latin-1")
            )
            automaton.add_word(fingerprint, [*automaton.get(fingerprint, []), target])
        automaton.make_automaton()
        for texts in batches:
            texts = texts.fill_null("").cast(pa.binary())
            concatenated = pc.binary_join(
                pa.ListArray.from_arrays([0, len(texts)], texts), b""
            )[0]
            matches = automaton.iter(concatenated.as_py().decode("latin-1"))
            candidates = [
                (end, target) for end, target_ids in matches for target in target_ids
            ]
            record_bounds = np.append(0, np.cumsum(pc.binary_length(texts)))
            offsets = np.searchsorted([end for end, _ in candidates], record_bounds)
            yield pa.ListArray.from_arrays(
                offsets, pa.array([t for _, t in candidates], pa.string())
            )

    return records.withColumn(
        "target_id", F.explode(F.array_distinct(find_candidate_ids("record_text")))
    )


def _prefilter_by_substring_join(
    records: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Prefilter records by joining identifier fingerprints to substrings of the same lengths.

    A bitmap of the fingerprint hashes drops nearly all substrings map-side. The rest are shuffled
    with only their record's hash, which is the key for joining candidates back to the records.
    """
    # Bytes can be sliced without a scan, and in UTF-8 a byte match is also a character match.
    segments = F.split("target_id", '"')
    by_length = F.transform(
        segments, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    longest_segment = F.nullif(F.array_max(by_length)["text"], F.lit(""))
    fingerprints = targets_df.withColumn(
        "piece", F.coalesce(longest_segment, F.lit('"')).cast("binary")
    )
    id_count, lengths = fingerprints.select(
        F.count("*"), F.collect_set(F.length("piece"))
    ).first()

    content = F.col("content")
    text_hash = F.xxhash64("record_text")
    record_bytes = F.col("record_text").cast("binary")
    substrings = (
        records.select(text_hash.alias("text_hash"), record_bytes.alias("content"))
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .withColumn("last_start", F.length(content) - F.col("length") + 1)
        .filter("last_start > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(1), "last_start")))
        .select(
            "text_hash",
            F.substring(content, F.col("start"), F.col("length")).alias("piece"),
        )
        .filter(
            _build_bitmap_filter(fingerprints, min(max(id_count, 1), MAX_BITMAP_WORDS))
        )
    )
    candidates = (
        substrings.distinct()
        .join(fingerprints, "piece")
        .select("text_hash", "target_id")
    )
    return (
        records.withColumn("text_hash", text_hash)
        .join(candidates, "text_hash")
        .drop("text_hash")
    )


def _build_bitmap_filter(fingerprints: DataFrame, size: int) -> Column:
    """Build a single-hash Bloom filter predicate for the ``piece`` values in ``fingerprints``.

    The filter has no false negatives and few false positives.
    """
    hash_value = F.xxhash64("piece")
    word_index = F.pmod(F.shiftright(hash_value, 6), F.lit(size))
    bit_index = F.pmod(hash_value, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    zeroed_words = (
        fingerprints.sparkSession.range(size).toDF("word").withColumn("bits", F.lit(0))
    )
    word_masks = zeroed_words.union(fingerprints.select(word_index, mask))
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.select(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.getbit(F.get(bitmap, word_index.cast("int")), bit_index) == 1
