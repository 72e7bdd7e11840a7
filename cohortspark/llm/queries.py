"""Jobs that run the corpus operators on the tables in a data directory, with production settings."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (
    credentials,
    decontamination,
    defaults,
    fertility,
    line_runs,
    main_text,
    mixing,
    simhash,
    substrings,
    token_counts,
    warc,
)
from cohortspark.llm.vocabularies import resolve_vocabulary_path
from cohortspark.llm.words import WHITE_SPACE_PATTERN
from cohortspark.sources.files import FileSystemClient
from cohortspark.sources.tables import read_raw_table
from cohortspark.sources.workspace import new_scratch_path


def quality_rules(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality filter result."""
    docs = read_raw_table(spark, data_dir, "documents")
    assessed = fertility.assess_quality(
        docs, defaults.get_fertility_vocabulary_paths(tokenizer_dir)
    )
    return assessed.withColumn("reasons", F.array_join("reasons", ","))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_raw_table(spark, data_dir, "pages")
    articles = main_text.extract_main_text(pages, main_text.train_on_layouts(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def secret_scan(spark: SparkSession, data_dir: str, *, reach: int = 300) -> DataFrame:
    """Report the secrets and partial credentials in each document as kind:start:end spans.

    The span of an assignment runs from its label to the end of its value.
    """
    scanned = credentials.find_credentials(
        _read_texts(spark, data_dir), reach, with_labels=True
    )
    base_kinds = [rule.kind for rule in credentials.RULES if not rule.is_weak]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    docs, benchmark = (
        read_raw_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlaps = decontamination.decontaminate(
        docs.select("doc_id", "text"), benchmark, window
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = 3,
    min_words: int = line_runs.MIN_WORDS,
) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    cleaned = line_runs.remove_repeated_runs(
        _read_texts(spark, data_dir), min_lines, min_words
    )
    n_runs = F.size("runs").cast("long").alias("n_runs")
    return cleaned.select("doc_id", "n_lines", "n_removed", n_runs, "text")


def substring_dedup(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Count each document's words removed as duplicate substrings, and hash the remaining text."""
    cleaned = substrings.remove_duplicate_substrings(
        _read_texts(spark, data_dir), window
    )
    normalized_text = F.trim(F.regexp_replace("text", WHITE_SPACE_PATTERN, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = defaults.TOKENIZER,
    tokenizer_dir: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the model's context length."""
    path = resolve_vocabulary_path(tokenizer, tokenizer_dir)
    counts = token_counts.count_tokens(_read_texts(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > context_length)


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives in a new directory, then read the records back."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_raw_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(
    spark: SparkSession, data_dir: str, *, recipe_file: str | None = None
) -> DataFrame:
    """Select documents for a training mixture, with their epochs and per-source token offsets.

    ``recipe_file`` contains a JSON object with the fields of ``mixing.Recipe``.
    """
    recipe = defaults.MIXTURE
    if recipe_file:
        recipe = mixing.Recipe(
            **json.loads(FileSystemClient(spark).read_text(recipe_file))
        )
    return mixing.select_mixture(read_raw_table(spark, data_dir, "documents"), recipe)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents").select("doc_id", "text")
