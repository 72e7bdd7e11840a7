"""Pipeline stages that turn raw documents into a training mixture.

Each stage takes (spark, docs, data_dir) and returns the document table columns, recomputing
``n_chars`` for any text it modifies. Extra input columns are dropped. Nulls, duplicate rows and
empty tables are handled as documented by the stage's underlying operator.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import move_columns_to_front
from cohortspark.llm import (
    decontamination,
    defaults,
    fertility,
    line_runs,
    mixing,
    simhash,
)
from cohortspark.llm.frames import recording_stores, materialize
from cohortspark.sources.tables import read_raw_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    vocabulary_paths = defaults.get_fertility_vocabulary_paths()
    return fertility.drop_low_quality(docs.select(*DOCUMENT_COLUMNS), vocabulary_paths)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose every line."""
    cleaned_df = line_runs.remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    return _to_remaining_documents(cleaned_df, "n_removed", "n_lines")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents."""
    benchmark_df = read_raw_table(spark, data_dir, "benchmark")
    cleaned_df = decontamination.decontaminate(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )
    return _to_remaining_documents(cleaned_df, "n_hit", "n_words")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled copy with mixing columns added."""
    mixture_df = mixing.mix_documents(docs.select(*DOCUMENT_COLUMNS), defaults.MIXTURE)
    return move_columns_to_front(mixture_df, DOCUMENT_COLUMNS)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run stages in order on the documents in ``data_dir``, materializing each output to Parquet.

    Once a stage's output is written, its intermediate tables and the previous stage's output are
    deleted. The shared directory holds at most two versions of the corpus, and one on completion.
    """
    docs = read_raw_table(spark, data_dir, "documents")
    previous_tables = []
    for name, stage in stages:
        with recording_stores() as intermediate_tables:
            result_df = stage(spark, docs, data_dir)
        output_table = materialize(result_df, name)
        for stale_table in (*previous_tables, *intermediate_tables):
            stale_table.discard()
        docs = output_table.frame
        previous_tables = [output_table]
    return docs


def _to_remaining_documents(
    cleaned_df: DataFrame, removed_col: str, total_col: str
) -> DataFrame:
    remaining_df = cleaned_df.filter(
        (F.col(removed_col) == 0) | (F.col(removed_col) < F.col(total_col))
    )
    n_chars = F.when(F.col(removed_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
