import hashlib
import random
import re
from collections import Counter

import pytest

from cohortspark.llm import queries
from cohortspark.llm.substrings import remove_duplicate_substrings
from cohortspark.session import temporary_settings
from tests.llm.corpus import (
    remove_ranges,
    make_documents,
    make_edge_case_texts,
    find_consecutive_ranges,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows


def brute_force_dedup(texts, window_size):
    """Count all n-grams and yield (doc_id, deduplicated text, word count, removed word count, spans)."""

    def get_ngrams(text):
        words = words_of(text)
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    ngram_counts = Counter(ngram for _, text in texts for ngram in get_ngrams(text))
    for doc_id, text in texts:
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(text)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        spans = [
            (a, b, words[a].start(), words[b - 1].end())
            for a, b in find_consecutive_ranges(removed_indices)
        ]
        yield doc_id, remove_ranges(text or "", [span[2:] for span in spans]), len(
            words
        ), len(removed_indices), spans


def run_dedup(docs_df, *args):
    rows = remove_duplicate_substrings(docs_df, *args).collect()
    return [
        (r.doc_id, r.text, r.n_words, r.n_removed, list(map(tuple, r.spans)))
        for r in rows
    ]


@pytest.mark.parametrize("chunk_rows", [3, 10_000])
def test_edge_cases_match_brute_force(spark, chunk_rows):
    texts = make_edge_case_texts()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_rows}
    ):
        assert_same_rows(
            run_dedup(make_documents(spark, texts)), brute_force_dedup(texts, 35)
        )


@pytest.mark.parametrize("window", [1, 10, 11])
def test_dense_partial_duplicates_match_brute_force_with_multiple_buckets(
    spark, window
):
    rng = random.Random(window)
    texts = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    assert_same_rows(
        run_dedup(make_documents(spark, texts, 5), window, 8),
        brute_force_dedup(texts, window),
    )


def test_detects_window_length_duplicate_at_every_offset(spark):
    def make_text(doc_id, offset, length):
        shared_words = [f"shared{offset}-{length}-{n}" for n in range(length)]
        return " ".join(
            [f"own{doc_id}-{n}" for n in range(offset * (doc_id % 2))] + shared_words
        )

    cases = [
        (offset, length)
        for offset in range(19)
        for length in (34, 35)
        for _ in range(2)
    ]
    texts = [(doc_id, make_text(doc_id, *case)) for doc_id, case in enumerate(cases)]
    removed_counts = {
        row[0]: row[3] for row in run_dedup(make_documents(spark, texts, 7))
    }
    assert removed_counts == {
        doc_id: 35 * (length == 35) for doc_id, (_, length) in enumerate(cases)
    }


def test_preserves_extra_columns_and_handles_empty_input(spark):
    (row,) = remove_duplicate_substrings(make_documents(spark, [(1, "a b")])).collect()
    assert (row.lang, row.key, row["a.b"], row.n_words) == ("en", "extra", "extra", 2)
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(words_of(text)).encode()).hexdigest(),
        )
        for doc_id, text, n_words, n_removed, _ in brute_force_dedup(texts, 35)
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)
