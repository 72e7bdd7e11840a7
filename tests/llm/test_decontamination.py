import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortspark.llm import queries
from cohortspark.llm.decontamination import decontaminate
from cohortspark.llm.fm_index import FMIndex, build_suffix_array
from cohortspark.sources.workspace import create_small_df
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    remove_ranges,
    make_documents,
    make_edge_case_texts,
    prose,
    find_consecutive_ranges,
)
from tests.support import assert_same_rows, read_table_rows

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, prose(60, 1)[40:200].upper()),
    (10, prose(60, 1)[:90]),
    (10, "two, words!"),
    (None, "世界 😀"),
    (3, "la " * 10),
    (4, "one two"),
    (5, "?!"),
    (6, None),
    (7, prose(40, 77)),
    (8, "river"),
]


def find_lowercase_words(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def brute_force_decontaminate(texts, items, ngram_size=10):
    """Yield (doc_id, cleaned text, n_words, n_hit, spans, item_ids) using an n-gram lookup."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_lowercase_words(text)]
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in texts:
        matches = find_lowercase_words(text)
        words, hit_positions, matched_ids = (
            [match[0] for match in matches],
            set(),
            set(),
        )
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        spans = [
            (a, b, matches[a].start(), matches[b - 1].end())
            for a, b in find_consecutive_ranges(hit_positions)
        ]
        cleaned_text = remove_ranges(text or "", [span[2:] for span in spans])
        yield doc_id, cleaned_text, len(words), len(hit_positions), spans, sorted(
            matched_ids
        )


@pytest.mark.parametrize("alphabet", [1, 2, 5, 90])
def test_fm_index_matches_linear_scan(alphabet):
    rng = np.random.default_rng(alphabet)
    text = [*rng.integers(alphabet, size=255).tolist(), alphabet]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(256), key=lambda i: text[i:]
    )

    index = FMIndex(np.array(text), sample_rate=7)
    symbols = np.array([*text[:40], -1, *rng.integers(alphabet, size=20)])
    ends = np.arange(4, 62)
    lengths = np.arange(58) % 4 + 1
    for end, length, low, high in zip(
        ends, lengths, *index.search(symbols, ends, lengths)
    ):
        phrase = symbols[end - length : end].tolist()
        expected = [i for i in range(256) if text[i : i + length] == phrase]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "settings", [{}, {"shard_bytes": 3000, "benchmark_block_bytes": 250}]
)
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(spark, settings):
    texts = make_edge_case_texts()
    result_df = decontaminate(
        make_documents(spark, texts),
        create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        **settings,
    )
    rows = [
        (r.doc_id, r.text, r.n_words, r.n_hit, list(map(tuple, r.spans)), r.item_ids)
        for r in result_df.collect()
    ]
    assert_same_rows(rows, brute_force_decontaminate(texts, BENCHMARK_ITEMS))


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_documents(
        spark, [(1, "one"), (2, "two"), (3, "one"), (4, "two")], partitions=1
    )
    result_df = decontaminate(
        docs_df, create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert [row.n_hit for row in result_df.collect()] == [0] * 4


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark_df = create_small_df(spark, [], BENCHMARK_SCHEMA)
    assert (
        decontaminate(
            make_documents(spark, []),
            create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    result_df = decontaminate(
        make_documents(spark, [(1, "a b"), (2, None)]), empty_benchmark_df
    )
    assert_same_rows(
        result_df.select("text", "n_hit", "item_ids"), [("a b", 0, []), ("", 0, [])]
    )


def test_benchmark_contamination_matches_brute_force_on_sample(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, _, n_words, n_hit, _, ids in brute_force_decontaminate(texts, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
