import math
from collections import Counter

import pytest
import sentencepiece

from cohortspark.llm import defaults, queries
from cohortspark.llm.fertility import drop_low_quality, assess_quality
from cohortspark.session import temporary_settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents,
    make_edge_case_texts,
    prose,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows

# Synthetic text, deliberately corrupted.
JUNK_TEXTS = {
    1001: " ".join(f"{word}#$%^" for word in prose(80, 1).split()),
    1002: " ".join(
        word + chr(0x1A20 + i % 40) for i, word in enumerate(prose(80, 2).split())
    ),
    1003: " | | ".join(prose(80, 3).split()),
}
RUSSIAN = (
    "Утром старый учитель вышел из дома, прошёл через мост и долго смотрел на реку. "
    "В городе было тихо, только дети бежали в школу и громко говорили о зиме."
)


def baseline_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def texts():
    return [
        *make_edge_case_texts(),
        *JUNK_TEXTS.items(),
        (1004, RUSSIAN, "ru"),
        (1005, prose(80, 5), None, None),
    ]


@pytest.fixture(scope="module")
def assessed(spark, texts):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        return assess_quality(
            make_documents(spark, texts), defaults.get_fertility_vocabulary_paths()
        ).collect()


def test_base_counts_match_brute_force_on_edge_cases(texts, assessed):
    expected = [(row[0], *baseline_counts(row[1])) for row in texts]
    assert_same_rows([row[:7] for row in assessed], expected)
    assert not any(row.kept for row in assessed if row.base_failed)


def test_metrics_match_tokenizer_output(assessed):
    rows_by_id = {row.doc_id: row for row in assessed}
    model = sentencepiece.SentencePieceProcessor(
        defaults.get_fertility_vocabulary_paths()["piece"]
    )
    for doc_id, text in JUNK_TEXTS.items():
        row, ids = rows_by_id[doc_id], model.encode(text)
        token_probs = [count / len(ids) for count in Counter(ids).values()]
        assert row.piece_chars_per_token == pytest.approx(row.word_chars / len(ids))
        assert row.piece_fallback_share == pytest.approx(
            sum(model.is_byte(ids)) / len(ids)
        )
        assert row.piece_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in token_probs)
        )
    assert rows_by_id[1].piece_entropy is None


def test_each_corruption_type_fails_expected_metric(assessed):
    reasons = {row.doc_id: row.reasons for row in assessed if not row.kept}
    assert "piece_chars_per_token" in reasons[1001]
    assert {"piece_fallback_share", "byte_fallback_share"} <= set(reasons[1002])
    assert "byte_entropy_ratio" in reasons[1003]


def test_rare_script_and_null_language_use_wider_bounds(assessed):
    outcomes = {row.doc_id: (row.script, row.kept) for row in assessed}
    assert (outcomes[1004], outcomes[1005]) == (("Cyrillic", True), ("Latin", True))


def test_drop_low_quality_filters_rows_with_duplicate_ids_independently(spark):
    valid_rows = [(1, prose(80, 1)), (1, prose(80, 1)), (None, prose(80, 2))]
    docs_df = make_documents(spark, [*valid_rows, (1, JUNK_TEXTS[1002]), (None, None)])
    filtered_df = drop_low_quality(docs_df, defaults.get_fertility_vocabulary_paths())
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), valid_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_quality(
            make_documents(spark, []), defaults.get_fertility_vocabulary_paths()
        ).collect()
        == []
    )


def test_quality_rules_agree_with_sample_labels(spark, sample_dir):
    rows = queries.quality_rules(spark, sample_dir).collect()
    expected = [
        (d["doc_id"], *baseline_counts(d["text"]))
        for d in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in rows], expected)

    quality = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(sample_dir, "labels")
    }
    outcomes = Counter(
        (quality.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert outcomes[1, False] <= 0.01 * outcomes[1, True]
    assert outcomes[0, False] >= 9 * outcomes[0, True]
