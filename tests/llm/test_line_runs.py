import random

import pytest

from cohortspark.llm import queries
from cohortspark.llm.line_runs import remove_repeated_runs
from cohortspark.session import temporary_settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents,
    make_edge_case_texts,
    prose,
    find_consecutive_ranges,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows


def brute_force_dedup(texts, min_lines, min_words=10):
    """Yield (doc_id, text, n_lines, n_removed, runs), keeping each window's first occurrence."""
    first_seen = {}
    for document in sorted(texts, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (document[1] or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        removed = set()
        for width in range(1, min_lines + 1):
            for start in range(len(nonblank_indices) - width + 1):
                window = tuple(
                    lines[i].strip(" \t\r\x0b\x0c")
                    for i in nonblank_indices[start : start + width]
                )
                has_min_words = len(words_of(" ".join(window))) >= min_words
                if has_min_words or width in (min_lines, len(nonblank_indices)):
                    first_doc, first_start = first_seen.setdefault(
                        window, (document, start)
                    )
                    if first_doc != document or first_start + width <= start:
                        removed.update(range(start, start + width))
        for run_start, run_end in reversed(find_consecutive_ranges(removed)):
            del lines[nonblank_indices[run_start] : nonblank_indices[run_end - 1] + 1]
        yield document[0], "\n".join(lines), len(nonblank_indices), len(
            removed
        ), find_consecutive_ranges(removed)


def run_dedup(docs_df, min_lines=3, **options):
    rows = remove_repeated_runs(docs_df, min_lines, **options).collect()
    return [
        (r.doc_id, r.text, r.n_lines, r.n_removed, list(map(tuple, r.runs)))
        for r in rows
    ]


def test_removes_only_later_duplicate_runs_meeting_min_lines(spark):
    texts = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\n\nb\r\nc\n  y"),
        (3, "a\nb\nz"),
        (4, "w\nb\nc\nd"),
    ]
    assert {row[0]: row[1] for row in run_dedup(make_documents(spark, texts))} == {
        1: "a\nb\nc\nd",
        2: "x\n  y",
        3: "a\nb\nz",
        4: "w",
    }


def test_removes_short_duplicate_runs_meeting_min_words(spark):
    ten_words = prose(10, 1)
    nine_words = prose(9, 2)
    line_pair = f"{prose(4, 3)}\n{prose(6, 4)}"
    repeated_line = prose(60, 5)
    first_text = f"a\n{ten_words}\nb\n{nine_words}\nc\n{line_pair}"
    cases = [
        (1, first_text, first_text),
        (2, f"d\n{ten_words}\ne", "d\ne"),
        (3, f"f\n{nine_words}\ng", f"f\n{nine_words}\ng"),
        (4, f"h\n{line_pair}\ni", "h\ni"),
        (5, f"j\n{ten_words}\nb\nk", "j\nk"),
        (6, ten_words, ""),
        (7, f"{repeated_line}\n{repeated_line}", repeated_line),
    ]
    actual = run_dedup(make_documents(spark, [case[:2] for case in cases]))
    assert {row[0]: row[1] for row in actual} == {
        doc_id: expected for doc_id, _, expected in cases
    }


def test_removes_duplicate_document_text_regardless_of_length(spark):
    texts = [(1, "a"), (2, "a\nb"), (3, "a"), (4, " a\n\nb"), (5, "b\na")]
    actual = run_dedup(make_documents(spark, texts))
    assert {row[0]: row[1] for row in actual} == {
        1: "a",
        2: "a\nb",
        3: "",
        4: "",
        5: "b\na",
    }


def test_long_and_short_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["", *(prose(1 + seed % 6, seed) for seed in range(12))]
    texts = [(n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(200)]
    assert_same_rows(
        run_dedup(make_documents(spark, texts), 4, min_words=6),
        brute_force_dedup(texts, 4, 6),
    )


def test_edge_cases_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert_same_rows(
        run_dedup(make_documents(spark, texts)), brute_force_dedup(texts, 3)
    )


@pytest.mark.parametrize("min_lines", [1, 5])
def test_skewed_lines_match_brute_force_without_broadcasts(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "a", "b", "c", "d", ""]
    texts = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(80)]
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            run_dedup(make_documents(spark, texts), min_lines),
            brute_force_dedup(texts, min_lines),
        )


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(make_documents(spark, [])) == []


def test_line_dedup_matches_brute_force_on_sample(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, n_lines, n_removed, len(runs), text)
        for doc_id, text, n_lines, n_removed, runs in brute_force_dedup(texts, 3)
    ]
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)
