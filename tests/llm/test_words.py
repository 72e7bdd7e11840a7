"""The array helpers that tasks use, compared with Python's own string handling."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

import cohortspark
from cohortspark.llm.batches import WordCache, iter_chunks
from cohortspark.llm.words import Texts, Units, window_hashes
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\r\0é 😀", max_size=12), max_size=6
)


def by_text(units: Units) -> list[list[str]]:
    codes, distinct = units.encode()
    strings = distinct.take(codes).cast(pa.large_string())
    return pa.ListArray.from_arrays(units.first, strings).to_pylist()


@settings(max_examples=300)
@given(TEXTS_STRATEGY)
def test_words_and_lines_of_a_slice_of_a_column(texts):
    batch = Texts.of(pa.array(["before", *texts, "after"]).slice(1, len(texts)))
    assert by_text(batch.words()) == list(map(words_of, texts))
    lines = [list(filter(words_of, (text or "").split("\n"))) for text in texts]
    assert by_text(batch.lines().whole_lines()) == lines


@settings(max_examples=100)
@given(st.lists(st.integers(0, 1), max_size=200), st.integers(1, 12))
def test_windows_have_equal_hashes_only_if_they_are_equal(symbols, width):
    hashes = window_hashes(np.array(symbols, np.uint64), width).tolist()
    windows = [
        tuple(symbols[at : at + width]) for at in range(len(symbols) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_keep_every_row_and_give_a_long_one_its_own():
    batch = pa.record_batch({"text": ["ab", None, "cd", "too long", "e"]})
    cut = [chunk["text"].to_pylist() for chunk in iter_chunks([batch], limit=4)]
    assert cut == [["ab", None, "cd"], ["too long"], ["e"]]


def test_a_full_memo_still_answers_but_remembers_no_more():
    asked = []

    def lengths(words: list[str]) -> list[int]:
        asked.extend(words)
        return list(map(len, words))

    memo = WordCache(lengths, pa.int32(), capacity=20)
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert memo(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
    assert asked == ["a", "bb", "ccc", "ccc"]


def test_the_rest_of_the_library_does_not_import_this_package():
    root = Path(cohortspark.__file__).parent
    others = [
        path for path in root.rglob("*.py") if "llm" not in path.relative_to(root).parts
    ]
    assert not [
        path
        for path in others
        if re.search(r"\bllm\b", path.read_text(encoding="utf-8"))
    ]
