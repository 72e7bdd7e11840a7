import random
from functools import partial
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from cohortspark.llm import queries
from cohortspark.llm.token_counts import count_tokens
from cohortspark.llm.vocabularies import (
    build_bpe_encoding,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.llm.corpus import make_documents, make_edge_case_texts
from tests.support import assert_same_rows, read_table_rows

TEXT_FRAGMENTS = [*"ab1 \n\t'.  　\u0085́Σİ世😀\x1c", "'s", "  ", "<|endoftext|>", "<|"]
TEXT_FRAGMENTS += ["\N{LOWER ONE EIGHTH BLOCK}", "<s>", ";\r", " " * 17]


def reference_token_counts(texts, vocabulary_name):
    path = resolve_vocabulary_path(vocabulary_name)
    if vocabulary_name.endswith(".json"):
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    elif vocabulary_name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = build_bpe_encoding(read_ranks(Path(path).read_bytes())).encode_ordinary
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("name", "common_bytes"),
    [
        ("word_bpe_49k.json", 1 << 20),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 1000),
        ("piece_bpe_32k.model", 1000),
        ("byte_bpe_multi_50k.tiktoken", 1000),
    ],
)
def test_edge_cases_match_reference_tokenizer_at_any_broadcast_size(
    spark, name, common_bytes
):
    rng = random.Random(0)
    random_texts = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=30))) for n in range(1000, 1300)
    ]
    texts = make_edge_case_texts() + random_texts
    counts_df = count_tokens(
        make_documents(spark, texts), resolve_vocabulary_path(name), common_bytes
    )
    assert_same_rows(counts_df, reference_token_counts(texts, name))


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " ")]])
def test_handles_input_without_tokens(spark, texts):
    counts_df = count_tokens(
        make_documents(spark, texts), resolve_vocabulary_path("word_bpe_49k.json")
    )
    assert_same_rows(counts_df, reference_token_counts(texts, "word_bpe_49k.json"))


def test_rejects_tokenizer_with_pre_tokens_spanning_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="beyond white space"):
        count_tokens(make_documents(spark, []), str(tmp_path / "unsplit.json"))


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="Expected a .json or .model or .tiktoken"):
        count_tokens(make_documents(spark, []), "vocabulary.txt")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir, name):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [(*row, row[2] > 2048) for row in reference_token_counts(texts, name)]
    assert_same_rows(
        queries.document_token_counts(spark, sample_dir, tokenizer=name), expected
    )
