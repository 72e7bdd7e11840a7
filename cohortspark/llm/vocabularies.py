"""Load public tokenizer vocabulary files and broadcast them to executors."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization regex for the byte-level BPE rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local file's contents so that executors do not need their own copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has over {MAX_VOCABULARY_BYTES} bytes; is it a vocabulary?"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a ``.tiktoken`` file into a token-to-rank mapping."""
    fields = content.split()
    return dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))


def build_bpe_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a byte-pair encoding from ``ranks`` with no special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class WordEncoder:
    """Encodes words to token ids, treating each word as having a leading space.

    ``is_fallback`` is a mask over token ids marking byte-fallback tokens, which represent raw
    bytes rather than characters.
    """

    encode: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray


def get_word_encoder_loader(path: str) -> Callable[[bytes], WordEncoder]:
    """Return the loader that builds an encoder from ``.model`` or ``.tiktoken`` file contents."""
    loaders = {
        ".model": _load_sentencepiece_encoder,
        ".tiktoken": _load_tiktoken_encoder,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(f"Expected a {' or '.join(loaders)} vocabulary, got {path}")
    return loaders[Path(path).suffix]


def _load_sentencepiece_encoder(content: bytes) -> WordEncoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = np.array(model.is_byte(list(range(len(model)))))
    is_fallback[model.unk_id()] = True
    return WordEncoder(lambda words: model.encode(words, num_threads=1), is_fallback)


def _load_tiktoken_encoder(content: bytes) -> WordEncoder:
    ranks = read_ranks(content)
    encode = build_bpe_encoding(ranks).encode_ordinary
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    is_fallback[list(ranks.values())] = [
        "�" in token.decode(errors="replace") for token in ranks
    ]
    return WordEncoder(
        lambda words: [encode(" " + word) for word in words], is_fallback
    )
