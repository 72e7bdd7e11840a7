"""Adapters exposing the two stages of public tokenizers: pre-tokenization and subword encoding.

Texts are first split into words, each with its leading whitespace, at boundaries that no pre-token
can cross. The split is vectorized over whole arrays, so the tokenizer sees each distinct word once.
"""

import re
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from cohortspark.llm.vocabularies import build_bpe_encoding, read_ranks
from cohortspark.llm.words import WHITE_SPACE, Texts, Units

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# The possible second-to-last UTF-8 bytes of the space marker and all non-ASCII whitespace.
_WIDE_SPACE_BYTES = b"\x80\x81\x96\x9a\xc2"


class PreTokenizer(ABC):
    """A tokenizer whose token count for a text is the sum over the pre-tokens of its words."""

    specials: frozenset[str] = frozenset()

    @abstractmethod
    def count(self, text: str) -> int:
        """Return the underlying library's token count for the full text."""

    @abstractmethod
    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token encodes to."""

    def words(self, texts: pa.Array) -> Units:
        return _split_before_spaces(Texts.of(texts), WHITE_SPACE)

    def pre_tokens(self, word: str) -> list[str]:
        return [word]

    def require_independent_words(self) -> None:
        """Raise ``ValueError`` if a text's token count is not the sum of its per-word counts."""
        specials = "".join(
            f" {special} x{special.upper()}" for special in sorted(self.specials)
        )
        text = f"It's 12,5  Größen\n\nof\tthe 世界 . \N{NO-BREAK SPACE}in a{specials} end \n"
        codes, words = self.words(pa.array([text])).encode()
        words = [word.decode() for word in words.take(codes).to_pylist()]
        pre_tokens = [
            pre_token for word in words for pre_token in self.pre_tokens(word)
        ]
        if self._reaches_across(text, pre_tokens) or sum(
            map(self.pieces, pre_tokens)
        ) != self.count(text):
            raise ValueError(
                "The tokenizer's pre-tokens depend on text beyond white space"
            )

    def _reaches_across(self, text: str, pre_tokens: list[str]) -> bool:
        """Return whether a token could span two of ``pre_tokens``, which were computed per word."""
        return False


class HuggingFacePreTokenizer(PreTokenizer):
    """Adapter for a ``tokenizers`` JSON file: special tokens, normalizer, pre-tokenizer, model."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer does not split texts into pre-tokens")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokenize = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.specials = frozenset(token.content for token in added_tokens)
        special_patterns = map(re.escape, sorted(self.specials, key=len, reverse=True))
        self._around_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self.specials else len(self._tokenize(pre_token))

    def pre_tokens(self, word: str) -> list[str]:
        result = []
        for segment in self._around_specials(word):
            if segment in self.specials:
                result.append(segment)
            elif segment:
                result += [
                    pre_token for pre_token, _ in self._split(self._normalize(segment))
                ]
        return result

    def _reaches_across(self, text: str, pre_tokens: list[str]) -> bool:
        return pre_tokens != self.pre_tokens(text)


class SentencePiecePreTokenizer(PreTokenizer):
    """Adapter for a SentencePiece model. A pre-token is a word with its leading spaces."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        if not self._model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER):
            raise ValueError("The model must put a space before each text")
        self._opening_pieces = self.count("a")

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def pieces(self, pre_token: str) -> int:
        # Prepend a dummy word so the pre-token does not get the model's implicit leading space.
        return self.count("a" + pre_token) - self._opening_pieces

    def words(self, texts: pa.Array) -> Units:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return _split_before_spaces(
            Texts.of(pc.if_else(pc.equal(texts, ""), texts, prefixed)), b" "
        )

    def _reaches_across(self, text: str, pre_tokens: list[str]) -> bool:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces)


class TiktokenPreTokenizer(PreTokenizer):
    """Adapter for a ``tiktoken`` rank file.

    The library does not expose its pre-tokenizer, so each word is treated as one pre-token.
    """

    def __init__(self, content: bytes) -> None:
        self._encode = build_bpe_encoding(read_ranks(content)).encode_ordinary

    def count(self, text: str) -> int:
        return len(self._encode(text))

    def pieces(self, pre_token: str) -> int:
        return self.count(pre_token)


def get_pre_tokenizer_class(path: str) -> type[PreTokenizer]:
    """Return the adapter class for a ``.json``, ``.model`` or ``.tiktoken`` file."""
    classes = {
        ".json": HuggingFacePreTokenizer,
        ".model": SentencePiecePreTokenizer,
        ".tiktoken": TiktokenPreTokenizer,
    }
    if Path(path).suffix not in classes:
        raise ValueError(f"Expected a {' or '.join(classes)} tokenizer, got {path}")
    return classes[Path(path).suffix]


def _split_before_spaces(texts: Texts, space_bytes: bytes) -> Units:
    """Split texts before each run of ``space_bytes``, unless other whitespace may precede it."""
    is_space = texts.is_among(space_bytes)
    maybe_space = is_space.copy()
    maybe_space[1:] |= texts.is_among(_WIDE_SPACE_BYTES)[:-1]
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~maybe_space[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Units(texts, boundaries[:-1], boundaries[1:])
