"""Default vocabularies and data mixture for the corpus jobs."""

from cohortspark.llm.mixing import Recipe
from cohortspark.llm.vocabularies import resolve_vocabulary_path

TOKENIZER = "word_bpe_49k.json"

# Chosen for their different failure modes: SentencePiece with byte fallback, and multilingual
# byte-level BPE.
FERTILITY_VOCABULARIES = {
    "piece": "piece_bpe_32k.model",
    "byte": "byte_bpe_multi_50k.tiktoken",
}

MIXTURE = Recipe(
    domains={
        "web": [f"src{index}" for index in range(0, 10)],
        "news": [f"src{index}" for index in range(10, 14)],
        "books": [f"src{index}" for index in range(14, 17)],
        "science": [f"src{index}" for index in range(17, 20)],
    },
    weights={
        "web": 9,
        "news": 4,
        "books": 4,
        "science": 3,
        "*/en": 10,
        "*/de": 3.5,
        "*/fr": 3.5,
        "*/es": 3,
    },
    max_epochs=2,
    seed=42,
)


def get_fertility_vocabulary_paths(folder: str | None = None) -> dict[str, str]:
    """Return the file paths of ``FERTILITY_VOCABULARIES``, keyed by name."""
    return {
        name: resolve_vocabulary_path(filename, folder)
        for name, filename in FERTILITY_VOCABULARIES.items()
    }
