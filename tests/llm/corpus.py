"""A small test corpus that focuses on edge cases. All of its text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.workspace import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "rest",
    "row",
    "places",
    "spans",
    "n_words",
    "_key",
    "domain",
    "a.b",
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_WORDS = (
    "the of and a to in is was it for with on that by at from river town people year water house "
    "garden winter market school bridge letter morning village teacher music window forest story "
    "small old new quiet long early bright open built found made walked opened carried began wrote "
    "over under near after before between their every several which while often never café naïve"
).split()


def prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    punctuation = [""] * 12 + [",", "."]
    return " ".join(
        rng.choice(_WORDS) + rng.choice(punctuation) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with null, blank, long and duplicate texts, and null or reused ids."""
    passage = prose(60, 1)
    multiline_text = "\n".join(prose(12, seed) for seed in range(100, 130))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  WORDS",
        "a b　c 世界 😀 \x00 İ ΣΑΣ é it's <|endoftext|>x <|EndOfText|> 1234 ß   \n",
        prose(30_000, 2),
        "x" * 20_000,
        "la " * 200,
        "same line\n" * 12 + "same line \nsame line\r\n#* $%& |<>",
        multiline_text,
        multiline_text,
        multiline_text.upper(),
        multiline_text.replace("\n", " \r\n\n") + " and one more thing",
        *(f"{prose(5 + i, 200 + i)} {passage}\n{prose(i, 300 + i)}" for i in range(20)),
        *(prose(80, seed) for seed in range(400, 440)),
    ]
    rows = list(enumerate(texts, 1))
    duplicate_row = (900, "\n".join(prose(10, seed) for seed in range(500, 505)))
    id_edge_cases = [
        (None, prose(50, 3)),
        (None, multiline_text),
        (901, prose(50, 4)),
        (901, passage),
    ]
    return [*rows, duplicate_row, duplicate_row, *id_edge_cases, (-5, "one")]


def make_documents(
    spark: SparkSession, texts: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a document table from (doc_id, text[, lang[, source]]), with clashing extra columns."""
    rows = [(*row, *("en", "src0")[len(row) - 2 :], len(row[1] or "")) for row in texts]
    return with_clashing_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])


def find_consecutive_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Group consecutive positions into half-open (start, end) ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def remove_ranges(text: str, ranges: Sequence[tuple[int, int]]) -> str:
    for start, end in reversed(ranges):
        text = text[:start] + text[end:]
    return text
