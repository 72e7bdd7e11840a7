"""Extract the main text of each web page with a recurrent block labeller."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.functions.columns import require_columns
from cohortspark.llm import block_labeller
from cohortspark.llm.batches import iter_chunks
from cohortspark.llm.block_features import Features
from cohortspark.llm.block_labeller import Weights
from cohortspark.llm.frames import bounded_sample
from cohortspark.llm.html_blocks import extract_leaf_blocks
from cohortspark.llm.page_layouts import generate_labelled_pages

# Larger pages are excluded from the training sample to bound its total size.
MAX_SAMPLE_BYTES = 256 << 10


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each of ``pages`` (page_id, url, html).

    Every visible block on the page is classified. Content blocks are joined by blank lines in
    document order, with character references decoded and whitespace collapsed.
    ``n_blocks`` counts all visible blocks and ``n_kept`` counts the content blocks.

    HTML that is null or has no content produces an empty text. Rows are processed independently,
    and other columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"], "The page table")
    html_df = pages.select(
        "page_id", "url", F.col("html").cast("string").cast("binary")
    )
    result_fields = StructType.fromDDL("text string, n_blocks long, n_kept long")
    weights = pages.sparkSession.sparkContext.broadcast(labeller)
    return html_df.mapInArrow(
        partial(_extract_text_batches, weights),
        StructType([*html_df.schema[:2], *result_fields]),
    )


def train_on_labels(
    pages: DataFrame, sample_pages: int = 2000, seed: int = 0
) -> Weights:
    """Train the labeller on up to ``sample_pages`` rows of ``pages`` (page_id, html, main_text).

    Rows with nulls are skipped. Blocks matching a paragraph of ``main_text`` are labelled content.
    """
    require_columns(pages, ["page_id", "html", "main_text"], "The labelled page table")
    sample = _sample_pages(
        pages.select("page_id", "html", "main_text"), sample_pages, seed
    )
    return _train([(row.html, row.main_text) for row in sample], seed)


def train_on_layouts(
    pages: DataFrame, sample_pages: int = 200, n_layouts: int = 2000, seed: int = 0
) -> Weights:
    """Train on random synthetic layouts with prose from up to ``sample_pages`` unlabelled pages."""
    require_columns(pages, ["page_id", "html"], "The page table")
    sample = _sample_pages(
        pages.select("page_id", F.col("html").cast("string")), sample_pages, seed
    )
    blocks = [block for row in sample for block in extract_leaf_blocks(row.html)]
    prose = [
        block.text
        for block in blocks
        if len(block.text) > 120 and block.link_share < 0.3
    ]
    return _train(generate_labelled_pages(prose, n_layouts, seed), seed)


def _sample_pages(pages: DataFrame, size: int, seed: int) -> list:
    eligible_df = pages.dropna().filter(F.octet_length("html") <= MAX_SAMPLE_BYTES)
    return bounded_sample(eligible_df, "page_id", size, seed).collect()


def _train(examples: Iterable[tuple[str, str]], seed: int) -> Weights:
    pages, labels = [], []
    for html, main_text in examples:
        paragraphs = {
            " ".join(paragraph.split()) for paragraph in main_text.split("\n\n")
        }
        pages.append(extract_leaf_blocks(html))
        labels += [block.text in paragraphs for block in pages[-1]]
    return block_labeller.fit(
        Features.of(pages), np.array(labels, np.float32), seed=seed
    )


def _extract_text_batches(
    weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html", 2 << 20):
        raw_pages = chunk["html"].fill_null(b"").to_pylist()
        pages = [
            extract_leaf_blocks(html.decode(errors="replace")) for html in raw_pages
        ]
        is_content = iter(
            block_labeller.predict(weights.value, Features.of(pages)) > 0.5
        )
        content_texts = [
            [block.text for block in blocks if next(is_content)] for blocks in pages
        ]
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": ["\n\n".join(texts) for texts in content_texts],
                "n_blocks": list(map(len, pages)),
                "n_kept": list(map(len, content_texts)),
            }
        )
