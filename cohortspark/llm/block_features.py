"""Block labeller features: each leaf block's tag path, hashed words and dense features."""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import log1p

import numpy as np
import pyarrow as pa

from cohortspark.llm.batches import sizes_to_offsets, concat_ranges
from cohortspark.llm.html_blocks import Block, Element
from cohortspark.llm.words import WHITE_SPACE, Texts

PATH_BUCKETS = 1 << 14
WORD_BUCKETS = 1 << 14
NUM_DENSE_FEATURES = 14

_SENTENCE_ENDS = tuple('.!?…。"”')
_SEPARATORS = WHITE_SPACE + b".,:;!?()"


@dataclass(frozen=True)
class Bags:
    """A bag of hash buckets for each block: bag ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, block_indices: np.ndarray) -> "Bags":
        sizes = self.offsets[block_indices + 1] - self.offsets[block_indices]
        return Bags(
            self.ids[concat_ranges(self.offsets[block_indices], sizes)],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class Paths:
    """Hashed tag paths for each block, run-length encoded so storage does not grow with depth.

    The entries starting at block ``i`` are ``ids[offsets[i]:offsets[i + 1]]``. Entry ``j`` applies
    to ``reaches[j]`` consecutive blocks of the page.
    """

    ids: np.ndarray
    reaches: np.ndarray
    offsets: np.ndarray

    def take(self, block_indices: np.ndarray) -> "Paths":
        """Select the paths at ``block_indices``, which must cover whole pages."""
        sizes = self.offsets[block_indices + 1] - self.offsets[block_indices]
        entries = concat_ranges(self.offsets[block_indices], sizes)
        return Paths(self.ids[entries], self.reaches[entries], sizes_to_offsets(sizes))

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) block index of each entry."""
        starts = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return starts, starts + self.reaches


@dataclass(frozen=True)
class Features:
    """Block features concatenated across pages; page ``i`` has ``lengths[i]`` blocks."""

    paths: Paths
    words: Bags
    measures: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "Features":
        paths, dense_features = [], []
        for blocks in pages:
            tree = _DomTree(blocks)
            paths += _path_entries(blocks, tree)
            dense_features += _compute_dense_features(blocks, tree)
        texts = pa.array(
            [block.text for blocks in pages for block in blocks], pa.large_string()
        )
        words = Texts.of(texts).lower().words(_SEPARATORS)
        entries = np.array(
            [entry for path in paths for entry in path], np.int32
        ).reshape(-1, 2)
        return cls(
            Paths(*entries.T, sizes_to_offsets([len(path) for path in paths])),
            Bags((words.hashes()[0] % WORD_BUCKETS).astype(np.int32), words.first),
            np.array(dense_features, np.float32).reshape(-1, NUM_DENSE_FEATURES),
            np.array([len(blocks) for blocks in pages], np.int64),
        )

    def take(self, page_indices: np.ndarray) -> tuple["Features", np.ndarray]:
        """Return the features and block indices of the selected pages."""
        block_indices = concat_ranges(
            sizes_to_offsets(self.lengths)[page_indices], self.lengths[page_indices]
        )
        paths = self.paths.take(block_indices)
        words = self.words.take(block_indices)
        return (
            Features(
                paths, words, self.measures[block_indices], self.lengths[page_indices]
            ),
            block_indices,
        )

    def without_rare_steps(self, min_pages: int) -> "Features":
        """Drop tag path buckets that occur in fewer than ``min_pages`` pages."""
        ids, offsets = self.paths.ids, self.paths.offsets
        page_indices = np.repeat(
            np.arange(len(self.lengths)),
            np.diff(offsets[sizes_to_offsets(self.lengths)]),
        )
        page_counts = np.bincount(
            np.unique(page_indices * PATH_BUCKETS + ids) % PATH_BUCKETS
        )
        is_frequent = page_counts[ids] >= min_pages
        paths = Paths(
            ids[is_frequent],
            self.paths.reaches[is_frequent],
            sizes_to_offsets(is_frequent)[offsets],
        )
        return replace(self, paths=paths)


class _DomTree:
    """Index of the elements enclosing a page's blocks. Each is visited once, regardless of depth.

    ``opened[i]`` lists the elements whose first block is ``i``, outermost first, and ``spans`` maps
    each element to its block range. ``prose`` counts non-link characters per element, with the page
    total under ``None``. ``frames`` are the elements containing both an ``h1`` and most of the
    page's non-link text. ``templates`` assigns the same id to elements whose full paths have
    identical tags and names.
    """

    def __init__(self, blocks: Sequence[Block]) -> None:
        self.opened: list[list[Element]] = []
        self.spans: dict[Element, range] = {}
        self.templates: dict[Element | None, int] = {None: -1}
        self.prose = Counter()
        template_ids, block_counts = {}, Counter()
        for block in blocks:
            element, new_elements = block.element, []
            while element not in self.templates:
                new_elements.append(element)
                element = element.parent
            new_elements.reverse()
            for element in new_elements:
                path = self.templates[element.parent], element.tag, element.names
                self.templates[element] = template_ids.setdefault(
                    path, len(template_ids)
                )
            self.opened.append(new_elements)
            self.prose[block.element] += _non_link_length(block)
            block_counts[block.element] += 1

        h1_containers = {block.element for block in blocks if block.element.tag == "h1"}
        for index in reversed(range(len(blocks))):
            for element in reversed(self.opened[index]):
                self.spans[element] = range(index, index + block_counts[element])
                block_counts[element.parent] += block_counts[element]
                self.prose[element.parent] += self.prose[element]
                if element in h1_containers and element.parent:
                    h1_containers.add(element.parent)
        self.frames = {
            element
            for element in h1_containers
            if 2 * self.prose[element] > self.prose[None]
        }


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _path_entries(
    blocks: Sequence[Block], tree: _DomTree
) -> Iterator[list[tuple[int, int]]]:
    """Yield (bucket, run length) pairs for each block's own tag and non-inherited tags and names.

    Tokens on frame elements are prefixed because their meaning differs: on a frame, "sidebar-left"
    only indicates that the page has a sidebar.
    """
    run_ends = {}
    for index, (block, opened) in enumerate(zip(blocks, tree.opened)):
        entries = [(f"{block.element.tag}/>", 1)]
        for element in opened:
            tokens, span = (*element.names, f"<{element.tag}"), tree.spans[element]
            for token in (
                [f"frame {token}" for token in tokens]
                if element in tree.frames
                else tokens
            ):
                if run_ends.get(token, 0) <= index:
                    run_ends[token] = span.stop
                    entries.append((token, len(span)))
        yield [
            (zlib.crc32(token.encode()) % PATH_BUCKETS, run_length)
            for token, run_length in entries
        ]


def _compute_dense_features(blocks: Sequence[Block], tree: _DomTree) -> list[tuple]:
    """Compute length, link density, local DOM structure and text distribution features per block.

    Non-link text length is aggregated by parent and by template (the full path of tags and names).
    The sections of an article share a template even when each has its own wrapper element.
    """
    length_by_parent = Counter()
    length_by_template = Counter()
    parents = [block.element.parent or block.element for block in blocks]
    templates = [tree.templates[block.element] for block in blocks]
    for length, parent, template in zip(
        map(_non_link_length, blocks), parents, templates
    ):
        length_by_parent[parent] += length
        length_by_template[template] += length
    total_length = max(tree.prose[None], 1)
    main_parent = max(length_by_parent, key=length_by_parent.get, default=None)
    main_template = max(length_by_template, key=length_by_template.get, default=None)
    closed_counts = Counter(span[-1] for span in tree.spans.values())
    return [
        (
            log1p(len(block.text)) / 2 - 2,
            block.link_share,
            block.text.endswith(_SENTENCE_ENDS),
            min(len(tree.opened[index]), 4) / 2 - 0.5,
            min(closed_counts[index], 4) / 2 - 0.5,
            index > 0 and parents[index - 1] is parent,
            index + 1 < len(blocks) and parents[index + 1] is parent,
            min(len(block.text) / total_length, 1),
            length_by_parent[parent] / total_length,
            tree.prose[parent] / total_length,
            parent is main_parent,
            index in tree.spans[main_parent],
            length_by_template[template] / total_length,
            template == main_template,
        )
        for index, (block, parent, template) in enumerate(
            zip(blocks, parents, templates)
        )
    ]
