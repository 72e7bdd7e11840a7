"""Vectorized word and line tokenization for batches of texts, using byte offset arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cohortspark.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    is_group_start,
    concat_ranges,
    build_struct_array,
)

# Word delimiters, as bytes and as Spark regex patterns.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Word spans, as word indices and code point offsets. Both are zero-based and end-exclusive.
SPANS_SCHEMA = "array<struct<first_word long, end_word long, start long, end long>>"


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_among(byte_values)), self.offsets)
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        continuation_offsets = np.flatnonzero(self.is_among(bytes(range(0x80, 0xC0))))
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def words(self, separators: bytes = WHITE_SPACE) -> "Units":
        """Split the texts into words: maximal runs of non-separator bytes."""
        is_word_byte = ~self.is_among(separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return Units(
            self, starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        )

    def lines(self) -> "Units":
        """Split the texts into non-blank lines, trimming leading and trailing whitespace."""
        words = self.words()
        breaks = np.concatenate([np.flatnonzero(self.is_among(b"\n")), self.offsets])
        bounds = np.unique(np.searchsorted(words.starts, breaks))
        return Units(self, words.starts[bounds[:-1]], words.ends[bounds[1:] - 1])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as a string array with the given byte ranges removed.

        The ranges must be sorted and disjoint, and must not cross text boundaries.
        """
        retained_slices = map(
            slice, [0, *ends.tolist()], [*starts.tolist(), len(self.data)]
        )
        data = b"".join(map(self.data.__getitem__, retained_slices))
        offsets = (
            self.offsets
            - sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.string(), len(self), buffers)


class Units:
    """Words, lines or other text segments, indexed consecutively across a batch of texts.

    Unit ``u`` is ``texts.data[starts[u]:ends[u]]`` and belongs to text ``owners[u]``. Text ``i``
    has ``counts[i]`` units, starting at index ``first[i]``.
    """

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> None:
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.first = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.LargeBinaryArray:
        """Return the bytes of each unit."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        gaps_and_units = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return gaps_and_units.take(np.arange(1, 2 * len(self), 2))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the units and return the indices and the dictionary."""
        encoded = self.values().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's 128-bit hash as two 64-bit halves."""
        indices, dictionary = self.encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, dictionary.to_numpy(zero_copy_only=False))
        )
        halves = np.frombuffer(digests, np.uint64)
        return halves[0::2][indices], halves[1::2][indices]

    def places(self, unit_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level unit indices to indices within each unit's text."""
        return unit_indices - self.first[self.owners[unit_indices]]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` units that fits in a text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def listed(self, local_indices: pa.ListArray) -> np.ndarray:
        """Flatten per-text index lists into batch-level indices, treating null lists as empty."""
        sizes = local_indices.value_lengths().fill_null(0).to_numpy()
        return np.repeat(self.first[:-1], sizes) + local_indices.flatten().to_numpy()

    def whole_lines(self) -> "Units":
        """Extend each unit in both directions to the nearest line break or text boundary."""
        texts = self.texts
        breaks = np.concatenate(
            [[-1], np.flatnonzero(texts.is_among(b"\n")), [len(texts.data)]]
        )
        starts = breaks[np.searchsorted(breaks, self.starts) - 1] + 1
        ends = breaks[np.searchsorted(breaks, self.ends)]
        bounds = texts.offsets[self.owners], texts.offsets[self.owners + 1]
        return Units(texts, np.clip(starts, *bounds), np.clip(ends, *bounds))

    def merge(self, starts: np.ndarray, ends: np.ndarray) -> "Runs":
        """Merge overlapping or adjacent unit ranges within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        running_max_end = np.maximum.accumulate(ends[order])
        is_run_start = is_group_start(self.owners[starts])
        is_run_start[1:] |= starts[1:] > running_max_end[:-1]
        return Runs(
            self, starts[is_run_start], running_max_end[np.roll(is_run_start, -1)]
        )


@dataclass(frozen=True)
class Runs:
    """Sorted, disjoint ranges of units, each within one text."""

    units: Units
    starts: np.ndarray
    ends: np.ndarray

    def sizes(self) -> np.ndarray:
        """Count the units covered by runs in each text."""
        cumulative_sizes = sizes_to_offsets(self.ends - self.starts)
        return np.diff(cumulative_sizes[np.searchsorted(self.starts, self.units.first)])

    def byte_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        return self.units.starts[self.starts], self.units.ends[self.ends - 1]

    def by_text(self, **fields: np.ndarray) -> pa.ListArray:
        """Group the runs into one list per text, with one struct of ``fields`` per run."""
        text_indices = self.units.owners[self.starts]
        return build_list_array(
            text_indices, build_struct_array(**fields), len(self.units.texts)
        )

    def spans(self) -> pa.ListArray:
        """Return each text's runs as spans matching ``SPANS_SCHEMA``."""
        texts = self.units.texts
        local_indices = self.units.places(self.starts)
        text_starts = texts.offsets[self.units.owners[self.starts]]
        text_starts, starts, ends = texts.code_points_before(
            np.stack([text_starts, *self.byte_ranges()])
        )
        return self.by_text(
            first_word=local_indices,
            end_word=local_indices + self.ends - self.starts,
            start=starts - text_starts,
            end=ends - text_starts,
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in about ``log2(width)`` passes."""
    if width == 1:
        return hashes
    left_width = width - 1 if width % 2 else width // 2
    left = window_hashes(hashes, left_width)
    right = (hashes if width % 2 else left)[left_width:]
    return splitmix64(left[: len(right)]) + right


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, a bijective mix of unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
