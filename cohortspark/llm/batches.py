"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at once. Its working memory is a few dozen times this.
CHUNK_BYTES = 4 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with up to ``limit`` bytes; a longer row stands alone."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """For each row of sorted columns, whether it differs from the row before."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def build_list_array(
    owners: np.ndarray, values: pa.Array | np.ndarray, rows: int
) -> pa.ListArray:
    """One list for each of ``rows`` rows, from values that are sorted by the row they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """A column of structs, from one column for each field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordCache:
    """Applies a costly function to words, and remembers the results for ``capacity`` bytes.

    The first words that a task meets include the frequent ones, so nothing is ever evicted.
    """

    def __init__(
        self,
        function: Callable[[list[str]], list],
        result: pa.DataType,
        capacity: int = 16 << 20,
    ) -> None:
        self._function = function
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], result)

    def __call__(self, words: pa.Array) -> pa.Array:
        """The result for each of some distinct UTF-8 words."""
        slots = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        unknown = slots < 0
        new_words = words.filter(unknown)
        slots[unknown] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, *self._compute(new_words)])
        if self._words.nbytes + self._results.nbytes < self._capacity:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(slots)

    def _compute(self, words: pa.Array, at_once: int = 10_000) -> Iterator[pa.Array]:
        for start in range(0, len(words), at_once):
            some = words.slice(start, at_once).to_numpy(zero_copy_only=False)
            results = self._function([word.decode(errors="replace") for word in some])
            yield pa.array(results, self._results.type)
