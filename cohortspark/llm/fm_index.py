"""An FM-index over the words of a single shard (Ferragina and Manzini, 2000).

All methods are vectorised, so all phrases in a benchmark are searched in one batch.
"""

import numpy as np

from cohortspark.llm.batches import sizes_to_offsets, is_group_start


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the layout of Claude and Navarro, 2012).

    The root splits on the least significant bit, so the leaves are sorted by symbol. A root-to-leaf
    traversal therefore ends at the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each of ``symbols``, count all smaller symbols plus equal ones before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.get(positions)
                if symbols is None
                else (symbols & (1 << level)) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A phrase search index backed by a Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int) -> None:
        """Build the index. Symbols must be less than ``len(symbols)``, and the last one unique."""
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the half-open range of suffix array rows matching each phrase by backward search.

        Phrase ``i`` is the ``lengths[i]`` symbols before ``symbols[ends[i]]``. Negative symbols
        never match.
        """
        rows = np.repeat([[0], [self._size]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[ends[active] - step]
            rows[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            rows[:, active] = self._transform.sorted_rank(rows[:, active], symbol)
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > step)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the tied suffixes in each pass."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied_rows, prefix_len = np.arange(size), 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        keys = (
            ranks[tied_suffixes] * size
            + ranks[np.minimum(tied_suffixes + prefix_len, size - 1)]
        )
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_first = is_group_start(keys[order])
        suffix_array[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(np.where(is_first, tied_rows, 0))
        tied_rows = tied_rows[~(is_first & np.roll(is_first, -1))]
        prefix_len = 2 * prefix_len
    return suffix_array
