"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000).

All operations are vectorized, so thousands of patterns can be searched in one batch.
"""

from __future__ import annotations

import numpy as np

from quotemill.llm.arrays import sizes_to_offsets, run_start_mask, stable_argsort

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """Packed bits with a cumulative popcount per 64-bit word, for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Supports access and rank queries over symbols, using one bit vector per level.

    The nodes of a level are stored contiguously, all left children before all right children, so
    no pointers are needed (the wavelet matrix layout of Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self._levels:
            positions = _descend(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right = level.get(positions)
            symbols = symbols << 1 | is_right
            positions = _descend(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A full-text index over ``symbols``, which must end with a unique sentinel of 0."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ) -> None:
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._smaller = sizes_to_offsets(np.bincount(symbols))
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Patterns are slices of ``symbols``, where -1 represents a symbol that is not in the index.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (low[active] < high[active]) & (lengths[active] > n_matched)
            ]
        ):
            n_matched += 1
            next_symbols = symbols[starts[active] + lengths[active] - n_matched]
            is_unknown = next_symbols < 0
            high[active[is_unknown]] = low[active[is_unknown]]
            active = active[~is_unknown]
            next_symbols = next_symbols[~is_unknown]
            for bound in (low, high):
                bound[active] = self._smaller[next_symbols] + self._preceding.rank(
                    next_symbols, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Convert suffix array rows to text positions by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    rank = symbols.astype(np.int64)
    base = max(size, int(rank.max()) + 1)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * base + rank[np.minimum(suffixes + prefix_len, size - 1)]
        order = stable_argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = 2 * prefix_len
    return suffix_array


def _descend(
    level: BitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(is_right, level.zeros + ones, positions - ones)
