"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each possible element has a strip of the plane with a weight axis and a rank axis. Darts are points
of a single hash-seeded Poisson process over all strips. A weighted set covers each of its elements'
strips up to the element's weight. Every dart is assigned to one signature coordinate, which stores
the minimum-rank dart that hits the set. Two sets then agree on a coordinate with a probability
equal to their weighted Jaccard similarity. For a set of n elements, k coordinates require about
n + k log k darts, whereas k independent hash functions would require n k hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    iter_balanced_slices,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from quotemill.llm.words import WHITE_SPACE, hash_words, split_words

SHINGLE_WORDS = 5
DARTS_PER_BATCH = 1 << 16
# The Poisson(1) CDF, scaled to the range of 64-bit hashes.
POISSON_CDF = np.cumsum(
    [2**64 / math.e / math.factorial(k) for k in range(16)]
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """Sparse sets in CSR layout: set ``i`` is ``bounds[i]:bounds[i + 1]``, sorted by element."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def part(self, start: int, stop: int) -> WeightedSets:
        """Return the sets with indices in ``[start, stop)``."""
        low, high = self.bounds[start], self.bounds[stop]
        bounds = self.bounds[start : stop + 1] - low
        return WeightedSets(self.elements[low:high], self.weights[low:high], bounds)

    def similarities(self, query_indices: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the exact weighted Jaccard similarity of each query set to all sets.

        This is the sum of element-wise minimum weights divided by the sum of maximum weights.
        """
        vocabulary, codes = np.unique(self.elements, return_inverse=True)
        total_weights = np.add.reduceat(self.weights, self.bounds[:-1])
        for i in query_indices:
            query = np.zeros(len(vocabulary))
            span = slice(*self.bounds[i : i + 2])
            query[codes[span]] = self.weights[span]
            intersection = np.add.reduceat(
                np.minimum(self.weights, query[codes]), self.bounds[:-1]
            )
            yield intersection / (total_weights + total_weights[i] - intersection)


def weighted_shingles(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> WeightedSets:
    """Hash each text's shingles of ``shingle_size`` words, weighted by ``1 + ln(occurrences)``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shorter or empty text produces a
    single shingle. Log scaling prevents a heavily repeated phrase from dominating the rest of
    the text.
    """
    words = split_words(texts, WHITE_SPACE)
    padding = np.maximum(shingle_size - words.counts, 0)
    hashes = hash_words(words.vocabulary)[words.codes]
    hashes = np.insert(hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    rolling_hashes = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[offset : offset + len(rolling_hashes)]

    shingle_counts = words.counts + padding - shingle_size + 1
    shingles = rolling_hashes[
        concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], shingle_counts)
    ]
    bounds = sizes_to_offsets(shingle_counts)
    for low, high in pairwise(bounds.tolist()):
        shingles[low:high].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts, append=len(shingles)))
    return WeightedSets(
        shingles[run_starts], weights, np.searchsorted(run_starts, bounds)
    )


def signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return ``n_hashes`` 64-bit values per set, identifying each coordinate's min-rank dart."""
    n_darts = math.ceil(n_hashes * (math.log(n_hashes) + 1))
    slices = iter_balanced_slices(np.diff(sets.bounds) + n_darts, DARTS_PER_BATCH)
    ranks = [
        _find_min_rank_darts(sets.part(s.start, s.stop), n_hashes, n_darts)
        for s in slices
    ]
    return np.concatenate(ranks).view(np.uint64)


def band_keys(minhashes: np.ndarray, n_bands: int) -> np.ndarray:
    """Split signatures into ``n_bands`` equal LSH bands and hash each, with its index, to a key."""
    keys = np.tile(mix64(np.arange(n_bands, dtype=np.uint64)), (len(minhashes), 1))
    for coordinates in np.split(minhashes, minhashes.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ coordinates)
    return keys.view(np.int64)


def _find_min_rank_darts(sets: WeightedSets, n_hashes: int, n_darts: int) -> np.ndarray:
    # Split strips into unit-weight bins, and bins into unit-rank regions. A region's hash
    # determines the number and positions of its darts, so they are the same for every set.
    bins_per_element = np.ceil(sets.weights).astype(np.int64)
    levels = concat_ranges(0, bins_per_element)
    bin_seeds = _draw_random_values(np.repeat(sets.elements, bins_per_element), levels)
    coverage = np.repeat(sets.weights, bins_per_element) - levels
    set_ids = np.repeat(sizes_to_segment_ids(np.diff(sets.bounds)), bins_per_element)

    total_weights = np.add.reduceat(sets.weights, sets.bounds[:-1])
    min_ranks = np.full((len(total_weights), n_hashes), np.inf)
    rank_starts = np.zeros(len(total_weights), np.int64)
    while len(bin_seeds):
        rank_stops = np.ceil(n_darts / total_weights).astype(np.int64)
        regions_per_bin = (rank_stops - rank_starts)[set_ids]
        bin_ids = sizes_to_segment_ids(regions_per_bin)
        base_ranks = concat_ranges(rank_starts[set_ids], regions_per_bin)
        region_seeds = _draw_random_values(bin_seeds[bin_ids], base_ranks)
        darts_per_region = np.searchsorted(POISSON_CDF, region_seeds)
        region_ids = sizes_to_segment_ids(darts_per_region)
        darts = _draw_random_values(
            region_seeds[region_ids], concat_ranges(0, darts_per_region)
        )
        bin_ids = bin_ids[region_ids]

        ranks = (
            base_ranks[region_ids] + (darts >> np.uint64(16)).view(np.int64) * 2.0**-48
        )
        boundary_ids = np.flatnonzero((coverage < 1)[bin_ids])
        ranks[
            boundary_ids[
                mix64(darts[boundary_ids]) * 2.0**-64 >= coverage[bin_ids[boundary_ids]]
            ]
        ] = np.inf
        coordinates = (darts.view(np.int64) & 0xFFFF) * n_hashes >> 16
        np.minimum.at(
            min_ranks.ravel(), set_ids[bin_ids] * n_hashes + coordinates, ranks
        )

        is_pending = np.isinf(min_ranks).any(axis=1)[set_ids]
        bin_seeds = bin_seeds[is_pending]
        coverage = coverage[is_pending]
        set_ids = set_ids[is_pending]
        rank_starts = rank_stops
        n_darts = n_darts + 2 * n_hashes
    return min_ranks


def _draw_random_values(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's pseudorandom sequence."""
    return mix64(seeds + indices.view(np.uint64) * GOLDEN_GAMMA)
