"""Katz backoff computations on a single shard of n-grams.

An n-gram array has one row per word position and one column per n-gram.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from quotemill.llm.arrays import (
    mix64,
    sizes_to_segment_ids,
    run_start_mask,
    stable_argsort,
)
from quotemill.llm.cells import pack, unpack
from quotemill.llm.token_blocks import FIRST_ID

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(histogram: np.ndarray) -> np.ndarray:
    """Return the Katz discount to subtract from each count.

    ``histogram[r]`` is the number of n-grams seen ``r`` times. On a small or atypical corpus the
    discount ratios can fall outside (0, 1). The cutoff is then lowered, falling back to an absolute
    discount of 0.5 if no cutoff is valid. The last entry, 0, applies to all larger counts.
    """
    discounts = np.zeros(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            histogram[1 : cutoff + 2].all()
            and (correction := (cutoff + 1) * histogram[cutoff + 1] / histogram[1]) < 1
        ):
            adjusted_counts = (counts + 1) * histogram[counts + 1] / histogram[counts]
            ratios = (adjusted_counts / counts - correction) / (1 - correction)
            if ((ratios > 0) & (ratios < 1)).all():
                discounts[counts] = counts * (1 - ratios)
                return discounts
    discounts[1:-1] = 0.5
    return discounts


def count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return a histogram of ``counts``, truncated to the range ``good_turing_discounts`` uses."""
    return np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), weights, MAX_DISCOUNTED_COUNT + 3
    )[:-1]


def sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in sorted order and the total count of each."""
    sort_order = stable_argsort(ngrams[-1])
    for words in ngrams[-2::-1]:
        sort_order = sort_order[stable_argsort(words[sort_order])]
    run_starts = np.flatnonzero(run_start_mask(*ngrams.take(sort_order, axis=1)))
    return ngrams.take(sort_order[run_starts], axis=1), np.add.reduceat(
        counts[sort_order], run_starts, dtype=np.int64
    )


def normalise(
    totals: np.ndarray, leftover: np.ndarray, lower_order_mass: np.ndarray
) -> list[np.ndarray]:
    """Return each context's count denominator and the log10 backoff weight that normalises it.

    ``leftover`` is the count mass left for backoff, and ``lower_order_mass`` is the total
    probability of the context's stored n-grams at the next lower order. A context with no leftover
    mass gets a pseudocount of 1, so that no word has zero probability.
    """
    totals = totals + (leftover == 0)
    leftover = np.where(leftover == 0, 1, leftover)
    return [
        totals,
        np.log10(
            leftover / totals / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
        ),
    ]


class Unigrams:
    """Unigram counts and probabilities by token id, built from the number of words per count.

    Ids are assigned by descending count, and N tokens have fewer than ``sqrt(2 N)`` distinct
    counts, which bounds the broadcast size. The leftover probability mass is split among unseen
    words, whose number comes from the Chao estimator, so gibberish scores below any known word.
    """

    def __init__(self, descending_counts: np.ndarray, words: np.ndarray) -> None:
        self.tokens = int(descending_counts @ words)
        self.words = int(words.sum())
        if FIRST_ID + self.words > 1 << 32:
            raise ValueError(f"{self.words} distinct words do not fit 32-bit ids")
        histogram = count_of_counts(descending_counts, words)
        self.unseen_words = max(
            1.0, histogram[1] * (histogram[1] - 1) / (2 * histogram[2] + 2)
        )
        discounts = good_turing_discounts(histogram).take(
            descending_counts, mode="clip"
        )
        leftover = discounts @ words
        adjusted_counts = np.append(
            (leftover or 1) / self.unseen_words, descending_counts - discounts
        )
        self._log_probs = np.log10(adjusted_counts / (self.tokens + (leftover == 0)))
        self._counts = np.append(0, descending_counts)
        self._first_ids = FIRST_ID + np.cumsum(words) - words

    def counts(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's count in the training corpus."""
        return self._counts[np.searchsorted(self._first_ids, token_ids, "right")]

    def log_probs(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's unigram log10 probability."""
        return self._log_probs[np.searchsorted(self._first_ids, token_ids, "right")]


class NgramTable(NamedTuple):
    """N-grams sorted by context. Context ``i`` spans ``sizes[i]`` ``words`` and ``counts``."""

    words: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    contexts: np.ndarray

    @classmethod
    def unpack(cls, data: bytes) -> NgramTable:
        """Deserialize a table written by ``pack``."""
        columns = unpack(data)
        return cls(*columns[:5], np.array(columns[5:]))

    def pack(self) -> bytes:
        """Serialize the table as a cell payload."""
        return pack(*self[:5], *self.contexts)

    def grams(self) -> np.ndarray:
        """Expand the table into a full n-gram array."""
        return np.vstack([np.repeat(self.contexts, self.sizes, axis=1), self.words])


class Trie:
    """Exact-match index of a table's contexts and n-grams, with a hash table per word position."""

    def __init__(self, table: NgramTable) -> None:
        self.table, self._levels = table, []
        nodes = np.zeros(len(table.sizes), np.int64)
        for words in table.contexts:
            nodes, edges = pd.factorize(_hash_edges(nodes, words))
            self._levels.append(pd.Index(edges))
        self._leaves = pd.Index(
            _hash_edges(sizes_to_segment_ids(table.sizes), table.words)
        )

    def contexts(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's index in the table, or -1 if it is missing."""
        nodes = np.zeros(contexts.shape[1], np.int64)
        for level, words in zip(self._levels, contexts):
            nodes = level.get_indexer(_hash_edges(nodes, words))
        return nodes

    def look_up(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's count, context total and backoff weight, or 0 where missing."""
        context_ids = self.contexts(ngrams[:-1])
        ngram_ids = self._leaves.get_indexer(_hash_edges(context_ids, ngrams[-1]))
        lookups = zip(
            (self.table.counts, *self.table[3:5]), (ngram_ids, context_ids, context_ids)
        )
        return [np.append(values, 0)[indices] for values, indices in lookups]


class NgramLayer(NamedTuple):
    """Broadcast metadata for one n-gram order: its shard layout and its most frequent n-grams.

    N-grams are sharded by context. Frequent contexts are salted across several shards, and
    ``lanes`` holds the number of salt buckets for each. ``frequent`` stores those contexts' totals,
    backoff weights and most common n-grams. There are at most a few dozen such contexts and n-grams
    per shard, which bounds the broadcast size.
    """

    shards: int
    discounts: np.ndarray
    lanes: np.ndarray
    frequent: Trie

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard each n-gram maps to, whether or not it is stored."""
        hashes = np.zeros(ngrams.shape[1], np.uint64)
        for words in ngrams[:-1]:
            hashes = mix64(hashes ^ words)
        shards = (hashes >> np.uint64(2)).view(np.int64)
        frequent_ids = self.frequent.contexts(ngrams[:-1])
        salted = np.flatnonzero(frequent_ids >= 0)
        shards[salted] += ngrams[-1, salted] % self.lanes[frequent_ids[salted]]
        return shards % self.shards

    def step(
        self, ngrams: np.ndarray, shard: Trie | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backoff step, returning a mask of the stored n-grams and a log10 term for each.

        The term is the probability if the n-gram is stored, and the backoff weight otherwise.
        """
        counts, totals, log_terms = self.frequent.look_up(ngrams)
        if shard is not None:
            counts, shard_totals, shard_backoffs = shard.look_up(ngrams)
            log_terms = np.where(totals, log_terms, shard_backoffs)
            totals = np.where(totals, totals, shard_totals)
        is_stored = counts > 0
        discounted = counts[is_stored] - self.discounts.take(
            counts[is_stored], mode="clip"
        )
        log_terms[is_stored] = np.log10(discounted / totals[is_stored])
        return is_stored, log_terms


def _hash_edges(nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(nodes.astype(np.uint64) << np.uint64(32) | words)
