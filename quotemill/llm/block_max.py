"""Exact top-k dot product search using a block-max inverted index (Ding and Suel, 2011).

Rows are grouped into blocks, and each term's posting list stores its maximum weight per block.
This gives an upper bound on a query's score within each block. Blocks are scored in descending
order of upper bound, stopping when no remaining bound exceeds the k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quotemill.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)

BLOCK_ROWS = 64


class SparseRows(NamedTuple):
    """CSR-format vectors with positive weights. Row ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of the row at ``index``."""
        span = slice(self.bounds[index], self.bounds[index + 1])
        return self.terms[span], self.weights[span]


class BlockMaxIndex:
    """Block-max inverted index over ``n_terms`` terms. Every row must have at least one term."""

    def __init__(
        self, rows: SparseRows, n_terms: int, block_rows: int = BLOCK_ROWS
    ) -> None:
        row_ids = sizes_to_segment_ids(np.diff(rows.bounds))
        # Cluster rows by their highest-weighted term to keep the upper bounds tight.
        top_entries = np.lexsort((-rows.weights, row_ids))[rows.bounds[:-1]]
        self._rows = np.lexsort((-rows.weights[top_entries], rows.terms[top_entries]))
        positions = stable_argsort(self._rows)[row_ids]

        order = np.lexsort((positions, rows.terms))
        terms = rows.terms[order]
        self._weights = rows.weights[order]
        self._block_rows = block_rows
        blocks, self._slots = np.divmod(positions[order], block_rows)
        # A run holds the postings of one term within one block.
        runs = np.flatnonzero(run_start_mask(terms, blocks))
        self._run_blocks, self._run_maxima = blocks[runs], np.maximum.reduceat(
            self._weights, runs
        )
        self._run_starts = runs
        self._run_sizes = np.diff(runs, append=len(terms))
        self._runs_per_term = np.bincount(terms[runs], minlength=n_terms)
        self._first_runs = sizes_to_offsets(self._runs_per_term)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows sharing a term with the query and their scores, highest first.

        Ties at the cutoff are broken deterministically for a given index.
        """
        runs = concat_ranges(self._first_runs[terms], self._runs_per_term[terms])
        query_weights = np.repeat(weights, self._runs_per_term[terms])
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = stable_argsort(block_order)[blocks]

        positions = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_scored = 0
        while n_scored < len(upper_bounds) and (
            len(scores) < k or upper_bounds[block_order[n_scored]] > scores[-1]
        ):
            in_batch = (block_ranks >= n_scored) & (block_ranks < 2 * n_scored + 4)
            sizes = self._run_sizes[runs[in_batch]]
            postings = concat_ranges(self._run_starts[runs[in_batch]], sizes)
            bins = (
                np.repeat((block_ranks[in_batch] - n_scored) * self._block_rows, sizes)
                + self._slots[postings]
            )
            batch_scores = np.bincount(
                bins,
                np.repeat(query_weights[in_batch], sizes) * self._weights[postings],
            )
            batch_ranks, slots = np.divmod(
                np.flatnonzero(batch_scores), self._block_rows
            )
            positions = np.append(
                positions,
                block_order[n_scored + batch_ranks] * self._block_rows + slots,
            )
            scores = np.append(scores, batch_scores[batch_scores != 0])
            top_k = np.argsort(-scores, kind="stable")[:k]
            positions = positions[top_k]
            scores = scores[top_k]
            n_scored = 2 * n_scored + 4
        return self._rows[positions], scores
