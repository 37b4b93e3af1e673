"""Threshold retrieval from an inverted index using block-max WAND.

Implements Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with a
fixed threshold instead of the k-th best score, so every entry that meets it is returned. Cursor
updates are vectorized across all queries in a block.
"""

import numpy as np
import pandas as pd

from weirlake.llm.arrays import run_indices, concat_ranges, run_offsets, run_sums


class InvertedIndex:
    """Posting lists with integer weights, plus the maximum weight per term and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ):
        order = np.lexsort([entries, terms])
        bounds = run_offsets(terms[order])
        self.terms = pd.Index(terms[order][bounds[:-1]])
        self._entries = entries[order]
        self._weights = weights[order]
        self._no_entry = int(entries.max(initial=0)) + 1
        self._list_starts = bounds[:-1]
        self._list_ends = bounds[1:]
        self._term_maxima = np.maximum.reduceat(self._weights, self._list_starts)

        term_indices = run_indices(np.diff(bounds))
        self._keys = self._key(term_indices, self._entries)
        block_bounds = run_offsets(
            term_indices, concat_ranges(0, np.diff(bounds)) // block_size
        )
        self._block_maxima = np.maximum.reduceat(self._weights, block_bounds[:-1])
        self._block_lasts = block_bounds[1:] - 1
        self._block_keys = self._keys[self._block_lasts]

    def retrieve(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return matches scoring at least ``threshold`` as three rows: query, entry and score.

        The input pairs each query with each of its distinct terms, as indices into ``self.terms``.
        """
        matches = [np.empty((3, 0), dtype=np.int64)]
        cursors = np.stack([queries, terms, self._list_starts[terms]])
        while True:
            cursors, pivots = self._find_pivots(cursors, threshold)
            if not len(pivots):
                return np.hstack(matches)
            queries, terms, postings = cursors
            bounds = run_offsets(queries)
            query_starts = bounds[:-1]
            query_indices = run_indices(np.diff(bounds))
            is_active = self._entries[postings] <= pivots

            # Block maxima at the pivot give an upper bound on scores until the earliest block end.
            block_maxima = np.zeros_like(terms)
            skip_limits = self._entries[postings]
            block_maxima[is_active], skip_limits[is_active] = self._blocks_at(
                terms[is_active], pivots[is_active]
            )
            is_candidate = (run_sums(block_maxima, bounds) >= threshold)[query_indices]

            weights = np.zeros_like(terms)
            should_score = is_active & is_candidate
            weights[should_score] = self._weights_at(
                terms[should_score], pivots[should_score]
            )
            results = np.stack(
                [queries[query_starts], pivots[query_starts], run_sums(weights, bounds)]
            )
            matches.append(results[:, results[2] >= threshold])

            skip_targets = np.minimum.reduceat(skip_limits, query_starts)[query_indices]
            targets = np.where(is_candidate, pivots + 1, skip_targets)
            postings[is_active] = np.searchsorted(
                self._keys, self._key(terms[is_active], targets[is_active])
            )
            cursors = cursors[:, postings < self._list_ends[terms]]

    def _find_pivots(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each query's cursors and find its pivot: the first entry that may meet the threshold.

        A query with no pivot is finished, and its cursors are dropped.
        """
        cursors = cursors[
            :, np.argsort(self._key(cursors[0], self._entries[cursors[2]]))
        ]
        queries, terms, postings = cursors
        bounds = run_offsets(queries)
        term_maxima = self._term_maxima[terms]
        query_starts = bounds[:-1]
        cursor_counts = np.diff(bounds)
        prefix_sums = np.cumsum(term_maxima)
        upper_bounds = prefix_sums - np.repeat(
            (prefix_sums - term_maxima)[query_starts], cursor_counts
        )
        candidates = np.where(
            upper_bounds >= threshold, self._entries[postings], self._no_entry
        )
        pivots = np.repeat(np.minimum.reduceat(candidates, query_starts), cursor_counts)
        return cursors[:, pivots < self._no_entry], pivots[pivots < self._no_entry]

    def _blocks_at(
        self, terms: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max weight and exclusive end entry of the block that would hold each posting."""
        blocks = np.searchsorted(self._block_keys[:-1], self._key(terms, entries))
        in_range = entries <= self._entries[self._list_ends[terms] - 1]
        block_ends = np.where(
            in_range, self._entries[self._block_lasts[blocks]] + 1, self._no_entry
        )
        return self._block_maxima[blocks] * in_range, block_ends

    def _weights_at(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        keys = self._key(terms, entries)
        postings = np.searchsorted(self._keys[:-1], keys)
        return self._weights[postings] * (self._keys[postings] == keys)

    def _key(self, groups: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return groups * (self._no_entry + 1) + entries
