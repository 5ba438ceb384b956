"""Top-k retrieval within one shard, using best-first search with range maximum queries over its posting lists.

An *interval* is a contiguous range of the shard's documents, stored as one slice per overlapping posting list. A sparse
table returns the maximum impact of any slice in constant time, and the sum of these maxima is an upper bound on every
score in the interval. The intervals with the highest bounds are split at their highest-impact document, which is scored.
The search stops when no bound reaches the k-th best score, so it is exact even though most documents are never scored.
"""

from typing import NamedTuple

import numpy as np

# Intervals are split in batches. Below this size, the cost of a batch is dominated by fixed overhead.
_MIN_SPLITS_PER_BATCH = 64


class SparseTable:
    """Range maximum queries on slices of up to ``longest`` values. Row ``j`` stores the maxima for length ``2**j``."""

    def __init__(self, values: np.ndarray, longest: int):
        self._rows = np.tile(values, (max(longest, 1).bit_length(), 1))
        for level, (prev_row, row) in enumerate(zip(self._rows, self._rows[1:])):
            half = 1 << level
            np.maximum(prev_row[:-half], prev_row[half:], out=row[:-half])

    def maxima(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum of each slice. Slices must be non-empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.maximum(
            self._rows[level, start], self._rows[level, stop - (1 << level)]
        )


class _Intervals(NamedTuple):
    """Flattened intervals: interval ``i`` has the next ``n_slices[i]`` slices, and ``peak`` is each slice's maximum."""

    n_slices: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    peak: np.ndarray

    def where(self, mask: np.ndarray) -> "_Intervals":
        slice_mask = np.repeat(mask, self.n_slices)
        return _Intervals(
            self.n_slices[mask],
            self.start[slice_mask],
            self.stop[slice_mask],
            self.peak[slice_mask],
        )


class IndexShard:
    """Inverted index of ``n_terms`` terms over ``n_documents`` documents, built from parallel arrays of postings.

    One random permutation orders the documents, and a second breaks ties between impacts. This keeps splits balanced
    even if the input is sorted or has many duplicates. Neither permutation affects the result.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
        n_documents: int,
    ):
        rng = np.random.default_rng(0)
        slot = rng.permutation(n_documents)
        priority = rng.permutation(n_documents)
        self._bits = n_documents.bit_length()
        self._slot = slot
        self._by_priority = np.argsort(priority)
        # Posting lists are concatenated, so a single binary search can find a document in any of them.
        keys = term_ids.astype(np.int64) << self._bits | slot[doc_ids]
        order = np.argsort(keys)
        self._places = np.append(keys[order], np.iinfo(np.int64).max)
        self._impacts = np.append(impacts[order], 0)
        self._list_starts = np.searchsorted(
            self._places, np.arange(n_terms + 1) << self._bits
        )
        max_list_length = int(np.diff(self._list_starts).max(initial=0))
        self._table = SparseTable(
            (impacts << self._bits | priority[doc_ids])[order], max_list_length
        )

    def contenders(
        self, terms: np.ndarray, k: int, external_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k candidate documents for the distinct ``terms``, and their scores.

        Includes every document with a positive score exceeded by fewer than ``k`` in this shard and ``external_scores``.
        """
        empty = np.empty(0, np.int64)
        documents = [empty]
        scores = [empty]
        top_scores = np.sort(external_scores)[-k:]
        frontier = self._intervals(
            np.array([len(terms)]),
            self._list_starts[terms],
            self._list_starts[terms + 1],
        )
        while len(frontier.n_slices):
            threshold = max(top_scores[0], 1) if len(top_scores) == k else 1
            bounds = _segment_sums(frontier.peak >> self._bits, frontier.n_slices)
            top_bounds = np.sort(bounds)[
                -max(_MIN_SPLITS_PER_BATCH, len(bounds) // 2) :
            ]
            if top_bounds[-1] < threshold:
                break
            split_mask = bounds >= max(top_bounds[0], threshold)
            pivots, pivot_scores, halves = self._split(frontier.where(split_mask))
            frontier = _Intervals(
                *map(
                    np.concatenate,
                    zip(frontier.where(~split_mask & (bounds >= threshold)), halves),
                )
            )
            documents.append(pivots)
            scores.append(pivot_scores)
            top_scores = np.sort(np.concatenate([top_scores, pivot_scores]))[-k:]
        return np.concatenate(documents), np.concatenate(scores)

    def _split(
        self, intervals: _Intervals
    ) -> tuple[np.ndarray, np.ndarray, _Intervals]:
        """Split each interval at its highest-impact document. Return the pivots, their scores and the subintervals."""
        n_slices, start, stop, peak = intervals
        low_mask = (1 << self._bits) - 1
        pivots = self._by_priority[
            np.maximum.reduceat(peak, np.cumsum(n_slices) - n_slices) & low_mask
        ]
        pivot_keys = self._places[start] & ~low_mask | np.repeat(
            self._slot[pivots], n_slices
        )
        split_idx = np.searchsorted(self._places, pivot_keys)
        has_term = self._places[split_idx] == pivot_keys
        halves = (
            np.tile(n_slices, 2),
            np.concatenate([start, split_idx + has_term]),
            np.concatenate([split_idx, stop]),
        )
        return (
            pivots,
            _segment_sums(self._impacts[split_idx] * has_term, n_slices),
            self._intervals(*halves),
        )

    def _intervals(
        self, n_slices: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> _Intervals:
        is_nonempty = start < stop
        n_nonempty = _segment_sums(is_nonempty, n_slices)
        start = start[is_nonempty]
        stop = stop[is_nonempty]
        return _Intervals(
            n_nonempty[n_nonempty > 0], start, stop, self._table.maxima(start, stop)
        )


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Lengths must be positive unless ``values`` is empty."""
    return (
        np.add.reduceat(values, np.cumsum(lengths) - lengths, dtype=np.int64)
        if len(values)
        else 0 * lengths
    )
