"""Per-task steps of the suffix-array search: sampling suffixes, sorting them and comparing adjacent ones.

A *window* is any ``window_len`` consecutive bytes of a text. Its *minimizer* is the ``minimizer_len``-byte substring
with the smallest hash, and its *anchor* is the minimizer's position, so equal windows have their anchor at the same
offset. Adjacent windows usually share an anchor, and the bytes they span form a *piece* (a super-k-mer). Sorting only
the suffixes that start at anchors therefore groups equal windows at a fraction of the cost of sorting every suffix.
See Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A sort key is up to seven bytes of a string, zero-padded and followed by a length byte.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * n)) for n in range(_KEY_BYTES + 1)], np.uint64
)
_BYTE_STEPS = np.array([1 << (8 * n) for n in range(8)], np.uint64)
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
# 2**64 divided by the golden ratio. Its powers serve as hash multipliers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class ByteStrings:
    """A collection of byte strings in one buffer, where string ``i`` is ``data[starts[i]:stops[i]]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        self._eight_bytes_at = np.ndarray(
            len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        self._starts, self._stops = starts, stops

    def ranks(self) -> np.ndarray:
        """Rank each string by the number of smaller ones, using multikey quicksort (Bentley and Sedgewick, 1997).

        Each iteration splits all unsorted partitions three ways, each around a random pivot key. Only the strings
        whose key equals the pivot advance to their next key.
        """
        n = len(self._starts)
        rank = np.zeros(n, np.int64)
        depth = np.zeros(n, np.int64)
        pivots = np.zeros(n, np.uint64)
        active = np.random.default_rng(0).permutation(n)
        while len(active):
            partition, (key, size) = rank[active], self._keys(active, depth[active])
            pivots[partition] = key
            is_less, is_equal = key < pivots[partition], key == pivots[partition]
            n_less, n_equal = (
                np.bincount(partition[mask], minlength=n)[partition]
                for mask in (is_less, is_equal)
            )
            rank[active] = partition = (
                partition + n_less * ~is_less + n_equal * ~(is_less | is_equal)
            )
            depth[active[is_equal]] += _KEY_BYTES
            active = active[
                (np.bincount(partition)[partition] > 1)
                & ~(is_equal & (size < _KEY_BYTES))
            ]
        return rank

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bytes, of strings ``left[i]`` and ``right[i]``."""
        lcp, active = np.zeros(len(left), np.int64), np.arange(len(left))
        while len(active):
            (a, a_size), (b, b_size) = (
                self._keys(side[active], lcp[active]) for side in (left, right)
            )
            n_matched = np.minimum(
                8 - np.searchsorted(_BYTE_STEPS, a ^ b, "right"),
                np.minimum(a_size, b_size),
            )
            lcp[active] += n_matched
            active = active[n_matched == _KEY_BYTES]
        return lcp

    def _keys(
        self, indices: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = self._starts[indices] + depth
        size = np.minimum(self._stops[indices] - positions, _KEY_BYTES)
        return (
            self._eight_bytes_at[positions] & _KEY_MASKS[size] | size.astype(np.uint64),
            size,
        )


class Pieces(NamedTuple):
    """A columnar batch of pieces. ``text`` is the text index, and ``start`` and ``anchor`` are offsets into that text.

    ``lead_hash`` is the minimizer's hash. Where a text repeats with a short period, pieces are run-length encoded:
    one entry represents ``copies`` consecutive identical pieces.
    """

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    n_windows: np.ndarray
    lead_hash: np.ndarray
    copies: np.ndarray

    def where(self, selection: np.ndarray) -> "Pieces":
        return self._make(column[selection] for column in self)


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window_len: int, minimizer_len: int
) -> Iterator[Pieces]:
    """Yield pieces that cover each window of each text exactly once. Memory use is independent of text length."""
    for base in range(0, len(data) - window_len + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + window_len - 1]
        hashes = _hash_prefixes(chunk, minimizer_len)
        anchors = _sliding_argmin(hashes, window_len - minimizer_len + 1)

        is_piece_start = np.append(True, anchors[1:] != anchors[:-1])
        is_piece_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(anchors)]))]
            - base
        ] = True
        starts = np.flatnonzero(is_piece_start)
        text_idx = np.searchsorted(offsets, base + starts, "right") - 1
        n_windows = (
            np.minimum(
                np.append(starts[1:], len(anchors)),
                offsets[text_idx + 1] - base - window_len + 1,
            )
            - starts
        )
        shift = base - offsets[text_idx]
        anchor = anchors[starts]
        pieces = Pieces(
            text_idx,
            starts + shift,
            anchor + shift,
            n_windows,
            hashes[anchor].view(np.int64),
            n_windows,
        )

        # A piece duplicates the previous one if its bytes equal those n_windows positions earlier.
        is_duplicate = np.append(
            False,
            (np.diff(text_idx) == 0)
            & (np.diff(n_windows) == 0)
            & (np.diff(pieces.lead_hash) == 0),
        )
        for period in np.unique(n_windows[is_duplicate & (n_windows > 0)]):
            candidates = np.flatnonzero(is_duplicate & (n_windows == period))
            n_mismatches = np.append(0, np.cumsum(chunk[period:] != chunk[:-period]))
            is_duplicate[candidates] = (
                n_mismatches[starts[candidates] - period]
                == n_mismatches[starts[candidates] + window_len - 1]
            )
        run_starts = np.flatnonzero(~is_duplicate)
        pieces = pieces.where(run_starts)._replace(
            copies=np.diff(run_starts, append=len(starts))
        )
        yield pieces.where(pieces.n_windows > 0)


def find_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    window_len: int,
    minimizer_len: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort one bucket of pieces and find the windows that occur in more than one piece.

    ``anchors`` are relative to the start of each piece. All windows of a piece overlap at its anchor, so the repeated
    ones cover a single span. Returns the start and stop of each piece's span (empty unless start < stop), and the
    indices of the distinct pieces that share their minimizer with the bucket's first or last suffix.
    """
    anchor_pos = offsets[:-1] + anchors
    suffixes = ByteStrings(data, anchor_pos, offsets[1:])
    reversed_prefixes = ByteStrings(
        data[::-1], len(data) - anchor_pos - minimizer_len, len(data) - offsets[:-1]
    )
    backward_ranks = reversed_prefixes.ranks()
    _, distinct, inverse, counts = np.unique(
        suffixes.ranks() * len(anchor_pos) + backward_ranks,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )

    backward_order = np.argsort(backward_ranks[distinct])
    backward_pos = np.argsort(backward_order)
    forward_lcp, max_forward_lcp = _common_prefix_lengths(suffixes, distinct)
    backward_lcp, max_backward_lcp = _common_prefix_lengths(
        reversed_prefixes, distinct[backward_order]
    )
    max_backward_lcp = max_backward_lcp[backward_pos]

    # Two pieces share a window if enough bytes match on both sides of their anchors.
    min_offset = np.full(len(distinct), window_len)
    max_offset = np.zeros(len(distinct), np.int64)
    for anchor_offset in range(window_len - minimizer_len + 1):
        active = np.flatnonzero(
            (max_forward_lcp >= window_len - anchor_offset)
            & (max_backward_lcp >= anchor_offset + minimizer_len)
        )
        if len(active) > 1:
            forward_group = np.cumsum(forward_lcp < window_len - anchor_offset)[active]
            backward_group = np.cumsum(backward_lcp < anchor_offset + minimizer_len)[
                backward_pos[active]
            ]
            _, window_ids = np.unique(
                forward_group * (len(anchor_pos) + 1) + backward_group,
                return_inverse=True,
            )
            repeated = active[np.bincount(window_ids)[window_ids] > 1]
            min_offset[repeated], max_offset[repeated] = (
                np.minimum(min_offset[repeated], anchor_offset),
                anchor_offset,
            )

    is_duplicate = counts[inverse] > 1
    starts = np.where(is_duplicate, 0, anchors - max_offset[inverse])
    stops = np.where(
        is_duplicate, np.diff(offsets), anchors - min_offset[inverse] + window_len
    )
    minimizer_ids = np.cumsum(forward_lcp < minimizer_len)
    return (
        starts,
        stops,
        distinct[
            (minimizer_ids == minimizer_ids[0]) | (minimizer_ids == minimizer_ids[-1])
        ],
    )


def _common_prefix_lengths(
    strings: ByteStrings, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted string's LCP length with its predecessor, and its maximum LCP length with any other string."""
    lcp = np.append(0, strings.common_prefix(order[:-1], order[1:]))
    return lcp, np.maximum(lcp, np.append(lcp[1:], 0))


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a range from 1 to ``width`` positions by repeatedly merging it with a shifted copy."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift


def _hash_prefixes(data: np.ndarray, prefix_len: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    for level, shift in enumerate(_doubling_shifts(prefix_len)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, 1 << level, 1 << 64))
            + hashes[shift:]
        )
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes by their upper 32 bits. Ties go to the lowest index."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(width):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return (minima & _POSITION_MASK).view(np.int64)
