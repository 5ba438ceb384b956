"""The gap-weighted subsequence kernel between words (Lodhi et al., JMLR 2002).

A word is represented as a vector of its three-character subsequences, with weights that decay per skipped character.
So "idiiot" and "idjiot" still share most features with "idiot". Words are padded with a space at each end to mark their
boundaries. The kernel is the cosine similarity of two vectors to the fourth power, which suppresses weak matches.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.texts import iter_block_slices, buffers

GAP_DECAY = 0.6
MAX_SKIPPED = 2

# Subsequences are hashed into this many bits. A word has about fifty, so collisions within a word are rare.
_SLOT_BITS = 20
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_BYTES_PER_BATCH = 8 << 10


class LandmarkIndex:
    """An inverted index from subsequences to a fixed list of landmark words, for batched kernel evaluation.

    Subsequences that skip more than ``max_skipped`` characters are ignored. Set it to the length of the longest word
    for the untruncated kernel, whose cost is quadratic in that length.
    """

    def __init__(self, words: Sequence[str], max_skipped: int = MAX_SKIPPED):
        self.words = list(words)
        self.max_skipped = max_skipped
        landmark_idx, slots, weights = _vectorize_subsequences(
            pa.array(self.words, pa.string()), max_skipped
        )
        order = np.argsort(slots, kind="stable")
        self._landmark = landmark_idx[order]
        self._slot = slots[order]
        self._weight = weights[order]

    def project(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by a vector or matrix with one row per landmark."""
        n_landmarks = len(self.words)
        slot_offsets = np.append(
            0, np.cumsum(np.bincount(self._slot, minlength=1 << _SLOT_BITS))
        ).astype(np.int32)
        projected = np.zeros((len(words), *coefficients.shape[1:]), np.float32)
        for block in iter_block_slices(words, _BYTES_PER_BATCH):
            word_idx, slots, weights = _vectorize_subsequences(
                words[block], self.max_skipped
            )
            n_postings = slot_offsets[slots + 1] - slot_offsets[slots]
            query_idx = np.repeat(np.arange(len(slots)), n_postings)
            posting_idx = (
                np.arange(len(query_idx))
                + (slot_offsets[slots + 1] - np.cumsum(n_postings))[query_idx]
            )
            n_words = block.stop - block.start
            flat_idx = word_idx[query_idx] * n_landmarks + self._landmark[posting_idx]
            cosines = np.bincount(
                flat_idx,
                weights[query_idx] * self._weight[posting_idx],
                n_words * n_landmarks,
            )
            kernel = np.square(np.square(cosines.astype(np.float32)))
            projected[block] = kernel.reshape(n_words, n_landmarks) @ coefficients
        return projected

    def whitening(self) -> np.ndarray:
        """Compute the Nystroem projection matrix. Dot products of projected words approximate their kernel."""
        gram = self.project(pa.array(self.words, pa.string()), np.eye(len(self.words)))
        eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )


def _vectorize_subsequences(
    words: pa.Array, max_skipped: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's L2-normalized sparse subsequence vector as ``(word_idx, slots, weights)`` arrays."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_to_word = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    first, second, third = (
        code_points * multiplier for multiplier in _HASH_MULTIPLIERS
    )

    occurrences = []
    skip_bits = max_skipped.bit_length()
    for second_offset, third_offset in combinations(range(1, max_skipped + 3), 2):
        starts = np.flatnonzero(
            char_to_word[:-third_offset] == char_to_word[third_offset:]
        )
        slots = (
            first[starts]
            + second[starts + second_offset]
            + third[starts + third_offset]
        ) >> (32 - _SLOT_BITS)
        occurrences.append(
            (char_to_word[starts] << _SLOT_BITS | slots) << skip_bits | third_offset - 2
        )
    keys, n_skipped = np.divmod(np.sort(np.concatenate(occurrences)), 1 << skip_bits)

    is_new_key = np.diff(keys, prepend=-1) > 0
    weights = np.bincount(
        np.cumsum(is_new_key) - 1, (GAP_DECAY ** np.arange(max_skipped + 1))[n_skipped]
    )
    word_idx = keys[is_new_key] >> _SLOT_BITS
    slots = keys[is_new_key] & ((1 << _SLOT_BITS) - 1)
    return (
        word_idx,
        slots,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )
