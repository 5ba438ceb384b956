"""Word and n-gram hashing, and Smith-Waterman local alignment of word hash sequences."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallymill.llm.texts import TokenizedTexts, split_words

MATCH, MISMATCH, GAP = 2, -1, -1

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Scripts written without spaces get one token per character. Non-ASCII punctuation, symbols and spaces are separators.
_UNICODE_SEPARATOR_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\p{L}\p{N}\p{M}]"
)
_NGRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Each scoring matrix cell packs the alignment's start offset into this many low bits, and its score into the high bits.
_START_BITS = 32


class Alignment(NamedTuple):
    score: int
    start: int
    stop: int


def hash_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts, ignoring case and punctuation. Return the tokens and a hash for each vocabulary entry."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, r" \1 "
    )
    tokens = split_words(normalized, _ASCII_SEPARATORS)
    vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)
    return tokens, np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram formed by the words at ``offsets`` from each position. The first offset must be 0.

    Hashes of n-grams that run past the end of a text are invalid. A hash depends on the words, not on their offsets.
    """
    ngram_hashes = word_hashes
    for offset in offsets[1:]:
        ngram_hashes = ngram_hashes * _NGRAM_HASH_MULTIPLIER + np.roll(
            word_hashes, -offset
        )
    return ngram_hashes


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment's score and word span in ``passage``, keeping one matrix row at a time."""
    match, mismatch, gap = (weight << _START_BITS for weight in (MATCH, MISMATCH, GAP))
    row = best = initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * gap
    for word in query:
        candidates = np.maximum(initial_row, row + gap)
        candidates[1:] = np.maximum(
            candidates[1:], row[:-1] + np.where(passage == word, match, mismatch)
        )
        # With a linear gap penalty, the dependency on the left cell reduces to a cumulative maximum.
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    stop = int(np.argmax(best >> _START_BITS))
    score, start = divmod(int(best[stop]), 1 << _START_BITS)
    return Alignment(score, start, stop)
