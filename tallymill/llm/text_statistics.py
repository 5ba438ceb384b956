"""Per-text word and character counts, shared by the quality rules and the quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallymill.functions import ColumnOrName
from tallymill.llm.texts import (
    BLOCK_BYTES,
    WHITESPACE,
    TokenizedTexts,
    buffers,
    offsets_to_parent_indices,
    map_text_blocks,
    split_words,
    to_utf8_bytes,
)

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_UTF8_CONTINUATIONS = range(0x80, 0xC0)
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITESPACE and byte not in _UTF8_CONTINUATIONS
    ),
    "n_symbols": SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
_STATISTIC_NAMES = ["n_words", "n_distinct_words", "n_repeat_words", *_COUNTED_BYTES]


def text_statistics(text: ColumnOrName) -> Column:
    """Compute a struct of exact word and character counts, all 0 for a null or empty text.

    - ``n_words``, ``n_distinct_words``: words are split on ASCII whitespace and compared without normalization.
    - ``n_repeat_words``: words in any trigram that occurs more than once, including its first occurrence.
    - ``word_chars``: code points inside words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``, ``n_exclamations``: ASCII characters of each class.
    """
    return map_text_blocks(
        _compute_statistics,
        to_utf8_bytes(text),
        ", ".join(f"{name} bigint" for name in _STATISTIC_NAMES),
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = buffers(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for histogram, (start, stop) in zip(histograms, pairwise(offsets.tolist())):
        for block_start in range(start, stop, BLOCK_BYTES):
            histogram += np.bincount(
                data[block_start : min(block_start + BLOCK_BYTES, stop)], minlength=256
            )
    char_counts = [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _COUNTED_BYTES.values()
    ]
    return pa.StructArray.from_arrays(
        [*_count_words(split_words(texts)), *char_counts], _STATISTIC_NAMES
    )


def _count_words(words: TokenizedTexts) -> list[np.ndarray]:
    """Count the total words, distinct words and words in repeated n-grams for each text."""
    text_idx = offsets_to_parent_indices(words.offsets)
    n_texts = len(words.offsets) - 1
    word_ids = _factorize(text_idx * len(words.vocabulary) + words.codes)
    is_first_occurrence = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0

    # Texts never share word ids, so an n-gram that crosses a text boundary cannot match any other.
    ngram_ids = word_ids
    for shift in range(1, REPEAT_WINDOW):
        ngram_ids = _factorize(ngram_ids[:-1] * len(word_ids) + word_ids[shift:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    counts = [
        np.bincount(text_idx[mask], minlength=n_texts)
        for mask in (is_first_occurrence, in_repeated_ngram)
    ]
    return [np.diff(words.offsets), *counts]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer ids, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
