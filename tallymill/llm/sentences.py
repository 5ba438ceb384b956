"""Sentence splitting and word normalization, shared by training and scoring."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, regexp_replace, sort_array, transform

from tallymill.functions import ColumnOrName
from tallymill.llm.texts import (
    buffers,
    offsets_to_parent_indices,
    map_text_blocks,
    sanitize_utf8,
    split_words,
)

# Longer sentences are scored with a sliding window of this many words, so that weak matches cannot accumulate.
WINDOW_WORDS = 24
# Similarly, longer words are split into windows of this many characters, with 50% overlap.
WINDOW_CHARS = 64

_SENTENCE_END_PATTERN = r"[.!?…。！？][^\p{L}\p{N}]*$"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"
_SPACED_LETTER_PATTERN = r" (?=\p{L}(?!\p{L}))(?<=(?<!\S)\p{L} )"


class Sentences(NamedTuple):
    """Dictionary-encoded sentences: ``codes[word_offsets[s]:word_offsets[s + 1]]`` is sentence ``s``.

    Codes index into ``vocabulary``. Text ``t`` contains the sentences ``offsets[t]:offsets[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray


def join_spaced_letters(text: ColumnOrName) -> Column:
    """Rejoin words written as spaced letters, such as "s p e l l e d". Null becomes an empty string."""
    return regexp_replace(sanitize_utf8(text), _SPACED_LETTER_PATTERN, "")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at sentence terminators and newlines. Words are lowercased and keep only letters and digits.

    Punctuation inside a token may obfuscate one word or separate several, so the joined form is emitted first,
    followed by its parts.
    """
    words = split_words(texts)
    raw_words = words.vocabulary.cast(pa.string())
    variants = _normalize_word_variants(raw_words)
    encoded = variants.values.dictionary_encode()
    variant_codes = pa.ListArray.from_arrays(variants.offsets, encoded.indices).take(
        words.codes
    )

    is_start = np.append(
        True,
        pc.match_substring_regex(raw_words, _SENTENCE_END_PATTERN).to_numpy(False)[
            words.codes
        ],
    )
    is_start[words.offsets] = True
    is_start[
        np.searchsorted(
            words.byte_starts, np.flatnonzero(buffers(texts)[0] == ord("\n"))
        )
    ] = True
    starts = np.flatnonzero(is_start)
    word_offsets = variant_codes.offsets.to_numpy()[starts].astype(np.int64)
    return Sentences(
        encoded.dictionary,
        variant_codes.values.to_numpy(),
        word_offsets,
        np.searchsorted(starts, words.offsets),
    )


def extract_training_sentences(text: ColumnOrName) -> Column:
    """Return each sentence's sorted distinct words as a training example. Long sentences yield several examples."""

    def build_examples(texts: pa.Array) -> pa.Array:
        sentences = split_sentences(texts)
        positions = (
            np.arange(len(sentences.codes))
            - sentences.word_offsets[offsets_to_parent_indices(sentences.word_offsets)]
        )
        example_offsets = np.append(
            np.flatnonzero(positions % WINDOW_WORDS == 0), len(sentences.codes)
        )
        examples = pa.ListArray.from_arrays(
            example_offsets, sentences.vocabulary.take(sentences.codes)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(example_offsets, sentences.word_offsets[sentences.offsets]),
            examples,
        )

    tokenized = map_text_blocks(
        build_examples, join_spaced_letters(text), "array<array<string>>"
    )
    return transform(tokenized, lambda words: sort_array(array_distinct(words)))


def max_window_scores(sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
    """Return each text's maximum sum of integer ``word_scores`` over the distinct words in a window, floored at 0.

    The window slides over each sentence one word at a time, so the result does not depend on window alignment.
    """
    positions = np.arange(len(sentences.codes))
    sentence_ids = offsets_to_parent_indices(sentences.word_offsets)
    sentence_starts = sentences.word_offsets[sentence_ids]
    sentence_ends = sentences.word_offsets[sentence_ids + 1]
    sorted_keys = np.sort(sentences.codes.astype(np.int64) << 32 | positions)
    repeats = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    prev_occurrence = np.full(len(positions), -1)
    prev_occurrence[sorted_keys[repeats + 1] & 0xFFFFFFFF] = (
        sorted_keys[repeats] & 0xFFFFFFFF
    )

    # Each word contributes to the windows that start between this position and its own, inclusive.
    first_window = np.maximum(
        np.maximum(prev_occurrence, positions - WINDOW_WORDS) + 1, sentence_starts
    )
    deltas = np.append(0, -word_scores[sentences.codes])
    np.add.at(deltas, first_window, word_scores[sentences.codes])
    window_scores = np.cumsum(deltas) * np.append(
        (positions == sentence_starts) | (positions + WINDOW_WORDS <= sentence_ends),
        False,
    )
    text_starts = sentences.word_offsets[sentences.offsets]
    return np.maximum(np.maximum.reduceat(window_scores, text_starts)[:-1], 0) * (
        np.diff(text_starts) > 0
    )


def _normalize_word_variants(raw_words: pa.Array) -> pa.ListArray:
    """Return one or more normalized variants for each raw word."""

    def expand_variants(word: str) -> list[str]:
        forms = dict.fromkeys([word.replace(" ", ""), *word.split(" ")])
        stride = WINDOW_CHARS // 2
        return [
            form[start : start + WINDOW_CHARS]
            for form in forms
            for start in range(0, max(len(form) - stride, 1), stride)
        ]

    normalized = pc.utf8_trim(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_words), _NON_ALPHANUMERIC_PATTERN, " "
        ),
        " ",
    )
    needs_expansion = pc.or_(
        pc.match_substring(normalized, " "),
        pc.greater(pc.utf8_length(normalized), WINDOW_CHARS),
    )
    singletons = pa.ListArray.from_arrays(np.arange(len(normalized) + 1), normalized)
    expanded = pa.array(
        map(expand_variants, normalized.filter(needs_expansion).to_pylist()),
        singletons.type,
    )
    indices = np.arange(len(singletons))
    indices[needs_expansion.to_numpy(False)] = len(singletons) + np.arange(
        len(expanded)
    )
    return pa.concat_arrays([singletons, expanded]).take(indices)
