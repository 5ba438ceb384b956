"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the ``string_kernel`` kernel summed over their words. A Nystroem approximation maps
it to a few hundred landmark features, so the SVM is linear and a sentence's score is a sum of per-word scores. Scoring
therefore only compares distinct words with the landmarks and requires no shuffle.

A text's score is the maximum over its sentences, so an insult is not diluted by a long document.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import compress
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.functions import ColumnOrName
from tallymill.functions.aggregates import total
from tallymill.llm.expressions import let, sigmoid
from tallymill.llm.fitting import (
    fit_linear,
    for_each_label,
    deduplicate_labels,
    logistic,
    sample_per_label,
    squared_hinge,
)
from tallymill.llm.sentences import (
    Sentences,
    max_window_scores,
    join_spaced_letters,
    extract_training_sentences,
    split_sentences,
)
from tallymill.llm.string_kernel import MAX_SKIPPED, LandmarkIndex
from tallymill.llm.texts import map_text_blocks

# Larger blocks have more repeated words, and each distinct word is looked up only once per block.
_SCORING_BLOCK_BYTES = 2 << 20
_WORD_CACHE_BYTES = 6 << 20
# Sum log-odds in fixed point so that a text's score does not depend on the preceding texts.
_FIXED_POINT_UNIT = 2.0**-20
_SENTENCES_PER_BATCH = 500
_WORDS_PER_BATCH = 20_000
# Words are also scored by their character n-grams, so that variants of the same insult pool their evidence.
_CHAR_NGRAM_SIZE = 6
# Expected fraction of examples labelled toxic among those containing a real insult. Allows for label noise.
_INSULT_PURITY = 0.95
_MISSPELLINGS = 2
# Deleting a letter from a shorter word too often produces another valid word.
_MIN_CHARS_FOR_DELETION = 9
# The same applies to inserting a letter.
_MIN_CHARS_FOR_INSERTION = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier over landmark kernel features.

    A sentence's log-odds are ``bias`` plus, for each word, the dot product of its kernel values with ``weights``.

    Two adjacent words that concatenate to one of the ``insults`` are scored as that insult. So is a word that matches
    an insult with one extra interior character, unless the word is itself a landmark.
    """

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    insults: tuple[str, ...] = ()

    def score(self, text: ColumnOrName) -> Column:
        """Score the whole text from 0 to 1. A text that is null or has no words scores like a non-toxic sentence."""
        cache = _WordScoreCache(
            self.landmarks, self.weights.astype(np.float32), self.insults
        )
        insults = self.insults

        def max_sentence_scores(texts: pa.Array) -> pa.Array:
            sentences = _merge_split_insults(split_sentences(texts), insults)
            return pa.array(
                max_window_scores(
                    sentences,
                    np.rint(cache.of(sentences.vocabulary) / _FIXED_POINT_UNIT).astype(
                        np.int64
                    ),
                )
                * _FIXED_POINT_UNIT
            )

        return sigmoid(
            self.bias
            + map_text_blocks(
                max_sentence_scores,
                join_spaced_letters(text),
                "double",
                _SCORING_BLOCK_BYTES,
            )
        )


def _merge_split_insults(sentences: Sentences, insults: tuple[str, ...]) -> Sentences:
    """Replace both tokens of an insult split within a sentence with the full insult. A window counts it only once."""
    splits = [
        (word[:pos], word[pos:], word)
        for word in insults
        for pos in range(1, len(word))
    ]
    if not splits or not len(sentences.codes):
        return sentences
    encoded = pa.concat_arrays(
        [sentences.vocabulary, pa.array([part for split in splits for part in split])]
    ).dictionary_encode()
    prefixes, suffixes, insult_codes = (
        encoded.indices.to_numpy()[len(sentences.vocabulary) :].reshape(-1, 3).T
    )
    insult_by_pair = dict(
        zip(zip(prefixes.tolist(), suffixes.tolist()), insult_codes.tolist())
    )

    codes = sentences.codes.copy()
    is_candidate = np.isin(codes, prefixes, kind="table") & np.roll(
        np.isin(codes, suffixes, kind="table"), -1
    )
    is_candidate[sentences.word_offsets[1:] - 1] = False
    for pos in np.flatnonzero(is_candidate).tolist():
        if (pair := tuple(sentences.codes[pos : pos + 2].tolist())) in insult_by_pair:
            codes[pos : pos + 2] = insult_by_pair[pair]
    return sentences._replace(vocabulary=encoded.dictionary, codes=codes)


def _correct_insertions(
    words: pa.Array, insults: Collection[str], known_words: Collection[str]
) -> pa.Array:
    """Replace each unknown word that is an insult plus one extra interior character with that insult."""
    targets = {word for word in insults if len(word) >= _MIN_CHARS_FOR_INSERTION}
    if not targets:
        return words

    def correct_word(word: str) -> str:
        return (
            word
            if word in known_words
            else min(
                targets & {word[:i] + word[i + 1 :] for i in range(1, len(word) - 1)}
            )
        )

    # Words contain only letters and digits, so no regex escaping is needed.
    pattern = "|".join(
        f"{word[:i]}.{word[i:]}"
        for word in sorted(targets)
        for i in range(1, len(word))
    )
    is_obfuscated = pc.match_substring_regex(words, f"^(?:{pattern})$")
    corrected = pa.array(
        map(correct_word, words.filter(is_obfuscated).to_pylist()), words.type
    )
    return pc.replace_with_mask(words, is_obfuscated, corrected)


class _WordScoreCache:
    """Per-task cache of word scores. It keeps the first words seen, which tend to include the most frequent ones."""

    def __init__(
        self, landmarks: LandmarkIndex, weights: np.ndarray, insults: Collection[str]
    ):
        self._landmarks = landmarks
        self._weights = weights
        self._insults = insults
        self._words = pa.array([], pa.string())
        self._values = np.zeros(0, np.float32)

    def of(self, words: pa.Array) -> np.ndarray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        is_miss = cache_indices < 0
        scores = np.zeros(len(words), np.float32)
        scores[~is_miss] = self._values[cache_indices[~is_miss]]
        corrected = _correct_insertions(
            words.filter(is_miss), self._insults, self._landmarks.words
        )
        scores[is_miss] = self._landmarks.project(corrected, self._weights)
        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
            self._values = np.append(self._values, scores[is_miss])
        return scores


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` for ``text``, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Scores depend only on the text, so duplicates get the same score. Long texts are not truncated, and null or empty
    texts are treated as non-toxic. Existing ``score`` and ``predicted`` columns are overwritten, and all others pass
    through. Empty input returns no rows.
    """
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_sentences: int = 10_000,
    n_landmarks: int = 320,
    penalty: float = 0.3,
    max_skipped: int = MAX_SKIPPED,
) -> ToxicityModel:
    """Train on the ``documents (doc_id, text)`` that ``labels (doc_id, label)`` marks as toxic (1) or clean (0).

    A document may be a single sentence. Every sentence in a clean document is labelled clean. In a toxic document,
    sentences containing its most predictive words (cue words) are labelled toxic, and are augmented by inserting or
    deleting a letter in those words. Its other sentences stay unlabelled. Cue words supply up to half of the
    landmarks, and the clean words most similar to them (hard negatives) supply the rest.

    Training uses at most ``max_documents`` whole documents and ``max_sentences`` sentences per label, sampled by hash.
    Texts are deduplicated. Null ids and labels are skipped, and an id with both labels is treated as toxic.
    With no toxic examples the model flags nothing as toxic, and with no examples at all every score is 0.5.
    """
    examples = _sample_examples(documents, labels, max_documents)
    cues = materialize(_toxic_cue_words(examples))
    votes = cues.groupBy("word").agg(F.sum("vote").alias("merit"))
    insults = LandmarkIndex(_top_words(votes, n_landmarks // 2), max_skipped)
    hard_negatives = _top_words(
        _score_clean_words(examples.rows, insults), n_landmarks - len(insults.words)
    )

    # Most clean sentences are far from the margin, so weight their sampling by similarity to the insults.
    sampling_weight = when(col("label") == 1, 1.0).otherwise(
        _insult_similarity(col("words"), insults) + 1e-3
    )
    row_hash = pmod(xxhash64("example", "words"), 1 << 32)
    sentences = materialize(
        _labelled_sentences(examples.rows, cues, insults).withColumn(
            "draw", row_hash / sampling_weight
        )
    )
    sample = for_each_label(
        sentences,
        lambda df: df.orderBy("draw", "example", "words").limit(max_sentences),
    )
    # Materialize first, or Spark would compute features for every task's candidates before applying the global limit.
    model = fit_sentence_classifier(
        materialize(sample),
        LandmarkIndex(insults.words + hard_negatives, max_skipped),
        penalty,
    )
    word_log_odds = model.bias + model.landmarks.project(
        pa.array(insults.words, pa.string()), model.weights
    )
    return replace(model, insults=tuple(compress(insults.words, word_log_odds > 0)))


def fit_sentence_classifier(
    sample: DataFrame, landmarks: LandmarkIndex, penalty: float
) -> ToxicityModel:
    """Fit the SVM on a bounded sample of sentences ``(example, words, label)``, collecting features to the driver.

    Platt scaling then calibrates the margins to log-odds, using the highest-scoring sentence of each example.
    """
    whitening = landmarks.whitening()
    table = sample.select(
        "example", "label", _embed(col("words"), landmarks, whitening).alias("features")
    ).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), whitening.shape[1])
    )
    labels = table["label"].to_numpy()
    weights, bias = fit_linear(features, labels, squared_hinge, penalty)

    margins = features @ weights + bias
    sorted_indices = np.argsort(-margins)
    top_indices = sorted_indices[
        np.unique(table["example"].to_numpy()[sorted_indices], return_index=True)[1]
    ]
    (slope,), intercept = fit_linear(
        margins[top_indices, None], labels[top_indices], logistic, penalty=1.0
    )
    return ToxicityModel(
        landmarks, slope * (whitening @ weights), float(slope * bias + intercept)
    )


def _embed(words: Column, landmarks: LandmarkIndex, coefficients: np.ndarray) -> Column:
    """Sum :meth:`LandmarkIndex.project` over each array of words. The arrays must be non-empty."""

    def embed(sentences: pa.Array) -> pa.Array:
        sums = np.zeros((len(sentences), coefficients.shape[1]), np.float32)
        for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
            batch = sentences[start : start + _SENTENCES_PER_BATCH]
            encoded = batch.flatten().dictionary_encode()
            offsets = batch.offsets.to_numpy()
            word_vectors = landmarks.project(encoded.dictionary, coefficients)[
                encoded.indices.to_numpy()
            ]
            sums[start : start + len(batch)] = np.add.reduceat(
                word_vectors, offsets[:-1] - offsets[0]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(sentences) + 1) * sums.shape[1], sums.ravel()
        )

    return arrow_udf(embed, "array<float>")(words)


def _insult_similarity(words: Column, insults: LandmarkIndex) -> Column:
    return _embed(words, insults, np.ones((len(insults.words), 1), np.float32))[0]


def _top_words(words: DataFrame, n: int) -> list[str]:
    # Round so that floating-point summation order does not affect tie-breaking.
    return [
        row["word"]
        for row in words.orderBy(F.round("merit", 5).desc(), "word").limit(n).collect()
    ]


def _distinct_words() -> Column:
    return array_distinct(flatten("sentences"))


def _char_ngrams(word: Column) -> Column:
    padded = concat(lit(" "), word, lit(" "))
    return array_append(
        regexp_extract_all(padded, lit(f"(?=(.{{{_CHAR_NGRAM_SIZE}}}))")), padded
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> Snapshot:
    """Sample up to ``max_documents`` per label, deduplicate by text and return ``(example, label, sentences)``."""
    matched_labels = materialize(
        deduplicate_labels(labels).join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = for_each_label(
        matched_labels, lambda df: sample_per_label(df, max_documents)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduped = texts.groupBy("text").agg(F.max("label").alias("label"))
    examples = deduped.select(
        xxhash64("text").alias("example"),
        "label",
        extract_training_sentences("text").alias("sentences"),
    )
    return snapshot(examples, n_toxic=total("label"))


def _toxic_cue_words(examples: Snapshot) -> DataFrame:
    """Return ``(example, word, vote)`` for each toxic example's most predictive words. Votes sum to 1 per example.

    An n-gram's evidence is the log-likelihood ratio of it being an insult versus being independent of the labels.
    """

    def split_into_batches(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words), lit(1)), lit(_WORDS_PER_BATCH))
        return transform(
            starts,
            lambda start: struct(
                F.slice(words, start, _WORDS_PER_BATCH), 1 / size(starts)
            ),
        )

    # Split the words of very long examples into batches, dividing the example's weight equally among them.
    batches = examples.rows.select(
        "label", inline(let(_distinct_words(), split_into_batches))
    ).toDF("label", "words", "weight")
    ngrams = array_distinct(flatten(transform("words", _char_ngrams)))
    by_ngram = batches.select(
        "label", "weight", explode(ngrams).alias("fragment")
    ).groupBy("fragment")
    base_rate = min((examples.metrics["n_toxic"] + 1) / (examples.count + 2), 0.5)
    toxic_llr = math.log(_INSULT_PURITY / base_rate)
    clean_llr = math.log((1 - _INSULT_PURITY) / (1 - base_rate))
    evidence = (
        total("weight", col("label") == 1) * toxic_llr
        + total("weight", col("label") == 0) * clean_llr
    )
    toxic_ngrams = by_ngram.agg(evidence.alias("evidence")).where(col("evidence") > 0)

    candidates = examples.rows.where(col("label") == 1).select(
        "example", explode(_distinct_words()).alias("word")
    )
    candidates = candidates.withColumn(
        "fragment", explode(_char_ngrams(col("word")))
    ).join(toxic_ngrams, "fragment")
    scored = candidates.groupBy("example", "word").agg(
        F.max("evidence").alias("evidence")
    )
    window = Window.partitionBy("example")
    cues = scored.withColumn("best", F.max("evidence").over(window)).where(
        2 * col("evidence") > col("best")
    )
    return cues.select("example", "word", (1 / count("*").over(window)).alias("vote"))


def _score_clean_words(examples: DataFrame, insults: LandmarkIndex) -> DataFrame:
    """Return ``(word, merit)`` for words in clean examples. Frequent words that resemble insults score highest."""
    clean_words = examples.where(col("label") == 0).select(
        explode(_distinct_words()).alias("word")
    )
    counts = clean_words.where(~col("word").isin(insults.words)).groupBy("word").count()
    return counts.select(
        "word",
        (_insult_similarity(array("word"), insults) * sqrt("count")).alias("merit"),
    )


def _labelled_sentences(
    examples: DataFrame, cues: DataFrame, insults: LandmarkIndex
) -> DataFrame:
    """Return sentences as ``(example, words, label)``. Each misspelled variant of an example gets a new example id."""
    sentences = examples.select("example", explode("sentences").alias("words"), "label")
    cue_lists = (
        cues.where(col("word").isin(insults.words))
        .groupBy("example")
        .agg(collect_list("word").alias("cues"))
    )
    toxic = (
        sentences.where(col("label") == 1)
        .join(cue_lists, "example")
        .where(arrays_overlap("words", "cues"))
    )

    def misspell(word: Column) -> Column:
        pos = pmod(xxhash64("variant", "words"), greatest(length(word) - 1, lit(1))) + 1
        letter = get(
            lit(list(ascii_lowercase)),
            pmod(F.hash("variant", "words"), lit(len(ascii_lowercase))),
        )
        is_deletion = (length(word) >= _MIN_CHARS_FOR_DELETION) & (col("variant") == 0)
        prefix = when(is_deletion, left(word, pos - 1)).otherwise(
            concat(left(word, pos), letter)
        )
        return when(
            array_contains("cues", word), concat(prefix, substr(word, pos + 1))
        ).otherwise(word)

    variants = toxic.withColumn("variant", explode(lit(list(range(_MISSPELLINGS)))))
    misspelled = variants.select(
        xxhash64("example", "variant"), transform("words", misspell), "label"
    )
    return (
        sentences.where(col("label") == 0).union(toxic.drop("cues")).union(misspelled)
    )
