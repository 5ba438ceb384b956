import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.fitting import is_held_out
from tallymill.llm.sentences import WINDOW_WORDS, extract_training_sentences
from tallymill.llm.string_kernel import GAP_DECAY, MAX_SKIPPED, LandmarkIndex
from tallymill.llm.tables import read_table
from tallymill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import collect_column, make_df
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns

# The toxic sentences in this file are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dimwit", "halfwit"]
HARMLESS_LOOKALIKES = ["blocked", "ahead", "dimming", "halfway"]
LABELS_SCHEMA = "doc_id bigint, label int"


def compute_reference_kernel(
    left: str, right: str, max_skipped: int = MAX_SKIPPED
) -> float:
    def vectorize(word):
        weights = Counter()
        for (i, a), (_, b), (k, c) in combinations(enumerate(f" {word} "), 3):
            if k - i - 2 <= max_skipped:
                weights[a, b, c] += GAP_DECAY ** (k - i - 2)
        return Counter(
            {
                trigram: weight / math.hypot(*weights.values())
                for trigram, weight in weights.items()
            }
        )

    return (
        sum(
            weight * vectorize(right)[trigram]
            for trigram, weight in vectorize(left).items()
        )
        ** 4
    )


def make_training_tables():
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        words = generate_text(doc_id, rng.choice([8, 40])).split()
        words.insert(
            rng.randrange(len(words)),
            rng.choice(HARMLESS_LOOKALIKES if doc_id % 3 else INSULTS),
        )
        texts.append(" ".join(words))
    labels_df = make_df(
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    return with_clashing_columns(make_documents_df(texts)), with_clashing_columns(
        labels_df
    )


@pytest.fixture(scope="module")
def model():
    return train_toxicity_model(*make_training_tables())


def collect_predictions(model, texts):
    return collect_column(
        score_toxicity(make_documents_df(texts), model).orderBy("doc_id"), "predicted"
    )


@pytest.mark.parametrize("max_skipped", [0, MAX_SKIPPED, 20])
def test_kernel_and_nystrom_approximation_match_reference(max_skipped):
    words = ["dimwit", "diimwit", "banana", "bandana", "é😀é", "a", ""]
    landmarks = LandmarkIndex(words, max_skipped)
    expected = [
        [compute_reference_kernel(left, right, max_skipped) for right in words]
        for left in words
    ]
    np.testing.assert_allclose(
        landmarks.project(pa.array(words), np.eye(len(words))), expected, atol=1e-5
    )
    features = landmarks.project(pa.array(words), landmarks.whitening())
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-5)


def test_splits_sentences_at_punctuation_newlines_and_word_limit():
    texts = ['One, one TWO." Three\nf o u r', None, " ".join(map(str, range(30)))]
    sentences = collect_column(
        make_documents_df(texts)
        .select("doc_id", extract_training_sentences("text").alias("found"))
        .orderBy("doc_id"),
        "found",
    )
    assert sentences[:2] == [[["one", "two"], ["three"], ["four"]], []]
    assert [len(sentence) for sentence in sentences[2]] == [24, 6]


def test_flags_obfuscated_insults_but_not_harmless_lookalikes(model):
    obfuscated = [
        "BLOCKHEAD!",
        "b.l.o.c.k-head",
        "d i m w i t",
        "blocckhead",
        "nincompooop",
        "nincxompoop",
        "nincmpoop",
    ]
    texts = [
        f"{generate_text(word, 6)} {word} {generate_text(word[::-1], 6)}"
        for word in obfuscated + HARMLESS_LOOKALIKES + ["plain"]
    ]
    assert collect_predictions(model, texts) == [1] * len(obfuscated) + [0] * 5


@pytest.mark.parametrize("inserted", ["x", " ", "*"])
def test_tolerates_character_insertion_at_any_position(model, inserted):
    texts = [
        f"You {word[:pos]}{inserted}{word[pos:]}, go."
        for word in INSULTS
        for pos in range(1, len(word))
    ]
    assert np.mean(collect_predictions(model, texts)) >= 0.9


def test_tolerates_insertions_in_short_insults_from_stored_corpus(spark, large_data):
    labels_df = (
        read_table(spark, large_data, "labels")
        .where(~is_held_out("doc_id"))
        .withColumnRenamed("toxic", "label")
    )
    corpus_model = train_toxicity_model(
        read_table(spark, large_data, "documents"), labels_df
    )
    splits = [
        (word[:pos], word[pos:])
        for word in corpus_model.landmarks.words[:10]
        for pos in range(1, len(word))
    ]
    for inserted in "x ":
        assert (
            np.mean(
                collect_predictions(
                    corpus_model, [f"You {inserted.join(pair)}, go." for pair in splits]
                )
            )
            >= 0.9
        )


def test_detects_insult_between_punctuation_at_any_offset(model):
    texts = [f"{'-' * n_dashes}Listen,dimwit,go away." for n_dashes in range(0, 140, 3)]
    assert set(collect_predictions(model, texts)) == {1}


def test_document_score_is_max_over_sentence_windows(model):
    rng = random.Random(1)
    words = [*HARMLESS_LOOKALIKES, "block", "nincom", *[f"w{n}" for n in range(40)]]
    word_scores = dict(
        zip(words, model.landmarks.project(pa.array(words), model.weights))
    )
    documents = [
        [rng.choices(words, k=rng.randrange(1, 70)) for _ in range(n % 4)]
        for n in range(60)
    ]

    def log_odds(sentences):
        width = WINDOW_WORDS
        windows = [
            sentence[start : start + width]
            for sentence in sentences
            for start in range(max(len(sentence) - width, 0) + 1)
        ]
        return model.bias + max(
            [0, *[sum(map(word_scores.get, set(window))) for window in windows]]
        )

    documents_df = make_documents_df(
        [". ".join(map(" ".join, sentences)) for sentences in documents]
    )
    scores = np.array(
        collect_column(score_toxicity(documents_df, model).orderBy("doc_id"), "score")
    )
    np.testing.assert_allclose(
        scores, 1 / (1 + np.exp(-np.array(list(map(log_odds, documents))))), rtol=1e-3
    )


def test_training_on_bounded_sample_is_independent_of_partitioning(configure):
    def train(n_partitions):
        configure("spark.sql.shuffle.partitions", n_partitions)
        return train_toxicity_model(
            *make_training_tables(), max_documents=30, max_sentences=50, n_landmarks=20
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    first, second = train(1), train(3)
    assert first.landmarks.words == second.landmarks.words and set(
        first.landmarks.words[:4]
    ) == set(INSULTS)
    np.testing.assert_allclose(first.weights, second.weights, atol=1e-3)


def test_detects_insult_at_end_of_very_long_text(model):
    text = generate_text("long", 100_000)
    assert collect_predictions(
        model, [text, f"{text} You dimwit.", "halfway " * 100_000, "w" * 300_000]
    ) == [0, 1, 0, 0]


def test_training_handles_very_long_token():
    long_token = "".join(random.Random(0).choices("abcdefghij", k=500_000))
    documents_df = make_documents_df(
        [
            f"{long_token} dimwit",
            "You dimwit.",
            "What a dimwit!",
            "A word.",
            "You are kind. What a day!",
        ]
    )
    model = train_toxicity_model(
        documents_df, make_df(enumerate([1, 1, 1, 0, 0]), LABELS_SCHEMA)
    )
    assert model.landmarks.words[0] == "dimwit"


def test_texts_without_words_are_not_flagged_and_input_columns_are_preserved(model):
    documents_df = with_clashing_columns(
        make_documents_df([None, "", "?!", "dimwit", "dimwit"], [None, 1, 2, 3, 3])
    )
    scored_df = score_toxicity(documents_df, model).orderBy("doc_id")
    assert scored_df.columns == [*documents_df.columns, "predicted"]
    assert collect_column(scored_df, "predicted") == [0, 0, 0, 1, 1]


@pytest.mark.parametrize(
    "labels, highest", [([], 0.5), ([(0, 0), (1, None), (None, 1)], 0.3)]
)
def test_model_trained_without_toxic_examples_flags_nothing(labels, highest):
    documents_df = make_documents_df(["A kind word.", "You dimwit."])
    scores = collect_column(
        score_toxicity(
            documents_df,
            train_toxicity_model(documents_df, make_df(labels, LABELS_SCHEMA)),
        ),
        "score",
    )
    assert scores[0] == scores[1] <= highest
