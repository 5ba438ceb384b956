import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.functions.text import bigrams
from tallymill.operators import words
from tallymill.operators.stop_words import (
    remove_stop_words,
    stop_words,
    vocabulary_coverage,
)
from tallymill.operators.word_pairs import next_word_model, word_collocations
from tests.builders import collect_column, make_df, make_lines_df
from tests.comparison import assert_same_rows
from tests.examples import TEXT

EDGE_CASE_CHARACTERS = "aAmZ09 _|'-.,\x00\t\x0b\x1f\x85\xa0 　​éÉİßK“东𝒳½́"


def make_word_counts_df(lines):
    return words.word_counts(words.split_words(make_lines_df(lines)))


@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=25), min_size=40, max_size=60))
def test_tokenizers_match_python_reference(lines):
    def keep_ascii_alnum_and_spaces(line):
        return "".join(
            char for char in line if char == " " or char.isascii() and char.isalnum()
        )

    expected = []
    for line_id, line in enumerate(lines, start=1):
        tokens = keep_ascii_alnum_and_spaces(line.lower()).split(" ")
        expected.append(
            (
                line_id,
                "".join(
                    char for char in line if char not in string.punctuation
                ).split(),
                "".join(
                    char if char.isalnum() or char == "_" else " "
                    for char in line.lower()
                ).split(),
                keep_ascii_alnum_and_spaces(line),
                ["|".join(tokens[i : i + 2]) for i in range(len(tokens) - 1)],
            )
        )
    assert_same_rows(words.tokenize_lines(make_lines_df(lines)), expected)


def test_bigrams_can_skip_empty_tokens():
    row = (
        make_lines_df([" a - b "])
        .select(bigrams("line"), bigrams("line", keep_empty=False))
        .first()
    )
    assert tuple(row) == (["|a", "a|", "|b", "b|"], ["a|b"])


def test_very_long_lines_are_not_truncated():
    lines_df = make_lines_df(["x" * 200_000, "a b " * 50_000 + "end"])
    assert_same_rows(
        words.bigram_counts(lines_df), [("a|b", 50_000), ("b|a", 49_999), ("b|end", 1)]
    )
    assert words.token_count(words.split_words(lines_df)).first().n == 100_002


def test_word_filters():
    tokens_df = words.split_words(make_lines_df(TEXT))
    assert words.token_count(tokens_df).first().n == 13
    assert sorted(collect_column(words.words_with_prefix(tokens_df), "word")) == [
        "Mango",
        "Metro",
        "mango",
    ]
    assert sorted(collect_column(words.words_of_shape(tokens_df), "word")) == [
        "12345",
        "Mango",
        "Metro",
        "mango",
    ]
    assert collect_column(words.words_of_shape(tokens_df, 3, "t"), "word") == ["Été"]


def test_top_words_ignore_case_and_break_ties_by_word():
    assert words.top_words(make_lines_df(TEXT), 3).collect() == [
        (1, "the", 3),
        (2, "mango", 2),
        (3, "12345", 1),
    ]


def test_sort_by_frequency_orders_by_ascending_count():
    assert words.sort_by_frequency(
        make_word_counts_df(["b a c b a b d"])
    ).collect() == [("c", 1), ("d", 1), ("a", 2), ("b", 3)]


def test_stop_list_breaks_ties_by_word_descending():
    assert_same_rows(stop_words(make_word_counts_df(TEXT)), [("the", 3, 1)])
    assert_same_rows(
        stop_words(make_word_counts_df(TEXT), fraction=0.15),
        [("the", 3, 1), ("Été", 1, 2)],
    )


@pytest.mark.parametrize(("n_words", "length"), [(5, 0), (15, 2), (25, 2), (35, 4)])
def test_stop_list_length_rounds_half_to_even(n_words, length):
    assert (
        stop_words(make_word_counts_df(f"w{i}" for i in range(n_words))).count()
        == length
    )


def test_stop_list_can_be_sized_by_vocabulary():
    counts_df = make_word_counts_df(["a b c d e f g h i j"] * 20)
    assert stop_words(counts_df).count() == 10
    assert collect_column(stop_words(counts_df, basis="vocabulary"), "word") == ["j"]
    with pytest.raises(ValueError, match="basis"):
        stop_words(counts_df, basis="lines")


@pytest.mark.parametrize("broadcast_bytes", [1_000_000, 70, 0])
@pytest.mark.parametrize("columns", [["word"], ["word", "rank"]])
def test_stop_words_are_removed_regardless_of_broadcast_threshold(
    as_if_large, broadcast_bytes, columns
):
    stop_words_df = make_df(
        [("the", 1), ("Été", 2), ("stop", 3)], "word string, rank bigint"
    ).select(columns)
    cleaned_df = remove_stop_words(
        make_lines_df([*TEXT, "stop " * 9]),
        stop_words_df,
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (1, "Mango mango dont", 3, 1),
        (2, "Metro eats apple", 3, 2),
        (3, "t xy 12345", 3, 1),
    ]
    assert_same_rows(cleaned_df, [*expected, (4, "", 0, 0), (5, "", 0, 9)])


def test_cumulative_vocabulary_coverage_reaches_one():
    expected = [("a", 2, 1, 2, 0.5), ("c", 1, 2, 3, 0.75), ("b", 1, 3, 4, 1.0)]
    assert_same_rows(vocabulary_coverage(make_word_counts_df(["a b a c"])), expected)


def test_word_pairs_do_not_cross_line_boundaries():
    lines_df = make_lines_df(["A b", "a, B c", "a d", "b"])
    assert_same_rows(
        word_collocations(lines_df, min_count=2), [("a", "b", 2, 2 * 4 / (3 * 2))]
    )
    assert_same_rows(
        next_word_model(lines_df, k=1), [("a", 1, "b", 2, 2 / 3), ("b", 1, "c", 1, 1.0)]
    )


def test_keyword_document_count_includes_files_without_words():
    rows = [("1", "all half half one"), ("2", "all half"), ("3", "all"), ("4", "?")]
    expected = [("1", 1, "half", 2, 2), ("1", 2, "one", 1, 1), ("2", 1, "half", 1, 2)]
    assert_same_rows(
        words.keywords_per_file(make_df(rows, "file_name string, line string")),
        expected,
    )


@given(
    st.lists(st.text("ab ,", max_size=12), min_size=20, max_size=40), st.integers(1, 7)
)
def test_word_counts_do_not_depend_on_partitioning(lines, n_partitions):
    expected = Counter(
        word for line in lines for word in re.findall("[ab]+", line.replace(",", ""))
    )
    assert_same_rows(
        words.word_counts(
            words.split_words(make_lines_df(lines).repartition(n_partitions))
        ),
        expected.items(),
    )
