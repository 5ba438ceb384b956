import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import repeats
from tallymill.llm.repeats import remove_repeats, with_repeated_spans
from tallymill.llm.suffix_sort import ByteStrings, split_into_pieces
from tallymill.llm.texts import buffers
from tests.builders import collect_column
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss
from tests.llm import plain
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns


def collect_spans(texts, min_length, **options):
    spans_df = with_repeated_spans(
        make_documents_df(texts), min_length, **options
    ).orderBy("doc_id")
    return [
        [tuple(span) for span in spans] for spans in collect_column(spans_df, "spans")
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 7]), max_size=6).map(b"".join),
        min_size=1,
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(values):
    data, offsets = buffers(pa.array(values, pa.binary()))
    assert ByteStrings(data, offsets[:-1], offsets[1:]).ranks().tolist() == list(
        map(sorted(values).index, values)
    )


def test_pieces_cover_each_window_once_and_periodic_text_yields_few_pieces():
    texts = [generate_text(1, 30_000), "", "ab" * 200_000, "short"]
    data, offsets = buffers(pa.array(texts))
    n_windows = np.zeros(len(texts))
    n_pieces = np.zeros(len(texts))
    for pieces in split_into_pieces(data, offsets, 400, 64):
        np.add.at(n_windows, pieces.text, pieces.n_windows * pieces.copies)
        np.add.at(n_pieces, pieces.text, 1)
    assert n_windows.tolist() == [max(len(text.encode()) - 399, 0) for text in texts]
    assert n_pieces[2] < 30


def test_min_repeat_length_is_inclusive():
    shared = "".join(random.Random(0).choices("abcdefgh", k=400))
    texts = [f"1{shared}2", f"33{shared}", f"4{shared[1:]}5", shared[:-1]]
    assert collect_spans(texts, 400) == [[(1, 401)], [(2, 402)], [], []]


def test_repeats_match_within_a_document_but_never_span_document_boundaries():
    texts = ["a" * 8, "b" * 9, "01234567-01234567", "uvwx", "yz+-", "uvwxyz+-"]
    assert collect_spans(texts, 8) == [[], [(0, 9)], [(0, 8), (9, 17)], [], [], []]


@pytest.mark.parametrize(
    "length, alphabet",
    [(1, "abcdefghijklmnopqrstuvwxyz"), (12, "ab"), (24, "aaaaaaaé")],
)
def test_spans_match_brute_force_with_small_buckets(as_if_large, length, alphabet):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(6 * length))) for _ in range(30)
    ]
    assert collect_spans(
        texts, length, bucket_bytes=64 * length
    ) == plain.find_repeated_spans(texts, length)


def test_frequent_passage_is_spread_across_buckets_and_matches_brute_force(
    as_if_large, monkeypatch
):
    rng = random.Random(5)
    passage = generate_text("hot", 40)
    sort_sizes = []

    def generate_noise():
        return "".join(rng.choices("ab", k=12))

    def sort_spy(pieces_df, n_bytes, *args):
        sort_sizes.append(n_bytes)
        simulate_executor_loss(pieces_df.sparkSession)
        return original_sort_and_compare(pieces_df, n_bytes, *args)

    original_sort_and_compare = repeats._sort_and_compare
    monkeypatch.setattr(repeats, "_sort_and_compare", sort_spy)
    noisy_passages = [
        generate_noise() + passage[: rng.choice([85, 90, 300])] + generate_noise()
        for _ in range(149)
    ]
    texts = [
        generate_text(i, 9) + noisy_passage + generate_text(-i, 9)
        for i, noisy_passage in enumerate(noisy_passages, start=1)
    ]
    assert collect_spans(texts, 100, bucket_bytes=8000) == plain.find_repeated_spans(
        texts, 100
    )
    assert len(sort_sizes) > 2 and sort_sizes[-1] <= 8000


def test_word_threshold_is_inclusive_and_ignores_whitespace_differences():
    words = [f"é{i}" for i in range(51)]
    single_line = " ".join(words)
    multiline = "\r\n".join(words)
    texts = [
        None,
        f"a {single_line} b",
        "",
        f"cc  {multiline}",
        f"d {' '.join(words[1:])} e",
        " \n",
    ]
    first_span = (2, 2 + len(single_line.encode()))
    second_span = (4, 4 + len(multiline.encode()))
    assert collect_spans(texts, 400, n_words=51) == [
        [],
        [first_span],
        [],
        [second_span],
        [],
        [],
    ]


def test_repeated_spans_merge_across_whitespace_but_not_across_words():
    texts = ["a b c \n d e f", "a b c", "d e f", "a b c x d e f"]
    expected = [[(0, 13)], [(0, 5)], [(0, 5)], [(0, 5), (8, 13)]]
    assert (
        collect_spans(texts, 400, n_words=3)
        == expected
        == plain.find_repeated_spans(texts, 400, n_words=3)
    )


def test_merged_word_and_byte_spans_match_brute_force(as_if_large):
    rng = random.Random(3)
    parts = ["a ", "a\n", "é ", "b  ", "longer ", "longest\t", "c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(40)]
    expected = plain.find_repeated_spans(texts, 30, n_words=6)
    assert (
        plain.find_repeated_spans(texts, 30)
        != expected
        != plain.find_repeated_spans(texts, 1000, n_words=6)
    )
    assert collect_spans(texts, 30, n_words=6, bucket_bytes=4000) == expected


def test_removal_respects_character_boundaries_and_drops_only_newly_empty_documents():
    texts = [
        "keep é shared words é1",
        "ĩ shared words ê2",
        " shared words ",
        None,
        "",
        *["twice over and out"] * 2,
    ]
    df = with_clashing_columns(make_documents_df(texts, [1, 1, 2, None, 3, 4, 4]))
    cleaned_df = remove_repeats(df, 12)
    assert cleaned_df.columns == df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "keep 1"), (1, "2"), (None, None), (3, "")],
    )


def test_rejects_buckets_too_small_to_make_progress():
    with pytest.raises(ValueError):
        with_repeated_spans(make_documents_df([]), 400, bucket_bytes=800)
