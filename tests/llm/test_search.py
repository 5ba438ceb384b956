import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.range_maxima import IndexShard, SparseTable
from tallymill.llm.search import Bm25, search
from tallymill.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss
from tests.llm import plain
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns


def make_shard(impacts: np.ndarray) -> IndexShard:
    """Build an index shard from an impact matrix with one row per term and one column per document."""
    term_indices, doc_indices = np.nonzero(impacts)
    return IndexShard(
        term_indices, doc_indices, impacts[term_indices, doc_indices], *impacts.shape
    )


def assert_matches_exhaustive_scoring(documents, queries, k, scoring=Bm25(), **options):
    documents_df = with_clashing_columns(
        make_df(documents, "doc_id bigint, text string")
    )
    results_df = search(
        documents_df,
        with_clashing_columns(make_df(queries, SCHEMAS["benchmark"])),
        k,
        scoring,
        **options,
    )
    simulate_executor_loss(results_df.sparkSession)
    rankings = {
        query: plain.bm25_ranking(documents, query[1], k, **vars(scoring))
        for query in queries
    }
    assert_same_rows(
        results_df,
        [(item_id, *hit) for (item_id, _), hits in rankings.items() for hit in hits],
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_sparse_table_returns_max_of_every_range(values):
    starts, stops = np.triu_indices(len(values) + 1, 1)
    maxima = SparseTable(np.array(values), len(values)).maxima(starts, stops)
    assert maxima.tolist() == [
        max(values[start:stop]) for start, stop in zip(starts, stops)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_shard_scores_all_top_k_candidates(seed):
    rng, k = np.random.default_rng(seed), 1 + seed % 7
    impacts = rng.integers(1, 2 + seed, (6, 400)) * (
        rng.random((6, 400)) < rng.random((6, 1)) ** 2
    )
    terms = np.flatnonzero(rng.random(6) < 0.7)
    competing_scores = rng.integers(0, 3 * seed + 1, seed % 9)
    candidates, scores = make_shard(impacts).contenders(terms, k, competing_scores)
    expected_scores = impacts[terms].sum(axis=0)
    threshold = max(np.sort(np.append(expected_scores, competing_scores))[-k], 1)
    assert scores.tolist() == expected_scores[candidates].tolist() and len(
        set(candidates)
    ) == len(candidates)
    assert set(np.flatnonzero(expected_scores >= threshold)) <= set(candidates)


def test_score_bounds_prune_most_documents_for_common_term():
    rng = np.random.default_rng(0)
    impacts = rng.integers(1000, 2000, (5, 20_000)) * (rng.random((5, 20_000)) < 0.005)
    impacts[0] = rng.integers(1, 50, 20_000)
    candidates, _ = make_shard(impacts).contenders(
        np.arange(5), 10, np.empty(0, np.int64)
    )
    assert len(candidates) < 600


@pytest.mark.parametrize(
    "scoring, options",
    [
        (Bm25(), {}),
        (Bm25(12, 100), {"query_bytes": 600, "shard_postings": 20}),
        (Bm25(0, 0), {}),
    ],
)
def test_rankings_match_exhaustive_scoring_across_block_and_shard_sizes(
    scoring, options
):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]

    def random_text(word_limit):
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, 41)], k=rng.randrange(word_limit)
            )
        )

    documents = [
        (doc_id, "w0 w1 w7" if doc_id % 3 == 0 else random_text(30))
        for doc_id in range(300, 0, -1)
    ]
    assert_matches_exhaustive_scoring(
        documents,
        [(item_id, random_text(9)) for item_id in range(10)],
        5,
        scoring,
        **options,
    )


def test_handles_edge_case_documents_and_queries(as_if_large):
    documents = [
        *[
            (1, None),
            (2, ""),
            (3, "?! _"),
            (None, "Cat"),
            (None, "Cat"),
            (4, "cat"),
            (4, "cat"),
            (4, "CAT dog_2"),
        ],
        *[(-(2**63), "cat"), (2**63 - 1, "cat"), (5, "É é\xa0x 😀")],
        *[(6, f"{generate_text(6, 200_000)} dog"), (7, "x" * 300_000)],
    ]
    queries = [
        (1, "cat CAT"),
        (1, "cat CAT"),
        (1, "dog"),
        (None, "é É 😀"),
        (2, None),
        (3, "--"),
        (4, generate_text(6, 5000)),
    ]
    assert_matches_exhaustive_scoring(documents, queries, 6)


def test_term_in_every_document_of_large_corpus_returns_no_hits():
    assert (
        search(
            make_documents_df(["same"] * 600),
            make_df([(1, "same")], SCHEMAS["benchmark"]),
        ).collect()
        == []
    )


@pytest.mark.parametrize("texts, queries", [([], [(1, "a")]), (["a"], [])])
def test_empty_corpus_or_query_set_returns_no_rows(texts, queries):
    results_df = search(
        make_documents_df(texts), make_df(queries, SCHEMAS["benchmark"])
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert results_df.collect() == []
