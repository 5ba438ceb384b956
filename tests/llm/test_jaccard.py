import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.checkpoints import snapshot
from tallymill.llm.count_tree import CountTree, is_similar
from tallymill.llm.jaccard import JaccardConfig, find_jaccard_groups, jaccard_join
from tallymill.llm.shingles import Shingler, fit_shingler
from tallymill.llm.tiles import find_tiled_components
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss
from tests.llm import plain
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns


def make_near_duplicates(
    seed: int, n_copies: int, n_words: int, max_edits: int
) -> list[str]:
    rng, copies = random.Random(seed), []
    for _ in range(n_copies):
        words = generate_text(seed, n_words).split()
        for _ in range(rng.randrange(max_edits + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [
                f"new{rng.randrange(3)}"
            ] * rng.randrange(2)
        copies.append(" ".join(words))
    return copies


def assert_matches_brute_force(documents, config):
    groups_df = find_jaccard_groups(
        with_clashing_columns(make_df(documents, "doc_id bigint, text string")), config
    )
    simulate_executor_loss(groups_df.sparkSession)
    assert_same_rows(
        groups_df,
        plain.jaccard_groups(documents, config.shingle_words, config.min_percent),
    )


@pytest.mark.parametrize("n_words", [1, 2, 4])
def test_shingle_encoding_preserves_intersection_sizes(n_words):
    rng = random.Random(n_words)
    texts = [
        "".join(rng.choices(["a ", "A\n", "b  ", "É ", "é ", "a"], k=rng.randrange(9)))
        for _ in range(60)
    ]
    encoded_sets = [set(codes) for codes in Shingler(n_words).sets(pa.array(texts))]
    shingle_sets = [plain.shingle_set(text, n_words) for text in texts]
    assert [len(a & b) for a in encoded_sets for b in encoded_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_frequent_shingles_sort_after_rare_shingles():
    texts = [
        f"{generate_text('common', 20)} {generate_text(seed, 10)}" for seed in range(30)
    ]
    shingler = fit_shingler(
        make_documents_df(texts).select(col("text").cast("binary")), 4
    )
    doc_shingles, common_shingles = shingler.sets(
        pa.array([texts[0], generate_text("common", 20)])
    )
    assert doc_shingles[10:].tolist() == common_shingles.tolist()


@pytest.mark.parametrize("min_percent", [50, 85, 100])
def test_count_tree_candidates_match_brute_force(min_percent):
    vectors = (
        np.random.default_rng(min_percent).integers(1, 5, (200, 5)).astype(np.uint8)
    )
    expected = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(vectors.tolist()), 2)
        if is_similar(sum(map(min, left, right)), sum(left), sum(right), min_percent)
    ]
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in CountTree(vectors).candidates(min_percent, np.arange(200))
        )
        == expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive():
    def make_word_sequence(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop + 3))

    texts = [
        make_word_sequence("a", 0, 100),
        make_word_sequence("a", 0, 85),
        make_word_sequence("b", 0, 100),
        make_word_sequence("b", 0, 84),
    ]
    texts += [make_word_sequence("c", start, start + 100) for start in (0, 8, 16)]
    groups = (
        find_jaccard_groups(make_documents_df(texts), JaccardConfig(4, 85))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 4, 4]


@pytest.mark.parametrize(
    "rule", [JaccardConfig(4, 85), JaccardConfig(2, 75, n_groups=8, block_bytes=400)]
)
def test_groups_match_brute_force_across_vector_and_block_sizes(rule):
    texts = [
        *make_near_duplicates(1, 90, 40, 14),
        *make_near_duplicates(2, 30, 200, 25),
        *make_near_duplicates(3, 20, 6, 3),
    ]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(i, i % 15)}" for i in range(60)
    ]
    assert_matches_brute_force(list(enumerate(texts)), rule)


def test_join_returns_each_similar_pair_of_distinct_texts_once():
    texts = [
        *make_near_duplicates(4, 60, 50, 5),
        None,
        "",
        *make_near_duplicates(5, 5, 300, 9),
    ]
    result = jaccard_join(
        make_documents_df(texts), JaccardConfig(3, 80, block_bytes=6000)
    )
    canonical_ids = [[text or "" for text in texts].index(text or "") for text in texts]
    shingle_sets = [plain.shingle_set(text, 3) for text in texts]
    pairs = [
        (i, j)
        for i, j in plain.jaccard_links(shingle_sets, 80)
        if canonical_ids[i] == i and canonical_ids[j] == j
    ]
    assert_same_rows(
        result.members, zip(range(len(texts)), map(len, shingle_sets), canonical_ids)
    )
    overlaps = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in pairs
    ]
    assert_same_rows(
        result.links,
        [
            (i, j, intersection, intersection / union)
            for i, j, intersection, union in overlaps
        ],
    )


def test_edge_case_rows_match_brute_force(as_if_large):
    long_text = generate_text("long", 150_000)
    documents = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (None, None),
            (None, "no id"),
            (None, "NO  id"),
            (None, "a b"),
            (9, "A\tb"),
        ],
        *[(4, "twice over")] * 2,
        *[
            (4, "same id"),
            (5, "É"),
            (6, "é"),
            (7, long_text),
            (8, f"{long_text} end"),
            (10, "ha " * 5000),
            (11, "ha " * 4),
        ],
    ]
    assert_matches_brute_force(documents, JaccardConfig(4, 85))


def test_empty_input_returns_no_rows():
    assert find_jaccard_groups(make_documents_df([])).collect() == []


def test_large_cluster_is_connected_in_small_tiles_with_linear_work(spark):
    tile_sizes = []

    def link_nonzero_vertices(tiles_df):
        tile_sizes.extend(
            n for *_, n in tiles_df.groupBy("group", "tile").count().collect()
        )
        similar_df = tiles_df.where("v > 0")
        return similar_df.select(
            "label", F.min("label").over(Window.partitionBy("group", "tile"))
        ).toDF("src", "dst")

    members_df = snapshot(
        spark.range(5000).selectExpr("1L AS group", "id AS v", "1 AS weight")
    )
    assert (
        find_tiled_components(members_df, link_nonzero_vertices, 50)
        .groupBy("root")
        .count()
        .first()["count"]
        == 4999
    )
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3.1 * 5000
