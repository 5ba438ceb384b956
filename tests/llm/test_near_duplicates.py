import random
from itertools import combinations

import pytest

from tallymill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallymill.llm.simhash import (
    fingerprint,
    build_index_masks,
    choose_key_bytes,
    find_spanning_edges,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import count_shuffled_rows
from tests.llm import plain
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_reference_simhash(shingle_words):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "Ä b c d",
        "ä b c d",
        "a a a a a b",
        "a\xa0b c\x1fd",
        generate_text(0, 70_000),
    ]
    actual = (
        make_documents_df(texts)
        .select("doc_id", fingerprint("text", shingle_words))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == [
        plain.simhash(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize("key_bytes", [1, 2, 3, 4, 5])
@pytest.mark.parametrize("min_shared", range(1, 9))
def test_index_masks_cover_all_pairs_with_min_shared_bytes(min_shared, key_bytes):
    masks = [mask % 2**64 for mask in build_index_masks(min_shared, key_bytes)]
    for positions in combinations(range(8), min_shared):
        shared_mask = sum(255 << 8 * position for position in positions)
        assert any(mask & shared_mask == mask for mask in masks)


def test_key_width_grows_with_fingerprint_count():
    assert [
        choose_key_bytes(count) for count in (0, 2**24, 2**24 + 1, 5 * 10**10)
    ] == [3, 3, 4, 5]


@pytest.mark.parametrize(
    "max_distance, key_bytes, block_size",
    [(3, 3, 512), (3, 3, 20), (3, 1, 50), (5, 3, 50), (3, 5, 512)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    as_if_large, max_distance, key_bytes, block_size
):
    rng, fingerprints = random.Random(1), [0, -1]
    while len(fingerprints) < 300:
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(2, 7))
        )
        fingerprints = sorted({*fingerprints, (flipped + 2**63) % 2**64 - 2**63})
    edges = find_spanning_edges(
        make_df(zip(fingerprints), "fingerprint bigint"),
        max_distance,
        key_bytes,
        block_size,
    ).collect()
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    assert components == plain.hamming_components(fingerprints, max_distance)


def test_large_group_yields_spanning_forest_instead_of_all_pairs():
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(20), 2)
    ]
    assert find_spanning_edges(
        make_df(zip(fingerprints), "fingerprint bigint")
    ).count() < 8 * len(fingerprints)


def test_exact_and_near_duplicates_are_grouped_under_min_id(as_if_large):
    text = generate_text("original", 2000)
    df = make_documents_df(
        [text.upper().lower()] * 20 + [f"{text} more", generate_text("other", 2000)],
        [None, *range(30, 9, -1)],
    )
    group_sizes_df = (
        find_near_duplicate_groups(with_clashing_columns(df))
        .groupBy("component_id")
        .count()
    )
    assert_same_rows(group_sizes_df, [(11, 21), (10, 1)])


def test_keeps_one_row_per_group_with_null_or_duplicate_ids():
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    df = with_clashing_columns(
        make_documents_df(
            [a, a, a, b, b, c, c, None, ""], [None, 2, 2, 2, 3, None, None, 8, 7]
        )
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(2, a), (2, b), (None, c), (7, "")]
    )


def test_dropping_few_duplicates_does_not_shuffle_documents():
    deduplicated_df = drop_near_duplicates(
        make_documents_df([generate_text(i % 40, 50) for i in range(50)])
    )
    assert_same_rows(deduplicated_df.select("doc_id"), zip(range(40)))
    assert count_shuffled_rows(deduplicated_df) == 0
