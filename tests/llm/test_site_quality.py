import random

import pytest

from tallymill.llm.site_quality import (
    score_quality,
    url_host,
    url_section,
    with_site_priors,
)
from tests.builders import collect_column, make_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.builders import generate_text, with_clashing_columns

PAGES_SCHEMA = "doc_id bigint, text string, url string"
LABELS_SCHEMA = "doc_id bigint, label int"


def compute_path_priors(site_counts: dict[tuple[str, str], tuple[int, int]]) -> dict:
    """Return a good document's (host_prior, path_prior) for each (host, path), given its (good, bad) document counts."""
    rows = [
        (*site, score)
        for site, (n_good, n_bad) in site_counts.items()
        for score in [1.0] * n_good + [0.0] * n_bad
    ]
    priors_df = with_site_priors(
        make_df(rows, "host string, path string, text_score double")
    ).where("text_score = 1")
    return {
        (row.host, row.path): (row.host_prior, row.path_prior)
        for row in priors_df.collect()
    }


def test_sparse_site_priors_shrink_toward_parent_level(as_if_large):
    priors = compute_path_priors(
        {
            ("good", "a"): (95, 5),
            ("good", "b"): (80, 20),
            ("good", "new"): (1, 0),
            ("bad", "a"): (5, 95),
            ("bad", "b"): (20, 80),
            ("bad", "new"): (1, 0),
            ("sparse", "a"): (2, 0),
            ("unknown", "a"): (1, 0),
        }
    )
    global_prior = (205 + 1) / (405 + 2)
    assert priors["unknown", "a"] == pytest.approx((global_prior, global_prior))
    assert global_prior < priors["sparse", "a"][1] < 0.8
    assert priors["good", "new"] == pytest.approx((0.875, 0.875), abs=0.01)
    assert priors["bad", "new"] == pytest.approx((0.125, 0.125), abs=0.01)
    assert 0.9 < priors["good", "a"][1] < 94 / 99


def test_priors_match_reference_anova():
    rng = random.Random(3)
    site_means = {
        (f"h{host}", path): 0.35 + host / 20 + rng.uniform(-0.1, 0.1)
        for host in range(7)
        for path in "abcd"
    }
    rows = [
        (*site, site_means[site] + rng.uniform(-0.25, 0.25))
        for site in rng.choices(list(site_means), k=400)
    ]
    priors_df = with_site_priors(
        make_df(rows, "host string, path string, text_score double")
    )
    assert_same_rows(
        priors_df.select("host", "path", "text_score", "host_prior", "path_prior"),
        plain.compute_site_priors(rows),
    )


def test_identical_sites_are_fully_pooled():
    priors = compute_path_priors(
        {(host, path): (6, 4) for host in "abc" for path in "xy"}
    )
    assert list(priors.values()) == [pytest.approx((37 / 62, 37 / 62), abs=1e-4)] * 6


def test_site_priors_reduce_errors_on_ambiguous_text():
    rng, pages, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_good = doc_id % 2 == 0
        text = generate_text(doc_id, rng.randrange(40, 80))
        if doc_id % 10 < 2:
            text = text.replace(" ", " # ", 8)
        elif not is_good:
            text = text.replace(" ", "$$$ ")
        pages.append(
            (
                doc_id,
                text,
                f"https://{'WWW.good' if is_good else 'bad'}.example/{doc_id % 3}/page",
            )
        )
        labels.append((doc_id, int(is_good)))
    scored_df = score_quality(
        make_df(pages, PAGES_SCHEMA),
        make_df(labels[:200], LABELS_SCHEMA),
        url_host("url"),
        url_section("url"),
        150,
    )
    held_out = scored_df.where("doc_id >= 200").collect()
    assert {(row.host, row.path) for row in held_out} == {
        (f"{h}.example", p) for h in ("good", "bad") for p in "012"
    }
    text_only_errors = sum(
        (row.text_score >= 0.5) != (row.doc_id % 2 == 0) for row in held_out
    )
    assert (
        text_only_errors >= 10
        and sum(row.kept != (row.doc_id % 2 == 0) for row in held_out)
        <= text_only_errors / 4
    )


def test_scores_are_neutral_without_valid_labels():
    pages_df = with_clashing_columns(
        make_df(
            [(1, "a", "no url"), (1, "a", "no url"), (None, None, None)], PAGES_SCHEMA
        )
    )
    scored_df = score_quality(
        pages_df,
        make_df([(1, None), (None, 1)], LABELS_SCHEMA),
        url_host("url"),
        url_section("url"),
    )
    assert collect_column(scored_df, "score") == pytest.approx([0.5] * 3)
