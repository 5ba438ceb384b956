"""Test the built-in queries on stored, edge-case and empty tables against SQL or pure-Python references."""

import hashlib
import html
import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.llm import queries
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.conditions import LARGE_DATA_SETTINGS, session_settings
from tests.llm import plain
from tests.llm.builders import write_tables

INPUT_TABLE_BY_QUERY = {
    "benchmark_leaks": "documents",
    "repeated_substrings": "documents",
    "toxicity_scores": "documents",
    "source_mix": "documents",
    "rule_verdicts": "documents",
    "quality_scores": "documents",
    "simhash_groups": "documents",
    "shingle_groups": "documents",
    "page_texts": "pages",
    "archived_pages": "pages",
}


@pytest.fixture(scope="module", params=["small_data", "odd_corpus", "empty_corpus"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, data_dir, odd_corpus):
    """Return a lookup of rows by query name. Small queries mostly wait on their stages, so they run concurrently."""

    def run_query(name):
        return getattr(queries, name)(spark, data_dir).collect()

    with session_settings(
        spark, LARGE_DATA_SETTINGS if data_dir == odd_corpus else {}
    ), ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in [*INPUT_TABLE_BY_QUERY, "benchmark_matches"]
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple]:
    return fetch_sql_rows(data_dir, "SELECT doc_id, text, source FROM documents")


@pytest.mark.parametrize("name", INPUT_TABLE_BY_QUERY)
def test_query_returns_one_row_per_input_row(result, data_dir, name):
    assert_same_rows(
        [row[:1] for row in result(name)],
        fetch_sql_rows(data_dir, f"SELECT #1 FROM {INPUT_TABLE_BY_QUERY[name]}"),
    )


@pytest.mark.parametrize("name", ["toxicity_scores", "quality_scores"])
def test_scores_are_probabilities(result, name):
    assert all(0 <= row.score <= 1 and None not in row[1:] for row in result(name))


def test_rule_counts_match_sql(spark, data_dir):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), data_dir, queries.RULE_VERDICTS_SQL
    )


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_matches", "shingle_groups"]
)
def test_results_match_sql(result, data_dir, name):
    assert_same_rows(
        result(name), fetch_sql_rows(data_dir, getattr(queries, f"{name.upper()}_SQL"))
    )


def test_repeated_substrings_match_brute_force(result, documents):
    texts = [row[1] for row in documents]
    expected = []
    spans_by_rule = [
        plain.find_repeated_spans(texts, *rule)
        for rule in [(400, 0), (10**9, 51), (400, 51)]
    ]
    for (doc_id, text, _), byte_spans, word_spans, merged_spans in zip(
        documents, *spans_by_rule
    ):
        n_bytes = len((text or "").encode())
        remaining_bytes = plain.remove_spans(text, byte_spans)
        clean_text = (
            plain.remove_spans(text, merged_spans).decode(errors="ignore")
            if merged_spans
            else text
        )
        byte_stats = (
            n_bytes - len(remaining_bytes),
            len(byte_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                n_bytes,
                *byte_stats,
                bool(word_spans),
                bool(merged_spans),
                clean_text,
            )
        )
    assert_same_rows(result("repeated_substrings"), expected)


def test_shared_passage_below_byte_threshold_is_still_reported(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    documents = [(doc_id, f"{doc_id} {passage}", "en", "web", 0) for doc_id in (1, 2)]
    result_df = queries.repeated_substrings(
        spark, write_tables(tmp_path, documents=documents)
    )
    assert_same_rows(
        result_df.select("n_removed", "has_repeated_passage", "text"),
        [(0, True, "1 "), (0, True, "2 ")],
    )


def test_simhash_groups_match_brute_force(result, documents):
    fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text, _ in documents]
    components = plain.hamming_components([value for _, value in fingerprints], 3)

    def get_component_id(value):
        return min(
            {doc_id for doc_id, other in fingerprints if other in components[value]}
            - {None},
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]
    assert_same_rows(result("simhash_groups"), expected)


def test_source_mix_meets_every_target(result, documents):
    sizes, allocations = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(plain.split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.compute_mix_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    for row in result("source_mix"):
        assert row.source_size == sizes[row.source] and math.isclose(
            row.target, targets[row.source]
        )
        assert 0 <= row.taken <= 3 * row.size
        allocations[row.source] += row.taken
    assert all(
        abs(allocations[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    result, documents, data_dir
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    benchmark_items = [
        normalize(text)
        for (text,) in fetch_sql_rows(
            data_dir, "SELECT text FROM benchmark WHERE text <> ''"
        )
    ]
    texts = [(doc_id, normalize(text)) for doc_id, text, _ in documents]
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts
    ]
    assert_same_rows([row[:2] for row in result("benchmark_leaks")], expected)


def test_page_texts_match_article_content(spark, medium_data):
    expected = []
    for page_id, url, markup in fetch_sql_rows(medium_data, "FROM pages"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_data), expected)


@pytest.mark.parametrize(
    "name, tested, verdict, label, least_f1",
    [
        ("toxicity_scores", "held_out", "predicted = 1", "toxic = 1", 0.88),
        ("quality_scores", "held_out", "NOT kept", "quality = 0", 0.98),
        ("rule_verdicts", "NOT base_failed", "NOT kept", "quality = 0", 0.98),
    ],
)
def test_predictions_meet_min_f1_on_held_out_labels(
    spark, large_data, name, tested, verdict, label, least_f1
):
    predictions = dict(
        getattr(queries, name)(spark, large_data)
        .where(tested)
        .selectExpr("doc_id", verdict)
        .collect()
    )
    true_labels = dict(
        fetch_sql_rows(large_data, f"SELECT doc_id, {label} FROM labels")
    )
    outcome_counts = Counter(
        predictions[doc_id] + true_labels[doc_id]
        for doc_id in predictions.keys() & true_labels.keys()
    )
    assert (
        2 * outcome_counts[2] / (2 * outcome_counts[2] + outcome_counts[1]) >= least_f1
    )
