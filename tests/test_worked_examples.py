"""Test queries on small inputs against hand-computed results, independently of their reference SQL."""

from datetime import date, datetime

import pytest

from tallymill.models.associations import association_rules, frequent_page_sets
from tallymill.operators.word_index import index_words, merge_postings
from tallymill.plans.catalog import QUERIES
from tallymill.sources.tables import SCHEMAS
from tests.builders import (
    timestamp_at,
    make_df,
    make_log_line,
    make_requests_df,
    write_tables,
)
from tests.comparison import assert_same_rows

# 1 July 2022 and 5 August 2022 are Fridays.
JULY = datetime(2022, 7, 1, 9, 20)
AUGUST = datetime(2022, 8, 5, 9, 0)
LARGE_BYTE_COUNT = 10**18 - 1
LOG = [
    make_log_line("a", JULY, "/X.GIF", 500),
    make_log_line("a", JULY.replace(minute=50), "/x.gif"),
    make_log_line("b", JULY.replace(hour=10, minute=14), "/y", 404),
    make_log_line("b", JULY.replace(hour=10, minute=15), "/y", 404),
    *[make_log_line("a", AUGUST).removesuffix("10") + str(LARGE_BYTE_COUNT)] * 10,
    "junk",
]
CLOSES = {"A": [100.0, 110.0, 55.0], "B": [10.0, 13.0, 13.0]}
TABLES = {
    "access_log": [
        (line_id, "web", timestamp_at(line_id * 86_400), line)
        for line_id, line in enumerate(LOG)
    ],
    "stock_prices": [
        *[
            (symbol, date(2022, 1, day), None, close + 1, close - 1, close, day)
            for symbol, closes in CLOSES.items()
            for day, close in enumerate(closes, start=3)
        ],
        ("A", date(2022, 1, 5), None, None, None, 35.0, None),
        ("A", None, None, 999.0, 0.0, 1.0, 7),
    ],
    "stock_csv_lines": [
        (1, "A.csv", "A", "2022-01-04,1,5,1,4,40"),
        (2, "A.csv", "A", "2022-01-04,1,6,1,5,"),
        (3, "A.csv", "A", "2022-01-03,1,9,1,8,30"),
        (4, "A.csv", "A", "2022-02-30,1,99,1,8,30"),
    ],
    "graph_vertices": [
        ("a", "A"),
        ("b", "Z"),
        ("b", "B"),
        ("c", None),
        ("d", "D"),
        (None, "none"),
    ],
    "graph_edges": [("a", "b"), ("a", "b"), ("b", "b"), ("c", "gone"), ("a", None)],
}

TOTAL_BYTES = 10 * LARGE_BYTE_COUNT + 40
EXPECTED_RESULTS = {
    "traffic_rollup": [
        ("day", "2022-07-01", 4, 2, 2, 3, 40),
        ("month", "2022-07", 4, 2, 2, 3, 40),
        ("day", "2022-08-05", 10, 1, 0, 0, 10 * LARGE_BYTE_COUNT),
        ("month", "2022-08", 10, 1, 0, 0, 10 * LARGE_BYTE_COUNT),
        ("year", "2022", 14, 2, 2, 3, TOTAL_BYTES),
        ("all", "all", 14, 2, 2, 3, TOTAL_BYTES),
    ],
    "weekday_hour_profile": [(6, 9, 12, 1, 2, 6.0), (6, 10, 2, 1, 1, 2.0)],
    "host_retention_cohorts": [
        (date(2022, 7, 1), 0, 2, 1.0),
        (date(2022, 7, 1), 1, 1, 0.5),
    ],
    "top_failing_urls": [(2022, 7, 1, "/y", 2, 1, 2), (2022, 7, 2, "/x.gif", 1, 1, 2)],
    "stream_error_windows": [
        (datetime(2022, 7, 1, 8, 30), 1, 1, 1.0),
        (datetime(2022, 7, 1, 8, 45), 1, 1, 1.0),
        (datetime(2022, 7, 1, 9, 0), 2, 1, 0.5),
        (datetime(2022, 7, 1, 9, 15), 3, 1, 1 / 3),
    ],
    # One line is received per day. The lines from 6-14 July are duplicates of the line from 5 July.
    "access_log_validation": [
        *[(date(2022, 7, day), 1, 1, 0, 0, 0, int(day > 5)) for day in range(1, 15)],
        (date(2022, 7, 15), 1, 0, 0, 0, 1, 0),
    ],
    "monthly_price_statistics": [
        ("A", 2022, 1, 3, 111.0, 54.0, 75.0, 12, 55.0, 2),
        ("B", 2022, 1, 3, 14.0, 9.0, 12.0, 12, 13.0, 3),
    ],
    "daily_returns": [
        ("A", date(2022, 1, 3), 100.0, None, None, 0.0),
        ("A", date(2022, 1, 4), 110.0, 0.1, None, 0.0),
        ("A", date(2022, 1, 5), 55.0, -0.5, None, -0.5),
        ("B", date(2022, 1, 3), 10.0, None, None, 0.0),
        ("B", date(2022, 1, 4), 13.0, 0.3, None, 0.0),
        ("B", date(2022, 1, 5), 13.0, 0.0, None, 0.0),
    ],
    # The market return drops by 0.45, from 0.2 to -0.25. A's return drops by 0.6 and B's by 0.3.
    "market_correlation": [("A", 2, 1.0, 4 / 3), ("B", 2, 1.0, 2 / 3)],
    "stream_latest_prices": [("A", date(2022, 1, 4), 5.0, None, 9.0, 3)],
    "degree_distribution": [
        ("in", 0, 3, 4),
        ("in", 3, 1, 1),
        ("out", 0, 1, 4),
        ("out", 1, 2, 3),
        ("out", 2, 1, 1),
    ],
    "graph_integrity_audit": [(4, 1, 1, 4, 1, 1, 1, 1, 1)],
    "component_summary": [
        ("a", 2, 3, "b", 3, "B"),
        ("c", 1, 0, "c", 0, None),
        ("d", 1, 0, "d", 0, "D"),
    ],
}


@pytest.fixture(scope="module")
def worked_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, worked_data, name):
    assert_same_rows(QUERIES[name](spark, worked_data), EXPECTED_RESULTS[name])


def test_word_positions_are_contiguous_across_lines_and_blocks(as_if_large):
    lines_df = make_df(
        [(30, "x", "b A"), (10, "x", "a, a b"), (20, "x", "..."), (15, "y", "a")],
        SCHEMAS["corpus_lines"],
    )
    index_df = index_words(lines_df, block_bits=1)
    assert index_df.count() == 6
    expected = [
        ("a", "x", 3, 2, [1, 2, 5]),
        ("b", "x", 2, 1, [3, 4]),
        ("a", "y", 1, 2, [1]),
    ]
    assert_same_rows(merge_postings(index_df), expected)


def test_association_rules_are_derived_from_session_pages(as_if_large):
    urls_by_host = {
        "h1": ["/a/", "/b/", "/A/?x"],
        "h2": ["/a/", "/x.gif", "/b/"],
        "h3": ["/a/"],
        "h4": ["/"],
        "h5": ["/x"],
    }
    lines = [
        make_log_line(host, timestamp_at(1000 * i), url)
        for host, urls in urls_by_host.items()
        for i, url in enumerate(urls)
    ]
    itemsets_df = frequent_page_sets(
        make_requests_df([*lines, make_log_line("h3", timestamp_at(1800), "/b/")]),
        min_sessions=2,
    )
    assert_same_rows(
        itemsets_df, [(["/a/"], 3, 0.6), (["/b/"], 3, 0.6), (["/a/", "/b/"], 2, 0.4)]
    )
    assert_same_rows(
        association_rules(itemsets_df),
        [("/a/", "/b/", 2, 2 / 3, 10 / 9), ("/b/", "/a/", 2, 2 / 3, 10 / 9)],
    )
