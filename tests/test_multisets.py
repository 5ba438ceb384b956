import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tallymill.jobs.prices import stock_reconciliation
from tallymill.operators.multisets import multiset_difference
from tallymill.sources.prices import HEADER
from tallymill.sources.tables import table_path
from tests.builders import make_df, write_tables, write_text
from tests.comparison import assert_same_rows
from tests.conditions import count_shuffled_rows


@pytest.mark.parametrize("level_bits, n_changes", [(2, 2), (10, 300)])
def test_multiset_difference_matches_counter_reference(level_bits, n_changes):
    rng = random.Random(n_changes)
    rows = [
        tuple(rng.choice([None, *range(25)]) for _ in "ab")
        for _ in range(1500 + n_changes)
    ]
    left_counts = Counter(rows[n_changes:])
    right_counts = Counter(rows[:-n_changes])
    input_dfs = make_df(left_counts.elements(), "a int, b int"), make_df(
        right_counts.elements(), "a bigint, b int"
    ).select("b", "a")
    expected = [
        (*row, left_counts[row], right_counts[row])
        for row in {*left_counts, *right_counts}
        if left_counts[row] != right_counts[row]
    ]
    assert_same_rows(multiset_difference(*input_dfs, level_bits), expected)


@pytest.mark.parametrize(
    "schema, left, right, n_differences",
    [
        ("a int, b int", [(None, 1)], [(1, None)], 2),
        ("a array<int>", [([None, 1],)], [([1, None],)], 2),
        ("a string", [("x",)] * 2, [], 1),
        (
            "a double, b array<double>",
            [(0.0, [0.0]), (float("nan"), [])],
            [(-0.0, [-0.0]), (float("nan"), [])],
            0,
        ),
        ("a int", [], [], 0),
    ],
)
def test_row_equality_semantics(schema, left, right, n_differences):
    assert (
        multiset_difference(make_df(left, schema), make_df(right, schema)).count()
        == n_differences
    )


def test_rows_in_matching_buckets_are_not_shuffled(spark):
    left_df = spark.range(300_000).select(greatest("id", lit(100_000)).alias("value"))
    assert count_shuffled_rows(multiset_difference(left_df, left_df)) == 0
    diff_df = multiset_difference(
        left_df, left_df.where("value NOT IN (123456, 234567)"), level_bits=5
    )
    assert_same_rows(diff_df, [(123456, 1, 0), (234567, 1, 0)])
    assert count_shuffled_rows(diff_df) < 100


def test_reconciliation_reports_new_missing_and_changed_days_without_modifying_table(
    spark, tmp_path
):
    stored_rows = [
        ("A", day and date(2020, 1, day), 1.5, None, None, None, 7)
        for day in (1, 2, 3, None)
    ]
    prices_path = table_path(
        write_tables(tmp_path, stock_prices=stored_rows), "stock_prices"
    )
    incoming_prices = [(1, "1.50"), (2, 1.5), (2, 1.5), (3, 1.5), (3, 9), (4, 1)]
    lines = [f"2020-01-0{day},{price},,,,7" for day, price in incoming_prices]
    write_text(tmp_path / "files/A.csv", [HEADER, *lines, "junk"])
    for _ in range(2):
        diff_df = stock_reconciliation(
            spark, prices_path, str(tmp_path / "files"), str(tmp_path / "out")
        )
    expected = [
        (2, 1, 2, "changed"),
        (3, 0, 1, "changed"),
        (4, 0, 1, "new_day"),
        (None, 1, 0, "not_delivered"),
    ]
    assert_same_rows(
        diff_df.select(F.day("trade_date"), "n_stored", "n_delivered", "kind"), expected
    )
    assert_same_rows(spark.read.parquet(prices_path), stored_rows)
