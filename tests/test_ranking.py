import math
from collections import Counter
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tallymill.operators import ranking
from tallymill.operators.tabular import exact_percentiles, combine_single_rows
from tests.builders import collect_column, make_df
from tests.comparison import assert_same_rows


@given(st.lists(st.sampled_from([1, 1, 1, 1, 2, 7, 10**12]), min_size=1, max_size=200))
def test_ranks_and_running_totals_span_range_partitions(as_if_large, amounts):
    rows = sorted(enumerate(amounts), key=lambda row: -row[1])
    running_totals = accumulate(n for _, n in rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, running_totals), start=1)
    ]
    ranked_df = ranking.with_rank(
        make_df(enumerate(amounts), "key int, n long"),
        [desc("n"), "key"],
        {"covered": "n"},
    )
    assert_same_rows(ranked_df, expected)


def test_top_rows(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    assert ranking.limit_rows(df, 3).count() == 3
    assert ranking.top_rows(df, 2, [desc("id")]).collect() == [(1, 99, 1), (2, 98, 0)]
    assert_same_rows(
        ranking.top_rows_per_group(df, ["parity"], 1, [desc("id")]),
        [(0, 1, 98), (1, 1, 99)],
    )


def test_collected_rankings_are_sorted_and_truncated():
    ranked_df = make_df(
        [("g", rank, f"e{rank}") for rank in (11, 2, 10, 1, 9)],
        "key string, rank int, entry string",
    )
    nested_df = ranking.collect_ranking(ranked_df.repartition(3), ["key"], "entry", 10)
    assert collect_column(nested_df, "items") == [["e1", "e2", "e9", "e10"]]
    assert collect_column(
        ranking.format_ranking_line(ranked_df, "entry", 2), "line"
    ) == ["e1,e2"]


@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(-9000, 9000)),
        min_size=1,
        max_size=150,
    )
)
def test_percentiles_are_exact(rows):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    groups = {
        key: sorted(value for group, value in rows if group == key) for key, _ in rows
    }
    expected = [
        (
            key,
            *[
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    histogram_df = make_df(
        [(*row, n) for row, n in Counter(rows).items()],
        "key string, value long, n long",
    )
    assert_same_rows(
        exact_percentiles(histogram_df, ["key"], "value", percentiles), expected
    )


def test_combine_single_rows_fills_empty_input_with_nulls():
    assert combine_single_rows(
        make_df([(1, None)], "a int, b int"), make_df([], "c string")
    ).collect() == [(1, None, None)]
