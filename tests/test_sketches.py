"""Compare sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc

from tallymill.operators import sketches
from tallymill.plans.catalog import QUERIES, duckdb_sql
from tests.builders import collect_column
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.plain_graph import ReferenceGraph


@pytest.fixture(params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_hosts(spark, data):
    exact = {
        (grain, period): metrics
        for grain, period, *metrics in fetch_sql_rows(
            data, duckdb_sql("traffic_rollup")
        )
    }
    estimates = QUERIES["approx_distinct_hosts"](spark, data).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for grain, period, n_requests, approx_hosts in estimates:
        assert [n_requests, approx_hosts] == [
            exact[grain, period][0],
            pytest.approx(exact[grain, period][1], 0.03, 1),
        ]


def test_distinct_hosts_are_independent_of_duplicates_and_row_order(spark):
    requests_df = spark.range(40_000, numPartitions=1).selectExpr(
        "concat('h', id) AS host", "timestamp'2022-07-01' AS ts"
    )
    baseline_df, with_duplicates_df = [
        sketches.approx_distinct_hosts(sketches.daily_host_sketches(df)).drop(
            "n_requests"
        )
        for df in (
            requests_df,
            requests_df.union(requests_df).orderBy(desc("host")).repartition(3),
        )
    ]
    assert_same_rows(baseline_df, with_duplicates_df)


def test_frequent_bigrams(spark, data):
    exact = {
        bigram: n for bigram, n, _ in fetch_sql_rows(data, duckdb_sql("bigram_counts"))
    }
    total = sum(exact.values())
    estimates_df = QUERIES["approx_frequent_bigrams"](spark, data)
    assert (
        set(collect_column(estimates_df, "bigram"))
        >= {bigram for bigram, n in exact.items() if n * 1000 >= total}
        != set()
    )
    for bigram, approx_n, reported_total in estimates_df.collect():
        assert reported_total == total
        assert exact[bigram] * 2000 >= total
        assert 0 <= approx_n - exact[bigram] <= total / 2000


def test_session_quantiles(spark, data):
    durations_by_month = defaultdict(list)
    for _, _, start, _, duration, _ in fetch_sql_rows(
        data, f"{duckdb_sql('host_sessions')} ORDER BY duration_s"
    ):
        durations_by_month[start.year, start.month].append(duration)
    estimates = QUERIES["approx_session_quantiles"](spark, data).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*month, len(durations)) for month, durations in durations_by_month.items()
    )
    for year, month, n_sessions, *quantiles in estimates:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations_by_month[year, month], quantile) + 1
            max_rank = bisect_right(durations_by_month[year, month], quantile)
            rank_tolerance = 1 + n_sessions / 500
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= probability * n_sessions
                <= max_rank + rank_tolerance
            )


def test_vertex_reach(spark, medium_data):
    vertex_ids = [
        vertex
        for (vertex,) in fetch_sql_rows(medium_data, "SELECT id FROM graph_vertices")
    ]
    reference_graph = ReferenceGraph(
        vertex_ids, fetch_sql_rows(medium_data, "SELECT src, dst FROM graph_edges")
    )
    exact = {
        vertex: len(reference_graph.distances(vertex, limit=3))
        for vertex in reference_graph.ids
    }
    assert dict(
        QUERIES["approx_vertex_reach"](spark, medium_data).collect()
    ) == pytest.approx(exact, rel=0.15)
