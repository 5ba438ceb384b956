"""Tests for physical plan properties that affect performance on large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallymill.incremental.backfill import build_range_filters
from tallymill.operators.sessions import rank_session_time, top_hosts_by_session_time
from tallymill.plans.catalog import QUERIES
from tallymill.plans.inputs import load_requests
from tallymill.sources.tables import read_table


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)


def get_plan_without_scan_repartition(df) -> str:
    """Return the physical plan, omitting exchanges added only to repartition inputs that are too small to split."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return re.sub(
        r".*Exchange hashpartitioning\(_nondeterministic.*\n", "", stdout.getvalue()
    )


@pytest.mark.parametrize(
    "name",
    [
        "request_table",
        "image_hits",
        "traffic_rollup",
        "host_sessions",
        "top_failing_urls",
    ],
)
def test_log_lines_are_scanned_and_regex_matched_once(spark, small_data, name):
    plan = get_plan_without_scan_repartition(QUERIES[name](spark, small_data))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<line:string>"]
    assert plan.count("Jan|Feb|Mar") == 1


def test_validation_scans_log_once_without_shuffling_raw_lines(spark, small_data):
    plan = get_plan_without_scan_repartition(
        QUERIES["access_log_validation"](spark, small_data)
    )
    after_first_shuffle = plan[: plan.index("\n", plan.rindex("Exchange"))]
    assert (
        plan.count("FileScan") == 1
        and "line#" not in after_first_shuffle
        and "Sort" not in plan
    )


def test_unused_timestamps_are_not_parsed(spark, small_data):
    assert "gettimestamp" not in get_plan_without_scan_repartition(
        QUERIES["status_histogram"](spark, small_data)
    )


def test_top_hosts_applies_partial_aggregation_and_group_limit_before_shuffles(
    spark, small_data
):
    plan = get_plan_without_scan_repartition(
        top_hosts_by_session_time(load_requests(spark, small_data))
    )
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|partial_min\(ts|Window \[max|WindowGroupLimit.*Partial",
        plan,
    )
    assert [node.split()[0] for node in reversed(plan_nodes)] == [
        "partial_min(ts",
        "Exchange",
        "Exchange",
        "Window",
        "WindowGroupLimit",
        "Exchange",
    ]


@pytest.mark.parametrize(
    "name", ["top_bigrams", "first_edges", "top_in_degree", "highest_price"]
)
def test_top_k_queries_avoid_global_sort(spark, small_data, name):
    plan = get_plan_without_scan_repartition(QUERIES[name](spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["vertex_degrees", "monthly_price_statistics", "daily_requests"]
)
def test_aggregations_use_single_hash_shuffle(spark, small_data, name):
    assert (
        get_plan_without_scan_repartition(QUERIES[name](spark, small_data)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_backfill_range_filter_is_pushed_down(spark, small_data, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    archive_df = read_table(spark, small_data, "access_log")
    first_batch_filter, _ = build_range_filters(archive_df, "received_at", 2)
    assert "LessThan(received_at," in get_plan_without_scan_repartition(
        archive_df.where(first_batch_filter)
    )


def test_price_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_plan_without_scan_repartition(
        QUERIES["low_close_count"](spark, small_data)
    )
    assert (
        "LessThan(close_price,60.0)" in plan
        and "ReadSchema: struct<close_price:double>" in plan
    )


def test_group_limit_is_applied_before_shuffle_for_large_k(
    spark, small_data, configure
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 1000)
    plan = get_plan_without_scan_repartition(
        top_hosts_by_session_time(load_requests(spark, small_data), k=5000)
    )
    assert re.search("WindowGroupLimit.*5000, Partial", plan)


def test_global_ranking_is_ordered_without_extra_sort(spark, as_if_large):
    ranked_df = rank_session_time(
        spark.range(3000).selectExpr(
            "1 AS month", "string(id) AS host", "hash(id) AS minutes"
        )
    )
    assert (
        "Exchange" not in get_plan_without_scan_repartition(ranked_df)
        and ranked_df.rdd.getNumPartitions() > 1
    )
    assert [row.rank for row in ranked_df.collect()] == list(range(1, 3001))
