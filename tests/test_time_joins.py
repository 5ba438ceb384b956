"""Test interval, as-of and follow-up joins against nested-loop references and check partition balance."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    timestamp_micros,
    timestamp_seconds,
)

from tallymill.operators.joins.as_of import as_of_join
from tallymill.operators.joins.follow_ups import FollowUpRule, first_follow_ups
from tallymill.operators.joins.intervals import interval_join
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING, many_to_many_join
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_same_rows
from tests.conditions import (
    get_max_partition_fraction,
    simulate_executor_loss,
    get_physical_plan,
    count_shuffled_rows,
)

LEFT = "key string, a bigint, b bigint"
RIGHT = "key string, c bigint, d bigint"


def generate_intervals(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(70):
        start = rng.randrange(-2000, 2000) // rng.choice([1, 100])
        rows.append(
            (
                rng.choice("xxy"),
                start,
                start + rng.choice([-1, 0, 0, 1, 4, 5, 64, 65, 1500]),
            )
        )
    boundary_rows = [
        ("y", -(2**63), 2**63 - 1),
        ("y", 2**63 - 1, 2**63 - 1),
        ("y", -(2**63), -(2**63)),
    ]
    return [
        *rows,
        *rows[:3],
        *boundary_rows,
        (None, 0, 9),
        ("x", None, 9),
        ("x", 0, None),
    ]


@pytest.mark.parametrize(
    "how, closed", [("inner", True), ("left", False), ("full", True)]
)
def test_interval_join_matches_nested_loop(spark, as_if_large, how, closed):
    def overlaps(left, right):
        if None in (*left, *right) or left[0] != right[0]:
            return False
        return max(left[1], right[1]) < min(left[2], right[2]) + closed

    left_rows = generate_intervals(1)
    right_rows = generate_intervals(2)
    expected = [
        (*left, *right[1:])
        for left in left_rows
        for right in right_rows
        if overlaps(left, right)
    ]
    if how != "inner":
        expected += [
            (*left, None, None)
            for left in left_rows
            if not any(overlaps(left, right) for right in right_rows)
        ]
    if how == "full":
        expected += [
            (right[0], None, None, *right[1:])
            for right in right_rows
            if not any(overlaps(left, right) for left in left_rows)
        ]
    joined_df = interval_join(
        make_df(left_rows, LEFT),
        make_df(right_rows, RIGHT),
        ("a", "b"),
        ("c", "d"),
        ["key"],
        how,
        closed,
    )
    simulate_executor_loss(spark)
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(
    "kind, start, step",
    [
        ("date", date(1969, 12, 30), timedelta(days=1)),
        ("timestamp", timestamp_at(0), timedelta(microseconds=1)),
        ("timestamp_ntz", timestamp_at(0), timedelta(microseconds=1)),
    ],
)
def test_interval_join_includes_endpoints_at_full_precision(kind, start, step):
    intervals_df = make_df([(start, start + 3 * step)], f"a {kind}, b {kind}")
    points_df = make_df(
        [(n, start + n * step) for n in range(-1, 5)], f"n int, moment {kind}"
    )
    joined_df = interval_join(intervals_df, points_df, ("a", "b"), ("moment", "moment"))
    assert sorted(row.n for row in joined_df.collect()) == [0, 1, 2, 3]


def test_long_interval_is_not_replicated_across_short_interval_bins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    month_s = 30 * 86400
    left_df = spark.range(100).selectExpr(
        "id * 9 AS a", f"if(id = 0, {month_s}, id * 9 + 1) AS b"
    )
    right_df = spark.range(0, month_s, month_s // 1000).selectExpr(
        "id AS c", "id + 2 AS d"
    )
    joined_df = interval_join(left_df, right_df, ("a", "b"), ("c", "d"))
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)
    assert joined_df.count() == 1000 and count_shuffled_rows(joined_df) < 1020


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, as_if_large):
    left_df, right_df = (
        spark.range(200).selectExpr("if(id < 150, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_joins_reject_column_name_collisions_and_mixed_bound_types(spark):
    intervals_df = make_df([], LEFT)
    with pytest.raises(ValueError, match="Both sides"):
        as_of_join(intervals_df, intervals_df, "a", "a", ["key"])
    with pytest.raises(TypeError, match="one kind"):
        interval_join(intervals_df, make_df([], "c date"), ("a", "b"), ("c", "c"))


@pytest.mark.parametrize(
    "direction, strict, tolerance",
    [
        ("backward", False, None),
        ("backward", True, 3),
        ("forward", False, 3),
        ("forward", True, None),
        ("nearest", True, 6),
    ],
)
def test_as_of_join_matches_nested_loop(
    spark, as_if_large, direction, strict, tolerance
):
    rng = random.Random(3)
    left_rows, right_rows = (
        [
            (rng.choice(["x", "x", "y", None]), rng.choice([None, *range(60)]), row_id)
            for row_id in range(n_rows)
        ]
        for n_rows in (250, 50)
    )

    def find_match(key, ts):
        candidates = sorted(
            row[1:]
            for row in right_rows
            if None not in (*row, key, ts) and row[0] == key
        )
        before = [row for row in candidates if row[0] <= ts - strict][-1:]
        after = [row for row in candidates if row[0] >= ts + strict][:1]
        matches = {"backward": before, "forward": after, "nearest": before + after}[
            direction
        ]
        within_tolerance = [
            row for row in matches if tolerance is None or abs(row[0] - ts) <= tolerance
        ]
        return min(
            within_tolerance, key=lambda row: abs(row[0] - ts), default=(None, None)
        )

    joined_df = as_of_join(
        make_df(left_rows, LEFT),
        make_df(right_rows, RIGHT),
        "a",
        "c",
        ["key"],
        direction,
        strict,
        tolerance,
        ["d"],
    )
    simulate_executor_loss(spark)
    assert_same_rows(joined_df, [(*row, *find_match(*row[:2])) for row in left_rows])


def test_as_of_join_matches_hot_key_at_single_timestamp_without_partition_skew(
    spark, as_if_large
):
    requests_df = spark.range(8000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "timestamp_seconds(60) AS ts"
    )
    requests_df = requests_df.withColumn("unsortable", create_map("key", "key"))
    errors_df = spark.range(1).selectExpr(
        "id AS key", "timestamp_seconds(0) AS error_ts"
    )
    joined_df = as_of_join(
        requests_df,
        errors_df,
        "ts",
        "error_ts",
        ["key"],
        tolerance=timedelta(minutes=1),
    )
    assert (
        joined_df.where("error_ts IS NOT NULL").count() == 4000
        and get_max_partition_fraction(joined_df) < 0.3
    )


@pytest.mark.parametrize("rule", [FollowUpRule(9, 5), FollowUpRule(1, 0)])
def test_first_follow_ups_match_nested_loop(as_if_large, rule):
    rng = random.Random(4)
    rows = [
        (rng.choice("xxy"), rng.randrange(40), rng.randrange(60) / 2, event_id)
        for event_id in range(200)
    ]
    events_df = make_df(
        [
            (key, timestamp_at(ts), timestamp_at(received_s), event_id, event_id)
            for key, ts, received_s, event_id in [*rows, (None, 0, 0, -1)]
        ],
        "key string, ts timestamp, received_at timestamp_ntz, left bigint, right bigint",
    )

    def find_first_follow_up_id(key, ts, received_s):
        candidates = [
            row for row in rows if row[0] == key and 0 < row[1] - ts <= rule.max_wait_s
        ]
        return min(
            [
                row[1::2]
                for row in candidates
                if abs(row[2] - received_s) <= rule.max_lag_s
            ],
            default=(0, None),
        )[1]

    expected = [
        (-1, None),
        *[(row[3], find_first_follow_up_id(*row[:3])) for row in rows],
    ]
    assert_same_rows(
        first_follow_ups(events_df, events_df, rule).select("left", "right"), expected
    )


def test_single_key_event_burst_avoids_quadratic_self_join(
    spark, configure, written_snapshots
):
    configure(HOT_KEY_ROWS_SETTING, 5000)
    time_cols = timestamp_seconds(col("id") % 3).alias("ts"), timestamp_micros(
        "id"
    ).alias("received_at")
    events_df = spark.range(30_000).select(
        *time_cols, *map(expr, ["1 AS key", "id AS left", "id AS right"])
    )
    follow_ups_df = first_follow_ups(events_df, events_df, FollowUpRule(1799, 3600))
    assert_same_rows(
        follow_ups_df.groupBy("right").count(),
        [(1, 10_000), (2, 10_000), (None, 10_000)],
    )
    assert (
        max(
            max(snapshot.count, snapshot.metrics.get("n_pairs", 0))
            for snapshot in written_snapshots
        )
        <= 4 * 30_000
    )


def test_candidates_outside_follow_up_windows_are_pruned_regardless_of_event_count(
    spark, configure, written_snapshots
):
    configure(HOT_KEY_ROWS_SETTING, 100)
    time_col = timestamp_seconds(col("id") * 10)
    keyed_df = spark.range(20_000).selectExpr(
        "id", "id % 2 AS key", "id AS left", "id AS right"
    )
    requests_df = keyed_df.withColumns({"ts": time_col, "received_at": time_col})
    follow_ups_df = first_follow_ups(
        requests_df.where("id % 100 = 0"), requests_df, FollowUpRule(30, 60)
    )
    assert_same_rows(
        follow_ups_df.select("left", "right"),
        [(event_id, event_id + 2) for event_id in range(0, 20_000, 100)],
    )
    assert max(snapshot.count for snapshot in written_snapshots) <= 4 * 200
