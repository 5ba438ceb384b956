import random

import pytest
from pyspark.sql.functions import lit

from tallymill.checkpoints import snapshot
from tallymill.operators.running import (
    running_last,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import (
    get_max_partition_fraction,
    simulate_executor_loss,
    count_shuffled_rows,
)


@pytest.mark.parametrize(
    "keys, reverse", [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_span_range_partitions(spark, as_if_large, keys, reverse):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{i % 40}"]),
            i,
            rng.choice([None] * 9 + [i % 17 - 8]),
        )
        for i in range(400)
    ]
    agg_funcs = {
        "sum": running_sum,
        "min": running_min,
        "max": running_max,
        "last": running_last,
    }
    input_snapshot = snapshot(make_df(rows, "key string, place bigint, value bigint"))
    result_df = with_running_aggregates(
        input_snapshot,
        keys,
        ["place"],
        reverse,
        **{name: agg_func("value") for name, agg_func in agg_funcs.items()},
    )
    simulate_executor_loss(spark)

    expected = []
    for key, position, value in rows:
        preceding_rows = rows[:position:-1] if reverse else rows[:position]
        window_values = [
            row[2]
            for row in preceding_rows
            if row[2] is not None and (row[0] == key or not keys)
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(window_values),
                *(
                    [min(window_values), max(window_values), window_values[-1]]
                    if window_values
                    else [None] * 3
                ),
            )
        )
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_across_partitions_and_shuffled_once(spark, as_if_large):
    input_snapshot = snapshot(spark.range(20_000).withColumn("key", lit("only")))
    numbered_df = with_running_aggregates(
        input_snapshot, ["key"], ["id"], n=running_sum(lit(1))
    )
    assert numbered_df.where("n <> id").isEmpty()
    assert (
        get_max_partition_fraction(numbered_df) < 0.35
        and count_shuffled_rows(numbered_df) < 20_200
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_running_aggregates(
            snapshot(spark.range(0)), [], ["id"], n=running_sum("id")
        ).collect()
        == []
    )
