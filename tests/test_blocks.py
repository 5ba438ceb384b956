import pytest

from tallymill.checkpoints import snapshot
from tallymill.operators.blocks import block_lookup
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss, count_shuffled_rows


@pytest.mark.parametrize("task_rows", [50, 1000])
def test_shuffles_only_lookup_tables_and_recovers_from_executor_loss(
    spark, configure, task_rows
):
    configure(HOT_KEY_ROWS_SETTING, task_rows)
    entries = snapshot(
        spark.range(40_000).selectExpr("id DIV 200 AS a", "id % 200 AS b")
    )
    lookup_tables = [
        spark.range(200).selectExpr(f"id AS {key}", f"-id AS of_{key}") for key in "ab"
    ]
    with block_lookup(entries, "a", "b") as join_lookups:
        assert count_shuffled_rows(join_lookups(*lookup_tables)) < entries.count / 4
        simulate_executor_loss(spark)
        joined_df = join_lookups(*lookup_tables).select("a", "b", "of_a", "of_b")
        assert_same_rows(
            joined_df, [(a, b, -a, -b) for a in range(200) for b in range(200)]
        )
