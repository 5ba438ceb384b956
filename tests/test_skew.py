import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.checkpoints import snapshot
from tallymill.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    hot_keys_from_counts,
    estimate_hot_keys,
    salted_lookup,
    repeated_lookup,
    salted_join,
    with_key_match,
)
from tests.builders import collect_column, make_df
from tests.comparison import assert_same_rows
from tests.conditions import count_shuffled_rows


@pytest.fixture
def rows():
    return make_df(
        [(key, 0) for key in ["hot", "unmatched", None] * 10 + ["cold", "lost"]],
        "key string, value int",
    )


@pytest.fixture
def table():
    return make_df(
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)], "key string, found int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, rows, table, how):
    assert len(estimate_hot_keys(rows, ["key"])) == 3
    assert_same_rows(
        salted_lookup(snapshot(rows), table, ["key"], how), rows.join(table, "key", how)
    )


def test_repeated_lookup_matches_unsalted_join(as_if_large, rows, table):
    with repeated_lookup(snapshot(rows), ["key"]) as join:
        for lookup_df in (table, table.where("found > 1")):
            assert_same_rows(join(lookup_df), rows.join(lookup_df, "key"))


def test_salted_join_rejects_full_join_and_mismatched_key_types(rows, table):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, table, ["key"], {}, "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(rows, make_df([], "value long"), ["value"], {1: 4})


@pytest.mark.parametrize("payload", ["id", "0"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, configure, payload
):
    configure(HOT_KEY_ROWS_SETTING, 10_000)
    skewed_df = spark.range(300_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{payload} AS payload"
    )
    keys_df = spark.range(300_000).toDF("key")

    def get_max_partition_rows(joined_df):
        return max(
            collect_column(joined_df.groupBy(spark_partition_id()).count(), "count")
        )

    hot_keys = estimate_hot_keys(skewed_df, ["key"])
    assert len(hot_keys) == 1
    assert get_max_partition_rows(skewed_df.join(keys_df, "key")) > 100_000
    assert (
        get_max_partition_rows(salted_join(skewed_df, keys_df, ["key"], hot_keys))
        < 60_000
    )


def test_key_is_hot_when_count_exceeds_twice_average_partition_size():
    key_counts_df = make_df(
        [("hot", 3000), *[(str(i), 100) for i in range(50)]], "key string, n long"
    )
    assert len(hot_keys_from_counts(key_counts_df, ["key"], "n")) == 1
    assert hot_keys_from_counts(key_counts_df.where("n < 3000"), ["key"], "n") == {}


def test_key_match_broadcasts_keys_or_flags_all_rows_above_limit(spark, as_if_large):
    def get_candidate_rows(n_keys):
        return with_key_match(
            spark.range(100), spark.range(n_keys), n_keys, ["id"]
        ).where("may_match")

    assert (
        get_candidate_rows(5).count(),
        count_shuffled_rows(get_candidate_rows(5)),
        get_candidate_rows(6).count(),
    ) == (5, 5, 100)
