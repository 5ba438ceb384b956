import random

from tallymill.operators.skyline import mark_skyline, skyline
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import get_max_partition_fraction


def test_skyline_matches_pairwise_dominance_check(as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", None]), x / 4, rng.randrange(9) - x)
        for x in rng.choices(range(-30, 30), k=400)
    ]
    rows += [("b", 100 + n / 100, 2**62 - n % 3) for n in range(9)] + [
        ("c", float("inf"), 0),
        ("c", 1e308, 0),
    ]

    def is_non_dominated(key, x, y):
        return not any(
            row[0] == key and row[1] >= x and row[2] >= y and row[1:] != (x, y)
            for row in rows
        )

    null_measure_rows = [("a", None, 10**6), ("a", 1e6, None)]
    df = make_df(rows + null_measure_rows, "key string, x double, y bigint")
    assert_same_rows(
        skyline(df, "x", "y", ["key"]), [row for row in rows if is_non_dominated(*row)]
    )
    expected_marked_rows = [(*row, is_non_dominated(*row)) for row in rows] + [
        (*row, None) for row in null_measure_rows
    ]
    assert_same_rows(mark_skyline(df, "x", "y", ["key"]), expected_marked_rows)


def test_most_dominated_rows_are_pruned_before_sort(spark, written_snapshots):
    assert (
        skyline(
            spark.range(100_000).selectExpr("id AS x", "hash(id) AS y"), "x", "y"
        ).count()
        < 30
    )
    assert max(snapshot.count for snapshot in written_snapshots) < 2500


def test_anticorrelated_measures_keep_all_rows_without_partition_skew(
    spark, as_if_large
):
    skyline_df = skyline(
        spark.range(20_000).selectExpr("id AS x", "-id AS y"), "x", "y"
    )
    assert (
        skyline_df.count() == 20_000 and get_max_partition_fraction(skyline_df) < 0.35
    )
