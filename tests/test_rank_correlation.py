import math
import random
import statistics
from itertools import combinations

import pytest

from tallymill.operators.rank_correlation import mid_ranks, rank_correlations
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows


def compute_reference_correlations(points: list[tuple]) -> tuple:
    xs, ys = zip(*points)
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return len(points), None, None
    ranks = [
        [
            sum(other < value for other in values) + values.count(value) / 2
            for value in values
        ]
        for values in (xs, ys)
    ]
    signs = [
        ((a > c) - (a < c), (b > d) - (b < d))
        for (a, b), (c, d) in combinations(points, 2)
    ]
    untied_pairs_product = sum(abs(x) for x, _ in signs) * sum(abs(y) for _, y in signs)
    return (
        len(points),
        statistics.correlation(*ranks),
        sum(x * y for x, y in signs) / math.sqrt(untied_pairs_product),
    )


@pytest.mark.parametrize("task_rows", [5, 1_000_000])
def test_spearman_and_kendall_match_brute_force_reference(configure, task_rows):
    configure(HOT_KEY_ROWS_SETTING, task_rows)
    rng = random.Random(0)
    series = {
        "tied": [
            (x / 2, x // 3 + rng.randrange(30))
            for x in rng.choices(range(-20, 20), k=600)
        ],
        "opposed": [(float(n), 2**62 - n) for n in range(17)],
        "flat": [(0.0, 1), (-0.0, 2)],
        "alone": [(1.0, 1)],
        None: [(1.0, 1), (1.0, 1), (2.0, 3), (3.0, 2)],
    }
    rows = [
        (name, *point)
        for name, points in series.items()
        for point in [*points, (None, 1), (1.0, None)]
    ]
    result_df = rank_correlations(
        make_df([*rows, ("none", None, 1)], "name string, a double, b bigint"),
        "a",
        "b",
        ["name"],
    )
    assert_same_rows(
        result_df,
        [
            (name, *compute_reference_correlations(points))
            for name, points in series.items()
        ],
    )


def test_long_series_correlations_are_exact_without_materializing_pairs(
    spark, written_snapshots
):
    n, shift = 100_000, 30_000
    rotated_df = spark.range(n).selectExpr("id AS x", f"(id + {shift}) % {n} AS y")
    n_discordant = shift * (n - shift)
    expected = (
        n,
        1 - 6 * n_discordant / (n * n - 1),
        1 - 2 * n_discordant / math.comb(n, 2),
    )
    assert_same_rows(rank_correlations(rotated_df, "x", "y"), [expected])
    assert max(snapshot.count for snapshot in written_snapshots) == n


def test_tied_values_get_average_rank():
    ranks_df = mid_ranks(
        make_df([("a", 1), ("b", 1), ("b", 3), ("c", 1)], "value string, n bigint"),
        "value",
    )
    assert_same_rows(ranks_df, [("a", 0, 1, 1.0), ("b", 1, 4, 3.5), ("c", 5, 1, 6.0)])


def test_long_series_is_reduced_to_coarse_grid_after_two_full_snapshots(
    configure, written_snapshots
):
    configure(HOT_KEY_ROWS_SETTING, 200)
    points = [(i % 40, i // 40 + i % 40 // 4) for i in range(1200)]
    points += [(i, 7) for i in range(100, 400)]
    assert_same_rows(
        rank_correlations(make_df(points, "x long, y long"), "x", "y"),
        [compute_reference_correlations(points)],
    )
    assert sum(snapshot.count == len(points) for snapshot in written_snapshots) == 2


def test_short_series_materialize_only_points_and_ranks(spark, written_snapshots):
    df = spark.range(3000).selectExpr("id % 3 AS name", "id AS x", "-id AS y")
    assert_same_rows(
        rank_correlations(df, "x", "y", ["name"]),
        [(name, 1000, -1.0, -1.0) for name in range(3)],
    )
    assert sum(snapshot.count for snapshot in written_snapshots) < 2.1 * 3000
