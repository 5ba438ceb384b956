import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping_id

from tallymill.checkpoints import snapshot
from tallymill.operators import cubes
from tallymill.operators.cubes import iceberg_cube
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import count_shuffled_rows

DIMENSIONS = ["a", "b", "c"]


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame with a few hot keys, including null, and a long tail of rare keys."""
    return spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS a",
        "string(nullif(2000 DIV (1 + pmod(hash(id), 2000)), 1)) AS b",
        "id % 7 AS c",
        "id",
    )


def compute_full_cube(df):
    return df.cube(*DIMENSIONS).agg(
        grouping_id(), count("*").alias("n"), F.sum("id"), count("*") / 6000
    )


@pytest.mark.parametrize("broadcast_cells", [5, 1_000_000])
def test_iceberg_cube_matches_filtered_full_cube(
    skewed_rows, configure, broadcast_cells
):
    configure(HOT_KEY_ROWS_SETTING, broadcast_cells)
    cube_df = iceberg_cube(
        skewed_rows, DIMENSIONS, min_rows=10, min_share=0.002, sums=["id"]
    )
    assert_same_rows(cube_df, compute_full_cube(skewed_rows).where("n >= 12"))


def test_iceberg_cube_shuffles_fewer_rows_than_full_cube(skewed_rows, monkeypatch):
    shuffle_counts = []

    def snapshot_spy(df, **metrics):
        shuffle_counts.append(count_shuffled_rows(df))
        return snapshot(df, **metrics)

    monkeypatch.setattr(cubes, "snapshot", snapshot_spy)
    iceberg_cube(skewed_rows, DIMENSIONS, min_rows=30)
    assert 3 * sum(shuffle_counts) < count_shuffled_rows(compute_full_cube(skewed_rows))


def test_min_share_threshold_is_inclusive():
    df = make_df(
        [("at",)] * 7 + [("below",)] * 6 + [(str(i),) for i in range(87)], "a string"
    )
    assert_same_rows(
        iceberg_cube(df, ["a"], min_share=0.07),
        [(None, 1, 100, 1.0), ("at", 0, 7, 0.07)],
    )
