"""Two-dimensional skyline (Pareto frontier) queries without pairwise comparisons.

A row *dominates* another if it is greater or equal in both measures and strictly greater in one. In descending ``x``
order, a row is dominated if and only if the best preceding row dominates it, so one running maximum covers all rows.

Most rows can be pruned before that sort. ``x`` is split into narrow buckets (the ``_strip`` column), and a map-side
aggregate finds the maximum ``y`` of each. A row whose ``y`` does not exceed the maximum of every higher bucket is
dropped before the shuffle. If the measures are anti-correlated and few rows can be pruned, the sort still runs over
balanced ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    log1p,
    monotonically_increasing_id,
    rint,
    signum,
    struct,
    when,
)

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import total
from tallymill.operators.running import running_max, with_running_aggregates

# Buckets are logarithmic: each is about 1.6% as wide as the values in it.
_STRIPS_PER_E_FOLD = 64
_MAX_BROADCAST_STRIPS = 1_000_000


def skyline(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-dominated rows of each ``by`` group on numeric columns ``x`` and ``y``. Scans the input twice.

    Rows that are equal in both measures do not dominate each other, so ties and duplicates are kept. Rows with a null
    measure are dropped, and null keys form their own group. To minimize a measure, negate it.
    """
    candidates = _prune_dominated_rows(
        df.where(col(x).isNotNull() & col(y).isNotNull()), x, y, by
    )
    return (
        mark_skyline(candidates, x, y, by, "_is_unbeaten")
        .where("_is_unbeaten")
        .drop("_is_unbeaten")
    )


def mark_skyline(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), mark: str = "is_unbeaten"
) -> DataFrame:
    """Add a boolean ``mark`` column flagging the rows in the :func:`skyline`. It is null if either measure is null."""
    stored = snapshot(df.withColumn("_id", monotonically_increasing_id()))
    measures = when(col(x).isNotNull() & col(y).isNotNull(), struct(y, x))
    with_max = with_running_aggregates(
        stored, by, [x, y, "_id"], reverse=True, _best=running_max(measures)
    )
    return with_max.withColumn(mark, coalesce("_best", measures) <= measures).drop(
        "_id", "_best"
    )


def _prune_dominated_rows(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    bucket = _strip_index(col(x)).alias("_strip")
    bucket_stats = df.groupBy(*by, bucket).agg(
        F.max(y).alias("_peak"), count("*").alias("_n")
    )
    buckets = snapshot(bucket_stats, n_rows=total("_n"))
    # Only buckets with at least a millionth of the rows get a cutoff, which caps the broadcast at a million rows.
    is_large = col("_n") * _MAX_BROADCAST_STRIPS >= buckets.metrics["n_rows"]
    cutoffs = with_running_aggregates(
        buckets, by, ["_strip"], reverse=True, _bar=running_max("_peak")
    ).where(is_large)
    cutoff_lookup = broadcast(
        cutoffs.select(struct(*by, "_strip").alias("_place"), "_bar")
    )
    joined = df.join(cutoff_lookup, struct(*by, bucket) == col("_place"), "left")
    return joined.where(col("_bar").isNull() | (col(y) > col("_bar"))).drop(
        "_place", "_bar"
    )


def _strip_index(value: Column) -> Column:
    """Return a monotonically non-decreasing, log-scale bucket index. The value range need not be known in advance."""
    double_value = value.cast("double")
    return rint(signum(double_value) * log1p(F.abs(double_value)) * _STRIPS_PER_E_FOLD)
