"""Exact Spearman and Kendall correlations for groups of any size, without a pairwise self-join.

Duplicate rows are first aggregated into weighted points. Cumulative sums along each axis give the mid-ranks, and hence
Spearman's coefficient and the tied pair counts. Kendall's coefficient also needs the discordant pair count. For that,
``y`` is split into range buckets (the ``strip`` column) that each fit in a task, which counts the pairs within the
bucket. Cross-bucket pairs depend only on the bucket index, so it replaces ``y`` and duplicate points are merged. This
repeats on alternating axes until one bucket remains. A small group takes one pass and a large one takes two, plus
further passes over a coarse grid.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, lit, sqrt, struct, try_divide

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.functions.aggregates import total
from tallymill.operators.running import running_sum, with_running_aggregates
from tallymill.operators.skew import estimate_hot_keys, rows_per_task, salted_join

_MAX_STRIP_POINTS = 1 << 18
_MIN_STEP = 16


def mid_ranks(
    weighted_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by, value_col, n_below, n_equal, mid_rank)`` for each value in a group, weighting rows by ``n``.

    ``mid_rank`` is the average 1-based rank of the tied rows. Nulls sort first.
    """
    value_counts = snapshot(
        weighted_df.groupBy(*by, value_col).agg(F.sum("n").alias("n_equal"))
    )
    ranked = with_running_aggregates(
        value_counts, by, [value_col], n_below=running_sum("n_equal")
    )
    return ranked.select(
        *by,
        value_col,
        "n_below",
        "n_equal",
        (_twice_mid_rank("n") / 2).alias("mid_rank"),
    )


def rank_correlations(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by, n_rows, spearman, kendall)`` over the rows where both ``x`` and ``y`` are non-null.

    ``spearman`` uses mid-ranks and ``kendall`` is tau-b, so both account for ties. They are null unless both columns
    vary. The columns may be of any orderable type. Duplicate rows are all counted, and null keys form their own group.
    Without ``by``, the result always has exactly one row.
    """
    group_cols = ["series"] * bool(by)
    aliased = df.select(
        *[struct(*by).alias(name) for name in group_cols],
        F.col(x).alias("x"),
        F.col(y).alias("y"),
    )
    valid = aliased.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranked = _rank_points(
        snapshot(valid.groupBy(*group_cols, "x", "y").agg(count("*").alias("n"))),
        group_cols,
    )

    rank_sums = materialize(_rank_sums(ranked.rows, group_cols))
    sums = rank_sums.unionByName(
        _discordant_pairs(ranked, group_cols), allowMissingColumns=True
    )
    totals = sums.groupBy(*group_cols).agg(
        *[total(col).alias(col) for col in sums.columns if col not in group_cols]
    )
    return totals.select(
        *[f"{col}.*" for col in group_cols],
        F.col("n").cast("long").alias("n_rows"),
        *_coefficients(),
    )


def _twice_mid_rank(prefix: str) -> Column:
    return 2 * F.col(f"{prefix}_below") + F.col(f"{prefix}_equal") + 1


def _rank_points(points: Snapshot, group_cols: Sequence[str]) -> Snapshot:
    """Return ``(series, n, x_below, x_equal, y_below, y_equal)``: each point's lower and tied row counts per axis."""
    df = points.rows
    max_task_rows = rows_per_task(points)
    if (
        group_cols
        and df.groupBy(*group_cols)
        .count()
        .where(F.col("count") > max_task_rows)
        .isEmpty()
    ):
        # Every group fits in a task, so both sort orders can share one shuffle.
        df = df.repartition(
            max(1, math.ceil(points.count / max_task_rows)), *group_cols
        )
        for axis in "xy":
            df = df.withColumn(
                f"{axis}_equal", F.sum("n").over(Window.partitionBy(*group_cols, axis))
            )
            cumulative_count = F.sum("n").over(
                Window.partitionBy(*group_cols).orderBy(axis)
            )
            df = df.withColumn(
                f"{axis}_below", cumulative_count - F.col(f"{axis}_equal")
            )
    else:
        hot_keys = estimate_hot_keys(points, [*group_cols, "x"], [*group_cols, "y"])
        for axis in "xy":
            ranks = mid_ranks(points.rows, axis, group_cols).drop("mid_rank")
            ranks = materialize(
                ranks.toDF(*group_cols, axis, f"{axis}_below", f"{axis}_equal")
            )
            df = salted_join(df, ranks, [*group_cols, axis], hot_keys)
    return points.replace_with(
        df.drop("x", "y"), longest=F.max(F.col("x_below") + F.col("x_equal"))
    )


def _rank_sums(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the products of doubled ranks, the squared weights and the untied pairs on each axis, per group.

    The sums grow cubically with group size, so they use ``decimal(38,0)``.
    """
    n = F.col("n").cast("decimal(38,0)")
    x_rank = _twice_mid_rank("x")
    y_rank = _twice_mid_rank("y")
    terms = {
        "n": n,
        "nn": n * n,
        "xx": n * x_rank * x_rank,
        "xy": n * x_rank * y_rank,
        "yy": n * y_rank * y_rank,
    }
    terms |= {"x_differs": n * F.col("x_below"), "y_differs": n * F.col("y_below")}
    return ranked.groupBy(*group_cols).agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )


def _discordant_pairs(ranked: Snapshot, group_cols: Sequence[str]) -> DataFrame:
    """Return ``(series, discordant)`` per bucket: the number of row pairs that ``x`` and ``y`` order oppositely.

    A value occupies ``y_equal`` rank positions starting at ``y_below``, and has at most that many points. Bucket
    boundaries fall at multiples of the step size. A value that spans a boundary gets its own bucket, which has no
    discordant pairs and is skipped. Once both axes are bucketed, a value occupies one position and its point count is
    bounded by the grid width.
    """
    current = ranked
    width = ranked.metrics["longest"] or 1
    height = width
    max_points = min(rows_per_task(ranked), _MAX_STRIP_POINTS)
    count_udf = _discordance_counter()
    pass_counts: list[DataFrame] = []
    while True:
        step = max(
            _MIN_STEP, max_points if len(pass_counts) < 2 else max_points // width
        )
        first_bucket = expr(f"y_below DIV {step}")
        last_bucket = expr(f"(y_below + y_equal - 1) DIV {step}")
        points = current.rows.withColumn("strip", first_bucket + last_bucket)
        buckets = points.where(first_bucket == last_bucket).groupBy(
            *group_cols, "strip"
        )
        pass_counts.append(
            materialize(
                buckets.agg(count_udf("x_below", "y_below", "n").alias("discordant"))
            )
        )
        if height <= step:
            current.discard()
            return reduce(DataFrame.union, pass_counts).drop("strip")
        transposed = points.groupBy(*group_cols, "strip", "x_below", "x_equal").agg(
            F.sum("n")
        )
        transposed = transposed.toDF(
            *group_cols, "x_below", "y_below", "y_equal", "n"
        ).withColumn("x_equal", lit(1))
        current, width, height = (
            current.replace_with(transposed),
            2 * math.ceil(height / step) - 1,
            width,
        )


def _discordance_counter() -> Callable[..., Column]:
    """Build an aggregate UDF that counts discordant pairs over integer ``(x, y, n)`` columns.

    Each pair is counted at the most significant bit in which its ``y`` values differ.
    """

    def count_discordant(xs: pa.Array, ys: pa.Array, weights: pa.Array) -> Decimal:
        order = np.lexsort((ys.to_numpy(), xs.to_numpy()))
        y = ys.to_numpy()[order]
        n = weights.to_numpy()[order]
        # Fall back to Python integers when the pair count could overflow 64 bits.
        y = y - y.min()
        n = n if n.sum() < 1 << 31 else n.astype(object)
        n_pairs = 0
        for bit in reversed(range(int(y.max()).bit_length())):
            # Points that share all higher bits form a contiguous run, sorted by x.
            is_run_start = np.diff(y >> (bit + 1), prepend=-1) != 0
            is_bit_set = (y >> bit) & 1 == 1
            n_set = n * is_bit_set
            prefix_sum = np.cumsum(n_set) - n_set
            n_pairs += int(
                np.dot(
                    n - n_set,
                    prefix_sum - np.maximum.accumulate(prefix_sum * is_run_start),
                )
            )
            order = np.argsort(is_bit_set, kind="stable")
            y, n = y[order], n[order]
        return Decimal(n_pairs)

    return arrow_udf(count_discordant, "decimal(38,0)")


def _coefficients() -> tuple[Column, Column]:
    def normalize(numerator: Column, x_term: Column, y_term: Column) -> Column:
        return try_divide(
            numerator.cast("double"),
            sqrt(x_term.cast("double") * y_term.cast("double")),
        )

    n = F.col("n")
    x_untied = F.col("x_differs")
    y_untied = F.col("y_differs")
    xy, xx, yy = (F.col(name) - n * (n + 1) * (n + 1) for name in ("xy", "xx", "yy"))
    twice_untied_pairs = 2 * (x_untied + y_untied) - (n * n - F.col("nn"))
    kendall = (
        normalize(twice_untied_pairs - 4 * F.col("discordant"), x_untied, y_untied) / 2
    )
    return normalize(xy, xx, yy).alias("spearman"), kendall.alias("kendall")
