"""Aggregates that support map-side partial aggregation and return null instead of failing when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tallymill.functions import ColumnOrName, as_column


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_col = (
        as_column(column) if where is None else when(where, as_column(column))
    )
    return coalesce(F.sum(filtered_col), lit(0))


def count_distinct_small(column: ColumnOrName) -> Column:
    """Count distinct values from 0 to 63 exactly with a bitmask. Takes one shuffle; ``count_distinct`` takes two."""
    bitmask = call_function("shiftleft", lit(1).cast("long"), as_column(column))
    return coalesce(bit_count(bit_or(bitmask)), lit(0)).cast("long")


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over rows where both values are non-null, or null if either has no variance in those rows."""
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(_both_have_variance(x, y), try_divide(regr_sxy(y, x), denominator))


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null when :func:`correlation` is null."""
    return when(_both_have_variance(x, y), try_divide(regr_sxy(y, x), regr_sxx(y, x)))


def _both_have_variance(x: ColumnOrName, y: ColumnOrName) -> Column:
    # Merging partial aggregates can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_not_null = as_column(x).isNotNull() & as_column(y).isNotNull()
    xs = when(both_not_null, as_column(x))
    ys = when(both_not_null, as_column(y))
    return (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
