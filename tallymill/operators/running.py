"""Running aggregates over groups of any size.

A plain window sorts each group in a single task. Here, sampled bounds split the global sort order into balanced ranges,
and the window is partitioned by group and range. Only groups that contain a bound can span several ranges. These are
aggregated map-side to one row per range, and a second window over those few rows computes each range's prefix
aggregate. The input rows are shuffled once, and the bounds affect only load balance.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallymill.checkpoints import Snapshot
from tallymill.functions import ColumnOrName, as_column
from tallymill.operators.skew import slice_count

_SAMPLED_ROWS_PER_RANGE = 20


class RunningAggregate(NamedTuple):
    """A window aggregate of ``value``, with a function that merges an earlier partial result with a later one."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, prefix: Column) -> Column:
        return self.combine(prefix, self.aggregate(self.value).over(window))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the minimum of the preceding values."""
    return RunningAggregate(as_column(value), F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the maximum of the preceding values."""
    return RunningAggregate(as_column(value), F.max, greatest)


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null preceding value."""
    return RunningAggregate(
        as_column(value),
        _last_non_null,
        lambda earlier, later: coalesce(later, earlier),
    )


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], reverse: bool = False
) -> WindowSpec:
    """Return a window over a group's rows before the current row. Use only for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*map(desc if reverse else asc, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    stored: Snapshot,
    keys: Sequence[str],
    order_by: Sequence[str],
    reverse: bool = False,
    **aggs: RunningAggregate
) -> DataFrame:
    """Add columns that aggregate the preceding rows with the same ``keys``, excluding the current row.

    The order is ascending with nulls first, or descending with nulls last if ``reverse`` is set. Null keys form their
    own group. Tied rows are ordered arbitrarily and go to the same task, so end ``order_by`` with a unique column if
    there may be many ties.
    """
    n_ranges = slice_count(stored)
    if keys and n_ranges == 1:
        window = preceding_rows_window(keys, order_by, reverse)
        return stored.rows.withColumns(
            {name: agg.over(window, lit(None)) for name, agg in aggs.items()}
        )

    sort_key = struct(*keys, *order_by)
    bounds, n_bounds = _sample_range_bounds(stored, sort_key, n_ranges)
    df = stored.rows.withColumn("_range", _range_index(sort_key, bounds, n_bounds))
    boundary_groups = df.where(_is_boundary_key(keys, bounds))
    join_key = struct(*keys, "_range")
    # Safe to broadcast: there are at most two rows per range bound.
    prefix = broadcast(
        _partition_prefix_aggregates(boundary_groups, keys, order_by, reverse, aggs)
    )

    window = preceding_rows_window([*keys, "_range"], order_by, reverse)
    results = {
        name: agg.over(window, col("_carried")[name]) for name, agg in aggs.items()
    }
    return (
        df.join(prefix, join_key == col("_part"), "left")
        .withColumns(results)
        .drop("_range", "_part", "_carried")
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _sample_range_bounds(
    stored: Snapshot, sort_key: Column, n_ranges: int
) -> tuple[Column, int]:
    """Return a sorted constant array of bounds that split the rows into about ``n_ranges`` ranges, and its length."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_RANGE * n_ranges / max(stored.count, 1))
    step = max(1, round(fraction * stored.count / n_ranges))
    sample = stored.rows.select(sort_key.alias("place")).sample(fraction, seed=0)
    bounds = F.filter(
        sort_array(collect_list("place")), lambda _, index: (index + 1) % step == 0
    )
    # Serialize to JSON so that any number of bounds of any type enter the query plan as a single literal.
    bounds_json, n_bounds = sample.agg(to_json(bounds), size(bounds)).first()
    return (
        sort_array(
            from_json(lit(bounds_json), ArrayType(sample.schema["place"].dataType))
        ),
        n_bounds,
    )


def _range_index(sort_key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the bounds less than or equal to ``sort_key``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    strides = [1 << power for power in reversed(range(max(n_bounds, 1).bit_length()))]
    return F.aggregate(lit(strides), lit(0), advance)


def _is_boundary_key(keys: Sequence[str], bounds: Column) -> Column:
    """Check whether a row's keys match the lower or upper bound of its range."""
    if not keys:
        return lit(True)
    lower, upper = (get(bounds, col("_range") + offset) for offset in (-1, 0))
    return struct(*keys).isin(
        *[struct(*[bound[key].alias(key) for key in keys]) for bound in (lower, upper)]
    )


def _partition_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reverse: bool,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Return ``(_part, _carried)``: for each group and range, the aggregates over the group's preceding ranges."""

    def aggregate_range(agg: RunningAggregate) -> Column:
        if agg.aggregate is not _last_non_null:
            return agg.aggregate(agg.value)
        return (min_by if reverse else max_by)(
            agg.value, when(agg.value.isNotNull(), struct(*order_by))
        )

    partials = df.groupBy(*keys, "_range").agg(
        *[aggregate_range(agg).alias(name) for name, agg in aggs.items()]
    )
    # Without keys there is just one row per range. A constant key avoids Spark's unpartitioned window warning.
    partials = partials.withColumn("_all", col("_range") >= 0)
    window = preceding_rows_window(keys or ["_all"], ["_range"], reverse)
    prefix = struct(
        *[
            agg.aggregate(col(name)).over(window).alias(name)
            for name, agg in aggs.items()
        ]
    )
    return partials.select(
        struct(*keys, "_range").alias("_part"), prefix.alias("_carried")
    )
