"""Join rows on overlapping intervals of widely varying lengths.

Time is binned at several *levels*, each 16 times coarser than the one below. An interval's *home* level is the finest
at which it spans at most five bins, so a month-long interval is not replicated for every second. Each pair is joined
only at the home level of the longer interval, which is the *host* side, with the shorter one replicated to that level.
A pair is emitted only from the bin that contains the later start, so no deduplication is needed.

Levels are derived from the data, and intervals are only replicated to levels used by the other side. There is no bin
size to tune.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    struct,
    timestamp_diff,
    try_subtract,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.operators.joins import all_not_null, right_value_columns
from tallymill.operators.skew import many_to_many_join

# An interval's start and end column names. For a point, use the same column twice.
Span = tuple[str, str]

# A level is the number of low-order bits dropped to compute the bin index.
_LEVEL_STEP, _TOP_LEVEL = 4, 60
_BINS_PER_INTERVAL = 4
_PRESERVED_SIDES = {
    "inner": [],
    "left": ["_left"],
    "right": ["_right"],
    "full": ["_left", "_right"],
}


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_span: Span,
    right_span: Span,
    on: Sequence[str] = (),
    how: str = "inner",
    closed: bool = True,
) -> DataFrame:
    """Join left and right rows that have equal ``on`` keys and overlapping intervals.

    The four bounds must be all timestamps, all dates or all integers. The start is inclusive, and so is the end if
    ``closed``. Empty intervals and rows with a null bound or join key never match. Duplicate rows are preserved.
    ``how`` is ``inner``, ``left``, ``right`` or ``full``. Left columns come first, then the non-key right columns.
    """
    if how not in _PRESERVED_SIDES:
        raise ValueError(f"how must be one of {list(_PRESERVED_SIDES)}, not {how!r}")
    if (
        len(
            {
                _bound_type(df, bound)
                for df, span in ((left, left_span), (right, right_span))
                for bound in span
            }
        )
        > 1
    ):
        raise TypeError(
            f"The bounds {[*left_span, *right_span]} must all be of one kind."
        )
    right_cols = right_value_columns(left, right, on)
    snapshots = {
        "_left": _snapshot_intervals(left, "_left", left_span, on, closed),
        "_right": _snapshot_intervals(right, "_right", right_span, on, closed),
    }

    pairs = _join_overlapping(snapshots, on)
    if preserved_sides := _PRESERVED_SIDES[how]:
        matched = pairs = materialize(pairs)
        for side in preserved_sides:
            matched_ids = matched.select(col(f"{side}.id").alias("_found")).distinct()
            unmatched = snapshots[side].rows.join(
                matched_ids, col(f"{side}.id") == col("_found"), "left_anti"
            )
            pairs = pairs.unionByName(
                unmatched.select(*on, side), allowMissingColumns=True
            )
    left_cols = [
        col(name) if name in on else col("_left.row")[name].alias(name)
        for name in left.columns
    ]
    return pairs.select(
        *left_cols, *[col("_right.row")[name].alias(name) for name in right_cols]
    )


def _bound_type(df: DataFrame, bound: str) -> type:
    for data_type in (IntegralType, DateType, TimestampType, TimestampNTZType):
        if isinstance(df.schema[bound].dataType, data_type):
            return data_type
    raise TypeError(f"{bound} must be a timestamp, a date or a whole number.")


def _to_ticks(df: DataFrame, bound: str) -> Column:
    """Convert a bound to a long, using epoch days for dates and epoch microseconds for timestamps."""
    converters = {
        IntegralType: col,
        DateType: unix_date,
        TimestampType: unix_micros,
        TimestampNTZType: lambda time: timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), time
        ),
    }
    return converters[_bound_type(df, bound)](bound).cast("long")


def _snapshot_intervals(
    df: DataFrame, side: str, span: Span, on: Sequence[str], closed: bool
) -> Snapshot:
    """Snapshot ``(on, side, _home)``, where ``side`` is a struct of ``(id, first, last, row)``.

    ``_home`` is the home level, or null if the interval is empty or has a null bound or join key.
    """
    first, end = (_to_ticks(df, bound) for bound in span)
    last = try_subtract(end, lit(0 if closed else 1))
    length = coalesce(try_subtract(last, first), lit(2**63 - 1))
    bits = log2(greatest(length / _BINS_PER_INTERVAL, lit(1.0)))
    level = least(ceil(bits / _LEVEL_STEP) * _LEVEL_STEP, lit(_TOP_LEVEL)).cast("int")
    fields = {
        "id": monotonically_increasing_id(),
        "first": first,
        "last": last,
        "row": struct("*"),
    }
    interval_struct = struct(*[value.alias(name) for name, value in fields.items()])
    home_level = when(all_not_null(*span, *on) & (first <= last), level)
    return snapshot(
        df.select(*on, interval_struct.alias(side), home_level.alias("_home")),
        levels=collect_set("_home"),
    )


def _join_overlapping(snapshots: dict[str, Snapshot], on: Sequence[str]) -> DataFrame:
    binned_sides = _explode_bins(snapshots, "_left", "_right", on), _explode_bins(
        snapshots, "_right", "_left", on
    )
    joined = many_to_many_join(*binned_sides, [*on, "_left_hosts", "_level", "_bin"])
    overlap_start = greatest("_left.first", "_right.first")
    overlap_end = least("_left.last", "_right.last")
    return joined.where(
        (overlap_start <= overlap_end) & (_bin_of(overlap_start) == col("_bin"))
    ).select(*on, *snapshots)


def _explode_bins(
    snapshots: dict[str, Snapshot], side: str, other_side: str, on: Sequence[str]
) -> DataFrame:
    """Explode each interval into bins at its home level and at the other side's coarser levels.

    When both sides have the same home level, the left side is the host.
    """
    home_level = col("_home")
    is_left = side == "_left"

    def build_level_key(level: Column, left_hosts: bool) -> Column:
        return struct(lit(left_hosts).alias("_left_hosts"), level.alias("_level"))

    probe_levels = [
        when(home_level < level if is_left else home_level <= level, level)
        for level in snapshots[other_side].metrics["levels"]
    ]
    level_keys = array(
        build_level_key(home_level, is_left),
        *[build_level_key(level, not is_left) for level in probe_levels],
    )
    interval_levels = (
        snapshots[side]
        .rows.select(*on, side, inline(level_keys))
        .where(col("_level").isNotNull())
    )
    bins = sequence(_bin_of(col(f"{side}.first")), _bin_of(col(f"{side}.last")))
    return interval_levels.withColumn("_bin", explode(bins))


def _bin_of(tick: Column) -> Column:
    return call_function("shiftright", tick, col("_level"))
