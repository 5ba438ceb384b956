"""As-of join: match each row to the nearest row in time from another table.

Instead of generating row pairs, the two tables are unioned and sorted, and the last right row seen is carried forward
to each left row. The scan is range-partitioned (see :mod:`tallymill.operators.running`), so a skewed key is spread
over as many tasks as it needs, and matches are found across any number of partition boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when

from tallymill.checkpoints import Snapshot, snapshot
from tallymill.operators.joins import all_not_null, right_value_columns
from tallymill.operators.running import running_last, with_running_aggregates

DIRECTIONS = ("backward", "forward", "nearest")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    on: Sequence[str] = (),
    direction: str = "backward",
    strict: bool = False,
    tolerance: timedelta | float | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return each left row once, with the columns of its as-of match among right rows with the same ``on`` keys.

    Right rows are ordered by time and then by the ``tie_break`` columns. ``backward`` matches the last row at or
    before the left time, ``forward`` the first row at or after it, and ``nearest`` the closer of the two, preferring
    the earlier on a tie. ``strict`` excludes equal times, and ``tolerance`` sets the maximum time difference.

    The right columns are null for unmatched rows. Rows with a null time or join key never match, on either side.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    value_columns = right_value_columns(left, right, on)
    left_rows = left.select(
        *on, col(left_time).alias("_time"), struct("*").alias("_left")
    )
    right_rows = right.where(all_not_null(right_time, *on)).select(
        *on,
        col(right_time).alias("_time"),
        struct(right_time, *tie_break).alias("_tie"),
        struct(*value_columns).alias("_right"),
    )
    # When times are equal, a left row can match only the right rows that precede it in scan order.
    sorts_last = col("_left").isNotNull() != lit(strict)
    sort_columns = {
        "_backward": sorts_last,
        "_forward": ~sorts_last,
        "_id": monotonically_increasing_id(),
    }
    merged = snapshot(
        left_rows.unionByName(right_rows, allowMissingColumns=True).withColumns(
            sort_columns
        )
    )

    def time_distance(match: Column) -> Column:
        return F.abs(col("_time") - match[right_time])

    if direction == "nearest":
        scanned = _scan_for_matches(
            merged.replace_with(_scan_for_matches(merged, on, "backward")),
            on,
            "forward",
        )
        before = col("_backward_match")
        after = col("_forward_match")
        match = when(
            before.isNull() | (time_distance(after) < time_distance(before)), after
        ).otherwise(before)
    else:
        scanned, match = _scan_for_matches(merged, on, direction), col(
            f"_{direction}_match"
        )
    within_tolerance = (
        col("_time").isNotNull()
        if tolerance is None
        else time_distance(match) <= lit(tolerance)
    )
    matched = scanned.where(col("_left").isNotNull()).select(
        "_left", when(within_tolerance, match).alias("_right")
    )
    return matched.select("_left.*", "_right.*")


def _scan_for_matches(merged: Snapshot, on: Sequence[str], direction: str) -> DataFrame:
    order_by = ["_time", f"_{direction}", "_tie", "_id"]
    aggregates = {f"_{direction}_match": running_last("_right")}
    return with_running_aggregates(
        merged, on, order_by, reverse=direction == "forward", **aggregates
    )
