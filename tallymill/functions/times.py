"""Column expressions for web server log timestamps and calendar reporting periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    struct,
    substring_index,
    timestamp_seconds,
    to_date,
    try_to_timestamp,
    unix_seconds,
    year,
)

from tallymill.functions import ColumnOrName, as_column

# Common Log Format timestamp, without the UTC offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# Period label format for each grain. The "all" grain has a single period, labeled "all".
PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "all": "'all'",
}


def log_timestamp(text: ColumnOrName) -> Column:
    """The clock time in ``01/Jul/1995:23:50:00 -0400``, offset ignored; null if there is no such time."""
    return try_to_timestamp(substring_index(text, " ", 1), lit(LOG_TIME_FORMAT))


def to_utc(ts: ColumnOrName, utc_offset: ColumnOrName) -> Column:
    """Convert a local timestamp to UTC by subtracting its signed ``HHmm`` offset."""
    hhmm = as_column(utc_offset).cast("int")
    offset_minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    return timestamp_seconds(unix_seconds(ts) - offset_minutes * 60)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, both truncated to whole seconds; negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def calendar_parts(ts: ColumnOrName) -> Column:
    """Return a struct of ``date``, ``year``, ``month``, ``day`` of the month and ``weekday`` (1 is Sunday)."""
    return struct(
        to_date(ts).alias("date"),
        year(ts).alias("year"),
        month(ts).alias("month"),
        dayofmonth(ts).alias("day"),
        dayofweek(ts).alias("weekday"),
    )


def enclosing_periods(date: ColumnOrName) -> Column:
    """Return an array with one ``(grain, period)`` struct for each reporting period that contains ``date``."""
    return array(
        *[
            struct(
                lit(grain).alias("grain"), date_format(date, pattern).alias("period")
            )
            for grain, pattern in PERIOD_FORMATS.items()
        ]
    )
