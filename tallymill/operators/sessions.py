"""Sessionization of each host's requests by inactivity gap.

Inactivity of at least the gap starts a new session. A session lasts from its first request to its last, so a
single-request session has zero duration.

Sorting each host's requests would send all of a busy proxy's traffic to one task. Instead, time is bucketed into
slots as long as the gap. Requests in one slot are less than the gap apart and so share a session, which lets a
map-side aggregate reduce them to one span. Only spans are sorted, and with the default gap a host has at most
48 of them a day regardless of its request volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    month,
    sequence,
    struct,
    timestamp_add,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_seconds,
    when,
    year,
)

from tallymill.functions.aggregates import total
from tallymill.functions.labels import format_minutes
from tallymill.functions.times import elapsed_seconds
from tallymill.operators.ranking import top_rows_per_group, with_rank

SESSION_GAP_S = 1800

# How to handle a period's last session, which may be truncated by the end of the log: include it,
# include it only if it is shorter than the gap, or exclude it. "keep" gives the true total.
TAIL_RULES = ("keep", "drop_long", "drop")


def time_slot(ts_col: str, gap_s: int) -> Column:
    """Return the index of the ``gap_s``-second slot that contains the timestamp."""
    if gap_s < 1:
        raise ValueError(f"gap_s must be at least 1, not {gap_s}")
    return floor(unix_seconds(ts_col) / gap_s)


def activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str = "ts",
    gap_s: int = SESSION_GAP_S,
) -> DataFrame:
    """Aggregate events into one ``(keys, session_start, session_end, n_requests)`` span per key and time slot."""
    return (
        events.groupBy(*keys, time_slot(ts_col, gap_s).alias("_slot"))
        .agg(
            F.min(ts_col).alias("session_start"),
            F.max(ts_col).alias("session_end"),
            count(ts_col).alias("n_requests"),
        )
        .where("n_requests > 0")
        .drop("_slot")
    )


def number_sessions(
    spans: DataFrame, keys: Sequence[str], gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Add a 1-based ``session_no`` in time order. Spans that overlap or are less than the gap apart share a session."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") < timestamp_add(
        "SECOND", lit(gap_s), max_previous_end
    )
    return (
        spans.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(window))
        .drop("_opens")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Merge spans or existing sessions into ``(keys, session_no, session_start, session_end, n_requests)``."""
    return (
        number_sessions(spans, keys, gap_s)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_requests").alias("n_requests"),
        )
    )


def with_duration(sessions: DataFrame) -> DataFrame:
    """Add ``duration_s`` just before ``n_requests``."""
    other_cols = [column for column in sessions.columns if column != "n_requests"]
    duration = elapsed_seconds("session_start", "session_end")
    return sessions.select(*other_cols, duration.alias("duration_s"), "n_requests")


def sessionize(
    events: DataFrame,
    keys: Sequence[str] = ("host",),
    ts_col: str = "ts",
    gap_s: int = SESSION_GAP_S,
) -> DataFrame:
    """Group events into sessions, skipping null timestamps.

    Returns ``(keys, session_no, session_start, session_end, duration_s, n_requests)``.
    """
    return with_duration(
        merge_spans(activity_spans(events, keys, ts_col, gap_s), keys, gap_s)
    )


def session_time_by_rule(
    log_df: DataFrame, period: str, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Return ``(period, host, n_sessions)`` plus a ``minutes_<rule>`` column for each of :data:`TAIL_RULES`.

    ``period`` is ``"year"``, or ``"month"`` for the calendar month across all years. Sessions never span two
    periods. A host whose sessions are all excluded is kept, with 0 minutes.
    """
    period_fns = {"year": year, "month": month}
    if period not in period_fns:
        raise ValueError(f"period must be 'year' or 'month', not {period!r}")
    sessions = sessionize(
        log_df.withColumn(period, period_fns[period]("ts")),
        [period, "host"],
        gap_s=gap_s,
    )
    tail_s = max_by("duration_s", "session_no")
    excluded_s = {
        "keep": lit(0),
        "drop_long": when(tail_s >= gap_s, tail_s).otherwise(0),
        "drop": tail_s,
    }
    minutes = [
        ((F.sum("duration_s") - excluded_s[rule]) / 60).alias(f"minutes_{rule}")
        for rule in TAIL_RULES
    ]
    return sessions.groupBy(period, "host").agg(
        count("*").alias("n_sessions"), *minutes
    )


def yearly_session_time(
    log_df: DataFrame, gap_s: int = SESSION_GAP_S, tail: str = "drop_long"
) -> DataFrame:
    """Return ``(year, host, minutes)``. ``tail`` is one of :data:`TAIL_RULES`; use ``"keep"`` for true totals."""
    return _session_time(log_df, "year", gap_s, tail)


def monthly_session_time(
    log_df: DataFrame, gap_s: int = SESSION_GAP_S, tail: str = "drop"
) -> DataFrame:
    """Return ``(month, host, minutes)`` by month of the year. ``tail`` is one of :data:`TAIL_RULES`."""
    return _session_time(log_df, "month", gap_s, tail)


def top_hosts_by_session_time(
    log_df: DataFrame, k: int = 10, gap_s: int = SESSION_GAP_S, tail: str = "drop_long"
) -> DataFrame:
    """Return ``(year, rank, host, minutes, label)`` for each year's top ``k`` hosts by session time."""
    top_hosts = top_rows_per_group(
        yearly_session_time(log_df, gap_s, tail), ["year"], k, [desc("minutes"), "host"]
    )
    return top_hosts.withColumn("label", format_minutes("minutes"))


def rank_session_time(monthly_df: DataFrame) -> DataFrame:
    """Return ``(rank, month, host, minutes)`` for every row of :func:`monthly_session_time`, by descending minutes."""
    ranked = with_rank(monthly_df, [desc("minutes"), "host", "month"], in_order=True)
    return ranked.select("rank", "month", "host", "minutes")


def daily_peak_sessions(sessions: DataFrame) -> DataFrame:
    """Return ``(day, n_started, peak_sessions, peak_at)``: the peak number of concurrent sessions per day.

    A session is active from its first request to its last, inclusive, and ``peak_at`` is the earliest second at
    the peak. Sessions are split at midnight, so each day is processed independently, with at most one row per second.
    """
    start = col("session_start")
    end = col("session_end")
    day = col("day")
    midnight = unix_date(day).cast("long") * 86400
    start_event = struct(
        greatest(unix_seconds(start), midnight).alias("second"),
        lit(1).alias("change"),
        (to_date(start) == day).alias("starts"),
    )
    end_event = struct(
        least(unix_seconds(end) + 1, midnight + 86400).alias("second"),
        lit(-1).alias("change"),
        lit(False).alias("starts"),
    )
    concurrency = (
        sessions.withColumn("day", explode(sequence(to_date(start), to_date(end))))
        .select("day", inline(array(start_event, end_event)))
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"), count_if("starts").alias("n_started"))
        .withColumn(
            "n_open", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
    )
    return concurrency.groupBy("day").agg(
        total("n_started").alias("n_started"),
        F.max("n_open").alias("peak_sessions"),
        timestamp_seconds(max_by("second", struct("n_open", -col("second")))).alias(
            "peak_at"
        ),
    )


def _session_time(log_df: DataFrame, period: str, gap_s: int, tail: str) -> DataFrame:
    if tail not in TAIL_RULES:
        raise ValueError(f"tail must be one of {TAIL_RULES}, not {tail!r}")
    minutes = col(f"minutes_{tail}").alias("minutes")
    return session_time_by_rule(log_df, period, gap_s).select(period, "host", minutes)
