"""Analyze server errors, failed requests and their impact on visitors. ``log`` contains parsed, valid requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from tallymill.checkpoints import materialize
from tallymill.functions.times import elapsed_seconds
from tallymill.operators.joins.as_of import as_of_join
from tallymill.operators.joins.follow_ups import FollowUpRule, first_follow_ups
from tallymill.operators.joins.intervals import interval_join
from tallymill.operators.sessions import (
    SESSION_GAP_S,
    activity_spans,
    merge_spans,
    time_slot,
)
from tallymill.operators.traffic import FIRST_FAILURE_STATUS, FIRST_SERVER_ERROR_STATUS

OUTAGE_GAP_S = 1800
# A retry must occur in the same session as the failed request and reach the collector within an hour of it.
RETRY_RULE = FollowUpRule(max_wait_s=SESSION_GAP_S - 1, max_lag_s=3600)

_OUTAGE_KEY = ["server_name", "spell_start"]
_SESSION_KEY = ["host", "session_start"]


class Outages(NamedTuple):
    """Result of :func:`find_outages`."""

    spells: DataFrame
    impact: DataFrame


def find_outages(
    log: DataFrame, outage_gap_s: int = OUTAGE_GAP_S, session_gap_s: int = SESSION_GAP_S
) -> Outages:
    """Find each server's outages and the sessions that overlap them, in a single pass over the log.

    A gap of at least ``outage_gap_s`` between a server's errors starts a new outage. ``spells`` has
    ``(server_name, spell_start, spell_end, n_errors)`` for each outage.

    ``impact`` has ``(server_name, spell_start, spell_end, host, session_start, session_end, overlap_s, n_errors)`` for
    each overlapping outage and session, regardless of which servers the session used. Here ``n_errors`` counts only
    the outage's errors that occurred in that session.
    """
    failing_server = when(
        col("status") >= FIRST_SERVER_ERROR_STATUS, col("server_name")
    )
    tagged_requests = log.select("host", "ts", failing_server.alias("server_name"))
    # Each span is shorter than both gaps, so it belongs to one session and, if it consists of errors, to one outage.
    spans = materialize(
        activity_spans(
            tagged_requests,
            ["host", "server_name"],
            gap_s=min(outage_gap_s, session_gap_s),
        )
    )
    error_spans = spans.where(col("server_name").isNotNull())
    sessions = materialize(
        _merge_into_runs(spans, "host", session_gap_s).drop("n_requests")
    )
    outages = materialize(
        _merge_into_runs(error_spans, "server_name", outage_gap_s).toDF(
            *_OUTAGE_KEY, "spell_end", "n_errors"
        )
    )

    session_errors = error_spans.select(
        "server_name", "host", col("session_start").alias("ts"), "n_requests"
    )
    session_errors = as_of_join(
        session_errors,
        outages.select(_OUTAGE_KEY),
        "ts",
        "spell_start",
        ["server_name"],
    )
    session_errors = as_of_join(
        session_errors, sessions.select(_SESSION_KEY), "ts", "session_start", ["host"]
    )
    session_errors = session_errors.groupBy(*_OUTAGE_KEY, *_SESSION_KEY).agg(
        F.sum("n_requests").alias("n_errors")
    )

    outage_bounds = ("spell_start", "spell_end")
    session_bounds = ("session_start", "session_end")
    pairs = interval_join(
        outages.drop("n_errors"), sessions, outage_bounds, session_bounds
    )
    overlap = elapsed_seconds(
        greatest("spell_start", "session_start"), least("spell_end", "session_end")
    )
    impact = pairs.join(session_errors, [*_OUTAGE_KEY, *_SESSION_KEY], "left").select(
        *pairs.columns,
        overlap.alias("overlap_s"),
        zeroifnull("n_errors").alias("n_errors")
    )
    return Outages(outages, impact)


def with_open_sessions(outages: DataFrame, impact: DataFrame) -> DataFrame:
    """Add session counts to the outages from :func:`find_outages`.

    ``n_sessions`` counts overlapping sessions, and ``n_sessions_hit`` those that received one of the outage's errors.
    """
    counts = count("*").alias("n_sessions"), count_if(col("n_errors") > 0).alias(
        "n_sessions_hit"
    )
    return outages.join(impact.groupBy(_OUTAGE_KEY).agg(*counts), _OUTAGE_KEY)


def last_server_error(log: DataFrame) -> DataFrame:
    """Return ``(line_id, server_name, ts, status, error_line_id, error_ts, error_status, since_s)`` per request.

    Each request is matched to the same server's latest error in a strictly earlier second, with ties broken by the
    highest ``line_id``. The four error columns are null if the server has no prior error.
    """
    requests = materialize(log.select("line_id", "server_name", "ts", "status"))
    errors = requests.where(col("status") >= FIRST_SERVER_ERROR_STATUS)
    errors = errors.toDF("error_line_id", "server_name", "error_ts", "error_status")
    matched = as_of_join(
        requests,
        errors,
        "ts",
        "error_ts",
        ["server_name"],
        strict=True,
        tie_break=["error_line_id"],
    )
    return matched.withColumn("since_s", elapsed_seconds("error_ts", "ts"))


def failure_retries(log: DataFrame, rule: FollowUpRule = RETRY_RULE) -> DataFrame:
    """Match each failed request to its first retry. See :func:`retry_report` for the output schema."""
    events = materialize(retry_events(log))
    return retry_report(
        first_follow_ups(events.where(col("left").isNotNull()), events, rule)
    )


def retry_events(log: DataFrame) -> DataFrame:
    """Convert requests to events keyed by host and URL. Only failures set ``left``; any request can be a retry."""
    line_id = col("line_id") if "line_id" in log.columns else lit(None).cast("long")
    request = struct("ts", line_id.alias("line_id"), "status")
    return log.select(
        struct("host", lower("url").alias("url")).alias("key"),
        "ts",
        "received_at",
        when(col("status") >= FIRST_FAILURE_STATUS, request).alias("left"),
        request.alias("right"),
    )


def retry_report(matched_events: DataFrame) -> DataFrame:
    """Return ``(line_id, host, url, ts, status, retry_line_id, retry_status, wait_s)`` from matched :func:`retry_events`.

    The retry is the earliest by time, then by ``line_id``. The three retry columns are null if there was no retry.
    """
    return matched_events.select(
        "left.line_id",
        "key.*",
        "ts",
        "left.status",
        col("right.line_id").alias("retry_line_id"),
        col("right.status").alias("retry_status"),
        elapsed_seconds("ts", "right.ts").alias("wait_s"),
    )


def _merge_into_runs(spans: DataFrame, key: str, gap_s: int) -> DataFrame:
    """Merge spans into ``(key, session_start, session_end, n_requests)``, pre-aggregating by slot before the sort."""
    slot_spans = spans.groupBy(key, time_slot("session_start", gap_s)).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_requests").alias("n_requests"),
    )
    return merge_spans(slot_spans, [key], gap_s).drop("session_no")
