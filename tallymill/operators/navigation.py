"""Clickstream analysis of page navigation within sessions.

All requests are used for sessionization, but only page requests count as views. Views are ordered by time, then by
``line_id``. Processing operates on *runs*: consecutive requests from one host, summarized by their time range and
their first and last view. Short runs are merged into longer ones, so no task sorts an entire session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    shiftright,
    struct,
    unix_micros,
    when,
)

from tallymill.checkpoints import snapshot
from tallymill.functions import ColumnOrName
from tallymill.functions.aggregates import total
from tallymill.functions.web import viewed_page
from tallymill.operators.sessions import SESSION_GAP_S, number_sessions, time_slot
from tallymill.operators.skew import estimate_hot_keys, is_hot, salted_lookup

_RUN_COLUMNS = [
    "host",
    "session_start",
    "session_end",
    "n_views",
    "first_view",
    "last_view",
]
_BURST_BITS = 16


def entry_exit_pages(log: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return ``(page, n_views, n_entries, n_exits, n_bounces)``. A bounce is a session with exactly one view."""
    requests = snapshot(_page_requests(log))
    sessions = _merge_runs(
        _sessionize_slots(_single_request_runs(requests.rows), gap_s), ["session_no"]
    )
    roles = array(
        struct(col("first_view.page").alias("page"), lit("entry").alias("role")),
        struct(col("last_view.page").alias("page"), lit("exit").alias("role")),
    )
    entries_and_exits = sessions.select(
        inline(roles), (col("n_views") == 1).alias("bounced")
    )
    views = requests.rows.select(
        "page", lit("view").alias("role"), lit(False).alias("bounced")
    )
    role = col("role")
    counts = (
        entries_and_exits.unionByName(views)
        .where(col("page").isNotNull())
        .groupBy("page")
        .agg(
            count_if(role == "view").alias("n_views"),
            count_if(role == "entry").alias("n_entries"),
            count_if(role == "exit").alias("n_exits"),
            count_if((role == "entry") & col("bounced")).alias("n_bounces"),
        )
    )
    return requests.replace_with(counts).rows


def page_transitions(log: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Count transitions between consecutive page views within a session, returning ``(src, dst, n, share)``.

    Transitions are computed within each time slot, then between a session's slots. A hot host can skew even a single
    slot, so its requests are first pre-aggregated into bursts of one second and at most 65,536 line ids.
    """
    requests = snapshot(_page_requests(log))
    runs = _single_request_runs(requests.rows)
    is_hot_host = is_hot(["host"], estimate_hot_keys(requests, ["host"]))
    burst_key = [
        unix_micros("session_start"),
        shiftright("first_view.line_id", _BURST_BITS),
    ]
    compacted_runs = runs.where(~is_hot_host).unionByName(
        _merge_runs(runs.where(is_hot_host), burst_key)
    )
    transitions = (
        _transitions_between_runs(runs.where(is_hot_host), burst_key)
        .unionByName(
            _transitions_between_runs(
                compacted_runs, [time_slot("session_start", gap_s)]
            )
        )
        .unionByName(
            _transitions_between_runs(
                _sessionize_slots(compacted_runs, gap_s), ["session_no"]
            )
        )
    )
    transition_counts = snapshot(
        transitions.groupBy("src", "dst").agg(count("*").alias("n"))
    )
    requests.discard()
    outgoing_totals = transition_counts.rows.groupBy("src").agg(
        F.sum("n").alias("n_leaving")
    )
    share = col("n") / col("n_leaving")
    return salted_lookup(transition_counts, outgoing_totals, ["src"]).select(
        "src", "dst", "n", share.alias("share")
    )


def _page_requests(log: DataFrame) -> DataFrame:
    return log.select("host", "ts", "line_id", viewed_page("url").alias("page"))


def _single_request_runs(requests: DataFrame) -> DataFrame:
    is_view = col("page").isNotNull()
    view = when(is_view, struct("ts", "line_id", "page"))
    return requests.select("host", "ts", "ts", is_view.cast("long"), view, view).toDF(
        *_RUN_COLUMNS
    )


def _merge_runs(runs: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    merged = runs.groupBy("host", *group_cols).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        total("n_views").alias("n_views"),
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
    )
    return merged.select(_RUN_COLUMNS)


def _sessionize_slots(runs: DataFrame, gap_s: int) -> DataFrame:
    return number_sessions(
        _merge_runs(runs, [time_slot("session_start", gap_s)]), ["host"], gap_s
    )


def _transitions_between_runs(
    runs: DataFrame, partition_cols: Sequence[ColumnOrName]
) -> DataFrame:
    window = Window.partitionBy("host", *partition_cols).orderBy(
        "first_view.ts", "first_view.line_id"
    )
    return (
        runs.where("n_views > 0")
        .select(
            lag("last_view.page").over(window).alias("src"),
            col("first_view.page").alias("dst"),
        )
        .where(col("src").isNotNull())
    )
