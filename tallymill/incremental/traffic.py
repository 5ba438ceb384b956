"""Incremental loads of host totals and sessions from batches of raw log lines, allowing arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    collect_set,
    count,
    flatten,
    least,
    lit,
    size,
    sort_array,
    timestamp_add,
    to_date,
    to_timestamp,
    when,
)

from tallymill.checkpoints import snapshot
from tallymill.functions.times import elapsed_seconds
from tallymill.incremental.table import (
    IncrementalTable,
    MergeFunction,
    partition_by_period,
)
from tallymill.operators.sessions import SESSION_GAP_S, activity_spans, merge_spans
from tallymill.sources.access_log import parse_requests

_SECONDS_PER_DAY = 86_400
_LONG = "long"
# Months after this date would not sort lexicographically.
_MAX_DATE = "9999-12-31"


def load_host_totals(lines: DataFrame, path: str, delivery: str) -> IncrementalTable:
    """Merge the batch with ID ``delivery`` into ``(host, n_requests, first_ts, last_ts, active_dates, active_days)``.

    Active dates are stored so they can be deduplicated across batches; the array holds at most one entry per calendar
    day. The table is partitioned by the month of each host's last request. Only hosts in the batch are merged, and
    only the partitions that contain them are rewritten.
    """
    table = IncrementalTable(lines.sparkSession, path, partition_by_period("last_ts"))
    if table.has(delivery):
        return table
    daily_df = (
        parse_requests(lines)
        .groupBy("host", to_date("ts").alias("day"))
        .agg(
            count("*").alias("n_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    totals = snapshot(
        _aggregate_host_totals(daily_df.withColumn("active_dates", array("day")))
    )
    table.upsert_keys(
        delivery,
        totals,
        ["host"],
        lambda existing_df, updates_df: _aggregate_host_totals(
            existing_df.unionByName(updates_df)
        ),
    )
    totals.discard()
    return table


def load_sessions(
    lines: DataFrame, path: str, delivery: str, gap_s: int = SESSION_GAP_S
) -> IncrementalTable:
    """Merge the batch with ID ``delivery`` into ``(host, session_start, session_end, n_requests)``.

    A late-arriving request can extend an existing session at either end or merge two sessions. Sessions are
    partitioned by end month, with a separate partition for the few that last over a day. This prunes the lookup to
    that partition and the months around each request, which are rewritten only if they contain a host in the batch.
    """
    is_long = elapsed_seconds("session_start", "session_end") > _SECONDS_PER_DAY
    table = IncrementalTable(
        lines.sparkSession,
        path,
        when(is_long, _LONG).otherwise(partition_by_period("session_end")),
    )
    if table.has(delivery):
        return table
    min_end_ts = timestamp_add("SECOND", lit(-gap_s), "session_start")
    max_end_ts = least(
        timestamp_add("SECOND", lit(gap_s + _SECONDS_PER_DAY), "session_end"),
        to_timestamp(lit(_MAX_DATE)),
    )
    partition_ranges = collect_set(
        array(partition_by_period(min_end_ts), partition_by_period(max_end_ts))
    )
    spans = snapshot(
        activity_spans(parse_requests(lines), ["host"], gap_s=gap_s),
        reaches=partition_ranges,
    )
    candidate_partitions = [
        name
        for name in table.partitions()
        if name == _LONG
        or any(first <= name <= last for first, last in spans.metrics["reaches"])
    ]
    table.upsert_keys(
        delivery, spans, ["host"], make_session_merge(gap_s), candidate_partitions
    )
    spans.discard()
    return table


def make_session_merge(gap_s: int) -> MergeFunction:
    """Return a merge function that combines existing sessions with incoming activity spans."""
    return lambda existing_df, spans_df: merge_spans(
        existing_df.unionByName(spans_df), ["host"], gap_s
    ).drop("session_no")


def _aggregate_host_totals(partial_totals_df: DataFrame) -> DataFrame:
    totals_df = partial_totals_df.groupBy("host").agg(
        F.sum("n_requests").alias("n_requests"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        sort_array(array_distinct(flatten(collect_list("active_dates")))).alias(
            "active_dates"
        ),
    )
    return totals_df.withColumn("active_days", size("active_dates").cast("long"))
