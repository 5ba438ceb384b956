"""Sessionize the access log stream, which must arrive in ``received_at`` order.

Spark's built-in session windows close on an event-time watermark. A single bad timestamp would advance that
watermark and drop valid requests, and lateness would depend on batch boundaries. Here lateness depends only on
each request's own delay, and sessions are closed based on the collector's ingestion time.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tallymill.checkpoints import snapshot
from tallymill.incremental.table import IncrementalTable
from tallymill.incremental.traffic import make_session_merge
from tallymill.operators.log_quality import LATE_AFTER_S, arrived_late
from tallymill.operators.sessions import SESSION_GAP_S, activity_spans, with_duration
from tallymill.sources.access_log import parse_requests
from tallymill.streaming.runner import Trigger, start_foreach_batch

# UTC offset -9999, the lowest that the log format allows.
MIN_UTC_OFFSET_S = -(99 * 3600 + 99 * 60)

CLOSED = "closed"
_HOUR_S = 3600


def start_sessions(
    lines: DataFrame,
    output: str,
    trigger: Trigger = None,
    gap_s: int = SESSION_GAP_S,
    late_after_s: int = LATE_AFTER_S,
    lowest_offset_s: int = MIN_UTC_OFFSET_S,
) -> StreamingQuery:
    """Append each session exactly once when no on-time request can extend it, and store late requests separately.

    Sessions use the logged local timestamps, which can be behind UTC. By default the job allows for the lowest
    possible offset, about four days; set ``lowest_offset_s`` to the lowest your servers use to close sessions sooner.

    Open and closed sessions share one table, so closing a session takes a single commit. Open sessions are
    partitioned by end hour, and a batch rewrites only the partitions where it can extend or close sessions.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        is_late = col("is_late")
        flagged_df = parse_requests(batch_df).withColumn(
            "is_late", arrived_late(late_after_s)
        )
        pruned_df = flagged_df.select(
            *batch_df.columns, "host", "ts", "is_late"
        ).withColumn("line", when(is_late, col("line")))
        requests = snapshot(
            pruned_df, clock=unix_seconds(F.max("received_at").cast("timestamp"))
        )
        IncrementalTable(spark, f"{output}/late").append(
            batch_name, requests.rows.where(is_late).drop("is_late")
        )

        spans = activity_spans(requests.rows.where(~is_late), ["host"], gap_s=gap_s)
        watermark_s = (
            (requests.metrics["clock"] if requests.count else -math.inf)
            - late_after_s
            + lowest_offset_s
        )
        _merge_and_close_sessions(
            spans,
            f"{output}/sessions",
            batch_name,
            gap_s,
            closed_until_s=watermark_s - gap_s,
        )
        requests.discard()

    return start_foreach_batch(lines, output, process_batch, trigger)


def read_sessions(
    spark: SparkSession, output: str, include_open: bool = True
) -> DataFrame:
    """Read sessions as ``(host, session_start, session_end, duration_s, n_requests)``. Only closed ones are final."""
    partitions = None if include_open else [CLOSED]
    return with_duration(IncrementalTable(spark, f"{output}/sessions").read(partitions))


def read_late_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests that arrived too late to be sessionized, with their input columns plus ``host`` and ``ts``."""
    return IncrementalTable(spark, f"{output}/late").read()


def _merge_and_close_sessions(
    spans: DataFrame, path: str, batch_name: str, gap_s: int, closed_until_s: float
) -> None:
    """Merge spans into the open sessions, and close those that end at or before ``closed_until_s``."""
    end_s = unix_seconds("session_end")
    partition = when(end_s <= closed_until_s, CLOSED).otherwise(
        floor(end_s / _HOUR_S).cast("string")
    )
    table = IncrementalTable(spans.sparkSession, path, partition)
    partition_starts_s = {
        name: int(name) * _HOUR_S for name in table.partitions() if name != CLOSED
    }

    spans_snapshot = snapshot(
        spans, reach_s=unix_seconds(F.min("session_start")) - gap_s
    )
    merge_cutoff_s = (
        spans_snapshot.metrics["reach_s"] if spans_snapshot.count else math.inf
    )
    partitions_to_merge = [
        name
        for name, start_s in partition_starts_s.items()
        if start_s + _HOUR_S > merge_cutoff_s
    ]
    partitions_to_close = [
        name
        for name, start_s in partition_starts_s.items()
        if start_s <= closed_until_s
    ]
    table.upsert_keys(
        batch_name,
        spans_snapshot,
        ["host"],
        make_session_merge(gap_s),
        partitions_to_merge,
        refile=partitions_to_close,
    )
    spans_snapshot.discard()
