"""Data quality checks for log line validity and arrival delay. Both require the ``received_at`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    sha2,
    timestamp_add,
    to_date,
    unhex,
    when,
)

from tallymill.checkpoints import materialize
from tallymill.functions.aggregates import total
from tallymill.functions.times import elapsed_seconds, to_utc
from tallymill.operators.tabular import exact_percentiles
from tallymill.sources.access_log import classify_line, parse_access_log
from tallymill.sources.validation import handle_malformed

LATE_AFTER_S = 3600
_LINE_CLASSES = ("valid", "blank", "bad_time", "bad_shape")


def arrival_delay() -> Column:
    """Return whole seconds from a request's UTC time to ``received_at``; negative if the server's clock is ahead."""
    return elapsed_seconds(
        to_utc("ts", "utc_offset"), col("received_at").cast("timestamp")
    )


def arrived_late(late_after_s: int = LATE_AFTER_S) -> Column:
    """Check if ``received_at`` is more than ``late_after_s`` seconds after a request's UTC time, without rounding."""
    deadline = timestamp_add("SECOND", lit(late_after_s), to_utc("ts", "utc_offset"))
    return col("received_at").cast("timestamp") > deadline


def arrival_delays(log: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Return exact delay statistics: ``(server_name, n_requests, n_late, median_delay_s, p99_delay_s, max_delay_s)``."""
    histogram = materialize(
        log.groupBy("server_name", arrival_delay().alias("delay")).agg(
            count("*").alias("n")
        )
    )
    totals = histogram.groupBy("server_name").agg(
        total("n").alias("n_requests"),
        total("n", where=col("delay") > late_after_s).alias("n_late"),
        F.max("delay").alias("max_delay_s"),
    )
    percentile_specs = {"median_delay_s": 50, "p99_delay_s": 99}
    percentiles = exact_percentiles(
        histogram, ["server_name"], "delay", percentile_specs
    )
    return totals.join(percentiles, "server_name").select(
        "server_name", "n_requests", "n_late", *percentile_specs, "max_delay_s"
    )


def validate_access_log(
    lines: DataFrame, mode: str = "drop"
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed log, with invalid lines kept or dropped, and a quality report on all lines by arrival date.

    With ``mode="fail"``, evaluating either DataFrame raises an error on an invalid line.

    The report has ``(received_day, n_lines, n_valid, n_blank, n_bad_time, n_bad_shape, n_repeated)``. A valid line is
    a duplicate (``n_repeated``) if the same text occurs with a smaller ``line_id`` on any day. Lines are classified
    and counted before the shuffle and compared by SHA-256 digest, so no raw text is shuffled.
    """
    parsed = parse_access_log(lines)
    classified = handle_malformed(parsed, "fail" if mode == "fail" else "keep").select(
        "line_id",
        to_date("received_at").alias("day"),
        classify_line().alias("kind"),
        when(col("is_valid"), unhex(sha2("line", 256))).alias("digest"),
    )
    # A single pass yields one row per day and class, plus one per distinct valid line, dated by its first occurrence.
    grouped_counts = classified.groupingSets(
        [["day", "kind"], ["digest"]], "day", "kind", "digest"
    ).agg(count("*").alias("n"), min_by("day", "line_id").alias("received_day"))
    kind = col("kind")
    report = grouped_counts.groupBy("received_day").agg(
        total("n", where=kind.isNotNull()).alias("n_lines"),
        *[total("n", where=kind == name).alias(f"n_{name}") for name in _LINE_CLASSES],
        (total("n", where=kind == "valid") - count("digest")).alias("n_repeated"),
    )
    return handle_malformed(parsed, mode), report
