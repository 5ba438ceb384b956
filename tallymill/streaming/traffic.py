"""Streaming traffic metrics from the access log.

Every request is counted by event time, however late it arrives, so none of these jobs has a watermark.
High-cardinality counts are merged directly into their output table, which avoids an unbounded copy in Spark's
state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    month,
    to_date,
    window,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tallymill.incremental.counts import IncrementalCounts
from tallymill.incremental.table import (
    IncrementalTable,
    make_sum_merge,
    partition_by_period,
    make_upsert_merge,
)
from tallymill.jobs.ingest import (
    LOG_PARTITIONS,
    LOG_SCHEMA,
    IngestResult,
    build_request_rows,
)
from tallymill.operators.traffic import (
    FIRST_SERVER_ERROR_STATUS,
    daily_requests,
    image_hits,
    top_images_per_year,
)
from tallymill.sources.access_log import parse_requests
from tallymill.streaming.runner import (
    Trigger,
    start_append_stream,
    start_foreach_batch,
    start_update_stream,
    state_on_disk,
)


def start_log_ingest(
    lines: DataFrame, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append requests to a table partitioned by year and month, and quarantine invalid lines."""
    return start_append_stream(
        build_request_rows(lines), output, "requests", LOG_PARTITIONS, trigger
    )


def read_log_ingest(spark: SparkSession, output: str) -> IngestResult:
    """Read the requests and quarantined lines committed by :func:`start_log_ingest`."""
    return IngestResult(spark.read.schema(LOG_SCHEMA).parquet(f"{output}/requests"))


def start_daily_requests(
    lines: DataFrame, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain request counts per host and date."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _get_daily_requests_table(batch_df.sparkSession, output).upsert(
            batch_id, daily_requests(parse_requests(batch_df))
        )

    return start_foreach_batch(lines.select("line"), output, process_batch, trigger)


def read_daily_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the current request counts as ``(host, day, n)``."""
    return _get_daily_requests_table(spark, output).read()


def start_error_windows(
    lines: DataFrame,
    output: str,
    trigger: Trigger = None,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain request and server error counts per sliding window. State is bounded by the time range covered."""
    window_counts = (
        parse_requests(lines)
        .groupBy(window("ts", length, slide))
        .agg(
            count("*").alias("n_requests"),
            count_if(col("status") >= FIRST_SERVER_ERROR_STATUS).alias("n_errors"),
        )
        .select(col("window.start").alias("window_start"), "n_requests", "n_errors")
    )

    def process_batch(updates_df: DataFrame, batch_id: str) -> None:
        table = IncrementalTable(
            updates_df.sparkSession,
            f"{output}/windows",
            partition_by_period("window_start", "yyyy"),
        )
        table.upsert(batch_id, updates_df, make_upsert_merge(["window_start"]))

    return start_update_stream(window_counts, output, process_batch, trigger)


def read_error_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(window_start, n_requests, n_errors, error_share)`` for windows with at least one server error."""
    error_windows = (
        IncrementalTable(spark, f"{output}/windows").read().where("n_errors > 0")
    )
    return error_windows.withColumn("error_share", col("n_errors") / col("n_requests"))


def start_visits(
    lines: DataFrame, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append visits, deduplicated by host and date. The state store holds one key per visit and is kept on disk.

    Streaming ``dropDuplicates`` would shuffle every request, whereas an aggregation combines them before the
    shuffle. A visit is new if its only batch timestamp is that of the current batch.
    """
    visit_events = parse_requests(lines).select(
        "host", to_date("ts").alias("day"), current_timestamp().alias("seen")
    )
    visits = visit_events.groupBy("host", "day").agg(
        (F.min("seen") == F.max("seen")).alias("is_new")
    )

    def process_batch(updates_df: DataFrame, batch_id: str) -> None:
        IncrementalTable(updates_df.sparkSession, f"{output}/visits").append(
            batch_id, updates_df
        )

    with state_on_disk(lines.sparkSession):
        return start_update_stream(
            visits.where("is_new").drop("is_new"), output, process_batch, trigger
        )


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """Read the visits recorded so far as ``(host, day)``."""
    return IncrementalTable(spark, f"{output}/visits").read()


def read_monthly_visits(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate the visits recorded so far into ``(year, month, n_visits, n_hosts)``."""
    return (
        read_visits(spark, output)
        .groupBy(year("day").alias("year"), month("day").alias("month"))
        .agg(count("*").alias("n_visits"), count_distinct("host").alias("n_hosts"))
    )


def start_top_images(
    lines: DataFrame, output: str, trigger: Trigger = None, k: int = 10
) -> StreamingQuery:
    """Maintain request counts per news image, and publish each year's top ``k`` after every batch."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        hits_table = IncrementalTable(
            batch_df.sparkSession, f"{output}/image_hits", col("year").cast("string")
        )
        hits_table.upsert(
            batch_id,
            image_hits(parse_requests(batch_df)),
            make_sum_merge(["year", "image"]),
        )
        ranking_table = IncrementalTable(batch_df.sparkSession, f"{output}/top_images")
        ranking_table.overwrite(batch_id, top_images_per_year(hits_table.read(), k))

    return start_foreach_batch(lines.select("line"), output, process_batch, trigger)


def read_top_images(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published ranking as ``(year, rank, image, n)``."""
    return IncrementalTable(spark, f"{output}/top_images").read()


def _get_daily_requests_table(spark: SparkSession, output: str) -> IncrementalCounts:
    return IncrementalCounts(spark, f"{output}/daily_requests", ["host", "day"])
