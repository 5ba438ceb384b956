import os
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.incremental.backfill import build_range_filters
from tallymill.plans.catalog import duckdb_sql
from tallymill.sources.tables import SCHEMAS, read_table
from tallymill.streaming import sessions, totals, traffic
from tallymill.streaming.runner import read_parquet_stream, read_text_stream
from tests.builders import (
    timestamp_at,
    collect_column,
    make_df,
    make_log_line,
    write_text,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.conditions import stop_before_commit
from tests.examples import LOG


def read_requests(spark, output):
    return (
        traffic.read_log_ingest(spark, output)
        .accepted()
        .drop("utc_offset", "protocol", "year", "month")
    )


STREAMS = {
    "stream_log_ingest": ("access_log", traffic.start_log_ingest, read_requests),
    "stream_daily_requests": (
        "access_log",
        traffic.start_daily_requests,
        traffic.read_daily_requests,
    ),
    "stream_sessions": ("access_log", sessions.start_sessions, sessions.read_sessions),
    "stream_error_windows": (
        "access_log",
        traffic.start_error_windows,
        traffic.read_error_windows,
    ),
    "stream_monthly_visits": (
        "access_log",
        traffic.start_visits,
        traffic.read_monthly_visits,
    ),
    "stream_top_images": (
        "access_log",
        traffic.start_top_images,
        traffic.read_top_images,
    ),
    "stream_word_counts": (
        "corpus_lines",
        totals.start_word_counts,
        totals.read_word_counts,
    ),
    "stream_latest_prices": (
        "stock_csv_lines",
        totals.start_latest_prices,
        totals.read_latest_prices,
    ),
    "stream_degrees": ("edge_file_lines", totals.start_degrees, totals.read_degrees),
}


class StreamHarness:
    """Run a streaming job repeatedly against the same input directory and checkpoint."""

    def __init__(self, spark, folder, table_name, start):
        self.spark = spark
        self.table = table_name
        self.start = start
        self.folder = folder
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")

    def deliver(self, batch_df):
        batch_df.coalesce(2).write.mode("append").parquet(self.inbox)
        self.catch_up()

    def catch_up(self):
        self.start(
            read_parquet_stream(self.spark, self.inbox, SCHEMAS[self.table]),
            self.output,
        ).awaitTermination()

    def forget_that_batch_finished(self, batch_id):
        """Delete the batch's checkpoint commit files to simulate a failure just after its output was written."""
        for file_name in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "output/checkpoint/commits" / file_name).unlink()


def make_log_batch(*lines, received_s):
    return make_df(
        [
            (line_id, "web", timestamp_at(received_s), line)
            for line_id, line in enumerate(lines)
        ],
        SCHEMAS["access_log"],
    )


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, small_data, tmp_path, name):
    table_name, start_stream, read_output = STREAMS[name]
    split_col = "received_at" if table_name == "access_log" else F.hash("line_id")
    lines_df = read_table(spark, small_data, table_name)
    first_df, second_df, third_df = map(
        lines_df.where, build_range_filters(lines_df, split_col, 3)
    )
    harness = StreamHarness(spark, tmp_path, table_name, start_stream)
    harness.deliver(first_df)
    harness.deliver(second_df)
    harness.forget_that_batch_finished(1)
    harness.deliver(third_df)
    assert_matches_sql(read_output(spark, harness.output), small_data, duckdb_sql(name))


@pytest.mark.parametrize("name", ["stream_sessions", "stream_top_images"])
def test_batch_recovers_from_failure_between_table_commits(
    spark, small_data, tmp_path, name
):
    table_name, start_stream, read_output = STREAMS[name]
    harness = StreamHarness(spark, tmp_path, table_name, start_stream)
    with stop_before_commit(2), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        harness.deliver(read_table(spark, small_data, table_name))
    harness.catch_up()
    assert_matches_sql(read_output(spark, harness.output), small_data, duckdb_sql(name))


def test_sessions_close_based_on_ingestion_time(spark, tmp_path):
    def start_stream(lines_df, output):
        return sessions.start_sessions(lines_df, output, lowest_offset_s=0)

    def collect_closed_sessions():
        return sessions.read_sessions(
            spark, harness.output, include_open=False
        ).collect()

    harness = StreamHarness(spark, tmp_path, "access_log", start_stream)
    harness.deliver(
        make_log_batch(
            make_log_line("h", timestamp_at(0)),
            make_log_line("wrong-clock", datetime(2099, 1, 1)),
            received_s=0,
        )
    )
    harness.deliver(
        make_log_batch(make_log_line("other", timestamp_at(5399)), received_s=5399)
    )
    assert collect_closed_sessions() == []
    harness.deliver(
        make_log_batch(
            make_log_line("h", timestamp_at(1799)),
            make_log_line("h", timestamp_at(1798)),
            received_s=5399,
        )
    )
    harness.deliver(
        make_log_batch(make_log_line("other", timestamp_at(7199)), received_s=7199)
    )
    assert collect_closed_sessions() == [
        ("h", timestamp_at(0), timestamp_at(1799), 1799, 2)
    ]
    assert collect_column(
        sessions.read_late_requests(spark, harness.output), "line"
    ) == [make_log_line("h", timestamp_at(1798))]


def test_file_arriving_a_year_late_is_processed(spark, tmp_path):
    for file_name, age_s in [("new", 0), ("old", 365 * 86400)]:
        mtime = time.time() - age_s
        os.utime(write_text(tmp_path / "inbox" / file_name, ["word"]), (mtime, mtime))
        totals.start_word_counts(
            read_text_stream(spark, str(tmp_path / "inbox")), str(tmp_path)
        ).awaitTermination()
    assert totals.read_word_counts(spark, str(tmp_path)).collect() == [("word", 2)]


def test_ingests_one_text_file_per_batch(spark, tmp_path):
    write_text(tmp_path / "inbox/a.log", LOG[:5])
    write_text(tmp_path / "inbox/b.log", LOG[5:])
    lines_df = read_text_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    query = traffic.start_log_ingest(
        lines_df, str(tmp_path / "output"), {"processingTime": "0 seconds"}
    )
    query.processAllAvailable()
    query.stop()
    ingest_result = traffic.read_log_ingest(spark, str(tmp_path / "output"))
    assert [progress.numInputRows for progress in query.recentProgress][:2] == [5, 5]
    assert ingest_result.accepted().count() == 8
    assert_same_rows(
        ingest_result.quarantined().select("problem", "line"),
        [("bad_time", LOG[8]), ("bad_shape", LOG[9])],
    )


def test_batch_does_not_rewrite_unaffected_open_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "access_log", sessions.start_sessions)
    current_files = set()
    for offset_s in range(0, 6 * 7200, 7200):
        harness.deliver(
            make_log_batch(
                make_log_line("h", timestamp_at(offset_s)), received_s=offset_s
            )
        )
        previous_files = current_files
        current_files = set(sessions.read_sessions(spark, harness.output).inputFiles())
        assert previous_files < current_files
    harness.deliver(
        make_log_batch(
            make_log_line("h", timestamp_at(10 * 86_400)), received_s=10 * 86_400
        )
    )
    assert (
        sessions.read_sessions(spark, harness.output, include_open=False).count() == 6
    )
