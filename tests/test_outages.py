"""Tests for the outage job and the retry stream. All log lines are synthetic."""

import random

import pytest

from tallymill import checkpoints
from tallymill.filesystem import HadoopPath
from tallymill.jobs.traffic import outage_impact
from tallymill.operators.outages import last_server_error, retry_events
from tallymill.plans.outages import FAILURE_RETRIES_SQL
from tallymill.sources.access_log import parse_requests
from tallymill.sources.tables import SCHEMAS, read_table
from tallymill.streaming.retries import (
    read_failure_retries,
    get_retry_join,
    start_failure_retries,
)
from tallymill.streaming.runner import read_text_stream, replay
from tests.builders import (
    timestamp_at,
    collect_column,
    make_df,
    make_log_line,
    write_tables,
    write_text,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.conditions import SimulatedFailure, stop_before_commit


def make_log_row(
    line_id: int,
    event_s: int,
    status: int,
    received_s: float | None = None,
    url: str = "/a",
) -> tuple:
    return (
        line_id,
        "web",
        timestamp_at(event_s if received_s is None else received_s),
        make_log_line("h", timestamp_at(event_s), url, status),
    )


def parse_log_rows(*rows: tuple):
    return parse_requests(make_df(rows, SCHEMAS["access_log"]))


def test_outage_job_reads_per_server_directories_and_overwrites_output(spark, tmp_path):
    error_lines = [
        make_log_line(host, timestamp_at(event_s), status=503)
        for host, event_s in [("a", 0), ("b", 1799), ("a", 3599)]
    ]
    write_text(tmp_path / "logs/web 1/day.log", [*error_lines, error_lines[0], "junk"])
    write_text(
        tmp_path / "logs/web2/day.log",
        [
            make_log_line("c", timestamp_at(event_s), status=499)
            for event_s in (-100, 500, 3598)
        ],
    )
    for _ in range(2):
        impact_df = outage_impact(spark, str(tmp_path / "logs"), str(tmp_path / "out"))

    first_outage = ("web 1", timestamp_at(0), timestamp_at(1799))
    second_outage = ("web 1", timestamp_at(3599), timestamp_at(3599))
    expected = [
        (*first_outage, "a", timestamp_at(0), timestamp_at(0), 0, 2),
        (*first_outage, "b", timestamp_at(1799), timestamp_at(1799), 0, 1),
        (*first_outage, "c", timestamp_at(-100), timestamp_at(500), 500, 0),
        (*second_outage, "a", timestamp_at(3599), timestamp_at(3599), 0, 1),
    ]
    assert_same_rows(impact_df, expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/spells")),
        [(*first_outage, 3, 3, 2), (*second_outage, 1, 1, 1)],
    )


def test_last_server_error_is_strictly_earlier_and_breaks_ties_by_highest_line_id():
    requests_df = parse_log_rows(
        make_log_row(2, 0, 503),
        make_log_row(1, 0, 500),
        make_log_row(3, 0, 200),
        make_log_row(0, 400 * 86400, 404),
    )
    expected = [
        (0, 2, 503, 400 * 86400),
        *[(line_id, None, None, None) for line_id in (1, 2, 3)],
    ]
    assert_same_rows(
        last_server_error(requests_df).select(
            "line_id", "error_line_id", "error_status", "since_s"
        ),
        expected,
    )


def test_failure_is_finalized_exactly_once_after_watermark_and_evicted_from_state(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    retry_join = get_retry_join(spark, str(tmp_path))
    scratch_dir = HadoopPath(
        spark, checkpoints.scratch_path(spark, "any").rpartition("/")[0]
    )
    initial_scratch_entries = scratch_dir.names()

    def process_batch(batch_id, *rows):
        retry_join.apply(retry_events(parse_log_rows(*rows)), batch_id)
        return (
            read_failure_retries(spark, output_dir, include_waiting=False)
            .select("line_id", "retry_line_id")
            .collect()
        )

    assert (
        process_batch(
            "first",
            make_log_row(1, 0, 404),
            make_log_row(2, 0, 500, url="/b"),
            make_log_row(3, 900, 200, 3600),
        )
        == []
    )
    # A retry with an earlier event time can still arrive exactly at the watermark.
    boundary_rows = make_log_row(4, 5, 200, 3600, "/A"), make_log_row(5, 1, 200, 3600.5)
    with stop_before_commit(1), pytest.raises(SimulatedFailure):
        process_batch("second", *boundary_rows)
    for _ in range(2):
        assert_same_rows(process_batch("second", *boundary_rows), [(1, 4), (2, None)])
    assert_same_rows(
        process_batch("third", make_log_row(6, 5 * 3600, 200)), [(1, 4), (2, None)]
    )
    assert collect_column(retry_join.state().select("right.line_id"), "line_id") == [6]
    assert scratch_dir.names() == initial_scratch_entries


@pytest.mark.parametrize("deliveries", [1, 5])
def test_stream_output_is_independent_of_batch_boundaries(spark, tmp_path, deliveries):
    rng = random.Random(0)
    event_seconds = [
        rng.randrange(4 * 3600) // 300 * 300 - rng.randrange(2) for _ in range(150)
    ]
    rows = [
        make_log_row(
            line_id,
            event_s,
            rng.choice([200, 404]),
            event_s + rng.choice([0, 1, 1800, 3600, 5400]),
        )
        for line_id, event_s in enumerate(event_seconds)
    ]
    data_dir = write_tables(tmp_path, access_log=rows)
    output_dir = str(tmp_path / "out")
    replay(
        read_table(spark, data_dir, "access_log"),
        start_failure_retries,
        output_dir,
        "received_at",
        deliveries,
    )
    assert_matches_sql(
        read_failure_retries(spark, output_dir), data_dir, FAILURE_RETRIES_SQL
    )


def test_stream_reads_text_files(spark, tmp_path):
    write_text(
        tmp_path / "inbox/a.log",
        [
            make_log_line("h", timestamp_at(0), status=404),
            make_log_line("h", timestamp_at(1799)),
        ],
    )
    start_failure_retries(
        read_text_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "out")
    ).awaitTermination()
    retries_df = read_failure_retries(spark, str(tmp_path / "out"))
    assert retries_df.collect() == [
        (None, "h", "/", timestamp_at(0), 404, None, 200, 1799)
    ]
