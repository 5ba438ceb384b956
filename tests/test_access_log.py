from calendar import month_abbr, monthrange
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.functions.times import log_timestamp, to_utc
from tallymill.functions.web import is_named_host, url_basename, viewed_page
from tallymill.operators import traffic, visits
from tallymill.operators.log_quality import validate_access_log
from tallymill.sources.access_log import classify_line, parse_access_log, parse_requests
from tallymill.sources.tables import read_table
from tallymill.sources.validation import handle_malformed
from tests.builders import (
    timestamp_at,
    collect_column,
    make_df,
    make_log_line,
    make_lines_df,
    make_requests_df,
)
from tests.comparison import assert_same_rows
from tests.examples import LOG, NAMED, NUMERIC

FIELDS = [
    "is_valid",
    "host",
    "ts",
    "utc_offset",
    "method",
    "url",
    "protocol",
    "status",
    "bytes",
]


def apply_to_values(column_fn, values):
    return collect_column(
        make_lines_df(values).select(column_fn("line").alias("result")), "result"
    )


def test_parsing_preserves_field_text_and_local_time():
    # Synthetic lines with unusual but valid fields.
    lines = [
        'Host.Example [a] "b" [31/dec/2021:23:59:59 -0500] "get /É?q=[1]  HTTP/1.1  " 206 4294967296 "-" "x y"',
        '::1 - - [29/Feb/2000:00:00:00 +0000] "HEAD /" 304 -',
    ]
    assert parse_access_log(make_lines_df(lines)).select(FIELDS).collect() == [
        (
            True,
            "Host.Example",
            datetime(2021, 12, 31, 23, 59, 59),
            "-0500",
            "get",
            "/É?q=[1]",
            "HTTP/1.1",
            206,
            2**32,
        ),
        (True, "::1", datetime(2000, 2, 29), "+0000", "HEAD", "/", None, 304, None),
    ]


def test_invalid_lines_are_classified_and_have_null_fields():
    # Synthetic, deliberately corrupted lines.
    bad_timestamps = [
        "29/Feb/1900:00:00:00",
        "31/Apr/2022:00:00:00",
        "01/Jul/2022:00:00:60",
        "01/Juli/2022:00:00:00",
        "x",
    ]
    malformed_lines = [
        make_log_line("h", timestamp_at(0), url) for url in ("/a b c", '/a"b')
    ] + [" " + make_log_line("h", timestamp_at(0)), "junk"]
    lines = (
        [f'h - - [{ts} +0000] "GET /" 200 1' for ts in bad_timestamps]
        + malformed_lines
        + ["", " \t"]
    )
    rows = (
        parse_access_log(make_lines_df(lines))
        .select(classify_line(), *FIELDS)
        .collect()
    )
    assert [row[0] for row in rows] == ["bad_time"] * 5 + ["bad_shape"] * 4 + [
        "blank"
    ] * 2
    assert {row[1:] for row in rows} == {(False, *[None] * 8)}


def test_date_validation_matches_calendar():
    dates = [(year, 2, 29) for year in range(1, 10_000)]
    dates += [(2023, month, day) for month in range(1, 13) for day in range(40)]
    lines = [
        f'h - - [{d:02}/{month_abbr[m]}/{y:04}:00:00:00 +0000] "GET /" 200 1'
        for y, m, d in dates
    ]
    expected = [
        date(*parts) if 1 <= parts[2] <= monthrange(*parts[:2])[1] else None
        for parts in dates
    ]
    parsed_df = parse_access_log(make_lines_df(lines)).selectExpr(
        "is_valid", "to_date(ts)"
    )
    assert parsed_df.collect() == [(day is not None, day) for day in expected]


def test_very_long_lines_are_validated_in_full():
    url = "/" + "x" * 300_000
    lines = [
        make_log_line("h", timestamp_at(0), url),
        make_log_line("h", timestamp_at(0), url)[:-12],
        make_log_line("h", timestamp_at(0), "/" + " " * 300_000)[:-9],
    ]
    assert collect_column(parse_access_log(make_lines_df(lines)), "url") == [
        url,
        None,
        None,
    ]


def test_local_time_is_preserved_in_session_time_zone_dst_gap(configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = datetime(2022, 3, 13, 2, 30)
    assert collect_column(make_requests_df([make_log_line("h", dst_gap_ts)]), "ts") == [
        dst_gap_ts
    ]


def test_handles_invalid_lines_in_keep_drop_and_fail_modes():
    parsed_df = parse_access_log(make_lines_df(LOG))
    assert (
        handle_malformed(parsed_df, "keep").count(),
        handle_malformed(parsed_df).count(),
    ) == (10, 8)
    assert parse_requests(make_lines_df(LOG[:8]), "fail").count() == 8
    with pytest.raises(SparkRuntimeException, match="Invalid line"):
        handle_malformed(parsed_df, "fail").count()
    with pytest.raises(ValueError, match="mode"):
        handle_malformed(parsed_df, "mend")


def test_fail_mode_raises_despite_downstream_filter():
    with pytest.raises(SparkRuntimeException, match="Invalid line"):
        traffic.status_histogram(parse_requests(make_lines_df(LOG), "fail")).collect()


def test_validation_report_is_the_same_in_keep_and_drop_mode(spark, odd_data):
    lines_df = read_table(spark, odd_data, "access_log")
    keep_mode_df, keep_mode_report = validate_access_log(lines_df, "keep")
    drop_mode_df, drop_mode_report = validate_access_log(lines_df)
    assert keep_mode_df.count() == lines_df.count() > drop_mode_df.count()
    assert_same_rows(keep_mode_report, drop_mode_report)
    for result_df in validate_access_log(lines_df, "fail"):
        with pytest.raises(SparkRuntimeException, match="Invalid line"):
            result_df.collect()


def test_log_timestamp_ignores_utc_offset():
    timestamps = ["01/Jul/1995:23:50:00 -0400", "30/Feb/1995:00:00:00 -0400", ""]
    assert apply_to_values(log_timestamp, timestamps) == [
        datetime(1995, 7, 1, 23, 50),
        None,
        None,
    ]


def test_to_utc_applies_offset_sign_to_hours_and_minutes():
    df = make_df(
        [(timestamp_at(0), offset) for offset in ("-0400", "+0530", "-0030")],
        "ts timestamp, utc_offset string",
    )
    assert collect_column(
        df.select(to_utc("ts", "utc_offset").alias("utc")), "utc"
    ) == [timestamp_at(14400), timestamp_at(-19800), timestamp_at(1800)]


def test_host_and_url_expressions():
    hosts = ["999.1.2.3", "1.2.3", "1.2.3.4.5", "1234.1.1.1", "::1", "١.2.3.4"]
    assert apply_to_values(is_named_host, hosts) == [
        False,
        True,
        True,
        True,
        True,
        True,
    ]
    assert apply_to_values(url_basename, ["/a/b.png", "/a\\b/c\\d", "/a/", "x"]) == [
        "b.png",
        "d",
        "",
        "x",
    ]
    assert apply_to_values(viewed_page, ["/A.HTML?x", "/a/?", "/a.gif?b.html"]) == [
        "/a.html",
        "/a/",
        None,
    ]


def test_host_and_daily_request_aggregations():
    log_df = make_requests_df(LOG)
    daily_df = traffic.daily_requests(log_df)
    july_1 = date(1995, 7, 1)
    july_8 = date(1995, 7, 8)
    assert traffic.distinct_host_count(log_df).first().n == 2
    assert_same_rows(
        daily_df, [(NAMED, july_1, 5), (NUMERIC, july_1, 1), (NUMERIC, july_8, 2)]
    )
    assert_same_rows(
        traffic.avg_daily_requests(daily_df), [(NAMED, 5, 1, 5.0), (NUMERIC, 3, 2, 1.5)]
    )
    assert_same_rows(traffic.rank_daily_top_hosts(daily_df), [(1, july_1, NAMED, 5)])


def test_url_and_status_code_aggregations():
    log_df = make_requests_df(LOG)
    assert traffic.suffix_request_count(log_df).first().n == 1
    assert_same_rows(traffic.status_histogram(log_df), [(304, 1), (404, 1), (500, 1)])
    assert traffic.non_ok_requests(log_df, ok=(200, 304)).count() == 2
    ranked_df = traffic.top_images_per_year(traffic.image_hits(log_df))
    assert_same_rows(ranked_df, [(1995, 1, "a.png", 2), (1995, 2, "bjpg", 1)])
    assert_same_rows(
        traffic.image_requests(log_df, "/LOGO", [".Gif"]), [(1995, "logo.gif")]
    )


def test_two_saturdays_count_as_two_active_days_and_one_weekday():
    log_df = make_requests_df(LOG[5:])
    assert_same_rows(
        visits.monthly_active_days(log_df), [(NUMERIC, 1995, 7, 2, "10.0.0.1-1995/7")]
    )
    weekdays_df = visits.monthly_active_weekdays(visits.host_weekdays(log_df))
    assert_same_rows(weekdays_df, [(NUMERIC, 1995, 7, 1, "10.0.0.1-1995\\6")])


def test_monthly_active_days_counts_all_31_days():
    log_df = make_requests_df(
        make_log_line("h", timestamp_at(day * 86400)) for day in range(31)
    )
    assert collect_column(visits.monthly_active_days(log_df), "n") == [31]


def test_spike_requires_at_least_five_times_the_baseline():
    counts_by_host = {
        "at": [1, 2, 3, 10],
        "below": [1, 2, 3, 9],
        "brief": [1, 1, 50],
        "once": [9],
    }
    daily_rows = [
        (host, date(2022, 7, day), n)
        for host, counts in counts_by_host.items()
        for day, n in enumerate(counts, start=1)
    ]
    spikes_df = traffic.host_traffic_spikes(
        make_df(daily_rows, "host string, day date, n bigint")
    )
    assert_same_rows(spikes_df, [("at", date(2022, 7, 4), 10, 2.0)])
