from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.operators import navigation, sessions
from tests.builders import (
    timestamp_at,
    collect_column,
    make_df,
    make_log_line,
    make_requests_df,
)
from tests.comparison import assert_same_rows
from tests.examples import LOG, NAMED, NUMERIC

EVENTS_SCHEMA = "host string, ts timestamp"


def split_into_sessions(events, gap_s):
    """Split one host's events into sessions at gaps of ``gap_s`` or more. ``event[0]`` is the time in seconds."""
    host_sessions = []
    for event in sorted(events):
        if not host_sessions or event[0] - host_sessions[-1][-1][0] >= gap_s:
            host_sessions.append([])
        host_sessions[-1].append(event)
    return host_sessions


@pytest.mark.parametrize("start", [0, 1, 1799])
def test_inactivity_equal_to_gap_starts_new_session(start):
    events = [
        (str(idle_s), timestamp_at(start + offset_s))
        for idle_s in (1799, 1800, 1801)
        for offset_s in (0, idle_s)
    ]
    assert Counter(
        collect_column(sessions.sessionize(make_df(events, EVENTS_SCHEMA)), "host")
    ) == {"1799": 1, "1800": 2, "1801": 2}


def test_sessionize_handles_subsecond_and_null_timestamps():
    events = [
        ("h", timestamp_at(0) + timedelta(seconds=0.9)),
        ("h", timestamp_at(1800) + timedelta(seconds=0.1)),
        ("h", None),
        ("g", None),
    ]
    assert collect_column(
        sessions.sessionize(make_df(events, EVENTS_SCHEMA)), "n_requests"
    ) == [2]


@given(
    st.lists(
        st.tuples(st.integers(-200, 200), st.sampled_from("ab")),
        min_size=40,
        max_size=80,
    ),
    st.integers(1, 20),
)
def test_sessionize_matches_sequential_reference(events, gap_s):
    expected = [
        (
            host,
            session_number,
            timestamp_at(session[0][0]),
            timestamp_at(session[-1][0]),
            session[-1][0] - session[0][0],
            len(session),
        )
        for host in "ab"
        for session_number, session in enumerate(
            split_into_sessions([event for event in events if event[1] == host], gap_s),
            start=1,
        )
    ]
    events_df = make_df(
        [(host, timestamp_at(event_s)) for event_s, host in events], EVENTS_SCHEMA
    ).repartition(3)
    assert_same_rows(sessions.sessionize(events_df, gap_s=gap_s), expected)


def test_each_tail_rule_treats_the_last_session_differently():
    requests_df = make_requests_df(LOG)
    time_by_rule_df = sessions.session_time_by_rule(requests_df, "year")
    assert_same_rows(
        time_by_rule_df,
        [(1995, NAMED, 2, 50.0, 10.0, 10.0), (1995, NUMERIC, 2, 5.0, 5.0, 0.0)],
    )
    assert_same_rows(
        sessions.monthly_session_time(requests_df),
        [(7, NAMED, 10.0), (7, NUMERIC, 0.0)],
    )
    top_host_df = sessions.top_hosts_by_session_time(requests_df, k=1, tail="keep")
    assert_same_rows(top_host_df, [(1995, 1, NAMED, 50.0, "50.00 minutes")])
    with pytest.raises(ValueError, match="tail"):
        sessions.yearly_session_time(requests_df, tail="halve")


def test_sessions_split_at_period_boundaries_and_months_aggregate_across_years():
    new_year = datetime(2023, 1, 1)
    timestamps = [
        new_year + timedelta(minutes=minutes) for minutes in (-10, -4, 0, 7)
    ] + [datetime(2024, 1, 5)]
    requests_df = make_requests_df(make_log_line("h", ts) for ts in timestamps)
    assert_same_rows(
        sessions.yearly_session_time(requests_df),
        [(2022, "h", 6.0), (2023, "h", 7.0), (2024, "h", 0.0)],
    )
    ranked_df = sessions.rank_session_time(sessions.monthly_session_time(requests_df))
    assert_same_rows(ranked_df, [(1, 1, "h", 7.0), (2, 12, "h", 0.0)])


def test_daily_peak_counts_sessions_spanning_midnight():
    events = [
        ("a", timestamp_at(-60)),
        ("a", timestamp_at(60)),
        ("b", timestamp_at(-30)),
        ("b", timestamp_at(-1)),
        ("c", timestamp_at(61)),
    ]
    peaks_df = sessions.daily_peak_sessions(
        sessions.sessionize(make_df(events, EVENTS_SCHEMA))
    )
    assert_same_rows(
        peaks_df,
        [
            (date(2022, 6, 30), 2, 2, timestamp_at(-30)),
            (date(2022, 7, 1), 1, 1, timestamp_at(0)),
        ],
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 30).map(lambda step: step * step // 9),
            st.integers(0, 200_000),
            st.sampled_from(["proxy"] * 9 + ["reader"]),
            st.sampled_from(["/", "/a.html", "/b/", "/x.gif"]),
        ),
        min_size=40,
        max_size=60,
        unique_by=lambda request: request[1],
    )
)
def test_navigation_matches_sequential_reference_with_skewed_hosts(
    as_if_large, requests
):
    click_paths = [
        [url for *_, url in session if url != "/x.gif"]
        for host in ("proxy", "reader")
        for session in split_into_sessions(
            [request for request in requests if request[2] == host], 5
        )
    ]
    rows = [(timestamp_at(event_s), *rest) for event_s, *rest in requests]
    requests_df = make_df(rows, "ts timestamp, line_id long, host string, url string")

    transition_counts = Counter(
        transition for path in click_paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(src for src, _ in transition_counts.elements())
    expected_transitions = [
        (src, dst, n, n / outgoing_counts[src])
        for (src, dst), n in transition_counts.items()
    ]
    assert_same_rows(
        navigation.page_transitions(requests_df, gap_s=5), expected_transitions
    )

    entry_pages = [path[0] for path in click_paths if path]
    exit_pages = [path[-1] for path in click_paths if path]
    expected_pages = [
        (
            page,
            n,
            entry_pages.count(page),
            exit_pages.count(page),
            click_paths.count([page]),
        )
        for page, n in Counter(page for path in click_paths for page in path).items()
    ]
    assert_same_rows(navigation.entry_exit_pages(requests_df, gap_s=5), expected_pages)
