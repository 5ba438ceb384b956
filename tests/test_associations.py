import re
from collections import Counter

import pytest

from tallymill.models.associations import frequent_page_sets
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_same_rows
from tests.conditions import get_physical_plan

LOG_SCHEMA = "host string, ts timestamp, url string"


@pytest.fixture
def executed_plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, counted or collected during the test."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    for name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    return plans


def test_no_intermediate_result_is_scanned_more_than_twice(configure, executed_plans):
    configure(HOT_KEY_ROWS_SETTING, 50)
    log_df = make_df(
        [
            (f"h{host}", timestamp_at(0), url)
            for host in range(100)
            for url in ("/a/", "/b/", f"/{host}/")
        ],
        LOG_SCHEMA,
    )
    itemsets_df = frequent_page_sets(log_df)
    scan_counts = Counter(re.findall(r"snapshot-\w+", "".join(executed_plans)))
    assert max(scan_counts.values()) == 2
    assert_same_rows(
        itemsets_df,
        [(["/a/"], 100, 1.0), (["/b/"], 100, 1.0), (["/a/", "/b/"], 100, 1.0)],
    )


@pytest.mark.parametrize("hot_key_rows", [2, 1000])
def test_support_counts_each_session_with_page_views_once(configure, hot_key_rows):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    extended_session = [
        ("h1", 1000, "/x.gif"),
        ("h1", 2000, "/a/"),
        ("h1", 3700, None),
        ("h1", 5400, "/b/"),
    ]
    repeat_visits = [
        ("h2", 0, "/a/"),
        ("h2", 0, "/a/"),
        ("h2", 1799, "/b/"),
        ("h2", 1800, "/a/"),
        ("h2", 3600, "/a/"),
    ]
    crawler_session = [("h3", 0, f"/{page}/") for page in range(10)]
    ignored_requests = [("h4", 0, "/x.gif"), ("h1", 9000, None), (None, 0, "/a/")]
    requests = [
        (host, timestamp_at(offset_s), url)
        for host, offset_s, url in extended_session
        + repeat_visits
        + crawler_session
        + ignored_requests
    ]
    itemsets_df = frequent_page_sets(
        make_df([*requests, ("h5", None, "/a/")], LOG_SCHEMA), min_sessions=2
    )
    assert_same_rows(
        itemsets_df, [(["/a/"], 3, 0.75), (["/b/"], 2, 0.5), (["/a/", "/b/"], 2, 0.5)]
    )


def test_log_without_page_views_returns_no_itemsets():
    assert (
        frequent_page_sets(
            make_df([("h1", timestamp_at(0), "/x.gif")], LOG_SCHEMA), min_sessions=0
        ).collect()
        == []
    )
