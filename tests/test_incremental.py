from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from tallymill.filesystem import HadoopPath
from tallymill.incremental.backfill import (
    backfill,
    position_by_file,
    build_range_filters,
)
from tallymill.incremental.counts import IncrementalCounts
from tallymill.incremental.graph import IncrementalComponents, IncrementalGraph
from tallymill.incremental.prices import load_prices, seed_prices
from tallymill.incremental.table import IncrementalTable, make_sum_merge
from tallymill.incremental.traffic import load_host_totals, load_sessions
from tallymill.incremental.words import load_word_counts
from tallymill.plans.catalog import duckdb_sql
from tallymill.sources.tables import SCHEMAS, read_table
from tests.builders import (
    timestamp_at,
    collect_column,
    make_df,
    make_graph,
    make_log_line,
    make_lines_df,
)
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.conditions import SimulatedFailure, count_shuffled_rows, stop_before_commit

LOADS = {
    "host_totals_upsert": (
        "access_log",
        load_host_totals,
        "host n_requests active_days first_ts last_ts",
    ),
    "sessions_upsert": ("access_log", load_sessions, "*"),
    "word_counts_merge": ("corpus_lines", load_word_counts, "*"),
}


def make_counts_df(**counts):
    return make_df(counts.items(), "key string, n long")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), col("key"))
    table.upsert("first", make_counts_df(a=1, b=2), make_sum_merge(["key"]))
    unaffected_files = table.read(["a"]).inputFiles()
    for _ in range(2):
        table.upsert("second/[*]", make_counts_df(b=3, c=4), make_sum_merge(["key"]))
    assert_same_rows(
        IncrementalTable(spark, str(tmp_path)).read(), [("a", 1), ("b", 5), ("c", 4)]
    )
    assert table.read(["a"]).inputFiles() == unaffected_files


def test_small_batches_avoid_rewriting_most_stored_counts(spark, tmp_path):
    store = IncrementalCounts(spark, str(tmp_path), ["key"])
    levels = []
    for batch_id in range(1, 7):
        for _ in range(2):
            store.upsert(
                str(batch_id), make_counts_df(common=1, **{f"only{batch_id}": batch_id})
            )
        levels.append("".join(IncrementalTable(spark, str(tmp_path)).partitions()))
        assert_same_rows(
            store.read(),
            [("common", batch_id), *[(f"only{n}", n) for n in range(1, batch_id + 1)]],
        )
    assert levels == ["0", "1", "01", "2", "02", "12"]


def test_compaction_preserves_rows_and_batch_history(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    for batch_id in ("first", "second"):
        table.append(batch_id, make_counts_df(a=1))
    table.compact()
    table.append("first", make_counts_df(a=1))
    assert (table.read().collect(), len(table.superseded_folders())) == (
        [("a", 1)] * 2,
        2,
    )


def test_interrupted_write_preserves_previous_table_version(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite("first", make_counts_df(a=1))
    with stop_before_commit(1), pytest.raises(SimulatedFailure):
        table.overwrite("second", make_counts_df(b=2))
    assert (table.read().collect(), table.superseded_folders()) == ([("a", 1)], [])
    table.overwrite("second", make_counts_df(b=2))
    assert (table.read().collect(), len(table.superseded_folders())) == ([("b", 2)], 2)


@pytest.mark.parametrize(
    "positions", [[], [5, 5], [-3, 0, 1, 2, 50, 99], [-(2**63), 2**63 - 1]]
)
def test_range_filters_cover_each_row_once_in_order(positions):
    df = make_df([(position,) for position in positions], "at long")
    batches = [
        df.where(range_filter) for range_filter in build_range_filters(df, "at", 4)
    ]
    assert [
        position
        for batch_df in batches
        for position in sorted(collect_column(batch_df, "at"))
    ] == positions


@pytest.mark.parametrize("name", LOADS)
def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, small_data, tmp_path, name
):
    table_name, load, columns = LOADS[name]
    position = "received_at" if table_name == "access_log" else position_by_file()
    lines_df = read_table(spark, small_data, table_name)
    with stop_before_commit(3), pytest.raises(SimulatedFailure):
        backfill(lines_df, load, str(tmp_path), position, deliveries=4)
    for _ in range(2):
        result_df = backfill(lines_df, load, str(tmp_path), position, deliveries=4)
        assert_same_rows(
            result_df.select(columns.split()),
            fetch_sql_rows(small_data, duckdb_sql(name)),
        )


def test_late_request_merges_sessions_across_month_boundary(tmp_path):
    for batch_id, seconds in enumerate([[-2000, -1000, 2000], [500], [-3799, 3800]]):
        table = load_sessions(
            make_lines_df(
                make_log_line("h", timestamp_at(second)) for second in seconds
            ),
            str(tmp_path),
            str(batch_id),
        )
    assert_same_rows(
        table.read(),
        [
            ("h", timestamp_at(-3799), timestamp_at(2000), 5),
            ("h", timestamp_at(3800), timestamp_at(3800), 1),
        ],
    )


def test_active_days_are_deduplicated_across_batches(tmp_path):
    for batch_id, seconds in enumerate([[10, 90_000], [5]]):
        table = load_host_totals(
            make_lines_df(
                make_log_line("h", timestamp_at(second)) for second in seconds
            ),
            str(tmp_path),
            str(batch_id),
        )
    assert table.read().select("n_requests", "active_days", "first_ts").collect() == [
        (3, 2, timestamp_at(5))
    ]


def test_price_origin_is_relative_to_seed_data(tmp_path):
    seed_rows = [
        ("A", day, None, None, None, 1.0, 1)
        for day in (date(2020, 1, 1), date(2020, 1, 1), None, None)
    ]
    seed_prices(make_df(seed_rows, SCHEMAS["stock_prices"]), str(tmp_path))
    batches = {
        "one": ["2020-01-01,,,,2,2", "2021-01-01,,,,2,2"],
        "two": ["2021-01-01,,,,3,3", "2021-01-01,,,,4,", "x"],
    }
    for batch_id in ("one", "two", "one"):
        table = load_prices(
            make_lines_df(batches[batch_id]).withColumn("symbol", lit("A")),
            str(tmp_path),
            batch_id,
        )
    upserted_rows = [
        (date(2020, 1, 1), 2.0, 2, "updated"),
        (date(2021, 1, 1), 4.0, None, "inserted"),
    ]
    null_date_rows = [(None, 1.0, 1, "stored")] * 2
    assert_same_rows(
        table.read().select("trade_date", "close_price", "volume", "origin"),
        upserted_rows + null_date_rows,
    )


def test_graph_load_resumes_after_failure_between_table_commits(spark, tmp_path):
    store = IncrementalGraph(spark, str(tmp_path))
    store.seed(make_graph(["a", "a", None], [("a", "b"), ("a", "b"), ("a", None)]))
    crawl = make_graph("b", [("a", "b"), ("b", "a"), ("b", "a")])
    with stop_before_commit(2), pytest.raises(SimulatedFailure):
        store.load(crawl, "crawl")
    for _ in range(2):
        store.load(crawl, "crawl")
        assert_same_rows(
            store.vertices.read(), [("a", "va", "unchanged"), ("b", "vb", "inserted")]
        )
        assert_same_rows(store.edges.read(), [("a", "b"), ("a", "b"), ("b", "a")])


def test_small_crawl_does_not_rewrite_large_component_labels(spark, tmp_path):
    store = IncrementalComponents(spark, str(tmp_path))
    ids = [f"v{i:03d}" for i in range(500)]
    store.seed(make_graph(ids, [(vertex, "v000") for vertex in ids]))
    for new_id, existing_id in [("b", "v400"), ("a", "v007")]:
        store.load(make_graph(new_id, [(new_id, existing_id)]), new_id)
    assert_same_rows(
        store.labels.read(),
        [("a", None, "a"), *[(vertex, "b", "a") for vertex in ["b", *ids]]],
    )
    row_counts = [
        spark.read.parquet(str(folder)).count()
        for folder in sorted(tmp_path.glob("labels/data/*"))
    ]
    assert row_counts == [500, 2, 4]


def test_dangling_edge_is_deferred_until_its_vertex_is_loaded(spark, tmp_path):
    store = IncrementalComponents(spark, str(tmp_path))
    store.seed(make_graph("bcde", [("b", "c"), ("c", "x"), ("x", "d")]))
    with stop_before_commit(2), pytest.raises(SimulatedFailure):
        store.load(make_graph("x", [("e", "a")]), "first")
    for _ in range(2):
        store.load(make_graph("x", [("e", "a")]), "first")
        assert_same_rows(
            store.labels.read(), zip("bcdex", ["b", "b", "d", "e", None], "bbbeb")
        )
    store.load(make_graph("a", []), "second")
    assert_same_rows(store.labels.read().drop("old_component"), zip("abcdex", "abbbab"))
    assert store.waiting.read().count() == 0


SECONDS_PER_DAY = 86_400


def test_late_request_does_not_rewrite_other_month_partitions(tmp_path):
    table = load_sessions(
        make_lines_df(
            make_log_line("h", timestamp_at(month * 31 * SECONDS_PER_DAY))
            for month in range(6)
        ),
        str(tmp_path),
        "all",
    )
    initial_files = set(table.read().inputFiles())
    load_sessions(
        make_lines_df([make_log_line("new", timestamp_at(5))]),
        str(tmp_path),
        "new host",
    )
    assert initial_files < set(table.read().inputFiles())
    load_sessions(
        make_lines_df([make_log_line("h", timestamp_at(5))]),
        str(tmp_path),
        "known host",
    )
    assert len(initial_files - set(table.read().inputFiles())) == 1
    assert table.read().count() == 7


def test_late_request_merges_into_multi_month_session(tmp_path):
    for batch_id, days in [("all", range(100)), ("late", [10.5])]:
        lines_df = make_lines_df(
            make_log_line("h", timestamp_at(int(day * SECONDS_PER_DAY))) for day in days
        )
        table = load_sessions(
            lines_df, str(tmp_path), batch_id, gap_s=2 * SECONDS_PER_DAY
        )
    assert table.read().collect() == [
        ("h", timestamp_at(0), timestamp_at(99 * SECONDS_PER_DAY), 101)
    ]


def test_small_batch_avoids_full_shuffle_of_host_and_graph_tables(
    spark, tmp_path, monkeypatch
):
    names = [f"n{i}" for i in range(1000)]
    shuffle_counts = []
    original_write = IncrementalTable._write
    host_totals = load_host_totals(
        make_lines_df(make_log_line(name, timestamp_at(0)) for name in names),
        str(tmp_path / "hosts"),
        "all",
    )
    store = IncrementalGraph(spark, str(tmp_path))
    store.seed(make_graph(names, pairwise(names)))

    def write_spy(table, df, folder):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_write(table, df, folder)

    monkeypatch.setattr(IncrementalTable, "_write", write_spy)
    load_host_totals(
        make_lines_df(
            [
                make_log_line("n1", timestamp_at(5)),
                make_log_line("new", timestamp_at(5)),
            ]
        ),
        str(tmp_path / "hosts"),
        "small",
    )
    store.load(make_graph(["n1", "new"], [("n1", "n2"), ("n1", "new")]), "small")
    assert len(shuffle_counts) == 3 and max(shuffle_counts) < 20
    assert [
        table.read().count() for table in (host_totals, store.vertices, store.edges)
    ] == [1001, 1001, 1000]


def test_outcome_reflects_only_latest_crawl(spark, as_if_large, tmp_path):
    store = IncrementalGraph(spark, str(tmp_path))
    store.seed(make_graph("a", []))
    for crawled_ids in ("bcdefgh", "i"):
        store.load(make_graph(crawled_ids, []), crawled_ids)
    assert_same_rows(
        store.vertices.read().groupBy("outcome").count(),
        [("unchanged", 8), ("inserted", 1)],
    )


def test_commits_avoid_directory_listing_and_have_bounded_size(
    spark, tmp_path, monkeypatch
):
    table = IncrementalTable(spark, str(tmp_path))
    table.append("0", make_counts_df(a=0))
    monkeypatch.delattr(HadoopPath, "_entries")
    for batch_id in [*range(20), 3, 19]:
        table.append(str(batch_id), make_counts_df(a=batch_id))
    assert sorted(collect_column(table.read(), "n")) == list(range(20))
    sizes = [commit.stat().st_size for commit in (tmp_path / "commits").glob("0*.json")]
    assert len(sizes) == 20 and max(sizes) - min(sizes) < 10
