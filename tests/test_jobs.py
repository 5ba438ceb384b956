"""End-to-end tests for the batch jobs, from input text files to written outputs."""

from datetime import date

import pytest

from tallymill import cli
from tallymill.filesystem import HadoopPath
from tallymill.incremental.table import IncrementalTable
from tallymill.jobs import corpus, graph, ingest, prices, traffic
from tallymill.operators.prices import SHARE_SUMMARY_SQL
from tallymill.plans.catalog import duckdb_sql
from tallymill.sources.tables import table_path
from tallymill.streaming.totals import read_degrees
from tests.builders import collect_column, read_output_lines, write_tables, write_text
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.examples import EDGES, LOG, PRICE_FILE, TEXT, VERTICES


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def log_file(tmp_path):
    return write_text(tmp_path / "access.log", LOG)


@pytest.fixture
def graph_files(tmp_path):
    vertex_lines = [
        "2\told title",
        *[f"{vertex}\tv{vertex}" for vertex in VERTICES],
        "no tab",
    ]
    edge_lines = [*map("\t".join, EDGES), "7\t"]
    return write_text(tmp_path / "vertices.txt", vertex_lines), write_text(
        tmp_path / "edges.txt", edge_lines
    )


def export_table_as_text(data_dir, table, output_dir):
    lines = fetch_sql_rows(data_dir, f"SELECT line FROM {table} ORDER BY line_id")
    return write_text(output_dir / f"{table}.txt", [line for (line,) in lines])


def test_corpus_report(spark, small_data, tmp_path, output):
    path = export_table_as_text(small_data, "corpus_lines", tmp_path)
    for _ in range(2):
        summary_df = corpus.corpus_report(spark, path, str(output))
    assert_matches_sql(summary_df, small_data, duckdb_sql("corpus_report"))
    for name in ("five_character_words", "stop_words", "top_bigrams"):
        assert_matches_sql(
            spark.read.parquet(str(output / name)), small_data, duckdb_sql(name)
        )
    part_files = sorted((output / "five_character_words").glob("part-*"))
    ranks = [
        rank
        for part_file in part_files
        for rank in collect_column(spark.read.parquet(str(part_file)), "rank")
    ]
    assert ranks == sorted(ranks)
    counts = fetch_sql_rows(small_data, duckdb_sql("word_counts"))
    assert sorted(read_output_lines(output / "word_counts")) == sorted(
        f"({word}, {n})" for word, n in counts
    )
    cleaned_lines = [
        line
        for _, line in sorted(
            fetch_sql_rows(small_data, duckdb_sql("remove_stop_words"))
        )
    ]
    assert read_output_lines(output / "cleaned_text") == cleaned_lines * 2


def test_top_words(spark, tmp_path, output):
    corpus.top_words(spark, write_text(tmp_path / "text.txt", TEXT), str(output), k=3)
    assert read_output_lines(output) == ['"the"\t3', '"mango"\t2', '"12345"\t1']


def test_traffic_report(spark, small_data, tmp_path, output):
    summary_df = traffic.traffic_report(
        spark, export_table_as_text(small_data, "access_log", tmp_path), str(output)
    )
    assert_matches_sql(summary_df, small_data, duckdb_sql("traffic_report"))
    for name in (
        "distinct_hosts",
        "avg_daily_requests",
        "quietest_daily_winners",
        "status_histogram",
    ):
        assert_matches_sql(
            spark.read.parquet(str(output / name)), small_data, duckdb_sql(name)
        )


def test_top_images_per_year(spark, log_file, output):
    traffic.top_images_per_year(spark, log_file, str(output))
    assert read_output_lines(output) == ['"1995"\t[["a.png",2],["bjpg",1]]']


def test_monthly_active_days(spark, log_file, output):
    traffic.monthly_active_days(spark, log_file, str(output))
    assert sorted(read_output_lines(output)) == [
        '"10.0.0.1-1995/7"\t2',
        '"a.example.org-1995/7"\t1',
    ]


def test_top_hosts_by_session_time(spark, log_file, output):
    traffic.top_hosts_by_session_time(spark, log_file, str(output))
    assert read_output_lines(output) == [
        '"1995"\t["a.example.org","10.00 minutes"]',
        '"1995"\t["10.0.0.1","5.00 minutes"]',
    ]


def test_monthly_active_weekdays(spark, log_file, output):
    traffic.monthly_active_weekdays(spark, log_file, str(output))
    assert sorted(read_output_lines(output / "weekday_visits")) == [
        "1995 7 10.0.0.1\t7",
        "1995 7 a.example.org\t7",
    ]
    assert sorted(read_output_lines(output / "active_weekdays/month=7")) == [
        "10.0.0.1-1995\\6\t1",
        "a.example.org-1995\\6\t1",
    ]


def test_monthly_session_time_ranking(spark, log_file, output):
    traffic.monthly_session_time_ranking(spark, log_file, str(output))
    assert read_output_lines(output / "ranking") == [
        "1\ta.example.org 7 10.0",
        "2\t10.0.0.1 7 0.0",
    ]
    assert read_output_lines(output / "leaders") == [
        "a.example.org 7 10.0,10.0.0.1 7 0.0"
    ]
    traffic.rank_session_totals(
        spark, str(output / "session_totals"), str(output), leaders=1
    )
    assert read_output_lines(output / "leaders") == ["a.example.org 7 10.0"]


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize("combined", [False, True])
def test_stock_report(spark, tmp_path, output, infer_types, combined):
    invalid_lines = [
        "2020-01-06,1,NaN,1,NaN,5",
        '2020-01-07,1,99,1,1,"1,200"',
        "2020-01-08,1,99",
        "2020-01-09,1,99,,,,",
    ]
    lines = [*PRICE_FILE, PRICE_FILE[0], "n/a", *invalid_lines]
    if combined:
        lines = [
            f"{'Symbol' if line == PRICE_FILE[0] else 'ACME'},{line}" for line in lines
        ]
    path = write_text(tmp_path / ("all.csv" if combined else "ACME-1.csv"), lines)
    [summary] = prices.stock_report(
        spark, path, str(output), infer_types, combined
    ).collect()
    assert summary[:-1] == ("ACME", 4, date(2019, 12, 31), 62.0, 59.5, 0, 300, 2)
    assert_same_rows(spark.sql(SHARE_SUMMARY_SQL), [summary])
    assert set(
        collect_column(spark.read.parquet(str(output / "high_volume_ratio")), "hv")
    ) == {0.6, 0.31, None, 58 / 300}
    assert_same_rows(
        spark.read.parquet(str(output / "yearly_max_high")),
        [("ACME", 2019, 62.0), ("ACME", 2020, 62.0)],
    )


def test_graph_report(spark, graph_files, output):
    assert graph.graph_report(spark, *graph_files, str(output)).collect() == [
        (7, 7, 4, 2, "2", 3, 3)
    ]
    expected = {
        "components": [
            (vertex, f"v{vertex}", component)
            for vertex, component in zip(VERTICES, "1114447")
        ],
        "degrees": [
            ("1", 0, 2),
            ("2", 4, 1),
            ("3", 0, 1),
            ("4", 0, 1),
            ("5", 2, 1),
            ("6", 0, 1),
            ("9", 1, 0),
        ],
        "top_in_degree": [(1, "2", 4), (2, "5", 2), (3, "9", 1)],
        "top_vertices": [("2", "v2"), ("5", "v5")],
        "component_listing": [
            (rank, v, f"v{v}", c)
            for rank, (v, c) in enumerate(zip("7456123", "7444111"), start=1)
        ],
        "first_edges": [(rank, *edge) for rank, edge in enumerate(EDGES, start=1)],
    }
    for name, rows in expected.items():
        assert_same_rows(spark.read.parquet(str(output / name)), rows)


def test_log_ingest_is_idempotent(spark, log_file, output):
    for _ in range(2):
        result = ingest.ingest_access_log(spark, log_file, str(output))
    assert sorted(collect_column(result.accepted(), "line_id")) == list(range(1, 9))
    assert_same_rows(
        result.quarantined(), [(9, "bad_time", LOG[8]), (10, "bad_shape", LOG[9])]
    )
    assert (
        spark.read.parquet(
            str(output / "requests/outcome=accepted/year=1995/month=7")
        ).count()
        == 8
    )


def test_price_ingest_is_idempotent(spark, tmp_path, output):
    path = write_text(tmp_path / "ACME.csv", [*PRICE_FILE, "n/a"])
    for _ in range(2):
        result = ingest.ingest_prices(spark, path, str(output))
    assert_same_rows(
        result.accepted().select("symbol", "volume"),
        [("ACME", volume) for volume in (0, 100, 200, 300)],
    )
    assert result.quarantined().collect() == [(6, "ACME.csv", "n/a")]


def test_graph_ingest_is_idempotent(spark, graph_files, output):
    for _ in range(2):
        vertices, edges = ingest.ingest_graph(spark, *graph_files, str(output))
    assert vertices.accepted().count() == 8
    assert_same_rows(edges.accepted().select("src", "dst"), EDGES)
    assert collect_column(vertices.quarantined(), "line") + collect_column(
        edges.quarantined(), "line"
    ) == ["no tab", "7\t"]


def test_cli_passes_options_to_job(log_file, output, capsys):
    cli.main(
        [
            "top_hosts_by_session_time",
            log_file,
            str(output),
            "--k",
            "1",
            "--tail",
            "keep",
        ]
    )
    assert read_output_lines(output) == ['"1995"\t["a.example.org","50.00 minutes"]']
    assert "50.00 minutes" in capsys.readouterr().out


def test_cli_runs_query(spark, small_data, output):
    cli.main(["query", "status_histogram", small_data, "--output", str(output)])
    assert_matches_sql(
        spark.read.parquet(str(output / "status_histogram")),
        small_data,
        duckdb_sql("status_histogram"),
    )
    with pytest.raises(SystemExit, match="no query 'nonsense'"):
        cli.main(["query", "nonsense", small_data])


def test_cli_loads_each_batch_once(spark, tmp_path, output):
    for batch_id in ("monday", "tuesday", "monday"):
        cli.main(
            [
                "load",
                "word_counts",
                write_text(tmp_path / f"{batch_id}.txt", ["A a b"]),
                str(output),
                batch_id,
            ]
        )
    assert_same_rows(
        IncrementalTable(spark, str(output)).read(), [("a", 4, 2), ("b", 2, 2)]
    )


def test_cli_streams_each_file_once(spark, tmp_path, output):
    for name in ("first", "second"):
        write_text(tmp_path / "inbox" / name, [f"{name}\thub"])
        cli.main(["stream", "degrees", str(tmp_path / "inbox"), str(output)])
    assert_same_rows(
        read_degrees(spark, str(output)),
        [("first", 0, 1), ("second", 0, 1), ("hub", 2, 0)],
    )


def test_jobs_do_not_snapshot_raw_text_or_retain_large_snapshots(
    spark, tmp_path, output, written_snapshots
):
    path = write_text(
        tmp_path / "input.txt", [f"{LOG[0]} {i % 10} {i // 10}" for i in range(500)]
    )
    corpus.corpus_report(spark, path, str(output))
    ingest.ingest_access_log(spark, path, str(output))
    assert not any("line" in snapshot.rows.columns for snapshot in written_snapshots)
    large_snapshot_files = [
        file
        for snapshot in written_snapshots
        if snapshot.count >= 500
        for file in snapshot.rows.inputFiles()
    ]
    assert large_snapshot_files and not any(
        HadoopPath(spark, file).exists() for file in large_snapshot_files
    )


def test_count_bigrams_sorts_by_ascending_frequency(spark, tmp_path, output):
    counts_df = corpus.count_bigrams(
        spark, write_text(tmp_path / "text.txt", ["a b a b", "c d"]), str(output)
    )
    assert counts_df.collect() == [("b|a", 1), ("c|d", 1), ("a|b", 2)]


def test_query_prices_runs_custom_sql(spark, tmp_path):
    path = write_text(tmp_path / "ACME.csv", PRICE_FILE)
    result_df = prices.query_prices(
        spark, path, "SELECT symbol, sum(volume) FROM stock_records GROUP BY symbol"
    )
    assert result_df.collect() == [("ACME", 600)]


@pytest.mark.parametrize("in_parts", [False, True])
def test_find_phrase_matches_across_lines_but_not_documents(
    spark, tmp_path, output, in_parts
):
    write_text(tmp_path / "books/one/text", ["To be, or not to", "", "BE be"])
    write_text(tmp_path / "books/two +%/text", ["be to"])
    corpus.corpus_index(spark, str(tmp_path / "books"), str(output), in_parts)
    doc_one, doc_two = (
        name if in_parts else f"file:{tmp_path}/books/{name}/text"
        for name in ("one", "two +%")
    )
    matches_by_phrase = {
        "to be!": [(doc_one, 1), (doc_one, 5)],
        "be be": [(doc_one, 6)],
        "TO": [(doc_one, 1), (doc_one, 5), (doc_two, 2)],
        "?": [],
    }
    for phrase, expected in matches_by_phrase.items():
        assert_same_rows(corpus.find_phrase(spark, str(output), phrase), expected)


def test_combined_files_are_indexed_by_per_line_document_id(spark, tmp_path, output):
    write_text(
        tmp_path / "books/1",
        ["one\tTo be,\tor not to", "two%09+%25\tbe to", "one\t", ""],
    )
    write_text(tmp_path / "books/2", ["one", "one\tBE be"])
    corpus.corpus_index(spark, str(tmp_path / "books"), str(output), combined=True)
    matches_by_phrase = {
        "to be": [("one", 1), ("one", 5)],
        "be to": [("two\t+%", 1)],
        "one": [],
    }
    for phrase, expected in matches_by_phrase.items():
        assert_same_rows(corpus.find_phrase(spark, str(output), phrase), expected)


def test_daily_series_forward_fills_trading_days_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    days = [date(2020, 1, day) for day in (2, 3, 6, 7)]
    valid_rows = [
        ("A", 0, 5.0, 10),
        ("A", 0, 6.0, None),
        ("A", 0, 6.0, 1),
        ("A", 3, 7.0, None),
        ("B", 1, 2.0, 3),
    ]
    invalid_rows = [
        ("B", 2, 10.0, 1),
        ("B", 2, 0.5, 1),
        ("C", 2, 0.0, 1),
        ("C", 2, None, 1),
    ]
    rows = [
        (symbol, days[day], None, 9.0, 1.0, close, volume)
        for symbol, day, close, volume in valid_rows + invalid_rows
    ]
    path = table_path(write_tables(tmp_path, stock_prices=rows), "stock_prices")
    for _ in range(2):
        series_df = prices.stock_daily_series(spark, path, str(output))
    assert sorted(series_df.collect()) == [
        ("A", days[0], 6.0, 1, days[0], False),
        ("A", days[1], 6.0, None, days[0], True),
        ("A", days[3], 7.0, None, days[3], False),
        ("B", days[1], 2.0, 3, days[1], False),
    ]
    quarantine_reasons = sorted(
        collect_column(spark.read.parquet(str(output / "quarantine")), "problem")
    )
    assert quarantine_reasons == [
        "close_above_high",
        "close_below_low",
        "close_not_positive",
        "no_close",
    ]
