import gzip
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallymill.functions.labels import to_json_array, format_minutes
from tallymill.sources import sinks
from tallymill.sources.graph import read_edges, read_vertices
from tallymill.sources.text import (
    read_key_values,
    read_lines,
    read_numbered_lines,
    repartition_small_scan,
)
from tests.builders import (
    collect_column,
    make_df,
    make_lines_df,
    read_output_lines,
    write_text,
)
from tests.comparison import assert_same_rows


def test_lines_are_numbered_by_path_and_offset_across_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.openCostInBytes", 10)
    files = {
        "a.txt": ["same", "", "same"],
        "b.txt": [f"é line {i}" for i in range(200)],
        "c +%é": ["end"],
    }
    for name, lines in files.items():
        write_text(tmp_path / name, lines)
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert_same_rows(
        read_numbered_lines(spark, str(tmp_path)),
        [(n, *row) for n, row in enumerate(ordered_lines, start=1)],
    )


def test_read_lines_handles_gzip_and_crlf(spark, tmp_path):
    (tmp_path / "log.gz").write_bytes(gzip.compress(b"one\r\n\r\ntwo"))
    assert sorted(collect_column(read_lines(spark, f"{tmp_path}/*.gz"), "line")) == [
        "",
        "one",
        "two",
    ]


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_graph_readers_preserve_whitespace_and_quotes(spark, tmp_path):
    path = write_text(
        tmp_path / "pairs.txt",
        ["07\told", '"7\t"quoted\\ ', "07\t", "", "a\tb\tc", "\tx"],
    )
    assert_same_rows(read_vertices(spark, path), [("07", ""), ('"7', '"quoted\\ ')])
    assert_same_rows(read_edges(spark, path), [("07", "old"), ('"7', '"quoted\\ ')])


def test_rerun_replaces_previous_output(tmp_path):
    for counts in ([("old", 1)], [("é%s", 3_000_000_000)]):
        sinks.write_word_counts(
            make_df(counts, "word string, n long"), str(tmp_path / "counts")
        )
    assert read_output_lines(tmp_path / "counts") == ["(é%s, 3000000000)"]
    assert read_output_lines(tmp_path / "_superseded") == ["(old, 1)"]


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    sinks.write_lines(make_lines_df(["good"]), str(tmp_path / "text"))
    with pytest.raises(PySparkException, match="broken"):
        sinks.write_lines(
            spark.range(1), str(tmp_path / "text"), raise_error("broken").cast("string")
        )
    assert read_output_lines(tmp_path / "text") == ["good"]


def test_directory_with_unrelated_files_is_not_overwritten(tmp_path):
    write_text(tmp_path / "precious" / "notes.txt", ["keep me"])
    for _ in range(2):
        with pytest.raises(FileExistsError):
            sinks.write_lines(make_lines_df(["x"]), str(tmp_path / "precious"))
    assert (tmp_path / "precious" / "notes.txt").read_text() == "keep me\n"


def test_append_lines_preserves_order(spark, as_if_large, tmp_path):
    lines = [str(i) if i % 5 else "" for i in range(60)]
    for _ in range(2):
        sinks.append_lines(
            make_lines_df(lines).repartition(5),
            str(tmp_path / "text"),
            order_by=["line_id"],
        )
    assert read_output_lines(tmp_path / "text") == lines * 2
    assert sorted(
        collect_column(read_lines(spark, str(tmp_path / "text")), "line")
    ) == sorted(lines * 2)


def test_key_values_round_trip(spark, tmp_path):
    pairs = [("a#b", "with\ttab"), ("", ""), ('"é', None)]
    sinks.write_key_values(
        make_df(pairs, "k string, v string"), str(tmp_path / "pairs"), "k", "v"
    )
    assert_same_rows(
        read_key_values(spark, str(tmp_path / "pairs")),
        [(key, value or "") for key, value in pairs],
    )


def test_json_pairs_round_trip(tmp_path):
    pairs = [('"quoted"\t\\', 1), ("[𝒳]", 2), (None, 3)]
    sinks.write_json_pairs(
        make_df(pairs, "k string, n long"),
        str(tmp_path / "json"),
        "k",
        to_json_array("k", "n"),
    )
    actual = [
        tuple(map(json.loads, line.split("\t")))
        for line in read_output_lines(tmp_path / "json")
    ]
    assert_same_rows(actual, [(key, [key, n]) for key, n in pairs])


def test_write_by_month_partitions_by_month_only(tmp_path):
    df = make_df([(2021, 7), (2022, 7), (2022, 12)], "year int, month int")
    sinks.write_by_month(df, str(tmp_path / "months"), "year", "month")
    assert sorted(read_output_lines(tmp_path / "months" / "month=7")) == [
        "2021\t7",
        "2022\t7",
    ]
    assert read_output_lines(tmp_path / "months" / "month=12") == ["2022\t12"]


def test_format_minutes_uses_two_decimals_and_no_thousands_separator(spark):
    assert spark.range(1).select(
        format_minutes(lit(1012.5)), format_minutes("id")
    ).first() == (
        "1012.50 minutes",
        "0.00 minutes",
    )
