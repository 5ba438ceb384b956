from datetime import date

import pytest

from tallymill.operators import prices, tabular
from tallymill.sources.prices import (
    RECORD_COLUMNS,
    parse_price_lines,
    read_combined_price_lines,
    read_csv,
    read_prices_by_header,
)
from tallymill.sources.tables import read_table
from tests.builders import collect_column, make_df, make_lines_df, write_text
from tests.comparison import assert_same_rows
from tests.examples import PRICE_FILE

# Maps each SQL query to the equivalent DataFrame operator.
SQL_EQUIVALENTS = {
    "SELECT Date, High FROM quotes ORDER BY High DESC, Date LIMIT 1": tabular.peak_row,
    "SELECT avg(Close) FROM quotes": tabular.column_mean,
    "SELECT min(Volume), max(Volume) FROM quotes": tabular.column_range,
    "SELECT count_if(Close < 60) FROM quotes": tabular.count_below,
    "SELECT corr(High, Volume) FROM quotes": tabular.pearson,
    "SELECT year(Date), max(High) FROM quotes GROUP BY ALL": tabular.yearly_max,
}


@pytest.fixture
def quotes(spark, tmp_path):
    return read_csv(spark, write_text(tmp_path / "ACME.csv", PRICE_FILE))


def test_types_are_inferred_only_without_a_schema(spark, tmp_path, quotes):
    assert [dtype for _, dtype in quotes.select("Date", "High", "Volume").dtypes] == [
        "date",
        "double",
        "int",
    ]
    schema = (
        "Date string, Open float, High float, Low float, Close float, Volume bigint"
    )
    assert read_csv(spark, str(tmp_path), schema).select("Date", "Volume").first() == (
        "2019-12-30",
        100,
    )


def test_operators_match_hand_computed_values(quotes):
    assert collect_column(tabular.with_ratio(quotes), "HV") == [
        0.6,
        0.31,
        None,
        58 / 300,
    ]
    assert tabular.peak_row(quotes).collect() == [(date(2019, 12, 31), 62.0)]
    assert tabular.column_mean(quotes).first().mean == 59.5
    assert tabular.column_range(quotes).first() == (0, 300)
    assert tabular.count_below(quotes).first().n == 2
    assert tabular.pearson(quotes).first().r == pytest.approx(-0.674200, abs=1e-6)
    assert tabular.select_columns(quotes, "Date", peak="High").columns == [
        "Date",
        "peak",
    ]


@pytest.mark.parametrize("sql", SQL_EQUIVALENTS)
def test_operators_match_spark_sql(spark, quotes, sql):
    assert_same_rows(
        tabular.run_sql(spark, sql, quotes=quotes), SQL_EQUIVALENTS[sql](quotes)
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_price_summaries_match_spark_sql(spark, request, data):
    prices_df = read_table(spark, request.getfixturevalue(data), "stock_prices")
    sql_summary_df = prices.summarize_prices_with_sql(prices_df)
    api_summary_df = prices.summarize_prices(prices_df)
    assert sql_summary_df.dtypes == api_summary_df.dtypes
    assert_same_rows(sql_summary_df, api_summary_df)
    assert_same_rows(
        tabular.run_sql(spark, prices.SHARE_SUMMARY_SQL, stock_records=prices_df),
        prices.share_summary(prices_df),
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(1.0, 2)],
        [(0.1, volume) for volume in range(50)],
        [(1.0, 5), (2.0, 5), (None, 6)],
        [(None, None)],
    ],
)
def test_correlation_is_null_when_undefined(pairs):
    assert (
        tabular.pearson(make_df(pairs, "High double, Volume bigint").repartition(7))
        .first()
        .r
        is None
    )


def test_price_lines_are_strictly_validated():
    # The last four lines are synthetic and deliberately malformed.
    lines = [
        PRICE_FILE[0],
        '"2020-02-29",1,"2.5",,"",7',
        "2021-02-29,1,1,1,1,1",
        "2020-01-01,1,1,1,1,1.0",
        ",,,,,",
        "",
    ]
    parsed_df = parse_price_lines(make_lines_df(lines)).select(
        "is_valid", *RECORD_COLUMNS
    )
    assert parsed_df.collect() == [
        (True, date(2020, 2, 29), 1.0, 2.5, None, None, 7),
        *[(False, *[None] * 6)] * 4,
    ]


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    write_text(
        tmp_path / "A.csv",
        ["Date,Open,High,Low,Close,Volume", "2020-01-02,1,20,1,2,7000"],
    )
    write_text(
        tmp_path / "BRK-B-2.csv",
        ["Date,High,Close,Adj Close,Volume", "2020-01-02,20,2,1.5,7000", "sum,,,,21"],
    )
    write_text(
        tmp_path / "all.csv",
        [
            'Volume,"Symbol",High,Date,Trades,Note',
            '7000,"C,D",20,2020-01-02,3,"a ""b"""',
        ],
    )
    prices_df = read_prices_by_header(spark, str(tmp_path))
    assert prices_df.dtypes[7:] == [
        ("Adj Close", "double"),
        ("Note", "string"),
        ("Trades", "bigint"),
    ]
    assert sorted(prices_df.collect()) == [
        ("A", date(2020, 1, 2), 1.0, 20.0, 1.0, 2.0, 7000, None, None, None),
        ("BRK-B", date(2020, 1, 2), None, 20.0, None, 2.0, 7000, 1.5, None, None),
        ("C,D", date(2020, 1, 2), None, 20.0, None, None, 7000, None, 'a "b"', 3),
    ]


def test_headerless_file_adds_no_columns(spark, tmp_path):
    write_text(tmp_path / "A.csv", ["Date,High", "2020-01-02,20"])
    write_text(tmp_path / "B.csv", ["2020-01-02,21", "2020-01-03,22"])
    prices_df = read_prices_by_header(spark, str(tmp_path))
    assert prices_df.columns == ["symbol", *RECORD_COLUMNS] and collect_column(
        prices_df, "symbol"
    ) == ["A"]
    write_text(tmp_path / "C.csv", [",".join(["Date", *map(str, range(1000))])])
    with pytest.raises(ValueError, match="too many"):
        read_prices_by_header(spark, str(tmp_path))


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", ["High,Volume", "20,7000"])
    write_text(tmp_path / "b.csv", ["Volume,High", "7000,20"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_combined_file_reader_extracts_symbol_from_each_line(spark, tmp_path):
    path = write_text(
        tmp_path / "all.csv", ["A,1,2", '"B, ""b""",3', ",4", '"unclosed,5', ""]
    )
    expected = [
        ("A", "1,2"),
        ('B, "b"', "3"),
        ("", "4"),
        (None, '"unclosed,5'),
        (None, ""),
    ]
    assert_same_rows(read_combined_price_lines(spark, path), expected)


def test_low_close_streak_ends_only_when_close_reaches_threshold():
    closes = [
        (1, 59.0),
        (2, 0.0),
        (9, 50.0),
        (10, 59.0),
        (10, 60.0),
        (11, None),
        (12, 1.0),
    ]
    rows = [("A", date(2020, 1, day), close) for day, close in closes]
    streaks_df = prices.low_close_spells(
        make_df(rows, "symbol string, trade_date date, close_price double")
    ).drop("symbol")
    assert_same_rows(
        streaks_df,
        [
            (date(2020, 1, 1), date(2020, 1, 9), 2, 50.0),
            (*[date(2020, 1, 12)] * 2, 1, 1.0),
        ],
    )
