"""Streaming aggregations over text, stock prices and graph edges. Input lines may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.text import tokenize_words
from tallymill.incremental.counts import IncrementalCounts
from tallymill.incremental.table import IncrementalTable, make_upsert_merge
from tallymill.operators.graph.degrees import vertex_degrees
from tallymill.operators.words import split_words, word_counts
from tallymill.sources.graph import parse_edges
from tallymill.sources.prices import parse_price_records
from tallymill.streaming.runner import Trigger, start_foreach_batch, start_update_stream


def start_word_counts(
    lines: DataFrame, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain running case-insensitive word counts."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _get_word_count_table(batch_df.sparkSession, output).upsert(
            batch_name, word_counts(split_words(batch_df, tokenize_words))
        )

    return start_foreach_batch(lines.select("line"), output, process_batch, trigger)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current word counts as ``(word, n)``."""
    return _get_word_count_table(spark, output).read()


def start_degrees(
    lines: DataFrame, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the in-degree and out-degree of every vertex that appears in a valid edge."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _get_degree_table(batch_df.sparkSession, output).upsert(
            batch_name, vertex_degrees(parse_edges(batch_df))
        )

    return start_foreach_batch(lines.select("line"), output, process_batch, trigger)


def read_degrees(spark: SparkSession, output: str) -> DataFrame:
    """Read the current vertex degrees as ``(id, in_degree, out_degree)``."""
    return _get_degree_table(spark, output).read()


def start_latest_prices(
    lines: DataFrame, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the latest record, peak price and record count per symbol. Headers and invalid lines are skipped.

    The latest record is chosen by trade date and then by ``line_id``, so a correction to an earlier date
    does not overwrite a newer record.
    """
    latest_record = F.max(struct("trade_date", "line_id", "close_price", "volume"))
    latest_prices = (
        parse_price_records(lines)
        .groupBy("symbol")
        .agg(
            *[
                latest_record[field].alias(field)
                for field in ("trade_date", "close_price", "volume")
            ],
            F.max("high_price").alias("peak_high"),
            count("*").alias("n_records"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        IncrementalTable(batch_df.sparkSession, f"{output}/latest_prices").upsert(
            batch_name, batch_df, make_upsert_merge(["symbol"])
        )

    return start_update_stream(latest_prices, output, process_batch, trigger)


def read_latest_prices(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest prices as ``(symbol, trade_date, close_price, volume, peak_high, n_records)``."""
    return IncrementalTable(spark, f"{output}/latest_prices").read()


def _get_word_count_table(spark: SparkSession, output: str) -> IncrementalCounts:
    return IncrementalCounts(spark, f"{output}/word_counts", ["word"])


def _get_degree_table(spark: SparkSession, output: str) -> IncrementalCounts:
    return IncrementalCounts(spark, f"{output}/degrees", ["id"])
