"""Upsert batches of CSV files into a daily price table, adding new dates and correcting existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, max_by, struct

from tallymill.incremental.table import IncrementalTable, partition_by_period
from tallymill.operators.skew import estimate_hot_keys, salted_join
from tallymill.sources.prices import RECORD_COLUMNS, parse_price_records

_DAILY_PRICE_KEY = ["symbol", "trade_date"]


def seed_prices(prices: DataFrame, path: str) -> IncrementalTable:
    """Initialize the table from existing prices, setting ``origin`` to ``stored``. The input is not modified."""
    table = _open_price_table(prices, path)
    table.append("seed", prices.withColumn("origin", lit("stored")))
    return table


def load_prices(lines: DataFrame, path: str, delivery: str) -> IncrementalTable:
    """Upsert a batch of price lines into the table, rewriting only the affected year partitions.

    For each symbol and trade date, the valid record with the highest ``line_id`` is kept in full, including nulls, and
    replaces all existing rows for that key. Its ``origin`` is ``updated`` if the key was in the seed data and
    ``inserted`` otherwise.
    """
    value_struct = struct(
        *[column for column in RECORD_COLUMNS if column not in _DAILY_PRICE_KEY]
    )
    latest = (
        parse_price_records(lines)
        .groupBy(_DAILY_PRICE_KEY)
        .agg(max_by(value_struct, "line_id").alias("latest"))
    )
    table = _open_price_table(lines, path)
    table.upsert(
        delivery,
        latest.select(*_DAILY_PRICE_KEY, "latest.*", lit("inserted").alias("origin")),
        _upsert_daily_prices,
    )
    return table


def _open_price_table(df: DataFrame, path: str) -> IncrementalTable:
    return IncrementalTable(
        df.sparkSession, path, partition_by_period("trade_date", "yyyy")
    )


def _upsert_daily_prices(stored: DataFrame, records: DataFrame) -> DataFrame:
    unchanged = salted_join(
        stored,
        records.select(_DAILY_PRICE_KEY),
        _DAILY_PRICE_KEY,
        estimate_hot_keys(stored, _DAILY_PRICE_KEY),
        "left_anti",
    )
    seeded_keys = (
        stored.where("origin <> 'inserted'")
        .select(*_DAILY_PRICE_KEY, lit("updated").alias("fate"))
        .distinct()
    )
    upserts = records.join(seeded_keys, _DAILY_PRICE_KEY, "left").withColumn(
        "origin", coalesce("fate", "origin")
    )
    return unchanged.unionByName(upserts.drop("fate"))
