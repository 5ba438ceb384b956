"""Queries over daily stock prices."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.checkpoints import scratch_path
from tallymill.incremental.prices import load_prices, seed_prices
from tallymill.jobs import prices as jobs
from tallymill.jobs.ingest import ingest_prices
from tallymill.models import volume
from tallymill.operators import prices as series
from tallymill.operators import tabular
from tallymill.plans.inputs import PRICE_RECORDS_CTE, read_stored_prices
from tallymill.sources.prices import FIELDS, HEADER, RECORD_COLUMNS
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.runner import replay
from tallymill.streaming.totals import read_latest_prices, start_latest_prices

_CORRELATION = """
CASE WHEN count(DISTINCT high_price) FILTER (volume IS NOT NULL) > 1
      AND count(DISTINCT volume) FILTER (high_price IS NOT NULL) > 1 THEN corr(high_price, volume) END
"""
_MEASURES = f"""
avg(close_price) AS mean_close, min(volume) AS min_volume, max(volume) AS max_volume,
count(*) FILTER (close_price < 60) AS n_below_60, {_CORRELATION} AS high_volume_corr
"""
_CLOSES = """
closes AS (
    SELECT symbol, trade_date, max(close_price) AS close_price FROM stock_prices
    WHERE trade_date IS NOT NULL AND close_price > 0 GROUP BY ALL
)
"""


def stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end price job on the incoming CSV files and return one summary row per symbol."""
    return jobs.stock_report(
        spark,
        table_path(data_dir, "stock_csv_lines"),
        scratch_path(spark, "stock_report"),
    )


STOCK_REPORT_SQL = f"""
WITH {PRICE_RECORDS_CTE}
SELECT symbol, count(*) AS n_records,
       first(trade_date ORDER BY high_price DESC, trade_date) FILTER (high_price IS NOT NULL) AS peak_date,
       max(high_price) AS peak_high, {_MEASURES}
FROM records GROUP BY symbol
"""


def stock_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price ingest job and return the stored record for each non-header line."""
    ingested = ingest_prices(
        spark,
        table_path(data_dir, "stock_csv_lines"),
        scratch_path(spark, "price_ingest"),
    )
    return ingested.all_lines().select("line_id", "symbol", "is_valid", *RECORD_COLUMNS)


STOCK_CSV_INGEST_SQL = f"""
WITH {PRICE_RECORDS_CTE}
SELECT line_id, symbol, trade_date IS NOT NULL AS is_valid, {", ".join(RECORD_COLUMNS)}
FROM stock_csv_lines LEFT JOIN records USING (line_id, symbol) WHERE line <> '{HEADER}'
"""


def stock_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming CSV files into a copy of the stored prices and return each row with its origin."""
    target_path = scratch_path(spark, "prices")
    seed_prices(read_stored_prices(spark, data_dir), target_path)
    return load_prices(
        read_table(spark, data_dir, "stock_csv_lines"), target_path, "delivered files"
    ).read()


STOCK_PRICES_UPSERT_SQL = f"""
WITH {PRICE_RECORDS_CTE},
winners AS (
    SELECT * EXCLUDE (line_id) FROM records QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, trade_date)
)
SELECT *, 'stored' AS origin FROM stock_prices ANTI JOIN winners USING (symbol, trade_date)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN stock_prices USING (symbol, trade_date)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stock_prices USING (symbol, trade_date)
"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incoming CSV files through the price stream and return the stored row for each symbol."""
    output_path = scratch_path(spark, "price_stream")
    replay(
        read_table(spark, data_dir, "stock_csv_lines"),
        start_latest_prices,
        output_path,
        "line_id",
    )
    return read_latest_prices(spark, output_path)


STREAM_LATEST_PRICES_SQL = f"""
WITH {PRICE_RECORDS_CTE}
SELECT symbol, trade_date, close_price, volume, max(high_price) OVER (PARTITION BY symbol) AS peak_high,
       count(*) OVER (PARTITION BY symbol) AS n_records
FROM records QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, line_id DESC) = 1
"""


def prices_by_header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices with columns renamed to match the CSV header."""
    columns_by_header = {header: column for header, (column, _) in FIELDS.items()}
    return tabular.select_columns(
        read_stored_prices(spark, data_dir), "symbol", **columns_by_header
    )


PRICES_BY_HEADER_NAME_SQL = """
SELECT symbol, trade_date AS "Date", open_price AS "Open", high_price AS "High", low_price AS "Low",
       close_price AS "Close", volume AS "Volume"
FROM stock_prices
"""


def high_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of high price to volume for each row."""
    return series.high_volume_ratio(read_stored_prices(spark, data_dir))


HIGH_VOLUME_RATIO_SQL = """
SELECT symbol, trade_date, high_price, volume, high_price / nullif(volume, 0) AS hv FROM stock_prices
"""


def low_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a closing price below 60."""
    return tabular.rows_below(
        read_stored_prices(spark, data_dir), "close_price", series.LOW_CLOSE_THRESHOLD
    )


LOW_CLOSES_SQL = "SELECT * FROM stock_prices WHERE close_price < 60"


def low_close_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a closing price below 60."""
    return tabular.count_below(
        read_stored_prices(spark, data_dir), "close_price", series.LOW_CLOSE_THRESHOLD
    )


LOW_CLOSE_COUNT_SQL = f"SELECT count(*) AS n FROM ({LOW_CLOSES_SQL})"


def mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean closing price across all rows."""
    return tabular.column_mean(read_stored_prices(spark, data_dir), "close_price")


MEAN_CLOSE_SQL = "SELECT avg(close_price) AS mean FROM stock_prices"


def volume_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum volume."""
    return tabular.column_range(read_stored_prices(spark, data_dir), "volume")


VOLUME_RANGE_SQL = (
    "SELECT min(volume) AS min_value, max(volume) AS max_value FROM stock_prices"
)


def high_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation between high price and volume across all rows."""
    return tabular.pearson(read_stored_prices(spark, data_dir), "high_price", "volume")


HIGH_VOLUME_CORRELATION_SQL = f"SELECT {_CORRELATION} AS r FROM stock_prices"


def highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest price with its trade date and symbol."""
    return tabular.peak_row(
        read_stored_prices(spark, data_dir), "high_price", ["trade_date", "symbol"]
    )


HIGHEST_PRICE_SQL = """
SELECT trade_date, symbol, high_price FROM stock_prices WHERE high_price IS NOT NULL
ORDER BY high_price DESC, trade_date NULLS LAST, symbol LIMIT 1
"""


def stock_sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary price statistics across all symbols using Spark SQL."""
    return series.summarize_prices_with_sql(read_stored_prices(spark, data_dir))


STOCK_SQL_ANSWERS_SQL = f"""
WITH peak AS ({HIGHEST_PRICE_SQL})
SELECT (SELECT symbol FROM peak) AS peak_symbol, (SELECT trade_date FROM peak) AS peak_date,
       max(high_price) AS peak_high, {_MEASURES}
FROM stock_prices
"""


def yearly_market_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest price per year across all symbols."""
    return tabular.yearly_max(
        read_stored_prices(spark, data_dir), "trade_date", "high_price"
    )


YEARLY_MARKET_HIGH_SQL = """
SELECT year(trade_date)::INT AS year, max(high_price) AS max_value FROM stock_prices GROUP BY year
"""


def market_high_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`yearly_market_high` using Spark SQL."""
    return tabular.run_sql(
        spark, YEARLY_MARKET_HIGH_SQL, stock_prices=read_stored_prices(spark, data_dir)
    )


MARKET_HIGH_BY_QUERY_SQL = YEARLY_MARKET_HIGH_SQL


def yearly_max_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest price per symbol and year."""
    return series.yearly_max_high(read_stored_prices(spark, data_dir))


YEARLY_MAX_HIGH_SQL = """
SELECT symbol, year(trade_date)::INT AS year, max(high_price) AS max_high FROM stock_prices GROUP BY ALL
"""


def monthly_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per symbol and month."""
    return series.monthly_price_statistics(read_stored_prices(spark, data_dir))


MONTHLY_PRICE_STATISTICS_SQL = """
SELECT symbol, year(trade_date)::INT AS year, month(trade_date)::INT AS month, count(DISTINCT trade_date) AS n_days,
       max(high_price) AS max_high, min(low_price) AS min_low, avg(close_price) AS mean_close,
       sum(volume)::BIGINT AS total_volume,
       first(close_price ORDER BY trade_date DESC, close_price DESC) FILTER (close_price IS NOT NULL) AS last_close,
       count(*) FILTER (close_price < 60) AS n_below_60
FROM stock_prices WHERE trade_date IS NOT NULL GROUP BY ALL
"""


def low_close_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive trading days on which a symbol closed below 60."""
    return series.low_close_spells(read_stored_prices(spark, data_dir))


LOW_CLOSE_SPELLS_SQL = f"""
WITH {_CLOSES},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
              - row_number() OVER (PARTITION BY symbol, close_price < 60 ORDER BY trade_date) AS run
    FROM closes
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
       min(close_price) AS min_close
FROM runs WHERE close_price < 60 GROUP BY symbol, run
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return, moving average close and drawdown from its running peak."""
    return series.daily_returns(read_stored_prices(spark, data_dir))


DAILY_RETURNS_SQL = f"""
WITH {_CLOSES}
SELECT *, close_price / lag(close_price) OVER history - 1 AS daily_return,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS mean_close_20,
       close_price / max(close_price) OVER history - 1 AS drawdown
FROM closes
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date),
       recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
"""


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each symbol's daily returns against the market average."""
    return series.market_correlation(read_stored_prices(spark, data_dir))


MARKET_CORRELATION_SQL = f"""
SELECT symbol, count(*) AS n_days,
       CASE WHEN count(DISTINCT own) > 1 AND count(DISTINCT market) > 1 THEN corr(own, market) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN covar_pop(own, market) / var_pop(market) END AS beta
FROM (
    SELECT symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM ({DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL
)
GROUP BY symbol
"""


def next_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted log volume for each trading day in the latest year."""
    return volume.next_volume_model(read_stored_prices(spark, data_dir))


def stock_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price cleaning job and return a closing price per symbol and trading day, forward-filling gaps."""
    return jobs.stock_daily_series(
        spark, table_path(data_dir, "stock_prices"), scratch_path(spark, "daily_series")
    )


STOCK_DAILY_SERIES_SQL = """
WITH quotes AS (
    SELECT symbol, trade_date AS quoted_on, close_price, volume FROM stock_prices
    WHERE trade_date IS NOT NULL AND close_price > 0
      AND close_price BETWEEN coalesce(low_price, close_price) AND coalesce(high_price, close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY close_price DESC, volume DESC NULLS LAST) = 1
),
lasting AS (
    SELECT *, lead(quoted_on, 1, quoted_on + 1) OVER (PARTITION BY symbol ORDER BY quoted_on) AS replaced_on FROM quotes
)
SELECT symbol, trade_date, close_price, if(quoted_on = trade_date, volume, NULL) AS volume, quoted_on,
       quoted_on < trade_date AS is_filled
FROM lasting JOIN (SELECT DISTINCT quoted_on AS trade_date FROM quotes)
  ON trade_date >= quoted_on AND trade_date < replaced_on
"""


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation job and return the rows that differ between the incoming CSV files and stored prices."""
    table_paths = [
        table_path(data_dir, name) for name in ("stock_prices", "stock_csv_lines")
    ]
    return jobs.stock_reconciliation(
        spark, *table_paths, scratch_path(spark, "reconciliation")
    )


STOCK_RECONCILIATION_SQL = f"""
WITH {PRICE_RECORDS_CTE},
counted AS (
    SELECT * EXCLUDE (is_stored),
           count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered
    FROM (SELECT *, true AS is_stored FROM stock_prices UNION ALL SELECT * EXCLUDE (line_id), false FROM records)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(n_stored) OVER same_day = 0 THEN 'new_day'
               WHEN sum(n_delivered) OVER same_day = 0 THEN 'not_delivered' ELSE 'changed' END AS kind
FROM counted WINDOW same_day AS (PARTITION BY symbol, trade_date) QUALIFY n_stored <> n_delivered
"""


def high_volume_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spearman and Kendall correlations between high price and volume, per symbol and overall."""
    return series.high_volume_rank_correlation(read_stored_prices(spark, data_dir))


HIGH_VOLUME_RANK_CORRELATION_SQL = """
WITH points AS (
    SELECT unnest([symbol, NULL]) AS symbol, high_price AS x, volume AS y FROM stock_prices
    WHERE high_price IS NOT NULL AND volume IS NOT NULL
),
ranked AS (
    SELECT symbol,
           rank() OVER (PARTITION BY symbol ORDER BY x) + (count(*) OVER (PARTITION BY symbol, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY symbol ORDER BY y) + (count(*) OVER (PARTITION BY symbol, y) - 1) / 2 AS y_rank
    FROM points UNION ALL SELECT NULL, NULL, NULL
),
by_ranks AS (
    SELECT symbol, count(x_rank) AS n_rows,
           if(count(DISTINCT x_rank) > 1 AND count(DISTINCT y_rank) > 1, corr(x_rank, y_rank), NULL) AS spearman
    FROM ranked GROUP BY symbol
),
by_pairs AS (
    SELECT one.symbol, sum(sign(one.x - other.x) * sign(one.y - other.y))
           / nullif(sqrt(count(*) FILTER (one.x <> other.x)) * sqrt(count(*) FILTER (one.y <> other.y)), 0) AS kendall
    FROM points one JOIN points other ON one.symbol IS NOT DISTINCT FROM other.symbol GROUP BY one.symbol
)
SELECT by_ranks.*, kendall FROM by_ranks LEFT JOIN by_pairs ON by_ranks.symbol IS NOT DISTINCT FROM by_pairs.symbol
"""


def unbeaten_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's skyline (Pareto-optimal) days by close and volume, flagging those on the global skyline."""
    return series.skyline_trading_days(read_stored_prices(spark, data_dir))


_RIVALS = """
FROM quotes rival
WHERE rival.close_price >= own.close_price AND rival.volume >= own.volume
  AND (rival.close_price > own.close_price OR rival.volume > own.volume)
"""
UNBEATEN_TRADING_DAYS_SQL = f"""
WITH quotes AS (
    SELECT DISTINCT symbol, trade_date, close_price, volume FROM stock_prices
    WHERE trade_date IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
)
SELECT *, NOT EXISTS ({_RIVALS}) AS is_unbeaten_overall
FROM quotes own WHERE NOT EXISTS ({_RIVALS} AND rival.symbol = own.symbol)
"""
