"""Daily stock price statistics.

``prices`` has ``symbol, trade_date, open_price, high_price, low_price, close_price, volume``. All columns except
``symbol`` are nullable, and dates may be duplicated. Window functions run only over :func:`daily_closes`, where each
symbol's partition is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    lag,
    lead,
    min_by,
    month,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from tallymill.checkpoints import materialize
from tallymill.functions.aggregates import correlation, count_distinct_small, slope
from tallymill.operators.multisets import keyed_difference
from tallymill.operators.rank_correlation import rank_correlations
from tallymill.operators.ranking import with_rank
from tallymill.operators.skyline import mark_skyline, skyline
from tallymill.operators.tabular import (
    peak_row,
    run_sql,
    combine_single_rows,
    with_ratio,
    yearly_max,
)

LOW_CLOSE_THRESHOLD = 60
MOVING_MEAN_DAYS = 20

_SERIES_AGGREGATES_SQL = f"""
    avg(close_price) AS mean_close,
    min(volume) AS min_volume,
    max(volume) AS max_volume,
    count_if(close_price < {LOW_CLOSE_THRESHOLD}) AS n_below_60,
    CASE WHEN min(high_price) FILTER (WHERE volume IS NOT NULL) < max(high_price) FILTER (WHERE volume IS NOT NULL)
          AND min(volume) FILTER (WHERE high_price IS NOT NULL) < max(volume) FILTER (WHERE high_price IS NOT NULL)
         THEN try_divide(regr_sxy(volume, high_price),
                         sqrt(regr_sxx(volume, high_price) * regr_syy(volume, high_price)))
    END AS high_volume_corr
"""

# Spark SQL equivalent of summarize_prices, over a table named stock.
PRICE_SUMMARY_SQL = f"""
WITH peak AS (
    SELECT struct(symbol AS peak_symbol, trade_date AS peak_date, high_price AS peak_high) FROM stock
    WHERE high_price IS NOT NULL ORDER BY high_price DESC, trade_date NULLS LAST, symbol LIMIT 1
),
answers AS (SELECT (SELECT * FROM peak) AS peak, {_SERIES_AGGREGATES_SQL} FROM stock)
SELECT peak.*, * EXCEPT (peak) FROM answers
"""

# Spark SQL equivalent of share_summary, over a table named stock_records.
SHARE_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS n_records,
    min_by(trade_date, struct(-high_price, trade_date IS NULL, trade_date))
        FILTER (WHERE high_price IS NOT NULL) AS peak_date,
    max(high_price) AS peak_high, {_SERIES_AGGREGATES_SQL}
FROM stock_records GROUP BY symbol
"""


def high_volume_ratio(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, high_price, volume, hv)``. ``hv`` is high / volume, or null for zero volume."""
    return with_ratio(
        prices.select("symbol", "trade_date", "high_price", "volume"),
        "high_price",
        "volume",
        "hv",
    )


def yearly_max_high(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, year, max_high)``. A symbol's rows with a null date are grouped under a null year."""
    highs = yearly_max(prices, "trade_date", "high_price", by=["symbol"])
    return highs.withColumnRenamed("max_value", "max_high")


def summarize_prices(prices: DataFrame) -> DataFrame:
    """Summarize all symbols in one row: peak, mean close, volume range, low-close count and correlation."""
    peak = peak_row(prices, "high_price", ["trade_date", "symbol"]).toDF(
        "peak_date", "peak_symbol", "peak_high"
    )
    return combine_single_rows(
        peak.select("peak_symbol", "peak_date", "peak_high"),
        prices.agg(*_series_aggregates()),
    )


def summarize_prices_with_sql(prices: DataFrame) -> DataFrame:
    """Run the Spark SQL equivalent of :func:`summarize_prices`."""
    return run_sql(prices.sparkSession, PRICE_SUMMARY_SQL, stock=prices)


def share_summary(prices: DataFrame) -> DataFrame:
    """Compute the :func:`summarize_prices` statistics per symbol. ``peak_date`` is the earliest date of the peak."""
    high = col("high_price")
    date = col("trade_date")
    return prices.groupBy("symbol").agg(
        count("*").alias("n_records"),
        min_by(date, when(high.isNotNull(), struct(-high, date.isNull(), date))).alias(
            "peak_date"
        ),
        F.max(high).alias("peak_high"),
        *_series_aggregates(),
    )


def monthly_price_statistics(prices: DataFrame) -> DataFrame:
    """Aggregate by symbol and month: distinct dates, price range, mean and last close, volume and low-close count.

    ``last_close`` is the latest non-null close, taking the highest if that date has several.
    """
    date = col("trade_date")
    close = col("close_price")
    return (
        prices.where(date.isNotNull())
        .groupBy("symbol", year(date).alias("year"), month(date).alias("month"))
        .agg(
            count_distinct_small(dayofmonth(date)).alias("n_days"),
            F.max("high_price").alias("max_high"),
            F.min("low_price").alias("min_low"),
            avg(close).alias("mean_close"),
            F.sum("volume").alias("total_volume"),
            F.max(when(close.isNotNull(), struct(date, close)))["close_price"].alias(
                "last_close"
            ),
            count_if(close < LOW_CLOSE_THRESHOLD).alias("n_below_60"),
        )
    )


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, close_price)`` with the highest positive close per symbol and date."""
    valid_prices = prices.where(
        col("trade_date").isNotNull() & (col("close_price") > 0)
    )
    return valid_prices.groupBy("symbol", "trade_date").agg(
        F.max("close_price").alias("close_price")
    )


def low_close_spells(
    prices: DataFrame, threshold: float = LOW_CLOSE_THRESHOLD
) -> DataFrame:
    """Return ``(symbol, first_date, last_date, n_days, min_close)`` for each streak of closes below ``threshold``.

    Only a close at or above the threshold ends a streak; a missing date does not.
    """
    is_low = col("close_price") < threshold
    return (
        daily_closes(prices)
        .withColumn("recoveries", count_if(~is_low).over(_symbol_window()))
        .where(is_low)
        .groupBy("symbol", "recoveries")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("n_days"),
            F.min("close_price").alias("min_close"),
        )
        .drop("recoveries")
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return :func:`daily_closes` with ``daily_return``, ``mean_close_20`` and ``drawdown`` from the running peak.

    Returns use the previous available close, regardless of gaps. The moving average is null until there are 20 closes.
    """
    close = col("close_price")
    window = _symbol_window()
    moving_mean = avg(close).over(window.rowsBetween(1 - MOVING_MEAN_DAYS, 0))
    return daily_closes(prices).withColumns(
        {
            "daily_return": close / lag(close).over(window) - 1,
            "mean_close_20": when(
                row_number().over(window) >= MOVING_MEAN_DAYS, moving_mean
            ),
            "drawdown": close / F.max(close).over(window) - 1,
        }
    )


def market_correlation(prices: DataFrame) -> DataFrame:
    """Compute ``(symbol, n_days, correlation, beta)`` for each symbol's returns against the mean market return."""
    returns = materialize(
        daily_returns(prices).select("symbol", "trade_date", "daily_return").dropna()
    )
    market_returns = returns.groupBy("trade_date").agg(
        avg("daily_return").alias("market_return")
    )
    # Market returns have one narrow row per date, so they are small enough to broadcast.
    return (
        returns.join(broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            correlation("market_return", "daily_return").alias("correlation"),
            slope("daily_return", "market_return").alias("beta"),
        )
    )


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _series_aggregates() -> list[Column]:
    return [
        avg("close_price").alias("mean_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        count_if(col("close_price") < LOW_CLOSE_THRESHOLD).alias("n_below_60"),
        correlation("high_price", "volume").alias("high_volume_corr"),
    ]


def invalid_price_reason() -> Column:
    """Return the reason a row's close fails validation, or null if it is valid. A null high or low is not checked."""
    close = col("close_price")
    return (
        when(col("trade_date").isNull(), "no_date")
        .when(close.isNull(), "no_close")
        .when(close <= 0, "close_not_positive")
        .when(close > col("high_price"), "close_above_high")
        .when(close < col("low_price"), "close_below_low")
    )


def daily_series(prices: DataFrame) -> DataFrame:
    """Build a gap-filled series of ``(symbol, trade_date, close_price, volume, quoted_on, is_filled)`` from valid rows.

    Between its first and last quote, each symbol gets a row for every date on which any symbol was quoted. Missing
    days get a forward-filled close and a null volume. Rows for the same symbol and date are deduplicated by highest
    close, then highest volume.
    """
    grouped_prices = prices.where(invalid_price_reason().isNull()).groupBy(
        "symbol", col("trade_date").alias("quoted_on")
    )
    quotes = materialize(
        grouped_prices.agg(F.max(struct("close_price", "volume")).alias("quote"))
    )
    # The trading calendar has one row per date, so it is small enough to broadcast.
    trading_days = broadcast(
        with_rank(quotes.select("quoted_on").distinct(), ["quoted_on"])
    )

    day_index = col("rank")
    next_quote_index = lead(day_index).over(
        Window.partitionBy("symbol").orderBy(day_index)
    )
    quote_ranges = quotes.join(trading_days, "quoted_on").withColumn(
        "last_day", coalesce(next_quote_index - 1, day_index)
    )
    filled_quotes = quote_ranges.withColumn(
        "day", explode(sequence(day_index, "last_day"))
    )
    filled_quotes = filled_quotes.join(trading_days.toDF("trade_date", "day"), "day")
    is_filled = col("quoted_on") < col("trade_date")
    volume = when(~is_filled, col("quote.volume")).alias("volume")
    return filled_quotes.select(
        "symbol",
        "trade_date",
        "quote.close_price",
        volume,
        "quoted_on",
        is_filled.alias("is_filled"),
    )


def high_volume_rank_correlation(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, n_rows, spearman, kendall)`` for high and volume, per symbol and overall (null symbol)."""
    per_symbol = rank_correlations(prices, "high_price", "volume", ["symbol"])
    return per_symbol.unionByName(
        rank_correlations(prices, "high_price", "volume"), allowMissingColumns=True
    )


def skyline_trading_days(prices: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, close_price, volume, is_unbeaten_overall)`` for each symbol's Pareto frontier.

    A quote is a distinct, non-null combination of the first four columns. It dominates another if it is at least as
    high in both close and volume, and strictly higher in one. Dominance is transitive, so the overall skyline flag
    can be computed from the per-symbol skylines alone.
    """
    quotes = prices.select("symbol", "trade_date", "close_price", "volume").dropna()
    symbol_skylines = skyline(quotes, "close_price", "volume", ["symbol"]).distinct()
    return mark_skyline(
        symbol_skylines, "close_price", "volume", mark="is_unbeaten_overall"
    )


def reconcile(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return price rows whose counts differ between the two inputs, with ``(n_stored, n_delivered, kind)``.

    ``kind`` is ``new_day`` if the symbol and date are missing from ``stored``, ``not_delivered`` if they are missing
    from ``delivered``, and ``changed`` otherwise.
    """
    differences = keyed_difference(
        stored, delivered.select(stored.columns), ["symbol", "trade_date"]
    )
    kind = (
        when(~col("key_in_left"), "new_day")
        .when(~col("key_in_right"), "not_delivered")
        .otherwise("changed")
    )
    counts = col("n_left").alias("n_stored"), col("n_right").alias("n_delivered")
    return differences.select(*stored.columns, *counts, kind.alias("kind"))
