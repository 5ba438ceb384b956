"""General-purpose DataFrame operations. Default column names match the price file header."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    count,
    desc,
    exists,
    first,
    shiftright,
    try_divide,
    when,
    year,
)

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.aggregates import correlation
from tallymill.operators.ranking import limit_rows

_PERCENTILE_BAND_BITS = 12


def run_sql(spark: SparkSession, query: str, /, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views and run a Spark SQL query. The views stay registered afterwards."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def select_columns(
    rows: DataFrame, /, *columns: ColumnOrName, **aliases: ColumnOrName
) -> DataFrame:
    """Select ``columns`` unchanged, followed by aliased columns given as ``new_name=old_name``."""
    return rows.select(
        *columns, *[as_column(old).alias(new) for new, old in aliases.items()]
    )


def with_ratio(
    rows: DataFrame,
    num_col: str = "High",
    denom_col: str = "Volume",
    output_col: str = "HV",
) -> DataFrame:
    """Add ``num_col / denom_col`` as ``output_col``. The ratio is null where the denominator is zero."""
    return rows.withColumn(output_col, try_divide(num_col, denom_col))


def rows_below(rows: DataFrame, col: str = "Close", threshold: float = 60) -> DataFrame:
    """Return the rows where ``col`` is strictly below ``threshold``."""
    return rows.where(F.col(col) < threshold)


def count_rows(rows: DataFrame) -> DataFrame:
    """Return the row count as ``(n)``."""
    return rows.agg(count("*").alias("n"))


def count_below(
    rows: DataFrame, col: str = "Close", threshold: float = 60
) -> DataFrame:
    """Return the number of rows where ``col`` is strictly below ``threshold`` as ``(n)``."""
    return count_rows(rows_below(rows, col, threshold))


def column_mean(rows: DataFrame, col: str = "Close") -> DataFrame:
    """Return the ``(mean)`` of ``col``, ignoring nulls."""
    return rows.agg(avg(col).alias("mean"))


def column_range(rows: DataFrame, col: str = "Volume") -> DataFrame:
    """Return the ``(min_value, max_value)`` of ``col``, ignoring nulls."""
    return rows.agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


def pearson(rows: DataFrame, x: str = "High", y: str = "Volume") -> DataFrame:
    """Return the Pearson correlation ``(r)`` over rows where both columns are non-null; null unless both vary."""
    return rows.agg(correlation(x, y).alias("r"))


def yearly_max(
    rows: DataFrame, date: str = "Date", col: str = "High", by: Sequence[str] = ()
) -> DataFrame:
    """Return the yearly maximum as ``(by, year, max_value)``. Null dates are grouped under a null year."""
    return rows.groupBy(*by, year(date).alias("year")).agg(
        F.max(col).alias("max_value")
    )


def peak_row(
    rows: DataFrame, col: str = "High", keys: Sequence[str] = ("Date",)
) -> DataFrame:
    """Return ``(keys, col)`` for the row with the maximum value, breaking ties by ascending keys, nulls last."""
    candidates = rows.where(F.col(col).isNotNull()).select(*keys, col)
    return limit_rows(
        candidates, 1, [desc(col), *[asc_nulls_last(key) for key in keys]]
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into a single row. An empty input contributes nulls."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.agg(
        *[first(column, ignorenulls=True).alias(column) for column in unioned.columns]
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, with one column for each entry in ``percentiles``.

    ``histogram`` has one row per group and integer ``value_col``, with its count ``n``. Counts are first
    aggregated into buckets of 4096 values, and only buckets containing a percentile are scanned value by value.
    """
    bucket_keys = [*keys, "_band"]
    bucketed = histogram.withColumn(
        "_band", shiftright(value_col, _PERCENTILE_BAND_BITS)
    )
    group_window = Window.partitionBy(*keys)
    buckets = bucketed.groupBy(bucket_keys).agg(F.sum("n").alias("_size"))
    buckets = buckets.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_band"))
            - F.col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )
    thresholds = array(
        *[F.col("_total") * percentile for percentile in percentiles.values()]
    )
    lower = F.col("_before") * 100
    upper = (F.col("_before") + F.col("_size")) * 100
    target_buckets = buckets.where(
        exists(thresholds, lambda threshold: (lower < threshold) & (threshold <= upper))
    )

    running_count = F.col("_before") + F.sum("n").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    aggs = [
        F.min(
            when(
                F.col("_reached") * 100 >= F.col("_total") * percentile,
                F.col(value_col),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        bucketed.join(target_buckets, bucket_keys)
        .withColumn("_reached", running_count)
        .groupBy(*keys)
        .agg(*aggs)
    )
