"""Batch jobs for daily stock price files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.checkpoints import materialize, temporary_snapshots
from tallymill.jobs.parallel import run_concurrently
from tallymill.operators.prices import (
    daily_series,
    high_volume_ratio,
    invalid_price_reason,
    reconcile,
    share_summary,
    yearly_max_high,
)
from tallymill.operators.tabular import run_sql
from tallymill.sources import prices as files
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import read_columns


def stock_report(
    spark: SparkSession,
    price_path: str,
    output: str,
    infer_types: bool = False,
    combined: bool = False,
    view: str = "stock_records",
) -> DataFrame:
    """Report each symbol's peak, mean close, volume range, low closes and correlation between high and volume.

    CSV lines are validated against the declared six-column schema, preceded in ``combined`` files by a ``Symbol``
    column. With ``infer_types`` the files may have any layout: the six columns are resolved from each file's header
    and validated in the same way, and extra columns are kept in ``records`` with inferred types.

    Writes the tables ``records``, ``high_volume_ratio``, ``yearly_max_high`` and ``summary``, and registers the
    records as the temporary view named by ``view``. Returns the summary, which has one row per symbol.
    """
    records_df = write_table(
        _read_price_records(spark, price_path, infer_types, combined),
        f"{output}/records",
    )
    records_df.createOrReplaceTempView(view)
    summary_df, *_ = run_concurrently(
        spark,
        lambda: write_table(share_summary(records_df), f"{output}/summary"),
        lambda: write_table(
            high_volume_ratio(records_df), f"{output}/high_volume_ratio"
        ),
        lambda: write_table(yearly_max_high(records_df), f"{output}/yearly_max_high"),
    )
    return summary_df


def stock_daily_series(spark: SparkSession, table_path: str, output: str) -> DataFrame:
    """Validate, deduplicate and gap-fill a Parquet price table into a continuous daily series per symbol.

    Writes the tables ``series`` and ``quarantine`` (invalid rows, with the reason in ``problem``). Returns the series.
    """
    prices_df = read_columns(spark, table_path, SCHEMAS["stock_prices"])
    invalid_df = prices_df.withColumn("problem", invalid_price_reason()).where(
        "problem IS NOT NULL"
    )
    series_df, _ = run_concurrently(
        spark,
        lambda: write_table(daily_series(prices_df), f"{output}/series"),
        lambda: write_table(invalid_df, f"{output}/quarantine"),
    )
    return series_df


def stock_reconciliation(
    spark: SparkSession,
    table_path: str,
    price_path: str,
    output: str,
    combined: bool = False,
) -> DataFrame:
    """Reconcile incoming price files against an existing Parquet price table before they are loaded.

    Writes and returns the table ``differences``: every row whose occurrence count differs between the two. Headers
    and invalid lines are skipped, and neither input is modified.
    """
    existing_df = read_columns(spark, table_path, SCHEMAS["stock_prices"])
    with temporary_snapshots():
        incoming_df = materialize(
            _read_price_records(spark, price_path, infer_types=False, combined=combined)
        )
        return write_table(reconcile(existing_df, incoming_df), f"{output}/differences")


def query_prices(
    spark: SparkSession,
    price_path: str,
    sql: str,
    output: str = "",
    infer_types: bool = False,
    combined: bool = False,
) -> DataFrame:
    """Run an ad hoc Spark SQL query on price files, exposed as the table ``stock_records``.

    The files are read as in ``stock_report``. If ``output`` is set, the full result is written there as ``answer``.
    """
    result_df = run_sql(
        spark,
        sql,
        stock_records=_read_price_records(spark, price_path, infer_types, combined),
    )
    return write_table(result_df, f"{output}/answer") if output else result_df


def _read_price_records(
    spark: SparkSession, price_path: str, infer_types: bool, combined: bool
) -> DataFrame:
    if infer_types:
        return files.read_prices_by_header(spark, price_path)
    if combined:
        lines_df = files.read_combined_price_lines(spark, price_path)
    else:
        lines_df = files.read_price_lines(spark, price_path, numbered=False)
    return files.parse_price_records(lines_df).select("symbol", *files.RECORD_COLUMNS)
