"""Parse raw lines once into typed Parquet tables that downstream jobs can prune and filter.

A single pass writes valid rows to the ``outcome=accepted`` partition and invalid lines, with their raw
text, to ``outcome=quarantine``. A rerun overwrites the table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, when, year

from tallymill.functions.times import to_utc
from tallymill.sources.access_log import classify_line, parse_access_log
from tallymill.sources.graph import parse_edge_lines, parse_vertex_lines
from tallymill.sources.prices import parse_price_lines, read_price_lines
from tallymill.sources.sinks import write_table
from tallymill.sources.text import read_numbered_lines

ACCEPTED, QUARANTINE = "accepted", "quarantine"

LOG_COLUMNS = {
    "line_id": "bigint",
    "host": "string",
    "ts": "timestamp",
    "ts_utc": "timestamp",
    "utc_offset": "string",
    "method": "string",
    "url": "string",
    "protocol": "string",
    "status": "int",
    "bytes": "bigint",
    "problem": "string",
    "line": "string",
    "outcome": "string",
    "year": "int",
    "month": "int",
}
LOG_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in LOG_COLUMNS.items()
)
LOG_PARTITIONS = ("outcome", "year", "month")


@dataclass(frozen=True)
class IngestResult:
    """A table written by an ingest job, with one row per input line."""

    table: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid lines as typed rows."""
        return self.table.where(col("outcome") == ACCEPTED).drop(
            "outcome", "problem", "line"
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid lines with their source location and raw text."""
        columns = [
            column
            for column in ("line_id", "file_name", "problem", "line")
            if column in self.table.columns
        ]
        return self.table.where(col("outcome") == QUARANTINE).select(columns)

    def all_lines(self) -> DataFrame:
        """Return both accepted and quarantined rows, with an ``is_valid`` flag."""
        return self.table.withColumn("is_valid", col("outcome") == ACCEPTED).drop(
            "outcome"
        )


def ingest_access_log(spark: SparkSession, log_path: str, output: str) -> IngestResult:
    """Write ``requests``, partitioned by outcome, year and month. ``problem`` holds the quarantine reason."""
    requests_df = build_request_rows(read_numbered_lines(spark, log_path))
    return IngestResult(write_table(requests_df, f"{output}/requests", LOG_PARTITIONS))


def ingest_prices(spark: SparkSession, price_path: str, output: str) -> IngestResult:
    """Write ``prices``. Header lines are dropped; duplicate lines and dates are kept."""
    return _write(
        parse_price_lines(read_price_lines(spark, price_path)), f"{output}/prices"
    )


def ingest_graph(
    spark: SparkSession, vertex_path: str, edge_path: str, output: str
) -> tuple[IngestResult, IngestResult]:
    """Write ``vertices`` and ``edges``. Duplicates, self-loops and dangling edges are kept."""
    return (
        _write(
            parse_vertex_lines(read_numbered_lines(spark, vertex_path)),
            f"{output}/vertices",
        ),
        _write(
            parse_edge_lines(read_numbered_lines(spark, edge_path)), f"{output}/edges"
        ),
    )


def build_request_rows(lines_df: DataFrame) -> DataFrame:
    """Parse batch or streaming log lines into the request table schema. ``line_id`` is null if the input lacks it."""
    derived_columns = {
        "line_id": (
            col("line_id") if "line_id" in lines_df.columns else lit(None).cast("long")
        ),
        "ts_utc": to_utc("ts", "utc_offset"),
        "problem": when(~col("is_valid"), classify_line()),
        "year": year("ts"),
        "month": month("ts"),
    }
    return _with_outcome(
        parse_access_log(lines_df).withColumns(derived_columns)
    ).select(*LOG_COLUMNS)


def _with_outcome(parsed_df: DataFrame) -> DataFrame:
    is_valid = col("is_valid")
    outcome = when(is_valid, ACCEPTED).otherwise(QUARANTINE)
    return parsed_df.withColumns(
        {"line": when(~is_valid, col("line")), "outcome": outcome}
    ).drop("is_valid")


def _write(parsed_df: DataFrame, path: str) -> IngestResult:
    return IngestResult(write_table(_with_outcome(parsed_df), path, ["outcome"]))
