"""Parquet tables in a data directory, each stored as ``<data_dir>/<name>.parquet``.

Five of them archive raw text files with one row per line, where ``line_id`` increases in line order.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import use_utc
from tallymill.sources.text import read_columns, repartition_small_scan

SCHEMAS = {
    "access_log": "line_id bigint, server_name string, received_at timestamp_ntz, line string",
    "corpus_lines": "line_id bigint, file_name string, line string",
    "stock_csv_lines": "line_id bigint, file_name string, symbol string, line string",
    "vertex_file_lines": "line_id bigint, line string",
    "edge_file_lines": "line_id bigint, line string",
    "stock_prices": (
        "symbol string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint"
    ),
    "graph_vertices": "id string, title string",
    "graph_edges": "src string, dst string",
}

_PARSE_HEAVY_TABLES = {"access_log", "corpus_lines", "stock_csv_lines"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Set the session time zone to UTC and read a table, raising an error if a declared column is missing."""
    use_utc(spark)
    df = read_columns(spark, table_path(data_dir, name), SCHEMAS[name])
    return repartition_small_scan(df) if name in _PARSE_HEAVY_TABLES else df
