"""Schemas and reader for the training-data tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import table_path
from tallymill.sources.text import read_columns, repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_CPU_INTENSIVE_TABLES = {"documents", "pages"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, raising an error if any column in its schema is missing."""
    df = read_columns(spark, table_path(data_dir, name), SCHEMAS[name])
    return repartition_small_scan(df) if name in _CPU_INTENSIVE_TABLES else df
