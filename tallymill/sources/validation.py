"""Validation helpers shared by the line parsers. Each parser adds an ``is_valid`` flag and keeps the raw ``line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    format_string,
    lit,
    raise_error,
    regexp_extract_all,
    spark_partition_id,
    when,
)

from tallymill.functions import ColumnOrName


def match_once(text: ColumnOrName, anchored_pattern: str) -> Column:
    """Extract the match of a start-anchored regex, or null if there is no match.

    This deliberately uses a generator expression. Spark inlines an ordinary expression into every filter on its
    result, which would re-evaluate the regex for each filter.
    """
    return explode_outer(regexp_extract_all(text, lit(anchored_pattern), 0))


def handle_malformed(parsed_df: DataFrame, mode: str = "drop") -> DataFrame:
    """Handle invalid lines according to ``mode``: ``keep`` them, ``drop`` them, or ``fail`` on the first one."""
    if mode == "keep":
        return parsed_df
    if mode == "drop":
        return parsed_df.where("is_valid")
    if mode == "fail":
        # Using spark_partition_id() blocks predicate pushdown, so downstream filters cannot hide an invalid line.
        error_expr = raise_error(
            format_string(
                "Invalid line in partition %d: %s", spark_partition_id(), "line"
            )
        )
        return parsed_df.where(
            when(col("is_valid"), True).otherwise(error_expr.isNotNull())
        )
    raise ValueError(f"mode must be 'keep', 'drop' or 'fail', not {mode!r}")
