"""Temporal joins that avoid the per-key or full Cartesian product Spark would otherwise evaluate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, least, lit


def right_value_columns(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[str]:
    """Return the columns of ``right`` that are not join keys. Raise ``ValueError`` if any also exist in ``left``."""
    value_columns = [name for name in right.columns if name not in on]
    if conflicts := [name for name in value_columns if name in left.columns]:
        raise ValueError(
            f"Both sides have the columns {conflicts}. Rename them on one side, or join on them."
        )
    return value_columns


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return least(lit(True), *map(isnotnull, columns))
