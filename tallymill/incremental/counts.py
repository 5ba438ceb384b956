"""Persistent counts optimized for many small batches, such as streaming micro-batches."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.incremental.table import IncrementalTable, sum_by


class IncrementalCounts:
    """Per-key sums stored in LSM-style levels. A key may have one row per level, which :meth:`read` sums.

    Even a small batch has keys spread across the table, so a full merge would cost time proportional to the table
    size. Instead, the levels hold 1, 2, 4, ... batches, and a new batch is compacted only with the consecutive full
    levels starting at level 0, like a carry in a binary counter. After n batches, each count has been rewritten at
    most log2(n) times, and a read aggregates O(log n) levels.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._table = IncrementalTable(spark, path)

    def upsert(self, delivery: str, changes: DataFrame) -> None:
        """Add ``changes`` (one row per key) to existing counts and insert new keys. Idempotent per ``delivery``."""
        existing_levels = self._table.partitions()
        full_levels = list(takewhile(existing_levels.__contains__, map(str, count())))
        merged = (
            sum_by(self._table.read(full_levels).unionByName(changes), self._keys)
            if full_levels
            else changes
        )
        next_level = IncrementalTable(
            self._spark, self._path, lit(str(len(full_levels)))
        )
        next_level.append(delivery, merged, replacing=full_levels)

    def read(self) -> DataFrame:
        """Return the current counts, summed across all levels."""
        return sum_by(self._table.read(), self._keys)
