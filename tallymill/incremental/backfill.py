"""Load an archive as a series of batches, e.g. to backfill an incremental table from historical data."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds, xxhash64
from pyspark.sql.types import IntegralType

from tallymill.functions import ColumnOrName, as_column
from tallymill.incremental.counts import IncrementalCounts
from tallymill.incremental.table import IncrementalTable

LoadFunction = Callable[[DataFrame, str, str], IncrementalTable | IncrementalCounts]


def position_by_file() -> Column:
    """Return a split column that keeps all lines with the same ``file_name`` in one batch."""
    return xxhash64("file_name")


def build_range_filters(
    df: DataFrame, split_col: ColumnOrName, num_ranges: int
) -> list[Column]:
    """Build predicates that split ``df`` into ascending, equal-width ranges of ``split_col``.

    ``split_col`` must be a non-null integer, date or timestamp. The boundaries depend only on the data, so rerunning
    an interrupted backfill produces the same batches. The column is compared without a cast, so predicate pushdown
    lets a Parquet scan skip the other ranges.
    """
    if num_ranges < 1:
        raise ValueError(f"count must be at least 1, not {num_ranges}")
    split_col = as_column(split_col)
    data_type = df.select(split_col).schema[0].dataType
    is_temporal = not isinstance(data_type, IntegralType)
    numeric_col = (
        unix_seconds(split_col.cast("timestamp")) if is_temporal else split_col
    )
    low, high = [
        value or 0 for value in df.agg(F.min(numeric_col), F.max(numeric_col)).first()
    ]
    bounds = [lit(low + (high - low) * i // num_ranges) for i in range(1, num_ranges)]
    below = [
        split_col < (timestamp_seconds(bound).cast(data_type) if is_temporal else bound)
        for bound in bounds
    ]
    return [
        ~below_start & below_end
        for below_start, below_end in pairwise([lit(False), *below, lit(True)])
    ]


def backfill(
    df: DataFrame,
    loader: LoadFunction,
    path: str,
    split_col: ColumnOrName,
    deliveries: int = 2,
) -> DataFrame:
    """Load ``df`` in ``deliveries`` batches with ``loader(batch_df, path, batch_id)`` and return the final table."""
    for batch_number, range_filter in enumerate(
        build_range_filters(df, split_col, deliveries), start=1
    ):
        table = loader(
            df.where(range_filter), path, f"backfill {batch_number} of {deliveries}"
        )
    return table.read()
