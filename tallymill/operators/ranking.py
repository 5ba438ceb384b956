"""Top-k reports and global rankings that avoid moving the whole input to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from tallymill.checkpoints import keep_in_order, materialize
from tallymill.functions import ColumnOrName, as_column

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33
_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def limit_rows(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, or ``k`` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(k)


def top_rows(df: DataFrame, k: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return limit_rows(df, k, order_by).select(rank.alias("rank"), "*")


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark's window group limit optimization trims each group to ``k`` rows before the shuffle, so a huge group cannot
    overload one task. It only applies for ``k`` up to a threshold, so this raises the session's threshold if needed.
    """
    if int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)) < k:
        df.sparkSession.conf.set(_GROUP_LIMIT_THRESHOLD, k)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, rank.alias("rank"), *non_key_cols).where(col("rank") <= k)


def with_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    running_totals: Mapping[str, str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Add ``rank``, the global 1-based row number.

    ``running_totals`` maps new column names to integer columns to sum up to and including the current rank.
    Without running totals, ``in_order`` returns the rows in rank order, so they can be written without another sort.

    The rows are range-partitioned, sorted and materialized with their position in the partition. The rank is that
    position plus the sizes of the preceding partitions, so the driver collects only one row of totals per partition.
    """
    running_totals = running_totals or {}
    materialize_fn = keep_in_order if in_order else materialize
    indexed = materialize_fn(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sums = [F.sum(source).alias(name) for name, source in running_totals.items()]
    totals_df = indexed.groupBy(partition_id.alias("_range")).agg(
        count("*").alias("rank"), *sums
    )
    totals = {row["_range"]: row for row in totals_df.collect()}

    def get_partition_offset(name: str) -> Column:
        subtotals = [
            (totals[i][name] or 0) if i in totals else 0
            for i in range(max(totals, default=0))
        ]
        offsets = ", ".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
        return get(expr(f"array({offsets})"), partition_id)

    window = (
        Window.partitionBy(partition_id)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {
        "rank": get_partition_offset("rank") + col("_place") % (1 << _ROW_BITS) + 1
    }
    for name, source in running_totals.items():
        new_cols[name] = get_partition_offset(name) + coalesce(
            F.sum(source).over(window), lit(0)
        )
    return indexed.withColumns(new_cols).drop("_place")


def collect_ranking(
    ranked: DataFrame, keys: Sequence[str], item: ColumnOrName, k: int
) -> DataFrame:
    """Return ``(keys, items)``, collecting each group's top ``k`` ``item`` values into an array in rank order."""
    entries = collect_list(struct("rank", as_column(item).alias("item")))
    sorted_entries = array_sort(
        entries, lambda left, right: (left["rank"] - right["rank"]).cast("int")
    )
    return (
        ranked.where(col("rank") <= k)
        .groupBy(*keys)
        .agg(sorted_entries["item"].alias("items"))
    )


def format_ranking_line(
    ranked: DataFrame, entry: ColumnOrName, k: int, sep: str = ","
) -> DataFrame:
    """Concatenate the top ``k`` entries of a ranking into a single delimited string, in column ``line``."""
    collected = collect_ranking(ranked, [], as_column(entry).cast("string"), k)
    return collected.select(array_join("items", sep).alias("line"))
