"""Iceberg cubes: compute the frequent cells of a cube without aggregating the far more numerous infrequent ones.

A full cube replicates each row for every grouping set and shuffles every combination of values that occurs. But a cell
has no more rows than its *parents*, which roll up one more dimension. So the cube is built from the coarsest level down
with Apriori pruning: a row counts towards a cell only if all of that cell's parents are frequent.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode,
    getbit,
    lit,
    when,
)

from tallymill.checkpoints import Snapshot, read_snapshots, snapshot
from tallymill.operators.skew import with_key_match

# The dimensions that a cell is grouped by.
GroupingSet = tuple[str, ...]


def iceberg_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    min_rows: int = 1,
    min_share: float = 0.0,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return ``(dimensions, grouping_id, n, sums, share)`` for the cells that meet ``min_rows`` and ``min_share``.

    Equivalent to ``GROUP BY CUBE ... HAVING``. A rolled-up dimension is null, and ``grouping_id`` distinguishes it from
    a null value, as in SQL. ``min_share`` is a fraction of all rows and is compared as an exact decimal.

    Each grouping set has at most ``1 / min_share`` frequent cells. If it has too many to broadcast, it is not used for
    pruning, which does not affect the result.
    """
    base = snapshot(df.select(*dimensions, *sums))
    min_count = max(1, min_rows, math.ceil(Fraction(str(min_share)) * base.count))

    levels, candidates = [], [()]
    frequent_parents: dict[GroupingSet, int] = {}
    while candidates:
        cells = _candidate_cells(
            base.rows,
            dimensions,
            candidates,
            levels[-1] if levels else None,
            frequent_parents,
        )
        aggregated = cells.groupBy(*dimensions, "grouping_id").agg(
            count("*").alias("n"), *[F.sum(name).alias(name) for name in sums]
        )
        grouping_ids = {
            grouping: _grouping_id(dimensions, grouping) for grouping in candidates
        }
        cell_counts = {
            f"n_{gid}": count_if(col("grouping_id") == gid)
            for gid in grouping_ids.values()
        }
        levels.append(snapshot(aggregated.where(col("n") >= min_count), **cell_counts))
        frequent_parents = {
            grouping: n
            for grouping, gid in grouping_ids.items()
            if (n := levels[-1].metrics[f"n_{gid}"])
        }
        finer = combinations(dimensions, len(levels))
        candidates = [
            child
            for child in finer
            if all(parent in frequent_parents for parent in _parents(child))
        ]
    base.discard()
    return read_snapshots(levels).withColumn("share", col("n") / max(base.count, 1))


def _candidate_cells(
    df: DataFrame,
    dimensions: Sequence[str],
    candidates: Sequence[GroupingSet],
    parent_level: Snapshot | None,
    frequent_parents: dict[GroupingSet, int],
) -> DataFrame:
    """Replicate each row for every candidate whose parent cells are frequent, with rolled-up dimensions set to null."""
    flagged = df
    for parent, n_cells in frequent_parents.items():
        gid = _grouping_id(dimensions, parent)
        if parent:
            flagged = with_key_match(
                flagged,
                parent_level.rows.where(col("grouping_id") == gid),
                n_cells,
                parent,
            )
            flagged = flagged.withColumnRenamed("may_match", f"_heavy_{gid}")

    def candidate_id(grouping: GroupingSet) -> Column:
        flags = [
            col(f"_heavy_{_grouping_id(dimensions, parent)}")
            for parent in _parents(grouping)
            if parent
        ]
        return when(
            array_min(array(lit(True), *flags)), _grouping_id(dimensions, grouping)
        ).cast("long")

    replicated = flagged.select(
        *df.columns, explode(array(*map(candidate_id, candidates))).alias("grouping_id")
    )
    is_grouped = {
        name: getbit("grouping_id", lit(bit)) == 0
        for bit, name in enumerate(reversed(dimensions))
    }
    masked_dimensions = {name: when(is_grouped[name], col(name)) for name in dimensions}
    return replicated.where(col("grouping_id").isNotNull()).withColumns(
        masked_dimensions
    )


def _parents(grouping: GroupingSet) -> list[GroupingSet]:
    return [grouping[:i] + grouping[i + 1 :] for i in range(len(grouping))]


def _grouping_id(dimensions: Sequence[str], grouping: GroupingSet) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping
    )
