"""Repeatedly join a sparse matrix to row and column lookup tables without reshuffling the matrix.

The entries are partitioned by row into *blocks* and cached. Each lookup record is then sent once to every block that
needs it, however many entries of the block use it. A row with too many entries for one task is partitioned by column.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, lit, pmod, when, xxhash64

from tallymill.checkpoints import Snapshot, snapshot
from tallymill.operators.skew import estimate_hot_keys, is_hot, slice_count

# Larger blocks reduce replication of the column lookup, but a task must hold the lookup records for a whole block.
_ENTRIES_PER_BLOCK = 2_000_000
_BLOCK = "_block"

# Joins the entries to a table with one record per matrix row and, optionally, one with a record per matrix column.
BlockJoin = Callable[[DataFrame, DataFrame | None], DataFrame]


@contextmanager
def block_lookup(entries: Snapshot, row: str, column: str) -> Iterator[BlockJoin]:
    """Yield a function that left-joins ``entries`` to lookup tables keyed by ``row`` and by ``column``.

    Only the lookup tables are shuffled. Cached blocks lost with an executor are recomputed from the snapshot.
    """
    cores = entries.rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        min(slice_count(entries), cores), math.ceil(entries.count / _ENTRIES_PER_BLOCK)
    )
    key_hash = when(
        is_hot([row], estimate_hot_keys(entries, [row])), xxhash64(column)
    ).otherwise(xxhash64(row))
    with_block_id = entries.rows.withColumn(
        _BLOCK, pmod(key_hash, lit(n_blocks)).cast("int")
    )
    blocks = with_block_id.repartitionById(n_blocks, _BLOCK).persist()
    routing_tables: dict[str, Snapshot] = {}

    def join_on_key(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        replicated = lookup.join(routing_tables[key].rows, key).withColumn(
            _BLOCK, explode(_BLOCK)
        )
        return df.join(
            replicated.repartitionById(n_blocks, _BLOCK).hint("shuffle_hash"),
            [_BLOCK, key],
            "left",
        )

    def join_lookups(per_row: DataFrame, per_column: DataFrame | None) -> DataFrame:
        joined = join_on_key(blocks, per_row, row)
        return (
            joined if per_column is None else join_on_key(joined, per_column, column)
        ).drop(_BLOCK)

    try:
        for key in (row, column):
            key_blocks = blocks.select(key, _BLOCK).distinct()
            routing_tables[key] = snapshot(
                key_blocks.groupBy(key).agg(collect_list(_BLOCK).alias(_BLOCK))
            )
        yield join_lookups
    finally:
        blocks.unpersist()
        for routing_table in routing_tables.values():
            routing_table.discard()
