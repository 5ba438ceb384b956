"""Pairwise comparison within arbitrarily large groups, partitioned into *tiles* of bounded size.

``members`` has one ``(group, v, weight)`` row per item ``v`` in a group. Large groups are hash-partitioned into blocks
of about ``block_weight``, and each tile contains one or two blocks. Tiles have the schema ``(group, tile, v, label)``.
Within a tile, only items with different labels need to be compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.operators.graph.components import component_roots
from tallymill.operators.skew import hot_keys_from_counts, salted_join


def build_all_pair_tiles(members: Snapshot, block_weight: int) -> DataFrame:
    """Build tiles so that each pair of members in a group appears with different labels in exactly one tile."""
    n_blocks = col("n_blocks")
    tiles = _replicate_to_tiles(
        _with_block_counts(members, block_weight), _assign_block(n_blocks), n_blocks
    )
    label = when(col("own") == col("other"), col("v")).otherwise(col("own"))
    return tiles.select("group", "tile", "v", label.alias("label"))


def find_tiled_components(
    members: Snapshot, edge_fn: Callable[[DataFrame], DataFrame], block_weight: int
) -> DataFrame:
    """Return the connected components that an all-pairs comparison within each group would find, as ``(v, root)``.

    Singletons are omitted. ``edge_fn`` maps tiles to ``(src, dst)`` edges between the labels of similar items.

    The first pass assigns each item to two random blocks in its group. This takes linear work and connects a cluster
    of similar items of any size. The second pass compares only the items outside a group's largest component (by
    weight) against all of the group's blocks.
    """
    with_counts = snapshot(
        _with_block_counts(members, block_weight), most_blocks=F.max("n_blocks")
    )
    block_ids = array_distinct(
        array(*[_assign_block(col("n_blocks"), seed) for seed in (1, 2)])
    )
    blocks = with_counts.rows.select(
        "group", explode(block_ids).alias("tile"), "v", col("v").alias("label")
    )
    roots = materialize(component_roots(edge_fn(blocks)))
    if (with_counts.metrics["most_blocks"] or 1) == 1:
        return roots

    with_roots = with_counts.rows.where("n_blocks > 1").join(roots, "v", "left")
    labelled = with_counts.replace_with(
        with_roots.select("group", "v", "weight", coalesce("root", "v").alias("label"))
    )
    new_edges = snapshot(edge_fn(_build_minority_tiles(labelled, block_weight)))
    return component_roots(new_edges.rows.union(roots)) if new_edges.count else roots


def _with_block_counts(members: Snapshot, block_weight: int) -> DataFrame:
    n_blocks = _block_count(F.sum("weight"), count("*"), block_weight)
    counts = members.rows.groupBy("group").agg(
        n_blocks.alias("n_blocks"), count("*").alias("n")
    )
    return _join_groups(members, counts)


def _join_groups(members: Snapshot, groups: DataFrame) -> DataFrame:
    """Join group-level columns onto members, salting hot keys based on each group's member count ``n``."""
    stats = materialize(groups)
    return salted_join(
        members.rows, stats, ["group"], hot_keys_from_counts(stats, ["group"], "n")
    ).drop("n")


def _build_minority_tiles(labelled: Snapshot, block_weight: int) -> DataFrame:
    components = labelled.rows.groupBy("group", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    largest = F.max(struct("weight", "n", "label"))
    layouts = components.groupBy("group").agg(
        largest["label"].alias("main"),
        _block_count(largest["weight"], largest["n"], block_weight).alias("n_main"),
        _block_count(
            F.sum("weight") - largest["weight"], F.sum("n") - largest["n"], block_weight
        ).alias("n_outer"),
        F.sum("n").alias("n"),
    )
    joined = _join_groups(labelled, layouts.where("n_outer > 0"))
    is_main = col("label") == col("main")
    n_main = col("n_main")
    n_outer = col("n_outer")
    block_id = when(is_main, n_outer + _assign_block(n_main)).otherwise(
        _assign_block(n_outer)
    )
    return _replicate_to_tiles(
        joined, block_id, n_outer + when(is_main, 0).otherwise(n_main)
    ).select("group", "tile", "v", "label")


def _block_count(weight: Column, n_items: Column, block_weight: int) -> Column:
    return least(ceil(weight / block_weight), n_items)


def _assign_block(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "v"), n_blocks)


def _replicate_to_tiles(
    df: DataFrame, block_id: Column, n_paired_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block_id`` with each of the first ``n_paired_blocks`` blocks."""
    replicated = df.withColumns(
        {"own": block_id, "other": explode(sequence(lit(0), n_paired_blocks - 1))}
    )
    return replicated.withColumn(
        "tile", shiftleft(least("own", "other"), 32) + greatest("own", "other")
    )
