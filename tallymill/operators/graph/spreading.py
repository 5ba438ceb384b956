"""Propagate minimum values along the edges of a graph until convergence.

Each step writes only the *messages* that the frontier (the vertices updated in the previous step) sends to its successors.
A vertex's value is its minimum message across all steps, so vertices outside the frontier are neither shuffled nor rewritten.

Advancing one hop per step would need one Spark job per edge of the longest path. To avoid this, *pointer jumping* gives
each vertex with a single predecessor shortcut edges (*jumps*) from further up its chain. Jumps double in length at every
step, so a chain of n vertices takes log2(n) steps.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tallymill.checkpoints import Snapshot, read_snapshots, snapshot
from tallymill.operators.skew import (
    HotKeySalts,
    broadcast_if_small,
    estimate_hot_keys,
    repeated_lookup,
    salted_join,
    with_key_match,
)

# Every step scans all previous steps, so their files are compacted once this limit is exceeded.
_MAX_STORED_STEPS = 16


def propagate_minimum(
    edges: Snapshot,
    initial_values: DataFrame,
    cost: int = 0,
    layer: Sequence[str] = (),
    sort_key: Callable[[str], Column] = col,
) -> DataFrame:
    """Return ``(layer, v, value)`` with the minimum value that reaches each vertex, adding ``cost`` per edge.

    ``edges`` must have distinct ``(layer, v, dst)`` rows, and ``initial_values`` one ``(layer, v, value)`` row per seed
    vertex. Unreachable vertices are omitted. Each combination of the ``layer`` columns is treated as an independent
    graph. Values are compared by applying ``sort_key`` to their column.
    """
    keys = [*layer, "v"]
    hubs = estimate_hot_keys(edges, [*layer, "v"])

    def min_value(column: str = "value") -> Column:
        return min_by(column, when(col(column).isNotNull(), sort_key(column))).alias(
            column
        )

    def read_messages(steps: Sequence[Snapshot]) -> DataFrame:
        return (
            read_snapshots(steps).where(col("value").isNotNull()).select(*keys, "value")
        )

    def read_jumps(steps: Sequence[Snapshot]) -> DataFrame:
        return read_snapshots(steps).where(col("dst").isNotNull()).drop("value")

    steps = [
        _snapshot_step(
            initial_values.select(*keys, "value"), _initial_jumps(edges.rows, layer)
        )
    ]
    with repeated_lookup(edges, keys) as join_edges:
        while n_messages := steps[-1].metrics["n_offers"]:
            frontier = read_messages(steps[-1:])
            if steps[:-1]:
                previous = with_key_match(
                    read_messages(steps[:-1]), frontier, n_messages, keys
                ).where("may_match")
                candidates = frontier.unionByName(
                    previous.withColumn("held", col("value")), allowMissingColumns=True
                )
                frontier = (
                    candidates.groupBy(keys)
                    .agg(min_value(), min_value("held"))
                    .where("NOT value <=> held")
                    .drop("held")
                )
            frontier = broadcast_if_small(frontier, n_messages)

            messages = join_edges(frontier).select(*layer, "dst", col("value") + cost)
            if steps_with_jumps := [step for step in steps if step.metrics["n_jumps"]]:
                frontier_jumps = salted_join(
                    read_jumps(steps_with_jumps).where("length > 1"),
                    frontier,
                    keys,
                    hubs,
                )
                messages = messages.union(
                    frontier_jumps.select(
                        *layer, "dst", col("value") + cost * col("length")
                    )
                )
            jumps = read_jumps(steps[-1:]).where(lit(steps[-1].metrics["n_jumps"] > 0))
            steps.append(
                _snapshot_step(
                    messages.toDF(*keys, "value").groupBy(keys).agg(min_value()),
                    _double_jumps(jumps, layer, hubs),
                )
            )

            if len(steps) > _MAX_STORED_STEPS:
                to_compact = _steps_to_compact(steps[:-1])
                steps[-1 - len(to_compact) : -1] = [
                    _snapshot_step(
                        read_messages(to_compact).groupBy(keys).agg(min_value()),
                        read_jumps(to_compact),
                    )
                ]
                for step in to_compact:
                    step.discard()
    return read_messages(steps).groupBy(keys).agg(min_value())


def _snapshot_step(messages: DataFrame, jumps: DataFrame) -> Snapshot:
    combined = messages.unionByName(jumps, allowMissingColumns=True)
    return snapshot(combined, n_offers=count("value"), n_jumps=count("dst"))


def _initial_jumps(edges: DataFrame, layer: Sequence[str]) -> DataFrame:
    """Return one-hop jumps as ``(layer, v, dst, length, least)``. ``least`` is the minimum vertex on the path after ``v``.

    Sink vertices get no jump, since no path continues from them.
    """
    endpoints = array(
        struct("dst", "v"), struct(col("v").alias("dst"), lit(None).alias("v"))
    )
    aggregates = [
        count("v").alias("n_in"),
        count_if(isnull("v")).alias("n_out"),
        F.min("v").alias("v"),
    ]
    chain_edges = (
        edges.select(*layer, inline(endpoints))
        .groupBy(*layer, "dst")
        .agg(*aggregates)
        .where("n_in = 1 AND n_out > 0")
    )
    return chain_edges.select(
        *layer,
        "v",
        "dst",
        lit(1).cast("long").alias("length"),
        col("dst").alias("least"),
    )


def _double_jumps(
    jumps: DataFrame, layer: Sequence[str], hubs: HotKeySalts
) -> DataFrame:
    """Self-join consecutive jumps to double their length. Pairs with the same ``least`` cover a cycle and are dropped."""
    preceding_jumps = jumps.select(
        *layer, col("dst").alias("v"), struct("v", "least").alias("earlier")
    )
    joined = salted_join(jumps, preceding_jumps, [*layer, "v"], hubs).where(
        "least <> earlier.least"
    )
    min_vertex = least("least", "earlier.least").alias("least")
    return joined.select(
        *layer, "earlier.v", "dst", (2 * col("length")).alias("length"), min_vertex
    )


def _steps_to_compact(steps: Sequence[Snapshot]) -> Sequence[Snapshot]:
    """Select at least the last two steps, extending back until the preceding step exceeds their combined row count.

    This limits write amplification, as a row is rewritten only when its file doubles in size.
    """
    n_selected = 2
    while n_selected < len(steps) and steps[-n_selected - 1].count <= sum(
        step.count for step in steps[-n_selected:]
    ):
        n_selected += 1
    return steps[-n_selected:]
