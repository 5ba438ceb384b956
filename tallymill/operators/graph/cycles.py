"""Strongly connected components: groups of vertices that are mutually reachable along directed edges.

Each pass orders the vertices randomly and labels every vertex with its minimum ancestor and minimum descendant in
that ordering. If the two labels match, the vertex's component is resolved. An edge whose endpoints differ in either
label cannot be on a cycle and is dropped, which splits the remaining graph into smaller subgraphs. Before each pass,
vertices with no incoming or no outgoing edges are trimmed, as they cannot be on a cycle either.

A *search* propagates labels for one ordering in one direction. Searches 2k and 2k + 1 share an ordering and run in
opposite directions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.operators.graph.components import (
    label_components,
    random_order_key,
    with_roots,
)
from tallymill.operators.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    number_graph,
    remap_endpoints,
)
from tallymill.operators.graph.spreading import propagate_minimum

_MAX_ORDERS_PER_PASS = 16
_TRIM_REPEAT_RATIO = 0.8


def strong_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, n_vertices)``, labelling components by minimum id. Dangling edges are ignored."""
    numbered = number_graph(graph)
    edges = _trim(snapshot(numbered.edges.where("src <> dst").distinct()))
    roots = numbered.vertices.rows.select("v", col("v").alias("root")).limit(0)
    n_initial_edges, seeds = edges.count, range(0)
    while edges.count:
        # Multiple orderings split the graph faster, and dropping edges frees up the capacity to run them.
        seeds = range(
            seeds.stop,
            seeds.stop + min(n_initial_edges // edges.count, _MAX_ORDERS_PER_PASS),
        )
        assignments = materialize(_resolve_components(_run_searches(edges, seeds)))
        roots = roots.unionByName(
            assignments.where("root IS NOT NULL").select("v", "root")
        )
        unresolved = assignments.where("root IS NULL").select("v", struct("v", "part"))
        subgraph_edges = remap_endpoints(edges, unresolved).where("src.part = dst.part")
        edges = _trim(
            edges.replace_with(
                subgraph_edges.select("src.v", "dst.v").toDF(*ENDPOINT_COLUMNS)
            )
        )
    return label_components(with_roots(numbered, roots)).select(
        "id", "component", "n_vertices"
    )


def _trim(edges: Snapshot) -> Snapshot:
    """Drop vertices with no incoming or no outgoing edges, repeating while the edge count falls substantially."""
    previous_count = math.inf
    while 0 < edges.count <= _TRIM_REPEAT_RATIO * previous_count:
        previous_count = edges.count
        direction_flags = (
            symmetrize_edges(edges.rows)
            .groupBy("src")
            .agg(F.min("is_reversed") != F.max("is_reversed"))
        )
        internal_vertices = (
            direction_flags.toDF("v", "has_both").where("has_both").select("v", "v")
        )
        edges = edges.replace_with(remap_endpoints(edges, internal_vertices))
    return edges


def _order() -> Column:
    return shiftright("search", 1)


def _run_searches(edges: Snapshot, seeds: range) -> DataFrame:
    """Return ``(search, v, first)``. ``first`` is the lowest-ordered vertex that reaches ``v``, possibly ``v`` itself."""
    search_edges = snapshot(
        symmetrize_edges(edges.rows)
        .withColumn("order", explode(lit(list(seeds))))
        .select(2 * col("order") + col("is_reversed").cast("int"), *ENDPOINT_COLUMNS)
        .toDF("search", "v", "dst")
    )
    vertices = search_edges.rows.select(
        "search", explode(array("v", "dst")).alias("v")
    ).distinct()
    labels = propagate_minimum(
        search_edges,
        vertices.withColumn("value", col("v")),
        layer=["search"],
        sort_key=lambda value: random_order_key(value, _order()),
    )
    search_edges.discard()
    return labels.withColumnRenamed("value", "first")


def _resolve_components(labels: DataFrame) -> DataFrame:
    """Return ``(v, root, part)``, where ``root`` is null if the vertex's component is still unresolved.

    ``part`` is a hash of all the vertex's search labels. A collision only retains an edge for one extra pass.
    """
    by_order = labels.groupBy("v", _order()).agg(
        when(F.min("first") == F.max("first"), F.min("first")).alias("root"),
        bit_xor(xxhash64("search", "first")).alias("part"),
    )
    return by_order.groupBy("v").agg(
        F.min("root").alias("root"), bit_xor("part").alias("part")
    )
