"""Connected components, each labelled with its minimum vertex id. Dangling edges are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, snapshot
from tallymill.functions import ColumnOrName
from tallymill.operators.graph.degrees import in_degrees
from tallymill.operators.graph.model import (
    Graph,
    NumberedGraph,
    symmetrize_edges,
    find_hubs,
    undirected_edges,
    number_graph,
    remap_endpoints,
)
from tallymill.operators.ranking import top_rows
from tallymill.operators.skew import HotKeySalts, salted_lookup, salted_join


def connected_components(graph: Graph) -> DataFrame:
    """Return the weakly connected component of each vertex as ``(id, title, component)``."""
    numbered = number_graph(graph)
    members = with_roots(numbered, component_roots(numbered.edges))
    return label_components(members).select("id", "title", "component")


def list_components(components: DataFrame, k: int = 150) -> DataFrame:
    """Return ``(rank, id, title, component)`` for the first ``k`` vertices by descending component, then by id."""
    return top_rows(components, k, [desc("component"), "id"])


def component_summary(graph: Graph) -> DataFrame:
    """Return ``(component, n_vertices, n_edges, top_id, top_in_degree, top_title)`` for each component.

    The ``top_*`` columns describe the vertex with the highest in-degree.
    """
    numbered = number_graph(graph)
    edges = snapshot(numbered.edges).rows
    members = with_roots(numbered, component_roots(edges))
    member_degrees = members.join(
        in_degrees(edges).toDF("v", "in_degree"), "v", "left"
    ).fillna(0, ["in_degree"])
    top_vertex = min_by(struct("id", "title"), struct(-col("in_degree"), "v"))
    return (
        member_degrees.groupBy("root")
        .agg(
            F.min("id").alias("component"),
            count("*").alias("n_vertices"),
            F.sum("in_degree").alias("n_edges"),
            top_vertex["id"].alias("top_id"),
            F.max("in_degree").alias("top_in_degree"),
            top_vertex["title"].alias("top_title"),
        )
        .drop("root")
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(v, root)`` for each vertex with a neighbour, where ``root`` is its component's representative.

    Each iteration merges every vertex into a nearby one and contracts the edges. This shrinks every component by a
    constant factor on average, so even a long chain converges in O(log n) iterations, each over less data.
    See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018.
    """
    current_edges = snapshot(undirected_edges(edges))
    contractions = []
    while current_edges.count:
        hubs = find_hubs(current_edges)
        contractions.append(
            snapshot(_nearby_roots(current_edges, hubs, seed=len(contractions)))
        )
        current_edges = current_edges.replace_with(
            undirected_edges(
                remap_endpoints(current_edges, contractions[-1].rows, hubs)
            )
        )
    roots = (
        contractions.pop().rows
        if contractions
        else current_edges.rows.toDF("v", "root")
    )
    for contraction in reversed(contractions):
        joined = salted_lookup(
            contraction, roots.toDF("root", "later_root"), ["root"], "left"
        )
        roots = joined.select("v", coalesce("later_root", "root").alias("root"))
    return roots


def label_components(members: DataFrame) -> DataFrame:
    """Add ``component`` (the minimum ``id``) and ``n_vertices`` (the row count), computed per ``root``."""
    members_snapshot = snapshot(members)
    labels = members_snapshot.rows.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("n_vertices")
    )
    return salted_lookup(members_snapshot, labels, ["root"])


def with_roots(graph: NumberedGraph, roots: DataFrame) -> DataFrame:
    """Add ``root`` to each vertex, defaulting to the vertex itself if it is missing from ``roots``."""
    return graph.vertices.rows.join(roots, "v", "left").withColumn(
        "root", coalesce("root", "v")
    )


def random_order_key(vertex: ColumnOrName, seed: Column | int) -> Column:
    """Return a pseudorandom sort key for a vertex. Hashing keeps the order deterministic across task retries."""
    return xxhash64(lit(seed), vertex)


def _nearby_roots(edges: Snapshot, hubs: HotKeySalts, seed: int) -> DataFrame:
    """Return ``(v, root)``, where ``root`` is the vertex with the lowest random sort key within two hops of ``v``."""
    min_root = min_by("root", random_order_key("root", seed))
    min_root_or_self = when(
        random_order_key(min_root, seed) < random_order_key("v", seed), min_root
    ).otherwise(col("v"))
    symmetric_edges = symmetrize_edges(edges.rows).select("src", "dst")
    one_hop_roots = (
        symmetric_edges.toDF("v", "root")
        .groupBy("v")
        .agg(min_root_or_self)
        .toDF("dst", "root")
    )
    return (
        salted_join(symmetric_edges, one_hop_roots, ["dst"], hubs)
        .groupBy("src")
        .agg(min_root)
        .toDF("v", "root")
    )
