"""Triangle counting and community detection. Neighbours are distinct vertices with an edge in either direction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    try_divide,
)

from tallymill.checkpoints import materialize, snapshot
from tallymill.operators.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    find_hubs,
    undirected_edges,
    number_graph,
    remap_endpoints,
    self_loops,
)
from tallymill.operators.skew import salted_lookup, repeated_lookup, salted_join


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``(id, n_neighbours, n_triangles, clustering)``, where ``clustering`` is the local clustering coefficient.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have few outgoing edges, and with ``m``
    edges no out-degree exceeds ``sqrt(2m)``. Intersecting the adjacency lists of each edge's endpoints finds every
    triangle exactly once, without enumerating a vertex's neighbour pairs.
    """
    numbered = number_graph(graph)
    undirected = snapshot(undirected_edges(numbered.edges))
    degrees = materialize(
        symmetrize_edges(undirected.rows)
        .groupBy("src")
        .count()
        .toDF("v", "n_neighbours")
    )
    edges_with_degrees = remap_endpoints(
        undirected, degrees.select("v", struct("n_neighbours", "v"))
    )
    oriented = edges_with_degrees.select(
        least(*ENDPOINT_COLUMNS)["v"].alias("src"),
        greatest(*ENDPOINT_COLUMNS)["v"].alias("dst"),
    )
    adjacency_lists = materialize(
        oriented.groupBy("src").agg(collect_list("dst").alias("from_src"))
    )

    edges = adjacency_lists.withColumn("dst", explode("from_src"))
    edges = salted_join(
        edges, adjacency_lists.toDF("dst", "from_dst"), ["dst"], find_hubs(undirected)
    )
    triangles = edges.select(
        *ENDPOINT_COLUMNS,
        explode(array_intersect("from_src", "from_dst")).alias("third")
    )
    triangle_vertices = triangles.select(
        explode(array(*ENDPOINT_COLUMNS, "third")).alias("v")
    )
    triangles_per_vertex = triangle_vertices.groupBy("v").agg(
        count("*").alias("n_triangles")
    )

    max_triangles = col("n_neighbours").cast("double") * (col("n_neighbours") - 1) / 2
    clustering = coalesce(try_divide("n_triangles", max_triangles), lit(0.0))
    return (
        numbered.vertices.rows.join(degrees, "v", "left")
        .join(triangles_per_vertex, "v", "left")
        .fillna(0, ["n_neighbours", "n_triangles"])
        .select("id", "n_neighbours", "n_triangles", clustering.alias("clustering"))
    )


def link_communities(graph: Graph, iterations: int = 5) -> DataFrame:
    """Detect communities by synchronous label propagation and return ``(id, community, n_vertices)``.

    Every vertex starts with its id as its label. In each iteration it adopts the most frequent label among itself
    and its neighbours, breaking ties by smallest label. Counts are aggregated per label before the mode is
    selected, so a hub's neighbours are never collected in a single task.
    """
    numbered = number_graph(graph)
    vertices = numbered.vertices.rows
    adjacency = snapshot(
        symmetrize_edges(numbered.edges)
        .select(*ENDPOINT_COLUMNS)
        .unionByName(self_loops(numbered))
        .distinct()
        .toDF("v", "dst")
    )
    state = snapshot(vertices.select("v", col("v").alias("label")))
    most_frequent_label = min_by("label", struct(-col("count"), "label"))
    with repeated_lookup(adjacency, ["v"]) as join_neighbours:
        for _ in range(iterations):
            label_counts = join_neighbours(state.rows).groupBy("dst", "label").count()
            state = state.replace_with(
                label_counts.groupBy("dst").agg(most_frequent_label).toDF("v", "label")
            )
    adjacency.discard()

    labels = state.rows
    members = snapshot(vertices.join(labels, "v").select("id", "label"))
    sizes = labels.groupBy("label").agg(count("*").alias("n_vertices"))
    communities = sizes.join(
        vertices.select(col("v").alias("label"), col("id").alias("community")), "label"
    )
    return salted_lookup(members, communities, ["label"]).select(
        "id", "community", "n_vertices"
    )
