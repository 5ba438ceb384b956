"""Vertex degree metrics. Counts include parallel edges, self-loops and ids missing from the vertex table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import total
from tallymill.operators.graph.model import (
    Graph,
    symmetrize_edges,
    distinct_vertices,
    mark_dangling,
    drop_null_edges,
)
from tallymill.operators.ranking import top_rows
from tallymill.operators.tabular import combine_single_rows


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree)`` for each id with an incoming edge."""
    return (
        drop_null_edges(edges)
        .groupBy(col("dst").alias("id"))
        .agg(count("*").alias("in_degree"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_degree)`` for each id with an outgoing edge."""
    return (
        drop_null_edges(edges)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("out_degree"))
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for each endpoint id, using a single shuffle."""
    return (
        symmetrize_edges(drop_null_edges(edges))
        .groupBy(col("src").alias("id"))
        .agg(
            count_if("is_reversed").alias("in_degree"),
            count_if(~col("is_reversed")).alias("out_degree"),
        )
    )


def max_degrees(degrees: DataFrame) -> DataFrame:
    """Aggregate :func:`vertex_degrees` to ``(max_in_degree, max_out_degree)``. Both are null if there are no edges."""
    return degrees.agg(
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )


def top_in_degree(degrees: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(rank, id, in_degree)`` for the top ``k`` ids by in-degree, breaking ties by ascending id."""
    nonzero_degrees = degrees.select("id", "in_degree").where("in_degree > 0")
    return top_rows(nonzero_degrees, k, [desc("in_degree"), "id"])


def lookup_vertices(vertices: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """Return the vertex rows for the top ``k`` ranked ids. Only those ids are broadcast."""
    top_ids = ranked.where(col("rank") <= k).select("id").limit(k)
    return vertices.join(broadcast(top_ids), "id", "left_semi")


def most_linked_vertices(graph: Graph, k: int = 10) -> DataFrame:
    """Return ``(rank, id, in_degree, is_vertex, title)`` for the top ``k`` ids, including any without a vertex row."""
    top_ranked = top_in_degree(in_degrees(graph.edges), k)
    matched_vertices = distinct_vertices(
        lookup_vertices(graph.vertices, top_ranked, k)
    ).withColumn("found", lit(True))
    return top_ranked.join(matched_vertices, "id", "left").select(
        "rank", "id", "in_degree", col("found").isNotNull().alias("is_vertex"), "title"
    )


def with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``in_degree`` and ``out_degree``, defaulting to 0, to a table with one row per ``id``."""
    return vertices.join(vertex_degrees(edges), "id", "left").fillna(
        0, ["in_degree", "out_degree"]
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(direction, degree, n_vertices, n_at_least)`` for each observed in-degree and out-degree."""
    vertices = with_degrees(distinct_vertices(graph.vertices), graph.edges)
    histogram = (
        vertices.select(col("in_degree").alias("in"), col("out_degree").alias("out"))
        .unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_vertices"))
    )
    # With m edges there are at most sqrt(2m) + 1 distinct degrees, which bounds the window partition size.
    cumulative_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return histogram.withColumn(
        "n_at_least", F.sum("n_vertices").over(cumulative_window)
    )


def graph_integrity_audit(graph: Graph) -> DataFrame:
    """Return a single row with the vertex count, edge count and data quality metrics.

    Edges with a null endpoint are counted only in ``n_null_edges``. An edge is dangling if an endpoint is missing
    from the vertex table, and a vertex is isolated if it has no incident edges.
    """
    has_id = col("id").isNotNull()
    has_endpoints = col("src").isNotNull() & col("dst").isNotNull()
    id_counts = snapshot(graph.vertices.groupBy("id").agg(count("*").alias("n"))).rows
    pair_counts = snapshot(graph.edges.groupBy("src", "dst").agg(count("*").alias("n")))
    vertex_metrics = id_counts.agg(
        count("id").alias("n_vertices"),
        total("n", where=~has_id).alias("n_null_ids"),
        count_if(has_id & (col("n") > 1)).alias("n_repeated_ids"),
    )
    edge_metrics = mark_dangling(pair_counts, id_counts).agg(
        total("n", where=has_endpoints).alias("n_edges"),
        total("n", where=~has_endpoints).alias("n_null_edges"),
        total("n", where=col("src") == col("dst")).alias("n_self_loops"),
        total(col("n") - 1, where=has_endpoints).alias("n_parallel"),
        total("n", where=has_endpoints & col("is_dangling")).alias("n_dangling"),
    )
    isolated_count = id_counts.join(
        vertex_degrees(pair_counts.rows), "id", "left_anti"
    ).agg(count("id").alias("n_isolated"))
    return combine_single_rows(vertex_metrics, edge_metrics, isolated_count)
