"""Vertex centrality: PageRank, hop distance and reach. Edges are ignored unless both endpoints are vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    xxhash64,
)

from tallymill.checkpoints import materialize, snapshot
from tallymill.functions.aggregates import total
from tallymill.operators.graph.model import Graph, number_graph, self_loops
from tallymill.operators.graph.spreading import propagate_minimum
from tallymill.operators.sketches import distinct_estimate
from tallymill.operators.skew import repeated_lookup

# 2^10 registers take about 1 KB per vertex and give a standard error of 3.3%.
REACH_SKETCH_BITS = 10


def pagerank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``(id, title, score)`` after a fixed number of PageRank iterations from uniform scores. Scores sum to 1.

    Parallel edges and self-loops each count. The score of vertices without outgoing edges is redistributed across all
    vertices. This dangling mass is collected while an iteration is written, so each iteration is a single query.
    """
    indexed = number_graph(graph)
    vertices = indexed.vertices.rows
    n_vertices = max(indexed.vertices.count, 1)
    links = snapshot(
        indexed.edges.groupBy(col("src").alias("v"), "dst").agg(
            count("*").alias("weight")
        )
    )
    out_weights = links.rows.groupBy("v").agg(F.sum("weight").alias("out_weight"))
    dangling_mass = total("score", where=col("out_weight").isNull())

    initial_scores = vertices.select("v", lit(1 / n_vertices).alias("score")).join(
        out_weights, "v", "left"
    )
    state = snapshot(initial_scores, unsent=dangling_mass)
    with repeated_lookup(links, ["v"]) as join_links:
        for _ in range(iterations):
            contribution = col("score") * col("weight") / col("out_weight")
            messages = join_links(state.rows).select(
                col("dst").alias("v"), contribution.alias("received")
            )
            base_score = (1 - damping + damping * state.metrics["unsent"]) / n_vertices
            scores = (
                messages.unionByName(
                    state.rows.select("v", "out_weight"), allowMissingColumns=True
                )
                .groupBy("v")
                .agg(
                    (base_score + damping * total("received")).alias("score"),
                    F.max("out_weight").alias("out_weight"),
                )
            )
            state = state.replace_with(scores, unsent=dangling_mass)
    links.discard()
    return vertices.join(state.rows, "v").select("id", "title", "score")


def hops_to_most_linked(graph: Graph) -> DataFrame:
    """Return ``(id, target, hops)``: the shortest path length from each vertex to the one with the highest in-degree.

    ``hops`` is null where there is no path. The search runs backwards from the target.
    """
    indexed = number_graph(graph)
    vertices = indexed.vertices.rows
    backlinks = snapshot(
        indexed.edges.groupBy("dst", "src").count().toDF("v", "dst", "weight")
    )
    in_degrees = backlinks.rows.groupBy("v").agg(F.sum("weight").alias("in_degree"))
    by_in_degree = vertices.join(in_degrees, "v", "left").orderBy(
        desc_nulls_last("in_degree"), "v"
    )
    target_v, target_id = by_in_degree.select("v", "id").first() or (None, None)

    initial_distances = vertices.where(col("v") == target_v).select(
        "v", lit(0).cast("long").alias("value")
    )
    distances = propagate_minimum(backlinks, initial_distances, cost=1)
    backlinks.discard()
    target = lit(target_id).cast(vertices.schema["id"].dataType)
    hops = col("value").cast("int").alias("hops")
    return vertices.join(distances, "v", "left").select(
        "id", target.alias("target"), hops
    )


def approx_vertex_reach(
    graph: Graph, max_hops: int = 3, sketch_bits: int = REACH_SKETCH_BITS
) -> DataFrame:
    """Return ``(id, approx_reach)``: the estimated number of vertices each reaches in ``max_hops``, including itself.

    Hubs make the reachable sets too large to materialize, so each vertex holds a HyperLogLog sketch and merges those of
    its successors. See Boldi, Rosa and Vigna, "HyperANF", WWW 2011.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    indexed = number_graph(graph)
    links = snapshot(indexed.edges.unionByName(self_loops(indexed)).distinct())
    # Hash the original ids, because vertex indices may differ between runs.
    id_hashes = indexed.vertices.rows.select(
        col("v").alias("dst"), xxhash64("id").alias("item")
    )
    with repeated_lookup(links, ["dst"]) as join_links:
        reach = (
            join_links(id_hashes)
            .groupBy("src")
            .agg(hll_sketch_agg("item", sketch_bits).alias("sketch"))
        )
        for _ in range(max_hops - 1):
            # Spark underestimates the size of sketches, so force a sort-merge join to prevent a broadcast.
            successors = reach.withColumnRenamed("src", "dst").hint("merge")
            reach = (
                join_links(successors)
                .groupBy("src")
                .agg(hll_union_agg("sketch").alias("sketch"))
            )
        estimates = materialize(
            reach.select("src", distinct_estimate("sketch")).toDF("v", "approx_reach")
        )
    links.discard()
    return indexed.vertices.rows.join(estimates, "v").select("id", "approx_reach")
