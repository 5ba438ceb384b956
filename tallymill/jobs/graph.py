"""Batch jobs for vertex and edge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import total
from tallymill.jobs.parallel import run_concurrently
from tallymill.operators.graph import similarity
from tallymill.operators.graph.backlinks import BacklinkStore, write_backlinks
from tallymill.operators.graph.components import connected_components, list_components
from tallymill.operators.graph.degrees import (
    lookup_vertices,
    max_degrees,
    top_in_degree,
    vertex_degrees,
)
from tallymill.operators.graph.model import Graph, build_graph
from tallymill.operators.tabular import combine_single_rows
from tallymill.sources.graph import first_edges, read_edges, read_vertices
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import read_columns, read_ordered_lines


def graph_report(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    output: str,
    k: int = 10,
    preview_rows: int = 150,
) -> DataFrame:
    """Compute a graph's degrees, connected components and top vertices by in-degree.

    Writes the tables ``degrees``, ``components``, ``top_in_degree``, ``top_vertices`` and ``summary``, and the previews
    ``component_listing`` and ``first_edges``. Returns the one-row summary.
    """
    edges = snapshot(read_edges(spark, edge_path))
    graph = build_graph(read_vertices(spark, vertex_path), edges.rows)

    def write_degrees() -> tuple[DataFrame, DataFrame]:
        df = write_table(vertex_degrees(graph.edges), f"{output}/degrees")
        return df, write_table(top_in_degree(df, k), f"{output}/top_in_degree")

    components_df, (degrees_df, top_k_df), _ = run_concurrently(
        spark,
        lambda: write_table(connected_components(graph), f"{output}/components"),
        write_degrees,
        lambda: write_table(
            first_edges(read_ordered_lines(spark, edge_path), preview_rows),
            f"{output}/first_edges",
        ),
    )
    edges.discard()
    summary_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            _summarize_graph(components_df, degrees_df, top_k_df), f"{output}/summary"
        ),
        lambda: write_table(
            lookup_vertices(components_df.select("id", "title"), top_k_df, k),
            f"{output}/top_vertices",
        ),
        lambda: write_table(
            list_components(components_df, preview_rows), f"{output}/component_listing"
        ),
    )
    return summary_df


def related_vertices(
    spark: SparkSession, vertex_path: str, edge_path: str, output: str, k: int = 5
) -> DataFrame:
    """List each vertex's most similar vertices by co-citation, flagging those it does not link to.

    The inputs are Parquet tables ``(id, title)`` and ``(src, dst)``. Writes the table ``related_vertices``.
    """
    graph = _read_graph(spark, vertex_path, edge_path)
    return write_table(
        similarity.related_vertices(graph, k), f"{output}/related_vertices"
    )


def graph_backlink_store(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    output: str,
    n_buckets: int = 0,
) -> DataFrame:
    """Store a graph for repeated backlink lookups, and return every edge with its source and destination titles.

    The inputs are Parquet tables ``(id, title)`` and ``(src, dst)``. Writes the store ``backlinks``. By default the
    bucket count is derived from the size of the graph.
    """
    return write_backlinks(
        _read_graph(spark, vertex_path, edge_path), f"{output}/backlinks", n_buckets
    ).links()


def links_into(spark: SparkSession, store_output: str, vertex_id: str) -> DataFrame:
    """Return the incoming edges of a vertex, using only the output directory of ``graph_backlink_store``."""
    return BacklinkStore(spark, f"{store_output}/backlinks").links_into(vertex_id)


def _read_graph(spark: SparkSession, vertex_path: str, edge_path: str) -> Graph:
    vertices_df = read_columns(spark, vertex_path, SCHEMAS["graph_vertices"])
    return build_graph(
        vertices_df, read_columns(spark, edge_path, SCHEMAS["graph_edges"])
    )


def _summarize_graph(
    components_df: DataFrame, degrees_df: DataFrame, top_k_df: DataFrame
) -> DataFrame:
    sizes_df = components_df.groupBy("component").agg(count("*").alias("size"))
    return combine_single_rows(
        sizes_df.agg(
            total("size").alias("n_vertices"),
            count("*").alias("n_components"),
            coalesce(F.max("size"), lit(0)).alias("largest_component"),
        ),
        degrees_df.agg(total("in_degree").alias("n_edges")),
        max_degrees(degrees_df),
        top_k_df.where("rank = 1").select(col("id").alias("top_id")),
    ).select(
        "n_vertices",
        "n_edges",
        "max_in_degree",
        "max_out_degree",
        "top_id",
        "n_components",
        "largest_component",
    )
