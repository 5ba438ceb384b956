"""Graph data model and preprocessing helpers shared by the graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallymill.checkpoints import Snapshot, as_dataframe, snapshot
from tallymill.operators.skew import HotKeySalts, estimate_hot_keys, salted_join

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """Raw ``vertices (id, title)`` and ``edges (src, dst)``. May contain nulls, duplicates and dangling edges."""

    vertices: DataFrame
    edges: DataFrame


@dataclass(frozen=True)
class NumberedGraph:
    """Deduplicated ``vertices (v, id, title)`` and ``edges (src, dst)`` that reference the numeric surrogate key ``v``.

    Surrogate keys preserve the sort order of the original ids. They are cheaper to shuffle than strings, and let
    Spark use hash aggregation instead of sort aggregation.
    """

    vertices: Snapshot
    edges: DataFrame


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph, raising ``ValueError`` if ``id``, ``src`` or ``dst`` is missing. ``title`` is optional."""
    missing = sorted({"id"} - set(vertices.columns)) + sorted(
        set(ENDPOINT_COLUMNS) - set(edges.columns)
    )
    if missing:
        raise ValueError(
            f"A graph needs vertices with id and edges with src and dst; missing: {missing}"
        )
    title = col("title") if "title" in vertices.columns else lit(None).cast("string")
    return Graph(
        vertices.select("id", title.alias("title")), edges.select(*ENDPOINT_COLUMNS)
    )


def distinct_vertices(vertices: DataFrame) -> DataFrame:
    """Deduplicate to one ``(id, title)`` row per non-null id, keeping the minimum title."""
    return (
        vertices.where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("title").alias("title"))
    )


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint."""
    return edges.where(col("src").isNotNull() & col("dst").isNotNull())


def number_graph(graph: Graph) -> NumberedGraph:
    """Assign surrogate keys to vertices and drop null and dangling edges. Parallel edges and self-loops are kept."""
    sorted_vertices = distinct_vertices(graph.vertices).orderBy("id")
    vertices = snapshot(
        sorted_vertices.select(monotonically_increasing_id().alias("v"), "id", "title")
    )
    return NumberedGraph(
        vertices,
        remap_endpoints(drop_null_edges(graph.edges), vertices.rows.select("id", "v")),
    )


def find_hubs(edges: DataFrame | Snapshot) -> HotKeySalts:
    """Estimate the hot keys for a join on either endpoint."""
    return estimate_hot_keys(edges, ["src"], ["dst"])


def remap_endpoints(
    edges: DataFrame | Snapshot, mapping: DataFrame, hubs: HotKeySalts | None = None
) -> DataFrame:
    """Remap both endpoints using a two-column (old, new) lookup table, dropping edges with an unmatched endpoint."""
    remapped = as_dataframe(edges)
    hubs = find_hubs(edges) if hubs is None else hubs
    for endpoint in ENDPOINT_COLUMNS:
        joined = salted_join(
            remapped, mapping.toDF(endpoint, "_name"), [endpoint], hubs
        )
        remapped = (
            joined.drop(endpoint)
            .withColumnRenamed("_name", endpoint)
            .select(remapped.columns)
        )
    return remapped


def mark_dangling(edges: DataFrame | Snapshot, ids: DataFrame) -> DataFrame:
    """Add ``is_dangling``, true if either endpoint is missing from ``ids.id``. The ids must be distinct."""
    marked = as_dataframe(edges)
    hubs = find_hubs(edges)
    for endpoint in ENDPOINT_COLUMNS:
        known_ids = ids.select(
            col("id").alias(endpoint), lit(True).alias(f"_{endpoint}_known")
        )
        marked = salted_join(marked, known_ids, [endpoint], hubs, "left")
    is_dangling = col("_src_known").isNull() | col("_dst_known").isNull()
    return marked.select(*as_dataframe(edges).columns, is_dangling.alias("is_dangling"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges as ``(src, dst)`` with ``src < dst``, excluding self-loops."""
    non_loops = edges.where(col("src") != col("dst"))
    return non_loops.select(
        least(*ENDPOINT_COLUMNS).alias("src"), greatest(*ENDPOINT_COLUMNS).alias("dst")
    ).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse as ``(src, dst, is_reversed)``, in a single scan."""
    forward = struct("src", "dst", lit(False).alias("is_reversed"))
    backward = struct(
        col("dst").alias("src"), col("src").alias("dst"), lit(True).alias("is_reversed")
    )
    return edges.select(inline(array(forward, backward)))


def self_loops(graph: NumberedGraph) -> DataFrame:
    """Return a ``(src, dst)`` self-loop for every vertex."""
    return graph.vertices.rows.select(col("v").alias("src"), col("v").alias("dst"))
