"""Queries over the stored link graph and the raw files of a newer crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.checkpoints import scratch_path
from tallymill.incremental.graph import IncrementalComponents, IncrementalGraph
from tallymill.jobs import graph as jobs
from tallymill.jobs.ingest import ingest_graph
from tallymill.operators.graph import (
    centrality,
    components,
    cycles,
    degrees,
    neighbourhoods,
)
from tallymill.plans.inputs import (
    CRAWL_CTE,
    STORED_GRAPH_CTE,
    read_crawl_graph,
    read_stored_graph,
)
from tallymill.sources import graph as files
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.runner import replay
from tallymill.streaming.totals import read_degrees, start_degrees


def _degrees_sql(edges: str) -> str:
    """Build a subquery that computes ``(id, in_degree, out_degree)`` from the given edge table."""
    return f"""(
        SELECT id, count(*) FILTER (is_in) AS in_degree, count(*) FILTER (NOT is_in) AS out_degree
        FROM (SELECT dst AS id, true AS is_in FROM {edges} UNION ALL SELECT src, false FROM {edges}) GROUP BY id
    )"""


def _components_sql(vertices: str, edges: str) -> str:
    """Build a subquery that computes ``(id, component)`` by propagating the minimum id until convergence."""
    return f"""(
        WITH RECURSIVE
        known AS (FROM {edges} WHERE src IN (SELECT id FROM {vertices}) AND dst IN (SELECT id FROM {vertices})),
        arcs AS MATERIALIZED (SELECT src, dst FROM known UNION SELECT dst, src FROM known),
        labels(id, component) USING KEY (id) AS (
            SELECT id, id FROM {vertices}
            UNION ALL
            SELECT dst, min(changed.component)
            FROM labels changed JOIN arcs ON src = changed.id JOIN recurring.labels held ON held.id = dst
            WHERE changed.component < held.component GROUP BY dst
        )
        FROM labels
    )"""


def graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end graph job on the crawl files and return its summary metrics."""
    vertex_path = table_path(data_dir, "vertex_file_lines")
    edge_path = table_path(data_dir, "edge_file_lines")
    return jobs.graph_report(
        spark, vertex_path, edge_path, scratch_path(spark, "graph_report")
    )


GRAPH_REPORT_SQL = f"""
WITH {CRAWL_CTE}, degrees AS {_degrees_sql("crawled_edges")},
sizes AS (SELECT count(*) AS size FROM {_components_sql("crawled_vertices", "crawled_edges")} GROUP BY component)
SELECT (SELECT count(*) FROM crawled_vertices) AS n_vertices, (SELECT count(*) FROM crawled_edges) AS n_edges,
       max(in_degree) AS max_in_degree, max(out_degree) AS max_out_degree,
       first(id ORDER BY in_degree DESC, id) AS top_id, (SELECT count(*) FROM sizes) AS n_components,
       (SELECT coalesce(max(size), 0) FROM sizes) AS largest_component
FROM degrees
"""


def graph_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the graph ingest job and return the stored record for each vertex line and edge line."""
    vertex_path = table_path(data_dir, "vertex_file_lines")
    edge_path = table_path(data_dir, "edge_file_lines")
    vertices, edges = ingest_graph(
        spark, vertex_path, edge_path, scratch_path(spark, "graph_ingest")
    )
    return (
        vertices.all_lines()
        .withColumn("kind", lit("vertex"))
        .unionByName(
            edges.all_lines().withColumn("kind", lit("edge")), allowMissingColumns=True
        )
        .select("kind", "line_id", "is_valid", "id", "title", "src", "dst")
    )


GRAPH_FILES_INGEST_SQL = f"""
WITH {CRAWL_CTE}
SELECT 'vertex' AS kind, line_id, id IS NOT NULL AS is_valid, id, title
FROM vertex_file_lines LEFT JOIN vertex_lines USING (line_id)
UNION ALL BY NAME
SELECT 'edge' AS kind, line_id, src IS NOT NULL AS is_valid, src, dst
FROM edge_file_lines LEFT JOIN crawled_edges USING (line_id)
"""


def first_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 150 edges of the crawl's edge file as a preview for inspection or plotting."""
    return files.first_edges(read_table(spark, data_dir, "edge_file_lines"), 150)


FIRST_EDGES_SQL = f"""
WITH {CRAWL_CTE} SELECT (row_number() OVER (ORDER BY line_id))::INT AS rank, src, dst FROM crawled_edges QUALIFY rank <= 150
"""


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawl's edge file through the degree stream and return the stored degrees."""
    output_path = scratch_path(spark, "degree_stream")
    replay(
        read_table(spark, data_dir, "edge_file_lines"),
        start_degrees,
        output_path,
        "line_id",
    )
    return read_degrees(spark, output_path)


STREAM_DEGREES_SQL = f"WITH {CRAWL_CTE} SELECT * FROM {_degrees_sql('crawled_edges')}"


def graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl into a copy of the stored graph and return each vertex with its merge outcome and degrees."""
    graph_store = IncrementalGraph(spark, scratch_path(spark, "graph"))
    graph_store.seed(read_stored_graph(spark, data_dir))
    graph_store.load(read_crawl_graph(spark, data_dir), "newer crawl")
    return degrees.with_degrees(graph_store.vertices.read(), graph_store.edges.read())


GRAPH_UPSERT_SQL = f"""
WITH {STORED_GRAPH_CTE}, {CRAWL_CTE},
merged AS (FROM edges UNION ALL (SELECT src, dst FROM crawled_edges EXCEPT FROM edges))
SELECT id, coalesce(crawled.title, kept.title) AS title,
       CASE WHEN kept.id IS NULL THEN 'inserted'
            WHEN crawled.id IS NOT NULL AND crawled.title IS DISTINCT FROM kept.title THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree
FROM vertices kept FULL JOIN crawled_vertices crawled USING (id) LEFT JOIN {_degrees_sql("merged")} USING (id)
"""


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity issues in the stored vertex and edge tables, as a check before running graph jobs."""
    return degrees.graph_integrity_audit(read_stored_graph(spark, data_dir))


GRAPH_INTEGRITY_AUDIT_SQL = f"""
WITH {STORED_GRAPH_CTE}, repeated AS (SELECT id FROM graph_vertices GROUP BY id HAVING count(id) > 1)
SELECT (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) - count(id) FROM graph_vertices) AS n_null_ids,
       (SELECT count(*) FROM repeated) AS n_repeated_ids,
       count(*) AS n_edges, (SELECT count(*) FROM graph_edges) - count(*) AS n_null_edges,
       count(*) FILTER (src = dst) AS n_self_loops, count(*) - count(DISTINCT (src, dst)) AS n_parallel,
       count(*) - (SELECT count(*) FROM links) AS n_dangling,
       (SELECT count(*) FROM vertices ANTI JOIN {_degrees_sql("edges")} USING (id)) AS n_isolated
FROM edges
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each id that appears in an edge."""
    return degrees.vertex_degrees(read_table(spark, data_dir, "graph_edges"))


VERTEX_DEGREES_SQL = f"WITH {STORED_GRAPH_CTE} SELECT * FROM {_degrees_sql('edges')}"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each id with at least one incoming edge."""
    return degrees.in_degrees(read_table(spark, data_dir, "graph_edges"))


IN_DEGREES_SQL = f"WITH {STORED_GRAPH_CTE} SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each id with at least one outgoing edge."""
    return degrees.out_degrees(read_table(spark, data_dir, "graph_edges"))


OUT_DEGREES_SQL = f"WITH {STORED_GRAPH_CTE} SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"


def max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum in-degree and maximum out-degree."""
    return degrees.max_degrees(vertex_degrees(spark, data_dir))


MAX_DEGREES_SQL = f"""
SELECT max(in_degree) AS max_in_degree, max(out_degree) AS max_out_degree FROM ({VERTEX_DEGREES_SQL})
"""


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ids by in-degree."""
    return degrees.top_in_degree(in_degrees(spark, data_dir))


TOP_IN_DEGREE_SQL = f"""
SELECT (row_number() OVER (ORDER BY in_degree DESC, id))::INT AS rank, * FROM ({IN_DEGREES_SQL}) QUALIFY rank <= 10
"""


def most_linked_vertex_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vertex rows for the ids in :func:`top_in_degree`, including duplicates."""
    return degrees.lookup_vertices(
        read_table(spark, data_dir, "graph_vertices"), top_in_degree(spark, data_dir)
    )


MOST_LINKED_VERTEX_ROWS_SQL = (
    f"SELECT * FROM graph_vertices SEMI JOIN ({TOP_IN_DEGREE_SQL}) USING (id)"
)


def most_linked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ids by in-degree, with their titles."""
    return degrees.most_linked_vertices(read_stored_graph(spark, data_dir))


MOST_LINKED_VERTICES_SQL = f"""
WITH {STORED_GRAPH_CTE}
SELECT rank, id, in_degree, vertices.id IS NOT NULL AS is_vertex, title
FROM ({TOP_IN_DEGREE_SQL}) LEFT JOIN vertices USING (id)
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by in-degree and by out-degree."""
    return degrees.degree_distribution(read_stored_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {STORED_GRAPH_CTE}
SELECT direction, degree, count(*) AS n_vertices,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS n_at_least
FROM (
    SELECT 'in' AS direction, count(dst) AS degree FROM vertices LEFT JOIN edges ON dst = id GROUP BY id
    UNION ALL SELECT 'out', count(src) FROM vertices LEFT JOIN edges ON src = id GROUP BY id
)
GROUP BY direction, degree
"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangle count and local clustering coefficient of each vertex."""
    return neighbourhoods.triangle_counts(read_stored_graph(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {STORED_GRAPH_CTE},
pairs AS (SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM links WHERE src <> dst),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS id
    FROM pairs a JOIN pairs b ON b.low = a.high JOIN pairs c ON c.low = a.low AND c.high = b.high
),
ends AS (SELECT unnest([low, high]) AS id FROM pairs)
SELECT *, if(n_neighbours < 2, 0, 2 * n_triangles / (n_neighbours * (n_neighbours - 1))) AS clustering
FROM (
    SELECT id, (SELECT count(*) FROM ends WHERE ends.id = vertices.id) AS n_neighbours,
           (SELECT count(*) FROM corners WHERE corners.id = vertices.id) AS n_triangles
    FROM vertices
)
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its connected component."""
    return components.connected_components(read_stored_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""
WITH {STORED_GRAPH_CTE} SELECT id, title, component FROM vertices JOIN {_components_sql("vertices", "edges")} USING (id)
"""


def component_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 150 vertices in descending order of component id."""
    return components.list_components(connected_components(spark, data_dir))


COMPONENT_LISTING_SQL = f"""
SELECT (row_number() OVER (ORDER BY component DESC, id))::INT AS rank, *
FROM ({CONNECTED_COMPONENTS_SQL}) QUALIFY rank <= 150
"""


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected component's size and its vertex with the highest in-degree."""
    return components.component_summary(read_stored_graph(spark, data_dir))


COMPONENT_SUMMARY_SQL = f"""
WITH {STORED_GRAPH_CTE},
members AS (
    SELECT id, title, component, count(dst) AS in_degree
    FROM ({CONNECTED_COMPONENTS_SQL}) LEFT JOIN links ON dst = id GROUP BY ALL
)
SELECT component, count(*) AS n_vertices, sum(in_degree)::BIGINT AS n_edges,
       first(id ORDER BY in_degree DESC, id) AS top_id, max(in_degree) AS top_in_degree,
       first(title ORDER BY in_degree DESC, id) AS top_title
FROM members GROUP BY component
"""


def components_after_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph's components, update them with the crawl, and return each vertex's old and new component."""
    component_store = IncrementalComponents(spark, scratch_path(spark, "components"))
    component_store.seed(read_stored_graph(spark, data_dir))
    component_store.load(read_crawl_graph(spark, data_dir), "newer crawl")
    return component_store.labels.read()


COMPONENTS_AFTER_CRAWL_SQL = f"""
WITH {STORED_GRAPH_CTE}, {CRAWL_CTE},
all_vertices AS (SELECT id FROM vertices UNION SELECT id FROM crawled_vertices),
all_edges AS (FROM edges UNION SELECT src, dst FROM crawled_edges)
SELECT id, earlier.component AS old_component, later.component
FROM {_components_sql("all_vertices", "all_edges")} later
LEFT JOIN {_components_sql("vertices", "edges")} earlier USING (id)
"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its strongly connected component."""
    return cycles.strong_components(read_stored_graph(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its community of densely connected vertices."""
    return neighbourhoods.link_communities(read_stored_graph(spark, data_dir))


def vertex_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each vertex."""
    return centrality.pagerank(read_stored_graph(spark, data_dir))


def hops_to_most_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in hops from each vertex to the vertex with the highest in-degree."""
    return centrality.hops_to_most_linked(read_stored_graph(spark, data_dir))


def approx_vertex_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within three hops."""
    return centrality.approx_vertex_reach(read_stored_graph(spark, data_dir))


def related_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the related-articles job and return each article's five most similar articles, flagging those it links to."""
    table_paths = [
        table_path(data_dir, name) for name in ("graph_vertices", "graph_edges")
    ]
    return jobs.related_vertices(
        spark, *table_paths, scratch_path(spark, "related_vertices")
    )


RELATED_VERTICES_SQL = f"""
WITH {STORED_GRAPH_CTE},
cites AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM (SELECT DISTINCT * FROM links WHERE src <> dst)),
pairs AS (
    SELECT one.dst AS id, other.dst AS related_id, count(*) AS n_shared,
           count(*) / (one.n + other.n - count(*)) AS similarity
    FROM cites one JOIN cites other ON one.src = other.src AND one.dst <> other.dst
    GROUP BY one.dst, other.dst, one.n, other.n
)
SELECT pairs.id, (row_number() OVER (PARTITION BY pairs.id ORDER BY similarity DESC, related_id))::INT AS rank,
       related_id, title AS related_title, n_shared, similarity, src IS NOT NULL AS is_linked
FROM pairs JOIN vertices ON vertices.id = related_id LEFT JOIN cites ON src = pairs.id AND dst = related_id
QUALIFY rank <= 5
"""


def graph_backlink_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backlink job, which stores the graph by destination, and return each stored link with both titles."""
    table_paths = [
        table_path(data_dir, name) for name in ("graph_vertices", "graph_edges")
    ]
    return jobs.graph_backlink_store(
        spark, *table_paths, scratch_path(spark, "backlink_store")
    )


GRAPH_BACKLINK_STORE_SQL = f"""
WITH {STORED_GRAPH_CTE}
SELECT dst, src, target.title AS dst_title, source.title AS src_title, count(*) AS n_edges,
       target.id IS NULL OR source.id IS NULL AS is_dangling
FROM edges LEFT JOIN vertices target ON target.id = dst LEFT JOIN vertices source ON source.id = src GROUP BY ALL
"""
