"""Incrementally update a stored graph and its connected component labels as new crawls arrive.

Each load commits to two tables in sequence. If it fails between the commits, a rerun skips the first and completes
the second.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot, temporary_snapshots
from tallymill.incremental.table import IncrementalTable
from tallymill.operators.graph.components import (
    component_roots,
    connected_components,
    label_components,
)
from tallymill.operators.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    distinct_vertices,
    mark_dangling,
    remap_endpoints,
    drop_null_edges,
)
from tallymill.operators.skew import (
    estimate_hot_keys,
    salted_lookup,
    salted_join,
    with_key_match,
    prefilter_by_keys,
)

_VERTEX_BUCKETS = 16


class IncrementalGraph:
    """Vertex and edge tables under ``path``. Each vertex's ``outcome`` records how the latest crawl affected it."""

    def __init__(self, spark: SparkSession, path: str):
        self.vertices = IncrementalTable(
            spark,
            f"{path}/vertices",
            pmod(F.hash("id"), _VERTEX_BUCKETS).cast("string"),
        )
        self.edges = IncrementalTable(spark, f"{path}/edges")

    def seed(self, graph: Graph) -> None:
        """Initialize the tables from ``graph``, dropping null and duplicate IDs and edges with a null endpoint.

        The input is not modified.
        """
        self.vertices.append(
            "seed",
            distinct_vertices(graph.vertices).withColumn("outcome", lit("unchanged")),
        )
        self.edges.append("seed", drop_null_edges(graph.edges))

    def load(self, crawl: Graph, delivery: str) -> None:
        """Upsert a crawl's vertices and titles, and append its distinct edges that are not already stored.

        Only the existing rows referenced by the crawl are shuffled.
        """
        if not self.vertices.has(delivery):
            self._load_vertices(distinct_vertices(crawl.vertices), delivery)
        if not self.edges.has(delivery):
            edges = snapshot(drop_null_edges(crawl.edges).distinct())
            existing = with_key_match(
                self.edges.read(), edges.rows, edges.count, ENDPOINT_COLUMNS
            ).where("may_match")
            self.edges.append(
                delivery,
                edges.rows.join(
                    existing.distinct(), list(ENDPOINT_COLUMNS), "left_anti"
                ),
            )
            edges.discard()

    def _load_vertices(self, vertices: DataFrame, delivery: str) -> None:
        # Include the vertices changed by the previous crawl so that the merge resets their outcome.
        previously_changed = self.vertices.read().where(col("outcome") != "unchanged")
        changes = snapshot(
            vertices.withColumn("outcome", lit("crawled")).unionByName(
                previously_changed
            )
        )
        self.vertices.upsert_keys(delivery, changes, ["id"], _merge_vertex_titles)
        changes.discard()


def _merge_vertex_titles(stored: DataFrame, changes: DataFrame) -> DataFrame:
    crawled = changes.where(col("outcome") == "crawled").select(
        "id", struct("title").alias("crawled")
    )
    title = coalesce("crawled", "stored")["title"]
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(title.eqNullSafe(col("stored.title")), "unchanged")
        .otherwise("updated")
    )
    joined = stored.select("id", struct("title").alias("stored")).join(
        crawled, "id", "full"
    )
    return joined.select("id", title.alias("title"), outcome.alias("outcome"))


class ComponentLabelStore:
    """Vertex-to-component mapping, stored so that each crawl writes only its changes.

    Each vertex is stored once with its initial label, in the ``newcomers`` partition until the next crawl and in
    ``members`` afterwards. The ``merges`` partition maps initial labels to their components before and after the
    latest crawl.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(spark, path, col("kind"))
        if "all" in self._table.partitions():
            raise ValueError(
                f"{path} was written by an earlier release. Seed a new table."
            )

    def has(self, delivery: str) -> bool:
        return self._table.has(delivery)

    def read(self, ids: Snapshot | None = None) -> DataFrame:
        """Return ``(id, old_component, component)`` per vertex. Prefiltering by ``ids`` may leave extra vertices."""
        vertices = self._table.read(["members", "newcomers"]).select(
            "id", "kind", col("component").alias("label")
        )
        vertices = prefilter_by_keys(vertices, ids, ["id"]) if ids else vertices
        merges = (
            self._table.read(["merges"]).drop("kind").withColumnRenamed("id", "label")
        )
        old_component = when(
            col("kind") == "members", coalesce("old_component", "label")
        )
        return salted_join(
            vertices, merges, ["label"], estimate_hot_keys(vertices, ["label"]), "left"
        ).select(
            "id",
            old_component.alias("old_component"),
            coalesce("component", "label").alias("component"),
        )

    def seed(self, components: DataFrame) -> None:
        self._table.append(
            "seed", _to_label_schema(components, "members", "component", "component")
        )

    def update(self, delivery: str, new_ids: DataFrame, label_map: DataFrame) -> None:
        """Add new vertices as singleton components, then remap each ``label`` in ``label_map`` to its ``component``."""
        existing = self._table.read(["merges"]).select(
            "id", col("component").alias("label")
        )
        merges = salted_lookup(
            snapshot(existing.union(label_map.select("label", "label"))),
            label_map,
            ["label"],
            "left",
        )
        merges = merges.withColumn("component", coalesce("component", "label")).where(
            "id <> component"
        )
        changes = (
            _to_label_schema(merges, "merges", "label", "component")
            .union(_to_label_schema(new_ids, "newcomers", "id", "id"))
            .union(self._table.read(["newcomers"]).withColumn("kind", lit("members")))
        )
        self._table.append(delivery, changes, replacing=["merges", "newcomers"])


def _to_label_schema(
    df: DataFrame, kind: str, old_label_col: str, new_label_col: str
) -> DataFrame:
    return df.select("id", old_label_col, new_label_col, lit(kind)).toDF(
        "id", "old_component", "component", "kind"
    )


class IncrementalComponents:
    """Incrementally maintained connected components, stored under ``path``.

    ``labels (id, old_component, component)`` holds each vertex's component before and after the latest crawl. The
    labels capture the connectivity of earlier edges, so those are not needed again. Dangling edges, which have an
    unknown endpoint, are the exception: they stay in ``waiting`` until a crawl adds the missing vertex.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.labels = ComponentLabelStore(spark, f"{path}/labels")
        self.waiting = IncrementalTable(spark, f"{path}/waiting")

    def seed(self, graph: Graph) -> None:
        """Compute and store the connected components of the full graph."""
        if not self.labels.has("seed"):
            self.labels.seed(connected_components(graph))
        self._keep_waiting(
            "seed", drop_null_edges(graph.edges), distinct_vertices(graph.vertices)
        )

    def load(self, crawl: Graph, delivery: str) -> None:
        """Merge a crawl, computing components only on the small contracted graph of labels that its edges connect."""
        if self.waiting.has(delivery):
            return
        with temporary_snapshots():
            edges = snapshot(
                drop_null_edges(crawl.edges).unionByName(self.waiting.read()).distinct()
            )
            referenced_vertices = self._named_vertices(crawl.vertices, edges.rows)
            if not self.labels.has(delivery):
                roots = component_roots(
                    remap_endpoints(edges, referenced_vertices.select("id", "label"))
                ).toDF("id", "root")
                label_map = label_components(roots).select(
                    col("id").alias("label"), "component"
                )
                self.labels.update(
                    delivery, referenced_vertices.where("is_new"), label_map
                )
            self._keep_waiting(delivery, edges, referenced_vertices)

    def _named_vertices(
        self, crawled_vertices: DataFrame, edges: DataFrame
    ) -> DataFrame:
        """Return ``(id, label, is_new)`` for crawled vertices and existing vertices that are endpoints of ``edges``."""
        vertex_refs = crawled_vertices.select(
            "id", lit(True).alias("is_crawled")
        ).dropna()
        vertex_refs = vertex_refs.union(
            edges.select(explode(array(*ENDPOINT_COLUMNS)), lit(False))
        )
        ids = snapshot(
            vertex_refs.groupBy("id").agg(bool_or("is_crawled").alias("is_crawled"))
        )
        known_vertices = ids.rows.join(self.labels.read(ids), "id", "left").where(
            "is_crawled OR component IS NOT NULL"
        )
        label = coalesce("component", "id").alias("label")
        return materialize(
            known_vertices.select("id", label, isnull("component").alias("is_new"))
        )

    def _keep_waiting(
        self, delivery: str, edges: DataFrame | Snapshot, vertices: DataFrame
    ) -> None:
        dangling_edges = mark_dangling(edges, vertices).where("is_dangling")
        self.waiting.overwrite(
            delivery, dangling_edges.select(*ENDPOINT_COLUMNS).distinct()
        )
