"""Bucketed graph storage optimized for querying incoming links.

Edges and vertices are both bucketed by ``slot``, so every edge is co-located with its destination vertex and the two
join without a shuffle. A slot combines a shard number and an id. Most ids have only shard 0. A *hub*, whose edges would
skew one bucket, is salted across as many shards as it needs, and its vertex row is replicated to each.

An edge's source vertex is in another bucket, so its title is denormalized onto the edge at write time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallymill.checkpoints import snapshot
from tallymill.operators.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    distinct_vertices,
    drop_null_edges,
)
from tallymill.operators.skew import salted_lookup, slice_count
from tallymill.sources.buckets import read_bucketed, write_bucketed
from tallymill.sources.sinks import publish

# The target shard size is an average bucket divided by _SHARDS_PER_BUCKET, but at least _MIN_SHARD_EDGES.
_SHARDS_PER_BUCKET = 4
_MIN_SHARD_EDGES = 100


def write_backlinks(graph: Graph, path: str, n_buckets: int = 0) -> "BacklinkStore":
    """Write the ``vertices``, ``edges`` and ``hubs`` tables under ``path``. A rerun overwrites all three together.

    Vertices are deduplicated by non-null id, keeping the smallest title. Parallel edges are aggregated into one row
    with a count, and only edges with a null endpoint are dropped. By default, ``n_buckets`` is derived from graph size.
    """
    spark = graph.edges.sparkSession
    vertices = snapshot(distinct_vertices(graph.vertices))
    pairs = snapshot(
        drop_null_edges(graph.edges)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("n_edges"))
    )
    n_buckets = n_buckets or max(slice_count(vertices), slice_count(pairs))

    # Fewer than _SHARDS_PER_BUCKET * n_buckets ids can exceed this size, which bounds the broadcast of the hubs.
    shard_size = max(pairs.count / (_SHARDS_PER_BUCKET * n_buckets), _MIN_SHARD_EDGES)
    shards = pairs.rows.groupBy(col("dst").alias("id")).agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    hubs = snapshot(shards.where("n_shards > 1"))
    n_shards = coalesce("n_shards", lit(1))

    sources = vertices.rows.select(
        col("id").alias("src"), struct("title").alias("source")
    )
    edges = salted_lookup(pairs, sources, ["src"], "left").join(
        broadcast(hubs.rows.toDF("dst", "n_shards")), "dst", "left"
    )
    edges = edges.select(
        _slot(pmod(xxhash64("src"), n_shards), col("dst")),
        "dst",
        "src",
        col("source.title").alias("src_title"),
        col("source").isNotNull().alias("src_is_vertex"),
        "n_edges",
    )
    replicated = vertices.rows.join(broadcast(hubs.rows), "id", "left")
    replicated = replicated.withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
    replicated = replicated.select(
        _slot(col("shard"), col("id")), "id", "title", "shard"
    )

    def write_tables(output_dir: str) -> None:
        hubs.rows.write.parquet(f"{output_dir}/hubs")
        write_bucketed(replicated, f"{output_dir}/vertices", "slot", n_buckets)
        write_bucketed(edges, f"{output_dir}/edges", "slot", n_buckets, then_by=["src"])

    publish(spark, path, write_tables)
    for checkpoint in (vertices, pairs, hubs):
        checkpoint.discard()
    return BacklinkStore(spark, path)


class BacklinkStore:
    """Reader for the tables that :func:`write_backlinks` wrote under ``path``, in this session or an earlier one."""

    def __init__(self, spark: SparkSession, path: str):
        self._edges = read_bucketed(spark, f"{path}/edges")
        self._vertices = read_bucketed(spark, f"{path}/vertices")
        self._hubs_path = f"{path}/hubs"

    def vertices(self) -> DataFrame:
        """Return one ``(id, title)`` row per vertex."""
        return self._vertices.where("shard = 0").select("id", "title")

    def links(self) -> DataFrame:
        """Return ``(dst, src, dst_title, src_title, n_edges, is_dangling)`` for every linked pair, without a shuffle.

        If an endpoint is not a known vertex, its title is null and the link is flagged as dangling.
        """
        return _with_titles(self._edges, self._vertices)

    def links_into(self, vertex_id: str) -> DataFrame:
        """Return the :meth:`links` into ``vertex_id``, which need not be a known vertex. Only its buckets are read."""
        hub = (
            self._edges.sparkSession.read.parquet(self._hubs_path)
            .where(col("id") == vertex_id)
            .first()
        )
        slot_filter = col("slot").isin(
            [f"{shard}:{vertex_id}" for shard in range(hub.n_shards if hub else 1)]
        )
        return _with_titles(
            self._edges.where(slot_filter), self._vertices.where(slot_filter)
        )


def _slot(shard: Column, vertex_id: Column) -> Column:
    return concat_ws(":", shard, vertex_id).alias("slot")


def _with_titles(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark prunes buckets only if the plan uses bucketing, which a broadcast join would not.
    joined = edges.join(vertices.hint("merge"), "slot", "left")
    is_dangling = col("id").isNull() | ~col("src_is_vertex")
    titles = col("title").alias("dst_title"), "src_title"
    return joined.select(
        "dst", "src", *titles, "n_edges", is_dangling.alias("is_dangling")
    )
