"""Top-k related vertices by Jaccard similarity of their sources (in-neighbours), ignoring self-loops and dangling edges.

A source with out-degree d generates d^2 pairs, which is too many for a *heavy* source: one whose out-degree exceeds 512
or the square root of the edge count. Heavy sources therefore contribute only each vertex's top candidates, scored on
shared heavy sources alone. Results remain exact, since a shared light source can only raise a score and generates the
pair anyway.

A vertex receives one candidate row per light source, holding that source's targets and the fields needed to score them.
Its pairs are generated, aggregated and pruned to the top k in the receiving task, and are never materialized. A pair
with a high combined in-degree is scored only at the lower-degree vertex, which emits it in both directions. A high-degree
vertex thus receives only the top k from each task, rather than all of its lower-degree candidates.

Among vertices with a given set of heavy sources, the k + 1 with the lowest in-degree rank highest for any vertex that
shares exactly that set. A *narrow* vertex, which has few heavy sources, is therefore indexed by every subset of them and
looks up the top k + 1 per subset, at a cost independent of graph size. Only a vertex with too many subsets is joined to
the other targets of its heavy sources, and those pairs are pruned to the top k + 1 before the shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_min,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    getbit,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot, compute_snapshot
from tallymill.functions.aggregates import total
from tallymill.operators.graph.model import ENDPOINT_COLUMNS, Graph, number_graph
from tallymill.operators.ranking import top_rows_per_group
from tallymill.operators.skew import (
    estimate_hot_keys,
    salted_lookup,
    many_to_many_join,
    salted_join,
)

# Maximum number of heavy sources for a narrow vertex. Bounds the row explosion from enumerating subsets.
_MAX_NARROW_SOURCES = 14
# Maximum number of pairs generated per edge of a light source, regardless of graph size.
_MAX_LIGHT_DEGREE = 512
_PAIRS_PER_TASK = 500_000
# Above this many sources, a vertex's candidates are salted across tasks, and a pair is scored at only one of its vertices.
_SOURCES_PER_PIECE = _PAIRS_PER_TASK // _MAX_LIGHT_DEGREE


def related_vertices(graph: Graph, k: int = 5) -> DataFrame:
    """Return each vertex's top ``k`` matches as ``(id, rank, related_id, related_title, n_shared, similarity, is_linked)``.

    ``similarity`` is the Jaccard similarity of the two source sets. Ties are broken by ascending id.
    ``is_linked`` indicates whether the vertex already has an edge to the related vertex.
    """
    numbered = number_graph(graph)
    vertices, links = numbered.vertices.rows, snapshot(
        numbered.edges.where("src <> dst").distinct()
    )
    source_degrees = links.rows.groupBy("src").agg(count("*").alias("degree"))
    source_degrees = source_degrees.withColumn(
        "is_heavy", col("degree") > min(math.isqrt(links.count), _MAX_LIGHT_DEGREE)
    )
    links = links.replace_with(salted_lookup(links, source_degrees, ["src"]))
    targets = _build_targets(links.rows, k)

    def compute_top_pairs() -> DataFrame:
        ranked = top_rows_per_group(
            _scored_pairs(links, targets, k), ["src"], k, [desc("similarity"), "dst"]
        )
        # The ranked rows are still partitioned by src, so joining the vertex id here avoids reshuffling them.
        ranked_with_ids = ranked.join(
            vertices.select(col("v").alias("src"), "id"), "src"
        )
        return ranked_with_ids.join(
            links.rows.drop("degree"), list(ENDPOINT_COLUMNS), "left"
        ).drop("src")

    top_pairs = compute_snapshot(compute_top_pairs)
    links.discard()
    targets.discard()

    enriched = salted_lookup(
        top_pairs, vertices.toDF("dst", "related_id", "related_title"), ["dst"]
    )
    is_linked = col("is_heavy").isNotNull().alias("is_linked")
    return enriched.select(
        "id", "rank", "related_id", "related_title", "n_shared", "similarity", is_linked
    )


def _jaccard_similarity(n_shared: Column) -> Column:
    return n_shared / (col("src.n") + col("dst.n") - n_shared)


def _target_struct() -> Column:
    """Build a struct of the fields needed to score a vertex. The structs sort by in-degree first."""
    return struct("n", "v", "heavy")


def _is_scored_by_partner(partner: Column) -> Column:
    """Return whether the ``(src, partner)`` pair is scored only on the partner's side."""
    return (partner["n"] + col("src.n") > _SOURCES_PER_PIECE) & (partner <= col("src"))


def _build_targets(links: DataFrame, k: int) -> Snapshot:
    """Return ``(v, n, heavy, is_narrow, n_offered)`` for each target.

    A target is narrow if enumerating subsets generates no more pairs than joining on its heavy sources.
    """
    heavy_sources = sort_array(collect_list(when(col("is_heavy"), col("src"))))
    n_heavy = count_if("is_heavy")
    is_narrow = (n_heavy <= _MAX_NARROW_SOURCES) & (
        F.pow(2, n_heavy) * (k + 1) <= total("degree", col("is_heavy"))
    )
    target_stats = links.groupBy("dst").agg(
        count("*"), heavy_sources, is_narrow, total("degree", ~col("is_heavy"))
    )
    has_heavy = size("heavy") > 0
    return snapshot(
        target_stats.toDF("v", "n", "heavy", "is_narrow", "n_offered"),
        n_with_heavy=count_if(has_heavy),
        n_wide=count_if(has_heavy & ~col("is_narrow")),
        n_offered=total("n_offered"),
    )


def _generate_candidates(links: Snapshot, targets: Snapshot, k: int) -> DataFrame:
    """Return ``(src, partners, n_light)``: each target's candidates per light source, plus its top heavy-source matches."""
    enriched = salted_lookup(
        links,
        targets.rows.select(col("v").alias("dst"), _target_struct().alias("target")),
        ["dst"],
    )
    light_links = enriched.where("NOT is_heavy AND degree > 1").repartition(
        _task_count(links, links.count), "src"
    )
    adjacency_lists = light_links.groupBy("src").agg(
        collect_list("target").alias("partners")
    )
    candidates = adjacency_lists.select(
        explode("partners").alias("src"), "partners", lit(1).alias("n_light")
    )
    if targets.metrics["n_with_heavy"]:
        top_partners = _top_partners_by_heavy_sources(targets, k + 1).select(
            _target_struct().alias("src"), "partners"
        )
        # The partner that scores a pair may not have selected this vertex, so also emit the reverse candidate.
        reverse_candidates = transform(
            F.filter("partners", _is_scored_by_partner),
            lambda x: struct(x.alias("src"), array("src").alias("partners")),
        )
        candidates = candidates.union(
            top_partners.select(
                inline(array_append(reverse_candidates, struct("src", "partners"))),
                lit(0),
            )
        )
    return candidates


def _scored_pairs(links: Snapshot, targets: Snapshot, k: int) -> DataFrame:
    """Return ``(src, dst, n_shared, similarity)`` for a superset of every target's top ``k`` pairs."""
    n_salts = ceil(col("src.n") / _SOURCES_PER_PIECE)
    needs_filter = 2 * col("src.n") > _SOURCES_PER_PIECE
    to_score = when(
        needs_filter, F.filter("partners", lambda x: ~_is_scored_by_partner(x))
    ).otherwise(col("partners"))
    batches = when(n_salts > 1, transform(to_score, lambda x: array(x))).otherwise(
        array(to_score)
    )
    candidates = _generate_candidates(links, targets, k).withColumn(
        "partners", explode(batches)
    )
    salt = pmod(xxhash64(get("partners", 0)["v"]), n_salts).alias("piece")
    n_tasks = _task_count(
        links, targets.metrics["n_offered"] + (k + 1) * targets.metrics["n_with_heavy"]
    )
    # Flat arrays are more compact than structs. A partner's heavy sources are needed only if the vertex also has some.
    partner_heavy_sources = when(size("src.heavy") > 0, col("partners.heavy")).alias(
        "heavies"
    )
    partner_columns = (
        col("partners.v").alias("ids"),
        col("partners.n").alias("sizes"),
        partner_heavy_sources,
    )
    repartitioned = candidates.select(
        "src.*", "n_light", salt, *partner_columns
    ).repartition(n_tasks, "v", "piece")

    exploded = repartitioned.select("*", posexplode("ids").alias("place", "partner"))
    index = col("place")
    n_shared_heavy = zeroifnull(
        array_size(array_intersect("heavy", col("heavies")[index]))
    )
    n_shared = F.sum("n_light") + F.max(n_shared_heavy)
    degree_sum = F.max(col("n") + col("sizes")[index])
    by_pair = exploded.where("v <> partner").groupBy("v", "piece", "partner")
    pairs = by_pair.agg(n_shared.alias("n_shared"), degree_sum.alias("n_both"))
    similarity = col("n_shared") / (col("n_both") - col("n_shared"))
    reverse_flags = when(
        col("n_both") > _SOURCES_PER_PIECE, lit([False, True])
    ).otherwise(lit([False]))
    src = when(col("is_turned"), col("partner")).otherwise(col("v"))
    dst = when(col("is_turned"), col("v")).otherwise(col("partner"))
    directed = pairs.withColumn("is_turned", explode(reverse_flags))
    return directed.select(src, dst, "n_shared", similarity).toDF(
        *ENDPOINT_COLUMNS, "n_shared", "similarity"
    )


def _task_count(links: Snapshot, n_pairs: int) -> int:
    """Return a task count high enough to use every core and fit each task's pairs in memory."""
    return max(
        links.rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_pairs / _PAIRS_PER_TASK),
    )


def _top_partners_by_heavy_sources(targets: Snapshot, top_n: int) -> DataFrame:
    """Add ``partners``, computed once per distinct ``(heavy, n)``. The list may include the vertex itself."""
    with_heavy = targets.rows.where(size("heavy") > 0)
    key_columns = ["heavy", "n"]
    queries = materialize(
        with_heavy.groupBy(*key_columns, "is_narrow").agg(F.min("v").alias("v"))
    )
    candidates = materialize(
        top_rows_per_group(with_heavy, ["heavy"], top_n, ["n", "v"])
    )

    scored = _scores_by_subset(
        queries.where("is_narrow"), candidates.where("is_narrow"), top_n
    )
    if targets.metrics["n_wide"]:
        scored = scored.union(_scores_by_source(queries, candidates))
    top_pairs = top_rows_per_group(
        scored.toDF("v", "partner", "score"), ["v"], top_n, [desc("score"), "partner"]
    )
    partners = candidates.select(
        col("v").alias("partner"), _target_struct().alias("target")
    )
    enriched = salted_lookup(snapshot(top_pairs), partners, ["partner"])
    partner_lists = (
        enriched.groupBy("v")
        .agg(collect_list("target").alias("partners"))
        .join(queries, "v")
    )
    return salted_lookup(
        targets, partner_lists.select(*key_columns, "partners"), key_columns
    )


def _scores_by_subset(
    queries: DataFrame, candidates: DataFrame, top_n: int
) -> DataFrame:
    """Score pairs of narrow vertices. Only pairs that rank outside ``top_n`` can have an underestimated score."""

    def explode_subsets(df: DataFrame, endpoint: str) -> DataFrame:
        masks = sequence(lit(1), F.pow(2, size("heavy")).cast("int") - 1)
        subset = F.filter("heavy", lambda _, index: getbit("mask", index) == 1)
        return df.withColumn("mask", explode(masks)).select(
            subset.alias("subset"), struct("n", "v").alias(endpoint)
        )

    top_candidates = top_rows_per_group(
        explode_subsets(candidates, "dst"), ["subset"], top_n, ["dst"]
    )
    top_candidates = top_candidates.groupBy("subset").agg(
        collect_list("dst").alias("dst")
    )
    query_subsets = explode_subsets(queries, "src")
    joined = salted_join(
        query_subsets,
        top_candidates,
        ["subset"],
        estimate_hot_keys(query_subsets, ["subset"]),
    )
    return (
        joined.withColumn("dst", explode("dst"))
        .groupBy("src.v", "dst.v")
        .agg(F.max(_jaccard_similarity(size("subset"))))
    )


def _scores_by_source(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score pairs that include a non-narrow vertex. Each pair is emitted once, for its minimum shared heavy source."""

    def explode_sources(df: DataFrame, endpoint: str) -> DataFrame:
        return df.select(
            explode("heavy").alias("source"),
            "is_narrow",
            struct("v", "n", "heavy").alias(endpoint),
        )

    partner_narrow_flags = when(col("is_narrow"), lit([False])).otherwise(
        lit([False, True])
    )
    query_sources = explode_sources(
        queries.withColumn("is_narrow", explode(partner_narrow_flags)), "src"
    )
    joined = many_to_many_join(
        query_sources, explode_sources(candidates, "dst"), ["source", "is_narrow"]
    )
    shared_sources = array_intersect("src.heavy", "dst.heavy")
    return joined.where(array_min(shared_sources) == col("source")).select(
        "src.v", "dst.v", _jaccard_similarity(size(shared_sources))
    )
