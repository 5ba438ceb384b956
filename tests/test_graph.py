import random
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill import checkpoints
from tallymill.operators.graph import (
    centrality,
    components,
    cycles,
    degrees,
    neighbourhoods,
    similarity,
)
from tallymill.operators.graph.model import build_graph
from tallymill.plans.inputs import read_stored_graph
from tallymill.sources.tables import table_path
from tests import odd_rows
from tests.builders import collect_column, make_df, make_graph, write_tables
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss, count_shuffled_rows
from tests.examples import EDGES, VERTICES
from tests.plain_graph import ReferenceGraph


def make_complex_graph():
    """Build a graph from the edge-case rows, two cycles joined by a chain, a bidirectional hub and random edges."""
    rng = random.Random(7)
    ids = [f"n{i}" for i in range(50)]
    rng.shuffle(ids)
    edges = [*pairwise(ids[:16]), (ids[4], ids[0]), (ids[15], ids[11])]
    edges += [(spoke, ids[16]) for spoke in ids[17:35]] + [
        (ids[16], spoke) for spoke in ids[28:40]
    ]
    edges += [tuple(rng.choices(ids[20:], k=2)) for _ in range(30)]
    edge_case_ids = [vertex for vertex, _ in odd_rows.TABLES["graph_vertices"]]
    return make_graph(ids + edge_case_ids, edges + odd_rows.TABLES["graph_edges"])


@pytest.fixture(params=["stored", "tangle"])
def graph(spark, small_data, request):
    if request.param == "stored":
        return read_stored_graph(spark, small_data)
    request.getfixturevalue("as_if_large")
    return make_complex_graph()


@pytest.fixture
def plain(graph):
    return ReferenceGraph(collect_column(graph.vertices, "id"), graph.edges.collect())


@pytest.fixture
def chain(spark):
    """Return a path graph of 5000 numeric ids, each with an edge to the previous id."""
    return build_graph(
        spark.range(5000), spark.range(4999).selectExpr("id + 1 AS src", "id AS dst")
    )


@pytest.fixture
def snapshots():
    """Yield a spy that counts snapshot writes, one per algorithm step."""
    with mock.patch.object(
        checkpoints, "scratch_path", wraps=checkpoints.scratch_path
    ) as spy:
        yield spy


def test_build_graph_requires_key_columns():
    vertices = make_df([], "id string")
    edges = make_df([], "src string, dst string")
    assert build_graph(vertices, edges).vertices.columns == ["id", "title"]
    with pytest.raises(ValueError, match=r"\['id', 'dst'\]"):
        build_graph(vertices.toDF("name"), edges.drop("dst"))


def test_read_stored_graph_rejects_missing_key_column(spark, tmp_path):
    pq.write_table(
        pa.table({"src": ["a"], "target": ["b"]}),
        table_path(write_tables(tmp_path), "graph_edges"),
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['dst'\]"):
        read_stored_graph(spark, str(tmp_path))


def test_degrees_include_duplicate_edges_self_loops_and_unknown_ids():
    example_graph = make_graph(VERTICES, EDGES)
    top_df = degrees.top_in_degree(degrees.vertex_degrees(example_graph.edges))
    assert top_df.collect() == [(1, "2", 4), (2, "5", 2), (3, "9", 1)]
    assert_same_rows(
        degrees.out_degrees(example_graph.edges),
        [("1", 2), *[(vertex, 1) for vertex in "23456"]],
    )
    assert degrees.max_degrees(degrees.vertex_degrees(example_graph.edges)).first() == (
        4,
        2,
    )
    assert_same_rows(
        degrees.lookup_vertices(example_graph.vertices, top_df),
        [("2", "v2"), ("5", "v5")],
    )


def test_unknown_id_does_not_merge_components():
    example_graph = make_graph(VERTICES, [*EDGES, ("9", "7")])
    listing_df = components.list_components(
        components.connected_components(example_graph), k=5
    )
    assert [(row.id, row.component) for row in listing_df.collect()] == list(
        zip("74561", "74441")
    )


def test_connected_components_converge_quickly_on_long_chain(chain, snapshots):
    assert set(collect_column(components.connected_components(chain), "component")) == {
        0
    }
    assert snapshots.call_count < 40


def test_hop_counts_converge_quickly_on_long_chain(chain, snapshots):
    assert_same_rows(
        centrality.hops_to_most_linked(chain),
        [(vertex, 0, vertex) for vertex in range(5000)],
    )
    assert snapshots.call_count < 20


def test_strong_components_converge_quickly_on_long_cycle(chain, snapshots):
    cycle_graph = build_graph(
        chain.vertices, chain.edges.union(make_df([(0, 4999)], "src long, dst long"))
    )
    assert_same_rows(
        cycles.strong_components(cycle_graph),
        [(vertex, 0, 5000) for vertex in range(5000)],
    )
    assert snapshots.call_count < 25


def test_connected_components(graph, plain):
    assert_same_rows(
        components.connected_components(graph).drop("title"), plain.components()
    )


def test_strong_components(graph, plain):
    assert_same_rows(cycles.strong_components(graph), plain.strong_components())


def test_pagerank(graph, plain):
    scores_df = centrality.pagerank(graph)
    assert_same_rows(scores_df.drop("title"), plain.pagerank(20))
    assert sum(collect_column(scores_df, "score")) == pytest.approx(1)


def test_pagerank_tolerates_executor_loss_between_iterations(
    spark, as_if_large, snapshots
):
    snapshots.side_effect = lambda *_: simulate_executor_loss(spark) or mock.DEFAULT
    graph = make_complex_graph()
    scores_df = centrality.pagerank(graph, iterations=4)
    simulate_executor_loss(spark)
    assert_same_rows(
        scores_df.drop("title"),
        ReferenceGraph(
            collect_column(graph.vertices, "id"), graph.edges.collect()
        ).pagerank(4),
    )


def test_hops_to_most_linked(graph, plain):
    assert_same_rows(centrality.hops_to_most_linked(graph), plain.hops_to_most_linked())


def test_most_linked_defaults_to_smallest_id_without_edges():
    assert_same_rows(
        centrality.hops_to_most_linked(make_graph("ba", [])),
        [("a", "a", 0), ("b", "a", None)],
    )


def test_triangles(graph, plain):
    assert_same_rows(neighbourhoods.triangle_counts(graph), plain.triangles())


def test_communities(graph, plain):
    assert_same_rows(neighbourhoods.link_communities(graph), plain.communities(5))


def test_approx_vertex_reach_is_within_tolerance(graph, plain):
    estimates = dict(centrality.approx_vertex_reach(graph).collect())
    assert estimates == pytest.approx(
        {vertex: len(plain.distances(vertex, limit=3)) for vertex in plain.ids}, rel=0.1
    )


def test_search_snapshots_only_the_frontier(spark, written_snapshots):
    chain_edges = make_df(
        [*pairwise(range(41)), *pairwise(range(40, -1, -1))], "src long, dst long"
    )
    spoke_edges = spark.range(41, 20_000).selectExpr("id AS src", "0L AS dst")
    hops_df = centrality.hops_to_most_linked(
        build_graph(spark.range(20_000), spoke_edges.union(chain_edges))
    )
    assert_same_rows(
        hops_df,
        [(vertex, 0, vertex if vertex <= 40 else 1) for vertex in range(20_000)],
    )
    frontier_sizes = [
        snapshot.count
        for snapshot in written_snapshots
        if "n_offers" in snapshot.metrics
    ]
    assert len(frontier_sizes) > 40 and max(frontier_sizes[2:]) <= 41


def test_strong_components_prune_acyclic_vertices_before_search(
    spark, written_snapshots
):
    edges = spark.range(5000).selectExpr("id AS src", "(id + 1) % 2 AS dst")
    components_df = cycles.strong_components(build_graph(spark.range(5000), edges))
    assert_same_rows(components_df.where("n_vertices > 1"), [(0, 0, 2), (1, 0, 2)])
    assert (
        max(
            snapshot.count
            for snapshot in written_snapshots
            if "n_offers" in snapshot.metrics
        )
        < 20
    )


def test_hub_source_does_not_materialize_all_pairs(spark, written_snapshots):
    edges = make_df(
        [(1, 1500), (1, 2000), *[(0, target) for target in range(1, 3000)]],
        "src long, dst long",
    )
    related_df = similarity.related_vertices(build_graph(spark.range(3000), edges), k=2)
    expected = [
        (1, 2, 1.0),
        (1, 3, 1.0),
        (1500, 2000, 1.0),
        (1500, 1, 0.5),
        (2999, 1, 1.0),
        (2999, 2, 1.0),
    ]
    assert_same_rows(
        related_df.where("id IN (1, 1500, 2999)").select(
            "id", "related_id", "similarity"
        ),
        expected,
    )
    assert max(snapshot.count for snapshot in written_snapshots) < 10_000


def assert_related_matches_brute_force(
    sources: dict[int, set[int]], checked: slice = slice(None)
):
    def get_most_similar(vertex):
        scores = {
            other: len(sources[vertex] & other_sources)
            / len(sources[vertex] | other_sources)
            for other, other_sources in sources.items()
        }
        return sorted(
            filter(scores.get, scores.keys() - {vertex}),
            key=lambda other: (-scores[other], other),
        )[:5]

    edges = make_df(
        [
            (source, target)
            for target, source_ids in sources.items()
            for source in source_ids
        ],
        "src long, dst long",
    )
    related_df = similarity.related_vertices(
        build_graph(edges.sparkSession.range(max(sources) + 1), edges)
    )
    ids = list(sources)[checked]
    expected = [
        (vertex, *ranked)
        for vertex in ids
        for ranked in enumerate(get_most_similar(vertex), start=1)
    ]
    assert_same_rows(
        related_df.where(related_df.id.isin(ids)).select("id", "rank", "related_id"),
        expected,
    )


def test_many_high_degree_sources_do_not_materialize_all_pairs(written_snapshots):
    rng = random.Random(0)
    sources = {
        target: {*rng.sample(range(16), 8), 16 + target % 80}
        for target in range(100, 400)
    }
    assert_related_matches_brute_force(sources)
    assert max(snapshot.count for snapshot in written_snapshots) <= 9 * len(sources)


def test_similarity_pairs_vertices_with_few_and_many_high_degree_sources(
    as_if_large, written_snapshots
):
    rng = random.Random(1)
    sources = {
        target: {
            *rng.sample(range(16), 1 + target % 16),
            *rng.sample(range(16, 200), target % 3),
        }
        for target in range(200, 500)
    }
    assert_related_matches_brute_force(sources)
    assert any(
        0 < snapshot.metrics.get("n_wide", 0) < len(sources)
        for snapshot in written_snapshots
    )


def test_targets_with_few_high_degree_sources_skip_pair_generation(written_snapshots):
    rng = random.Random(2)
    sources = {
        target: set(rng.sample(range(60), 1 + target % 4))
        for target in range(100, 8100)
    }
    assert_related_matches_brute_force(sources, checked=slice(None, None, 199))
    assert not any("n_pairs" in snapshot.metrics for snapshot in written_snapshots)


def test_pairs_from_low_degree_sources_are_not_materialized(written_snapshots):
    rng = random.Random(3)
    sources = {target: set(rng.sample(range(100), 5)) for target in range(100, 600)}
    assert_related_matches_brute_force(sources)
    assert max(snapshot.count for snapshot in written_snapshots) <= 5 * len(sources)


def test_high_in_degree_vertex_aggregates_pair_counts_across_tasks():
    rng = random.Random(4)
    sources = {
        target: set(rng.sample(range(3000), 2500 if target < 3003 else 40))
        for target in range(3000, 3100)
    }
    assert_related_matches_brute_force(sources)


def test_lower_degree_candidates_are_not_shuffled_to_high_in_degree_vertex(monkeypatch):
    rng = random.Random(5)
    original_scored_pairs = similarity._scored_pairs
    shuffle_counts = []

    def scored_pairs_spy(*args):
        pairs_df = original_scored_pairs(*args)
        shuffle_counts.append(count_shuffled_rows(pairs_df.where("similarity > 0.5")))
        return pairs_df

    monkeypatch.setattr(similarity, "_scored_pairs", scored_pairs_spy)
    sources = {
        target: set(rng.sample(range(1200), 20)) for target in range(1201, 1500)
    } | {1200: set(range(1200))}
    assert_related_matches_brute_force(sources)
    assert shuffle_counts[0] <= 2 * sum(map(len, sources.values()))


def test_one_sided_scoring_ranks_both_vertices_with_high_degree_sources(monkeypatch):
    monkeypatch.setattr(similarity, "_SOURCES_PER_PIECE", 8)
    rng = random.Random(6)
    sources = {
        target: {
            *rng.sample(range(6), target % 5),
            *rng.sample(range(6, 400), 1 + target % 13),
        }
        for target in range(400, 600)
    }
    assert_related_matches_brute_force(sources)


def test_one_sided_scoring_ignores_duplicate_and_invalid_rows(monkeypatch):
    monkeypatch.setattr(similarity, "_SOURCES_PER_PIECE", 2)
    edges = [
        ("s", "a"),
        ("s", "b"),
        ("t", "a"),
        ("t", "b"),
        ("u", "a"),
        ("u", "c"),
        ("b", "a"),
    ]
    dirty_edges = [
        ("s", "a"),
        ("a", "a"),
        (None, "a"),
        ("s", None),
        ("s", "unknown"),
        ("unknown", "c"),
    ]
    related_df = similarity.related_vertices(
        make_graph([*"aabcstu", None], edges + dirty_edges)
    )
    expected_for_a = [
        ("a", 1, "b", "vb", 2, 0.5, False),
        ("a", 2, "c", "vc", 1, 0.25, False),
    ]
    assert_same_rows(
        related_df,
        [
            *expected_for_a,
            ("b", 1, "a", "va", 2, 0.5, True),
            ("c", 1, "a", "va", 1, 0.25, False),
        ],
    )
