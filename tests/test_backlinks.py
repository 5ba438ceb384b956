import pytest

from tallymill.jobs.graph import graph_backlink_store, links_into
from tallymill.operators.graph.backlinks import BacklinkStore, write_backlinks
from tallymill.sources.buckets import read_bucketed, write_bucketed
from tallymill.sources.tables import table_path
from tests.builders import make_graph, write_tables
from tests.comparison import assert_same_rows
from tests.conditions import get_max_partition_fraction, get_physical_plan

IDS = [str(i) for i in range(3000)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> BacklinkStore:
    """Write a skewed backlink store and open it in a new Spark session.

    Two thirds of the edges point to two hubs, one of which is missing from the vertex table.
    """
    edges = [
        (source, target)
        for i, source in enumerate(IDS)
        for target in ("0", "unknown", IDS[i - 1])
    ]
    path = str(tmp_path_factory.mktemp("graph") / "it's a store")
    write_backlinks(make_graph(IDS, edges), path, n_buckets=16)
    return BacklinkStore(spark.newSession(), path)


def test_bucketed_edge_vertex_join_avoids_shuffle(store):
    assert "Exchange" not in get_physical_plan(store.links())
    assert store.links().count() == 8999 and store.vertices().count() == 3000


def test_hub_does_not_cause_bucket_skew(store):
    assert get_max_partition_fraction(store.links()) < 0.15


def test_links_into_uses_bucket_pruning(store):
    assert "SelectedBucketsCount: 1 out of 16" in get_physical_plan(
        store.links_into("7")
    )
    assert store.links_into("7").collect() == [("7", "8", "v7", "v8", 1, False)]
    for target in ("0", "unknown", "07", "0:0"):
        assert_same_rows(
            store.links_into(target), store.links().where(f"dst = '{target}'")
        )


def test_rerun_overwrites_store_and_leaves_no_persistent_catalog_tables(
    spark, tmp_path
):
    for n_buckets, edges in [
        (4, [("a", "b")]),
        (2, [("c", "b"), ("c", "b"), (None, "b")]),
    ]:
        (input_dir := tmp_path / f"input{n_buckets}").mkdir()
        data_dir = write_tables(
            input_dir,
            graph_vertices=[("b", "B"), ("b", ""), ("c", None)],
            graph_edges=edges,
        )
        table_paths = [
            table_path(data_dir, name) for name in ("graph_vertices", "graph_edges")
        ]
        graph_backlink_store(spark, *table_paths, str(tmp_path / "out"), n_buckets)
    assert links_into(spark, str(tmp_path / "out"), "b").collect() == [
        ("b", "c", "", None, 2, False)
    ]
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_bucketed_read_and_write_reject_unrelated_directories(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(1), str(tmp_path), "id", 2)
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, str(tmp_path))
