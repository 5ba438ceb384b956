from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill.checkpoints import (
    scratch_path,
    get_shared_dir,
    snapshot,
    compute_snapshot,
    temporary_snapshots,
)
from tallymill.filesystem import HadoopPath


def make_unconfigured_session(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_dir_is_read_from_session_config():
    session = make_unconfigured_session("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert get_shared_dir(session) == "hdfs:///checkpoints"


def test_shared_dir_has_default_only_in_local_mode():
    session = make_unconfigured_session("local[4]")
    assert get_shared_dir(session) == get_shared_dir(session) is not None
    with pytest.raises(RuntimeError):
        get_shared_dir(make_unconfigured_session("local-cluster[2,1,1024]"))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = scratch_path(spark, "test")
    second = scratch_path(spark, "test")
    assert first != second
    assert first.startswith(get_shared_dir(spark))


def test_snapshot_records_metrics_and_is_deleted_when_replaced(spark):
    original = snapshot(spark.range(10), largest=F.max("id"))
    original_files = original.rows.inputFiles()
    replacement = original.replace_with(original.rows.where("id < 3"))
    assert (
        original.count,
        original.metrics,
        replacement.count,
        replacement.rows.count(),
    ) == (10, {"largest": 9}, 3, 3)
    assert original_files and not any(
        HadoopPath(spark, file).exists() for file in original_files
    )


def test_temporary_snapshots_deletes_only_snapshots_created_in_scope(
    spark, written_snapshots
):
    def snapshots_exist():
        return [HadoopPath(spark, snap._path).exists() for snap in written_snapshots]

    outer_snapshot = snapshot(spark.range(3))
    with temporary_snapshots():
        result = compute_snapshot(
            lambda: snapshot(outer_snapshot.rows).rows.where("id > 0")
        )
        assert result.rows.count() == 2 and snapshots_exist() == [True, False, True]
    assert snapshots_exist() == [True, False, False]
