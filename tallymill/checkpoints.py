"""Checkpoint intermediate results so that they survive executor loss.

Results are written as Parquet under the shared directory set by ``spark.checkpoint.dir``. Reading one back truncates
the lineage, allows column pruning, and gives Spark accurate size statistics for choosing a join strategy.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import HadoopPath
from tallymill.session import default_setting

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[tuple[str, str], str] = {}
_temporary_snapshots: ContextVar[list["Snapshot"]] = ContextVar("temporary_snapshots")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_dir(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_dirs:
        app_dir = f"{shared_dir}/tallymill-{uuid.uuid4().hex}"
        HadoopPath(spark, app_dir).create_temporary_folder()
        _application_dirs[cache_key] = app_dir
    return f"{_application_dirs[cache_key]}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame written to the checkpoint directory, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the files written by :func:`snapshot`. The rows cannot be read afterwards."""
        HadoopPath(self.rows.sparkSession, self._path).delete()

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot in another session of the same application."""
        return spark.read.schema(self.rows.schema).parquet(self._path)

    def replace_with(self, rows: DataFrame, **metrics: Column) -> "Snapshot":
        """Snapshot ``rows``, then discard this snapshot. ``rows`` may depend on it, as in an iterative algorithm."""
        new_snapshot = snapshot(rows, **metrics)
        self.discard()
        return new_snapshot


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``rows`` as Parquet, computing the aggregates in ``metrics`` in the same Spark job.

    Upstream shuffle files are cleaned up immediately; Spark would otherwise keep them until garbage collection.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "snapshot")
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    with default_setting(spark, _FREE_SHUFFLE_FILES, "true"):
        rows.observe(
            observation, F.count("*").alias("_count"), *metric_exprs
        ).write.parquet(path)
    snapshot_df = spark.read.schema(rows.schema).parquet(path)
    observed_metrics = dict(observation.get)
    result = Snapshot(
        snapshot_df, observed_metrics.pop("_count"), observed_metrics, path
    )
    _temporary_snapshots.get([]).append(result)
    return result


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """On exit, discard every snapshot this thread created in the block. Write any results inside the block."""
    snapshots: list[Snapshot] = []
    token = _temporary_snapshots.set(snapshots)
    try:
        yield
    finally:
        _temporary_snapshots.reset(token)
        for snap in snapshots:
            snap.discard()


def compute_snapshot(compute: Callable[[], DataFrame], **metrics: Column) -> Snapshot:
    """Return a :func:`snapshot` of the result of ``compute``, discarding any intermediate snapshots it creates."""
    with temporary_snapshots():
        result = snapshot(compute(), **metrics)
        _temporary_snapshots.get().pop()
    _temporary_snapshots.get([]).append(result)
    return result


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation in a plan that uses them several times.

    The files are kept until the application exits. For large DataFrames, take a :func:`snapshot` and discard it.
    """
    return snapshot(rows).rows


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read one or more snapshots with the same schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[snap._path for snap in snapshots]
    )


def keep_in_order(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` natively to preserve their partitioning, which a file scan would lose."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
    return rows.checkpoint()


def as_dataframe(source: DataFrame | Snapshot) -> DataFrame:
    """Return a snapshot's DataFrame, or ``source`` unchanged if it is already a DataFrame."""
    return source.rows if isinstance(source, Snapshot) else source
