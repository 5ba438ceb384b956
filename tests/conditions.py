"""Helpers for simulating large inputs and failures, and for inspecting query execution."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark.sql.functions import spark_partition_id

from tallymill.filesystem import HadoopPath
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING

# Force small inputs through the large-input code paths: salted keys, shuffle joins and many partitions.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def session_settings(spark, changes):
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_before_commit(number: int):
    """Raise :class:`SimulatedFailure` in place of commit ``number`` (1-based), after its data has been written."""
    original_publish = HadoopPath.publish_text
    commit_counter = count(1)

    def publish_or_fail(path, text):
        if next(commit_counter) == number:
            raise SimulatedFailure("stopped by the test")
        original_publish(path, text)

    with mock.patch.object(HadoopPath, "publish_text", publish_or_fail):
        yield


def simulate_executor_loss(spark) -> None:
    """Drop executor-local data: all shuffle output and all cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def get_max_partition_fraction(df) -> float:
    """Execute a DataFrame and return the fraction of its rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
