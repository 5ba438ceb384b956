"""Helpers to read file streams, start streaming queries and replay archived data through a streaming job."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.checkpoints import scratch_path, snapshot
from tallymill.filesystem import HadoopPath
from tallymill.functions import ColumnOrName
from tallymill.incremental.backfill import build_range_filters
from tallymill.sources.text import source_file_name

# The keyword arguments of DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any] | None
BatchHandler = Callable[[DataFrame, str], None]
StreamStarter = Callable[[DataFrame, str], StreamingQuery]

# Small row groups let several tasks parse one file in parallel.
_INBOX_ROW_GROUP_BYTES = 2 * 1024 * 1024
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest file first."""
    return (
        _build_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files as ``(file_name, received_at, line)``, where ``received_at`` is the file modification time."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .select(
            source_file_name(),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("line"),
        )
    )


def start_foreach_batch(
    lines: DataFrame, output: str, handler: BatchHandler, trigger: Trigger = None
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_name)`` for each micro-batch. The batch name is stable across retries."""
    writer = lines.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, _format_batch_name(batch_id))
    )
    return _with_checkpoint(writer, output, trigger).start()


def start_update_stream(
    agg_df: DataFrame, output: str, handler: BatchHandler, trigger: Trigger = None
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but pass the rows of a streaming aggregation updated by each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark saves aggregation state only if the batch is computed, so materialize it even if it was already applied.
        batch_snapshot = snapshot(batch_df)
        handler(batch_snapshot.rows, _format_batch_name(batch_id))
        batch_snapshot.discard()

    writer = agg_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _with_checkpoint(writer, output, trigger).start()


def start_append_stream(
    df: DataFrame,
    output: str,
    table: str,
    partition_by: Sequence[str],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``output/table`` using Spark's file sink."""
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    return _with_checkpoint(writer, output, trigger).start(f"{output}/{table}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def replay(
    archive: DataFrame,
    start_stream: StreamStarter,
    output: str,
    order_col: ColumnOrName,
    num_batches: int = 2,
) -> None:
    """Replay an entire archive through a streaming job in ``order_col`` order, writing to a new output directory.

    The job stops after each batch and resumes from its checkpoint for the next. Batches are staged in
    a temporary input directory that is deleted afterwards.
    """
    spark = archive.sparkSession
    input_dir = scratch_path(spark, "inbox")
    for range_filter in build_range_filters(archive, order_col, num_batches):
        archive.where(range_filter).write.mode("append").option(
            "parquet.block.size", _INBOX_ROW_GROUP_BYTES
        ).parquet(input_dir)
        start_stream(
            read_parquet_stream(spark, input_dir, archive.schema), output
        ).awaitTermination()
    HadoopPath(spark, input_dir).delete()


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips new files last modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _format_batch_name(batch_id: int) -> str:
    return f"batch {batch_id}"


def _with_checkpoint(
    writer: DataStreamWriter, output: str, trigger: Trigger
) -> DataStreamWriter:
    return writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **(trigger or {"availableNow": True})
    )
