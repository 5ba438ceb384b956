"""Readers for line-oriented text.

A path can be a text file, a directory (read recursively) or a glob. A path ending in ``.parquet`` is treated as an
archive of text files: a table with one row per line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    split,
    split_part,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallymill.checkpoints import materialize
from tallymill.operators.ranking import with_rank
from tallymill.operators.skew import fits_broadcast
from tallymill.session import set_default

_SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]
# Broadcast threshold, sized for a million splits (over 100 TB of text). Larger lists fall back to a shuffle join.
_SPLIT_LIST_BYTES = 256 * 1024 * 1024


def is_archive(path: str) -> bool:
    """Return whether the path refers to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from a Parquet table. Missing columns raise an error instead of reading as null."""
    df = spark.read.parquet(path)
    expected_schema = StructType.fromDDL(schema)
    missing_cols = [name for name in expected_schema.names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The table {path} lacks the columns {missing_cols}")
    return df.to(expected_schema)


def source_file_name() -> Column:
    """Return each row's source file name as ``file_name``, decoded from the URL encoding that Spark uses."""
    return _url_decode("_metadata.file_name").alias("file_name")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if its splits would leave at least half the cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    # Row position within a split is deterministic, so using it as the key avoids the sort in a round-robin shuffle.
    return df.repartition(parallelism, monotonically_increasing_id())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line)`` rows in no particular order."""
    if is_archive(path):
        return repartition_small_scan(read_columns(spark, path, "line string"))
    return read_file_lines(spark, path).select("line")


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line)`` rows in no particular order."""
    if is_archive(path):
        return repartition_small_scan(
            read_columns(spark, path, "file_name string, line string")
        )
    return repartition_small_scan(
        _read_text_files(spark, path).select(
            source_file_name(), col("value").alias("line")
        )
    )


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(folder_name, line)`` from text files, where ``folder_name`` is the name of the parent directory."""
    return repartition_small_scan(
        _read_text_files(spark, path)
        .select(_folder_name(), "value")
        .toDF("folder_name", "line")
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, line)`` in a single pass. For text files, ``line_id`` is a struct that sorts in line order."""
    if is_archive(path):
        return read_columns(spark, path, "line_id bigint, line string")
    return _read_text_files(spark, path).select(
        struct(*_place()).alias("line_id"), col("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, file_name: Column | None = None
) -> DataFrame:
    """Read ``(line_id, line)``. For text files, number lines from 1 by path and position, and include ``file_name``.

    Numbering takes an extra pass to count the lines in each split, so prefer :func:`read_ordered_lines` if you only
    need a sort key. The text is not materialized. A later pass fails if it finds a line that was not counted.
    """
    if is_archive(path):
        return repartition_small_scan(read_ordered_lines(spark, path))

    # Splits must be identical across passes, but by default their size depends on the currently active executors.
    set_default(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    )
    file_name_col = (
        source_file_name() if file_name is None else file_name.alias("file_name")
    )
    lines = _read_text_files(spark, path).select(
        *_place(), file_name_col, col("value").alias("line")
    )

    # Positions are consecutive within a split, so it is enough to sort the splits instead of the lines.
    splits = lines.groupBy(_SPLIT_KEY_COLUMNS).agg(
        count("*").alias("n"), F.max("position").alias("last_position")
    )
    splits = with_rank(splits, _SPLIT_KEY_COLUMNS, running_totals={"last_line_id": "n"})
    if fits_broadcast(splits, "file_path", _SPLIT_LIST_BYTES):
        splits = broadcast(splits)
    offset_from_end = col("last_position") - col("position")
    line_id = when(
        offset_from_end.between(0, col("n") - 1), col("last_line_id") - offset_from_end
    )
    line_id = line_id.otherwise(
        raise_error(f"The files at {path} or their splits changed between two passes.")
    )
    return (
        repartition_small_scan(lines)
        .join(splits, _SPLIT_KEY_COLUMNS, "left")
        .select(line_id.alias("line_id"), "file_name", "line")
    )


def read_documents(
    spark: SparkSession, path: str, multipart: bool = False, combined: bool = False
) -> DataFrame:
    """Read ``(line_id, file_name, line)``, using each text file's full path as its ``file_name``.

    With ``multipart``, each document is a directory of Spark-style part files and is named after that directory.
    With ``combined``, a file holds any number of documents, which avoids listing and opening a file for each. Each line
    then starts with the percent-encoded document name and a tab; a line without a tab has empty text.
    """
    if multipart and combined:
        raise ValueError(
            "Documents are named either by their folders or by their lines, not by both."
        )
    if is_archive(path):
        return repartition_small_scan(
            read_columns(spark, path, "line_id bigint, file_name string, line string")
        )
    if combined:
        fields = split("line", "\t", 2)
        lines = read_numbered_lines(spark, path).select(
            "line_id", fields[0], coalesce(get(fields, 1), lit(""))
        )
        return lines.toDF("line_id", "file_name", "line").withColumn(
            "file_name", _url_decode("file_name")
        )
    return read_numbered_lines(
        spark, path, _folder_name() if multipart else _url_decode("_metadata.file_path")
    )


def read_lines_with_header(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: ``(file_name, header, line)`` rows, and one ``header`` (the first line) per file."""
    lines = _read_text_files(spark, path).select(
        *_place(), source_file_name(), col("value").alias("line")
    )
    first_splits = lines.where(col("file_block_start") == 0)
    headers = materialize(
        first_splits.groupBy("file_path").agg(
            min_by("line", "position").alias("header")
        )
    )
    can_broadcast = fits_broadcast(
        headers.select(concat("file_path", "header").alias("text")),
        "text",
        _SPLIT_LIST_BYTES,
    )
    joined_df = repartition_small_scan(lines).join(
        broadcast(headers) if can_broadcast else headers, "file_path"
    )
    return joined_df.select("file_name", "header", "line"), headers.select("header")


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(key, value)`` by splitting each line on its first tab. The value is null if there is no tab."""
    parts = split("value", "\t", 2)
    return _read_text_files(spark, path).select(
        get(parts, 0).alias("key"), get(parts, 1).alias("value")
    )


def _url_decode(col_name: str) -> Column:
    return url_decode(replace(col_name, lit("+"), lit("%2B")))


def _folder_name() -> Column:
    return split_part(_url_decode("_metadata.file_path"), lit("/"), lit(-2))


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)


def _place() -> list[Column]:
    return [
        *[col(f"_metadata.{field}") for field in _SPLIT_KEY_COLUMNS],
        monotonically_increasing_id().alias("position"),
    ]
