"""Output writers. Each output is a directory of part files; sort order is preserved across part file names.

A rerun replaces the previous output only after the new one is complete. Nothing is deleted: the previous output
is moved to a sibling ``_superseded`` directory. A hidden marker file next to each output identifies it as written by
this module, and writing to an existing directory without a marker raises an error.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, format_string, lit

from tallymill.filesystem import HadoopPath
from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.labels import to_json_string


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    publish(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_lines(df: DataFrame, path: str, line: ColumnOrName = "line") -> None:
    """Write one line of text per row."""
    publish(df.sparkSession, path, df.select(line).write.text)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``(word, n)`` rows as lines like ``(apple, 3)``."""
    write_lines(counts, path, format_string("(%s, %d)", "word", "n"))


def write_key_values(
    df: DataFrame, path: str, key: ColumnOrName, value: ColumnOrName
) -> None:
    """Write tab-separated key-value lines. Nulls are written as empty strings."""
    write_lines(df, path, _format_key_value(key, value))


def write_json_pairs(
    df: DataFrame, path: str, key: ColumnOrName, value: ColumnOrName
) -> None:
    """Write tab-separated key-value lines with both key and value JSON-encoded."""
    write_key_values(df, path, to_json_string(key), to_json_string(value))


def write_by_month(
    df: DataFrame,
    path: str,
    key: ColumnOrName,
    value: ColumnOrName,
    month_col: str = "month",
) -> None:
    """Write tab-separated key-value lines, partitioned by month of the year into ``month=N`` directories."""
    lines = df.select(_format_key_value(key, value).alias("line"), month_col)
    publish(df.sparkSession, path, lines.write.partitionBy(month_col).text)


def append_lines(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName] | None = None,
    line: ColumnOrName = "line",
) -> None:
    """Append lines, including empty ones, to the output directory.

    Each call writes a new numbered subdirectory, so reading the files in path order preserves line order.
    """
    last_partition = HadoopPath(df.sparkSession, path).last_name("append=*")
    next_index = (
        int(last_partition.removeprefix("append=")) + 1 if last_partition else 1
    )
    ordered_df = df.orderBy(*order_by) if order_by else df
    ordered_df.select(line).write.text(f"{path}/append={next_index:08d}")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` with a directory to create, and publish it at ``path``. Reruns use a staging directory."""
    parent, name = posixpath.split(path.rstrip("/"))
    output = HadoopPath(spark, path)
    marker = HadoopPath(spark, posixpath.join(parent, f".{name}.tallymill"))
    if not marker.exists():
        if output.exists():
            raise FileExistsError(
                f"{path} exists and is not an earlier output, so it is left alone."
            )
        marker.publish_text(f"The folder {name} is job output. A rerun replaces it.\n")
    if not output.exists():
        write_fn(path)
        return
    run_id = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = posixpath.join(parent, f"_draft-{run_id}")
    write_fn(staging_path)
    output.move_to(posixpath.join(parent, "_superseded", run_id))
    HadoopPath(spark, staging_path).move_to(path)
    spark.catalog.refreshByPath(path)


def _format_key_value(key: ColumnOrName, value: ColumnOrName) -> Column:
    return concat_ws(
        "\t",
        *[coalesce(as_column(col).cast("string"), lit("")) for col in (key, value)],
    )
