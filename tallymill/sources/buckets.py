"""Read and write Parquet tables that are hash-bucketed by a key.

Tables with the same bucket count join on their keys without a shuffle, and a key filter prunes the scan to one bucket.
Spark keeps bucketing metadata only in its catalog, which may not outlive the session. The layout is therefore stored
in a sidecar file, and a table is registered in the catalog only while it is being written or opened.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import HadoopPath

_LAYOUT_FILE = "_layout.json"


def write_bucketed(
    df: DataFrame, path: str, key: str, n_buckets: int, then_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory with one file per bucket, sorted by ``key`` and ``then_by``."""
    spark = df.sparkSession
    output_dir = HadoopPath(spark, path)
    if output_dir.exists():
        raise FileExistsError(f"{path} exists, so it is left alone.")
    writer = (
        df.repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .sortBy(key, *then_by)
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(table, format="parquet", path=output_dir.qualified())
        layout = {
            "schema": spark.table(table).schema.toDDL(),
            "sorted_by": [key, *then_by],
            "n_buckets": n_buckets,
        }
    HadoopPath(spark, f"{path}/{_LAYOUT_FILE}").publish_text(json.dumps(layout))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table fully written by :func:`write_bucketed` in this or any other session."""
    layout_file = HadoopPath(spark, f"{path}/{_LAYOUT_FILE}")
    if not layout_file.exists():
        raise FileNotFoundError(f"{path} holds no finished bucketed table.")
    layout = json.loads(layout_file.read_text())
    sort_cols = [
        "`" + col_name.replace("`", "``") + "`" for col_name in layout["sorted_by"]
    ]
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({layout['schema']}) USING parquet CLUSTERED BY ({sort_cols[0]}) "
            f"SORTED BY ({', '.join(sort_cols)}) INTO {layout['n_buckets']:d} BUCKETS LOCATION :folder",
            {"folder": HadoopPath(spark, path).qualified()},
        )
        return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    table = f"tallymill_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
