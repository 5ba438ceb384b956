"""Surrogate keys for joining results back to their documents when ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

# Non-null, uniformly distributed, and shared only by rows that are equal in every column.
ROW_KEY = ["id_hash", "row_hash"]


def pack_with_row_key(documents: DataFrame) -> DataFrame:
    """Return ``(id_hash, row_hash, row)``, nesting the input columns in the ``row`` struct to avoid name collisions."""
    row = struct("*")
    # Every type can be cast to string, but not every type can be hashed. The cast alone conflates null with "null".
    row_hash = xxhash64(row.cast("string"), *{"text"}.intersection(documents.columns))
    return documents.select(
        xxhash64("doc_id").alias("id_hash"),
        row_hash.alias("row_hash"),
        row.alias("row"),
    )


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing any existing column of the same name."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
