"""Incremental loads of word counts from batches of complete text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.incremental.counts import IncrementalCounts
from tallymill.operators.words import file_word_counts


def load_word_counts(lines: DataFrame, path: str, delivery: str) -> IncrementalCounts:
    """Merge the batch with ID ``delivery`` into ``(word, n, n_files)``. A file must not be split across batches."""
    updates_df = (
        file_word_counts(lines)
        .groupBy("word")
        .agg(F.sum("n").alias("n"), count("*").alias("n_files"))
    )
    table = IncrementalCounts(lines.sparkSession, path, ["word"])
    table.upsert(delivery, updates_df)
    return table
