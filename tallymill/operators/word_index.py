"""A positional inverted index for word and phrase search without scanning the corpus."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
)

from tallymill.checkpoints import materialize, snapshot
from tallymill.functions.aggregates import total
from tallymill.functions.text import join_tokens, tokenize_words
from tallymill.operators.ranking import with_rank
from tallymill.operators.skew import hot_keys_from_counts, salted_join, with_key_match

# Each row covers at most 2^16 positions, so a frequent word's postings in a large file are split across many rows.
BLOCK_BITS = 16
# To collect positions, Spark sorts one row per token in each task, at roughly 100 bytes per row.
_WORDS_PER_TASK = 500_000


def index_words(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Index ``(line_id, file_name, line)`` into ``(word, file_name, positions)``, one row per word and file block.

    Words are lowercased and numbered from 1 within each file, continuing across lines in ``line_id`` order. Positions
    come from a running total over balanced range partitions, so no task needs a whole file. Until indexing, a line's
    tokens are shuffled as one string, which is much smaller than an array. The partition count scales with word count.
    """
    tokenized = lines.select(
        "file_name", "line_id", tokenize_words("line").alias("words")
    )
    packed = tokenized.select(
        "file_name",
        "line_id",
        size("words").alias("n"),
        join_tokens("words").alias("text"),
    )
    ranked = with_rank(packed, ["file_name", "line_id"], {"through": "n"})
    line_offset = col("through") - col("n")
    measures = (
        F.min(line_offset).alias("origin"),
        count("*").alias("n_lines"),
        F.sum("n").alias("n_words"),
    )
    stats = snapshot(
        ranked.groupBy("file_name").agg(*measures), n_words=total("n_words")
    )
    joined = salted_join(
        ranked,
        stats.rows,
        ["file_name"],
        hot_keys_from_counts(stats.rows, ["file_name"], "n_lines"),
    )
    numbered = joined.select(
        "file_name", (line_offset - col("origin") + 1).alias("first"), "n", "text"
    )

    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(stats.metrics["n_words"] / _WORDS_PER_TASK)
    )
    segments = _split_lines_by_block(numbered, block_bits).repartition(
        n_partitions, "file_name", "block"
    )
    tokens = segments.select(
        "file_name",
        "block",
        "first",
        posexplode(split("text", " ")).alias("place", "word"),
    )
    positions = sort_array(collect_list(col("first") + col("place")))
    return (
        tokens.groupBy("word", "file_name", "block")
        .agg(positions.alias("positions"))
        .drop("block")
    )


def merge_postings(index: DataFrame, block_bits: int = 0) -> DataFrame:
    """Merge posting blocks into one ``(word, file_name, n, n_files, positions)`` row per word and file.

    ``n_files`` is the word's document frequency. The index is scanned several times. Pass the ``block_bits`` used to
    build it so that only files spanning multiple blocks are re-aggregated.
    """
    is_later_block = shiftright(col("positions")[0], block_bits) > 0
    multi_block_files = snapshot(
        index.where(is_later_block).select("file_name").distinct()
    )
    flagged = with_key_match(
        index, multi_block_files.rows, multi_block_files.count, ["file_name"]
    )
    positions = flatten(sort_array(collect_list("positions")))
    merged = materialize(
        flagged.where("may_match")
        .groupBy("word", "file_name")
        .agg(positions.alias("positions"))
    )
    postings = flagged.where("NOT may_match").select(merged.columns).union(merged)

    doc_freq = materialize(postings.groupBy("word").agg(count("*").alias("n_files")))
    joined = salted_join(
        postings,
        doc_freq,
        ["word"],
        hot_keys_from_counts(doc_freq, ["word"], "n_files"),
    )
    return joined.select(
        "word",
        "file_name",
        size("positions").cast("long").alias("n"),
        "n_files",
        "positions",
    )


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Return the starting ``(file_name, position)`` of each occurrence of ``phrase``.

    Only the postings for the phrase's words are read. A phrase with no words has no matches.
    """
    [(terms,)] = (
        index.sparkSession.range(1, numPartitions=1)
        .select(tokenize_words(lit(phrase)))
        .collect()
    )
    hits = index.where(col("word").isin(terms)).select(
        "word", "file_name", explode("positions").alias("position")
    )
    matches = hits.select("*", posexplode(lit(terms).cast("array<string>"))).where(
        col("word") == col("col")
    )
    candidate_starts = matches.groupBy(
        "file_name", (col("position") - col("pos")).alias("position")
    ).count()
    return candidate_starts.where(col("count") == len(terms)).drop("count")


def _split_lines_by_block(lines: DataFrame, block_bits: int) -> DataFrame:
    """Split lines at block boundaries into ``(file_name, block, first, text)``; ``first`` is the start position."""
    first = col("first")
    last = col("first") + col("n") - 1
    block = col("block")
    blocks = sequence(shiftright(first, block_bits), shiftright(last, block_bits))
    exploded = (
        lines.where("n > 0")
        .withColumn("words", split("text", " "))
        .withColumn("block", explode(blocks))
    )
    start = greatest(first, shiftleft(block, block_bits))
    end = least(last, shiftleft(block + 1, block_bits) - 1)
    words = F.slice(
        "words", (start - first + 1).cast("int"), (end - start + 1).cast("int")
    )
    return exploded.select(
        "file_name", "block", start.alias("first"), join_tokens(words).alias("text")
    )
