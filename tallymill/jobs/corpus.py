"""Batch jobs for a corpus of text files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, min_by

from tallymill.checkpoints import materialize, snapshot
from tallymill.functions.aggregates import total
from tallymill.jobs.parallel import run_concurrently
from tallymill.operators import word_index, words
from tallymill.operators.skew import rows_per_task
from tallymill.operators.stop_words import remove_stop_words, stop_words
from tallymill.sources.sinks import (
    append_lines,
    write_json_pairs,
    write_table,
    write_word_counts,
)
from tallymill.sources.text import (
    read_documents,
    read_lines,
    read_numbered_lines,
    read_ordered_lines,
    repartition_small_scan,
)

_REPORT_TOTALS = "n_lines n_words n_distinct_words n_m_words n_five_words n_stop_words n_kept_words n_bigrams".split()


def corpus_report(
    spark: SparkSession, text_path: str, output: str, stop_basis: str = "tokens"
) -> DataFrame:
    """Count words and bigrams, derive stop words and remove them from the text.

    Writes the text outputs ``word_counts`` and ``cleaned_text`` (appended in line order), and the tables
    ``five_character_words``, ``stop_words``, ``top_bigrams`` and ``summary``. Returns the one-row summary.
    """
    is_bigram = col("is_bigram")
    counts = snapshot(
        words.word_and_bigram_counts(read_lines(spark, text_path)).withColumnRenamed(
            "term", "word"
        ),
        n_words=total("n", where=~is_bigram),
        n_distinct_words=count_if(~is_bigram),
        n_m_words=total("n", where=~is_bigram & words.has_prefix()),
        n_five_words=total("n", where=~is_bigram & words.has_shape()),
        n_bigrams=total("n", where=is_bigram),
    )
    vocab_df = counts.rows.where(~is_bigram).select("word", "n")
    bigrams_df = counts.rows.where(is_bigram).select(col("word").alias("bigram"), "n")
    cleaning_metrics, top_bigrams_df, _, _ = run_concurrently(
        spark,
        lambda: _report_cleaning(spark, text_path, vocab_df, stop_basis, output),
        lambda: write_table(
            words.most_frequent(bigrams_df, 5, "bigram"), f"{output}/top_bigrams"
        ),
        lambda: write_table(
            words.rank_by_rarity(words.words_of_shape(vocab_df)),
            f"{output}/five_character_words",
        ),
        lambda: write_word_counts(vocab_df, f"{output}/word_counts"),
    )
    counts.discard()
    totals = [
        lit((counts.metrics | cleaning_metrics)[name]).cast("long").alias(name)
        for name in _REPORT_TOTALS
    ]
    return write_table(
        top_bigrams_df.agg(*totals, min_by("bigram", "rank").alias("top_bigram")),
        f"{output}/summary",
    )


def top_words(
    spark: SparkSession, text_path: str, output: str, k: int = 10
) -> DataFrame:
    """Find the most frequent words (case-insensitive). Writes ``top_words``: lines like ``"the"<tab>3``."""
    top_words_df = materialize(words.top_words(read_lines(spark, text_path), k))
    write_json_pairs(top_words_df.orderBy("rank"), f"{output}/top_words", "word", "n")
    return top_words_df


def count_words(spark: SparkSession, text_path: str, output: str) -> DataFrame:
    """Count words (case-sensitive). Writes ``word_counts``: lines like ``(apple, 3)``."""
    counts_df = materialize(
        words.word_counts(words.split_words(read_lines(spark, text_path)))
    )
    write_word_counts(counts_df, f"{output}/word_counts")
    return counts_df


def count_bigrams(spark: SparkSession, text_path: str, output: str) -> DataFrame:
    """Count bigrams. Writes the table ``bigram_counts``, sorted by ascending frequency."""
    counts_df = words.bigram_counts(read_lines(spark, text_path))
    return write_table(
        words.sort_by_frequency(counts_df, "bigram"), f"{output}/bigram_counts"
    )


def clean_corpus(
    spark: SparkSession, text_path: str, output: str, stop_basis: str = "tokens"
) -> DataFrame:
    """Derive stop words from a corpus and remove them. Appends all lines, in order, to ``cleaned_text``."""
    lines_df = read_numbered_lines(spark, text_path)
    stop_words_df = stop_words(
        words.word_counts(words.split_words(lines_df)), basis=stop_basis
    )
    cleaned_df = materialize(
        remove_stop_words(lines_df, stop_words_df).select("line_id", "cleaned")
    )
    append_lines(
        cleaned_df, f"{output}/cleaned_text", order_by=["line_id"], line="cleaned"
    )
    return cleaned_df


def corpus_index(
    spark: SparkSession,
    text_path: str,
    output: str,
    in_parts: bool = False,
    combined: bool = False,
) -> DataFrame:
    """Build a positional inverted index. Writes the table ``word_index``, sorted for data skipping on lookups.

    With ``in_parts``, each directory under ``text_path`` is one document. With ``combined``, a file contains multiple
    documents, and each line starts with the percent-encoded document name and a tab.
    """
    index = snapshot(
        word_index.index_words(read_documents(spark, text_path, in_parts, combined))
    )
    sort_keys = "word", "file_name", col("positions")[0]
    partitioned_df = index.rows.repartitionByRange(
        max(1, math.ceil(index.count / rows_per_task(index))), *sort_keys
    )
    index_df = write_table(
        partitioned_df.sortWithinPartitions(*sort_keys), f"{output}/word_index"
    )
    index.discard()
    return index_df


def find_phrase(spark: SparkSession, index_output: str, phrase: str) -> DataFrame:
    """Return every file and start position of a word or phrase, using only the output of ``corpus_index``."""
    return word_index.find_phrase(
        spark.read.parquet(f"{index_output}/word_index"), phrase
    )


def _report_cleaning(
    spark: SparkSession, text_path: str, counts_df: DataFrame, basis: str, output: str
) -> dict[str, int]:
    stop_words_df = write_table(
        stop_words(counts_df, basis=basis), f"{output}/stop_words"
    )
    lines_df = repartition_small_scan(read_ordered_lines(spark, text_path))
    cleaned = snapshot(
        remove_stop_words(lines_df, stop_words_df).drop("n_removed"),
        n_kept_words=total("n_kept"),
    )
    append_lines(
        cleaned.rows, f"{output}/cleaned_text", order_by=["line_id"], line="cleaned"
    )
    cleaned.discard()
    return {
        "n_lines": cleaned.count,
        "n_stop_words": stop_words_df.count(),
        **cleaned.metrics,
    }
