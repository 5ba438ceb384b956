"""Collocations and next-word probabilities. A pair is two consecutive lowercased words in the same line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, posexplode

from tallymill.checkpoints import materialize, snapshot
from tallymill.functions.aggregates import total
from tallymill.functions.text import tokenize_words
from tallymill.operators.ranking import top_rows_per_group
from tallymill.operators.skew import estimate_hot_keys, salted_join


def pair_counts(lines: DataFrame) -> DataFrame:
    """Return the count of each ordered word pair as ``(first_word, second_word, n)``."""
    return (
        lines.select(tokenize_words("line").alias("words"))
        .select("words", posexplode("words").alias("place", "second_word"))
        .where(col("place") > 0)
        .groupBy(get("words", col("place") - 1).alias("first_word"), "second_word")
        .agg(count("*").alias("n"))
    )


def word_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return ``(first_word, second_word, n, lift)`` for pairs that occur at least ``min_count`` times.

    ``lift`` is the ratio of the observed count to the count expected if the words were independent. The totals
    used to compute it include pairs below ``min_count``.
    """
    pairs = snapshot(pair_counts(lines), occurrences=total("n"))
    frequent_pairs = pairs.rows.where(col("n") >= min_count)
    hot_keys = estimate_hot_keys(pairs, ["first_word"], ["second_word"])
    for word_col in ("first_word", "second_word"):
        totals = pairs.rows.groupBy(word_col).agg(
            F.sum("n").cast("double").alias(f"{word_col}_total")
        )
        frequent_words = totals.where(col(f"{word_col}_total") >= min_count)
        frequent_pairs = salted_join(
            frequent_pairs, frequent_words, [word_col], hot_keys
        )
    marginal_product = col("first_word_total") * col("second_word_total")
    lift = col("n") * float(pairs.metrics["occurrences"]) / marginal_product
    return frequent_pairs.select("first_word", "second_word", "n", lift.alias("lift"))


def next_word_model(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return each word's top ``k`` next words as ``(word, rank, next_word, n, probability)``, without smoothing."""
    pairs = materialize(pair_counts(lines).toDF("word", "next_word", "n"))
    totals = pairs.groupBy("word").agg(F.sum("n").alias("n_pairs"))
    top_next_words = top_rows_per_group(pairs, ["word"], k, [desc("n"), "next_word"])
    return top_next_words.join(totals, "word").select(
        "word",
        "rank",
        "next_word",
        "n",
        (col("n") / col("n_pairs")).alias("probability"),
    )
