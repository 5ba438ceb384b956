"""Build a stop word list from a corpus's word counts and remove those words from the text."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import total
from tallymill.functions.text import join_tokens, tokenize_ascii
from tallymill.operators.ranking import with_rank
from tallymill.operators.skew import BYTES_PER_ENTRY, fits_broadcast, salted_lookup

BROADCAST_BYTES = 32 * 1024 * 1024
_SHORT_WORD_BYTES = 24


def rank_vocabulary(counts: DataFrame, **running_totals: str) -> DataFrame:
    """Add ``rank`` by descending frequency, breaking ties by word in descending order."""
    return with_rank(counts, [desc("n"), desc("word")], running_totals)


def stop_words(
    counts: DataFrame, fraction: float = 0.1, basis: str = "tokens"
) -> DataFrame:
    """Return the most frequent words as ``(word, n, rank)``.

    The list size is ``fraction`` of the token count (``basis="tokens"``) or of the distinct word count
    (``basis="vocabulary"``), rounded half to even. In a large corpus, words repeat so often that ``"tokens"``
    selects the entire vocabulary; use ``"vocabulary"`` to avoid removing all of the text.
    """
    agg_by_basis = {"tokens": total("n"), "vocabulary": count("*")}
    if basis not in agg_by_basis:
        raise ValueError(f"basis must be 'tokens' or 'vocabulary', not {basis!r}")
    ranked = rank_vocabulary(counts)
    n_stop_words = round(
        ranked.agg(agg_by_basis[basis]).first()[0] * Fraction(str(fraction))
    )
    return ranked.where(col("rank") <= n_stop_words)


def vocabulary_coverage(counts: DataFrame) -> DataFrame:
    """Return the cumulative token count and share at each rank as ``(word, n, rank, covered, coverage)``."""
    ranked = rank_vocabulary(counts, covered="n")
    return ranked.withColumn(
        "coverage", col("covered") / ranked.agg(F.sum("n")).scalar()
    )


def remove_stop_words(
    lines: DataFrame,
    stop_df: DataFrame,
    keys: Sequence[str] = ("line_id",),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Normalize each line to ASCII and remove stop words, returning ``(keys, cleaned, n_kept, n_removed)``.

    ``keys`` must uniquely identify a line. Word order is preserved, and matching against ``stop_df.word`` is
    case-sensitive. The stop words are not normalized, so an accented stop word never matches. Lines with no
    remaining words are kept as empty strings.
    """
    # Prepend a null sentinel that survives the anti join, so emptied lines are preserved without an extra join.
    words = (
        lines.select(
            *keys,
            array_prepend(tokenize_ascii(coalesce("line", lit(""))), None).alias(
                "pieces"
            ),
        )
        .select(*keys, (size("pieces") - 1).alias("n_words"), "pieces")
        .select(*keys, "n_words", posexplode("pieces").alias("place", "word"))
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        _anti_join_stop_words(words, stop_df, broadcast_bytes)
        .groupBy(*keys)
        .agg(
            join_tokens(ordered_words).alias("cleaned"),
            count("word").alias("n_kept"),
            (F.max("n_words") - count("word")).alias("n_removed"),
        )
    )


def _anti_join_stop_words(
    words: DataFrame, stop_df: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Drop stop words with a broadcast anti join if their measured size fits, or a salted shuffle join otherwise.

    The top words of a ranked list account for most occurrences, so as many as fit are still broadcast and
    only the remaining words are shuffled.
    """
    if fits_broadcast(stop_df, "word", broadcast_bytes):
        return words.join(broadcast(stop_df.select("word")), "word", "left_anti")
    if "rank" in stop_df.columns:
        max_entries = broadcast_bytes // (BYTES_PER_ENTRY + _SHORT_WORD_BYTES)
        top_words = stop_df.where(
            (col("rank") <= max_entries) & (octet_length("word") <= _SHORT_WORD_BYTES)
        )
        words = words.join(
            broadcast(top_words.select("word").limit(max_entries)), "word", "left_anti"
        )
    return salted_lookup(snapshot(words), stop_df.select("word"), ["word"], "left_anti")
