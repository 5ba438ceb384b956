"""Word and bigram statistics.

``lines`` has a ``line`` column, ``words`` has one ``word`` per occurrence, and ``counts`` has ``(word, n)``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    substring,
)

from tallymill.checkpoints import snapshot
from tallymill.functions.text import (
    bigrams,
    clean_ascii,
    tokenize_plain,
    tokenize_words,
)
from tallymill.operators.ranking import top_rows, top_rows_per_group, with_rank
from tallymill.operators.skew import salted_lookup
from tallymill.operators.tabular import count_rows

ASCII_VOWELS = "AEIOUaeiou"


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``plain_words``, ``lower_words``, ``ascii_line`` and ``bigrams``."""
    derived_columns = {
        "plain_words": tokenize_plain("line"),
        "lower_words": tokenize_words("line"),
        "ascii_line": clean_ascii("line"),
        "bigrams": bigrams("line"),
    }
    return lines.withColumns(derived_columns).drop("line")


def split_words(
    lines: DataFrame, tokenizer: Callable[[str], Column] = tokenize_plain
) -> DataFrame:
    """Explode lines into one row per token, replacing ``line`` with ``word``."""
    return lines.withColumn("word", explode(tokenizer("line"))).drop("line")


def word_counts(words: DataFrame) -> DataFrame:
    """Return the count of each word as ``(word, n)``."""
    return words.groupBy("word").agg(count("*").alias("n"))


def token_count(words: DataFrame) -> DataFrame:
    """Return the total number of tokens as ``(n)``."""
    return count_rows(words)


def has_prefix(prefixes: Sequence[str] = ("m", "M")) -> Column:
    """Check whether ``word`` starts with any of ``prefixes``."""
    return reduce(
        or_, [col("word").startswith(prefix) for prefix in prefixes], lit(False)
    )


def has_shape(length: int = 5, excluded_initials: str = ASCII_VOWELS) -> Column:
    """Check whether ``word`` has ``length`` code points and its first character is not in ``excluded_initials``."""
    return (F.length("word") == length) & ~substring("word", 1, 1).isin(
        list(excluded_initials)
    )


def words_with_prefix(
    words: DataFrame, prefixes: Sequence[str] = ("m", "M")
) -> DataFrame:
    """Return the rows matching :func:`has_prefix`."""
    return words.where(has_prefix(prefixes))


def words_of_shape(
    words: DataFrame, length: int = 5, excluded_initials: str = ASCII_VOWELS
) -> DataFrame:
    """Return the rows matching :func:`has_shape`."""
    return words.where(has_shape(length, excluded_initials))


def rank_by_rarity(counts: DataFrame, key: str = "word") -> DataFrame:
    """Sort by ascending frequency and add ``rank``, breaking ties by ascending ``key``."""
    return with_rank(counts, ["n", key], in_order=True)


def sort_by_frequency(counts: DataFrame, key: str = "word") -> DataFrame:
    """Sort by ascending frequency, in the same order as :func:`rank_by_rarity`."""
    return counts.orderBy("n", key)


def most_frequent(counts: DataFrame, k: int, key: str = "word") -> DataFrame:
    """Return the top ``k`` rows by count as ``(rank, key, n)``, breaking ties by ascending ``key``."""
    return top_rows(counts, k, [desc("n"), key])


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words as ``(rank, word, n)``, ignoring case."""
    return most_frequent(word_counts(split_words(lines, tokenize_words)), k)


def split_bigrams(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode lines into one row per bigram, replacing ``line`` with ``bigram``. Bigrams do not span lines."""
    return lines.withColumn("bigram", explode(bigrams("line", keep_empty))).drop("line")


def bigram_counts(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return the count of each bigram as ``(bigram, n)``."""
    return split_bigrams(lines, keep_empty).groupBy("bigram").agg(count("*").alias("n"))


def word_and_bigram_counts(lines: DataFrame) -> DataFrame:
    """Compute :func:`word_counts` and :func:`bigram_counts` in a single pass, returning ``(is_bigram, term, n)``."""
    term_arrays = lines.select(
        posexplode(array(tokenize_plain("line"), bigrams("line"))).alias(
            "kind", "terms"
        )
    )
    terms = term_arrays.select(
        (col("kind") == 1).alias("is_bigram"), explode("terms").alias("term")
    )
    return terms.groupBy("is_bigram", "term").agg(count("*").alias("n"))


def top_bigrams(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent bigrams as ``(rank, bigram, n)``."""
    return most_frequent(bigram_counts(lines), k, "bigram")


def file_word_counts(lines: DataFrame) -> DataFrame:
    """Return word counts per file as ``(file_name, word, n)``, ignoring case."""
    return (
        split_words(lines, tokenize_words)
        .groupBy("file_name", "word")
        .agg(count("*").alias("n"))
    )


def distinctive_words(lines: DataFrame, max_file_share: float = 0.5) -> DataFrame:
    """Return ``(file_name, word, n, n_files)`` for words that appear in at most ``max_file_share`` of the files."""
    term_freq = snapshot(file_word_counts(lines))
    total_files = lines.agg(count_distinct("file_name")).scalar()
    doc_freq = term_freq.rows.groupBy("word").agg(count("*").alias("n_files"))
    distinctive = doc_freq.where(col("n_files") <= total_files * max_file_share)
    return salted_lookup(term_freq, distinctive, ["word"]).select(
        "file_name", "word", "n", "n_files"
    )


def keywords_per_file(
    lines: DataFrame, k: int = 10, max_file_share: float = 0.5
) -> DataFrame:
    """Return each file's ``k`` most frequent :func:`distinctive_words` as ``(file_name, rank, word, n, n_files)``."""
    return top_rows_per_group(
        distinctive_words(lines, max_file_share), ["file_name"], k, [desc("n"), "word"]
    )
