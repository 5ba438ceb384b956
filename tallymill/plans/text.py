"""Queries on the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.checkpoints import scratch_path
from tallymill.functions import text
from tallymill.incremental.backfill import backfill, position_by_file
from tallymill.incremental.words import load_word_counts
from tallymill.jobs import corpus as jobs
from tallymill.models import topics
from tallymill.operators import sketches, word_index, word_pairs, words
from tallymill.operators import stop_words as stop_lists
from tallymill.plans.inputs import TOKENS_CTE, read_corpus
from tallymill.sources.tables import table_path
from tallymill.streaming.runner import replay
from tallymill.streaming.totals import read_word_counts, start_word_counts


def _read_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.split_words(read_corpus(spark, data_dir)).select("line_id", "word")


def _count_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(_read_corpus_words(spark, data_dir))


def _cleaning_sql(basis: str) -> str:
    """Build the ``stop`` and ``cleaned`` CTEs, sizing the stop word list at 10% of the ``basis`` aggregate."""
    return f"""
    stop AS (
        SELECT word, n, row_number() OVER (ORDER BY n DESC, word DESC) AS rank FROM plain_counts
        QUALIFY rank <= (SELECT round_even({basis} / 10, 0) FROM plain_counts)
    ),
    pieces AS (
        SELECT line_id, unnest(string_split(ascii_line, ' ')) AS word,
               generate_subscripts(string_split(ascii_line, ' '), 1) AS place
        FROM tokens
    ),
    cleaned AS (
        SELECT line_id,
               coalesce(string_agg(word, ' ' ORDER BY place) FILTER (word <> '' AND rank IS NULL), '') AS cleaned,
               count(*) FILTER (word <> '' AND rank IS NULL) AS n_kept, count(rank) AS n_removed
        FROM pieces LEFT JOIN stop USING (word) GROUP BY line_id
    )"""


_PAIRS = """
pairs AS (
    SELECT first_word, second_word, count(*) AS n
    FROM (SELECT unnest(lower_words[:-2]) AS first_word, unnest(lower_words[2:]) AS second_word FROM tokens)
    GROUP BY ALL
)
"""


def corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full corpus job and return its summary metrics."""
    return jobs.corpus_report(
        spark,
        table_path(data_dir, "corpus_lines"),
        scratch_path(spark, "corpus_report"),
    )


CORPUS_REPORT_SQL = f"""
WITH {TOKENS_CTE}, {_cleaning_sql("sum(n)")}
SELECT (SELECT count(*) FROM corpus_lines) AS n_lines, count(*) AS n_words, count(DISTINCT word) AS n_distinct_words,
       count(*) FILTER (word[1] IN ('m', 'M')) AS n_m_words,
       count(*) FILTER (length(word) = 5 AND NOT contains('AEIOUaeiou', word[1])) AS n_five_words,
       (SELECT count(*) FROM stop) AS n_stop_words,
       (SELECT coalesce(sum(n_kept), 0)::BIGINT FROM cleaned) AS n_kept_words,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM bigram_counts) AS n_bigrams,
       (SELECT bigram FROM bigram_counts ORDER BY n DESC, bigram LIMIT 1) AS top_bigram
FROM plain_words
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each tokenization rule to every line."""
    return words.tokenize_lines(read_corpus(spark, data_dir).select("line_id", "line"))


TOKENIZE_LINES_SQL = f"WITH {TOKENS_CTE} SELECT * EXCLUDE (file_name) FROM tokens"


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each line to lowercase words separated by single spaces."""
    normalized = text.join_tokens(text.tokenize_words("line"))
    return read_corpus(spark, data_dir).select("line_id", normalized.alias("line"))


NORMALIZED_LINES_SQL = f"""
WITH {TOKENS_CTE} SELECT line_id, coalesce(array_to_string(lower_words, ' '), '') AS line FROM tokens
"""


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the corpus."""
    return words.token_count(_read_corpus_words(spark, data_dir))


TOKEN_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT count(*) AS n FROM plain_words"


def words_with_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that start with m or M."""
    return words.words_with_prefix(_read_corpus_words(spark, data_dir))


WORDS_WITH_PREFIX_SQL = (
    f"WITH {TOKENS_CTE} SELECT * FROM plain_words WHERE word[1] IN ('m', 'M')"
)


def words_of_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-character tokens that do not start with a vowel."""
    return words.words_of_shape(_read_corpus_words(spark, data_dir))


WORDS_OF_SHAPE_SQL = f"""
WITH {TOKENS_CTE} SELECT * FROM plain_words WHERE length(word) = 5 AND NOT contains('AEIOUaeiou', word[1])
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-sensitive word counts and write them as text."""
    return jobs.count_words(
        spark, table_path(data_dir, "corpus_lines"), scratch_path(spark, "word_counts")
    )


WORD_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT * FROM plain_counts"


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive word counts sorted by ascending frequency."""
    return words.sort_by_frequency(
        words.word_counts(
            words.split_words(read_corpus(spark, data_dir), text.tokenize_words)
        )
    )


SORT_BY_FREQUENCY_SQL = f"WITH {TOKENS_CTE} SELECT * FROM lower_counts ORDER BY n, word"


def five_character_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words from :func:`words_of_shape` and rank them by ascending frequency."""
    return words.rank_by_rarity(words.word_counts(words_of_shape(spark, data_dir)))


FIVE_CHARACTER_WORDS_SQL = f"""
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*), word) AS rank
FROM ({WORDS_OF_SHAPE_SQL}) GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that finds the ten most frequent words."""
    return jobs.top_words(
        spark, table_path(data_dir, "corpus_lines"), scratch_path(spark, "top_words")
    )


TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE} SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, * FROM lower_counts QUALIFY rank <= 10
"""


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words as a stop word list sized at 10% of the total token count."""
    return stop_lists.stop_words(_count_corpus_words(spark, data_dir))


STOP_WORDS_SQL = f"WITH {TOKENS_CTE}, {_cleaning_sql('sum(n)')} SELECT * FROM stop"


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize lines to ASCII, remove the :func:`stop_words` and append the result to a text output."""
    return jobs.clean_corpus(
        spark, table_path(data_dir, "corpus_lines"), scratch_path(spark, "clean_corpus")
    )


REMOVE_STOP_WORDS_SQL = (
    f"WITH {TOKENS_CTE}, {_cleaning_sql('sum(n)')} SELECT line_id, cleaned FROM cleaned"
)


def remove_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize lines to ASCII and remove the most frequent 10% of the vocabulary."""
    stop_words_df = stop_lists.stop_words(
        _count_corpus_words(spark, data_dir), basis="vocabulary"
    )
    return stop_lists.remove_stop_words(
        read_corpus(spark, data_dir), stop_words_df
    ).drop("n_kept")


REMOVE_COMMON_WORDS_SQL = f"WITH {TOKENS_CTE}, {_cleaning_sql('count(*)')} SELECT * EXCLUDE (n_kept) FROM cleaned"


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency and compute the cumulative token coverage at each rank."""
    return stop_lists.vocabulary_coverage(_count_corpus_words(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, n, row_number() OVER down AS rank, (sum(n) OVER down)::BIGINT AS covered,
       sum(n) OVER down / sum(n) OVER () AS coverage
FROM plain_counts WINDOW down AS (ORDER BY n DESC, word DESC)
"""


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and rank them by ascending frequency."""
    return words.rank_by_rarity(
        words.bigram_counts(read_corpus(spark, data_dir)), "bigram"
    )


BIGRAM_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT *, row_number() OVER (ORDER BY n, bigram) AS rank FROM bigram_counts"


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams."""
    return words.top_bigrams(read_corpus(spark, data_dir))


TOP_BIGRAMS_SQL = f"""
WITH {TOKENS_CTE} SELECT (row_number() OVER (ORDER BY n DESC, bigram))::INT AS rank, * FROM bigram_counts QUALIFY rank <= 5
"""


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with a relative frequency of at least 0.1%, without computing exact counts for all bigrams."""
    return sketches.approx_frequent_bigrams(read_corpus(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of word pairs that occur at least five times."""
    return word_pairs.word_collocations(read_corpus(spark, data_dir))


WORD_COLLOCATIONS_SQL = f"""
WITH {TOKENS_CTE}, {_PAIRS}
SELECT *, n * sum(n) OVER () / sum(n) OVER (PARTITION BY first_word) / sum(n) OVER (PARTITION BY second_word) AS lift
FROM pairs QUALIFY n >= 5
"""


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable next words for each word."""
    return word_pairs.next_word_model(read_corpus(spark, data_dir))


NEXT_WORD_MODEL_SQL = f"""
WITH {TOKENS_CTE}, {_PAIRS}
SELECT first_word AS word, (row_number() OVER (PARTITION BY first_word ORDER BY n DESC, second_word))::INT AS rank,
       second_word AS next_word, n, n / sum(n) OVER (PARTITION BY first_word) AS probability
FROM pairs QUALIFY rank <= 3
"""


def keywords_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per file, excluding words found in more than half of the files."""
    return words.keywords_per_file(read_corpus(spark, data_dir))


KEYWORDS_PER_FILE_SQL = f"""
WITH {TOKENS_CTE},
in_files AS (
    SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files
    FROM lower_words GROUP BY file_name, word
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word))::INT AS rank, word, n, n_files
FROM in_files WHERE 2 * n_files <= (SELECT count(DISTINCT file_name) FROM corpus_lines) QUALIFY rank <= 10
"""


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model and return each file's topic distribution with the top words per topic."""
    return topics.corpus_topics(read_corpus(spark, data_dir))


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the word count table from the corpus in batches of whole files, and return the stored counts."""
    return backfill(
        read_corpus(spark, data_dir),
        load_word_counts,
        scratch_path(spark, "word_counts"),
        position_by_file(),
    )


WORD_COUNTS_MERGE_SQL = f"""
WITH {TOKENS_CTE} SELECT word, count(*) AS n, count(DISTINCT file_name) AS n_files FROM lower_words GROUP BY word
"""


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corpus through the word count stream and return the stored counts."""
    output_path = scratch_path(spark, "word_stream")
    replay(read_corpus(spark, data_dir), start_word_counts, output_path, "line_id")
    return read_word_counts(spark, output_path)


STREAM_WORD_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT * FROM lower_counts"


def corpus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inverted index job and return the positions of each word in each file."""
    index_df = jobs.corpus_index(
        spark, table_path(data_dir, "corpus_lines"), scratch_path(spark, "corpus_index")
    )
    return word_index.merge_postings(index_df, word_index.BLOCK_BITS)


CORPUS_INDEX_SQL = f"""
WITH {TOKENS_CTE},
placed AS (
    SELECT word, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id, place) AS number
    FROM (SELECT *, unnest(lower_words) AS word, generate_subscripts(lower_words, 1) AS place FROM tokens)
)
SELECT word, file_name, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files,
       list_sort(list(number)) AS positions
FROM placed GROUP BY word, file_name
"""
