"""Topic modelling by probabilistic latent semantic analysis (Hofmann, 1999) of per-file word counts.

The model consists of two tables, holding a vector of length ``n_topics`` per file and per word. Both stay distributed,
so the vocabulary size is unbounded. Random initialization tends to merge two subjects into one topic and waste another,
so the model is initialized from a clustering of the files instead.

For a large corpus, the counts are cached in blocks and only the vectors are shuffled. Most of its vocabulary occurs in
a single file. Such words are equivalent if they have the same file and count: their vectors would always be equal, so
they are merged into one representative word, with the group size in ``n_alike``.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.functions.aggregates import total
from tallymill.models.clustering import with_cluster
from tallymill.operators.blocks import BlockJoin, block_lookup
from tallymill.operators.ranking import collect_ranking, top_rows_per_group
from tallymill.operators.skew import fits_one_task
from tallymill.operators.words import distinctive_words

# Pseudocounts added to every topic for each file and each word, so that no probability gets stuck at zero.
_FILE_PRIOR = 0.1
_WORD_PRIOR = 0.01
_SMOOTHING_PASSES = 2
# Weight of a file's own contribution to its embedding, which keeps files with no words in common apart.
_OWN_PULL = 1e-3
_CLUSTERING_ATTEMPTS = 3
_ALIKE = ["file_name", "n"]


def corpus_topics(
    lines: DataFrame,
    n_topics: int = 8,
    n_leading_words: int = 10,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Return ``(file_name, topic, weight, leading_words)`` for every file and topic. Each file's weights sum to 1.

    Words that occur in more than half the files are excluded, unless there is only one file. A file with no remaining
    words gets uniform weights, and a corpus with no remaining words returns no rows.

    Fitting stops when an iteration improves the mean log-likelihood per word by less than ``tolerance``. Raises
    ``RuntimeError`` if that takes more than ``max_iterations``.
    """
    if n_topics < 2:
        raise ValueError("A topic model needs at least two topics.")
    files = snapshot(lines.select("file_name").distinct())
    counts = snapshot(
        distinctive_words(lines, 0.5 if files.count > 1 else 1), n_words=F.sum("n")
    )
    equal_weights = array_repeat(lit(1 / n_topics), n_topics)
    if not counts.count:
        columns = [
            "file_name",
            posexplode(equal_weights).alias("topic", "weight"),
            lit("").alias("leading_words"),
        ]
        return files.rows.select(columns).limit(0)

    with _word_lookup(counts) as (join_counts, representatives):
        initial_mixtures = _init_topic_mixtures(join_counts, files.rows, n_topics, seed)
        fitted = _fit(
            join_counts,
            initial_mixtures,
            n_topics,
            tolerance * counts.metrics["n_words"],
            max_iterations,
        )
        word_topics = _word_topic_counts(fitted, n_topics)
        if representatives is not None:
            word_topics = word_topics.union(
                _expand_merged_words(
                    word_topics, representatives, counts.rows, n_leading_words
                )
            )
        top_words = materialize(_top_words_per_topic(word_topics, n_leading_words))
    counts.discard()
    weights = files.rows.join(
        _topic_mixtures(fitted, n_topics), "file_name", "left"
    ).select(
        "file_name", posexplode(coalesce("mix", equal_weights)).alias("topic", "weight")
    )
    # Safe to broadcast: there is only one small row per topic.
    return weights.join(broadcast(top_words), "topic").select(
        "file_name", "topic", "weight", "leading_words"
    )


@contextmanager
def _word_lookup(counts: Snapshot) -> Iterator[tuple[BlockJoin, DataFrame | None]]:
    """Yield a join function for ``(file_name, word, n, n_alike)`` and the rows that represent multiple words.

    If the counts fit in one task, equivalent words are not merged and the second value is ``None``.
    """
    if fits_one_task(counts.rows, counts.count):

        def join_counts(per_file: DataFrame, per_word: DataFrame | None) -> DataFrame:
            joined = counts.rows.join(per_file, "file_name")
            return (
                joined if per_word is None else joined.join(per_word, "word")
            ).withColumn("n_alike", lit(1))

        yield join_counts, None
        return
    shared = counts.rows.where("n_files > 1").select(
        *_ALIKE, "word", lit(1).alias("n_alike")
    )
    merged = snapshot(
        shared.union(
            counts.rows.where("n_files = 1")
            .groupBy(_ALIKE)
            .agg(F.min("word"), F.count("*"))
        )
    )
    with block_lookup(merged, "file_name", "word") as block_join:
        yield block_join, merged.rows.where("n_alike > 1")
    merged.discard()


def _init_topic_mixtures(
    join_counts: BlockJoin, files: DataFrame, n_topics: int, seed: int
) -> DataFrame:
    """Return the initial ``(file_name, mix)``, with most of each file's weight on its k-means cluster."""
    clustered = with_cluster(
        _embed_files(join_counts, files, 2 * n_topics, seed),
        n_topics,
        seed,
        _CLUSTERING_ATTEMPTS,
    )
    mixture = [
        (col("cluster") == topic).cast("double") + _FILE_PRIOR / n_topics
        for topic in range(n_topics)
    ]
    return materialize(clustered.select("file_name", array(*mixture).alias("mix")))


def _embed_files(
    join_counts: BlockJoin, files: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return ``(file_name, point)``: unit-length embeddings that are close together for files with similar words.

    Embeddings are initialized randomly. Each pass moves a file to the mean of the other files that contain its words.
    """
    n = col("n")
    occurrences = _n_occurrences()
    point = _elements("point", size)
    random_point = [
        xxhash64("file_name", lit(seed), lit(axis)) / 2.0**63 for axis in range(size)
    ]
    embeddings = files.select("file_name", array(*random_point).alias("point"))
    for _ in range(_SMOOTHING_PASSES):
        weighted_sums = array(*[F.sum(n * x) for x in point]).alias("pull")
        per_word = snapshot(
            join_counts(embeddings, None)
            .groupBy("word")
            .agg(weighted_sums, F.sum(n).alias("n_all"))
        )
        self_terms = [(1 - _OWN_PULL) * n * x for x in point]
        other_terms = [
            (word_sum - term) / col("n_all")
            for word_sum, term in zip(_elements("pull", size), self_terms)
        ]
        means = array(
            *[F.sum(occurrences * term) / F.sum(occurrences) for term in other_terms]
        ).alias("point")
        smoothed = (
            join_counts(embeddings, per_word.rows).groupBy("file_name").agg(means)
        )
        smoothed = snapshot(smoothed, centre=array(*map(avg, point)))
        per_word.discard()
        centred = [x - mean for x, mean in zip(point, smoothed.metrics["centre"])]
        norm = greatest(sqrt(sum(x * x for x in centred)), lit(1e-300))
        unit_vector = array(*[x / col("length") for x in centred])
        embeddings = smoothed.rows.withColumn("length", norm).select(
            "file_name", unit_vector.alias("point")
        )
    return embeddings


def _fit(
    join_counts: BlockJoin,
    start: DataFrame,
    n_topics: int,
    min_gain: float,
    max_iterations: int,
) -> Snapshot:
    """Run expectation-maximization (EM) and return ``(file_name, word, shares, n_alike)``.

    ``shares`` holds the expected count per topic for a file or a word. Each occurrence is split across the topics by
    posterior probability. One query aggregates by file and by word, and collects the log-likelihood during the write.
    """
    mixture, word_counts, expected_counts = (
        _elements(vector, n_topics) for vector in ("mix", "usage", "shares")
    )
    is_word = col("word").isNotNull()
    metrics = {
        "sizes": array(
            *[
                total(count + _WORD_PRIOR * col("n_alike"), where=is_word)
                for count in expected_counts
            ]
        ),
        "likelihood": total("likelihood", where=is_word),
    }

    def compute_expected_counts(joined: DataFrame, probs: list[Column]) -> DataFrame:
        counts = [
            (_n_occurrences() * p / col("chance")).alias(f"part_{topic}")
            for topic, p in enumerate(probs)
        ]
        expected = joined.withColumn("chance", sum(probs)).select(
            "file_name", "word", "n", "n_alike", "chance", *counts
        )
        return expected.groupingSets(
            [["file_name"], ["word"]], "file_name", "word"
        ).agg(
            array(*[F.sum(f"part_{topic}") for topic in range(n_topics)]).alias(
                "shares"
            ),
            F.sum(_n_occurrences() * log("chance")).alias("likelihood"),
            F.max("n_alike").alias("n_alike"),
        )

    state, prev_likelihood = (
        snapshot(compute_expected_counts(join_counts(start, None), mixture), **metrics),
        -math.inf,
    )
    for _ in range(max_iterations):
        probs = [
            p * (n + _WORD_PRIOR) / size
            for p, n, size in zip(mixture, word_counts, state.metrics["sizes"])
        ]
        joined = join_counts(
            _topic_mixtures(state, n_topics), _word_topic_counts(state, n_topics)
        )
        state = state.replace_with(compute_expected_counts(joined, probs), **metrics)
        if state.metrics["likelihood"] - prev_likelihood < min_gain:
            return state
        prev_likelihood = state.metrics["likelihood"]
    raise RuntimeError(
        f"The topics had not converged after {max_iterations} iterations."
    )


def _topic_mixtures(state: Snapshot, n_topics: int) -> DataFrame:
    """Return ``(file_name, mix)``: each file's smoothed topic distribution."""
    smoothed = [count + _FILE_PRIOR for count in _elements("shares", n_topics)]
    files = state.rows.where(col("word").isNull()).withColumn("whole", sum(smoothed))
    return files.select(
        "file_name", array(*[count / col("whole") for count in smoothed]).alias("mix")
    )


def _word_topic_counts(state: Snapshot, n_topics: int) -> DataFrame:
    """Return ``(word, usage)``: each word's expected count per topic, excluding the words merged into it."""
    word_counts = array(
        *[count / col("n_alike") for count in _elements("shares", n_topics)]
    )
    return state.rows.where(col("word").isNotNull()).select(
        "word", word_counts.alias("usage")
    )


def _expand_merged_words(
    word_topics: DataFrame, representatives: DataFrame, counts: DataFrame, k: int
) -> DataFrame:
    """Return ``(word, usage)`` for the words that were merged into a representative.

    Words in a group are tied, so only the first ``k`` can be among a topic's top words.
    """
    merged_words = top_rows_per_group(
        counts.where("n_files = 1"), _ALIKE, k, ["word"]
    ).where("rank > 1")
    return (
        representatives.join(word_topics, "word")
        .drop("word")
        .join(merged_words, _ALIKE)
        .select("word", "usage")
    )


def _top_words_per_topic(word_topics: DataFrame, k: int) -> DataFrame:
    """Return ``(topic, leading_words)``: each topic's ``k`` most frequent words, joined by spaces."""
    per_topic = word_topics.select("word", posexplode("usage").alias("topic", "n"))
    top_words = top_rows_per_group(per_topic, ["topic"], k, [desc("n"), "word"])
    rankings = collect_ranking(top_words, ["topic"], "word", k)
    return rankings.select("topic", array_join("items", " ").alias("leading_words"))


def _n_occurrences() -> Column:
    return col("n") * col("n_alike")


def _elements(vector: str, size: int) -> list[Column]:
    return [col(vector)[i] for i in range(size)]
