"""Detect benchmark items in training text, including edited copies, using rare n-gram seeds and local alignment.

An n-gram is rare if its words are rare, and a word is common only if it is frequent in both the corpus and the
benchmark. Corpus frequency alone would miss an item that leaked into most documents, as it would have no rare n-grams.

The search scans the corpus twice and emits only the passages around candidate seeds. Items are bucketed by length, so
a long item widens only the passages that match its own seeds. The matches are then joined back to the documents.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot, compute_snapshot
from tallymill.llm.alignment import (
    MATCH,
    Alignment,
    hash_ngrams,
    hash_words,
    smith_waterman,
)
from tallymill.llm.bloom import BloomFilter
from tallymill.llm.rows import ROW_KEY, pack_with_row_key, unpack_rows
from tallymill.llm.texts import (
    ColumnBatch,
    iter_block_slices,
    map_batches,
    map_groups,
    map_text_blocks,
    sanitize_utf8,
)
from tallymill.operators.skew import salted_lookup

# Sentinel for all words outside the benchmark vocabulary, so that the counts sum to the corpus size.
_OTHER_WORDS = 0
# The maximum item length in the first bucket, in words, and the factor by which it grows for each later bucket.
_SHORT_ITEM_WORDS, _GROUP_RATIO = 64, 4
_PASSAGES = "id_hash bigint, row_hash bigint, first_word bigint, words array<bigint>, grams array<bigint>, places array<bigint>"

# The offsets of an n-gram's words, relative to its first word.
NgramShape = tuple[int, ...]


@dataclass(frozen=True)
class ContaminationConfig:
    """Seed selection settings and match thresholds for contamination detection.

    A seed is an n-gram of ``seed_words`` words from an item whose probability of occurring by chance at a given corpus
    position is at most ``max_chance``. The rarer half of an item's n-grams are always seeds. A seed may skip a word in
    the item or the text, so some still match when every third word was edited. An item shorter than ``seed_words`` is
    used as a single seed if it meets ``max_chance`` on corpus frequencies alone.

    An alignment scores 1 per matching word and -0.5 per substitution, insertion or deletion. It is a leak if the score
    reaches ``min_similarity`` times the item length. This threshold is at least ``min_words`` (or the full length of a
    shorter item), because short matches occur by chance. It is capped at ``enough_words``, because a partial copy of a
    long item is also a leak.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 20

    def needed_words(self, item_length: Column) -> Column:
        threshold = greatest(item_length * self.min_similarity, lit(self.min_words))
        return least(threshold, item_length, lit(self.enough_words))

    def item_shapes(self) -> list[NgramShape]:
        """Return the contiguous n-gram shape and a skip-gram variant with a gap before the last word."""
        contiguous = tuple(range(self.seed_words))
        return (
            [contiguous, (*contiguous[:-1], self.seed_words)]
            if self.seed_words > 1
            else [contiguous]
        )

    def text_shapes(self) -> list[NgramShape]:
        """Return the item shapes plus a shape that allows an insertion after every word."""
        return sorted({*self.item_shapes(), tuple(range(0, 2 * self.seed_words, 2))})


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Annotate each ``(doc_id, text)`` row with its matches among the ``benchmark`` items ``(item_id, text)``.

    - ``leaks``: ``(item_id, similarity, first_word, n_words)`` for each aligned passage, sorted by descending
      similarity and then by ``item_id``. A verbatim copy has similarity 1. Word positions are zero-based.
    - ``contaminated``: whether the row has any leaks.

    Case and punctuation are ignored. Null and empty texts are clean, and long texts are searched in full. Items with no
    words match nothing, and duplicate items count once. Ids may be null or duplicated. Other columns pass through
    unless they share a name with an added column. Empty input returns no rows, and an empty benchmark flags nothing.
    """
    keyed_rows = pack_with_row_key(documents)
    leak = struct("item_id", "similarity", "first_word", "n_words")
    sorted_leaks = sort_array(
        collect_set(struct(-col("similarity"), leak.alias("leak")))
    )["leak"]
    leaks_by_row = compute_snapshot(
        lambda: _find_leaks(keyed_rows, benchmark, config)
        .groupBy(ROW_KEY)
        .agg(sorted_leaks.alias("leaks"))
    )
    flagged = keyed_rows.join(leaks_by_row.rows, ROW_KEY, "left")
    return unpack_rows(
        flagged, contaminated=col("leaks").isNotNull(), leaks=coalesce("leaks", array())
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    keyed_rows = pack_with_row_key(documents)
    contaminated_keys = compute_snapshot(
        lambda: _find_leaks(keyed_rows, benchmark, config).select(ROW_KEY).distinct()
    )
    return unpack_rows(keyed_rows.join(contaminated_keys.rows, ROW_KEY, "left_anti"))


def _find_leaks(
    keyed_rows: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    texts = keyed_rows.select(*ROW_KEY, sanitize_utf8("row.text").alias("text"))
    items = _hash_benchmark_items(benchmark)
    seeds = _select_rare_seeds(items, texts, config)
    shapes = sorted(
        {
            *config.text_shapes(),
            *[tuple(range(width)) for width in seeds.metrics["widths"]],
        }
    )
    passages = _seeded_passages(texts, seeds, shapes)

    hits = snapshot(
        passages.select("passage", inline(arrays_zip("grams", "places"))).toDF(
            "passage", "gram", "at"
        )
    )
    grouped_hits = salted_lookup(hits, seeds.rows, ["gram"]).groupBy("passage", "item")
    pairs = grouped_hits.agg(
        F.min("at").alias("first_seed"), F.max("at").alias("last_seed")
    )
    candidates = salted_lookup(snapshot(pairs), items.rows, ["item"]).join(
        passages, "passage"
    )

    item_length = size("item_words")
    context_start = greatest(col("first_seed") - 2 * item_length, lit(0))
    context_words = F.slice(
        "words", context_start + 1, col("last_seed") + 2 * item_length - context_start
    )
    align_udf = arrow_udf(
        _align_pairs, "score bigint, start bigint, stop bigint"
    ).asNondeterministic()
    min_score = config.needed_words(item_length)
    aligned = candidates.withColumn(
        "best", align_udf("item_words", context_words, min_score)
    )
    alignment = col("best")
    return aligned.where(alignment["score"] / MATCH >= min_score).select(
        *ROW_KEY,
        "item_id",
        (alignment["score"] / MATCH / item_length).alias("similarity"),
        (col("first_word") + context_start + alignment["start"]).alias("first_word"),
        (alignment["stop"] - alignment["start"]).alias("n_words"),
    )


def _hash_benchmark_items(benchmark: DataFrame) -> Snapshot:
    """Hash each item's words and return ``(item, item_id, item_words)``, where ``item`` is a unique surrogate key."""

    def hash_items(texts: pa.Array) -> pa.Array:
        words, hashes = hash_words(texts)
        return pa.ListArray.from_arrays(words.offsets, hashes[words.codes])

    word_hashes = map_text_blocks(hash_items, sanitize_utf8("text"), "array<bigint>")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", word_hashes.alias("item_words"))
    )
    return snapshot(
        items.withColumn("item", monotonically_increasing_id()).where(
            size("item_words") > 0
        )
    )


def _select_rare_seeds(
    items: Snapshot, texts: DataFrame, config: ContaminationConfig
) -> Snapshot:
    """Return seeds as ``(gram, item, width, length)``, where the last two are the seed and item word counts."""
    item_words = snapshot(
        items.rows.select("item", posexplode("item_words").alias("pos", "word"))
    )
    word_counts = _count_word_occurrences(texts, item_words)
    n_corpus_words = word_counts.metrics["total"] or 1
    n_benchmark_words = item_words.count

    def select_item_seeds(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, words, corpus_counts, benchmark_counts = np.array(list(rows), np.int64).T
        length = len(words)
        if (
            length < config.seed_words
            and np.prod((corpus_counts - 1) / n_corpus_words) <= config.max_chance
        ):
            yield int(hash_ngrams(words, range(length))[0]), *key, length, length
        frequencies = np.minimum(
            corpus_counts / n_corpus_words, (benchmark_counts - 1) / n_benchmark_words
        )
        for shape in config.item_shapes():
            if (n_grams := length - shape[-1]) > 0:
                probabilities = np.prod(
                    [frequencies[offset : offset + n_grams] for offset in shape], axis=0
                )
                is_rare = probabilities <= max(
                    config.max_chance, np.median(probabilities)
                )
                for gram in hash_ngrams(words, shape)[:n_grams][is_rare].tolist():
                    yield gram, *key, len(shape), length

    words_with_counts = salted_lookup(item_words, word_counts.rows, ["word"]).select(
        "item", "pos", "word", "in_corpus", "in_items"
    )
    seeds = map_groups(
        words_with_counts,
        ["item"],
        select_item_seeds,
        "gram bigint, item bigint, width int, length int",
        order_by=["pos"],
    )
    return snapshot(seeds.distinct(), widths=collect_set("width"))


def _count_word_occurrences(texts: DataFrame, item_words: Snapshot) -> Snapshot:
    """Return ``(word, in_corpus, in_items)`` counts for all benchmark words and any Bloom filter false positives."""
    vocabulary_filter = BloomFilter.of(item_words.rows.select("word"), item_words.count)

    def count_words(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for block in iter_block_slices(batch["text"]):
            words, hashes = hash_words(batch["text"][block])
            matched_indices = vocabulary_filter.admitted(hashes)
            counts = np.bincount(words.codes, minlength=len(hashes))[matched_indices]
            n_other_words = len(words.codes) - counts.sum()
            yield {
                "word": np.append(hashes[matched_indices], _OTHER_WORDS),
                "n": np.append(counts, n_other_words),
            }

    corpus_counts = map_batches(
        texts.select("text"), count_words, "word bigint, n bigint"
    ).select("*", lit(0))
    partial_counts = corpus_counts.union(
        item_words.rows.select("word", lit(0), lit(1))
    ).toDF("word", "in_corpus", "in_items")
    sums = [F.sum(name).alias(name) for name in ("in_corpus", "in_items")]
    return snapshot(partial_counts.groupBy("word").agg(*sums), total=F.sum("in_corpus"))


def _build_margin_lookup(seeds: Snapshot) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each candidate seed to the number of words an alignment may need on either side.

    Every length bucket except the shortest has a Bloom filter of its seeds. A false positive only widens a passage.
    """
    bucket = greatest(
        ceil(log(float(_GROUP_RATIO), col("length") / _SHORT_ITEM_WORDS)), lit(0)
    )
    # Lengths fit in 31 bits, so at most 14 buckets are collected.
    bucket_stats = sorted(
        seeds.rows.groupBy(bucket).agg(F.max("length"), count("*")).collect()
    )
    bucket_margins = [
        min(2 * max_length, bucket_stats[-1][1]) for _, max_length, _ in bucket_stats
    ] or [0]
    bucket_filters = [
        BloomFilter.of(seeds.rows.where(bucket == bucket_id).select("gram"), n)
        for bucket_id, _, n in bucket_stats[1:]
    ]

    def get_margins(grams: np.ndarray) -> np.ndarray:
        margins = np.full(len(grams), bucket_margins[0])
        for margin, bucket_filter in zip(bucket_margins[1:], bucket_filters):
            margins[bucket_filter.admitted(grams)] = margin
        return margins

    return get_margins


def _seeded_passages(
    texts: DataFrame, seeds: Snapshot, shapes: Sequence[NgramShape]
) -> DataFrame:
    """Extract the passages around candidate seeds, with the seeds' hashes (``grams``) and offsets (``places``)."""
    seed_filter = BloomFilter.of(seeds.rows.select("gram"), seeds.count)
    get_margins = _build_margin_lookup(seeds)
    max_seed_span = max(shape[-1] for shape in shapes) + 1

    def extract_passages(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for block in iter_block_slices(batch["text"]):
            words, hashes = hash_words(batch["text"][block])
            sequence = hashes[words.codes]
            hits, grams = _find_candidate_seeds(sequence, shapes, seed_filter)
            text_indices, margins = np.searchsorted(
                words.offsets, hits, "right"
            ) - 1, get_margins(grams)
            spans = np.clip(
                [hits - margins, hits + max_seed_span + margins],
                words.offsets[text_indices],
                words.offsets[text_indices + 1],
            )
            first_indices, starts, stops = _merge_overlapping_spans(*spans)
            text_indices, hits_by_passage = (
                text_indices[first_indices],
                np.split(hits, first_indices)[1:],
            )
            yield {
                **{name: batch[name][block].take(text_indices) for name in ROW_KEY},
                "first_word": starts - words.offsets[text_indices],
                "words": [sequence[start:stop] for start, stop in zip(starts, stops)],
                "grams": np.split(grams, first_indices)[1:],
                "places": [
                    passage_hits - start
                    for passage_hits, start in zip(hits_by_passage, starts)
                ],
            }

    return materialize(
        map_batches(texts, extract_passages, _PASSAGES).withColumn(
            "passage", monotonically_increasing_id()
        )
    )


def _merge_overlapping_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping spans around sorted positions. Return each merged span's first input index, start and stop."""
    min_starts = np.minimum.accumulate(starts[::-1])[::-1]
    max_stops = np.maximum.accumulate(stops)
    is_first = min_starts >= np.append(0, max_stops)[:-1]
    return (
        np.flatnonzero(is_first),
        min_starts[is_first],
        max_stops[np.roll(is_first, -1)],
    )


def _find_candidate_seeds(
    words: np.ndarray, shapes: Sequence[NgramShape], seed_filter: BloomFilter
) -> np.ndarray:
    """Return a two-row array of the sorted positions and the hashes of n-grams of any shape that pass the filter."""
    hits_by_shape = []
    for shape in shapes:
        grams = hash_ngrams(words, shape)
        positions = seed_filter.admitted(grams)
        hits_by_shape.append(np.stack([positions, grams[positions]]))
    hits = np.concatenate(hits_by_shape, axis=1)
    return hits[:, np.argsort(hits[0])]


def _align_pairs(items: pa.Array, passages: pa.Array, needed: pa.Array) -> pa.Array:
    def align(item: np.ndarray, passage: np.ndarray, min_score: float) -> Alignment:
        # The number of shared words is an upper bound on the alignment score.
        n_shared = sum(map(set(passage.tolist()).__contains__, item.tolist()))
        return (
            smith_waterman(item, passage)
            if n_shared >= min_score
            else Alignment(0, 0, 0)
        )

    sequences = (
        [words.values.to_numpy() for words in column] for column in (items, passages)
    )
    alignments = list(map(align, *sequences, needed.to_pylist()))
    return pa.StructArray.from_arrays(
        np.array(alignments, np.int64).reshape(-1, 3).T, ["score", "start", "stop"]
    )
