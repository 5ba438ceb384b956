"""Exact top-k BM25 search over a corpus, for many queries at once.

The index is partitioned by document, so posting lists are never shuffled and very common terms cause no skew. For each
batch of queries:

1. One pass over the texts stores each document's length and its frequencies of the batch's terms.
2. Corpus-wide statistics are aggregated from that result.
3. Each task indexes its documents in bounded-size shards and searches them (see ``range_maxima``). Hits from one shard
   raise the score threshold for the next. Only each task's top ``k`` hits per query are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    size,
)

from tallymill.checkpoints import read_snapshots, snapshot, compute_snapshot
from tallymill.functions.aggregates import total
from tallymill.llm.range_maxima import IndexShard
from tallymill.llm.texts import (
    ColumnBatch,
    iter_block_slices,
    lower_ascii,
    map_batches,
    map_partitions,
    offsets_to_parent_indices,
    split_words,
    to_utf8_bytes,
)
from tallymill.operators.ranking import top_rows_per_group
from tallymill.operators.running import running_sum, with_running_aggregates

# A term is a run of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_TERM_COUNTS_SCHEMA = (
    "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"
)
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"
_BYTES_PER_HIT = 24


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1 = k1_tenths / 10`` and ``b = b_percent / 100``, using integer arithmetic so that sums are exact.

    Scores are scaled by one billion and omit the constant factor ``k1 + 1``.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1_tenths must not be negative, and b_percent must be from 0 to 100: {self}"
            )

    def weight(self, doc_freq: int, n_documents: int) -> int:
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factor(
        self, length: Column, n_documents: int, total_length: int
    ) -> Column:
        scaled = length.cast("decimal(38,0)") * (self.b_percent * n_documents)
        return (
            100
            - self.b_percent
            + call_function("div", scaled, lit(max(total_length, 1)))
        )

    def impacts(
        self, weights: np.ndarray, counts: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        return weights * (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_factors)
        )


class _TermCounts(NamedTuple):
    """Term counts in CSR layout. Text ``i`` has ``lengths[i]`` tokens and the entries ``offsets[i]:offsets[i + 1]``."""

    lengths: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    query_bytes: int = 16 << 20,
    shard_postings: int = 1 << 19,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)``: the top ``k`` ``(doc_id, text)`` rows per ``(item_id, text)`` query.

    ASCII letters are lowercased, and query terms are deduplicated. Only positive scores are returned, with ties broken
    by ascending ``doc_id``, nulls last. Queries are sent to tasks in batches of about ``query_bytes``, and each task
    indexes about ``shard_postings`` postings at once. Neither setting affects the result.

    Every row of ``documents`` is a document, even if its id is null or the row is a duplicate. Documents and queries
    whose text is null or has no terms are excluded from the statistics and match nothing. Texts are never truncated.
    Duplicate queries count once; different texts with the same id are ranked separately. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    distinct_queries = queries.select(
        "item_id", to_utf8_bytes("text").alias("text")
    ).distinct()
    numbered = snapshot(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )
    with_offsets = with_running_aggregates(
        numbered,
        [],
        ["query"],
        offset=running_sum(F.length("text") + _BYTES_PER_HIT * k),
    )
    batch_key = floor(col("offset") / query_bytes)
    query_snapshot = numbered.replace_with(with_offsets, blocks=collect_set(batch_key))

    def search_batch(batch_id: int) -> DataFrame:
        query_batch = (
            query_snapshot.rows.where(batch_key == batch_id)
            .select("query", "text")
            .toArrow()
        )
        hits = _search_query_batch(documents, query_batch, k, scoring, shard_postings)
        return top_rows_per_group(
            hits, ["query"], k, [desc("score"), asc_nulls_last("doc_id")]
        )

    results = [
        compute_snapshot(lambda: search_batch(batch_id))
        for batch_id in query_snapshot.metrics["blocks"] or [0]
    ]
    return (
        read_snapshots(results)
        .join(query_snapshot.rows, "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def _search_query_batch(
    documents: DataFrame, queries: pa.Table, k: int, scoring: Bm25, shard_postings: int
) -> DataFrame:
    """Return ``(query, doc_id, score)`` for each partition's top ``k`` documents per query."""
    texts = queries["text"].combine_chunks()
    query_ids = queries["query"].to_numpy()
    vocabulary = split_words(lower_ascii(texts), SEPARATORS).vocabulary
    query_term_counts = _count_terms(texts, vocabulary)
    query_terms = np.split(query_term_counts.terms, query_term_counts.offsets[1:])[:-1]

    lengths = col("length")
    indexed = snapshot(
        _index_documents(documents, vocabulary),
        n_documents=count_if(lengths > 0),
        total_length=total(lengths),
    )
    weights = np.zeros(len(vocabulary), np.int64)
    # This collects at most one row per term in the query batch.
    for term, doc_freq in (
        indexed.rows.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term] = scoring.weight(doc_freq, indexed.metrics["n_documents"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        top_hits = [np.empty((0, 3), np.int64)] * len(query_terms)
        for batch in _rebatch_into_shards(batches, shard_postings):
            shard = _build_shard(batch, weights, scoring)
            is_null_id = batch["doc_id"].is_null().to_numpy(False)
            doc_ids = batch["doc_id"].fill_null(0).to_numpy()
            for query, terms in enumerate(query_terms):
                candidates, scores = shard.contenders(terms, k, top_hits[query][:, 0])
                hits = np.concatenate(
                    [
                        top_hits[query],
                        np.column_stack(
                            [scores, is_null_id[candidates], doc_ids[candidates]]
                        ),
                    ]
                )
                top_hits[query] = hits[
                    np.lexsort((hits[:, 2], hits[:, 1], -hits[:, 0]))[:k]
                ]
        if top_hits:
            scores, is_null_id, doc_ids = np.concatenate(top_hits).T.copy()
            hit_query_ids = np.repeat(query_ids, list(map(len, top_hits)))
            yield {
                "query": hit_query_ids,
                "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
                "score": scores,
            }

    length_factor = scoring.length_factor(lengths, **indexed.metrics).alias(
        "length_factor"
    )
    matching_docs = indexed.rows.where(size("terms") > 0).select(
        "doc_id", "terms", "counts", length_factor
    )
    return map_partitions(matching_docs, search_partition, _HITS_SCHEMA)


def _index_documents(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def index_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for row_slice in iter_block_slices(batch["text"]):
            lengths, offsets, terms, counts = _count_terms(
                batch["text"][row_slice], vocabulary
            )
            terms, counts = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (terms.astype(np.int32), counts)
            )
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "length": lengths,
                "terms": terms,
                "counts": counts,
            }

    texts = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return map_batches(texts, index_batch, _TERM_COUNTS_SCHEMA)


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> _TermCounts:
    """Count the vocabulary terms in each text. A term's id is its index in ``vocabulary``."""
    words = split_words(lower_ascii(texts), SEPARATORS)
    vocab_size = max(len(vocabulary), 1)
    term_ids = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    doc_term_keys, counts = np.unique(
        (offsets_to_parent_indices(words.offsets) * vocab_size + term_ids)[
            term_ids >= 0
        ],
        return_counts=True,
    )
    offsets = np.searchsorted(doc_term_keys, np.arange(len(texts) + 1) * vocab_size)
    return _TermCounts(
        np.diff(words.offsets), offsets, doc_term_keys % vocab_size, counts
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents, ending each batch with the document that brings its posting count to ``shard_postings``."""
    pending = []
    for batch in batches:
        remaining = pa.concat_batches([*pending, batch])
        while (
            cumulative_postings := np.cumsum(
                remaining["terms"].value_lengths().to_numpy()
            )
        ).max(initial=0) >= max(shard_postings, 1):
            split_index = int(np.searchsorted(cumulative_postings, shard_postings)) + 1
            yield remaining[:split_index]
            remaining = remaining[split_index:]
        pending = [remaining] if len(remaining) else []
    yield from pending


def _build_shard(
    batch: pa.RecordBatch, weights: np.ndarray, scoring: Bm25
) -> IndexShard:
    doc_indices = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths())
    terms = batch["terms"].flatten().to_numpy()
    counts = batch["counts"].flatten().to_numpy()
    impacts = scoring.impacts(
        weights[terms], counts, batch["length_factor"].to_numpy()[doc_indices]
    )
    return IndexShard(terms, doc_indices, impacts, len(weights), len(batch))
