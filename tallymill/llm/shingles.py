"""Convert texts to sets of word shingles, encoded as 64-bit codes that sort by ascending frequency.

Frequency is estimated over the whole corpus with a fixed number of counters, indexed by the leading bits of each
shingle's hash. A shingle's code is its hash with those bits replaced by the rank of its counter. Distinct hashes get
distinct codes, so the counters affect only the sort order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tallymill.llm.texts import (
    ColumnBatch,
    iter_block_slices,
    lower_ascii,
    map_groups,
    map_partitions,
    offsets_to_parent_indices,
    split_words,
)

_COUNTER_BITS = 22
_COUNTER_SHIFT = np.uint64(64 - _COUNTER_BITS)
# The counters are split into this many slices so that they can be summed in parallel.
_COUNTER_SLICES = 256
# 2**64 divided by the golden ratio, a common multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of shingles of ``n_words`` consecutive words. Without ``ranks``, codes are raw hashes."""

    n_words: int
    ranks: np.ndarray | None = None

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, deduplicated shingle codes of each text.

        A text with fewer than ``n_words`` words has a single shingle, and a text with no words has none.
        """
        for block in iter_block_slices(texts):
            codes, offsets = self.hashes(texts[block])
            if self.ranks is not None:
                counter_idx = codes >> _COUNTER_SHIFT
                codes ^= (
                    counter_idx ^ self.ranks[counter_idx.view(np.int64)]
                ) << _COUNTER_SHIFT
            for text_codes in np.split(codes, offsets[1:-1]):
                text_codes.sort()
                yield np.append(
                    text_codes[:1], text_codes[1:][text_codes[1:] != text_codes[:-1]]
                )

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the offsets that delimit each text's hashes."""
        words = split_words(lower_ascii(texts))
        word_hashes = np.fromiter(
            map(xxh64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
        )[words.codes]
        n_words = np.diff(words.offsets)
        text_idx = offsets_to_parent_indices(words.offsets)
        n_remaining = words.offsets[1:][text_idx] - np.arange(len(text_idx))
        hashes = word_hashes.copy()
        for shift in range(1, self.n_words):
            prefix_hashes = hashes[:-shift]
            extended = (
                prefix_hashes ^ prefix_hashes >> np.uint64(32)
            ) * _HASH_MULTIPLIER + word_hashes[shift:]
            np.copyto(prefix_hashes, extended, where=n_remaining[:-shift] > shift)
        width = np.clip(n_words, 1, self.n_words)
        return hashes[n_remaining >= width[text_idx]], np.append(
            0, np.cumsum(n_words - width + 1)
        )


def fit_shingler(texts: DataFrame, n_words: int) -> Shingler:
    """Fit a shingler on a binary ``text`` column in one pass. The result takes 16 MB regardless of corpus size."""
    unranked_shingler = Shingler(n_words)
    slice_length = (1 << _COUNTER_BITS) // _COUNTER_SLICES

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counters = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                np.add.at(
                    counters,
                    (
                        unranked_shingler.hashes(batch["text"][block])[0]
                        >> _COUNTER_SHIFT
                    ).view(np.int64),
                    1,
                )
        slices = counters.reshape(_COUNTER_SLICES, -1)
        nonempty_ids = np.flatnonzero(slices.any(axis=1))
        yield {
            "slice": nonempty_ids,
            "counts": [pack_counts(slices[slice_id]) for slice_id in nonempty_ids],
        }

    def merge_counts(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield *key, pack_counts(
            sum(
                unpack_counts(packed, slice_length).astype(np.int64)
                for (packed,) in rows
            )
        )

    schema = "slice bigint, counts binary"
    totals = np.zeros((_COUNTER_SLICES, slice_length), np.int64)
    partial_counts = map_partitions(texts.select("text"), count_shingles, schema)
    for slice_id, counts in map_groups(
        partial_counts, ["slice"], merge_counts, schema
    ).collect():
        totals[slice_id] = unpack_counts(counts, slice_length)
    ranks = np.empty(totals.size, np.uint32)
    downcast_totals = totals.astype(np.min_scalar_type(totals.max()))
    ranks[np.argsort(downcast_totals, axis=None, kind="stable")] = np.arange(
        totals.size, dtype=np.uint32
    )
    return Shingler(n_words, ranks)


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest unsigned integer type that fits them all."""
    return counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<")).tobytes()


def unpack_counts(packed: bytes, length: int) -> np.ndarray:
    """Deserialize ``length`` counts written by :func:`pack_counts`."""
    return np.frombuffer(packed, f"<u{len(packed) // length}")
