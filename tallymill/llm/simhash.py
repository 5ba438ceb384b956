"""SimHash fingerprints and near-duplicate search by Hamming distance."""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallymill.checkpoints import snapshot
from tallymill.functions import ColumnOrName
from tallymill.llm.texts import (
    ColumnBatch,
    map_batches,
    offsets_to_parent_indices,
    map_text_blocks,
    to_utf8_bytes,
)
from tallymill.operators.skew import hot_keys_from_counts, salted_join

SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half the XXH64 hashes of its shingles.

    ASCII letters are lowercased, and a shingle is ``shingle_words`` consecutive words joined by spaces. Duplicate
    shingles are counted. A shorter text is a single shingle. A null text, or one without words, has fingerprint 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_text_blocks(fingerprint_block, to_utf8_bytes(text), "bigint")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_bytes: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Return ``(src, dst)`` edges that span each cluster of distinct, near-duplicate ``fingerprint`` values.

    Fingerprints within Hamming distance ``max_distance`` match in at least ``8 - max_distance`` of their eight bytes.
    An inverted index on positional bytes generates candidate pairs, and those with enough matching bytes are verified
    by exact distance. Each task returns a spanning forest, which has the same connected components as the pairs.

    One byte has only 256 values, so its posting lists would grow linearly with the corpus. Each posting list is
    therefore the intersection of ``key_bytes`` single-byte lists. A list with over ``block_size`` entries is split
    into blocks, and each pair of blocks is compared in its own group. Neither setting changes the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, or close fingerprints may share no byte."
        )
    masks = array(
        *[
            lit(mask).cast("long")
            for mask in build_index_masks(_FINGERPRINT_BYTES - max_distance, key_bytes)
        ]
    )
    postings = fingerprints.select("fingerprint", explode(masks).alias("positions"))
    postings = postings.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("positions"))
    )
    key_cols = ["positions", "bytes"]

    oversized_lists = snapshot(
        postings.groupBy(key_cols).count().where(col("count") > block_size)
    ).rows
    with_counts = salted_join(
        postings,
        oversized_lists,
        key_cols,
        hot_keys_from_counts(oversized_lists, key_cols, "count"),
        "left",
    )
    n_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    replicated = with_counts.withColumns(
        {
            "own": pmod(xxhash64("fingerprint"), n_blocks),
            "other": explode(sequence(lit(0), n_blocks - 1)),
        }
    )
    block_pairs = replicated.groupBy(
        *key_cols, least("own", "other"), greatest("own", "other")
    )
    posting_lists = (
        block_pairs.agg(collect_list("fingerprint").alias("members"))
        .where(size("members") > 1)
        .select("members")
    )
    return map_batches(
        posting_lists,
        lambda batch: _link_posting_lists(batch["members"], max_distance),
        "src bigint, dst bigint",
    )


def choose_key_bytes(n_fingerprints: int) -> int:
    """Choose a key width with at least ``n_fingerprints`` possible values, to limit random collisions."""
    return max(3, math.ceil(max(n_fingerprints - 1, 0).bit_length() / 8))


def build_index_masks(min_shared: int, key_bytes: int) -> list[int]:
    """Build byte-position masks such that any ``min_shared`` positions fully cover at least one mask.

    Positions are assigned round-robin to as many groups as possible while still guaranteeing, by the pigeonhole
    principle, that one group contains ``key_bytes`` shared positions.
    """
    width = min(key_bytes, min_shared)
    n_groups = (min_shared - 1) // (width - 1) if width > 1 else 1
    keys = [
        key
        for group in range(n_groups)
        for key in combinations(range(group, _FINGERPRINT_BYTES, n_groups), width)
    ]
    return [
        int.from_bytes(
            [255 * (position in key) for position in range(_FINGERPRINT_BYTES)],
            "big",
            signed=True,
        )
        for key in keys
    ]


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(len(chunk), -1).sum(
            0, np.int32
        ) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def _link_posting_lists(
    posting_lists: pa.ListArray, max_distance: int
) -> Iterator[ColumnBatch]:
    """Yield spanning edges for the near-duplicate pairs within each posting list.

    Each iteration compares every entry with the one ``gap`` positions later, vectorized across all lists.
    """
    entries = posting_lists.flatten().to_numpy()
    offsets = posting_lists.offsets.to_numpy()
    list_end = (offsets[1:] - offsets[0])[offsets_to_parent_indices(offsets)]
    distinct, vertex_ids = np.unique(entries, return_inverse=True)
    root = np.arange(len(distinct))
    left, gap = np.arange(len(entries)), 1
    while len(left := left[left + gap < list_end[left]]):
        xor_bytes = (
            (entries[left] ^ entries[left + gap])
            .view(np.uint8)
            .reshape(-1, _FINGERPRINT_BYTES)
        )
        is_candidate = (
            np.count_nonzero(xor_bytes == 0, axis=1)
            >= _FINGERPRINT_BYTES - max_distance
        )
        is_match = (
            np.unpackbits(xor_bytes[is_candidate], axis=1).sum(axis=1) <= max_distance
        )
        matched = left[is_candidate][is_match]
        root = _union_sets(root, vertex_ids[matched], vertex_ids[matched + gap])
        gap += 1
    is_merged = root != np.arange(len(distinct))
    yield {"src": distinct[is_merged], "dst": distinct[root[is_merged]]}


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``left[i]`` and ``right[i]``. ``root`` maps each element to its set's minimum."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
    return root
