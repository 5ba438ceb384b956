"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated. Each gets a count vector (see ``count_tree``) and a *prefix*: enough of its rarest
   shingles that any similar text must have one of them in its own prefix.
2. An R-tree over the whole corpus would not fit in one task, so the vectors are partitioned by prefix shingle, with one
   tree per posting list. Candidate pairs that pass the tree's overlap bound connect their texts into *clusters*.
3. Full texts are shuffled only at this stage, and only if they belong to a cluster. Each cluster's tree regenerates the
   candidate pairs, which are then verified against the actual shingle sets.

Posting lists and clusters of any size are split into tiles (see ``tiles``). No step drops a similar pair. Shingles are
compared by 64-bit hashes, so two distinct shingles collide with probability 2**-64.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot, compute_snapshot
from tallymill.llm.bloom import BloomFilter
from tallymill.llm.count_tree import CountTree, is_similar
from tallymill.llm.shingles import Shingler, pack_counts, fit_shingler, unpack_counts
from tallymill.llm.texts import ColumnBatch, map_batches, map_groups, to_utf8_bytes
from tallymill.llm.tiles import build_all_pair_tiles, find_tiled_components
from tallymill.operators.graph.model import remap_endpoints
from tallymill.operators.skew import (
    hot_keys_from_counts,
    estimate_hot_keys,
    salted_lookup,
    salted_join,
)

_PROFILE_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, vector binary, prefix array<bigint>"
_DIGEST_BYTES = 16
# Posting lists up to this length are collected into one row, to prune entries that cannot match any other in the list.
_SHORT_LIST_THRESHOLD = 32
# Bloom filter bits per value. Most shingles and texts have no match, and this drops 99% of them before the shuffle.
_FILTER_BITS = 16

# A tile's R-tree and a function that verifies a candidate pair of its points.
IndexAndVerifier = tuple[CountTree, Callable[[int, int], int]]


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching texts whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    ``n_groups`` is the count vector dimension, and ``block_bytes`` is the approximate size of the vectors or texts in
    one block of a tile. Neither affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_groups: int = 256
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_percent <= 100
            or min(self.shingle_words, self.n_groups, self.block_bytes) < 1
        ):
            raise ValueError(
                f"min_percent must be from 1 to 100, and the other settings positive: {self}"
            )

    def vector(self, codes: np.ndarray) -> np.ndarray:
        return np.bincount(
            (codes.astype(np.uint32) % self.n_groups).astype(np.intp),
            minlength=self.n_groups,
        )

    def prefix(self, codes: np.ndarray) -> np.ndarray:
        return codes[: len(codes) * (100 - self.min_percent) // 100 + 1]


class JaccardJoinResult(NamedTuple):
    """The result of :func:`jaccard_join`."""

    members: DataFrame
    links: DataFrame


class _ClusteredCorpus(NamedTuple):
    """The input ``rows (doc_id, digest, n_shingles)`` and the distinct ``clustered (v, digest, group)`` texts."""

    rows: Snapshot
    clustered: Snapshot


def find_jaccard_groups(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``(doc_id, n_shingles, component_id)`` for every ``(doc_id, text)`` row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own, and is null only if
    all of those ids are null. Already connected pairs are not verified, so a large group of near-duplicates does not
    need an all-pairs comparison. The input is scanned three times.

    ASCII letters are lowercased. A text shorter than a shingle forms a single shingle. A text that is null or has no
    words has no shingles and matches nothing. Texts are never truncated, and the threshold is inclusive. Rows that
    share an id are processed independently, and duplicate rows are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    corpus = _find_clusters(documents, rule)

    def find_verified_roots() -> DataFrame:
        texts, members = _get_clustered_texts(documents, corpus, rule)
        roots = find_tiled_components(
            members,
            lambda tiles: _find_spanning_edges(tiles, texts, rule, _index_texts),
            rule.block_bytes,
        )
        return corpus.clustered.rows.join(roots, "v").select("digest", "root")

    # An unmatched text still forms a component with its exact duplicates.
    component = coalesce(col("root").cast("string"), base64("digest")).alias(
        "component"
    )
    rows_with_roots = salted_lookup(
        corpus.rows, compute_snapshot(find_verified_roots).rows, ["digest"], "left"
    )
    rows = corpus.rows.replace_with(
        rows_with_roots.select("doc_id", "n_shingles", component)
    ).rows
    component_stats = materialize(
        rows.groupBy("component").agg(
            F.min("doc_id").alias("name"), count("*").alias("n")
        )
    )
    rows_with_stats = salted_join(
        rows,
        component_stats,
        ["component"],
        hot_keys_from_counts(component_stats, ["component"], "n"),
    )
    component_id = when(col("n_shingles") > 0, col("name")).otherwise(col("doc_id"))
    return rows_with_stats.select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def jaccard_join(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> JaccardJoinResult:
    """Find all similar pairs of distinct texts, whereas :func:`find_jaccard_groups` finds only enough to connect them.

    ``members`` has ``(doc_id, n_shingles, text_id)`` for every row. ``text_id`` is the text's smallest ``doc_id``.
    ``links`` has one ``(text_id, other_text_id, n_shared, similarity)`` row per pair, with the smaller id first.
    """
    corpus = _find_clusters(documents, rule)
    texts, members = _get_clustered_texts(documents, corpus, rule)

    def find_similar_pairs(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        vertex_ids, labels, payloads = zip(*rows)
        tree, verify_overlap = _index_texts(payloads, rule)
        for left, right in tree.candidates(rule.min_percent, np.array(labels)):
            if n_shared := verify_overlap(left, right):
                yield vertex_ids[left], vertex_ids[right], n_shared

    tiles = _join_payloads(build_all_pair_tiles(members, rule.block_bytes), texts)
    pairs = snapshot(
        map_groups(
            tiles,
            ["group", "tile"],
            find_similar_pairs,
            "src bigint, dst bigint, n_shared bigint",
        )
    )
    text_ids = materialize(
        corpus.rows.rows.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("text_id")
        )
    )
    endpoint_mapping = corpus.clustered.rows.join(text_ids, "digest").select(
        "v", struct("text_id", "n_shingles")
    )
    union_size = col("src.n_shingles") + col("dst.n_shingles") - col("n_shared")
    links = remap_endpoints(pairs, endpoint_mapping).select(
        least("src", "dst")["text_id"].alias("text_id"),
        greatest("src", "dst")["text_id"].alias("other_text_id"),
        "n_shared",
        (col("n_shared") / union_size).alias("similarity"),
    )
    rows_with_text_ids = salted_lookup(
        corpus.rows, text_ids.drop("n_shingles"), ["digest"]
    )
    return JaccardJoinResult(
        rows_with_text_ids.select("doc_id", "n_shingles", "text_id"), links
    )


def _texts(documents: DataFrame) -> DataFrame:
    digest = substring(unhex(sha2(to_utf8_bytes("text"), 256)), 1, _DIGEST_BYTES)
    return documents.select(
        col("doc_id").cast("long"),
        digest.alias("digest"),
        to_utf8_bytes("text").alias("text"),
    )


def _find_clusters(documents: DataFrame, rule: JaccardConfig) -> _ClusteredCorpus:
    profiles = snapshot(_build_profiles(_texts(documents), rule))
    rows = snapshot(profiles.rows.select("doc_id", "digest", "n_shingles"))

    def assign_clusters() -> DataFrame:
        distinct_profiles = (
            profiles.rows.where("n_shingles > 0")
            .drop("doc_id")
            .dropDuplicates(["digest"])
        )
        vertices = profiles.replace_with(
            distinct_profiles.withColumn("v", monotonically_increasing_id())
        ).rows
        vectors = vertices.select("v", col("vector").alias("payload"))
        members = snapshot(
            _build_prefix_index(vertices, rule.min_percent).withColumn(
                "weight", lit(rule.n_groups)
            )
        )
        roots = find_tiled_components(
            members,
            lambda tiles: _find_spanning_edges(tiles, vectors, rule, _index_vectors),
            rule.block_bytes,
        )
        return vertices.join(roots, "v").select(
            "v", "digest", col("root").alias("group")
        )

    return _ClusteredCorpus(rows, compute_snapshot(assign_clusters))


def _build_profiles(texts: DataFrame, rule: JaccardConfig) -> DataFrame:
    shingler = fit_shingler(texts, rule.shingle_words)

    def profile_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        profiles = {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": [],
            "vector": [],
            "prefix": [],
        }
        for codes in shingler.sets(batch["text"]):
            profiles["n_shingles"].append(len(codes))
            profiles["vector"].append(pack_counts(rule.vector(codes)))
            profiles["prefix"].append(rule.prefix(codes).astype(np.int64))
        yield profiles

    return map_batches(texts, profile_batch, _PROFILE_SCHEMA)


def _build_prefix_index(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Build ``(group, v)`` posting lists such that any two similar sets appear together in at least one.

    Two sets are compared in the list of their rarest shared shingle, so their overlap is bounded by each set's suffix
    length (``rest``) from that shingle. Lists are keyed by a hash of their members, which deduplicates the many
    identical lists that near-duplicates produce.
    """

    def passes_positional_filter(left: Column, right: Column) -> Column:
        return is_similar(
            least(left["rest"], right["rest"]), left["size"], right["size"], min_percent
        )

    prefix_shingles = profiles.select(
        "v",
        col("n_shingles").alias("size"),
        posexplode("prefix").alias("place", "shingle"),
    )
    postings = prefix_shingles.select(
        "shingle", "v", "size", (col("size") - col("place")).alias("rest")
    )
    entry = struct("v", "size", "rest")
    length = col("length")
    # If a pair passes the positional filter, its smaller set also passes when paired with itself.
    candidate_list_length = when(
        bool_or(passes_positional_filter(entry, entry)), count("*")
    )
    shared_shingles = snapshot(
        postings.groupBy("shingle")
        .agg(candidate_list_length.alias("length"))
        .where(length > 1)
    )
    hot_keys = hot_keys_from_counts(shared_shingles.rows, ["shingle"], length)
    shared_postings = snapshot(
        salted_join(
            _prefilter_by_keys(postings, shared_shingles, "shingle"),
            shared_shingles.rows,
            ["shingle"],
            hot_keys,
        )
    )

    def has_candidate_match(left: Column) -> Column:
        return exists(
            "entries",
            lambda right: (left["v"] != right["v"])
            & passes_positional_filter(left, right),
        )

    short_lists = (
        shared_postings.rows.where(length <= _SHORT_LIST_THRESHOLD)
        .groupBy("shingle")
        .agg(collect_list(entry).alias("entries"))
    )
    short_lists = short_lists.select(
        sort_array(F.filter("entries", has_candidate_match)["v"]).alias("members")
    )
    long_list_ids = (
        shared_postings.rows.where(length > _SHORT_LIST_THRESHOLD)
        .groupBy("shingle")
        .agg(bit_xor(xxhash64("v")).alias("group"))
    )
    long_lists = salted_lookup(shared_postings, long_list_ids, ["shingle"]).select(
        "group", "v"
    )
    return long_lists.union(
        short_lists.select(xxhash64("members"), explode("members"))
    ).distinct()


def _get_clustered_texts(
    documents: DataFrame, corpus: _ClusteredCorpus, rule: JaccardConfig
) -> tuple[DataFrame, Snapshot]:
    """Return the distinct clustered texts as ``(v, payload)``, along with their cluster memberships."""
    prefiltered_texts = _prefilter_by_keys(
        _texts(documents), corpus.clustered, "digest"
    )
    clustered_texts = salted_join(
        prefiltered_texts,
        corpus.clustered.rows,
        ["digest"],
        estimate_hot_keys(corpus.rows, ["digest"]),
    )
    texts = materialize(
        clustered_texts.select(
            "group", "v", col("text").alias("payload")
        ).dropDuplicates(["v"])
    )
    members = snapshot(
        texts.select(
            "group", "v", (F.length("payload") + rule.n_groups).alias("weight")
        )
    )
    return texts.select("v", "payload"), members


def _prefilter_by_keys(df: DataFrame, keys: Snapshot, key_col: str) -> DataFrame:
    key_filter = BloomFilter.of(
        keys.rows.select(xxhash64(key_col)), keys.count, _FILTER_BITS
    )
    return df.where(key_filter.admits(xxhash64(key_col)))


def _index_vectors(vectors: tuple[bytes, ...], rule: JaccardConfig) -> IndexAndVerifier:
    return (
        CountTree(
            np.stack([unpack_counts(vector, rule.n_groups) for vector in vectors])
        ),
        lambda left, right: True,
    )


def _index_texts(texts: tuple[bytes, ...], rule: JaccardConfig) -> IndexAndVerifier:
    shingle_sets = list(
        Shingler(rule.shingle_words).sets(pa.array(texts, pa.large_binary()))
    )

    def verify_overlap(left: int, right: int) -> int:
        n_shared = len(
            np.intersect1d(shingle_sets[left], shingle_sets[right], assume_unique=True)
        )
        return (
            n_shared
            if is_similar(
                n_shared,
                len(shingle_sets[left]),
                len(shingle_sets[right]),
                rule.min_percent,
            )
            else 0
        )

    tree, _ = _index_vectors(
        tuple(pack_counts(rule.vector(codes)) for codes in shingle_sets), rule
    )
    return tree, verify_overlap


def _join_payloads(tiles: DataFrame, payloads: DataFrame) -> DataFrame:
    return tiles.join(payloads, "v").select("group", "tile", "v", "label", "payload")


def _find_spanning_edges(
    tiles: DataFrame,
    payloads: DataFrame,
    rule: JaccardConfig,
    build_index: Callable[..., IndexAndVerifier],
) -> DataFrame:
    """Return ``(src, dst)`` edges forming a spanning forest per tile over the labels of verified candidate pairs."""

    def build_spanning_forest(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, labels, tile_payloads = zip(*rows)
        labels, (tree, verify_pair) = np.array(labels), build_index(tile_payloads, rule)
        for left, right in tree.candidates(rule.min_percent, labels):
            if verify_pair(left, right):
                yield int(labels[left]), int(labels[right])
                labels[labels == labels[right]] = labels[left]

    return map_groups(
        _join_payloads(tiles, payloads),
        ["group", "tile"],
        build_spanning_forest,
        "src bigint, dst bigint",
    )
