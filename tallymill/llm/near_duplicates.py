"""Near-duplicate detection using connected components of similar SimHash fingerprints.

Exact duplicates share a fingerprint, so any number of them collapse to one row before the similarity search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from tallymill.checkpoints import Snapshot, materialize, snapshot
from tallymill.llm.rows import ROW_KEY, pack_with_row_key, unpack_rows
from tallymill.llm.simhash import fingerprint, choose_key_bytes, find_spanning_edges
from tallymill.operators.graph.components import component_roots
from tallymill.operators.skew import (
    broadcast_if_small,
    hot_keys_from_counts,
    salted_lookup,
    salted_join,
)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row. Other columns are ignored.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the row's connected component, and is null only if every id in the component is null.
    Null and empty texts have fingerprint 0, so they are grouped together. Rows with the same id are handled separately.
    Long texts are not truncated, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    distinct = _deduplicate_fingerprints(fingerprints)
    hot_keys = hot_keys_from_counts(distinct.rows, ["fingerprint"], "n_rows")
    components = _with_representatives(distinct, max_distance).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    return salted_join(fingerprints, components, ["fingerprint"], hot_keys).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each :func:`find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by row hash. Identical rows are deduplicated. The documents are joined
    only to the keys that have rows to drop, so no text is shuffled when there are few such keys.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _with_representatives(
        _deduplicate_fingerprints(fingerprints), max_distance
    ).where(col("first") == col("leader"))
    representative_keys = representatives.select("leader.*").select(
        *ROW_KEY, lit(True).alias("leads")
    )
    key_counts = (
        fingerprints.groupBy(ROW_KEY).count().join(representative_keys, ROW_KEY, "left")
    )
    duplicates = snapshot(
        key_counts.where(isnull("leads") | (col("count") > 1)),
        n_repeated=count("leads"),
    )

    rows = pack_with_row_key(documents)
    deduped = rows.join(
        broadcast_if_small(duplicates.rows.select(ROW_KEY), duplicates.count),
        ROW_KEY,
        "left_anti",
    )
    if duplicates.metrics["n_repeated"]:
        deduped = deduped.union(
            rows.join(
                duplicates.rows.where("leads"), ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return unpack_rows(deduped)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("row.text", shingle_words).alias("fingerprint")
    return materialize(
        pack_with_row_key(documents).select("row.doc_id", *ROW_KEY, fingerprint_col)
    )


def _deduplicate_fingerprints(fingerprints: DataFrame) -> Snapshot:
    """Return ``(fingerprint, first, n_rows)`` per fingerprint, where ``first`` identifies the row to keep."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
    return snapshot(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )


def _with_representatives(fingerprints: Snapshot, max_distance: int) -> DataFrame:
    """Add a ``leader`` column with the smallest ``first`` in each fingerprint's connected component."""
    distinct = fingerprints.rows
    key_bytes = choose_key_bytes(fingerprints.count)
    roots = component_roots(
        find_spanning_edges(distinct, max_distance, key_bytes)
    ).toDF("fingerprint", "root")
    connected = snapshot(distinct.join(roots, "fingerprint"))
    representatives = salted_lookup(
        connected,
        connected.rows.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    joined = distinct.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.withColumn("leader", coalesce("leader", "first"))
