"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget, most of which is covered by full epochs. To fill the remainder, its documents are
sorted in a deterministic pseudorandom hash order and selected until their running total reaches the budget.

Only keys and sizes are sorted, in balanced range partitions, so a source of any size is spread over many tasks. The
result is one cutoff per source, which is joined back to the documents so that their text need not be shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.checkpoints import materialize, snapshot
from tallymill.functions import ColumnOrName
from tallymill.functions.aggregates import total
from tallymill.llm.rows import pack_with_row_key, unpack_rows
from tallymill.llm.texts import WORD_PATTERN
from tallymill.operators.ranking import with_rank
from tallymill.operators.skew import HotKeySalts, hot_keys_from_counts, salted_join

# Null-safe join key for a source. Joining on the name alone would not match null sources.
_SOURCE_KEY_COLUMNS = ["is_unnamed", "name"]


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = with_rank(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    return ranked.select(
        "source", get(lit(list(cycle)), (col("rank") - 1) % len(cycle)).alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how much to sample from each ``(doc_id, source, size)`` row. ``size`` is an integer in any unit.

    The budget is ``share`` of the total size, allocated by ``weights (source, weight)``. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight. Adds these columns:

    - ``source_size``, ``target``: the total size of the row's source, and its target size in the mix.
    - ``taken``: the units sampled from this row, including repeats. Sums to the rounded target for each source.

    Null is a valid source, and a null size counts as 0. Sources without a positive weight are not sampled, and the
    largest weight is used if a source has several. Duplicate rows all count. The plan is deterministic for the same
    rows and ``seed``, regardless of order or partitioning. Other columns pass through unless their names collide with
    the three above. Empty input returns no rows.
    """
    rows = pack_with_row_key(doc_sizes).select(
        *_source_key("row.source"),
        xxhash64(lit(seed), "row_hash").alias("key"),
        zeroifnull("row.size").cast("long").alias("size"),
        "row",
    )
    key_sizes = rows.groupBy(*_SOURCE_KEY_COLUMNS, "key").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    key_sizes = materialize(key_sizes)
    budgets = _compute_source_budgets(key_sizes, weights, share, max_epochs)
    hot_keys = hot_keys_from_counts(budgets, _SOURCE_KEY_COLUMNS, "source_rows")

    remaining = col("rest") - col("before")
    cumulative = salted_join(
        _with_cumulative_size(key_sizes, ["key"], hot_keys),
        budgets,
        _SOURCE_KEY_COLUMNS,
        hot_keys,
    )
    cutoff_rows = cumulative.where(
        (remaining > 0) & (remaining <= col("size"))
    ).withColumns({"cut": col("key"), "left": remaining})
    cutoffs = snapshot(
        cutoff_rows.select(*_SOURCE_KEY_COLUMNS, "cut", "left", "n_rows"),
        tied=F.max("n_rows"),
    )
    budgets_with_cutoffs = materialize(
        budgets.join(cutoffs.rows, _SOURCE_KEY_COLUMNS, "left")
    )
    joined = salted_join(
        rows, budgets_with_cutoffs, _SOURCE_KEY_COLUMNS, hot_keys
    ).withColumn("before", lit(0))

    is_at_cutoff = col("key").eqNullSafe(col("cut"))
    if (cutoffs.metrics["tied"] or 0) > 1:
        # Duplicate rows share a key. If the cutoff falls on that key, they need a tiebreaker and a separate running total.
        tied = materialize(
            joined.where(is_at_cutoff).withColumn("copy", monotonically_increasing_id())
        )
        joined = joined.where(~is_at_cutoff).union(
            _with_cumulative_size(tied, ["copy"], hot_keys).select(joined.columns)
        )

    partial_size = when(is_at_cutoff, col("left") - col("before")).when(
        col("key") < col("cut"), col("size")
    )
    sampled_size = col("epochs") * col("size") + least(
        greatest(partial_size, lit(0)), "size"
    )
    return unpack_rows(
        joined, source_size=col("source_size"), target=col("target"), taken=sampled_size
    )


def mix_documents(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Sample ``(doc_id, source, text)`` by word count using :func:`plan_mix`, returning one row per sampled copy.

    ``epoch`` is the zero-based index of the copy, and ``size`` is its word count. At most one copy per source is
    truncated to fit the word budget. Null and blank texts are never sampled. Other columns pass through unless named
    ``epoch`` or ``size``. Long texts are counted in full, and empty input returns no rows.
    """
    doc_sizes = documents.select(
        "doc_id", "source", word_count("text").alias("size"), struct("*").alias("row")
    )
    n_copies = ceil(try_divide("taken", "size"))
    epochs = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    copies = plan_mix(doc_sizes, weights, **options).withColumn(
        "epoch", explode(epochs)
    )

    n_words = least("size", col("taken") - col("epoch") * col("size"))
    text = col("row.text")
    spaced_words = regexp_extract_all(text, lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    truncated = when(
        n_words < col("size"), array_join(F.slice(spaced_words, 1, n_words), "")
    )
    return unpack_rows(
        copies, text=coalesce(truncated, text), epoch=col("epoch"), size=n_words
    )


def _source_key(source: str) -> list[Column]:
    return [
        isnull(source).alias("is_unnamed"),
        coalesce(col(source).cast("string"), lit("")).alias("name"),
    ]


def _compute_source_budgets(
    key_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` size and split it into full ``epochs`` and a remainder, ``rest``."""
    sizes = key_sizes.groupBy(_SOURCE_KEY_COLUMNS).agg(
        F.sum("size").alias("source_size"), F.sum("n_rows").alias("source_rows")
    )
    weighted = sizes.join(
        weights.groupBy(_source_key("source")).agg(F.max("weight").alias("weight")),
        _SOURCE_KEY_COLUMNS,
        "left",
    )
    sources = snapshot(
        weighted.withColumn("weight", greatest("weight", lit(0.0))),
        size=total("source_size"),
    )

    # Water-filling: raise the allocation per unit of weight until no more sources reach capacity.
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    per_weight, next_per_weight = -1.0, 0.0
    while per_weight < next_per_weight:
        per_weight = next_per_weight
        is_capped = (weight > 0) & (capacity <= weight * per_weight)
        capped_size, active_weight = sources.rows.agg(
            total(capacity, is_capped), total(weight, ~is_capped)
        ).first()
        next_per_weight = (
            (share * sources.metrics["size"] - capped_size) / active_weight
            if active_weight
            else math.inf
        )

    target = when(weight > 0, least(weight * per_weight, capacity)).otherwise(0.0)
    budget = F.round(target).cast("long")
    remainder = zeroifnull(try_mod(budget, "source_size"))
    epochs = zeroifnull(try_divide(budget - remainder, "source_size")).cast("long")
    return sources.rows.withColumns(
        {"target": target, "epochs": epochs, "rest": remainder}
    )


def _with_cumulative_size(
    df: DataFrame, order_by: Sequence[str], hot_keys: HotKeySalts
) -> DataFrame:
    """Set ``before`` to the cumulative ``size`` of the preceding rows in the same source."""
    ranked = with_rank(
        df, [*_SOURCE_KEY_COLUMNS, *order_by], running_totals={"through": "size"}
    )
    offset = col("through") - col("size")
    base_offsets = materialize(
        ranked.groupBy(_SOURCE_KEY_COLUMNS).agg(F.min(offset).alias("origin"))
    )
    return salted_join(ranked, base_offsets, _SOURCE_KEY_COLUMNS, hot_keys).withColumn(
        "before", offset - col("origin")
    )
