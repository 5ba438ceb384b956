"""Joins for skewed data, where a few hot keys account for a large share of the rows.

Salting spreads a hot key's rows across many tasks, and the matching rows on the other side are replicated for each
salt. The choice of hot keys affects only load balance, never the result.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, snapshot
from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.aggregates import total

HOT_KEY_ROWS_SETTING = "spark.tallymill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Per-row overhead of a broadcast table, excluding its string key.
BYTES_PER_ENTRY = 40

# A key outside the 1,000 most frequent has under 0.1% of the rows, and is joined without salting.
_MAX_HOT_KEYS = 1000
_MIN_HOT_KEY_ROWS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Below this row count, distributing the work costs more than it saves.
_MIN_TASK_ROWS = 20_000
# Using several salts per task evens out hash partitioning collisions.
_SALTS_PER_TASK = 4
_SALT = "_salt"

# Maps each hot key's hash to its number of salts.
HotKeySalts = Mapping[int, int]


def fits_broadcast(df: DataFrame, key_col: str, max_bytes: int) -> bool:
    """Scan a narrow table with a string key to check whether its broadcast size is at most ``max_bytes``."""
    return (
        df.agg(total(octet_length(key_col) + BYTES_PER_ENTRY)).first()[0] <= max_bytes
    )


def estimate_hot_keys(
    source: DataFrame | Snapshot, *join_keys: Sequence[str]
) -> HotKeySalts:
    """Estimate from a sample which keys have more rows than one task should join.

    Each entry of ``join_keys`` lists the columns of one join, and all are sampled in a single pass. A snapshot that
    is too small to contain a hot key is not scanned.
    """
    if isinstance(source, Snapshot):
        return estimate_hot_keys(source.rows, *join_keys) if _is_large(source) else {}
    threshold = _hot_key_threshold(source)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hashes = explode(array(*[xxhash64(*on) for on in join_keys]))
    sample_counts = (
        source.sample(fraction, seed=0)
        .select(hashes.alias("key"))
        .groupBy("key")
        .count()
    )
    return _salts_by_key(sample_counts, threshold * fraction)


def hot_keys_from_counts(
    df: DataFrame, on: Sequence[str], count_col: ColumnOrName
) -> HotKeySalts:
    """Find hot keys like :func:`estimate_hot_keys`, using precomputed per-key row counts instead of a sample.

    With exact counts, a smaller key is also hot if it has over twice the rows of an average task.
    """
    counts = df.select(xxhash64(*on).alias("key"), as_column(count_col).alias("count"))
    avg_task_rows = counts.agg(total("count")).first()[0] / _shuffle_partitions(df)
    return _salts_by_key(
        counts, min(_hot_key_threshold(df), max(2 * avg_task_rows, _MIN_HOT_KEY_ROWS))
    )


def is_hot(on: Sequence[str], hot_keys: HotKeySalts) -> Column:
    """Check whether a row's key is one of those found by :func:`estimate_hot_keys`."""
    return xxhash64(*on).isin(list(hot_keys))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeySalts,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, salting the keys found by :func:`estimate_hot_keys`.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies that salting makes.")
    if not hot_keys:
        return df.join(lookup, list(on), how)
    return _join_salted(_with_salt(df, on, hot_keys), lookup, on, hot_keys, how)


def salted_lookup(
    stored: Snapshot, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Estimate a snapshot's hot keys and join it to ``lookup`` with :func:`salted_join`."""
    return salted_join(stored.rows, lookup, on, estimate_hot_keys(stored, on), how)


@contextmanager
def repeated_lookup(
    stored: Snapshot, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner :func:`salted_lookup` function for joining the same snapshot to successive lookup tables.

    A large snapshot is salted, partitioned and sorted once and then cached, so each iteration shuffles only its
    lookup table. Cached blocks that are lost with an executor are recomputed from the snapshot.
    """
    if not _is_large(stored):
        yield lambda lookup: stored.rows.join(lookup, list(on))
        return
    hot_keys = estimate_hot_keys(stored, on)
    df, keys = (
        (_with_salt(stored.rows, on, hot_keys), [*on, _SALT])
        if hot_keys
        else (stored.rows, list(on))
    )
    cached = df.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        yield lambda lookup: (
            _join_salted(cached, lookup, on, hot_keys, "inner")
            if hot_keys
            else cached.join(lookup, keys)
        )
    finally:
        cached.unpersist()


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both have many rows per key. Each input is scanned twice.

    Rows are first counted per key. If there are few matching keys, unmatched keys are filtered out before the shuffle.
    A key with too many output rows for one task is salted on both sides, forming a grid of separately joined cells.
    """
    _require_same_key_types(left, right, on)
    all_keys = (
        left.select(*on, lit(True).alias("_is_left"))
        .union(right.select(*on, lit(False)))
        .dropna()
    )
    n_left = count_if("_is_left").cast("double")
    n_right = count_if(~col("_is_left")).cast("double")
    counts = all_keys.groupBy(*on).agg(
        (n_left * n_right).alias("_pairs"), try_divide(n_left, n_right).alias("_shape")
    )
    matched = snapshot(
        counts.where("_pairs > 0"), n_pairs=total("_pairs"), most_pairs=F.max("_pairs")
    )
    left, right = (prefilter_by_keys(df, matched, on) for df in (left, right))

    # At most _SALTS_PER_TASK keys per shuffle partition can exceed this limit, which bounds the grid broadcast.
    cell_size = max(
        matched.metrics["n_pairs"] / (_SALTS_PER_TASK * _shuffle_partitions(left)),
        _hot_key_threshold(left),
    )
    if (matched.metrics["most_pairs"] or 0) <= cell_size:
        return left.join(right, list(on))
    n_cells = ceil(col("_pairs") / cell_size)
    height = least(ceil(sqrt(n_cells * col("_shape"))), n_cells)
    grids = matched.rows.where(n_cells > 1).select(
        *on, height.alias("_row"), ceil(n_cells / height).alias("_column")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(axis, lit(1)) for axis in (salt_col, replica_col)
        )
        salted = df.join(broadcast(grids), list(on), "left").withColumn(
            salt_col, pmod(_salt_hash(df), n_salts)
        )
        return salted.withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), [*on, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def rows_per_task(stored: Snapshot) -> int:
    """Return the target row count per shuffle task, capped at the hot key threshold."""
    avg_task_rows = math.ceil(stored.count / _shuffle_partitions(stored.rows))
    return min(max(avg_task_rows, _MIN_TASK_ROWS), _hot_key_threshold(stored.rows))


def slice_count(stored: Snapshot) -> int:
    """Return the number of equal-sized slices needed for hash partitioning to balance the load across tasks."""
    n_tasks = min(
        math.ceil(stored.count / rows_per_task(stored)),
        _shuffle_partitions(stored.rows),
    )
    return _SALTS_PER_TASK * n_tasks if n_tasks > 1 else 1


def fits_one_task(df: DataFrame, n_rows: float) -> bool:
    """Check whether ``n_rows`` is within the per-task join limit of ``df``'s session, so the keys can be broadcast."""
    return n_rows <= _hot_key_threshold(df)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow numeric table if ``n_rows``, a measured upper bound on its row count, fits in one task."""
    return broadcast(df) if fits_one_task(df, n_rows) else df


def with_key_match(
    df: DataFrame, keys: DataFrame, n_keys: int, on: Sequence[str]
) -> DataFrame:
    """Add ``may_match``, true for every row whose key appears in ``keys``, a table of at most ``n_keys`` rows.

    ``df`` is not shuffled, so a small update need not shuffle a large table. The key hashes are broadcast if there
    are few enough. Otherwise every row is flagged as a possible match.
    """
    if not fits_one_task(df, n_keys):
        return df.withColumn("may_match", lit(True))
    hashes = keys.select(xxhash64(*on).alias("_key")).distinct()
    joined = df.join(broadcast(hashes), xxhash64(*on) == col("_key"), "left")
    return joined.withColumn("may_match", col("_key").isNotNull()).drop("_key")


def prefilter_by_keys(df: DataFrame, keys: Snapshot, on: Sequence[str]) -> DataFrame:
    """Keep the rows flagged by :func:`with_key_match`: all rows with a matching key, plus possible false positives."""
    return (
        with_key_match(df, keys.rows, keys.count, on)
        .where("may_match")
        .drop("may_match")
    )


def _hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salts_by_key(counts: DataFrame, threshold: float) -> HotKeySalts:
    top_keys = (
        counts.where(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    n_tasks = _shuffle_partitions(counts)
    return {
        key: _SALTS_PER_TASK * min(math.ceil(n / threshold), n_tasks)
        for key, n in top_keys.collect()
    }


def _is_large(stored: Snapshot) -> bool:
    return stored.count > _hot_key_threshold(stored.rows)


def _salt_count(on: Sequence[str], hot_keys: HotKeySalts) -> Column:
    salt_counts = create_map(*map(lit, chain.from_iterable(hot_keys.items())))
    return when(is_hot(on, hot_keys), salt_counts[xxhash64(*on)]).otherwise(1)


def _salt_hash(df: DataFrame) -> Column:
    # Unlike a random salt, this hash is stable across task retries. The partition ID spreads out duplicate rows.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def _with_salt(df: DataFrame, on: Sequence[str], hot_keys: HotKeySalts) -> DataFrame:
    return df.withColumn(
        _SALT, pmod(_salt_hash(df), _salt_count(on, hot_keys)).cast("int")
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    if any(
        left.schema[key].dataType.simpleString()
        != right.schema[key].dataType.simpleString()
        for key in on
    ):
        raise TypeError(
            f"The keys {list(on)} must have the same types on both sides of a salted join."
        )


def _join_salted(
    salted: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeySalts,
    how: str,
) -> DataFrame:
    _require_same_key_types(salted, lookup, on)
    replicated = lookup.withColumn(
        _SALT, explode(sequence(lit(0), _salt_count(on, hot_keys) - 1))
    )
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)
