"""Diff two large tables without shuffling their matching rows.

Rows are assigned to a tree of buckets by hash prefix. A bucket's *digest* is the sum of additional row hashes, added
for one table and subtracted for the other, so it is zero where the tables match and can be aggregated map-side in any
order. Each pass computes digests for the children of the mismatched buckets. Only rows in the final mismatched buckets
are shuffled and compared by value. A digest has 96 bits, so the probability of missing a mismatched bucket is about
1 in 2**96.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    try_sum,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import total
from tallymill.operators.skew import fits_one_task, salted_lookup, prefilter_by_keys

_HASH_BITS = 64
# Stop splitting buckets once they average at most this many rows per difference.
_ROWS_PER_DIFFERENCE = 16


def multiset_difference(
    left: DataFrame, right: DataFrame, level_bits: int = 10
) -> DataFrame:
    """Return ``(columns, n_left, n_right)`` for each distinct row whose count differs between the two tables.

    The tables must have the same columns, in any order. Null equals null, NaN equals NaN, and 0.0 equals -0.0. Both are
    scanned once per tree level visited and once more at the end, so materialize inputs that are expensive to compute.
    Each bucket has ``2**level_bits`` children; this fan-out does not affect the result.
    """
    if not 1 <= level_bits <= _HASH_BITS // 2:
        raise ValueError(
            f"level_bits must be from 1 to {_HASH_BITS // 2}, not {level_bits}"
        )
    candidates = _filter_to_mismatched_buckets(
        _union_with_sign(left, right), left.columns, level_bits
    )
    return _count_by_side(candidates, left.columns).where(
        col("n_left") != col("n_right")
    )


def keyed_difference(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], level_bits: int = 10
) -> DataFrame:
    """Return :func:`multiset_difference` with ``key_in_left`` and ``key_in_right`` flagging where each key exists.

    The flags distinguish inserted and deleted rows from updated ones. Keys need not be unique and may contain nulls.
    """
    key_struct = struct(*key_cols).alias("_row_key")
    differences = snapshot(
        multiset_difference(left, right, level_bits).select("*", key_struct)
    )
    keys = prefilter_by_keys(
        _union_with_sign(left, right).select(key_struct, "_sign"),
        differences,
        ["_row_key"],
    )
    presence_flags = [
        (col(f"n_{side}") > 0).alias(f"key_in_{side}") for side in ("left", "right")
    ]
    key_presence = _count_by_side(keys, ["_row_key"]).select(
        "_row_key", *presence_flags
    )
    return salted_lookup(differences, key_presence, ["_row_key"]).drop("_row_key")


def _union_with_sign(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )


def _count_by_side(signed_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_left = col("_sign") > 0
    return signed_rows.groupBy(*columns).agg(
        count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
    )


def _filter_to_mismatched_buckets(
    signed_rows: DataFrame, columns: Sequence[str], level_bits: int
) -> DataFrame:
    hashed_rows = signed_rows.withColumns(
        {
            "_path": _row_hash(signed_rows, columns, 0),
            "_check": _row_hash(signed_rows, columns, 1),
        }
    )
    sign, checksum = col("_sign"), col("_check")
    hash_parts = [
        shiftright(bits, 32)
        for bits in (checksum, shiftleft(checksum, 32), shiftleft("_path", 32))
    ]
    # try_sum returns null on overflow, which is treated as a mismatch.
    is_mismatch = greatest(
        *[~try_sum(sign * part).eqNullSafe(0) for part in hash_parts]
    )
    # AMS sketch: squared sums of random signs estimate how many rows differ (Alon, Matias and Szegedy, 1996).
    ams_sketch = F.sum(sign * (2 * checksum.bitwiseAND(1) - 1))

    candidates = hashed_rows
    for prefix_bits in range(level_bits, _HASH_BITS, level_bits):
        bucket = shiftrightunsigned("_path", _HASH_BITS - prefix_bits).alias("_bucket")
        digests = candidates.groupBy(bucket).agg(
            count("*").alias("n"),
            ams_sketch.alias("drift"),
            is_mismatch.alias("differs"),
        )
        mismatched_buckets = snapshot(
            digests.where("differs"),
            n_rows=total("n"),
            n_differences=total(F.pow("drift", 2)),
        )
        if not fits_one_task(signed_rows, mismatched_buckets.count):
            break
        candidates = prefilter_by_keys(
            hashed_rows.select("*", bucket), mismatched_buckets, ["_bucket"]
        )
        n_rows = mismatched_buckets.metrics["n_rows"]
        n_differences = mismatched_buckets.metrics["n_differences"]
        if n_rows <= max(
            _ROWS_PER_DIFFERENCE * n_differences, 1 << level_bits
        ) or not fits_one_task(signed_rows, n_differences):
            break
    return candidates


def _row_hash(df: DataFrame, columns: Sequence[str], seed: int) -> Column:
    """Hash a row's values and null positions, since Spark's hash skips nulls. Nested nulls are captured via JSON."""
    is_atomic = {
        name: isinstance(df.schema[name].dataType, AtomicType) for name in columns
    }
    null_markers = [
        isnull(name) if is_atomic[name] else regexp_replace(to_json(name), "-", "")
        for name in columns
    ]
    return xxhash64(lit(seed), *null_markers, *columns)
