"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    shiftright,
)

# Cap the filter at 16 MB. Beyond that, extra values only raise the false positive rate.
_MAX_BITS = 1 << 27
_BITS_PER_VALUE = 256
_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter(NamedTuple):
    words: Broadcast

    @classmethod
    def of(
        cls, hashes_df: DataFrame, n_values: int, bits_per_value: int = _BITS_PER_VALUE
    ) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of 64-bit hashes, sized for ``n_values`` entries."""
        n_bits = min(
            _MAX_BITS, 1 << math.ceil(math.log2(max(bits_per_value * n_values, 64)))
        )
        probes = [
            shiftright(hashes_df[0], shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        bits_df = hashes_df.select(explode(array(*probes)).alias("bit"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("bit") % 64).cast("int")
        )
        word_indices, values = (
            bits_df.groupBy(shiftright("bit", 6))
            .agg(bit_or(bit_mask))
            .toArrow()
            .columns
        )
        bitset = np.zeros(n_bits // 64, np.int64)
        bitset[word_indices.to_numpy()] = values.to_numpy()
        return cls(hashes_df.sparkSession.sparkContext.broadcast(bitset))

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes in the filter, possibly including false positives."""
        bitset = self.words.value
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = (hashes[indices] >> shift) & (64 * len(bitset) - 1)
            indices = indices[(bitset[bit >> 6] >> (bit & 63)) & 1 == 1]
        return indices

    def admits(self, hash_col: Column) -> Column:
        """Return a predicate that applies :meth:`admitted` to ``hash_col``, which must not contain nulls."""

        def might_contain(batch: pa.Array) -> pa.Array:
            mask = np.zeros(len(batch), bool)
            mask[self.admitted(batch.to_numpy())] = True
            return pa.array(mask)

        return arrow_udf(might_contain, "boolean").asNondeterministic()(hash_col)
