"""Vectorized Arrow and NumPy text helpers that process texts in small blocks to bound each task's memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions import ColumnOrName, as_column
from tallymill.session import set_default

# Words are delimited only by these six ASCII whitespace characters.
WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096

ColumnBatch = dict[str, np.ndarray | pa.Array | list]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a block of texts. Text ``i`` spans ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    byte_starts: np.ndarray
    offsets: np.ndarray


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and ensure valid UTF-8, which Arrow's string functions require."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF. It must return one ``return_type`` value per text."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[block_slice])
                for block_slice in iter_block_slices(texts, block_bytes)
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark duplicates the call in every filter and column that uses its result.
    return arrow_udf(apply_to_blocks, return_type).asNondeterministic()(text)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the resulting rows."""
    return map_partitions(
        df,
        lambda batches: (output for batch in batches for output in func(batch)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to an ordered iterator of each partition's Arrow batches and return the resulting rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group's key and an iterator of its non-key values. Keys and rows are all tuples.

    Unlike ``applyInArrow``, this avoids loading a whole group into memory and creating an Arrow batch per small group.
    """
    value_cols = [name for name in df.columns if name not in keys]
    output_cols = StructType.fromDDL(schema).names

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        def iter_tuples(
            batch: pa.RecordBatch, columns: Sequence[str]
        ) -> Iterator[tuple]:
            return zip(*[batch[name].to_pylist() for name in columns])

        keyed = (
            pair
            for batch in batches
            for pair in zip(iter_tuples(batch, keys), iter_tuples(batch, value_cols))
        )
        groups = groupby(keyed, key=lambda pair: pair[0])
        output_rows = (
            row
            for key, pairs in groups
            for row in func(key, (values for _, values in pairs))
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield dict(zip(output_cols, map(list, zip(*batch_rows))))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_groups,
        schema,
    )


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totaling at most ``max_bytes``. An oversized text gets its own slice."""
    offsets, start = buffers(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and return a binary array. Non-ASCII characters are unchanged."""
    data, offsets = buffers(texts)
    lowercase_buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().lower()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), lowercase_buffers)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize texts on the given ASCII separators and dictionary-encode the words."""
    data, offsets = buffers(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]

    starts = np.flatnonzero(is_word_start)
    word_data = data[in_word]
    bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(bounds), pa.py_buffer(word_data)],
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, offsets),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches, since both the executor and its Python worker hold an off-heap copy."""
    set_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")
