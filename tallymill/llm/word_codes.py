"""Encode each word of a text as a fixed-width hash, so that byte-level searches can measure lengths in words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, when
from xxhash import xxh32_intdigest

from tallymill.functions import ColumnOrName
from tallymill.llm.texts import (
    iter_block_slices,
    buffers,
    map_text_blocks,
    split_words,
    to_utf8_bytes,
)

CODE_BYTES = 4


def encode_words(text: ColumnOrName) -> Column:
    """Concatenate the 32-bit hashes of a text's words. Whitespace is ignored, and a null text is treated as empty."""

    def encode(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        codes = np.fromiter(
            map(xxh32_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)), "<u4"
        )[words.codes]
        offsets = (words.offsets * CODE_BYTES).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
        )

    return map_text_blocks(encode, to_utf8_bytes(text), "binary")


def decode_spans(text: ColumnOrName, spans: Column) -> Column:
    """Map ``(start, stop)`` spans of :func:`encode_words` output to the byte ranges of the words they fully cover.

    Each span must cover at least one code. A null array is treated as empty.
    """
    decode = arrow_udf(
        _decode_batch, "array<struct<start: bigint, stop: bigint>>"
    ).asNondeterministic()
    # Null out texts without spans to avoid serializing them to Python.
    return decode(
        to_utf8_bytes(when(spans.isNotNull(), to_utf8_bytes(text))),
        coalesce(spans, array()),
    )


def _decode_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _decode_block(texts[block], spans[block])
            for block in iter_block_slices(texts)
        ]
    )


def _decode_block(texts: pa.Array, spans: pa.ListArray) -> pa.ListArray:
    words = split_words(texts)
    text_indices = spans.value_parent_indices().to_numpy()
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    first = words.offsets[text_indices] + (start + CODE_BYTES - 1) // CODE_BYTES
    last = words.offsets[text_indices] + stop // CODE_BYTES - 1
    text_start = buffers(texts)[1][text_indices]
    word_sizes = np.diff(buffers(words.vocabulary)[1])
    bounds = (
        words.byte_starts[first] - text_start,
        words.byte_starts[last] + word_sizes[words.codes[last]] - text_start,
    )
    offsets = spans.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )
