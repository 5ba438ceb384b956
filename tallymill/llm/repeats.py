"""Exact substring deduplication with a distributed suffix array (based on Lee et al., ACL 2022).

1. Texts are split into pieces, each built around one anchor suffix that represents nearby ones (see ``suffix_sort``).
2. A suffix with a unique prefix (its first ``lead`` bytes) cannot match, so it is filtered out before the shuffle.
3. The rest are range-partitioned by prefix using sampled boundaries. Suffixes with the same prefix can span multiple
   partitions, which avoids skew: a passage shared by a third of the corpus does not end up in one task.
4. Each partition is read in size-bounded buckets. Each bucket is sorted with multikey quicksort, and adjacent suffixes
   are compared.
5. Suffixes at a bucket boundary may match suffixes in another bucket. They are re-sorted on progressively longer
   prefixes, which separate all but identical windows, until the remainder fits in one bucket.

Hashes are only used to select and prune suffixes; every match is verified by comparing bytes. Word-level repeats are
found by running the same search on the encoding from ``word_codes``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallymill.checkpoints import Snapshot, materialize, read_snapshots, snapshot
from tallymill.llm.expressions import let
from tallymill.llm.rows import ROW_KEY, pack_with_row_key, unpack_rows
from tallymill.llm.suffix_sort import split_into_pieces, find_repeats
from tallymill.llm.texts import (
    WORD_PATTERN,
    ColumnBatch,
    iter_block_slices,
    buffers,
    map_batches,
    map_partitions,
    to_utf8_bytes,
)
from tallymill.llm.word_codes import CODE_BYTES, decode_spans, encode_words

# Each row holds a match (the bytes from start to stop are repeated), a piece pending comparison, or both.
_FINDINGS = "id_hash bigint, row_hash bigint, start bigint, stop bigint, anchor bigint, piece binary"
_LEAD_BYTES = 64
# Each additional sort pass narrows the range of possible anchor offsets within a window by this factor.
_REFINEMENT = 8


def with_repeated_spans(
    documents: DataFrame,
    length: int = 400,
    bucket_bytes: int = 4 << 20,
    n_words: int = 0,
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges of ``text`` covered by repeated substrings of ``length`` bytes.

    A span is a zero-based, half-open ``(start, stop)`` range of UTF-8 bytes. A substring is repeated if it also occurs
    at any other position, even an overlapping one, and every occurrence is reported. Matches never cross document
    boundaries. ``bucket_bytes`` limits how much data a task sorts at once and does not affect the result.

    If ``n_words`` is nonzero, repeated sequences of that many words also match, regardless of word length or the
    whitespace between words. Whitespace between consecutive repeated sequences is included. This requires a second
    search, in which two distinct words collide with probability 1 in 2**32. The spans for each rule are then also
    added separately as ``byte_spans`` and ``word_spans``.

    Null, empty and short texts have no spans, and long texts are not truncated. Each row is a separate document
    regardless of ``doc_id``, so duplicate rows match in full. Other columns are preserved unless an added column has
    the same name. Empty input produces empty output.
    """
    if (
        length < 1
        or n_words < 0
        or bucket_bytes < 16 * max(length, n_words * CODE_BYTES)
    ):
        raise ValueError(
            "length must be positive, n_words not negative, and bucket_bytes enough for 16 repeats."
        )
    keyed_df = pack_with_row_key(documents)
    annotated_df = _join_annotations(
        keyed_df,
        _find_repeated_spans(keyed_df, to_utf8_bytes("row.text"), length, bucket_bytes),
    )
    spans = coalesce("spans", array())
    if not n_words:
        return unpack_rows(annotated_df, spans=spans)

    code_spans_df = _find_repeated_spans(
        keyed_df, encode_words("row.text"), n_words * CODE_BYTES, bucket_bytes
    )
    annotated_df = _join_annotations(
        annotated_df, code_spans_df.withColumnRenamed("spans", "in_codes")
    )
    spans_df = annotated_df.select(
        "row",
        spans.alias("in_bytes"),
        decode_spans("row.text", col("in_codes")).alias("in_words"),
    )
    byte_spans = col("in_bytes")
    word_spans = col("in_words")
    return unpack_rows(
        spans_df,
        spans=_merge_spans(concat(byte_spans, word_spans)),
        byte_spans=byte_spans,
        word_spans=word_spans,
    )


def remove_repeats(
    documents: DataFrame, length: int = 400, min_words: int = 1, **options
) -> DataFrame:
    """Remove the :func:`with_repeated_spans` spans from ``text`` and drop rows left with under ``min_words`` words.

    Partially covered characters are removed entirely. Rows without spans, including null texts, are kept unchanged.
    """
    # Clear the text inside the packed row to avoid shuffling it twice.
    packed_df = documents.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    annotated_df = with_repeated_spans(packed_df, length, **options)
    deduplicated_df = annotated_df.select(
        remove_spans(col("text"), col("spans")).alias("text"), "spans", "row"
    )
    should_keep = (F.size("spans") == 0) | (
        regexp_count("text", lit(WORD_PATTERN)) >= min_words
    )
    return unpack_rows(deduplicated_df.where(should_keep), text=col("text"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that is fully or partially covered by a span."""
    remainder = array_join(
        transform(split_around_spans(text, spans), _trim_partial_characters), ""
    )
    return when(F.size(spans) > 0, remainder).otherwise(text)


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return an array of the byte segments before, between and after the spans. May split multibyte characters."""

    def extract_segments(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(F.length(data)))
        return zip_with(
            starts, stops, lambda start, stop: substring(data, start + 1, stop - start)
        )

    return let(to_utf8_bytes(text), extract_segments)


def _trim_partial_characters(part: Column) -> Column:
    partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    return encode(
        regexp_replace(decode(part, "ISO-8859-1"), partial_char_pattern, ""),
        "ISO-8859-1",
    ).cast("string")


def _find_repeated_spans(
    keyed_df: DataFrame, data: Column, length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(id_hash, row_hash, spans)`` for rows whose binary ``data`` contains a repeated substring."""
    texts_df = keyed_df.select(*ROW_KEY, data.alias("text")).where(
        F.length("text") >= length
    )
    lead = min(_LEAD_BYTES, math.ceil(length / 2))

    checkpoints = [_snapshot_matches(_find_candidate_pieces(texts_df, length, lead))]
    while n_bytes := checkpoints[-1].metrics["piece_bytes"]:
        pieces = checkpoints[-1].rows.where(col("piece").isNotNull()).drop("stop")
        if len(checkpoints) > 1 and n_bytes > bucket_bytes:
            lead = length + 1 - math.ceil((length - lead + 1) / _REFINEMENT)
            pieces = _extend_prefixes(pieces, length, lead)
        checkpoints.append(
            _snapshot_matches(
                _sort_and_compare(pieces, n_bytes, length, lead, bucket_bytes)
            )
        )

    spans = materialize(_merge_matches(read_snapshots(checkpoints)))
    for checkpoint in checkpoints:
        checkpoint.discard()
    return spans


def _join_annotations(texts_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join the much smaller annotations. A shuffle hash join avoids sorting the texts, which would spill."""
    return texts_df.join(annotations_df.hint("shuffle_hash"), ROW_KEY, "left")


def _snapshot_matches(matches_df: DataFrame) -> Snapshot:
    return snapshot(matches_df, piece_bytes=F.sum(F.length("piece")))


def _find_candidate_pieces(texts_df: DataFrame, length: int, lead: int) -> DataFrame:
    """Return the pieces whose anchor prefix occurs more than once.

    Texts are annotated with the anchors to skip rather than those to keep. Finding the former only needs an
    aggregation, while the latter needs a join that could be heavily skewed by a single prefix.
    """

    def extract_piece_metadata(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for pieces in split_into_pieces(*buffers(batch["text"]), length, lead):
            yield {**_take_row_keys(batch, pieces.text), **pieces._asdict()}

    def extract_candidates(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        data, offsets = buffers(batch["text"])
        is_unique = np.zeros(len(data), bool)
        is_unique[
            offsets[batch["lone"].value_parent_indices()]
            + batch["lone"].flatten().to_numpy()
        ] = True
        for pieces in split_into_pieces(data, offsets, length, lead):
            pieces = pieces.where(~is_unique[offsets[pieces.text] + pieces.anchor])
            byte_ranges = zip(
                (offsets[pieces.text] + pieces.start).tolist(),
                (pieces.n_windows + length - 1).tolist(),
            )
            yield {
                **_take_row_keys(batch, pieces.text),
                "start": pieces.start,
                "stop": pieces.start
                + (pieces.copies > 1) * (pieces.copies * pieces.n_windows + length - 1),
                "anchor": pieces.anchor - pieces.start,
                "piece": [
                    data[offset : offset + size].tobytes()
                    for offset, size in byte_ranges
                ],
            }

    metadata_cols = [*ROW_KEY, "anchor", "n_windows"]
    suffixes_df = map_batches(
        texts_df,
        extract_piece_metadata,
        ", ".join(f"{name} bigint" for name in [*metadata_cols, "lead_hash", "copies"]),
    )
    prefix_counts_df = suffixes_df.groupBy("lead_hash").agg(
        F.sum("copies").alias("n"), *[F.max(c).alias(c) for c in metadata_cols]
    )
    unique_anchors = prefix_counts_df.where(col("n") == 1).groupBy(ROW_KEY)
    unique_anchors = unique_anchors.agg(
        collect_list("anchor").alias("lone"), F.sum("n_windows").alias("n_lone_windows")
    )
    candidates_df = _join_annotations(texts_df, unique_anchors).where(
        zeroifnull("n_lone_windows") <= F.length("text") - length
    )
    return map_batches(
        candidates_df.withColumn("lone", coalesce("lone", array())),
        extract_candidates,
        _FINDINGS,
    )


def _sort_and_compare(
    pieces: DataFrame, n_bytes: int, length: int, lead: int, bucket_bytes: int
) -> DataFrame:
    """Return the matches within each bucket, plus its boundary pieces if there are multiple buckets."""
    has_boundaries = n_bytes > bucket_bytes

    def find_bucket_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for bucket in _rebatch_by_size(batches, bucket_bytes):
            piece_starts = bucket["start"].to_numpy()
            starts, stops, boundary_indices = find_repeats(
                *buffers(bucket["piece"]), bucket["anchor"].to_numpy(), length, lead
            )
            match_indices = np.flatnonzero(starts < stops)
            span = {
                "start": (piece_starts + starts)[match_indices],
                "stop": (piece_starts + stops)[match_indices],
            }
            yield {
                **_take_row_keys(bucket, match_indices),
                **span,
                "anchor": pa.nulls(len(match_indices)),
                "piece": pa.nulls(len(match_indices)),
            }
            if has_boundaries:
                yield {
                    "stop": piece_starts[boundary_indices],
                    **{
                        name: bucket[name].take(boundary_indices)
                        for name in bucket.column_names
                    },
                }

    if not has_boundaries:
        return map_partitions(pieces.repartition(1), find_bucket_matches, _FINDINGS)
    max_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_keys = [substring("piece", col("anchor") + 1, lead), *ROW_KEY, "start"]
    partitioned_df = pieces.repartitionByRange(
        min(math.ceil(n_bytes / bucket_bytes), max_partitions), *range_keys
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(range_keys[0]),
        find_bucket_matches,
        _FINDINGS,
    )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream of pieces so that every batch except the last is as large as ``bucket_bytes`` allows."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = [
            combined[row_slice]
            for row_slice in iter_block_slices(combined["piece"], bucket_bytes)
        ]
        yield from buckets[:-1]
        pending = buckets[-1:]
    yield from pending


def _extend_prefixes(pieces: DataFrame, length: int, lead: int) -> DataFrame:
    """Split pieces by the offset from window start to anchor, so the windows of each new piece share ``lead`` bytes.

    The anchor moves to the start of the shared bytes. Identical windows still have the same anchor offset.
    """
    stride = length - lead + 1
    anchor = col("anchor")
    piece_min_offset = anchor + length - F.length("piece")
    shifts = sequence(piece_min_offset - piece_min_offset % stride, anchor, lit(stride))
    shift = col("shift")
    min_offset = greatest(piece_min_offset, shift)
    max_offset = least(anchor, shift + stride - 1)
    return pieces.withColumn("shift", explode(shifts)).select(
        *ROW_KEY,
        (col("start") + anchor - max_offset).alias("start"),
        (max_offset - shift).alias("anchor"),
        substring(
            "piece", anchor - max_offset + 1, max_offset - min_offset + length
        ).alias("piece"),
    )


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    """Merge each document's matches into a single ``(id_hash, row_hash, spans)`` row."""
    grouped_matches = matches_df.where(col("start") < col("stop")).groupBy(ROW_KEY)
    grouped_matches = grouped_matches.agg(
        collect_set(struct("start", "stop")).alias("found")
    )
    return grouped_matches.select(*ROW_KEY, _merge_spans(col("found")).alias("spans"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. A merged span ends where the number of open spans drops to zero."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds["start"],
            lambda start, i: coalesce(start > get(bounds["stop"], i - 1), lit(True)),
        )
        stops = F.filter(
            bounds["stop"],
            lambda stop, i: coalesce(stop < get(bounds["start"], i + 1), lit(True)),
        )
        return zip_with(
            starts,
            stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return let(
        struct(*[sort_array(spans[field]).alias(field) for field in ("start", "stop")]),
        merge_sorted_bounds,
    )


def _take_row_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> ColumnBatch:
    return {name: batch[name].take(row_indices) for name in ROW_KEY}
