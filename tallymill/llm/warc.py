"""Write pages to WARC archives and read them back, reassembling segmented records.

All I/O goes through Spark's built-in text reader and writer, so any file system that Spark supports can be used and
task retries do not duplicate output. Archives are streamed, so they can be of any size.
"""

import gzip
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.checkpoints import Snapshot, materialize, snapshot, temporary_snapshots
from tallymill.filesystem import HadoopPath
from tallymill.llm.texts import (
    BLOCK_BYTES,
    ColumnBatch,
    map_batches,
    map_partitions,
    sanitize_utf8,
    to_utf8_bytes,
)
from tallymill.llm.warc_records import (
    MAGIC,
    format_digest,
    read_fields,
    read_number,
    read_payload,
    split_records,
    write_http,
    write_segments,
)
from tallymill.operators.skew import hot_keys_from_counts, salted_lookup, salted_join
from tallymill.session import clone_session

RECORD_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "refers_to": "string",
    "payload": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "problem": "string",
}
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_SEGMENT_COLUMNS = {
    "origin": "string",
    "number": "bigint",
    "total": "bigint",
    "head": "binary",
    "block": "binary",
}

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_HEADER_CHARS = re.compile(r"[\s\x00-\x1f]")
# A gzip member ends with its uncompressed size in little-endian order, so below 16 MiB its last byte is always zero.
_MAX_MEMBER_BYTES = (1 << 24) - 1
# When estimating join skew, this many payload bytes count as one narrow row.
_BYTES_PER_NARROW_ROW = 100
_MAX_CONCURRENT_RENAMES = 32
# Smaller files are packed into a shared task.
_MIN_TASK_BYTES = 32 << 20


@temporary_snapshots()
def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    captured_at: datetime | None = None,
) -> None:
    """Write all ``(page_id, url, html)`` rows to a new directory of ``.warc.gz`` files, one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id`` is written as a
    response record, and the rest as revisit records that refer to it. Blocks larger than ``segment_bytes`` are split
    across continuation records.

    Null html is written as an empty payload. Null ids sort lowest, and if rows tie for the highest id, only one becomes
    the response. Null or empty URLs become ``about:blank``, and whitespace in URLs is percent-encoded. Other columns
    are ignored. Long pages are not truncated, and empty input produces a directory with no records.
    """
    captures = pages.select(
        "page_id",
        sanitize_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    captures = captures.withColumns({"digest": sha1("payload"), "tie_breaker": lit(0)})
    originals = _find_duplicate_payloads(captures, min_revisit_bytes)
    if originals.metrics["has_ties"]:
        captures = materialize(
            captures.withColumn("tie_breaker", monotonically_increasing_id())
        )
        originals = _find_duplicate_payloads(captures, min_revisit_bytes)

    hot_keys = hot_keys_from_counts(
        originals.rows, ["digest"], col("n_bytes") / _BYTES_PER_NARROW_ROW
    )
    is_original = struct("page_id", "tie_breaker") == col("latest.capture")
    records = salted_join(
        captures, originals.rows, ["digest"], hot_keys, "left"
    ).select(
        monotonically_increasing_id().alias("serial"),
        "page_id",
        "url",
        "digest",
        is_original.alias("is_original"),
        when(coalesce(is_original, lit(True)), col("payload")).alias("payload"),
    )

    archive_id = uuid.uuid4()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        members = []
        for page in batch.to_pylist():
            block = write_http(page["payload"], chunk_bytes)
            members += map(
                _compress,
                write_segments(
                    _build_header_fields(page, archive_id, date), block, segment_bytes
                ),
            )
        yield {"value": members}

    # The text writer requires a line separator, so use it to supply each gzip member's trailing zero byte.
    members = map_batches(records, serialize, "value binary")
    members.select(col("value").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, path)


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(RECORD_COLUMNS)
) -> DataFrame:
    """Read the selected ``RECORD_COLUMNS`` of each record in the ``.warc.gz`` and ``.warc`` files under ``path``.

    Each file is decompressed and parsed once, into a snapshot in the shared directory that is pruned to ``columns``.
    A record's segments may be out of order or span files, and duplicate segments are dropped. Only segments are
    shuffled. ``payload`` excludes HTTP headers and chunk framing. It is null for revisits and for corrupt records,
    where ``problem`` describes the error. Each segment with no id is reported as a corrupt record. A directory with no
    records returns no rows. Each file is streamed through a single task, regardless of size.
    """
    output_schema = {name: RECORD_COLUMNS[name] for name in columns}
    parsed_schema = output_schema | _SEGMENT_COLUMNS

    def decode(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        records = (
            _decode_record(read_fields(row["head"]), row["block"], row["problem"])
            for row in batch.to_pylist()
        )
        return _to_column_batches(records, output_schema)

    chunks = _read_file_chunks(spark, path)
    staged = snapshot(
        map_partitions(
            chunks,
            lambda batches: _to_column_batches(_parse_records(batches), parsed_schema),
            _schema_ddl(parsed_schema),
        )
    )
    parsed = staged.read_in(spark)
    is_segment = col("origin").isNotNull()
    reassembled = materialize(
        map_batches(
            _reassemble_segments(parsed.where(is_segment)),
            decode,
            _schema_ddl(output_schema),
        )
    )
    return parsed.where(~is_segment).select(*output_schema).union(reassembled)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit from :func:`read_warc` with its original's payload columns and ``original_page_id``.

    These columns remain null if the referenced record is missing.
    """
    payload_cols = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = snapshot(records.where(is_revisit).drop(*payload_cols))
    originals = records.select("record_id", "page_id", *payload_cols).toDF(
        "refers_to", "original_page_id", *payload_cols
    )
    referenced = originals.join(
        revisits.rows.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = salted_lookup(
        revisits, referenced.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _rename_archive_files(spark: SparkSession, path: str) -> None:
    """Rename part files from ``.txt`` to ``.warc.gz``. Renames are just storage requests, so they run concurrently."""

    def rename(name: str) -> None:
        HadoopPath(spark, f"{path}/{name}").move_to(
            f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, HadoopPath(spark, path).names("part-*.txt")))


def _find_duplicate_payloads(captures: DataFrame, min_bytes: int) -> Snapshot:
    """Return the ``latest`` capture and the total bytes for each duplicated payload of at least ``min_bytes``."""
    eligible = captures.where(length("payload") >= min_bytes)
    by_capture = eligible.groupBy(
        "digest", struct("page_id", "tie_breaker").alias("capture")
    )
    by_capture = by_capture.agg(
        count("*").alias("n_rows"), F.sum(length("payload")).alias("n_bytes")
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    by_payload = by_capture.groupBy("digest").agg(
        F.max(struct("capture", "n_rows")).alias("latest"), *sums
    )
    return snapshot(
        by_payload.where(col("n_rows") > 1), has_ties=F.max("latest.n_rows") > 1
    )


def _build_header_fields(page: dict, archive_id: uuid.UUID, date: str) -> dict:
    """Build the WARC header fields for a page.

    The response record for a duplicated payload derives its id from the digest, so revisits can compute the same id.
    """
    is_revisit = page["payload"] is None

    def make_record_id(key: object) -> str:
        return f"<{uuid.uuid5(archive_id, str(key)).urn}>"

    return {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(
            page["digest"] if page["is_original"] else page["serial"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        )
        or "about:blank",
        "WARC-Payload-Digest": format_digest(page["digest"]),
        "WARC-Refers-To": make_record_id(page["digest"]) if is_revisit else None,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }


def _compress(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer adds back as the line separator."""
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + _MAX_MEMBER_BYTES], 1, mtime=0)
        for start in starts
    )[:-1]


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``(file, piece)`` rows split on ``MAGIC``, keeping each file in order within one partition."""
    uncompressed_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    # A payload may embed a WARC record, so files must be parsed from the start.
    # Prevent Spark from splitting large uncompressed files.
    if max_file_bytes := uncompressed_files.agg(F.max("length")).first()[0]:
        limits = {
            "maxPartitionBytes": max(max_file_bytes, _MIN_TASK_BYTES),
            "minPartitionNum": 1,
        }
        spark = clone_session(
            spark,
            {f"spark.sql.files.{name}": str(limit) for name, limit in limits.items()},
        )
    chunks = spark.read.text(
        path,
        lineSep=MAGIC.decode(),
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return chunks.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("piece"),
    )


def _iter_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, bytes]]:
    rows = chain.from_iterable(
        zip(batch["file"].to_pylist(), batch["piece"].to_pylist()) for batch in batches
    )
    for _, chunks in groupby(rows, itemgetter(0)):
        yield from split_records(
            MAGIC + chunk if index else chunk for index, (_, chunk) in enumerate(chunks)
        )


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield ``RECORD_COLUMNS`` for each standalone record and ``_SEGMENT_COLUMNS`` for each segment to reassemble."""
    for header, block in _iter_raw_records(batches):
        fields = read_fields(header)
        if "warc-segment-number" not in fields:
            length_matches = read_number(fields, "content-length") == len(block)
            yield _decode_record(
                fields, block, None if length_matches else "wrong length"
            )
        elif origin_id := fields.get("warc-segment-origin-id") or fields.get(
            "warc-record-id"
        ):
            number, total = (
                read_number(fields, name)
                for name in ("warc-segment-number", "warc-segment-total-length")
            )
            yield {
                "origin": origin_id,
                "number": number,
                "total": total,
                "head": header,
                "block": block,
            }
        else:
            yield _decode_record(fields, block, "segment without an id")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into ``(head, block, problem)`` rows.

    Each group holds a single record, so it is no larger than its output row.
    """
    segment = struct(
        "number", "total", "head", col("block").cast("string").alias("block")
    )
    grouped = segments.groupBy("origin").agg(
        sort_array(collect_set(segment)).alias("segments")
    )
    parts = col("segments")
    block = array_join(parts["block"], "").cast("binary")
    total_length = element_at(parts, -1)["total"]
    is_complete = total_length.isNotNull() & (
        parts["number"] == sequence(lit(1), size(parts).cast("long"))
    )
    error = when(~is_complete, "missing segment").when(
        length(block) != total_length, "wrong length"
    )
    return grouped.select(
        parts[0]["head"].alias("head"), block.alias("block"), error.alias("problem")
    )


def _decode_record(fields: dict[str, str], block: bytes, error: str | None) -> dict:
    """Decode a standalone or reassembled record into a dict of ``RECORD_COLUMNS``."""
    payload = digest = None
    if not error and fields.get("warc-type") != "revisit":
        try:
            payload, digest = read_payload(fields, block)
        except ValueError as exc:
            error = str(exc)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": read_number(fields, "page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": digest,
        "problem": error,
    }


def _to_column_batches(
    rows: Iterable[dict], columns: Collection[str]
) -> Iterator[ColumnBatch]:
    """Convert rows to columnar batches of about ``BLOCK_BYTES`` with the given ``columns``. Missing values are null."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append([row.get(name) for name in columns])
        n_bytes += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in buffer[-1]
        )
        if n_bytes >= BLOCK_BYTES:
            yield dict(zip(columns, zip(*buffer)))
            buffer, n_bytes = [], 0
    if buffer:
        yield dict(zip(columns, zip(*buffer)))


def _schema_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
