"""Tests for WARC reading and writing. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import http.client
import io
import zlib
from collections import defaultdict
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallymill.filesystem import HadoopPath
from tallymill.llm.tables import SCHEMAS
from tallymill.llm.warc import read_warc, resolve_revisits, write_warc
from tallymill.llm.warc_records import split_records, write_record
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import get_physical_plan
from tests.llm.builders import EDGE_CASE_TABLES, with_clashing_columns

HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HEAD + b"4;note=1\r\n\xff\x00\r\n\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
)
PAYLOAD = b"\xff\x00\r\n0123456789"


def make_response_record(record_id: str, block: bytes, **headers) -> bytes:
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return write_record(
        default_headers
        | {key.replace("_", "-"): value for key, value in headers.items()},
        block,
    )


def make_segmented_records(
    record_id: str, total_length: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split the chunked response into 5-byte segments, so there are more than ten and boundaries fall inside the chunk framing."""
    first_block, *continuation_blocks = [
        CHUNKED_RESPONSE[start : start + 5]
        for start in range(0, len(CHUNKED_RESPONSE), 5)
    ]
    records = [make_response_record(record_id, first_block, WARC_Segment_Number=1)]
    for segment_number, block in enumerate(continuation_blocks, start=2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
        }
        headers["WARC-Segment-Total-Length"] = (
            total_length if segment_number > len(continuation_blocks) else None
        )
        records.append(write_record(headers, block))
    return records


def read_reference_payloads(files) -> list[bytes]:
    """Read archive payloads using only the standard library. Segments must already be in order."""
    blocks = defaultdict(bytes)
    for file in files:
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = http.client.parse_headers(stream)
                origin_id = (
                    headers["WARC-Segment-Origin-ID"] or headers["WARC-Record-ID"]
                )
                blocks[origin_id] += stream.read(int(headers["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"

    def read_http_body(block):
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda _: io.BytesIO(block))
        )
        response.begin()
        return response.read()

    return list(map(read_http_body, blocks.values()))


@settings(max_examples=100)
@given(
    st.lists(st.lists(st.sampled_from([b"WARC/1.1", b"\r\n", b"x"])).map(b"".join)),
    st.integers(1, 50),
)
def test_split_records_handles_any_read_size(blocks, read_size):
    data = b"".join(write_record({}, block) for block in blocks)
    assert [
        block
        for _, block in split_records(
            data[offset : offset + read_size]
            for offset in range(0, len(data), read_size)
        )
    ] == blocks


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    pages = EDGE_CASE_TABLES["pages"]
    path = str(tmp_path / "crawl")
    write_warc(
        with_clashing_columns(make_df(pages, SCHEMAS["pages"])),
        path,
        segment_bytes=777,
        chunk_bytes=33,
    )
    records = resolve_revisits(read_warc(spark, path)).collect()
    expected = [(page_id, (html or "").encode(), None) for page_id, _, html in pages]
    assert_same_rows(
        [(row.page_id, bytes(row.payload), row.problem) for row in records], expected
    )
    assert len({row.record_id for row in records}) == len(pages)
    assert {"about:blank", "http://a.example/%20x%0D%0A"} <= {
        row.url for row in records
    }
    revisits = [
        (row.page_id, row.original_page_id)
        for row in records
        if row.record_type == "revisit"
    ]
    assert_same_rows(revisits, [(3, 9), (9, 9), (None, 9), (6, 7)])


def test_archives_are_parsed_once_and_unselected_payloads_are_not_stored(
    spark, tmp_path, written_snapshots
):
    pages_df = make_df([(1, None, "x" * 5), (2, None, "y" * 900)], SCHEMAS["pages"])
    path = str(tmp_path / "crawl")
    write_warc(pages_df, path, segment_bytes=300)
    records_df = read_warc(spark, path, ["page_id", "payload_bytes"])
    assert_same_rows(records_df, [(1, 5), (2, 900)])
    assert "Arrow" not in get_physical_plan(records_df)
    assert not any("payload" in snap.rows.columns for snap in written_snapshots)


def test_large_uncompressed_archive_with_embedded_records_is_streamed_from_start(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1 << 20)
    configure("spark.sql.sources.binaryFile.maxLength", 1 << 20)
    payloads = {
        str(n): b"\xffWWARC" * (9000 + n)
        + make_response_record("quoted", CHUNKED_RESPONSE)
        for n in range(700)
    }
    records = (
        make_response_record(record_id, b"HTTP/1.1 200 OK\r\n\r\n" + payload)
        for record_id, payload in payloads.items()
    )
    assert (tmp_path / "large.warc").write_bytes(b"".join(records)) > 32 << 20
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(
        spark, str(tmp_path), ["record_id", "payload_digest", "problem"]
    )
    assert_same_rows(
        records_df,
        [
            (record_id, hashlib.sha1(payload).hexdigest(), None)
            for record_id, payload in payloads.items()
        ],
    )
    assert records_df.sparkSession is spark and spark.conf.get(
        "spark.sql.files.maxPartitionBytes"
    ) == str(1 << 20)


def test_write_cleans_up_intermediate_snapshots(spark, tmp_path, written_snapshots):
    write_warc(
        make_df([(1, None, "x" * 1000)] * 2, SCHEMAS["pages"]), str(tmp_path / "crawl")
    )
    assert written_snapshots and not any(
        HadoopPath(spark, snap._path).exists() for snap in written_snapshots
    )


def test_reference_reader_recovers_written_payloads(tmp_path):
    pages = [(n, None, "é\r\n0\r\n" * n**2) for n in range(20)]
    path = tmp_path / "crawl"
    write_warc(
        make_df(pages, SCHEMAS["pages"]), str(path), segment_bytes=150, chunk_bytes=33
    )
    assert sorted(read_reference_payloads(path.glob("*.warc.gz"))) == [
        html.encode() for *_, html in pages
    ]


def test_each_record_is_a_separate_gzip_member(tmp_path):
    pages_df = make_df([(1, "http://a.example/", "x" * 50)], SCHEMAS["pages"])
    path = tmp_path / "crawl"
    write_warc(
        pages_df,
        str(path),
        segment_bytes=100,
        captured_at=datetime(2020, 1, 2, tzinfo=timezone.utc),
    )
    data = b"".join(file.read_bytes() for file in path.glob("*.warc.gz"))
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
        assert (
            decompressor.eof
            and members[-1].startswith(b"WARC/1.1\r\n")
            and members[-1].endswith(b"\r\n\r\n")
        )
    assert len(members) == 2 and b"WARC-Date: 2020-01-02T00:00:00Z" in members[0]
    with pytest.raises(AnalysisException):
        write_warc(pages_df, str(path))


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete = make_segmented_records("whole")
    gapped = make_segmented_records("gap")
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *complete[:4:-1],
                complete[3],
                *gapped[:2],
                *gapped[3:],
                *make_segmented_records("no end")[:-1],
            ]
        )
    )
    other_records = [
        make_response_record("plain", b"HTTP/1.1 200 OK\r\n\r\n5\r\nbody"),
        make_response_record("bare", b"HTTP/1.1 200 OK\nX: y\n\nbody\r\n\r\n"),
        make_response_record("endless", b"HTTP/1.1 200 OK\r\nX: y"),
        *[
            write_record({"WARC-Segment-Number": segment_number}, b"x")
            for segment_number in (1, 2)
        ],
        make_response_record(
            "framing", CHUNKED_RESPONSE.replace(b"\r\nA\r\n", b"\r\n9\r\n")
        ),
        make_response_record(
            "digest", CHUNKED_RESPONSE, WARC_Payload_Digest="sha1:AAAA"
        ),
        make_response_record(
            "lost original", b"", WARC_Type="revisit", WARC_Refers_To="absent"
        ),
        make_response_record("cut", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join(
                [*complete[:5], *make_segmented_records("total", 5), *other_records]
            )
        )
    )
    records = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    assert {row.record_id: row.problem or row.payload for row in records} == {
        "whole": PAYLOAD,
        "plain": b"5\r\nbody",
        "bare": b"body\r\n\r\n",
        "endless": "unfinished HTTP head",
        None: "segment without an id",
        "gap": "missing segment",
        "no end": "missing segment",
        "total": "wrong length",
        "cut": "wrong length",
        "framing": "broken chunk framing",
        "digest": "wrong digest",
        "lost original": None,
    }
    assert sum(row.record_id is None for row in records) == 2
