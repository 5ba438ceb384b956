"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

MAGIC = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)
_FIELD = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_IS_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[^\r\n]*\r\n")


def write_record(fields: dict, block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def write_segments(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Yield one record if the block fits, otherwise a first segment and continuation records that reference it."""
    if len(block) <= segment_bytes:
        yield write_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield write_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield write_record(continuation, block[start : start + segment_bytes])


def write_http(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response with chunked transfer encoding, or only its headers if ``payload`` is ``None``."""
    if payload is None:
        return _HTTP_HEAD
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [
            _HTTP_HEAD,
            *[b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]],
        ]
    )


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the conventional WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def split_records(stream: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, block)`` for each record in a file streamed in arbitrary chunks. The last may be truncated."""
    buffer = bytearray()
    for chunk in stream:
        buffer += chunk
        while (start := buffer.find(MAGIC)) >= 0 and (
            header_end := buffer.find(BLANK_LINE, start)
        ) >= 0:
            length_match = _CONTENT_LENGTH.search(buffer, start, header_end)
            block_start = header_end + len(BLANK_LINE)
            block_end = block_start + (int(length_match[1]) if length_match else 0)
            if block_end > len(buffer):
                break
            yield bytes(buffer[start:header_end]), bytes(buffer[block_start:block_end])
            del buffer[:block_end]
    if MAGIC in buffer:
        header, _, block = bytes(buffer[buffer.find(MAGIC) :]).partition(BLANK_LINE)
        yield header, block


def read_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase field name."""
    return {
        name.lower(): value.rstrip()
        for name, value in _FIELD.findall(header.decode(errors="replace"))
    }


def read_number(fields: dict[str, str], name: str) -> int | None:
    """Parse a field as a signed 64-bit integer. Return ``None`` if it is missing, malformed or out of range."""
    value = fields.get(name, "")
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def read_payload(fields: dict[str, str], block: bytes) -> tuple[bytes, str]:
    """Return a complete block's payload, without HTTP headers or chunk framing, and its hex SHA-1 digest.

    The headers may be terminated by bare line feeds. Raises ``ValueError`` if the headers are unterminated, the chunk
    framing is malformed, or the record's declared SHA-1 digest does not match.
    """
    payload = raw_body = block
    if fields.get("content-type", "").startswith("application/http"):
        if not (separator := _END_OF_HTTP_HEAD.search(block)):
            raise ValueError("unfinished HTTP head")
        headers = block[: separator.start()]
        raw_body = block[separator.end() :]
        payload = (
            _remove_chunk_framing(raw_body) if _IS_CHUNKED.search(headers) else raw_body
        )
    digest = hashlib.sha1(payload).hexdigest()
    declared = fields.get("warc-payload-digest", "").lower()
    # Many crawlers compute the digest over the raw body, including chunk framing.
    if not _digest_matches(declared, digest) and not _digest_matches(
        declared, hashlib.sha1(raw_body).hexdigest()
    ):
        raise ValueError("wrong digest")
    return payload, digest


def _digest_matches(declared: str, sha1_hex: str) -> bool:
    return not declared.startswith("sha1:") or declared in (
        f"sha1:{sha1_hex}",
        format_digest(sha1_hex).lower(),
    )


def _remove_chunk_framing(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        stop = size_line.end() + int(size_line[1], 16)
        if start == stop:
            return b"".join(chunks)
        if body[stop : stop + 2] != b"\r\n":
            break
        chunks.append(body[start:stop])
        offset = stop + 2
    raise ValueError("broken chunk framing")
