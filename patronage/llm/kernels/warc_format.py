"""Read and write WARC 1.1 records as gzip members, including the HTTP responses they contain."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from gzip import GzipFile
from hashlib import sha1
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa

# Mapping from column names to WARC header fields. `Page-ID` is an extension field.
TEXT_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "origin_id": "WARC-Segment-Origin-ID",
}
NUMBER_FIELDS = {
    "segment_number": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
    "page_id": "Page-ID",
}
# `content` is a complete record's payload, or an unmerged segment's block (`n_segments` is null).
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(TEXT_FIELDS, pa.string())
    | dict.fromkeys(NUMBER_FIELDS, pa.int64())
    | {"content": pa.binary(), "n_segments": pa.int32(), "problem": pa.string()}
)
PAYLOAD_TYPE = "content binary, problem string"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNKED_HEADER = re.compile(
    rb"^transfer-encoding:.*chunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class WarcWriter:
    """Serializes pages to records of up to `segment_bytes`, with HTTP chunks of `chunk_bytes`."""

    date: str
    segment_bytes: int
    chunk_bytes: int
    gzip_level: int

    def members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize all pages, compressing each record as a separate gzip member."""
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            record for row in rows for record in self.records(*(x.as_py() for x in row))
        )
        members = (
            {"content": zlib.compress(r, self.gzip_level, wbits=31)} for r in records
        )
        return _batch_rows(members, pa.schema({"content": pa.binary()}))

    def records(
        self,
        name: str,
        page_id: int | None,
        url: str | None,
        digest: str,
        payload: bytes | None,
    ) -> Iterator[bytes]:
        """Yield a response and its continuations, or a revisit of `digest` if `payload` is None."""
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": url and _escape_url(url),
        }
        header = common_fields | {
            "WARC-Record-ID": _make_record_id(name),
            "WARC-Payload-Digest": _labelled(bytes.fromhex(digest)),
            "Page-ID": page_id,
        }
        if payload is None:
            revisit = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(digest),
            }
            yield _format_record("revisit", header | revisit, b"")
            return
        block = (
            _HTTP_HEADER
            + b"Transfer-Encoding: chunked\r\n\r\n"
            + self._chunked(payload)
        )
        first, *rest = _split_bytes(block, self.segment_bytes)
        header["Content-Type"] = "application/http;msgtype=response"
        yield _format_record(
            "response", header | {"WARC-Segment-Number": 1 if rest else None}, first
        )
        for number, segment in enumerate(rest, 2):
            fields = {
                "WARC-Record-ID": _make_record_id(f"{name}#{number}"),
                "WARC-Segment-Origin-ID": header["WARC-Record-ID"],
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number > len(rest) else None,
            }
            yield _format_record("continuation", common_fields | fields, segment)

    def _chunked(self, payload: bytes) -> bytes:
        chunks = [*_split_bytes(payload, self.chunk_bytes), b""]
        return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _make_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _labelled(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _format_record(record_type: str, fields: dict, block: bytes) -> bytes:
    fields = {"WARC-Type": record_type, **fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["content"] or b"") + 512
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse WARC files into complete records, plus segments not reassembled within their file.

    A corrupt or truncated file adds one error record with only a `problem`.
    """

    def parse(path: pa.Scalar, content: pa.Scalar) -> Iterator[dict]:
        try:
            for fields, block in _read_records(content.as_py()):
                row = _fields_to_row(fields) | {"content": block}
                yield row if "segment_number" in row else _assemble_record([row])
        except (ValueError, EOFError, OSError, zlib.error) as error:
            yield {
                "content": None,
                "n_segments": 1,
                "problem": f"{path} is damaged: {error}",
            }

    files = (file for batch in batches for file in zip(batch["path"], batch["content"]))
    return _batch_rows(
        (row for file in files for row in _merge_adjacent_segments(parse(*file))),
        RECORD_SCHEMA,
    )


def _merge_adjacent_segments(rows: Iterable[dict]) -> Iterator[dict]:
    """Merge adjacent segments with the same origin id if they form a complete record."""
    for origin_id, group in groupby(rows, _get_origin_id):
        if origin_id is None:
            yield from group
            continue
        segments = sorted(group, key=itemgetter("segment_number"))
        is_consecutive = all(
            row["segment_number"] == n for n, row in enumerate(segments, 1)
        )
        length = sum(len(row["content"]) for row in segments)
        is_complete = is_consecutive and segments[-1].get("total_length") == length
        yield from [_assemble_record(segments)] if is_complete else segments


def _get_origin_id(row: dict) -> str | None:
    return (row["origin_id"] or row["record_id"]) if "segment_number" in row else None


def _assemble_record(segments: list[dict]) -> dict:
    header = segments[0]
    block = b"".join(row["content"] for row in segments)
    return header | _extract_payload(block, header) | {"n_segments": len(segments)}


def _read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = BytesIO(archive)
    stream = GzipFile(fileobj=stream) if archive.startswith(b"\x1f\x8b") else stream
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record has no version line")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", -1))
        if not 0 <= length < 1 << 31 or len(block := stream.read(length)) < length:
            raise ValueError("a record does not have its stated length")
        yield fields, block


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _fields_to_row(fields: dict[str, str]) -> dict:
    row = {column: fields.get(name.lower()) for column, name in TEXT_FIELDS.items()}
    for column, name in NUMBER_FIELDS.items():
        if (value := fields.get(name.lower())) is not None:
            row[column] = int(value)
            if not -(1 << 63) <= row[column] < 1 << 63:
                raise ValueError(f"{name} is out of range")
    return row


def payloads(blocks: pa.Array, headers: pa.Array) -> pa.Array:
    """Extract the payload of each reassembled block. A null block gives a null payload."""
    rows = [
        _extract_payload(block.as_py(), header.as_py()) if block.is_valid else {}
        for block, header in zip(blocks, headers)
    ]
    return pa.array(rows, pa.struct({"content": pa.binary(), "problem": pa.string()}))


def _extract_payload(block: bytes, header: dict) -> dict:
    if block and (header["content_type"] or "").lower().startswith("application/http"):
        http_header, _, block = block.partition(b"\r\n\r\n")
        if _CHUNKED_HEADER.search(http_header) and header["record_type"] != "revisit":
            block = dechunk(block)
    if block is None:
        return {"content": None, "problem": "broken chunk framing"}
    expected_digest = header["payload_digest"] or ""
    if header["record_type"] != "revisit" and expected_digest.startswith("sha1:"):
        digest = sha1(block).digest()
        if expected_digest not in (_labelled(digest), f"sha1:{digest.hex()}"):
            return {"content": None, "problem": "wrong payload digest"}
    return {"content": block}


def dechunk(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, dropping extensions and trailers. Return None if malformed."""
    chunks, position = [], 0
    while size_line := _CHUNK_LINE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    return None
