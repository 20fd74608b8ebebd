"""Web archive record formats: read ARC versions 1 and 2, and read and write WARC 1.1."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Old crawlers left spaces in URLs and content types, so parsing is anchored on the IP address, date and end of line.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>.*)"
)
_ARC_HEADERS = {
    b"1": re.compile(rf"{_COMMON_FIELDS} (?P<length>\d+)\s*"),
    b"2": re.compile(
        rf"{_COMMON_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) \S+ (?P<length>\d+)\s*"
    ),
}
VERSION_BLOCK_PREFIX = "filedesc:"
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = _LONGEST_READ = 1 << 24


class ArcRecord(NamedTuple):
    """An ARC record: its offset in the uncompressed file, header fields, WARC timestamp and content block."""

    offset: int
    fields: dict[str, str]
    timestamp: str
    block: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield every ARC record, including version blocks. Raise ValueError on a malformed or truncated record."""
    header_pattern, offset = None, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        record_offset, offset = offset, offset + len(line)
        if line.isspace():
            continue
        if not (declared_length := line.split()[-1]).isdigit():
            raise ValueError(
                f"The ARC header at byte {record_offset} declares no length"
            )
        block = _read_exactly(stream, int(declared_length))
        offset += len(block)
        header_line = line.decode(errors="surrogateescape")
        if header_line.startswith(VERSION_BLOCK_PREFIX):
            header_pattern = _ARC_HEADERS.get(block.partition(b" ")[0])
        if not (match := header_pattern and header_pattern.fullmatch(header_line)):
            raise ValueError(
                f"The ARC header at byte {record_offset} fits no version block of version 1 or 2"
            )
        # Some crawlers include the trailing blank line in the version block's length.
        if (
            separator := (
                b"" if header_line.startswith(VERSION_BLOCK_PREFIX) else stream.read(1)
            )
        ) not in b"\r\n":
            raise ValueError(
                f"The ARC record at byte {record_offset} is longer than it declares"
            )
        offset += len(separator)
        yield ArcRecord(
            record_offset, match.groupdict(), _to_warc_timestamp(match["date"]), block
        )


def _to_warc_timestamp(arc_date: str) -> str:
    """Convert an ARC capture time (UTC, with second or minute precision) to a WARC timestamp."""
    return f"{datetime.fromisoformat(f'{arc_date[:8]}T{arc_date[8:]}').isoformat()}Z"


def serialise_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, adding its block digest and content length. Null or empty fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return b"".join(
        [f"WARC/1.1\r\n{header_lines}\r\n".encode(errors="replace"), block, b"\r\n\r\n"]
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) per record. Raise ValueError on a malformed record or SHA-1 block digest mismatch."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A WARC record does not start with its version")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
        fields = parse_headers(b"".join(header_lines))
        block = _read_exactly(stream, int(fields.get("content-length", "")))
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != digest(block):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} fails its digest"
            )
        yield fields, block


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header (including the blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        terminator.end()
        if (terminator := _HEADER_TERMINATOR.search(block))
        else len(block)
    )
    return block[:header_end], block[header_end:]


def parse_headers(header: bytes) -> dict[str, str]:
    """Parse the `Name: value` lines of a WARC or HTTP header into a dict keyed by lower-case name."""
    lines = (
        line.partition(":")
        for line in re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\n"
        )
    )
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC's `sha1:<base32>` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in bounded chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, _LONGEST_READ))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(
            f"A record declares {length} bytes, but only {length - remaining} follow"
        )
    return b"".join(chunks)
