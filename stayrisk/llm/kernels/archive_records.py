"""Parse an ARC or WARC file into records using the lengths declared in their headers."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

# ARC record header patterns by format version. Old crawlers left spaces in URLs and content types.
_ARC_START = rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archive_date>\d{12,17}) (?P<content_type>.*?)"
_ARC_HEADERS = {
    1: re.compile(_ARC_START + rb" (?P<length>\d{1,10})\r?\n"),
    2: re.compile(
        _ARC_START
        + rb" (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ (?P<length>\d{1,10})\r?\n"
    ),
}
_VERSION_BLOCK = b"filedesc://"
_MAX_LINE_BYTES = 2**16


def iter_records(
    content: bytes, parser: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    """Yield records from a plain or gzipped file. On a decompression error, yield a ``fault`` record and stop."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from parser(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": stream.tell(), "fault": "bad_compression"}


def _next_line(stream: BinaryIO) -> tuple[int, bytes]:
    """Return the offset and bytes of the next non-blank line. The bytes are empty at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\n", b"\r\n"):
        pass
    return stream.tell() - len(line), line


def _decode_header(value: bytes) -> str:
    """Decode a header as UTF-8, percent-encoding any invalid bytes."""
    text = value.decode(errors="surrogateescape")
    return (
        text
        if text.isascii()
        else re.sub(
            "[\udc80-\udcff]", lambda match: f"%{ord(match[0]) - 0xDC00:02X}", text
        )
    )


def arc_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the header fields and ``block`` of each ARC record. A version block sets the format of later headers.

    A record is valid only if another header or EOF follows its declared length. Otherwise it is marked with a
    ``fault``, and parsing resumes at the next header.
    """
    version = None

    def match_header(line: bytes) -> re.Match | None:
        pattern = _ARC_HEADERS.get(1 if line.startswith(_VERSION_BLOCK) else version)
        return pattern.fullmatch(line) if pattern else None

    offset, line = _next_line(stream)
    if line and not match_header(line):
        yield {"offset": offset, "fault": "no_version_block"}
    while line:
        if not (fields := match_header(line)):
            offset, line = _next_line(stream)
            continue
        block = stream.read(int(fields["length"]))
        if line.startswith(_VERSION_BLOCK):
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            fields = (version and _ARC_HEADERS[version].fullmatch(line)) or fields
        record = {
            name: _decode_header(value) for name, value in fields.groupdict().items()
        }
        record |= {"offset": offset, "version": version, "block": block}
        offset, line = _next_line(stream)
        if version is None:
            record["fault"] = "unknown_version"
        elif len(block) < int(fields["length"]):
            record["fault"] = "truncated"
        elif line and not match_header(line):
            record["fault"] = "wrong_length"
        yield record


def warc_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each WARC record's ``headers`` (lowercase keys) and ``block``. Stop with a ``fault`` on malformed input."""
    while True:
        offset, line = _next_line(stream)
        if not line:
            return
        headers, name = {}, ""
        while (
            line.startswith(b"WARC/")
            and (field := _decode_header(stream.readline(_MAX_LINE_BYTES))).strip()
        ):
            if field[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        if not re.fullmatch(
            r"[0-9]{1,10}", length := headers.get("content-length", "")
        ):
            yield {"offset": offset, "fault": "bad_header"}
            return
        block = stream.read(int(length))
        if stream.read(4) != b"\r\n\r\n":
            yield {"offset": offset, "headers": headers, "fault": "wrong_length"}
            return
        yield {"offset": offset, "headers": headers, "block": block}
