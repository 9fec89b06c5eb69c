"""Parse and serialize WARC records, and parse the HTTP responses and HTML pages they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from wickline.llm import markup

# Default limit on decompressed payload size, to guard against decompression bombs.
MAX_PAYLOAD_BYTES = 256 << 20
GZIP_MAGIC = b"\x1f\x8b"

_INFLATE_STEP = 4096
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


class MalformedDataError(ValueError):
    """Raised when the input does not conform to the expected format."""


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    fields: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message from raw bytes.

        ``headers`` preserves the original names and order. ``fields`` is keyed by lowercase name,
        with the values of repeated headers joined by commas.
        """
        header_end = _HEADER_END.search(data)
        if not header_end:
            raise MalformedDataError("headers do not end")
        header_text = _HEADER_FOLD.sub(
            " ", data[: header_end.start()].decode(errors="replace")
        )
        first_line, *lines = header_text.split("\n")
        headers, fields = [], {}
        for line in lines:
            name, _, value = line.partition(":")
            key, value = name.lower(), value.strip()
            headers.append((name, value))
            fields[key] = f"{fields[key]}, {value}" if key in fields else value
        return cls(first_line.strip(), headers, fields, data[header_end.end() :])


class Page(NamedTuple):
    """Extracted page content. If the content is incomplete, ``problem`` gives the reason."""

    title: str | None
    links: list[str]
    text: str
    problem: str | None


def parse_record(data: bytes) -> Message:
    record = Message.parse(data)
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise MalformedDataError("record is cut off")
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, including its terminator. Null or empty fields are omitted."""
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value]
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record in an archive. After a malformed header, resume at the next record."""
    for line in stream:
        if line.startswith(b"WARC/"):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            try:
                length = min(
                    _parse_content_length(Message.parse(header)), (1 << 31) - 1
                )
            except MalformedDataError:
                yield header
            else:
                block = stream.read(length)
                yield header + block + (b"\r\n\r\n" if len(block) == length else b"")


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def matches_digest(data: bytes, expected: str) -> bool:
    """Return whether the data matches an ``algorithm:value`` digest encoded in hex or Base32."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def http_status(response: Message) -> int:
    if not (status := _STATUS_LINE.match(response.first_line)):
        raise MalformedDataError("not an HTTP response")
    return int(status[1])


def read_page(
    response: Message, max_bytes: int | None = MAX_PAYLOAD_BYTES
) -> Page | None:
    """Extract the content of an HTML or plain-text response. Return None for other media types."""
    content_type = response.fields.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    payload, problem = _decode_body(response, max_bytes)
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        source = payload.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, ValueError):
        source = payload.decode(errors="replace")
    if "html" not in content_type:
        return Page(None, [], source, problem)

    title, links, lines = None, [], [[]]
    for token_type, tag, content in markup.tokenize_html(source):
        if token_type == markup.TEXT:
            lines[-1].append(markup.unescape(content))
        elif token_type == markup.RAW and tag == "title":
            lines += [[markup.unescape(content)], []]
            title = title or markup.normalize_whitespace(lines[-2][0])
        elif tag in markup.BLOCK_TAGS or tag == "br":
            lines.append([])
        elif tag == "a" and (link := markup.parse_attributes(content).get("href")):
            links.append(link)
    normalized_lines = (
        markup.normalize_whitespace("".join(line)) for line in lines if line
    )
    return Page(title, links, "\n".join(filter(None, normalized_lines)), problem)


def _parse_content_length(record: Message) -> int:
    length = record.fields.get("content-length", "")
    if not (
        record.first_line.startswith("WARC/")
        and length.isdecimal()
        and len(length) < 19
    ):
        raise MalformedDataError("not a WARC header")
    return int(length)


def _decode_body(response: Message, max_bytes: int | None) -> tuple[bytes, str | None]:
    """Decode transfer and content encodings. Return the body and the reason if it is incomplete."""
    body, problem = response.body, None
    if "chunked" in response.fields.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_HEADER.match(body):
        chunks, offset = [], 0
        while (header := _CHUNK_HEADER.match(body, offset)) and (
            size := int(header[1], 16)
        ):
            offset = min(header.end() + size, len(body))
            chunks.append(body[header.end() : offset])
        body = b"".join(chunks)
        problem = None if header else "payload is cut off"
    encoding = response.fields.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not body:
        return body, problem
    # Servers send "deflate" both with and without the zlib wrapper.
    for window_bits in (
        zlib.MAX_WBITS | 32,
        *[-zlib.MAX_WBITS] * (encoding == "deflate"),
    ):
        decompressed, inflate_problem = _inflate(body, window_bits, max_bytes)
        if decompressed or inflate_problem != "payload is damaged":
            return decompressed, inflate_problem or problem
    raise MalformedDataError(f"payload is not readable as {encoding}")


def _inflate(
    compressed: bytes, window_bits: int, max_bytes: int | None
) -> tuple[bytes, str | None]:
    """Decompress concatenated members in small chunks, keeping the output before any corruption."""
    output = bytearray()
    decompressor = zlib.decompressobj(window_bits)
    offset = 0
    while offset < len(compressed):
        if decompressor.eof:
            if not compressed.startswith(GZIP_MAGIC, offset) and not compressed[
                offset:
            ].strip(b"\0\r\n"):
                break
            decompressor = zlib.decompressobj(window_bits)
        chunk = compressed[offset : offset + _INFLATE_STEP]
        try:
            output += decompressor.decompress(chunk)
        except zlib.error:
            return bytes(output), "payload is damaged"
        offset += len(chunk) - len(decompressor.unused_data)
        if max_bytes is not None and len(output) > max_bytes:
            return (
                bytes(output[:max_bytes]),
                f"payload unpacks to over {max_bytes} bytes",
            )
    return bytes(output), None if decompressor.eof else "payload is cut off"
