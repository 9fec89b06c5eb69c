"""Tests for WARC processing. All archives, including the corrupt ones, are synthetic."""

import base64
import email
import gzip
import hashlib
import json
import random
import zlib
from html.parser import HTMLParser

from tests.llm.corpus import prose, with_clashing_columns
from tests.support import column, columns, records, read_stored_rows
from wickline.llm import warc
from wickline.llm.web_formats import format_record, matches_digest, parse_record
from wickline.sources.tables import create_small_df

PAGE = (
    '<html><head><title>Caf&eacute;</title><script>var p = "</p>";</script></head><body><!-- ad -->'
    '<p>One <b>bold</b>\n  word<br>1 < 2 &amp; <a class="x" href="/a?b=1&amp;c=2">é</a></p>'
)
TEXT = "Café\nOne bold word\n1 < 2 & é"


def make_response_record(
    body: bytes, headers: str = "Content-Type: text/html", kind: str = "response"
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2025-01-01T00:00:00Z",
        "WARC-Target-URI": "https://example.com/",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
    }
    return format_record(fields, block)


def text_of(record: bytes) -> str:
    return parse_record(warc.derive_from_record(record)[1].record).body.decode()


def reference_headers(message: bytes) -> list[list[str]]:
    return [*map(list, email.message_from_bytes(message.partition(b"\n")[2]).items())]


class ReferencePageParser(HTMLParser):
    """Extract a page's text lines and links using the standard library HTML parser."""

    BREAKS = "title nav ul li div article h1 p br footer".split()

    def __init__(self, source: str) -> None:
        super().__init__()
        self.lines, self.links = [""], []
        self.feed(source)
        self.close()
        self.text = "\n".join(
            " ".join(line.split()) for line in self.lines if line.strip()
        )

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self.links += [
            value for name, value in attributes if (tag, name) == ("a", "href")
        ]
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.lines += [""] * (tag in self.BREAKS)

    def handle_data(self, data: str) -> None:
        self.lines[-1] += "" if self.cdata_elem in ("script", "style") else data


def test_text_links_and_headers_match_standard_library(medium_data):
    pages = [*column(read_stored_rows(medium_data, "pages"), "html"), PAGE]
    pages.append(
        """<p>x<img alt="a > b" src='<y>.png'> z <a title="href=no" HREF=/yes>"""
    )
    headers = "Set-Cookie: a=1; Expires=Wed, 1 Jan 2025\r\nETag: x\r\nset-cookie: b=2"
    for page in pages:
        source = make_response_record(page.encode(), headers)
        expected = ReferencePageParser(page)
        metadata = json.loads(
            parse_record(warc.derive_from_record(source)[0].record).body
        )
        assert (text_of(source), metadata["links"]) == (expected.text, expected.links)
        assert metadata["http_headers"] == reference_headers(parse_record(source).body)


def test_decompression_reports_corrupt_oversized_and_truncated_payloads():
    text = prose(0, 20_000).encode()
    compressed = gzip.compress(text)
    half = len(text) // 2

    def derive(body, encoding="gzip", **kwargs):
        source = make_response_record(
            body, f"Content-Type: text/plain\r\nContent-Encoding: {encoding}"
        )
        conversion = warc.derive_from_record(source, **kwargs)[1]
        return parse_record(conversion.record).body, conversion.problem

    assert derive(
        gzip.compress(text[:half]) + gzip.compress(text[half:]) + b"\r\n"
    ) == (text, None)
    assert derive(zlib.compress(text, wbits=-15), "deflate") == (text, None)
    assert derive(compressed + b"trailing junk") == (text, "payload is damaged")
    assert derive(compressed, max_bytes=100) == (
        text[:100],
        "payload unpacks to over 100 bytes",
    )
    assert derive(compressed, max_bytes=None) == (text, None)
    prefix, problem = derive(compressed[: len(compressed) // 2])
    assert text.startswith(prefix)
    assert (len(prefix) > half // 2, problem) == (True, "payload is cut off")


def test_fuzzed_records_do_not_raise():
    assert text_of(make_response_record(b"a &#" + b"9" * 5000 + b"; b")) == "a \ufffd b"
    rng = random.Random(0)
    charsets = (
        "utf-16",
        "utf-7",
        "idna",
        "hex",
        "undefined",
        "punycode",
        "unicode_escape",
    )
    headers = [
        "Content-Encoding: gzip",
        "Content-Encoding: deflate",
        "Transfer-Encoding: chunked",
    ]
    headers += [f"Content-Type: text/html; charset={name}" for name in charsets] + [
        "x",
        ":",
    ]
    fragments = [
        PAGE.encode(),
        gzip.compress(PAGE.encode()),
        b"&#xD800;",
        b"&#" + b"1" * 4400,
    ]
    fragments += [
        b"<![",
        b"<a href=",
        b"+2AA-",
        b"5\r\n",
        b"F" * 50 + b"\n",
        b"\xff",
        b"\r\n\r\n",
    ]
    for _ in range(4000):
        body = b"".join(rng.choices(fragments, k=rng.randint(0, 4)))
        record = bytearray(
            make_response_record(body, "\r\n".join(rng.sample(headers, 2)))
        )
        for _ in range(rng.randint(0, 3)):
            record[rng.randrange(len(record))] = rng.randrange(256)
        assert len(warc.derive_from_record(bytes(record))) <= 2


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    source = make_response_record(
        PAGE.encode(), "Content-Type: text/html\r\nVary: a,\r\n b\r\nVary: c"
    )
    metadata, conversion = (
        parse_record(row.record) for row in warc.derive_from_record(source)
    )
    for record in (metadata, conversion):
        assert record.fields["warc-refers-to"] == "<urn:test:1>"
        assert record.fields["warc-target-uri"] == "https://example.com/"
        assert matches_digest(record.body, record.fields["warc-block-digest"])
    assert metadata.fields["warc-concurrent-to"] == conversion.fields["warc-record-id"]
    assert conversion.body.decode() == TEXT
    assert json.loads(metadata.body) == {
        "warc_headers": reference_headers(source),
        "block_digest": parse_record(source).fields["warc-block-digest"],
        "http_status": 200,
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Vary", "a, b"],
            ["Vary", "c"],
        ],
        "payload_digest": f"sha256:{hashlib.sha256(PAGE.encode()).hexdigest()}",
        "payload_bytes": len(PAGE.encode()),
        "title": "Café",
        "links": ["/a?b=1&c=2"],
    }


def test_decodes_http_encodings_and_charsets():
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunks = b"".join(
        b"%x\r\n%b\r\n" % (len(c), c) for c in (compressed[:20], compressed[20:], b"")
    )
    headers = "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip"
    assert (
        text_of(
            make_response_record(chunks, f"{headers}\r\nTransfer-Encoding: chunked")
        )
        == TEXT
    )
    assert (
        text_of(
            make_response_record(
                PAGE.encode(), "Content-Type: text/html; charset=unheard-of"
            )
        )
        == TEXT
    )
    assert (
        text_of(make_response_record(b"<p>\n", "Content-Type: text/plain")) == "<p>\n"
    )
    assert text_of(make_response_record(b"")) == ""
    assert text_of(
        make_response_record(b"< a " * 100_000 + b"<!--" * 100_000)
    ) == " ".join(["< a"] * 100_000)
    assert text_of(make_response_record(b"seen" + b"<a " * 100_000)) == "seen"


def test_reports_corruption_per_row(spark):
    valid_record = make_response_record(b"hello")
    sources = [
        None,
        valid_record[:-10],
        valid_record.replace(b"hello", b"jello"),
        make_response_record(b"no gzip", "Content-Encoding: gzip"),
        make_response_record(b"\xff\xd8", "Content-Type: image/jpeg"),
        make_response_record(b"", kind="request"),
        valid_record,
        valid_record,
    ]
    input_df = with_clashing_columns(
        create_small_df(spark, zip(sources), "record binary")
    )
    results = records(warc.derive_records(input_df))
    assert columns(results, "record_type", "problem") == [
        (None, "headers do not end"),
        (None, "record is cut off"),
        ("metadata", "block digest does not match"),
        ("conversion", "block digest does not match"),
        ("metadata", "payload is not readable as gzip"),
        ("metadata", None),
        *[("metadata", None), ("conversion", None)] * 2,
    ]
    assert results[-2:] == results[-4:-2]
    assert warc.derive_records(input_df.limit(0)).collect() == []


def test_archives_round_trip_byte_for_byte(spark, tmp_path):
    sources = [
        make_response_record(bytes(range(256)) * 4000),
        make_response_record(make_response_record(b"nested")),
        make_response_record(b""),
    ]
    input_df = create_small_df(
        spark, zip([*sources, None]), "record binary"
    ).repartition(2)
    for compression in ("gzip", "none"):
        warc.write_warc(input_df, str(tmp_path / compression), compression)
        results = records(warc.read_warc(spark, str(tmp_path / compression)))
        assert sorted(column(results, "record")) == sorted(sources)


def test_reader_continues_after_corrupt_record_and_marks_truncation_with_null(
    spark, tmp_path
):
    valid_record = make_response_record(b"hello")
    malformed_record = b"WARC/1.1\r\nContent-Length: x\r\n\r\n"
    members = [
        gzip.compress(record)
        for record in (
            valid_record,
            malformed_record + b"junk\n",
            valid_record,
            valid_record,
        )
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-60])
    results = records(warc.read_warc(spark, str(tmp_path)), "number")
    assert column(results, "record") == [
        valid_record,
        malformed_record,
        valid_record,
        None,
    ]
