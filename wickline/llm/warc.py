"""Read and write WARC files, and derive metadata and text records from their responses.

Each response produces a ``metadata`` record (JSON with its WARC and HTTP headers, digests, title
and links) and a ``conversion`` record (its plain text). Both reference the response in
``WARC-Refers-To``, and the metadata record references the conversion record in
``WARC-Concurrent-To``. Record IDs are derived deterministically from the response, so reruns and
task retries produce identical bytes. Records are processed independently, without a shuffle.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.llm import web_formats as formats
from wickline.llm.web_formats import (
    GZIP_MAGIC,
    MAX_PAYLOAD_BYTES,
    MalformedDataError,
    Message,
)
from wickline.llm.workers import ship_package

_BATCH_BYTES = 8 << 20
_RECORD_END = "\r\n\r\n"


class DerivedRecord(NamedTuple):
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "number": pa.int64(), "record": pa.binary()}
)
_DERIVED_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(DerivedRecord._fields, pa.string()) | {"record": pa.binary()}
)


def derive_records(
    records: DataFrame, max_bytes: int | None = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Return a ``DerivedRecord`` row for each record derived from the binary ``record`` column.

    Non-response records are skipped, and non-text responses produce only metadata. ``problem``
    reports a digest mismatch or an unreadable payload. A null, empty or truncated record produces
    one row with only ``problem`` set. Rows are not deduplicated, other columns are ignored, and an
    empty input produces an empty result.

    Records are read in full regardless of length. If a compressed payload is truncated, is corrupt
    or decompresses to more than ``max_bytes``, the text up to that point is kept and the reason is
    reported in ``problem``. Set ``max_bytes`` to None to disable the limit.
    """
    ship_package(records.sparkSession)

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (
            record.as_py() or b"" for batch in batches for record in batch["record"]
        )
        derived_rows = (
            row for source in sources for row in derive_from_record(source, max_bytes)
        )
        return _batch_rows(derived_rows, _DERIVED_RECORD_SCHEMA)

    return records.select("record").mapInArrow(
        derive_partition, from_arrow_schema(_DERIVED_RECORD_SCHEMA)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file, number, record`` rows.

    Each task holds one archive in memory at a time. If decompression fails partway through a file,
    a null record marks the unreadable remainder.
    """
    ship_package(spark)

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                indexed_records = enumerate(_iter_archive_records(content.as_py()))
                yield from _batch_rows(
                    ((file, *entry) for entry in indexed_records), _RECORD_SCHEMA
                )

    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives_df.mapInArrow(split_archives, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write non-null records to a new directory, one archive per partition."""
    # The text writer passes bytes through unchanged, and lineSep restores the record terminator.
    unterminated = F.substring("record", 1, F.length("record") - len(_RECORD_END)).cast(
        "string"
    )
    lines_df = records.where(F.isnotnull("record")).select(unterminated.alias("value"))
    lines_df.write.text(output_dir, compression=compression, lineSep=_RECORD_END)


def derive_from_record(
    data: bytes, max_bytes: int | None = MAX_PAYLOAD_BYTES
) -> list[DerivedRecord]:
    try:
        source = formats.parse_record(data)
    except MalformedDataError as error:
        return [DerivedRecord(problem=str(error))]
    if source.fields.get("warc-type") != "response":
        return []

    metadata, text = _extract_metadata_and_text(source, max_bytes)
    blocks = {"metadata": ("application/json", json.dumps(metadata))}
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)
    refers_to = source.fields.get("warc-record-id")
    uri = source.fields.get("warc-target-uri")
    source_digest = metadata["block_digest"]
    problem = metadata.get("problem")
    ids = {
        warc_type: _make_record_id(f"{warc_type} {refers_to} {source_digest}")
        for warc_type in blocks
    }

    derived_records = []
    for warc_type, (content_type, content) in blocks.items():
        block = content.encode(errors="replace")
        block_digest = formats.digest(block)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": source.fields.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": (
                ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        record = formats.format_record(fields, block)
        derived_records.append(
            DerivedRecord(
                warc_type,
                ids[warc_type],
                refers_to,
                uri,
                source_digest,
                block_digest,
                problem,
                record,
            )
        )
    return derived_records


def _extract_metadata_and_text(
    source: Message, max_bytes: int | None
) -> tuple[dict, str | None]:
    """Return a response's metadata and its extracted text, or None if it has no text."""
    expected = source.fields.get("warc-block-digest")
    actual = formats.digest(source.body)
    metadata = {"warc_headers": source.headers, "block_digest": expected or actual}
    if (
        expected
        and expected != actual
        and not formats.matches_digest(source.body, expected)
    ):
        metadata["problem"] = "block digest does not match"
    try:
        response = Message.parse(source.body)
        payload_digest = source.fields.get("warc-payload-digest") or formats.digest(
            response.body
        )
        metadata |= {
            "http_status": formats.http_status(response),
            "http_headers": response.headers,
            "payload_digest": payload_digest,
            "payload_bytes": len(response.body),
        }
        page = formats.read_page(response, max_bytes)
    except MalformedDataError as error:
        return {"problem": str(error)} | metadata, None
    if page is None:
        return metadata, None
    if page.problem:
        metadata.setdefault("problem", page.problem)
    return metadata | {"title": page.title, "links": page.links}, page.text


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _iter_archive_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    is_gzipped = content.startswith(GZIP_MAGIC)
    try:
        yield from formats.split_records(gzip.open(stream) if is_gzipped else stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. Each row's last field must be the record."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[-1] or b"") + 64
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
