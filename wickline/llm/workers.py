"""Python worker utilities: ship this package, broadcast model files and resize Arrow batches."""

import io
import os
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from wickline.sources.files import locate
from wickline.sources.scratch import get_scratch_root

PACKAGE_DIR = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors via the shared scratch directory, once per application."""
    sc = spark.sparkContext
    zip_name = f"{PACKAGE_DIR.name}-{sc.applicationId}.zip"
    if not PACKAGE_DIR.is_dir() or any(
        file.endswith(zip_name) for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(PACKAGE_DIR.parent)), source.read_bytes()
            )
    fs, path = locate(spark, f"{get_scratch_root(spark)}/{zip_name}")
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path)
    sc.addPyFile(fs.makeQualified(path).toString())


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer vocabulary file. Its size is independent of the corpus size.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    ship_package(spark)
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    return spark.sparkContext.broadcast(path.read_bytes())


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches, ending each slice once its cumulative ``text`` length reaches ``size`` bytes."""
    for batch in batches:
        start = slice_bytes = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            slice_bytes += length
            if slice_bytes >= size or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, slice_bytes = end, 0
