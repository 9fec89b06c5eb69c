"""Directory listing, DataFrame writes and small JSON records on any Hadoop file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wickline.session import configured

# The JVM does not JIT-compile methods over 8000 bytes, and codegen for a wide feature row exceeds
# that. This limit makes Spark split such a stage into methods small enough to compile.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}
# On a local disk Hadoop writes a checksum file next to each file, which doubles the cost of writing
# a small file. Other file systems manage their own checksums and are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` matching a glob; empty if ``folder`` does not exist."""
    fs, glob_path = locate(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def find_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sort order, or None if nothing matches."""
    fs, glob_path = locate(spark, pattern)
    matches = fs.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def write_rows(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options: Any
) -> None:
    """Write ``rows`` to ``folder``, which must not exist yet unless ``mode`` is append."""
    if file_format == "parquet":
        # Prices and features have high cardinality, so Parquet would build a dictionary for them
        # only to discard it.
        double_cols = (name for name, dtype in rows.dtypes if dtype == "double")
        options |= {
            f"parquet.enable.dictionary#{name}": "false" for name in double_cols
        }
    with configured(rows.sparkSession, CODEGEN_SETTINGS):
        rows.write.save(folder, file_format, **options)


def read_record(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically create a JSON file, failing if it already exists."""
    fs, target = locate(spark, path)
    if fs.exists(target) or not fs.rename(
        _write_temp_record(spark, path, record), target
    ):
        raise FileExistsError(f"another writer created {path} first")


def update_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically overwrite a JSON file."""
    fs, target = locate(spark, path)
    hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(_write_temp_record(spark, path, record), target, rename_options)


def replace_directory(
    spark: SparkSession, finished: str, path: str, archive: str
) -> None:
    """Move the ``finished`` directory to ``path``, first moving any existing one to ``archive``.

    If the new directory cannot be moved into place, the old one is restored.
    """
    if path_existed := exists(spark, path):
        _move(spark, path, archive)
    try:
        _move(spark, finished, path)
    finally:
        if path_existed and not exists(spark, path):
            _move(spark, archive, path)


def _move(spark: SparkSession, source: str, path: str) -> None:
    fs, target = locate(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(locate(spark, source)[1], target):
        raise OSError(f"cannot move {source} to {path}")


def _write_temp_record(spark: SparkSession, path: str, record: dict) -> Any:
    fs, temp_path = locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    return temp_path
