"""Object-store-style reads by key, from files in a directory or rows of a Parquet table."""

from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.joins import Lookup
from wickline.session import configured
from wickline.sources.files import escape_glob, locate, write_rows
from wickline.sources.published import LISTING_PARALLELISM_KEY
from wickline.sources.scratch import create_scratch_dir

MAX_PATHS_PER_SCAN = 50_000


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file under ``path``: relative key, size, mtime and UTF-8 ``body``.

    Files are opened only if the query uses the body. Spark does not list empty files.
    """
    return _to_object_rows(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True), path
    )


def fetch_objects(
    keys: DataFrame, path: str, paths_per_scan: int = MAX_PATHS_PER_SCAN
) -> DataFrame:
    """Like ``read_objects``, but open only the files listed in the ``object_key`` column.

    A scan needs an explicit list of paths, so keys are pulled to the driver in bounded batches.
    """
    spark = keys.sparkSession
    scratch_dir = create_scratch_dir(spark, "objects")
    for batch in batched(keys.select("object_key").toLocalIterator(), paths_per_scan):
        escaped_keys = (escape_glob(key) for (key,) in batch)
        with configured(
            spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
        ):
            files_df = spark.read.load(
                [f"{path}/{key}" for key in escaped_keys], "binaryFile"
            )
        write_rows(_to_object_rows(files_df, path), scratch_dir, mode="append")
    schema = "object_key string, size_bytes bigint, modified_at timestamp, body string"
    return spark.read.schema(schema).parquet(scratch_dir)


def fetch_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Join a Parquet scan to distinct ``keys``, reading only the key column of non-matching files.

    Matching file paths are collected to the driver, as they are in Spark's own table listing.
    """
    spark = table.sparkSession
    lookup = Lookup.of(keys, "object_key")
    key_files = table.select("object_key", "_metadata.file_path")
    matched_files = (
        lookup.join(key_files, "left_semi", "object_key").select("file_path").distinct()
    )
    paths = [escape_glob(unquote(path)) for (path,) in matched_files.collect()]
    with configured(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        pruned_df = spark.read.load(paths, "parquet", table.schema)
    return lookup.join(pruned_df, "inner", "object_key")


def _to_object_rows(binary_files: DataFrame, path: str) -> DataFrame:
    fs, hadoop_path = locate(binary_files.sparkSession, path)
    root = fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
    return binary_files.select(
        F.substr("path", F.lit(len(root) + 1)).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )
