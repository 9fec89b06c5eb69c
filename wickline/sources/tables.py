"""Batch and streaming readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.sources import files
from wickline.sources.schemas import TABLE_SCHEMAS

TARGET_TASK_BYTES = 32 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Check the suffix to distinguish a Parquet table from a directory of other files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory with the schema of the named table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive parsing.

    A well-compressed file can be a single row group, and so a single task, however much text it
    holds. Inputs with at least one file per core, or more partitions than cores, are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *keys)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files by total size, to a multiple of the core count.

    Spark assumes an open cost of several megabytes per file, so it would otherwise launch a task
    for every few files.
    """
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        parallelism * (size_bytes // (parallelism * TARGET_TASK_BYTES) + 1)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid launching any tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)
