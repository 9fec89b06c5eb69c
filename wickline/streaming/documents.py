"""Compact snapshots that a collector writes one per file, as ``<date>/<pair>/<time>.json``.

A report on such a directory opens one file per snapshot on every run. This stream reads each file
once and appends it to date-partitioned Parquet, so reports can prune partitions and columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import period_start, utc_date
from wickline.sources.snapshot_store import (
    COLLECTED_DIR,
    read_collected_documents,
    load_documents,
)
from wickline.streaming.runner import AVAILABLE_NOW, TriggerConfig

# Co-locate a pair's snapshots within each window while still spreading a busy pair across tasks.
GROUPING_WINDOW_SECONDS = 3600


def gathering_stream(
    spark: SparkSession,
    documents: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest single-snapshot JSON files into date-partitioned Parquet, exactly once.

    Snapshots are partitioned by the UTC date of their timestamp, regardless of source directory.
    The output is valid input for any job that reads snapshots. Input files must be written
    atomically because they are never reread.
    """
    reader = spark.readStream
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    snapshots_df = load_documents(reader, documents).withColumn(
        "snapshot_date", utc_date(F.col("ts"))
    )
    repartitioned_df = snapshots_df.repartition(
        "symbol", period_start(F.col("ts"), GROUPING_WINDOW_SECONDS)
    )
    writer = repartitioned_df.writeStream.partitionBy("snapshot_date").trigger(
        **pace.trigger
    )
    return writer.start(
        f"{output}/{COLLECTED_DIR}", "parquet", checkpointLocation=f"{output}/progress"
    )


def unreadable_documents(spark: SparkSession, gathered: str) -> DataFrame:
    """List the files from which ``gathering_stream`` could not parse a timestamped snapshot.

    Zero-byte files are not included because Spark does not scan them.
    """
    return (
        read_collected_documents(spark, gathered)
        .filter(F.isnull("snapshot_date"))
        .select("file")
    )
