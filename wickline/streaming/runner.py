"""Helpers for starting streams whose micro-batches update published tables.

On restart, Spark replays the last uncommitted batch. Every handler in this package is idempotent:
it either appends rows with last-write-wins semantics, or records the batch id with the data it
publishes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.session import configured
from wickline.sources.published import COMMITS_DIR
from wickline.sources.schemas import TABLE_SCHEMAS, parse_column_types
from wickline.sources.scratch import scratch_scope
from wickline.sources.tables import stream_table

POLL_INTERVAL_SECONDS = 1

# Late data is always accepted, so state is never evicted. RocksDB keeps it off the executors' heaps.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    With an ``interval`` such as "1 minute", the stream runs until stopped. Without one, it
    processes all available input and terminates, which suits scheduled runs. ``files_per_batch``
    limits the number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def read(self, spark: SparkSession, path: str, table_name: str) -> DataFrame:
        return stream_table(spark, path, table_name, self.files_per_batch)

    def read_together(self, spark: SparkSession, **paths: str) -> DataFrame:
        """Union several tables into one stream. Use ``arrivals`` to split its batches by table."""
        combined_df, *remaining_dfs = (
            self.read(spark, path, table_name).withColumn("table", F.lit(table_name))
            for table_name, path in paths.items()
        )
        for df in remaining_dfs:
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        return combined_df


AVAILABLE_NOW = TriggerConfig()


class StreamGroup:
    """A group of streaming queries that are awaited and stopped together."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait for all streams, and stop all as soon as one fails."""
        running = self.queries
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_INTERVAL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def arrivals(batch_df: DataFrame, table_name: str) -> DataFrame:
    """Return one table's rows from a ``TriggerConfig.read_together`` micro-batch."""
    return batch_df.filter(F.col("table") == table_name).select(
        *parse_column_types(TABLE_SCHEMAS[table_name])
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and id."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    with configured(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return (
            writer.foreachBatch(process_batch_with_cleanup)
            .trigger(**pace.trigger)
            .start()
        )


def read_commit_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """Stream the ``generation`` of each commit at ``table_path``, which need not exist yet."""
    return spark.readStream.json(
        f"{table_path}/{COMMITS_DIR}/*.json", "generation int", multiLine=True
    )
