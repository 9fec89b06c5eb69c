"""Streaming jobs that maintain bars and their features. Late data is never dropped."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import utc_year
from wickline.operators import history
from wickline.operators.bars import (
    BAR_KEY,
    REVISION_ORDER,
    compact_revisions,
    aggregate_ohlcv_bars,
)
from wickline.operators.features import LOG_SERIES
from wickline.operators.restatements import find_restated_bars
from wickline.sources import files
from wickline.sources.feature_store import FeatureStore
from wickline.sources.published import Log, get_latest_versions
from wickline.sources.schemas import parse_column_types
from wickline.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

FETCHED_BARS_SCHEMA = """
    symbol string, ts timestamp, high double, low double, open double, close double, volume double,
    quote_volume double, fetched_at timestamp, payload_id bigint, bar_no int"""


def read_fetch_log(spark: SparkSession, output: str) -> DataFrame:
    """Read every bar from every payload that ``ingest_stream`` logged, partitioned by UTC year."""
    return spark.read.schema(f"{FETCHED_BARS_SCHEMA}, year int").parquet(
        f"{output}/bars"
    )


def read_fetched_bars(
    spark: SparkSession,
    output: str,
    years: Sequence[int] | None = None,
    known_at: datetime | None = None,
) -> DataFrame:
    """Read the latest version of each bar that ``ingest_stream`` has logged.

    ``years`` prunes the scan to those partitions. ``known_at`` gives a point-in-time view, so that
    a backtest sees no later revisions.
    """
    log_df = read_fetch_log(spark, output)
    if years is not None:
        log_df = log_df.filter(F.col("year").isin(list(years)))
    if known_at is not None:
        log_df = log_df.filter(F.col("fetched_at") <= known_at)
    return history.get_latest_bars(log_df)


def restatements(spark: SparkSession, ingested: str) -> DataFrame:
    """List the bars in an ingest stream's output whose values changed between fetches."""
    return find_restated_bars(read_fetch_log(spark, ingested))


def open_feature_store(spark: SparkSession, output: str) -> FeatureStore:
    """Open the feature store maintained by ``feature_stream``."""
    return FeatureStore(spark, f"{output}/features")


def read_traded_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the current daily bars maintained by ``trade_stream``."""
    return get_latest_versions(Log(spark, f"{output}/bars").scan(), BAR_KEY)


def ingest_stream(
    spark: SparkSession, payloads: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends the bars from incoming history payloads to the fetch log.

    Every fetched bar is written exactly once to Spark's file sink, with no streaming state and no
    reads of existing data. ``read_fetched_bars`` deduplicates on read, keeping the latest fetch.
    """
    payloads_df = pace.read(spark, payloads, "history_payloads")
    if files.is_file(spark, payloads):
        # One well-compressed file would be parsed by one task, however much text it holds.
        payloads_df = payloads_df.repartition(
            spark.sparkContext.defaultParallelism, "payload_id"
        )
    bars = history.flatten_history(payloads_df).dropna(subset="ts")
    output_df = bars.select(
        *parse_column_types(FETCHED_BARS_SCHEMA), utc_year(F.col("ts")).alias("year")
    )
    writer = output_df.writeStream.partitionBy("year").trigger(**pace.trigger)
    return writer.start(
        f"{output}/bars", "parquet", checkpointLocation=f"{output}/progress"
    )


def feature_stream(
    spark: SparkSession, bars: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the feature table as new, late and revised bars arrive."""
    feature_store = open_feature_store(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        feature_store.refresh(compact_revisions(batch_df), LOG_SERIES, REVISION_ORDER)

    return start(
        pace.read(spark, bars, "price_bars"), process_batch, f"{output}/progress", pace
    )


def trade_stream(
    spark: SparkSession, trades: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that aggregates trades into daily bars, handling late and duplicate trades."""
    bar_log = Log(spark, f"{output}/bars")

    def process_batch(updated_bars: DataFrame, _: int) -> None:
        bar_log.append(updated_bars)

    daily_bars = aggregate_ohlcv_bars(pace.read(spark, trades, "trade_ticks"))
    return start(daily_bars, process_batch, f"{output}/progress", pace)
