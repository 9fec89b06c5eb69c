"""Queries that ingest API responses, bar files and trade ticks into bar tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import bars, history, listings
from wickline.operators.bars import BAR_KEY
from wickline.plans import ingest as jobs
from wickline.plans.features import read_bar_files
from wickline.plans.publication import publish_crawls
from wickline.sources.bar_files import EXCHANGE_FIELDS, from_exchange_format
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS
from wickline.sources.scratch import create_scratch_dir
from wickline.sources.tables import load, repartition_small_scan, table_path

logger = logging.getLogger(__name__)


def ingest_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each crawl's bar file and return the bars read back from those files."""
    store = jobs.ingest_history(
        spark,
        table_path(data_dir, "coin_listings"),
        table_path(data_dir, "history_payloads"),
        create_scratch_dir(spark, "crawls"),
    )
    return from_exchange_format(store.bars()).select(
        "run_id", *EXCHANGE_FIELDS.values()
    )


def publish_crawls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest crawl's bars and features, and return the change counts per crawl."""
    input_paths = (
        table_path(data_dir, name) for name in ("coin_listings", "history_payloads")
    )
    return publish_crawls(spark, *input_paths, create_scratch_dir(spark, "published"))


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the deduplicated history responses into one typed row per bar."""
    payloads = repartition_small_scan(
        load(spark, data_dir, "history_payloads"), "payload_id"
    )
    bars_df = history.flatten_history(payloads.distinct())
    return bars_df.select(
        "payload_id",
        "bar_no",
        "run_id",
        "symbol",
        "epoch_s",
        "ts",
        *BAR_NUMERIC_COLUMNS,
    )


def flatten_coin_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's coins ranked by market cap, and log the number of empty crawls."""
    crawls = load(spark, data_dir, "coin_listings")
    if empty_crawl_count := listings.find_crawls_without_coins(crawls).count():
        logger.warning("%d crawls list no coins", empty_crawl_count)
    return listings.flatten_coin_listing(crawls).drop("shown_symbol")


def crawls_without_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawls whose listing contains no coins, with the reason."""
    return listings.find_crawls_without_coins(load(spark, data_dir, "coin_listings"))


def top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's top ten coins by market cap, with display names and symbols."""
    return listings.get_top_coins(load(spark, data_dir, "coin_listings"))


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history fetch status and bar count for every listed coin."""
    return history.build_ingest_status(
        load(spark, data_dir, "coin_listings"),
        load(spark, data_dir, "history_payloads"),
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin, success, failure and bar counts for each crawl."""
    crawls = load(spark, data_dir, "coin_listings")
    return history.build_ingest_summary(crawls, ingest_status(spark, data_dir)).drop(
        "collected_at"
    )


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pipe-separated lines into typed bars, keeping rows with malformed values."""
    return read_bar_files(spark, table_path(data_dir, "bar_lines")).select(
        *BAR_KEY, *BAR_NUMERIC_COLUMNS
    )


def write_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bar log in the exchange format and return the exported rows."""
    bars_path = table_path(data_dir, "price_bars")
    return from_exchange_format(
        jobs.export_bars(spark, bars_path, create_scratch_dir(spark, "export")).read()
    )


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the bar log, bar files and history responses, keeping duplicates."""
    return bars.union_bars(
        bars.nullify_nonfinite(load(spark, data_dir, "price_bars")),
        read_bars_csv(spark, data_dir),
        flatten_history(spark, data_dir),
    )


def bars_for_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the bar log to coins that appear in a market-cap listing."""
    bars_df = bars.nullify_nonfinite(load(spark, data_dir, "price_bars")).drop(
        "fetched_at"
    )
    return bars.filter_bars_to_universe(bars_df, load(spark, data_dir, "coin_listings"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per symbol, the data quality issues that cause null or distorted features."""
    return bars.build_quality_report(load(spark, data_dir, "price_bars"))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history requests needed to backfill each symbol's missing days."""
    bars_path = table_path(data_dir, "price_bars")
    return jobs.plan_backfill(
        spark, bars_path, create_scratch_dir(spark, "backfill")
    ).read()


def compact_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar log to the latest version of each bar and return the resulting table."""
    bars_path = table_path(data_dir, "price_bars")
    return jobs.compact_bars(spark, bars_path, create_scratch_dir(spark, "bars"))


def upsert_fetched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar log, upsert the fetched history and return the merged table."""
    output_dir = create_scratch_dir(spark, "bars")
    jobs.compact_bars(spark, table_path(data_dir, "price_bars"), output_dir)
    return jobs.merge_fetched_bars(
        spark, table_path(data_dir, "history_payloads"), output_dir
    )


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade ticks into daily OHLCV bars."""
    return bars.aggregate_ohlcv_bars(load(spark, data_dir, "trade_ticks"))
