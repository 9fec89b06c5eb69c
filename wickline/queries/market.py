"""Queries for exchange listings, ticker snapshots and the daily market report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.text import snapshot_key
from wickline.operators import listings, responses, snapshots
from wickline.operators.snapshots import PAIR_DAY_KEY
from wickline.plans import market as jobs
from wickline.sources.scratch import create_scratch_dir
from wickline.sources.snapshot_store import from_documents
from wickline.sources.tables import load, table_path


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ticker_snapshots")


def flatten_exchange_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each poll's listing into one row per pair, with its position and trading status."""
    return listings.flatten_exchange_symbols(load(spark, data_dir, "exchange_listings"))


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs open for trading in each poll."""
    return listings.get_active_symbols(flatten_exchange_symbols(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed pairs by poll and trading status, with overall and active totals."""
    return listings.count_pairs_by_status(flatten_exchange_symbols(spark, data_dir))


def snapshot_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble and store each poll's snapshots, and return a summary of the stored documents."""
    store = jobs.crawl_snapshots(
        spark,
        table_path(data_dir, "exchange_listings"),
        table_path(data_dir, "market_responses"),
        create_scratch_dir(spark, "polls"),
    )
    return responses.summarize_snapshots(store.snapshots())


def poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed pairs, active pairs, and successful and failed snapshots per poll."""
    pairs = flatten_exchange_symbols(spark, data_dir)
    final_responses = responses.pivot_final_responses(
        load(spark, data_dir, "market_responses")
    )
    attempts = responses.assemble_snapshots(
        final_responses, listings.get_active_symbols(pairs)
    )
    polls = load(spark, data_dir, "exchange_listings")
    return responses.build_poll_summary(
        polls, pairs, responses.filter_complete_snapshots(attempts)
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots as JSON partitioned by date and pair, then read back the ticker fields."""
    snapshots_path = table_path(data_dir, "ticker_snapshots")
    documents = jobs.store_snapshots(
        spark, snapshots_path, create_scratch_dir(spark, "snapshots")
    ).read()
    ticker_cols = snapshots.ticker_columns()
    parsed = from_documents(documents).withColumns(ticker_cols)
    return parsed.select("snapshot_id", *PAIR_DAY_KEY, "ts", *ticker_cols)


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the object keys for a one-file-per-snapshot store and count snapshots per key."""
    quotes = snapshots.extract_quotes(_load_snapshots(spark, data_dir))
    object_key = snapshot_key(F.col("symbol"), F.col("ts")).alias("object_key")
    return quotes.groupBy(object_key, *PAIR_DAY_KEY).agg(
        F.count_distinct("snapshot_id").alias("snapshots")
    )


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bid and ask levels in each snapshot."""
    depth_cols = snapshots.book_depth_columns()
    with_depth = _load_snapshots(spark, data_dir).withColumns(depth_cols)
    return with_depth.select("snapshot_id", "symbol", "ts", *depth_cols).distinct()


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per day."""
    return snapshots.daily_record_counts(_load_snapshots(spark, data_dir))


def daily_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that have snapshots on each day."""
    return snapshots.daily_symbols(_load_snapshots(spark, data_dir))


def daily_symbol_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct pair counts, to monitor crawl coverage."""
    return snapshots.daily_symbol_estimates(_load_snapshots(spark, data_dir))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest snapshots per pair and day."""
    latest = snapshots.get_latest_quotes(
        snapshots.extract_price_quotes(_load_snapshots(spark, data_dir)), 10
    )
    return latest.select(*PAIR_DAY_KEY, "recency", "snapshot_id", "ts", "price_text")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change between the two latest snapshots per pair and day."""
    return snapshots.price_change(
        snapshots.extract_price_quotes(_load_snapshots(spark, data_dir))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pairs by latest absolute percentage price change."""
    return snapshots.top_movers(price_change(spark, data_dir))


def watchlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price change per watchlist pair and day."""
    watchlist = load(spark, data_dir, "watched_pairs")
    quotes = snapshots.extract_price_quotes(_load_snapshots(spark, data_dir))
    changes = snapshots.price_change(snapshots.filter_watched_pairs(quotes, watchlist))
    return snapshots.with_change_labels(changes).drop("ts", "change")


def latest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour volumes and trade count from the latest snapshot per pair and day."""
    return snapshots.latest_volume(_load_snapshots(spark, data_dir))


def market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report for each day."""
    return jobs.report_market(
        spark,
        table_path(data_dir, "ticker_snapshots"),
        table_path(data_dir, "watched_pairs"),
    )
