"""Jobs that ingest, export, backfill, compact and upsert price bars."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import backfill, history
from wickline.operators.bars import (
    BAR_KEY,
    REVISION_ORDER,
    compact_revisions,
    compute_merge_actions,
)
from wickline.operators.joins import Lookup
from wickline.operators.newest import get_latest_rows
from wickline.settings import SHUFFLE_PARTITIONS
from wickline.sources.bar_files import PIPE_SEPARATED, to_exchange_format
from wickline.sources.crawl_store import CrawlStore
from wickline.sources.published import WRITE_ID, Log, Table, get_latest_versions
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS
from wickline.sources.scratch import materialize
from wickline.sources.tables import read_table, repartition_small_scan

logger = logging.getLogger(__name__)

# A crawl of up to this many coins is written to one file; larger crawls are split across tasks.
COINS_PER_FILE = 100
STORED_BAR_COLUMNS = (*BAR_KEY, *BAR_NUMERIC_COLUMNS, "fetched_at")


def ingest_history(
    spark: SparkSession, listings: str, payloads: str, output: str
) -> CrawlStore:
    """Convert each crawl's coin listing and history payloads into a pipe-separated bar file.

    A crawl without coins is rejected: it produces no bars and is reported as not completed.
    Reprocessing a crawl overwrites its output only if it changed, and does not affect other crawls.
    """
    store = CrawlStore(spark, output)
    listings_df = read_table(spark, listings, "coin_listings")
    raw_df = repartition_small_scan(
        read_table(spark, payloads, "history_payloads"), "run_id", "symbol"
    )
    parsed_df = materialize(
        history.parse_crawl_payloads(listings_df, raw_df), "answers"
    )

    digest = F.bit_xor(F.xxhash64("coin_rank", "symbol", "body_hash")).alias("digest")
    reports_df = history.build_ingest_summary(listings_df, parsed_df)
    reports_df = reports_df.join(
        parsed_df.groupBy("run_id").agg(digest), "run_id", "left"
    )
    if store.ledger.head():
        reports_df = materialize(
            reports_df.subtract(store.reports().select(reports_df.columns)), "crawls"
        )
        if reports_df.isEmpty():
            return store
        parsed_df = parsed_df.join(reports_df, "run_id", "left_semi")

    # Repartition the payloads before flattening them to avoid shuffling the far more numerous bars.
    file_index = F.floor((F.col("coin_rank") - 1) / COINS_PER_FILE)
    partitioned_df = parsed_df.repartition(
        SHUFFLE_PARTITIONS.get(spark), "run_id", file_index
    )
    bars_df = history.flatten_elements(
        partitioned_df.sortWithinPartitions("run_id", "coin_rank")
    )
    store.replace(
        reports_df,
        history.coin_status(parsed_df),
        to_exchange_format(bars_df, "run_id"),
    )
    return store


def export_bars(spark: SparkSession, bars: str, output: str) -> Table:
    """Export the full bar log in the nine-field exchange format, replacing the previous export."""
    export_table = Table(spark, output, PIPE_SEPARATED)
    now = datetime.now(UTC)
    export_df = to_exchange_format(read_table(spark, bars, "price_bars"))
    commit = export_table.replace(
        export_df, date=now.date().isoformat(), collected_at=now.isoformat()
    )
    logger.info("exported %d bars", commit.rows_written)
    return export_table


def plan_backfill(
    spark: SparkSession,
    bars: str,
    output: str,
    request_days: int = backfill.MAX_REQUEST_DAYS,
) -> Table:
    """Rebuild the table of history requests needed to backfill gaps in the bar log.

    Only the latest version of each bar is considered, so a day whose price was nulled by a
    revision is requested again.
    """
    log_df = read_table(spark, bars, "price_bars").select(
        *BAR_KEY, "close", *REVISION_ORDER
    )
    gaps_df = backfill.find_history_gaps(compact_revisions(log_df))
    table = Table(spark, output)
    commit = table.replace(backfill.plan_backfill_requests(gaps_df, request_days))
    logger.info("%d requests would fill the history", commit.rows_written)
    return table


def read_current_bars(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest bar per symbol and timestamp stored by ``compact_bars`` and later merges."""
    return get_latest_versions(Log(spark, table).scan(), BAR_KEY).drop("action")


def compact_bars(spark: SparkSession, bars: str, output: str) -> DataFrame:
    """Overwrite the table of current bars with the latest version of each bar in the log."""
    target_log = Log(spark, output)
    latest_df = compact_revisions(read_table(spark, bars, "price_bars"))
    output_df = latest_df.select(
        *BAR_KEY, "bar_id", *BAR_NUMERIC_COLUMNS, "fetched_at", "versions"
    )
    return target_log.added_by(target_log.append(output_df, afresh=True))


def merge_fetched_bars(spark: SparkSession, payloads: str, table: str) -> DataFrame:
    """Upsert fetched history into the table of current bars, writing only the bars that change.

    Returns the merged table with each bar's ``action``: insert, update or keep. Upserted bars do
    not come from the bar log, so their ``bar_id`` and ``versions`` are NULL.
    """
    target_log = Log(spark, table)
    payloads_df = repartition_small_scan(
        read_table(spark, payloads, "history_payloads"), "payload_id"
    )
    fetched_df = materialize(
        history.get_latest_fetched_bars(payloads_df).select(*STORED_BAR_COLUMNS),
        "fetched",
    )

    # Shuffle only the keys of stored bars at or after each symbol's earliest fetched timestamp.
    min_ts_lookup = Lookup.of(
        fetched_df.groupBy("symbol").agg(F.min("ts").alias("since")), "symbol"
    )
    overlap_df = min_ts_lookup.join(target_log.scan(), "inner", "ts").filter(
        F.col("ts") >= F.col("since")
    )
    existing_df = overlap_df.groupBy(*BAR_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    null_columns = dict.fromkeys(("bar_id", "versions"), F.lit(None).cast("bigint"))
    commit = target_log.append(
        compute_merge_actions(existing_df, fetched_df).withColumns(null_columns)
    )

    merged_df = get_latest_rows(
        target_log.scan().drop(*null_columns), BAR_KEY, [WRITE_ID]
    )
    action = F.when(F.col(WRITE_ID) == commit.generation, F.col("action")).otherwise(
        "keep"
    )
    return merged_df.select(*STORED_BAR_COLUMNS, action.alias("action"))
