"""Jobs that store ticker snapshots and report on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import SECONDS_PER_DAY
from wickline.operators import responses as assembly
from wickline.operators.joins import build_key_filter
from wickline.operators.listings import get_active_symbols, flatten_exchange_symbols
from wickline.operators.snapshots import (
    build_market_report,
    get_latest_quotes,
    extract_quotes,
)
from wickline.sources import files, snapshot_store
from wickline.sources.published import Table
from wickline.sources.scratch import materialize
from wickline.sources.snapshot_store import PollStore
from wickline.sources.tables import is_parquet, read_table


def crawl_snapshots(
    spark: SparkSession, listings: str, responses: str, output: str
) -> PollStore:
    """Combine each active pair's three API responses into snapshots, partitioned by date and pair.

    A pair is dropped if any of its requests failed. Reprocessing a poll overwrites its snapshots
    if they changed and is a no-op otherwise. The reports count each poll's listed, active,
    successful and failed pairs.
    """
    store = PollStore(spark, output)
    listings_df = read_table(spark, listings, "exchange_listings")
    store_polls(store, listings_df, read_table(spark, responses, "market_responses"))
    return store


def store_polls(store: PollStore, listings: DataFrame, responses: DataFrame) -> None:
    """Assemble the listed polls from all their responses and upsert the new or changed polls."""
    pairs = flatten_exchange_symbols(listings)
    final_responses = assembly.pivot_final_responses(responses)
    attempts = materialize(
        assembly.assemble_snapshots(final_responses, get_active_symbols(pairs)),
        "attempts",
    )
    snapshots = assembly.filter_complete_snapshots(attempts)

    digest = F.bit_xor(F.xxhash64(F.to_json(F.struct("*")), "ts")).alias("digest")
    reports = assembly.build_poll_summary(listings, pairs, snapshots)
    reports = reports.join(snapshots.groupBy("poll_id").agg(digest), "poll_id", "left")
    if store.ledger.head():
        existing_reports = (
            store.reports()
            .filter(build_key_filter(listings, "poll_id"))
            .select(reports.columns)
        )
        reports = materialize(reports.subtract(existing_reports), "polls")
        if reports.isEmpty():
            return
        snapshots = snapshots.join(reports, "poll_id", "left_semi")
    store.replace(reports, snapshots)


def store_snapshots(spark: SparkSession, snapshots: str, output: str) -> Table:
    """Overwrite a JSON table, partitioned by date and pair, with the deduplicated snapshots."""
    snapshots_df = read_table(spark, snapshots, "ticker_snapshots").filter(
        F.col("symbol") != ""
    )
    table = snapshot_store.open_snapshot_table(spark, output)
    table.replace(snapshot_store.to_documents(snapshots_df.distinct()))
    return table


def read_snapshots(
    spark: SparkSession, path: str, day: date | None = None, pair: str | None = None
) -> DataFrame:
    """Read snapshots, optionally filtered by UTC day and pair, pruning other files or row groups.

    ``path`` is a ``.parquet`` table, the output of either job above or of a stream that assembles
    or collects snapshots, or a directory with one document per file. Any other layout raises an
    error. A day or pair without snapshots returns an empty DataFrame.
    """
    if is_parquet(path):
        return _filter_by_day_and_pair(
            read_table(spark, path, "ticker_snapshots"), day, pair
        )

    poll_store = PollStore(spark, path)
    table = snapshot_store.open_snapshot_table(spark, path)
    if poll_store.ledger.head():
        return poll_store.snapshots(None if day is None else [day], pair)
    if table.head():
        return snapshot_store.read_snapshot_table(table, day, pair)
    if snapshot_store.open_attempt_log(spark, path).head():
        return _filter_by_day_and_pair(
            snapshot_store.read_assembled_snapshots(spark, path), day, pair
        )
    if files.exists(spark, f"{path}/{snapshot_store.COLLECTED_DIR}"):
        date_col = F.col("snapshot_date")
        date_filter = (
            date_col.isNotNull()
            if day is None
            else date_col == F.lit(day.isoformat()).cast("date")
        )
        collected_df = snapshot_store.read_collected_documents(spark, path).filter(
            date_filter
        )
        return _filter_by_day_and_pair(
            collected_df.drop("file", "snapshot_date"), None, pair
        )
    return _filter_by_day_and_pair(
        snapshot_store.read_snapshot_files(spark, path, day, pair), None, pair
    )


def recent_quotes(
    spark: SparkSession,
    snapshots: str,
    day: date | None = None,
    pair: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the raw price, volumes and trade count of each pair's latest snapshots for a day."""
    return get_latest_quotes(
        extract_quotes(read_snapshots(spark, snapshots, day, pair)), count
    )


def report_market(
    spark: SparkSession, snapshots: str, watched: str, day: date | None = None
) -> DataFrame:
    """Build the daily report: record count, top five movers, and watchlist change and volume."""
    watchlist = read_table(spark, watched, "watched_pairs")
    return build_market_report(read_snapshots(spark, snapshots, day), watchlist)


def _filter_by_day_and_pair(
    df: DataFrame, day: date | None, pair: str | None
) -> DataFrame:
    if pair is not None:
        df = df.filter(F.col("symbol") == pair)
    if day is None:
        return df
    start_epoch_s = (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
    start_ts, end_ts = (
        F.timestamp_seconds(F.lit(s))
        for s in (start_epoch_s, start_epoch_s + SECONDS_PER_DAY)
    )
    return df.filter((F.col("ts") >= start_ts) & (F.col("ts") < end_ts))
