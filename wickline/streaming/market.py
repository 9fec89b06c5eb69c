"""Streams that assemble ticker snapshots, rank daily movers and maintain the market report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import utc_date
from wickline.operators import responses as assembly
from wickline.operators import snapshots as figures
from wickline.operators.joins import build_key_filter
from wickline.operators.listings import get_active_symbols, flatten_exchange_symbols
from wickline.plans.market import store_polls
from wickline.sources.published import WRITE_ID, Log, get_latest_versions
from wickline.sources.scratch import materialize
from wickline.sources.snapshot_store import PollStore, open_attempt_log
from wickline.sources.tables import read_table
from wickline.streaming.runner import AVAILABLE_NOW, TriggerConfig, arrivals, start


def read_mover_leaderboard(spark: SparkSession, output: str) -> DataFrame:
    """Read each day's latest leaderboard, as written by ``mover_stream``."""
    return get_latest_versions(
        Log(spark, f"{output}/board").scan(), ["snapshot_date", "mover_rank"]
    )


def read_daily_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read and flatten the market report, which ``market_stream`` stores as one row per day."""
    daily_reports_df = get_latest_versions(
        Log(spark, f"{output}/report").scan(), ["snapshot_date"]
    )
    return daily_reports_df.select(F.inline("lines"))


def market_stream(
    spark: SparkSession,
    listings: str,
    responses: str,
    watched: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store snapshots and update the daily report as listings and responses arrive in any order.

    Each poll with new data is reassembled into the same store the batch job uses. The report is
    recomputed for every date on which any of these polls has ever received a response.
    """
    listing_log = Log(spark, f"{output}/listings")
    response_log = Log(spark, f"{output}/answers")
    store = PollStore(spark, output)
    report_log = Log(spark, f"{output}/report")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        listing_log.append(arrivals(batch_df, "exchange_listings"))
        response_log.append(arrivals(batch_df, "market_responses"))

        poll_ids_df = materialize(batch_df.select("poll_id").distinct(), "polls")
        poll_filter = build_key_filter(poll_ids_df, "poll_id")

        def read_affected_polls(log: Log) -> DataFrame:
            return (
                log.scan().filter(poll_filter).join(poll_ids_df, "poll_id", "left_semi")
            )

        responses_df = read_affected_polls(response_log)
        store_polls(
            store,
            get_latest_versions(read_affected_polls(listing_log), ["poll_id"]),
            responses_df,
        )

        dates_df = responses_df.select(
            utc_date(F.col("fetched_at")).alias("snapshot_date")
        ).distinct()
        snapshots_df = store.snapshots([day for (day,) in dates_df.collect()])
        report_df = figures.build_market_report(
            snapshots_df, read_table(spark, watched, "watched_pairs")
        )
        daily_reports_df = report_df.groupBy("snapshot_date").agg(
            F.collect_list(F.struct("*")).alias("lines")
        )
        report_log.append(dates_df.join(daily_reports_df, "snapshot_date", "left"))

    stream_df = pace.read_together(
        spark, exchange_listings=listings, market_responses=responses
    )
    return start(stream_df, process_batch, f"{output}/progress", pace)


def snapshot_stream(
    spark: SparkSession,
    listings: str,
    responses: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Assemble snapshots from responses that arrive separately, late or as retries.

    The streaming state holds each pair's latest responses. A pair is rewritten whenever one of
    them arrives, so a newer failed attempt retracts its snapshot. A poll's listing must arrive
    before its responses; ``market_stream`` accepts them in any order.
    """
    attempt_log = open_attempt_log(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        responses_df = materialize(batch_df, "answers")
        listings_df = read_table(batch_df.sparkSession, listings, "exchange_listings")
        poll_ids_df = responses_df.select("poll_id").distinct()
        poll_listings_df = listings_df.filter(
            build_key_filter(poll_ids_df, "poll_id")
        ).join(poll_ids_df, "poll_id")
        active_symbols_df = get_active_symbols(
            flatten_exchange_symbols(poll_listings_df)
        )
        attempt_log.append(assembly.assemble_snapshots(responses_df, active_symbols_df))

    latest_responses_df = assembly.pivot_final_responses(
        pace.read(spark, responses, "market_responses")
    )
    return start(latest_responses_df, process_batch, f"{output}/progress", pace)


def mover_stream(
    spark: SparkSession,
    snapshots: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the daily leaderboard of the top ten movers as snapshots arrive.

    Each micro-batch stores only its two latest quotes per pair and date, and only the affected
    date partitions are read and re-ranked.
    """
    quote_log = Log(spark, f"{output}/quotes", partition_by=["snapshot_date"])
    leaderboard_log = Log(spark, f"{output}/board")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_quotes_df = figures.get_latest_quotes(
            figures.extract_price_quotes(batch_df), 2
        ).drop("recency")
        dates_df = (
            quote_log.added_by(quote_log.append(latest_quotes_df))
            .select("snapshot_date")
            .distinct()
        )
        stored_quotes_df = quote_log.scan(
            snapshot_date=[day for (day,) in dates_df.collect()]
        )
        leaderboard_log.append(
            figures.top_movers(figures.price_change(stored_quotes_df.drop(WRITE_ID)))
        )

    stream_df = pace.read(spark, snapshots, "ticker_snapshots")
    return start(stream_df, process_batch, f"{output}/progress", pace)
