"""Daily metrics from ticker snapshots. Duplicate deliveries of a snapshot are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import finite, parse_number, percent_change
from wickline.functions.text import move_direction, non_empty, two_decimals
from wickline.functions.times import from_epoch_millis, utc_date
from wickline.operators.joins import Lookup
from wickline.operators.newest import get_top_rows
from wickline.sources.scratch import materialize

PAIR_DAY_KEY = ("snapshot_date", "symbol")
# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def with_snapshot_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("snapshot_date", utc_date(F.col("ts")))


def ticker_columns() -> dict[str, Column]:
    """Return the main ticker fields of a snapshot, parsed as numbers and timestamps."""
    return {
        "price": parse_number(F.col("ticker_price.price")),
        "last_price": parse_number(F.col("ticker_24hr.last_price")),
        "volume": parse_number(F.col("ticker_24hr.volume")),
        "quote_volume": parse_number(F.col("ticker_24hr.quote_volume")),
        "trade_count": F.col("ticker_24hr.trade_count"),
        "close_time": from_epoch_millis(F.col("ticker_24hr.close_time")),
    }


def book_depth_columns() -> dict[str, Column]:
    """Return the number of levels on each side of the order book, or NULL for a missing side."""
    return {
        "bid_levels": F.array_size("order_book.bids"),
        "ask_levels": F.array_size("order_book.asks"),
    }


def extract_quotes(snapshots: DataFrame) -> DataFrame:
    """Flatten the fields needed for daily metrics, dropping snapshots without a symbol."""
    return with_snapshot_date(snapshots.filter(F.col("symbol") != "")).select(
        *PAIR_DAY_KEY,
        "snapshot_id",
        "ts",
        F.col("ticker_price.price").alias("price_text"),
        F.col("ticker_24hr.volume").alias("volume_text"),
        F.col("ticker_24hr.quote_volume").alias("quote_volume_text"),
        "ticker_24hr.trade_count",
    )


def extract_price_quotes(snapshots: DataFrame) -> DataFrame:
    return extract_quotes(snapshots).select(
        *PAIR_DAY_KEY, "snapshot_id", "ts", "price_text"
    )


def get_latest_quotes(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` distinct quotes per pair and day; ``recency`` 1 is the latest."""
    order = [F.desc("ts"), F.desc("snapshot_id")]
    if limit > 1:
        # Duplicates share a dense rank, so each task can apply the limit before deduplication.
        recency_rank = F.dense_rank().over(
            Window.partitionBy(*PAIR_DAY_KEY).orderBy(*order)
        )
        rows = (
            rows.withColumn("age", recency_rank)
            .filter(F.col("age") <= limit)
            .drop("age")
            .distinct()
        )
    return get_top_rows(rows, PAIR_DAY_KEY, order, limit, "recency")


def daily_record_counts(snapshots: DataFrame) -> DataFrame:
    by_day = with_snapshot_date(snapshots).groupBy("snapshot_date")
    return by_day.agg(F.count_distinct("snapshot_id").alias("records"))


def daily_symbols(snapshots: DataFrame) -> DataFrame:
    by_pair_day = extract_quotes(snapshots).groupBy(*PAIR_DAY_KEY)
    return by_pair_day.agg(F.count_distinct("snapshot_id").alias("snapshots"))


def daily_symbol_estimates(snapshots: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct pairs with HyperLogLog.

    The unpartitioned window sorts only one fixed-size sketch per calendar day, not the snapshots.
    """
    sketch = F.hll_sketch_agg(non_empty(F.col("symbol")), HLL_LG_CONFIG_K)
    sketches_df = (
        with_snapshot_date(snapshots)
        .groupBy("snapshot_date")
        .agg(sketch.alias("sketch"))
    )
    cumulative_window = Window.orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches_df.select(
        "snapshot_date",
        F.hll_sketch_estimate("sketch").alias("symbols"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "symbols_so_far"
        ),
    )


def _volume_columns() -> dict[str, Column]:
    return {
        "volume": parse_number(F.col("volume_text")),
        "quote_volume": parse_number(F.col("quote_volume_text")),
    }


def latest_volume(snapshots: DataFrame) -> DataFrame:
    """Return the latest 24-hour volume, quote volume and trade count per pair and day."""
    latest_df = get_latest_quotes(extract_quotes(snapshots), 1).withColumns(
        _volume_columns()
    )
    return latest_df.select(
        *PAIR_DAY_KEY, "ts", "volume", "quote_volume", "trade_count"
    )


def price_change(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Compute the price change between the two latest quotes per pair and day.

    Groups with only one quote are dropped. ``extra_columns`` are evaluated on the latest quote.
    """

    def value_at(recency: int, value: Column) -> Column:
        return F.max(F.when(F.col("recency") == recency, value))

    price = F.col("price")
    prev_price = F.col("prev_price")
    prices_df = (
        get_latest_quotes(rows, 2)
        .withColumn("price", parse_number(F.col("price_text")))
        .groupBy(*PAIR_DAY_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.max("ts").alias("ts"),
            value_at(1, price).alias("price"),
            value_at(2, price).alias("prev_price"),
            *(value_at(1, value).alias(name) for name, value in extra_columns.items()),
        )
    )
    change_columns = {
        "change": finite(price - prev_price),
        "change_pct": percent_change(price, prev_price),
    }
    return (
        prices_df.filter(F.col("quotes") == 2)
        .drop("quotes")
        .withColumns(change_columns)
    )


def with_change_labels(changes: DataFrame) -> DataFrame:
    """Add the direction and the percent change formatted to two decimal places."""
    change_pct = F.col("change_pct")
    return changes.withColumns(
        {
            "direction": move_direction(change_pct),
            "change_text": two_decimals(change_pct),
        }
    )


def top_movers(changes: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's largest absolute percent changes, nulls last and ties broken by symbol."""
    order = [F.abs("change_pct").desc_nulls_last(), F.col("symbol")]
    ranked_df = get_top_rows(changes, ["snapshot_date"], order, limit, "mover_rank")
    return with_change_labels(
        ranked_df.select("snapshot_date", "mover_rank", *changes.columns[1:])
    )


def filter_watched_pairs(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter snapshots or quotes to the pairs on the watchlist."""
    watchlist_lookup = Lookup.of(watchlist.select("symbol").distinct(), "symbol")
    return watchlist_lookup.join(rows, "left_semi", "snapshot_id")


def watchlist_changes(changes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the price changes of the pairs on the watchlist.

    There is one row per pair and day, so the join key is not skewed.
    """
    matched_df = changes.join(watchlist.select("symbol").distinct(), "symbol")
    return with_change_labels(matched_df.select(changes.columns))


def build_market_report(
    snapshots: DataFrame, watchlist: DataFrame, num_movers: int = 5
) -> DataFrame:
    """Build a daily report with three sections: record count, top movers and watched pairs.

    Polled snapshots are identified by ``poll_id`` and ``symbol``.
    """
    if "poll_id" in snapshots.columns:
        snapshots = snapshots.withColumn("snapshot_id", F.struct("poll_id", "symbol"))
    changes = materialize(
        price_change(extract_quotes(snapshots), **_volume_columns()), "changes"
    )
    symbol_rank = F.row_number().over(
        Window.partitionBy("snapshot_date").orderBy("symbol")
    )

    def build_section(name: str, rows: DataFrame, rank: Column) -> DataFrame:
        return rows.withColumns({"section": F.lit(name), "place": rank})

    report_df = (
        build_section("totals", daily_record_counts(snapshots), F.lit(1))
        .unionByName(
            build_section(
                "movers", top_movers(changes, num_movers), F.col("mover_rank")
            ),
            True,
        )
        .unionByName(
            build_section(
                "watched", watchlist_changes(changes, watchlist), symbol_rank
            ),
            True,
        )
    )
    metric_columns = (
        "price",
        "change",
        "change_pct",
        "direction",
        "volume",
        "quote_volume",
    )
    return report_df.select(
        "snapshot_date", "section", "place", "records", "symbol", *metric_columns
    )
