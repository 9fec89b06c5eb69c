"""Parse the listings that start a collection run: coins by market cap, and exchange pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.documents import parse_element, parse_object
from wickline.functions.numbers import parse_whole_number
from wickline.functions.text import first_non_empty
from wickline.functions.times import from_epoch_millis

# Schemas and status values used in the providers' listings.
COIN_LISTING_SCHEMA = "Data array<string>"
COIN_SCHEMA = "CoinInfo struct<Name string, FullName string>, symbol string"
EXCHANGE_LISTING_SCHEMA = "serverTime string, symbols array<string>"
PAIR_SCHEMA = "symbol string, status string"
ACTIVE_STATUS = "TRADING"

# Display defaults for a missing coin name and a missing pair status.
DEFAULT_NAME = "Unknown"
DEFAULT_STATUS = "undefined"


def flatten_coin_listing(listings: DataFrame) -> DataFrame:
    """Return one row per listed coin, ranked from 1. A malformed body yields no rows.

    ``symbol`` is used to request history; ``shown_symbol`` is used for display.
    """
    elements = parse_object(F.col("body"), COIN_LISTING_SCHEMA)["Data"]
    coins = listings.select("run_id", F.posexplode(elements)).select(
        "run_id",
        (F.col("pos") + 1).alias("coin_rank"),
        parse_element("col", COIN_SCHEMA).alias("coin"),
    )
    name = F.col("coin.CoinInfo.Name")
    full_name = F.col("coin.CoinInfo.FullName")
    return coins.select(
        "run_id",
        "coin_rank",
        first_non_empty(name, F.col("coin.symbol")).alias("symbol"),
        first_non_empty(full_name, name, F.lit(DEFAULT_NAME)).alias("coin_name"),
        first_non_empty(name, F.lit(DEFAULT_NAME)).alias("shown_symbol"),
    )


def find_crawls_without_coins(listings: DataFrame) -> DataFrame:
    """Return crawls with no coins to collect, with the ``reason`` for each."""
    listing = parse_object(F.col("body"), COIN_LISTING_SCHEMA)
    reason = (
        F.when(listing.isNull(), "bad_body")
        .when(listing["Data"].isNull(), "no_list")
        .when(F.array_size(listing["Data"]) == 0, "empty_list")
    )
    return listings.select("run_id", "fetched_at", reason.alias("reason")).dropna(
        subset="reason"
    )


def get_top_coins(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` coins by market cap for each crawl."""
    coins = flatten_coin_listing(listings).filter(F.col("coin_rank") <= limit)
    return coins.select("run_id", "coin_rank", "coin_name", "shown_symbol")


def get_listed_symbols(listings: DataFrame) -> DataFrame:
    """Return the distinct symbols listed across all crawls."""
    return flatten_coin_listing(listings).select("symbol").distinct().dropna()


def flatten_exchange_symbols(listings: DataFrame) -> DataFrame:
    """Explode each poll's pair list into rows numbered from 1. A malformed body yields no rows."""
    parsed_listings = listings.select(
        "poll_id", parse_object(F.col("body"), EXCHANGE_LISTING_SCHEMA).alias("doc")
    )
    server_time = from_epoch_millis(parse_whole_number(F.col("doc.serverTime")))
    pairs = parsed_listings.withColumn("server_time", server_time).select(
        "poll_id", "server_time", F.posexplode("doc.symbols")
    )
    return pairs.select(
        "poll_id",
        (F.col("pos") + 1).alias("list_position"),
        F.inline_outer(F.array(parse_element("col", PAIR_SCHEMA))),
        "server_time",
    )


def is_active() -> Column:
    return F.col("status") == ACTIVE_STATUS


def get_active_symbols(pairs: DataFrame) -> DataFrame:
    """Return each poll's distinct actively trading pairs, with their first active list position."""
    return (
        pairs.filter(is_active() & (F.col("symbol") != ""))
        .groupBy("poll_id", "symbol")
        .agg(
            F.min("list_position").alias("list_position"),
            F.max("server_time").alias("server_time"),
        )
    )


def count_pairs_by_status(pairs: DataFrame) -> DataFrame:
    """Count listed pairs by poll and status, adding each poll's total and active pair counts."""
    pairs_by_status = pairs.fillna(DEFAULT_STATUS, "status").groupBy(
        "poll_id", "status"
    )
    poll_window = Window.partitionBy("poll_id")
    return pairs_by_status.agg(F.count("*").alias("pairs")).withColumns(
        {
            "total_pairs": F.sum("pairs").over(poll_window),
            "active_pairs": F.sum(
                F.when(is_active(), F.col("pairs")).otherwise(0)
            ).over(poll_window),
        }
    )
