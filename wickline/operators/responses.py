"""Assemble snapshots from a poll's ticker, price and order-book responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.documents import parse_object
from wickline.functions.numbers import parse_whole_number
from wickline.functions.text import snapshot_key
from wickline.operators.listings import get_active_symbols
from wickline.operators.snapshots import book_depth_columns
from wickline.sources.schemas import (
    SNAPSHOT_PART_SCHEMAS,
    parse_column_types,
    to_exchange_field_name,
)

POLL_PAIR_KEY = ("poll_id", "symbol")
BOOK_LEVELS_SCHEMA = "array<array<string>>"


def pivot_final_responses(responses: DataFrame) -> DataFrame:
    """Pivot to one row per poll and pair, with a column for each endpoint's last response.

    Also supports streaming input in update mode.
    """
    response = F.struct("fetched_at", "response_id", "body")
    return responses.groupBy(*POLL_PAIR_KEY).agg(
        *(
            F.max(F.when(F.col("endpoint") == part, response)).alias(part)
            for part in SNAPSHOT_PART_SCHEMAS
        )
    )


def assemble_snapshots(
    final_responses: DataFrame, active_pairs: DataFrame
) -> DataFrame:
    """Build a nested snapshot with a ``complete`` flag for each active pair that has any response.

    A complete snapshot has a JSON object from all three endpoints and both sides of the book.
    """
    parsed_responses = final_responses.join(
        active_pairs, list(POLL_PAIR_KEY), "left_semi"
    ).select(
        *POLL_PAIR_KEY,
        F.greatest(*(f"{part}.response_id" for part in SNAPSHOT_PART_SCHEMAS)).alias(
            "snapshot_id"
        ),
        F.greatest(*(f"{part}.fetched_at" for part in SNAPSHOT_PART_SCHEMAS)).alias(
            "ts"
        ),
        F.inline(
            F.array(
                F.struct(*(_parse(part).alias(part) for part in SNAPSHOT_PART_SCHEMAS))
            )
        ),
    )
    is_complete = (
        F.isnotnull("ticker_24hr")
        & F.isnotnull("ticker_price")
        & F.isnotnull("order_book.bids")
        & F.isnotnull("order_book.asks")
    )
    return parsed_responses.withColumns(
        {
            "complete": is_complete,
            **{p: _convert_part(p) for p in SNAPSHOT_PART_SCHEMAS},
        }
    )


def filter_complete_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter("complete").drop("complete")


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flatten each snapshot to its object key, main metrics as received, and order-book depth."""
    return snapshots.withColumns(book_depth_columns()).select(
        *POLL_PAIR_KEY,
        "ts",
        snapshot_key(F.col("symbol"), F.col("ts")).alias("object_key"),
        "ticker_price.price",
        "ticker_24hr.volume",
        "ticker_24hr.quote_volume",
        "ticker_24hr.trade_count",
        "bid_levels",
        "ask_levels",
    )


def build_poll_summary(
    listings: DataFrame, pairs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count each poll's listed and active pairs, and how many did or did not produce a snapshot."""
    stages = {
        "listed": pairs,
        "active": get_active_symbols(pairs),
        "successful": snapshots,
    }
    all_stages_df = listings.select("poll_id", F.lit("polled").alias("stage"))
    for stage, stage_df in stages.items():
        all_stages_df = all_stages_df.union(stage_df.select("poll_id", F.lit(stage)))
    counts = (F.count_if(F.col("stage") == stage).alias(stage) for stage in stages)
    polls = all_stages_df.groupBy("poll_id").agg(*counts)
    return polls.withColumn("failed", F.col("active") - F.col("successful"))


def _parse(part: str) -> Column:
    fields = (
        f"{to_exchange_field_name(name)} {'array<string>' if data_type == BOOK_LEVELS_SCHEMA else 'string'}"
        for name, data_type in parse_column_types(SNAPSHOT_PART_SCHEMAS[part]).items()
    )
    return parse_object(F.col(f"{part}.body"), ", ".join(fields))


def _convert_part(part: str) -> Column:
    fields = []
    for name, data_type in parse_column_types(SNAPSHOT_PART_SCHEMAS[part]).items():
        value = F.col(f"{part}.{to_exchange_field_name(name)}")
        if data_type == "bigint":
            value = parse_whole_number(value)
        elif data_type == BOOK_LEVELS_SCHEMA:
            value = F.transform(
                value, lambda level: F.from_json(level, "array<string>")
            )
        fields.append(value.alias(name))
    return F.struct(*fields)
