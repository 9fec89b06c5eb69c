"""Build, validate, compact and merge OHLCV price bars."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import finite
from wickline.functions.times import SECONDS_PER_DAY, period_start, utc_date
from wickline.operators.joins import Lookup
from wickline.operators.listings import get_listed_symbols
from wickline.operators.newest import deduplicate_by_id, get_latest_rows
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS

BAR_KEY = ("symbol", "ts")
REVISION_ORDER = ("fetched_at", "bar_id")


def nullify_nonfinite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(F.col(name)) for name in float_columns})


def union_bars(*dfs: DataFrame) -> DataFrame:
    """Union bars from several sources on the eight common columns, keeping duplicates."""
    return reduce(
        DataFrame.union, (bars.select(*BAR_KEY, *BAR_NUMERIC_COLUMNS) for bars in dfs)
    )


def filter_bars_to_universe(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep only bars whose symbol appears in at least one market-cap listing."""
    listed_df = Lookup.of(get_listed_symbols(listings), "symbol").join(
        bars, "left_semi", "bar_id"
    )
    return listed_df.select(bars.columns)


def compact_revisions(bar_log: DataFrame) -> DataFrame:
    """Return the latest revision per symbol and timestamp, with the revision count in ``versions``."""
    valid_df = bar_log.dropna(subset=list(BAR_KEY))
    return nullify_nonfinite(
        get_latest_rows(valid_df, BAR_KEY, REVISION_ORDER, versions=F.count("*"))
    )


def compute_merge_actions(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the fetched bars to upsert, each with an ``action`` of insert or update.

    Both inputs must be unique by symbol and timestamp. Ties on ``fetched_at`` go to the fetched bar.
    """
    existing_df = stored.select(*BAR_KEY, F.col("fetched_at").alias("stored_at"))
    is_new = F.isnull("stored_at")
    is_newer = F.col("fetched_at") >= F.col("stored_at")
    return (
        fetched.join(existing_df, list(BAR_KEY), "left")
        .filter(is_new | is_newer)
        .select(
            *fetched.columns,
            F.when(is_new, "insert").otherwise("update").alias("action"),
        )
    )


def aggregate_ohlcv_bars(
    trades: DataFrame, period_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Aggregate trades into one OHLCV bar per symbol and period, deduplicating by ``trade_id``.

    Periods without trades produce no bar. Also supports streaming input in update output mode.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    cleaned_df = trades.select(
        "trade_id",
        "symbol",
        "traded_at",
        finite(price).alias("price"),
        F.coalesce(finite(quantity), F.lit(0.0)).alias("quantity"),
    )
    valid_df = deduplicate_by_id(
        cleaned_df.dropna(subset=["symbol", "traded_at", "price"]), "trade_id"
    )
    sort_key = F.struct("traded_at", "trade_id")
    bar_start = period_start(F.col("traded_at"), period_seconds)
    return valid_df.groupBy("symbol", bar_start.alias("ts")).agg(
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.min_by(price, sort_key).alias("open"),
        F.max_by(price, sort_key).alias("close"),
        F.sum(quantity).alias("volume"),
        F.sum(price * quantity).alias("quote_volume"),
        F.count("*").alias("trades"),
    )


def _quality_checks() -> dict[str, Column]:
    numeric_columns = [F.col(name) for name in BAR_NUMERIC_COLUMNS]
    return {
        "no_time": F.isnull("ts"),
        "missing_values": reduce(or_, (column.isNull() for column in numeric_columns)),
        "non_finite": reduce(
            or_, (F.abs(column) >= math.inf for column in numeric_columns)
        ),
        "non_positive_range": (finite(F.col("high")) <= 0)
        | (finite(F.col("low")) <= 0),
        "zero_closes": F.col("close") == 0,
    }


def build_quality_report(bars: DataFrame) -> DataFrame:
    """Count failed quality checks, duplicate timestamps and missing days for each symbol.

    Counts are aggregated by timestamp, then day, then symbol, so a skewed symbol stays distributed
    across partitions until it is reduced to one row per day.
    """
    checks = _quality_checks()
    totals = [F.sum(name).alias(name) for name in ("bars", *checks)]
    per_timestamp_df = bars.groupBy("symbol", "ts").agg(
        F.count("*").alias("bars"),
        *(F.count_if(failed).alias(n) for n, failed in checks.items()),
    )
    per_day_df = per_timestamp_df.groupBy(
        "symbol", utc_date(F.col("ts")).alias("day")
    ).agg(
        *totals,
        F.count("ts").alias("times"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    expected_days = F.coalesce(F.datediff(F.max("day"), F.min("day")) + 1, F.lit(0))
    return per_day_df.groupBy("symbol").agg(
        *totals,
        (F.sum("bars") - F.sum("no_time") - F.sum("times")).alias("repeated_times"),
        (expected_days - F.count("day")).alias("missing_days"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
