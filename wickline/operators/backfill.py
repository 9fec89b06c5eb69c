"""Find gaps in the daily price history and plan the provider requests to backfill them.

Window frames count bars rather than days, so a gap silently extends the time span of every feature
whose window crosses it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import finite
from wickline.functions.times import utc_date

# Maximum number of daily bars in one provider response (five years).
MAX_REQUEST_DAYS = 1826


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Return each range of UTC days, ``first_day`` to ``last_day``, in which a symbol has no price.

    A day has a price if any of its bars has a positive, finite close. Days before a symbol's first
    price or after its last (``priced_until``) are not gaps. Bars with a null symbol or timestamp
    are ignored. Bars are reduced to distinct days before the shuffle, so even a heavily skewed
    symbol has at most one row per calendar day in the window.
    """
    priced_df = bars.filter(finite(F.col("close")) > 0).dropna(subset=["symbol", "ts"])
    days_df = priced_df.select("symbol", utc_date(F.col("ts")).alias("day")).distinct()
    symbol_window = Window.partitionBy("symbol")
    candidate_gaps_df = days_df.select(
        "symbol",
        F.date_add(F.lag("day").over(symbol_window.orderBy("day")), 1).alias(
            "first_day"
        ),
        F.date_sub("day", 1).alias("last_day"),
        F.max("day").over(symbol_window).alias("priced_until"),
    )
    return candidate_gaps_df.filter("first_day <= last_day")


def plan_backfill_requests(
    gaps: DataFrame, request_days: int = MAX_REQUEST_DAYS
) -> DataFrame:
    """Plan requests that cover each missing day from ``find_history_gaps`` exactly once.

    Each symbol's history is split into pages of ``request_days`` days, numbered backwards from 0 at
    its latest price. Each page with a gap gets one request, from its first to its last missing day.
    """
    if request_days < 1:
        raise ValueError("a request must hold at least one day")

    def page_index(day_col: str) -> Column:
        return F.floor(F.datediff("priced_until", day_col) / request_days).cast("int")

    page_end = F.date_sub("priced_until", F.col("page") * request_days)
    paged_df = gaps.withColumn(
        "page", F.explode(F.sequence(*map(page_index, ("last_day", "first_day"))))
    )
    clipped_gaps_df = paged_df.withColumns(
        {
            "first_day": F.greatest(
                "first_day", F.date_sub(page_end, request_days - 1)
            ),
            "last_day": F.least("last_day", page_end),
        }
    )
    gap_days = F.datediff("last_day", "first_day").cast("bigint") + 1
    return clipped_gaps_df.groupBy("symbol", "page").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.count("*").alias("gaps"),
        F.sum(gap_days).alias("missing_days"),
        F.max(gap_days).alias("longest_gap"),
    )
