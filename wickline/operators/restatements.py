"""Detect bars whose values the provider changed between fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import percent_change
from wickline.functions.times import SECONDS_PER_DAY
from wickline.operators.bars import BAR_KEY
from wickline.operators.history import FETCH_ORDER
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS


def find_restated_bars(
    fetched_bars: DataFrame, bar_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return one row per symbol and timestamp with multiple ``versions`` in the flattened history.

    ``cause`` is ``restated`` if versions still differed after the bar's period ended, which may
    invalidate features and models built in between. Otherwise an open bar was ``completed``.
    ``changed`` lists the columns that differ under null-safe equality, and ``known_since`` is when
    the current version was first fetched. Bars without a timestamp are excluded.

    Identical versions are deduplicated before the shuffle, so repeated fetches do not cause skew.
    """
    fetch_order = F.struct(*FETCH_ORDER, "bar_no")
    versions = (
        fetched_bars.dropna(subset="ts")
        .groupBy(*BAR_KEY, *BAR_NUMERIC_COLUMNS)
        .agg(F.min(fetch_order).alias("earliest"), F.max(fetch_order).alias("latest"))
    )
    fetched_after_close = (
        F.unix_seconds("latest.fetched_at") >= F.unix_seconds("ts") + bar_seconds
    )
    bars = versions.groupBy(*BAR_KEY).agg(
        F.count("*").alias("versions"),
        F.when(F.count_if(fetched_after_close) > 1, "restated")
        .otherwise("completed")
        .alias("cause"),
        F.concat_ws(
            ",",
            *(F.when(_has_differing_values(name), name) for name in BAR_NUMERIC_COLUMNS)
        ).alias("changed"),
        F.min("earliest.fetched_at").alias("first_fetched_at"),
        F.max_by("earliest.fetched_at", "latest").alias("known_since"),
        F.min_by("close", "earliest").alias("first_close"),
        F.max_by("close", "latest").alias("close"),
    )
    close_change_pct = percent_change(F.col("close"), F.col("first_close"))
    return bars.filter("versions > 1").withColumn("close_change_pct", close_change_pct)


def _has_differing_values(column: str) -> Column:
    return (F.min(column) < F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )
