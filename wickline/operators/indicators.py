"""Reports built on bar features: latest indicators, outliers, risk and daily movers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import finite, percent_change
from wickline.functions.times import utc_date
from wickline.operators import features
from wickline.operators.features import (
    LOG_SERIES,
    TIME_SERIES,
    clean_bars,
    with_features,
)
from wickline.operators.newest import get_latest_rows, get_top_rows
from wickline.operators.segments import SeriesOrder
from wickline.operators.series import Recipe, apply_recipes

# The standard threshold for a robust z-score (Iglewicz and Hoaglin, 1993).
OUTLIER_THRESHOLD = 3.5
INDICATOR_COLUMNS = ("close", "simple_return", "close_ma_20", "close_robust_z_20")


def _indicator_recipe() -> Recipe:
    return (
        features.simple_return()
        + features.moving_average("close", 20)
        + features.robust_zscore("close")
    )


def compute_latest_indicators(bar_log: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its indicators and the total count of ``bars``.

    Only bars in the latest bar's lookback window are shuffled. The rest of the history is
    aggregated to a row count and a maximum close.
    """
    bars = clean_bars(bar_log.dropna(subset="symbol"))
    recipe = _indicator_recipe()
    recipe += features.average_true_range()
    newest_first = [F.desc(name) for name in LOG_SERIES.order]
    recent_bars = get_top_rows(
        bars.dropna(subset="ts"), ["symbol"], newest_first, recipe.reach[0] + 1, "age"
    )
    latest_bars = apply_recipes(recent_bars, LOG_SERIES, [recipe], bounded=True).filter(
        F.col("age") == 1
    )
    history_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.max(F.when(F.isnotnull("ts"), F.col("close"))).alias("peak"),
    )
    drawdown = features.drawdown_from_peak(F.col("close"), F.col("peak")).alias(
        "drawdown"
    )
    return latest_bars.join(history_stats, "symbol").select(
        "symbol", "bar_id", "ts", *INDICATOR_COLUMNS, "atr_14", drawdown, "bars"
    )


def compute_latest_daily_indicators(daily_bars: DataFrame) -> DataFrame:
    """Return the latest indicators for bars unique per symbol and day, which bounds series size."""
    feature_df = apply_recipes(
        daily_bars,
        TIME_SERIES,
        [_indicator_recipe(), features.drawdown()],
        bounded=True,
    )
    indicators = feature_df.select("symbol", "ts", *INDICATOR_COLUMNS, "drawdown")
    return get_latest_rows(indicators, ["symbol"], ["ts"], bars=F.count("*"))


def find_outliers(
    bar_log: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return bars whose close or volume is an outlier relative to the symbol's last 20 bars."""
    scored_bars = with_features(
        bar_log, features.robust_zscore("close"), features.robust_zscore("volume")
    )
    score_columns = ("close_robust_z_20", "volume_robust_z_20")
    is_price_outlier, is_volume_outlier = (
        F.abs(score) > threshold for score in score_columns
    )
    kind = (
        F.when(is_price_outlier & is_volume_outlier, "both")
        .when(is_price_outlier, "price")
        .otherwise("volume")
    )
    outliers = scored_bars.filter(is_price_outlier | is_volume_outlier)
    return outliers.select("bar_id", "symbol", "ts", *score_columns, kind.alias("kind"))


def build_risk_summary(bar_log: DataFrame) -> DataFrame:
    """Compute return volatility, mean Parkinson volatility and earliest max drawdown per symbol."""
    recipes = (
        features.log_return(),
        features.parkinson_volatility(),
        features.drawdown(),
    )
    feature_df = with_features(bar_log.dropna(subset="symbol"), *recipes)
    candidate = F.struct("drawdown", F.isnull("ts").alias("untimed"), "ts", "bar_id")
    trough = F.min(F.when(F.isnotnull("drawdown"), candidate))
    return feature_df.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count("log_return").alias("return_count"),
        F.stddev_samp("log_return").alias("return_std"),
        F.avg("parkinson_10").alias("mean_parkinson"),
        trough["drawdown"].alias("max_drawdown"),
        trough["bar_id"].alias("trough_bar_id"),
        trough["ts"].alias("trough_ts"),
    )


def find_daily_movers(bar_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top coins per UTC day by absolute percent change from their prior daily close."""
    prices = bar_log.select(
        "symbol", "ts", "bar_id", finite(F.col("close")).alias("close")
    ).dropna()
    dated_prices = prices.withColumn("bar_date", utc_date(F.col("ts")))
    daily_closes = get_latest_rows(
        dated_prices, ["symbol", "bar_date"], LOG_SERIES.order
    )
    daily_series = SeriesOrder(("symbol",), ("bar_date",))
    changes = (
        apply_recipes(
            daily_closes, daily_series, [features.lag_columns("close")], bounded=True
        )
        .withColumn("change_pct", percent_change(F.col("close"), F.col("prev_close")))
        .dropna(subset="change_pct")
    )
    order_by = [F.abs("change_pct").desc(), F.col("symbol")]
    return get_top_rows(changes, ["bar_date"], order_by, limit, "mover_rank").select(
        "bar_date", "mover_rank", "symbol", "close", "prev_close", "change_pct"
    )
