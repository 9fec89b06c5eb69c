"""Feature queries over the bar log, and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import features, indicators
from wickline.operators.bars import aggregate_ohlcv_bars
from wickline.operators.series import Recipe, rolling, rolling_quantile
from wickline.operators.statistics import describe
from wickline.plans import features as jobs
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS, NUMERIC_FEATURES
from wickline.sources.scratch import create_scratch_dir
from wickline.sources.tables import load, table_path

BAR_ID_COLUMNS = ("bar_id", "symbol", "ts")
CHANNEL_COLUMNS = ("close_max_200", "close_min_200", "volume_sum_30", "close_q90_50")


def _compute_features(
    spark: SparkSession, data_dir: str, *recipes: Recipe
) -> DataFrame:
    return features.with_features(load(spark, data_dir, "price_bars"), *recipes)


def channel_recipes() -> list[Recipe]:
    """Return rolling aggregate recipes with longer windows than the standard features."""
    return [
        rolling("close_max_200", "close", F.max, width=200, min_count=20),
        rolling("close_min_200", "close", F.min, width=200, min_count=20),
        rolling("volume_sum_30", "volume", F.sum, width=30),
        rolling_quantile("close_q90_50", "close", 0.9, width=50, min_count=10),
    ]


def feature_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature files from raw bar files and return their contents."""
    lines_path = table_path(data_dir, "bar_lines")
    return jobs.build_feature_files(
        spark, lines_path, create_scratch_dir(spark, "features")
    ).read()


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all features for every bar in the bar log and return the resulting table."""
    bars_path = table_path(data_dir, "price_bars")
    return jobs.build_feature_table(
        spark, bars_path, create_scratch_dir(spark, "features")
    ).read()


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with invalid values set to null and weekday and month columns added."""
    bars = features.clean_bars(load(spark, data_dir, "price_bars")).select(
        *BAR_ID_COLUMNS, *BAR_NUMERIC_COLUMNS
    )
    return bars.withColumns(features.calendar_fields())


def bar_lags_and_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged close, open and volume, and the direction of close and volume changes."""
    recipes = (
        features.lag_columns("open"),
        features.move_direction("close"),
        features.move_direction("volume"),
    )
    return _compute_features(spark, data_dir, *recipes).select(
        *BAR_ID_COLUMNS,
        "prev_close",
        "prev_open",
        "prev_volume",
        "close_move",
        "volume_move"
    )


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, log and cumulative returns."""
    features_df = _compute_features(
        spark, data_dir, features.log_return(), features.cumulative_return()
    )
    return features_df.select(
        *BAR_ID_COLUMNS, "simple_return", "log_return", "cumulative_return"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-bar moving averages of close, open and volume, and 5-bar close stddev."""
    recipe = features.moving_averages()
    return _compute_features(spark, data_dir, recipe).select(
        *BAR_ID_COLUMNS, *recipe.second_pass
    )


def rolling_median_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 20-bar rolling median and interquartile range of the close."""
    features_df = _compute_features(
        spark, data_dir, features.rolling_median("close"), features.rolling_iqr("close")
    )
    return features_df.select(*BAR_ID_COLUMNS, "close_median_20", "close_iqr_20")


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each close's robust z-score from the rolling median and median absolute deviation."""
    features_df = _compute_features(spark, data_dir, features.robust_zscore("close"))
    return features_df.select(
        *BAR_ID_COLUMNS, "close_median_20", "close_mad_20", "close_robust_z_20"
    )


def volume_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume change, the robust z-score of volume and the volume-weighted average price."""
    features_df = _compute_features(
        spark, data_dir, features.volume_change(), features.robust_zscore("volume")
    )
    vwap = features.average_price().alias("average_price")
    return features_df.select(
        *BAR_ID_COLUMNS, "volume_change", "volume_robust_z_20", vwap
    )


def parkinson_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Parkinson volatility from the high-low ranges of the last ten bars."""
    features_df = _compute_features(spark, data_dir, features.parkinson_volatility())
    return features_df.select(
        *BAR_ID_COLUMNS, features.log_range_sq().alias("log_range_sq"), "parkinson_10"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and its 14-bar simple moving average."""
    features_df = _compute_features(spark, data_dir, features.average_true_range())
    return features_df.select(*BAR_ID_COLUMNS, "true_range", "atr_14")


def candle_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's close position within its range, shadows, body and direction."""
    candle_columns = features.candle_features()
    bars = features.clean_bars(load(spark, data_dir, "price_bars"))
    return bars.withColumns(candle_columns).select(*BAR_ID_COLUMNS, *candle_columns)


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum close and each bar's drawdown from it."""
    return _compute_features(spark, data_dir, features.drawdown()).select(
        *BAR_ID_COLUMNS, "running_max", "drawdown"
    )


def rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-bar price channel, a 30-bar volume sum and a 50-bar 90th percentile close."""
    return _compute_features(spark, data_dir, *channel_recipes()).select(
        *BAR_ID_COLUMNS, *CHANNEL_COLUMNS
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of every numeric feature."""
    return describe(feature_table(spark, data_dir), NUMERIC_FEATURES)


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features in one pass without storing them. Quartile rank error is at most 0.001."""
    features_df = features.feature_table(load(spark, data_dir, "price_bars"))
    return describe(features_df, NUMERIC_FEATURES, exact=False).drop(
        "mean_value", "std_value"
    )


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close with its return, moving average, z-score, ATR, drawdown."""
    return indicators.compute_latest_indicators(load(spark, data_dir, "price_bars"))


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's latest daily indicators from trade ticks."""
    return indicators.compute_latest_daily_indicators(
        aggregate_ohlcv_bars(load(spark, data_dir, "trade_ticks"))
    )


def price_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose close or volume has an absolute robust z-score above 3.5."""
    return indicators.find_outliers(load(spark, data_dir, "price_bars"))


def symbol_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's return volatility, Parkinson volatility and maximum drawdown."""
    return indicators.build_risk_summary(load(spark, data_dir, "price_bars"))


def daily_bar_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coins per day by absolute percentage price change."""
    return indicators.find_daily_movers(load(spark, data_dir, "price_bars"))
