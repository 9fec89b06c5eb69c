"""Compute the 34 features of a price bar.

Window frames count bars, not days, and end at the current bar, so there is no look-ahead bias.
Functions that return a ``Recipe`` need the bar's time series; the others need only the current row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import compare, finite, sorted_median, sorted_quantile
from wickline.functions.times import utc_date
from wickline.operators.segments import SeriesOrder
from wickline.operators.series import (
    TOTALS_COLUMN,
    Recipe,
    Running,
    Shifted,
    TrailingAggregate,
    apply_recipe_incrementally,
    apply_recipes,
)
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS, FEATURE_COLUMNS

# Partition and sort keys for the bar log, bars read from files, and bars with unique timestamps.
LOG_SERIES = SeriesOrder(("symbol",), ("ts", "bar_id"))
FILE_SERIES = SeriesOrder(("symbol",), ("ts", "file_name", "line_no"))
TIME_SERIES = SeriesOrder(("symbol",), ("ts",))

# Added to a price before taking its logarithm.
LOG_EPSILON = 1e-9
# Scales the median absolute deviation to estimate the standard deviation of normal data.
MAD_TO_SIGMA = 1.4826


def clean_bars(bars: DataFrame) -> DataFrame:
    """Replace non-finite values and non-positive highs and lows with null."""
    cleaned_columns = {name: finite(F.col(name)) for name in BAR_NUMERIC_COLUMNS}
    for name in ("high", "low"):
        cleaned_columns[name] = F.when(F.col(name) > 0, cleaned_columns[name])
    return bars.withColumns(cleaned_columns)


def calendar_fields() -> dict[str, Column]:
    """Return the UTC weekday (Monday is 0) and month."""
    date = utc_date(F.col("ts"))
    return {"weekday": F.weekday(date), "month": F.month(date)}


def candle_features() -> dict[str, Column]:
    """Return the close's position in the bar's range and the candle's shadows, body and direction."""
    high, low, open_, close = map(F.col, ("high", "low", "open", "close"))
    return {
        "range_position": finite(F.try_divide(close - low, high - low)),
        "upper_shadow": finite(high - F.greatest(open_, close)),
        "lower_shadow": finite(F.least(open_, close) - low),
        "candle_body": finite(F.abs(close - open_)),
        "candle_direction": compare(close, open_, "bull", "bear", "doji"),
    }


def log_range_sq() -> Column:
    """Return the squared logarithm of the high/low ratio."""
    ratio = F.try_divide(F.col("high") + LOG_EPSILON, F.col("low") + LOG_EPSILON)
    return finite(F.pow(F.log(ratio), 2))


def average_price() -> Column:
    """Return the bar's volume-weighted average price (VWAP)."""
    return finite(F.try_divide("quote_volume", "volume"))


def lag_columns(*columns: str) -> Recipe:
    """Add ``prev_<column>`` with the previous bar's value, without skipping nulls."""
    return Recipe(
        first_pass={f"prev_{name}": Shifted(F.col(name), -1) for name in columns}
    )


def move_direction(column: str) -> Recipe:
    """Add ``<column>_move``: up, down or flat relative to the previous bar."""
    direction = compare(F.col(column), F.col(f"prev_{column}"), "up", "down", "flat")
    return lag_columns(column) + Recipe(between={f"{column}_move": direction})


def simple_return() -> Recipe:
    close = F.col("close")
    prev_close = F.col("prev_close")
    bar_return = finite(F.try_divide(close - prev_close, prev_close))
    return lag_columns("close") + Recipe(between={"simple_return": bar_return})


def log_return() -> Recipe:
    """Compute the close-to-close log return, which is null unless both closes are positive."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    log_diff = F.log(close + LOG_EPSILON) - F.log(prev_close + LOG_EPSILON)
    return lag_columns("close") + Recipe(
        between={"log_return": F.when((close > 0) & (prev_close > 0), log_diff)}
    )


def cumulative_return(skip_infinite: bool = False) -> Recipe:
    """Compute the running sum of simple returns, without compounding.

    A change from a close of 0 is an infinite return, which makes the sum null for the rest of the
    series. Set ``skip_infinite`` to ignore such returns instead.
    """
    bar_return = F.col("simple_return")
    running_aggs = {"_return_sum": Running.sum(bar_return)}
    is_defined = bar_return.isNotNull()
    if not skip_infinite:
        is_infinite = (F.col("prev_close") == 0) & (F.col("close") != 0)
        running_aggs["_left_zero"] = Running.max(F.when(is_infinite, True))
        is_defined &= F.isnull("_left_zero")
    return simple_return() + Recipe(
        second_pass=running_aggs,
        afterwards={"cumulative_return": F.when(is_defined, F.col("_return_sum"))},
    )


def moving_average(column: str, width: int) -> Recipe:
    return Recipe(
        second_pass={
            f"{column}_ma_{width}": TrailingAggregate(F.col(column), F.avg, width)
        }
    )


def moving_stddev(column: str, width: int) -> Recipe:
    """Compute the rolling sample standard deviation of the raw values, not their returns."""
    stddev = TrailingAggregate(F.col(column), F.stddev_samp, width)
    return Recipe(second_pass={f"{column}_std_{width}": stddev})


def moving_averages() -> Recipe:
    """Compute 5- and 20-bar means of close, open and volume, and the 5-bar stddev of close."""
    means = (
        moving_average(name, n) for name in ("close", "open", "volume") for n in (5, 20)
    )
    return sum(means, Recipe()) + moving_stddev("close", 5)


def _sorted_window_values(column: str, width: int) -> tuple[Recipe, Column]:
    """Return a recipe that collects the window's sorted values, and the column that holds them.

    Recipes with the same ``column`` and ``width`` share the result.
    """
    name = f"_{column}_frame_{width}"
    window_agg = TrailingAggregate(
        F.col(column), F.collect_list, width, finish=F.sort_array
    )
    return Recipe(first_pass={name: window_agg}), F.col(name)


def rolling_median(column: str, width: int = 20, min_count: int = 3) -> Recipe:
    recipe, values = _sorted_window_values(column, width)
    return recipe + Recipe(
        between={f"{column}_median_{width}": sorted_median(values, min_count)}
    )


def rolling_iqr(column: str, width: int = 20, min_count: int = 5) -> Recipe:
    recipe, values = _sorted_window_values(column, width)
    iqr = sorted_quantile(values, 0.75, min_count) - sorted_quantile(
        values, 0.25, min_count
    )
    return recipe + Recipe(between={f"{column}_iqr_{width}": iqr})


def robust_zscore(column: str, width: int = 20, min_count: int = 3) -> Recipe:
    """Compute the rolling median, median absolute deviation (MAD) and robust z-score.

    Each bar's deviation is measured from the rolling median as of that bar, so the MAD depends on
    up to ``2 * width - 1`` bars.
    """
    deviation = F.col(column) - F.col(f"{column}_median_{width}")
    name = f"_{column}_deviations_{width}"
    mad = sorted_median(F.col(name), min_count)
    return rolling_median(column, width, min_count) + Recipe(
        second_pass={
            name: TrailingAggregate(
                F.abs(deviation), F.collect_list, width, finish=F.sort_array
            )
        },
        afterwards={
            f"{column}_mad_{width}": mad,
            f"{column}_robust_z_{width}": F.try_divide(deviation, MAD_TO_SIGMA * mad),
        },
    )


def parkinson_volatility(width: int = 10, min_count: int = 5) -> Recipe:
    """Estimate per-bar volatility from the high-low range (Parkinson, 1980), not annualized."""
    name = f"_mean_log_range_sq_{width}"
    return Recipe(
        second_pass={name: TrailingAggregate(log_range_sq(), F.avg, width, min_count)},
        afterwards={f"parkinson_{width}": F.sqrt(F.col(name) / (4 * math.log(2)))},
    )


def average_true_range(width: int = 14, min_count: int = 3) -> Recipe:
    """Compute the true range and its simple moving average (ATR).

    The true range is the largest absolute difference among the high, low and previous close.
    """
    high = F.col("high")
    low = F.col("low")
    prev_close = F.col("prev_close")
    ranges = (F.abs(high - low), F.abs(high - prev_close), F.abs(low - prev_close))
    return lag_columns("close") + Recipe(
        between={"true_range": F.greatest(*ranges)},
        second_pass={
            f"atr_{width}": TrailingAggregate(
                F.col("true_range"), F.avg, width, min_count
            )
        },
    )


def volume_change(fill_gaps: bool = True) -> Recipe:
    """Compute the relative change in volume. With ``fill_gaps``, null volumes are forward-filled."""
    volume = F.col("volume")
    prev_volume = F.col("prev_volume")
    running_aggs = {}
    if fill_gaps:
        running_aggs = {"_known_volume": Running.last(prev_volume)}
        prev_volume = F.col("_known_volume")
        volume = F.coalesce(volume, prev_volume)
    return lag_columns("volume") + Recipe(
        second_pass=running_aggs,
        afterwards={"volume_change": F.try_divide(volume, prev_volume) - 1},
    )


def drawdown_from_peak(close: Column, peak: Column) -> Column:
    return finite(F.try_divide(close, peak) - 1)


def drawdown() -> Recipe:
    """Compute the running maximum of the close and the drawdown from that peak."""
    close, peak = F.col("close"), F.col("_peak")
    return Recipe(
        second_pass={"_peak": Running.max(close)},
        afterwards={
            "running_max": F.when(close.isNotNull(), peak),
            "drawdown": drawdown_from_peak(close, peak),
        },
    )


def series_features() -> Recipe:
    """Return the combined recipe for all features that depend on previous bars."""
    recipes = [
        lag_columns("open"),
        move_direction("close"),
        move_direction("volume"),
        log_return(),
        cumulative_return(),
        moving_averages(),
        robust_zscore("close"),
        robust_zscore("volume"),
        rolling_iqr("close"),
        parkinson_volatility(),
        average_true_range(),
        volume_change(),
        drawdown(),
    ]
    return sum(recipes, Recipe())


def bar_features() -> dict[str, Column]:
    """Return all row-level features. These are also computed for bars with a null symbol."""
    return {
        "log_range_sq": log_range_sq(),
        "average_price": average_price(),
        **candle_features(),
        **calendar_fields(),
    }


def with_features(
    bars: DataFrame, *recipes: Recipe, series: SeriesOrder = LOG_SERIES
) -> DataFrame:
    """Clean the bars and add the columns defined by the given recipes."""
    return apply_recipes(clean_bars(bars), series, recipes)


def feature_table(
    bars: DataFrame,
    series: SeriesOrder = LOG_SERIES,
    extra: Sequence[Recipe] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per bar with the series' tie-breaker columns and the 42 feature columns.

    ``carried`` lists additional passthrough columns, from either the input or ``extra`` recipes.
    """
    features_df = with_features(bars, series_features(), *extra, series=series)
    return _to_feature_rows(features_df, series, carried)


def extend_feature_table(
    history: DataFrame | None,
    bars: DataFrame,
    series: SeriesOrder = LOG_SERIES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Incrementally compute feature rows for the bars that follow ``history``.

    The result includes the running totals needed to compute the next increment.
    """
    features_df = apply_recipe_incrementally(
        history, clean_bars(bars), series, series_features()
    )
    return _to_feature_rows(features_df, series, [*carried, TOTALS_COLUMN])


def _to_feature_rows(
    features_df: DataFrame, series: SeriesOrder, carried: Sequence[str]
) -> DataFrame:
    tie_breakers = [name for name in series.order if name not in FEATURE_COLUMNS]
    return features_df.withColumns(bar_features()).select(
        *tie_breakers, *FEATURE_COLUMNS, *carried
    )
