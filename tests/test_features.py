"""Tests for bar features against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.samples import bars
from tests.support import column, day, records, table
from wickline.operators import features
from wickline.operators.series import TrailingAggregate, rolling, rolling_quantile
from wickline.sources.schemas import TABLE_SCHEMAS, parse_column_types

SERIES = {
    "worked": {
        "ts": [day(n) for n in (0, 1, 2, 3, 4, 7)],
        "high": [12, 13, 12, 9, 16, 15],
        "low": [9, 10, 8, 9, 10, 11],
        "open": [10, 11, 12, 9, 10, 15],
        "close": [11, 12, 9, 9, 15, 12],
        "volume": [100, 150, 150, 0, 200, 100],
        "quote_volume": [1050, 1800, 1500, 0, 2600, 1300],
    },
    "from zero": {"close": [0, 0, 5, 6]},
    "gap": {"close": [10, math.nan, 12, 15], "volume": [100, math.inf, 150, None]},
    "flat": {"close": [0.1] * 25},
    "no low": {"close": [10, 11], "high": [None, 12], "low": [None, 0]},
    "untimed": {"ts": [None, day(0), day(0)], "close": [3, 1, 2]},
    "huge": {"close": [1e-300, 1.7e308, 1.7e308]},
    None: {"high": [4, 4], "low": [2, 2], "open": [2, 3], "close": [3, 3]},
}

EXPECTED = [
    ("worked", "simple_return", [None, 1 / 11, -0.25, 0, 2 / 3, -0.2]),
    (
        "worked",
        "cumulative_return",
        [None, 0.090909, -0.159091, -0.159091, 0.507576, 0.307576],
    ),
    ("worked", "close_ma_5", [11, 11.5, 32 / 3, 10.25, 11.2, 11.4]),
    ("worked", "close_median_20", [None, None, 11, 10, 11, 11.5]),
    ("worked", "close_mad_20", [None, None, None, None, 2, 1.5]),
    ("worked", "close_iqr_20", [None, None, None, None, 3, 2.5]),
    ("worked", "close_robust_z_20", [None, None, None, None, 1.348982, 0.22483]),
    ("worked", "atr_14", [None, None, 10 / 3, 2.5, 3.4, 3.5]),
    ("worked", "range_position", [2 / 3, 2 / 3, 0.25, None, 5 / 6, 0.25]),
    ("worked", "volume_change", [None, 0.5, 0, -1, None, -0.5]),
    ("worked", "average_price", [10.5, 12, 10, None, 13, 13]),
    ("worked", "drawdown", [0, 0, -0.25, -0.25, 0, -0.2]),
    ("worked", "weekday", [0, 1, 2, 3, 4, 0]),
    ("worked", "candle_direction", ["bull", "bull", "bear", "doji", "bull", "bear"]),
    ("worked", "close_move", [None, "up", "down", "flat", "up", "down"]),
    ("from zero", "simple_return", [None, None, None, 0.2]),
    ("from zero", "log_return", [None, None, None, math.log(1.2)]),
    ("from zero", "cumulative_return", [None] * 4),
    ("from zero", "drawdown", [None, None, 0, 0]),
    ("gap", "running_max", [10, None, 12, 15]),
    ("gap", "close_ma_5", [10, 10, 11, 37 / 3]),
    ("gap", "cumulative_return", [None, None, None, 0.25]),
    ("gap", "volume_change", [None, 0, 0.5, 0]),
    ("gap", "volume_move", [None] * 4),
    ("flat", "close_mad_20", [None] * 4 + [0] * 21),
    ("flat", "close_robust_z_20", [None] * 25),
    ("no low", "low", [None, None]),
    ("no low", "upper_shadow", [None, 1]),
    ("untimed", "prev_close", [2, None, 1]),
    ("untimed", "month", [None, 1, 1]),
    ("huge", "simple_return", [None, None, 0]),
    (None, "prev_close", [None, None]),
    (None, "close_ma_5", [None, None]),
    (None, "candle_direction", ["bull", "doji"]),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for symbol, values in SERIES.items():
        rows += bars(symbol, len(rows), **values)
    return table(spark, "price_bars", rows[::-1])


@pytest.fixture(scope="module")
def derived(log):
    features_df = features.feature_table(log)
    assert dict(features_df.dtypes) == parse_column_types(TABLE_SCHEMAS["features"])
    return records(features_df, "bar_id")


def get_symbol_column(rows, symbol, column_name):
    return column([row for row in rows if row["symbol"] == symbol], column_name)


@pytest.mark.parametrize(("symbol", "name", "expected"), EXPECTED)
def test_features_match_hand_computed_values(derived, symbol, name, expected):
    assert get_symbol_column(derived, symbol, name) == pytest.approx(expected, abs=1e-6)


def test_constant_closes_have_exactly_zero_std_and_iqr(derived):
    assert set(get_symbol_column(derived, "flat", "close_std_5")) == {None, 0.0}
    assert set(get_symbol_column(derived, "flat", "close_iqr_20")) == {None, 0.0}


def test_no_value_is_nan_or_infinite(derived):
    float_values = [
        value for row in derived for value in row.values() if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))


def test_options_and_custom_rolling_aggregates(log):
    feature_specs = (
        features.cumulative_return(skip_infinite=True),
        features.volume_change(fill_gaps=False),
        features.average_true_range(),
        rolling("product_2", "close", F.product, width=2, min_count=2),
        rolling_quantile("q25_3", "close", 0.25, width=3, min_count=2),
    )
    rows = records(features.with_features(log, *feature_specs), "bar_id")
    assert get_symbol_column(rows, "from zero", "cumulative_return") == [
        None,
        None,
        None,
        0.2,
    ]
    assert get_symbol_column(rows, "gap", "volume_change") == [None] * 4
    assert get_symbol_column(rows, "no low", "true_range") == [None, 2]
    assert get_symbol_column(rows, None, "true_range") == [None, None]
    assert get_symbol_column(rows, "gap", "product_2") == [None, None, None, 180]
    assert get_symbol_column(rows, "gap", "q25_3") == [None, None, 10.5, 12.75]


def test_rejects_invalid_window_arguments(spark):
    with pytest.raises(ValueError, match="cannot hold"):
        TrailingAggregate(F.col("close"), F.avg, width=3, min_count=4)
    with pytest.raises(ValueError, match="between 0 and 1"):
        rolling_quantile("q", "close", 1.5, width=3)
