"""DuckDB SQL equivalents of the feature queries, using standard windows over each full series."""

from wickline.queries.ingest_sql import COMPACT_BAR_REVISIONS, FILE_BARS, OHLCV_BARS
from wickline.queries.sql_parts import (
    FINITE_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
    finite_or_null,
    to_utc,
)
from wickline.sources.schemas import FEATURE_COLUMNS, FEATURE_TYPES, NUMERIC_FEATURES

_NON_WINDOW_COLUMNS = (
    f"symbol, ts, {NUMERIC_COLUMNS}, log_range_sq, range_position, upper_shadow, lower_shadow, "
    "candle_body, candle_direction, average_price, weekday, month"
).split(", ")


def _rolling(
    agg_func: str, expr: str, width: int, min_count: int = 1, extra_args: str = ""
) -> str:
    frame = f"OVER (series ROWS {width - 1} PRECEDING)"
    agg_expr = f"{agg_func}({expr}{extra_args}) {frame}"
    return f"CASE WHEN count({expr}) {frame} >= {min_count} THEN {agg_expr} END"


def _quantile(expr: str, quantile: float, width: int, min_count: int) -> str:
    return _rolling("quantile_cont", expr, width, min_count, f", {quantile}")


def _comparison_label(
    left: str, right: str, labels: str = "'down', 'flat', 'up'"
) -> str:
    return f"[{labels}][2 + sign({left} - {right})]"


def _output_column(name: str, data_type: str) -> str:
    expr = finite_or_null(name) if data_type == "double" else name
    if name not in _NON_WINDOW_COLUMNS:
        expr = f"CASE WHEN symbol IS NOT NULL THEN {expr} END"
    return f"{expr} AS {name}"


def build_features_sql(bars_sql: str, tie_breakers: str = "") -> str:
    """Build the features and true range query. Non-empty ``tie_breakers`` start with a comma."""
    window_clause = (
        f"WINDOW series AS (PARTITION BY symbol ORDER BY ts NULLS LAST{tie_breakers})"
    )
    cumulative_frame = "OVER (series ROWS UNBOUNDED PRECEDING)"
    moving_averages = ", ".join(
        f"{_rolling('avg', name, width)} AS {name}_ma_{width}"
        for name in ("close", "open", "volume")
        for width in (5, 20)
    )
    column_types = FEATURE_TYPES | {"true_range": "double"}
    select_list = ", ".join(
        _output_column(name, data_type) for name, data_type in column_types.items()
    )
    return f"""
    WITH cleaned AS (
        SELECT * REPLACE (if(high > 0, high, NULL) AS high, if(low > 0, low, NULL) AS low)
        FROM (SELECT symbol, ts{tie_breakers}, {FINITE_NUMERIC_COLUMNS} FROM ({bars_sql}))
    ), lagged AS (
        SELECT *, lag(close) OVER series AS prev_close, lag(open) OVER series AS prev_open,
               lag(volume) OVER series AS prev_volume, {moving_averages},
               {_rolling("list", "close", 5, 2)} AS closes,
               {_quantile("close", 0.5, 20, 3)} AS close_median_20,
               {_quantile("volume", 0.5, 20, 3)} AS volume_median,
               {_quantile("close", 0.75, 20, 5)} - {_quantile("close", 0.25, 20, 5)}
                   AS close_iqr_20,
               last_value(volume IGNORE NULLS) {cumulative_frame} AS known_volume,
               CASE WHEN close IS NOT NULL THEN max(close) {cumulative_frame} END AS running_max,
               pow(ln((high + 1e-9) / (low + 1e-9)), 2) AS log_range_sq
        FROM cleaned {window_clause}
    ), changed AS (
        SELECT *, (close - prev_close) / nullif(prev_close, 0) AS simple_return,
               greatest(abs(high - low), abs(high - prev_close), abs(low - prev_close))
                   AS true_range
        FROM lagged
    ), derived AS (
        SELECT *,
               CASE WHEN close > 0 AND prev_close > 0
                    THEN ln(close + 1e-9) - ln(prev_close + 1e-9) END AS log_return,
               CASE WHEN simple_return IS NOT NULL
                     AND count(*) FILTER (prev_close = 0 AND close <> 0) {cumulative_frame} = 0
                    THEN sum(simple_return) {cumulative_frame} END AS cumulative_return,
               list_stddev_samp(closes) AS close_std_5,
               {_quantile("abs(close - close_median_20)", 0.5, 20, 3)} AS close_mad_20,
               {_quantile("abs(volume - volume_median)", 0.5, 20, 3)} AS volume_mad,
               sqrt({_rolling("avg", "log_range_sq", 10, 5)} / (4 * ln(2))) AS parkinson_10,
               {_rolling("avg", "true_range", 14, 3)} AS atr_14,
               known_volume / nullif(lag(known_volume) OVER series, 0) - 1 AS volume_change
        FROM changed {window_clause}
    )
    SELECT {select_list}{tie_breakers} FROM (
        SELECT *,
               (close - close_median_20) / nullif(1.4826 * close_mad_20, 0) AS close_robust_z_20,
               (volume - volume_median) / nullif(1.4826 * volume_mad, 0) AS volume_robust_z_20,
               (close - low) / nullif(high - low, 0) AS range_position,
               high - greatest(open, close) AS upper_shadow,
               least(open, close) - low AS lower_shadow, abs(close - open) AS candle_body,
               {_comparison_label("close", "open", "'bear', 'doji', 'bull'")} AS candle_direction,
               quote_volume / nullif(volume, 0) AS average_price,
               close / nullif(running_max, 0) - 1 AS drawdown,
               (isodow({to_utc("ts")}) - 1)::INTEGER AS weekday, month({to_utc("ts")})::INTEGER AS month,
               {_comparison_label("close", "prev_close")} AS close_move,
               {_comparison_label("volume", "prev_volume")} AS volume_move
        FROM derived)"""


_LOG_FEATURES = build_features_sql("FROM price_bars", ", bar_id")
_ALL_FEATURE_COLUMNS = ", ".join(FEATURE_COLUMNS)


def _select_bar_features(columns: str) -> str:
    return f"SELECT bar_id, symbol, ts, {columns} FROM ({_LOG_FEATURES})"


FEATURE_TABLE = f"SELECT bar_id, {_ALL_FEATURE_COLUMNS} FROM ({_LOG_FEATURES})"
FILE_FEATURES = f"SELECT {_ALL_FEATURE_COLUMNS} FROM ({build_features_sql(FILE_BARS, ', file_name, line_no')})"
CURRENT_FEATURES = f"SELECT bar_id, {_ALL_FEATURE_COLUMNS} FROM ({build_features_sql(COMPACT_BAR_REVISIONS, ', bar_id')})"

CLEAN_BARS = _select_bar_features(f"{NUMERIC_COLUMNS}, weekday, month")
BAR_LAGS_AND_MOVES = _select_bar_features(
    "prev_close, prev_open, prev_volume, close_move, volume_move"
)
BAR_RETURNS = _select_bar_features("simple_return, log_return, cumulative_return")
MOVING_AVERAGES = _select_bar_features(
    "close_ma_5, close_ma_20, open_ma_5, open_ma_20, volume_ma_5, volume_ma_20, close_std_5"
)
ROLLING_MEDIAN_IQR = _select_bar_features("close_median_20, close_iqr_20")
ROBUST_ZSCORE = _select_bar_features("close_median_20, close_mad_20, close_robust_z_20")
VOLUME_SURPRISE = _select_bar_features(
    "volume_change, volume_robust_z_20, average_price"
)
PARKINSON_VOLATILITY = _select_bar_features("log_range_sq, parkinson_10")
AVERAGE_TRUE_RANGE = _select_bar_features("true_range, atr_14")
CANDLE_SHAPE = _select_bar_features(
    "range_position, upper_shadow, lower_shadow, candle_body, candle_direction"
)
DRAWDOWN = _select_bar_features("running_max, drawdown")

ROLLING_AGGREGATES = f"""
SELECT bar_id, symbol, ts,
       {_rolling("max", "c", 200, 20)} AS close_max_200,
       {_rolling("min", "c", 200, 20)} AS close_min_200,
       {_rolling("sum", "v", 30)} AS volume_sum_30, {_quantile("c", 0.9, 50, 10)} AS close_q90_50
FROM (
    SELECT *, CASE WHEN symbol IS NOT NULL THEN {finite_or_null("close")} END AS c,
           CASE WHEN symbol IS NOT NULL THEN {finite_or_null("volume")} END AS v
    FROM price_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY ts NULLS LAST, bar_id)"""

DESCRIBE_FEATURES = f"""
SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM ({FEATURE_TABLE}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
GROUP BY feature"""

LATEST_INDICATORS = f"""
SELECT symbol, bar_id, ts, close, simple_return, close_ma_20, close_robust_z_20, atr_14, drawdown,
       count(*) OVER (PARTITION BY symbol) AS bars
FROM ({FEATURE_TABLE}) WHERE symbol IS NOT NULL
QUALIFY ts IS NOT NULL
    AND row_number() OVER (PARTITION BY symbol ORDER BY ts DESC NULLS LAST, bar_id DESC) = 1"""

TICK_INDICATORS = f"""
SELECT symbol, ts, close, simple_return, close_ma_20, close_robust_z_20, drawdown,
       count(*) OVER (PARTITION BY symbol) AS bars
FROM ({build_features_sql(OHLCV_BARS)})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""

PRICE_VOLUME_OUTLIERS = f"""
SELECT bar_id, symbol, ts, close_robust_z_20, volume_robust_z_20,
       CASE WHEN by_price AND by_volume THEN 'both' WHEN by_price THEN 'price'
            ELSE 'volume' END AS kind
FROM (
    SELECT *, abs(close_robust_z_20) > 3.5 AS by_price, abs(volume_robust_z_20) > 3.5 AS by_volume
    FROM ({FEATURE_TABLE}))
WHERE by_price OR by_volume"""

SYMBOL_RISK_SUMMARY = f"""
SELECT symbol, count(*) AS bars, count(log_return) AS return_count,
       stddev_samp(log_return) AS return_std, avg(parkinson_10) AS mean_parkinson,
       min(drawdown) AS max_drawdown,
       first(bar_id ORDER BY drawdown, ts NULLS LAST, bar_id)
           FILTER (drawdown IS NOT NULL) AS trough_bar_id,
       first(ts ORDER BY drawdown, ts NULLS LAST, bar_id) FILTER (drawdown IS NOT NULL) AS trough_ts
FROM ({FEATURE_TABLE}) WHERE symbol IS NOT NULL GROUP BY symbol"""

DAILY_BAR_MOVERS = f"""
WITH closes AS (
    SELECT symbol, {to_utc("ts")}::DATE AS bar_date, last(close ORDER BY ts, bar_id) AS close
    FROM price_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close) GROUP BY 1, 2
), changes AS (
    SELECT *, (close - prev_close) / prev_close * 100 AS change_pct
    FROM (
        SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM closes)
    WHERE prev_close <> 0
)
SELECT bar_date,
       (row_number() OVER (PARTITION BY bar_date ORDER BY abs(change_pct) DESC, symbol))::INTEGER
           AS mover_rank,
       symbol, close, prev_close, change_pct
FROM changes QUALIFY mover_rank <= 10"""
