"""The label, fold, preprocessing and baseline queries in DuckDB SQL."""

from wickline.learning.labels import MODEL_INPUTS
from wickline.queries.features_sql import FEATURE_TABLE

_INPUT_COLUMNS = ", ".join(MODEL_INPUTS)

_WITH_FOLDS = f"""
WITH labelled AS MATERIALIZED (
    SELECT *, if(next_close > close, 1, 0) AS next_direction,
           row_number() OVER (ORDER BY ts NULLS LAST, symbol, bar_id) - 1 AS row_idx
    FROM (
        SELECT *,
               lead(close) OVER (PARTITION BY symbol ORDER BY ts NULLS LAST, bar_id) AS next_close
        FROM ({FEATURE_TABLE}))
    WHERE symbol IS NOT NULL AND next_close IS NOT NULL
), folds AS (
    SELECT fold, n - (5 - fold) * (n // 6) AS train_rows, n // 6 AS test_rows
    FROM (SELECT unnest([0, 1, 2, 3, 4]) AS fold, count(*) AS n FROM labelled) WHERE n >= 6
), trained AS (
    SELECT fold, labelled.* FROM folds JOIN labelled ON row_idx < train_rows
), tested AS (
    SELECT fold, labelled.*
    FROM folds JOIN labelled ON row_idx >= train_rows AND row_idx < train_rows + test_rows
)"""

TRAINING_LABELS = f"""{_WITH_FOLDS}
SELECT bar_id, symbol, ts, close, next_close, next_direction FROM labelled"""

CHRONOLOGICAL_INDEX = f"{_WITH_FOLDS} SELECT bar_id, symbol, ts, row_idx FROM labelled"

TIME_SERIES_FOLDS = f"""{_WITH_FOLDS}
SELECT fold, train_rows, test_rows, s.bar_id AS first_test_bar_id, e.bar_id AS last_test_bar_id,
       t.ts AS train_end_ts, s.ts AS test_start_ts, e.ts AS test_end_ts,
       (SELECT count(*) FROM (SELECT min(row_idx) AS debut FROM labelled GROUP BY symbol)
        WHERE debut BETWEEN s.row_idx AND e.row_idx) AS unseen_symbols
FROM folds JOIN labelled t ON t.row_idx = train_rows - 1 JOIN labelled s ON s.row_idx = train_rows
JOIN labelled e ON e.row_idx = train_rows + test_rows - 1"""

ONE_HOT_SYMBOLS = f"""{_WITH_FOLDS}, categories AS (
    SELECT symbol AS filled_symbol, count(*) AS n,
           (row_number() OVER (ORDER BY symbol) - 1)::INTEGER AS hot_index
    FROM trained WHERE fold = 4 GROUP BY symbol
), filled AS (
    SELECT bar_id, coalesce(symbol, (
        SELECT first(filled_symbol ORDER BY n DESC, hot_index) FROM categories)) AS filled_symbol
    FROM price_bars
)
SELECT bar_id, filled_symbol, hot_index, (SELECT count(*) FROM categories)::INTEGER AS width
FROM filled LEFT JOIN categories USING (filled_symbol)"""

TRAINING_VALUES = f"""{_WITH_FOLDS}
SELECT fold, feature, x FROM trained UNPIVOT INCLUDE NULLS (x FOR feature IN ({_INPUT_COLUMNS}))"""

FOLD_INPUT_STATISTICS = f"""
SELECT fold, feature, count(*) - count(x) AS missing, fill_value,
       if(min(x) = max(x), fill_value, avg(coalesce(x, fill_value))) AS center,
       if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill_value))) AS scale
FROM (SELECT *, median(x) OVER (PARTITION BY fold, feature) AS fill_value FROM ({TRAINING_VALUES}))
GROUP BY fold, feature, fill_value"""

FOLD_INPUT_DRIFT = f"""{_WITH_FOLDS}, cells AS MATERIALIZED (
    SELECT fold, is_test, feature, x
    FROM (SELECT false AS is_test, * FROM trained UNION ALL SELECT true, * FROM tested)
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({_INPUT_COLUMNS}))
), fitted AS (
    SELECT fold, feature, xs[1] AS lowest, xs[-1] AS highest,
           [xs[floor(p)::INT] + (xs[ceil(p)::INT] - xs[floor(p)::INT]) * (p - floor(p))
            FOR p IN [1 + (len(xs) - 1) * k / 8 FOR k IN range(1, 8)]] AS edges
    FROM (SELECT fold, feature, list(x ORDER BY x) AS xs
          FROM cells WHERE NOT is_test AND x IS NOT NULL GROUP BY ALL)
), bins AS (
    SELECT fold, feature,
           CASE WHEN x IS NOT NULL THEN
               coalesce(len([e FOR e IN edges IF x - e > 1e-9 * abs(e) + 1e-13]), 0) END AS bin,
           count(*) FILTER (NOT is_test) AS a, count(*) FILTER (is_test) AS b,
           count(*) FILTER (lowest - x > 1e-9 * abs(x) + 1e-13
                            OR x - highest > 1e-9 * abs(highest) + 1e-13) AS beyond
    FROM cells LEFT JOIN fitted USING (fold, feature) GROUP BY ALL
), shares AS (
    SELECT *, greatest(a / sum(a) OVER whole, 1e-4) AS p, greatest(b / sum(b) OVER whole, 1e-4) AS q
    FROM bins WINDOW whole AS (PARTITION BY fold, feature)
)
SELECT fold, feature, sum(a)::BIGINT AS train_rows, sum(b)::BIGINT AS test_rows,
       sum(if(bin IS NULL, a, 0))::BIGINT AS train_missing,
       sum(if(bin IS NULL, b, 0))::BIGINT AS test_missing,
       sum(beyond)::BIGINT AS beyond_range, sum((q - p) * ln(q / p)) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'shifted'
            ELSE 'drifted' END AS verdict
FROM shares GROUP BY fold, feature"""

_SCALED_COLUMNS = ", ".join(
    f"max(scaled) FILTER (feature = '{name}') AS {name}" for name in MODEL_INPUTS
)

PREPROCESS_INPUTS = f"""{_WITH_FOLDS}, cells AS (
    SELECT bar_id, feature, x FROM labelled UNPIVOT INCLUDE NULLS (x FOR feature IN ({_INPUT_COLUMNS}))
)
SELECT bar_id, if(bar_id IN (SELECT bar_id FROM tested WHERE fold = 4), 'test', 'train') AS split,
       {_SCALED_COLUMNS}
FROM (
    SELECT bar_id, feature, (coalesce(x, fill_value) - center) / scale AS scaled
    FROM cells JOIN ({FOLD_INPUT_STATISTICS}) USING (feature) WHERE fold = 4)
GROUP BY bar_id"""

REGRESSION_METRICS = f"""{_WITH_FOLDS}
SELECT model, fold, count(miss) AS scored, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       100 * avg(abs(miss / nullif(next_close, 0))) AS mape
FROM (
    SELECT fold, next_close, unnest(['last_close', 'mean_5', 'mean_20']) AS model,
           next_close - unnest([close, close_ma_5, close_ma_20]) AS miss
    FROM tested)
GROUP BY model, fold"""

CLASSIFICATION_METRICS = f"""{_WITH_FOLDS}, counts AS (
    SELECT model, fold, count(*) FILTER (said AND rose) AS tp,
           count(*) FILTER (said AND NOT rose) AS fp, count(*) FILTER (NOT said AND rose) AS fn,
           count(*) FILTER (NOT said AND NOT rose) AS tn
    FROM (
        SELECT fold, next_direction = 1 AS rose,
               unnest(['momentum', 'bull_candle', 'always_up']) AS model,
               coalesce(unnest([close_move = 'up', candle_direction = 'bull', true]), false) AS said
        FROM tested)
    GROUP BY model, fold
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM counts"""

ROC_AUC = f"""{_WITH_FOLDS}, scores AS (
    SELECT fold, next_direction = 1 AS rose, unnest(['momentum', 'close_in_range']) AS model,
           unnest([simple_return, range_position]) AS score
    FROM tested
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, fold ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT model, fold, count(score) FILTER (rose) AS positives,
       count(score) FILTER (NOT rose) AS negatives,
       (sum(mid_rank) FILTER (rose AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model, fold"""

FOLD_SUMMARY = f"""
SELECT model, metric, count(x)::INTEGER AS folds, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (
    SELECT model, unnest(['mae', 'rmse', 'mape']) AS metric, unnest([mae, rmse, mape]) AS x
    FROM ({REGRESSION_METRICS})
    UNION ALL
    SELECT model, unnest(['accuracy', 'f1']), unnest([accuracy, f1]) FROM ({CLASSIFICATION_METRICS})
    UNION ALL
    SELECT model, 'auc', auc FROM ({ROC_AUC}))
GROUP BY model, metric"""
