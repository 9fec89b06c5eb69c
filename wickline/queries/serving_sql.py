"""The catalog, scoring-input and request queries in DuckDB SQL."""

from wickline.learning.labels import MODEL_INPUTS
from wickline.queries.features_sql import FEATURE_TABLE, build_features_sql
from wickline.queries.ingest_sql import LATEST_LISTED_BARS
from wickline.queries.sql_parts import finite_or_null, is_number, parse_number

_CATALOG = """
SELECT *, model_type || '_' || algorithm AS name FROM (
    SELECT object_key, coalesce(intact, false) AS loads,
           CASE len(p) WHEN 1 THEN 'legacy' WHEN 2 THEN 'rejected' ELSE 'versioned' END AS status,
           CASE len(p) WHEN 1 THEN if(p[1] IN ('LogReg', 'SVM'), 'classifier', 'regressor')
                       WHEN 2 THEN NULL ELSE p[1] END AS model_type,
           CASE len(p) WHEN 1 THEN lower(p[1]) WHEN 2 THEN NULL ELSE p[2] END AS algorithm,
           CASE len(p) WHEN 1 THEN '20250729-2130' ELSE p[3] END AS version
    FROM (
        SELECT *, string_split(replace(string_split(object_key, '/')[-1], '.joblib', ''), '_') AS p
        FROM model_artifacts
        WHERE starts_with(object_key, 'models/') AND ends_with(object_key, '.joblib')))"""

SCAN_CATALOG = (
    f"SELECT object_key, status, name, model_type, algorithm, version FROM ({_CATALOG})"
)

SERVED_MODELS = f"""
SELECT name, model_type, algorithm, version, object_key, artifacts, failed
FROM ({_CATALOG}) JOIN (
    SELECT max(object_key) FILTER (loads) AS object_key, count(*) AS artifacts,
           count(*) FILTER (NOT loads) AS failed
    FROM ({_CATALOG}) WHERE status <> 'rejected' GROUP BY name) USING (object_key)"""

CATALOG_STATUS = f"""
SELECT count(*) AS total_models, coalesce(list(name ORDER BY name), []) AS models,
       coalesce(list(version ORDER BY name), []) AS versions, count(*) > 0 AS healthy
FROM ({SERVED_MODELS})"""

FILE_DATES = """
SELECT object_key, nullif(regexp_extract(object_key, '^data/([^/]+)/', 1), '') AS symbol,
       TRY_CAST(regexp_extract(object_key, '_([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[.]csv$', 1) AS DATE)
           AS file_date
FROM scoring_files"""

READ_LATEST_FILES = f"""
WITH newest AS (
    SELECT symbol, object_key, file_date,
           [line FOR line IN regexp_split_to_array(body, '\\r?\\n') IF line <> ''] AS lines
    FROM ({FILE_DATES}) JOIN scoring_files USING (object_key)
    WHERE symbol IS NOT NULL AND file_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY file_date DESC, object_key) = 1
), numbered AS (
    SELECT symbol, object_key, file_date, string_split(lines[1], ',') AS header,
           unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1)::INTEGER AS row_no
    FROM newest
)
SELECT symbol, row_no, column_no, object_key, file_date, header[column_no] AS column_name,
       nullif(string_split(line, ',')[column_no], '') AS cell
FROM (SELECT *, generate_subscripts(header, 1)::INTEGER AS column_no FROM numbered)"""

SCORING_INPUTS = f"""
SELECT symbol, column_no, object_key, column_name,
       last(coalesce({parse_number("cell")}, 0) ORDER BY row_no) AS value, count(*) AS rows_used
FROM ({READ_LATEST_FILES}) WHERE column_name NOT IN ('data', 'ativo', 'timestamp', 'date')
GROUP BY 1, 2, 3, 4
HAVING bool_and(cell IS NULL OR cell IN ('NaN', 'null', 'inf', '-inf') OR {is_number("cell")})"""

NUMERIC_ZERO_FILL = f"""
SELECT symbol, bar_id, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in MODEL_INPUTS)}
FROM ({FEATURE_TABLE}) WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC) = 1"""

_REQUESTS = r"""
SELECT DISTINCT request_id, requested_at,
       nullif(upper(replace(regexp_replace(
           symbol, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'ß', 'ss')), '') AS symbol
FROM predict_requests"""

NORMALIZE_SYMBOLS = (
    f"SELECT request_id, symbol, symbol IS NOT NULL AS accepted FROM ({_REQUESTS})"
)

REQUEST_BARS_ASOF = f"""
SELECT request_id, symbol, rows_known, newest.bar_id AS bar_id, newest.ts AS ts,
       {finite_or_null("newest.close")} AS close
FROM (
    SELECT request_id, r.symbol, count(bar_id) AS rows_known,
           max({{'ts': ts, 'fetched_at': fetched_at, 'bar_id': bar_id, 'close': close}}) AS newest
    FROM ({_REQUESTS}) r
    LEFT JOIN (FROM price_bars WHERE ts IS NOT NULL) b
        ON r.symbol = b.symbol AND fetched_at <= requested_at
    WHERE r.symbol IS NOT NULL GROUP BY 1, 2)"""

# The response and forecast columns that do not depend on a fitted model.
REQUEST_STATUS = f"""
SELECT request_id, symbol,
       CASE WHEN symbol IS NULL THEN 'blank' WHEN bar_id IS NULL THEN 'no_data'
            ELSE 'ok' END AS status,
       bar_id, coalesce(n, 0) AS rows_used, if(bar_id IS NULL, 0, 3) AS total_models
FROM ({_REQUESTS}) LEFT JOIN (
    SELECT symbol, last(bar_id ORDER BY ts NULLS FIRST, bar_id) AS bar_id, count(*) AS n
    FROM price_bars GROUP BY symbol HAVING count(ts) > 0) USING (symbol)"""

FORECAST_BARS = f"""
SELECT symbol, count(*) OVER (PARTITION BY symbol) AS bars, ts, close, simple_return, close_ma_20,
       drawdown
FROM ({build_features_sql(LATEST_LISTED_BARS)})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""
