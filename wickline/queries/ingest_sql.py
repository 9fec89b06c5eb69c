"""DuckDB SQL equivalents of the ingest queries."""

from wickline.queries.sql_parts import (
    FINITE_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
    explode_json_array,
    finite_or_null,
    parse_number,
    to_utc,
    whole,
)
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS

_FETCHED_BARS = f"""
SELECT *, to_timestamp(epoch_s) AS ts FROM (
    SELECT payload_id, place AS bar_no, run_id, symbol, fetched_at,
           {whole("(element ->> 'time')")} AS epoch_s,
           {parse_number("(element ->> 'high')")} AS high, {parse_number("(element ->> 'low')")} AS low,
           {parse_number("(element ->> 'open')")} AS open, {parse_number("(element ->> 'close')")} AS close,
           {parse_number("(element ->> 'volumefrom')")} AS volume,
           {parse_number("(element ->> 'volumeto')")} AS quote_volume
    FROM ({explode_json_array("(SELECT DISTINCT * FROM history_payloads)", "$.Data.Data")}))"""

FLATTEN_HISTORY = f"""
SELECT payload_id, bar_no, run_id, symbol, epoch_s, ts, {NUMERIC_COLUMNS} FROM ({_FETCHED_BARS})"""

LATEST_FETCHED_BARS = f"""
SELECT symbol, ts, {NUMERIC_COLUMNS}, fetched_at, payload_id FROM ({_FETCHED_BARS}) WHERE ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, ts ORDER BY fetched_at DESC, payload_id DESC, bar_no DESC)"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) + bool_or({name} IS NULL)::INT > 1 THEN '{name}' END"
    for name in BAR_NUMERIC_COLUMNS
)

RESTATED_BARS = f"""
WITH deliveries AS (
    SELECT *, row_number() OVER (bar ORDER BY fetched_at, payload_id, bar_no) AS delivery,
           dense_rank() OVER (bar ORDER BY {NUMERIC_COLUMNS}) AS version,
           min(fetched_at) OVER (PARTITION BY symbol, ts, {NUMERIC_COLUMNS}) AS version_since
    FROM ({_FETCHED_BARS}) WHERE ts IS NOT NULL WINDOW bar AS (PARTITION BY symbol, ts)
), bars AS (
    SELECT symbol, ts, max(version) AS versions,
           CASE WHEN count(DISTINCT version) FILTER (epoch(fetched_at) >= epoch_s + 86400) > 1
                THEN 'restated' ELSE 'completed' END AS cause,
           concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed, min(fetched_at) AS first_fetched_at,
           last(version_since ORDER BY delivery) AS known_since,
           first(close ORDER BY delivery) AS first_close, last(close ORDER BY delivery) AS close
    FROM deliveries GROUP BY symbol, ts
)
SELECT * EXCLUDE (moved), CASE WHEN isfinite(moved) THEN moved END AS close_change_pct
FROM (SELECT *, (close - first_close) / nullif(first_close, 0) * 100 AS moved FROM bars)
WHERE versions > 1"""

_COINS = f"""
SELECT run_id, place AS coin_rank, nullif(element ->> '$.CoinInfo.Name', '') AS short_name,
       nullif(element ->> '$.CoinInfo.FullName', '') AS full_name,
       nullif(element ->> 'symbol', '') AS own_symbol
FROM ({explode_json_array("coin_listings", "$.Data")})"""

FLATTEN_COIN_LISTING = f"""
SELECT run_id, coin_rank, coalesce(short_name, own_symbol) AS symbol,
       coalesce(full_name, short_name, 'Unknown') AS coin_name
FROM ({_COINS})"""

CRAWLS_WITHOUT_COINS = f"""
SELECT run_id, fetched_at,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(doc, '$.Data') = 'ARRAY' THEN 'empty_list' ELSE 'no_list' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM coin_listings)
WHERE run_id NOT IN (SELECT run_id FROM ({_COINS}))"""

TOP_COINS = f"""
SELECT run_id, coin_rank, coalesce(full_name, short_name, 'Unknown') AS coin_name,
       coalesce(short_name, 'Unknown') AS shown_symbol
FROM ({_COINS}) WHERE coin_rank <= 10"""

_LISTED_BARS = f"""
SELECT * FROM ({FLATTEN_COIN_LISTING})
LEFT JOIN (
    SELECT run_id, symbol, last(payload_id ORDER BY fetched_at, payload_id) AS payload_id
    FROM history_payloads GROUP BY ALL) USING (run_id, symbol)
LEFT JOIN ({_FETCHED_BARS}) USING (run_id, symbol, payload_id)"""

CRAWL_BARS = f"""
SELECT run_id, symbol, strftime({to_utc("ts")}, '%Y-%m-%d %H:%M:%S') AS datetime_text, epoch_s,
       {NUMERIC_COLUMNS}
FROM ({_LISTED_BARS}) WHERE bar_no IS NOT NULL"""

LATEST_LISTED_BARS = f"""
SELECT symbol, ts, {NUMERIC_COLUMNS} FROM ({_LISTED_BARS}) WHERE ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, ts ORDER BY fetched_at DESC, payload_id DESC, bar_no DESC)"""

INGEST_STATUS = f"""
SELECT run_id, coin_rank, symbol, if(count(bar_no) > 0, 'success', 'error') AS status,
       count(bar_no) AS records
FROM ({_LISTED_BARS}) GROUP BY run_id, coin_rank, symbol"""

INGEST_SUMMARY = f"""
SELECT run_id, {to_utc("fetched_at")}::DATE AS run_date, count(coin_rank) > 0 AS completed,
       count(coin_rank) AS total_coins, count(*) FILTER (status = 'success') AS successful,
       count(*) FILTER (status = 'error') AS failed,
       coalesce(sum(records), 0)::BIGINT AS total_records
FROM coin_listings LEFT JOIN ({INGEST_STATUS}) USING (run_id) GROUP BY run_id, fetched_at"""

CRAWL_REPLACEMENTS = f"""
WITH crawls AS (
    SELECT run_id, completed, total_records,
           last_value(if(completed, run_id, NULL) IGNORE NULLS) OVER so_far AS after,
           lag(if(completed, run_id, NULL) IGNORE NULLS) OVER so_far AS before
    FROM ({INGEST_SUMMARY}) JOIN coin_listings USING (run_id)
    WINDOW so_far AS (ORDER BY fetched_at, run_id)
), bars AS (
    SELECT run_id AS file, symbol, epoch_s, arg_max([{NUMERIC_COLUMNS}], bar_no) AS numbers
    FROM ({_LISTED_BARS}) WHERE epoch_s IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT run_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'lost'
                        WHEN old IS DISTINCT FROM new THEN 'revised' ELSE 'unchanged' END AS change
    FROM (SELECT run_id, symbol, epoch_s, numbers AS old FROM crawls JOIN bars ON file = before)
    FULL JOIN (SELECT run_id, symbol, epoch_s, numbers AS new FROM crawls JOIN bars ON file = after)
    USING (run_id, symbol, epoch_s)
)
SELECT run_id, completed, after AS current_run_id, coalesce(records, 0) AS records,
       count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'lost') AS lost,
       count(*) FILTER (change = 'revised') AS revised,
       count(*) FILTER (change = 'unchanged') AS unchanged
FROM crawls LEFT JOIN changes USING (run_id)
LEFT JOIN (SELECT run_id AS after, total_records AS records FROM crawls) USING (after)
GROUP BY ALL"""

_PARSED_NUMERIC_COLUMNS = ", ".join(
    f"{parse_number(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(BAR_NUMERIC_COLUMNS, start=4)
)

FILE_BARS = f"""
SELECT file_name, line_no, nullif(fields[1], '') AS symbol,
       CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = fields[2]
            THEN to_timestamp(epoch(parsed)) END AS ts,
       {_PARSED_NUMERIC_COLUMNS}
FROM (
    SELECT *, string_split(line_text, '|') AS fields,
           try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS parsed
    FROM bar_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"""

READ_BARS_CSV = f"SELECT symbol, ts, {NUMERIC_COLUMNS} FROM ({FILE_BARS})"

WRITE_BARS_CSV = f"""
SELECT nullif(symbol, '') AS symbol, strftime({to_utc("ts")}, '%Y-%m-%d %H:%M:%S') AS datetime_text,
       floor(epoch(ts))::BIGINT AS epoch_s, {FINITE_NUMERIC_COLUMNS}
FROM price_bars"""

UNION_BARS = f"""
SELECT symbol, ts, {FINITE_NUMERIC_COLUMNS} FROM price_bars
UNION ALL {READ_BARS_CSV}
UNION ALL SELECT symbol, ts, {NUMERIC_COLUMNS} FROM ({_FETCHED_BARS})"""

BARS_FOR_UNIVERSE = f"""
SELECT bar_id, symbol, ts, {FINITE_NUMERIC_COLUMNS} FROM price_bars
WHERE symbol IN (SELECT symbol FROM ({FLATTEN_COIN_LISTING}))"""

BAR_QUALITY_REPORT = f"""
SELECT symbol, count(*) AS bars, count(*) - count(ts) AS no_time,
       count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in BAR_NUMERIC_COLUMNS)}) AS missing_values,
       count(*) FILTER ({" OR ".join(f"NOT isfinite({name})" for name in BAR_NUMERIC_COLUMNS)}) AS non_finite,
       count(*) FILTER ({finite_or_null("high")} <= 0 OR {finite_or_null("low")} <= 0) AS non_positive_range,
       count(*) FILTER (close = 0) AS zero_closes,
       count(ts) - count(DISTINCT ts) AS repeated_times,
       coalesce(max(day) - min(day) + 1, 0) - count(DISTINCT day) AS missing_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, {to_utc("ts")}::DATE AS day FROM price_bars) GROUP BY symbol"""

COMPACT_BAR_REVISIONS = f"""
SELECT symbol, ts, bar_id, {FINITE_NUMERIC_COLUMNS}, fetched_at,
       count(*) OVER (PARTITION BY symbol, ts) AS versions
FROM price_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, bar_id DESC) = 1"""

BACKFILL_REQUESTS = f"""
WITH priced AS (
    SELECT DISTINCT symbol, {to_utc("ts")}::DATE AS d FROM ({COMPACT_BAR_REVISIONS}) WHERE close > 0
), calendar AS (
    SELECT symbol, newest - age::INT AS d, age, (age // 1826)::INT AS page
    FROM (SELECT symbol, max(d) AS newest, unnest(range(max(d) - min(d))) AS age
          FROM priced GROUP BY symbol)
), gaps AS (
    SELECT symbol, page, min(d) AS first_day, max(d) AS last_day, count(*) AS n
    FROM (SELECT *, age - row_number() OVER (PARTITION BY symbol ORDER BY age) AS gap
          FROM calendar ANTI JOIN priced USING (symbol, d))
    GROUP BY symbol, page, gap
)
SELECT symbol, page, min(first_day) AS first_day, max(last_day) AS last_day, count(*) AS gaps,
       sum(n)::BIGINT AS missing_days, max(n) AS longest_gap
FROM gaps GROUP BY symbol, page"""

_MERGED_VALUES = ", ".join(
    f"if(f.ts IS NULL OR f.fetched_at < s.fetched_at, s.{name}, f.{name}) AS {name}"
    for name in (*BAR_NUMERIC_COLUMNS, "fetched_at")
)

UPSERT_FETCHED_BARS = f"""
SELECT symbol, ts, {_MERGED_VALUES},
       CASE WHEN s.ts IS NULL THEN 'insert'
            WHEN f.fetched_at >= s.fetched_at THEN 'update' ELSE 'keep' END AS action
FROM ({COMPACT_BAR_REVISIONS}) s FULL JOIN ({LATEST_FETCHED_BARS}) f USING (symbol, ts)"""

OHLCV_BARS = f"""
SELECT symbol, to_timestamp(epoch({to_utc("traded_at")}::DATE)) AS ts,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY traded_at, trade_id) AS open,
       last(price ORDER BY traded_at, trade_id) AS close,
       sum(amount) AS volume, sum(price * amount) AS quote_volume, count(*) AS trades
FROM (SELECT DISTINCT *, coalesce({finite_or_null("quantity")}, 0) AS amount FROM trade_ticks)
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND isfinite(price)
GROUP BY 1, 2"""
