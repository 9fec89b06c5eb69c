"""The listing and snapshot queries in DuckDB SQL."""

from wickline.queries.sql_parts import (
    explode_json_array,
    json_object_or_null,
    parse_number,
    to_utc,
    whole,
)


def _millis_to_timestamp(millis: str) -> str:
    return f"make_timestamptz(({millis}) * 1000)"


def _object_key(ts: str) -> str:
    day = f"strftime({to_utc(ts)}, '%Y-%m-%d')"
    time = f"strftime({to_utc(ts)}, '%H-%M-%S-%g')"
    return f"concat('data/', {day}, '/', symbol, '/', {day}, 'T', {time}, 'Z.json')"


FLATTEN_EXCHANGE_SYMBOLS = f"""
SELECT poll_id, place AS list_position, element ->> 'symbol' AS symbol,
       element ->> 'status' AS status,
       {_millis_to_timestamp(whole(f"(({json_object_or_null('body')}) ->> 'serverTime')"))} AS server_time
FROM ({explode_json_array("exchange_listings", "$.symbols")})"""

ACTIVE_SYMBOLS = f"""
SELECT poll_id, symbol, min(list_position) AS list_position, server_time
FROM ({FLATTEN_EXCHANGE_SYMBOLS}) WHERE status = 'TRADING' AND symbol <> ''
GROUP BY poll_id, symbol, server_time"""

STATUS_COUNTS = f"""
SELECT DISTINCT poll_id, status, count(*) OVER (PARTITION BY poll_id, status) AS pairs,
       count(*) OVER (PARTITION BY poll_id) AS total_pairs,
       count(*) FILTER (status = 'TRADING') OVER (PARTITION BY poll_id) AS active_pairs
FROM (SELECT poll_id, coalesce(status, 'undefined') AS status FROM ({FLATTEN_EXCHANGE_SYMBOLS}))"""

ASSEMBLED_SNAPSHOTS = f"""
WITH answers AS (
    SELECT poll_id, symbol, endpoint, fetched_at, {json_object_or_null("body")} AS doc FROM market_responses
    QUALIFY 1 = row_number() OVER (
        PARTITION BY poll_id, symbol, endpoint ORDER BY fetched_at DESC, response_id DESC)
)
SELECT poll_id, symbol, greatest(t.fetched_at, p.fetched_at, b.fetched_at) AS ts,
       {_object_key("ts")} AS object_key, p.doc ->> 'price' AS price, t.doc ->> 'volume' AS volume,
       t.doc ->> 'quoteVolume' AS quote_volume, {whole("(t.doc ->> 'count')")} AS trade_count,
       json_array_length(b.doc, '$.bids')::INTEGER AS bid_levels,
       json_array_length(b.doc, '$.asks')::INTEGER AS ask_levels
FROM ({ACTIVE_SYMBOLS})
JOIN (FROM answers WHERE endpoint = 'ticker_24hr') t USING (poll_id, symbol)
JOIN (FROM answers WHERE endpoint = 'ticker_price') p USING (poll_id, symbol)
JOIN (FROM answers WHERE endpoint = 'order_book') b USING (poll_id, symbol)
WHERE t.doc IS NOT NULL AND p.doc IS NOT NULL
  AND json_type(b.doc, '$.bids') = 'ARRAY' AND json_type(b.doc, '$.asks') = 'ARRAY'"""

POLL_SUMMARY = f"""
SELECT poll_id, coalesce(l.n, 0) AS listed, coalesce(a.n, 0) AS active,
       coalesce(s.n, 0) AS successful, coalesce(a.n, 0) - coalesce(s.n, 0) AS failed
FROM exchange_listings
LEFT JOIN (SELECT poll_id, count(*) n FROM ({FLATTEN_EXCHANGE_SYMBOLS}) GROUP BY 1) l
    USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) n FROM ({ACTIVE_SYMBOLS}) GROUP BY 1) a USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) n FROM ({ASSEMBLED_SNAPSHOTS}) GROUP BY 1) s USING (poll_id)"""

_SNAPSHOTS = f"""
SELECT DISTINCT ON (snapshot_id) *, {to_utc("ts")}::DATE AS snapshot_date FROM ticker_snapshots"""

_QUOTES = f"""
SELECT snapshot_id, snapshot_date, symbol, ts, {parse_number("ticker_price.price")} AS price,
       {parse_number("ticker_24hr.last_price")} AS last_price, {parse_number("ticker_24hr.volume")} AS volume,
       {parse_number("ticker_24hr.quote_volume")} AS quote_volume, ticker_24hr.trade_count AS trade_count,
       {_millis_to_timestamp("ticker_24hr.close_time")} AS close_time, ticker_price.price AS price_text,
       (row_number() OVER (
           PARTITION BY snapshot_date, symbol ORDER BY ts DESC, snapshot_id DESC))::INT AS recency
FROM ({_SNAPSHOTS}) WHERE symbol <> ''"""

READ_SNAPSHOTS = f"SELECT * EXCLUDE (price_text, recency) FROM ({_QUOTES})"

SNAPSHOT_KEYS = f"""
SELECT {_object_key("ts")} AS object_key, snapshot_date, symbol, count(*) AS snapshots
FROM ({_QUOTES}) GROUP BY ALL"""

ORDER_BOOK_DEPTH = f"""
SELECT snapshot_id, symbol, ts, len(order_book.bids)::INTEGER AS bid_levels,
       len(order_book.asks)::INTEGER AS ask_levels
FROM ({_SNAPSHOTS})"""

DAILY_RECORD_COUNTS = (
    f"SELECT snapshot_date, count(*) AS records FROM ({_SNAPSHOTS}) GROUP BY 1"
)

DAILY_SYMBOLS = (
    f"SELECT snapshot_date, symbol, count(*) AS snapshots FROM ({_QUOTES}) GROUP BY ALL"
)

LATEST_SNAPSHOTS = f"""
SELECT snapshot_date, symbol, recency, snapshot_id, ts, price_text FROM ({_QUOTES})
WHERE recency <= 10"""

LATEST_VOLUME = f"""
SELECT snapshot_date, symbol, ts, volume, quote_volume, trade_count FROM ({_QUOTES})
WHERE recency = 1"""

PRICE_CHANGE = f"""
SELECT snapshot_date, symbol, n.ts, n.price, p.price AS prev_price, n.price - p.price AS change,
       (n.price - p.price) / nullif(p.price, 0) * 100 AS change_pct
FROM ({_QUOTES}) n JOIN ({_QUOTES}) p USING (snapshot_date, symbol)
WHERE n.recency = 1 AND p.recency = 2"""

_LABELS = """
if(change_pct > 0, 'up', 'down') AS direction,
if(change_pct < 0, '-', '') || printf('%.2f', round(abs(change_pct), 2)) AS change_text"""

TOP_MOVERS = f"""
SELECT snapshot_date,
       (row_number() OVER (
           PARTITION BY snapshot_date ORDER BY abs(change_pct) DESC NULLS LAST, symbol))::INTEGER
           AS mover_rank,
       symbol, ts, price, prev_price, change, change_pct, {_LABELS}
FROM ({PRICE_CHANGE}) QUALIFY mover_rank <= 10"""

WATCHLIST_CHANGES = f"""
SELECT snapshot_date, symbol, price, prev_price, change_pct, {_LABELS}
FROM ({PRICE_CHANGE}) WHERE symbol IN (SELECT symbol FROM watched_pairs)"""

MARKET_REPORT = f"""
WITH places AS (
    SELECT snapshot_date, 'movers' AS section, mover_rank AS place, symbol, direction
    FROM ({TOP_MOVERS}) WHERE mover_rank <= 5
    UNION ALL
    SELECT snapshot_date, 'watched',
           (row_number() OVER (PARTITION BY snapshot_date ORDER BY symbol))::INTEGER,
           symbol, direction
    FROM ({WATCHLIST_CHANGES})
)
SELECT snapshot_date, 'totals' AS section, 1 AS place, records FROM ({DAILY_RECORD_COUNTS})
UNION ALL BY NAME
SELECT snapshot_date, section, place, symbol, price, change, change_pct, direction, volume,
       quote_volume
FROM places JOIN ({PRICE_CHANGE}) USING (snapshot_date, symbol)
JOIN ({LATEST_VOLUME}) USING (snapshot_date, symbol)"""

POLLED_MARKET_REPORT = f"""
WITH ticker_snapshots AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY poll_id) AS snapshot_id, symbol, ts,
           struct_pack(price) AS ticker_price,
           struct_pack(volume, quote_volume, trade_count, last_price := price, close_time := 0)
               AS ticker_24hr
    FROM ({ASSEMBLED_SNAPSHOTS})
)
FROM ({MARKET_REPORT})"""
