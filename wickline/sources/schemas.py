"""Explicit DDL schemas for the input tables. The library never infers a schema."""

BAR_NUMERIC_COLUMNS = ("high", "low", "open", "close", "volume", "quote_volume")

TICKER_24HR_SCHEMA = """
    symbol string, price_change string, price_change_percent string, weighted_avg_price string,
    prev_close_price string, last_price string, last_qty string, bid_price string, bid_qty string,
    ask_price string, ask_qty string, open_price string, high_price string, low_price string,
    volume string, quote_volume string, open_time bigint, close_time bigint, first_id bigint,
    last_id bigint, trade_count bigint"""
TICKER_PRICE_SCHEMA = "symbol string, price string"
ORDER_BOOK_SCHEMA = (
    "last_update_id bigint, bids array<array<string>>, asks array<array<string>>"
)

# The three parts of a snapshot, each keyed by the endpoint that returns it.
SNAPSHOT_PART_SCHEMAS = {
    "ticker_24hr": TICKER_24HR_SCHEMA,
    "ticker_price": TICKER_PRICE_SCHEMA,
    "order_book": ORDER_BOOK_SCHEMA,
}
# Exchange field names are the camelCase form of our column names, with these exceptions.
EXCHANGE_FIELD_NAMES = {"ts": "timestamp", "trade_count": "count"}

TABLE_SCHEMAS = {
    "price_bars": """
        bar_id bigint, symbol string, ts timestamp, high double, low double, open double,
        close double, volume double, quote_volume double, fetched_at timestamp""",
    "bar_lines": "file_name string, line_no bigint, line_text string",
    "trade_ticks": """
        trade_id bigint, symbol string, traded_at timestamp, price double, quantity double,
        received_at timestamp""",
    "coin_listings": "run_id bigint, fetched_at timestamp, body string",
    "history_payloads": """
        payload_id bigint, run_id bigint, symbol string, fetched_at timestamp, body string""",
    "exchange_listings": "poll_id bigint, fetched_at timestamp, body string",
    "market_responses": """
        response_id bigint, poll_id bigint, symbol string, endpoint string, fetched_at timestamp,
        body string""",
    "ticker_snapshots": f"""
        snapshot_id bigint, symbol string, ts timestamp, stored_at timestamp,
        ticker_24hr struct<{TICKER_24HR_SCHEMA}>, ticker_price struct<{TICKER_PRICE_SCHEMA}>,
        order_book struct<{ORDER_BOOK_SCHEMA}>""",
    "watched_pairs": "symbol string, added_at timestamp",
    "scoring_files": "object_key string, modified_at timestamp, body string",
    "predict_requests": "request_id bigint, requested_at timestamp, symbol string",
    "model_artifacts": """
        object_key string, size_bytes bigint, modified_at timestamp, intact boolean""",
    "features": """
        bar_id bigint, symbol string, ts timestamp, high double, low double, open double,
        close double, volume double, quote_volume double, prev_close double, prev_open double,
        prev_volume double, simple_return double, log_return double, cumulative_return double,
        close_ma_5 double, close_ma_20 double, close_std_5 double, open_ma_5 double,
        open_ma_20 double, volume_ma_5 double, volume_ma_20 double, close_median_20 double,
        close_mad_20 double, close_iqr_20 double, close_robust_z_20 double, log_range_sq double,
        parkinson_10 double, atr_14 double, range_position double, upper_shadow double,
        lower_shadow double, candle_body double, candle_direction string, volume_change double,
        volume_robust_z_20 double, average_price double, running_max double, drawdown double,
        weekday int, month int, close_move string, volume_move string""",
}


def to_exchange_field_name(name: str) -> str:
    """Convert a snapshot field name to its name in the exchange's JSON."""
    first, *rest = name.split("_")
    return EXCHANGE_FIELD_NAMES.get(name, first + "".join(map(str.capitalize, rest)))


def parse_column_types(flat_schema: str) -> dict[str, str]:
    """Parse a DDL schema without structs into an ordered mapping of column name to type."""
    return dict(field.split() for field in flat_schema.split(","))


# The 42 columns of a feature row. The stored table also has a leading bar_id column.
FEATURE_TYPES = {
    name: dtype
    for name, dtype in parse_column_types(TABLE_SCHEMAS["features"]).items()
    if name != "bar_id"
}
FEATURE_COLUMNS = tuple(FEATURE_TYPES)
NUMERIC_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype in ("double", "int")
)
