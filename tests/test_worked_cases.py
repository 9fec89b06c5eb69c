"""Tests for hand-computed results, malformed JSON rejection and query plan efficiency."""

import json
import math
from pathlib import Path

import pytest

from tests.samples import (
    make_market_responses,
    bars,
    make_coin_listing,
    make_exchange_listing,
    make_history_payload,
    make_snapshot,
)
from tests.support import column, columns, day, write_input_file, records, table
from wickline.operators import history, input_files, listings, responses
from wickline.queries import features, ingest, market
from wickline.session import configured
from wickline.sources.bar_files import read_feature_files
from wickline.sources.schemas import FEATURE_COLUMNS
from wickline.sources.tables import load

# Synthetic suffixes that make a valid JSON object malformed.
INVALID_JSON_SUFFIXES = [
    "}",
    "}<html>",
    ',"x":1',
    "]",
    "]}",
    ",{}",
    ",{}]}",
    ",",
    " null",
    '"',
]


@pytest.fixture
def run(spark, tmp_path):
    """Write input tables, run a query and return its rows sorted by the first two columns."""

    def run_query(query, **tables) -> list[dict]:
        for name, rows in tables.items():
            write_input_file(tmp_path / f"{name}.parquet", name, rows)
        result = query(spark, str(tmp_path))
        return records(result, *result.columns[:2])

    return run_query


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_trade(
    trade_id: int, day_offset: float, price: float | None, quantity: float | None
) -> dict:
    base_fields = {"trade_id": trade_id, "symbol": "A", "traded_at": day(day_offset)}
    return base_fields | {"price": price, "quantity": quantity}


def test_rejects_json_body_with_trailing_content(spark):
    def make_suffixed_table(name, row, id_col):
        suffixes = enumerate([" \n", *INVALID_JSON_SUFFIXES], 1)
        return table(
            spark,
            name,
            [row | {id_col: n, "body": row["body"] + suffix} for n, suffix in suffixes],
        )

    payloads = make_suffixed_table(
        "history_payloads", make_history_payload(1, "A", {0: 1}, 5), "payload_id"
    )
    assert column(records(history.flatten_history(payloads)), "payload_id") == [1]
    coins = listings.flatten_coin_listing(
        make_suffixed_table("coin_listings", make_coin_listing(1, "A"), "run_id")
    )
    assert column(records(coins), "run_id") == [1]
    exchange_listings = make_suffixed_table(
        "exchange_listings", make_exchange_listing(1, A="TRADING"), "poll_id"
    )
    assert column(
        records(listings.flatten_exchange_symbols(exchange_listings)), "poll_id"
    ) == [1]
    response_rows = make_market_responses(1, "A", "1", 0)
    ticker, price, book = (
        make_suffixed_table("market_responses", response, "poll_id")
        for response in response_rows
    )
    final_responses = responses.pivot_final_responses(ticker.union(price).union(book))
    attempts = responses.assemble_snapshots(
        final_responses, ticker.select("poll_id", "symbol")
    )
    assert column(
        records(responses.filter_complete_snapshots(attempts)), "poll_id"
    ) == [1]


def test_string_encoded_bar_parses_to_nulls(spark):
    bar = {"time": 86_400, "close": 2, "note": 'a "quoted, " {word}'}
    elements = [
        json.dumps(bar),
        f" \n{json.dumps(bar)}",
        json.dumps([bar]),
        str(bar),
        bar,
    ]
    payload = make_history_payload(1, "A", {}, 5) | {
        "body": json.dumps({"Data": {"Data": elements}})
    }
    actual = records(
        history.flatten_history(table(spark, "history_payloads", [payload])), "bar_no"
    )
    assert columns(actual, "epoch_s", "close") == [(None, None)] * 4 + [(86_400, 2)]


def test_aggregates_trades_into_ohlcv_bars(run):
    trades = [
        make_trade(3, 0.1, 5, 1),
        make_trade(2, 0.1, 4, 2),
        make_trade(1, 0.9, 3, None),
        make_trade(4, 0.5, 9, 1),
    ]
    trades += [trades[0], make_trade(5, 0.95, None, 7), make_trade(6, 1, 6, 2)]
    actual = run(ingest.ohlcv_bars, trade_ticks=trades)
    checked_cols = ("open", "high", "low", "close", "volume", "quote_volume", "trades")
    assert columns(actual, *checked_cols) == [
        (4, 9, 3, 3, 4, 22, 4),
        (6, 6, 6, 6, 2, 12, 1),
    ]


def test_parkinson_volatility_and_volume_surprise(run):
    bar_rows = bars("A", high=[2, 2, 2, 2, 4], low=[1] * 5, volume=[1, 2, 4, 8, 30])
    # The mean squared log range is 8/5 * (ln 2)^2, which is then divided by 4 ln 2.
    volatility = column(
        run(features.parkinson_volatility, price_bars=bar_rows), "parkinson_10"
    )
    assert volatility == [None] * 4 + [pytest.approx(math.sqrt(0.4 * math.log(2)))]
    # The rolling medians are 2, 3 and 4 and the absolute deviations 2, 5 and 26, so the MAD is 5.
    surprise = column(run(features.volume_surprise), "volume_robust_z_20")
    assert surprise == [None] * 4 + [pytest.approx(26 / (1.4826 * 5))]


def test_outliers_risk_and_latest_indicators(run):
    bar_rows = bars(
        "A", close=[4, 8, 2, 4, 4], volume=[1, 2, 4, 8, 30], high=[8] * 5, low=[2] * 5
    )
    outliers = run(features.price_volume_outliers, price_bars=bar_rows)
    assert columns(outliers, "bar_id", "kind") == [(5, "volume")]

    # The log returns are 1, -2, 1 and 0 times ln 2.
    (risk,) = run(features.symbol_risk_summary)
    assert (risk["return_count"], risk["max_drawdown"], risk["trough_bar_id"]) == (
        4,
        -0.75,
        3,
    )
    assert risk["return_std"] == pytest.approx(math.sqrt(2) * math.log(2))

    checked_cols = (
        "bar_id",
        "simple_return",
        "close_ma_20",
        "atr_14",
        "drawdown",
        "bars",
    )
    assert columns(run(features.latest_indicators), *checked_cols) == [
        (5, 0, 4.4, 6, -0.5, 5)
    ]


def test_indicators_from_trades_and_daily_movers(run):
    trades = [
        make_trade(1, 0.1, 7, 1),
        make_trade(2, 0.2, 8, 1),
        make_trade(3, 3, 6, 1),
    ]
    latest = run(features.tick_indicators, trade_ticks=trades)
    checked_cols = ("ts", "simple_return", "close_ma_20", "drawdown", "bars")
    assert columns(latest, *checked_cols) == [(day(3), -0.25, 7, -0.25, 2)]

    bar_rows = (
        bars("A", close=[4, 5])
        + bars("B", 10, close=[4, 2])
        + bars("C", 20, close=[0, 1])
    )
    movers = run(features.daily_bar_movers, price_bars=bar_rows)
    assert columns(movers, "mover_rank", "symbol", "change_pct") == [
        (1, "B", -50),
        (2, "A", 25),
    ]


def test_quality_report(run):
    times = [day(0), day(0), day(3), None]
    closes = [0, math.nan, None, 1]
    other_cols = dict.fromkeys(["high", "open", "volume", "quote_volume"], [1] * 4)
    bar_rows = bars("A", ts=times, close=closes, low=[1, -1, 0, 1], **other_cols)
    (report,) = run(ingest.bar_quality_report, price_bars=bar_rows)
    issue_cols = (
        "no_time",
        "missing_values",
        "non_finite",
        "zero_closes",
        "repeated_times",
    )
    assert [report[name] for name in issue_cols] == [1] * 5
    assert (report["bars"], report["non_positive_range"], report["missing_days"]) == (
        4,
        2,
        2,
    )


def test_listing_reports(run):
    coins = run(ingest.top_coins, coin_listings=[make_coin_listing(1, *"LKJIHGFEDCBA")])
    assert "".join(column(coins, "shown_symbol")) == "LKJIHGFEDC"
    assert coins[0]["coin_name"] == "L coin"
    listing = make_exchange_listing(1, A="TRADING", B="TRADING", C="trading", D=None)
    counts = run(market.status_counts, exchange_listings=[listing])
    assert columns(counts, "status", "pairs", "total_pairs", "active_pairs") == [
        ("TRADING", 2, 4, 2),
        ("trading", 1, 4, 2),
        ("undefined", 1, 4, 2),
    ]


def test_order_book_depth(run):
    deep_snapshot = make_snapshot(2, "A", 0, "1") | {
        "order_book": {"bids": [], "asks": [["1", "2"]] * 3}
    }
    actual = run(
        market.order_book_depth,
        ticker_snapshots=[make_snapshot(1, "A", 0, "1"), deep_snapshot],
    )
    assert columns(actual, "bid_levels", "ask_levels") == [(1, None), (0, 3)]


def test_watchlist_filter_is_applied_before_any_shuffle(spark, small_data):
    plan = get_executed_plan(market.watchlist_changes(spark, small_data))
    assert "Exchange hashpartitioning" not in plan[plan.index("LeftSemi") :]


def test_get_latest_files_avoids_sort_and_shuffle(spark, small_data):
    plan = get_executed_plan(
        input_files.get_latest_files(load(spark, small_data, "scoring_files"))
    )
    assert not any(
        operator in plan for operator in ("Window", "Sort", "Exchange hashpartitioning")
    )


def test_large_feature_file_is_read_by_multiple_tasks(spark, tmp_path: Path):
    lines = [f"S{n}{'|' * len(FEATURE_COLUMNS)}{n}" for n in range(300)]
    (tmp_path / "all.csv").write_text(
        "\n".join(["|".join([*FEATURE_COLUMNS, "added"]), *lines])
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 6000}):
        df = read_feature_files(spark, str(tmp_path))
    assert sum("-scanned-" in file for file in df.inputFiles()) > 1
    assert column(records(df, "bar_id"), "added") == [str(n) for n in range(300)]
