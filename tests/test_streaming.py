"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import random
from functools import partial

import pytest

from tests.samples import (
    make_market_responses,
    bars,
    make_exchange_listing,
    make_snapshot,
    make_random_walk_bars,
)
from tests.support import (
    assert_same_rows,
    column,
    columns,
    day,
    remove_last_commit,
    write_input_file,
    records,
    run_sql,
    read_stored_rows,
    table,
)
from wickline.learning.models import LINEAR
from wickline.operators.responses import summarize_snapshots
from wickline.queries import features_sql, ingest_sql, market_sql
from wickline.sources.published import Table
from wickline.sources.snapshot_store import read_assembled_snapshots
from wickline.sources.tables import table_path
from wickline.streaming import bars as bar_streams
from wickline.streaming import market
from wickline.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def feed(small_data, tmp_path):
    """Run a stream over shuffled rows with duplicates, replaying one batch after a restart."""

    def run_stream(table_name, start_stream) -> str:
        rows = read_stored_rows(small_data, table_name)
        random.Random(11).shuffle(rows)
        half, output = len(rows) // 2, tmp_path / "out"
        start_stream(
            write_input_file(tmp_path / "in", table_name, rows[:half]), str(output)
        ).awaitTermination()
        remove_last_commit(output)
        start_stream(
            write_input_file(tmp_path / "in", table_name, rows[half // 2 :]),
            str(output),
        ).awaitTermination()
        return str(output)

    return run_stream


def test_ingest_stream_matches_batch(spark, small_data, feed):
    output = feed("history_payloads", partial(bar_streams.ingest_stream, spark))
    expected = run_sql(small_data, ingest_sql.LATEST_FETCHED_BARS)
    assert_same_rows(bar_streams.read_fetched_bars(spark, output), expected)


def test_feature_stream_matches_batch(spark, small_data, feed):
    output = feed("price_bars", partial(bar_streams.feature_stream, spark))
    expected = run_sql(small_data, features_sql.CURRENT_FEATURES)
    assert_same_rows(bar_streams.open_feature_store(spark, output).read(), expected)


def test_trade_stream_matches_batch(spark, small_data, feed):
    output = feed("trade_ticks", partial(bar_streams.trade_stream, spark))
    expected = run_sql(small_data, ingest_sql.OHLCV_BARS)
    assert_same_rows(bar_streams.read_traded_bars(spark, output), expected)


def test_snapshot_stream_matches_batch(spark, small_data, feed):
    listings_path = table_path(small_data, "exchange_listings")
    output = feed(
        "market_responses", partial(market.snapshot_stream, spark, listings_path)
    )
    expected = run_sql(small_data, market_sql.ASSEMBLED_SNAPSHOTS)
    assert_same_rows(
        summarize_snapshots(read_assembled_snapshots(spark, output)), expected
    )


def test_mover_stream_matches_batch(spark, small_data, feed):
    output = feed("ticker_snapshots", partial(market.mover_stream, spark))
    expected = run_sql(small_data, market_sql.TOP_MOVERS)
    assert_same_rows(market.read_mover_leaderboard(spark, output), expected)


def test_features_update_incrementally_on_long_history(spark, tmp_path, as_if_large):
    bar_rows = sorted(
        make_random_walk_bars({"HOT": 1500, "B": 900}, dirt=0.05),
        key=lambda row: row["fetched_at"],
    )
    for row in bar_rows:
        if row["ts"] == day(0):
            row["ts"] = None
        if row["symbol"] == "B" and day(200) < row["fetched_at"] < day(330):
            row["close"], row["volume"] = 0.0, None
    revised = bars("HOT", 1, ts=[day(1400)], close=[1e6], fetched_at=[day(2000)])
    input_dir = tmp_path / "price_bars.parquet"
    output = str(tmp_path / "out")
    for batch in (bar_rows[:600], bar_rows[600:-20], bar_rows[-20:] + revised):
        input_path = write_input_file(input_dir, "price_bars", batch)
        bar_streams.feature_stream(spark, input_path, output).awaitTermination()
    feature_store = bar_streams.open_feature_store(spark, output)
    assert feature_store.log.added_by(feature_store.log.head()).count() <= 100
    expected = run_sql(str(tmp_path), features_sql.CURRENT_FEATURES)
    assert_same_rows(feature_store.read(), expected)


def test_revised_bar_rewrites_only_later_rows_of_its_symbol(spark, tmp_path):
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    write_input_file(
        input_dir,
        "price_bars",
        bars("A", close=[1, 9, 3]) + bars("B", 10, close=[4, 5]),
    )
    write_input_file(
        input_dir,
        "price_bars",
        bars("A", 20, ts=[day(1)], close=[2], fetched_at=[day(9)]),
    )
    bar_streams.feature_stream(
        spark, str(input_dir), output, ONE_FILE_PER_BATCH
    ).awaitTermination()
    feature_store = bar_streams.open_feature_store(spark, output)
    assert column(records(feature_store.read(), "symbol", "ts"), "running_max") == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert column(
        records(feature_store.log.added_by(feature_store.log.head()), "ts"), "bar_id"
    ) == [20, 3]


def test_failed_attempt_retracts_snapshot_only_if_newer(spark, tmp_path):
    listing = make_exchange_listing(1, A="TRADING", B="TRADING")
    listings_path = write_input_file(tmp_path / "lists", "exchange_listings", [listing])
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    write_input_file(
        input_dir,
        "market_responses",
        make_market_responses(10, "A", "1", 1) + make_market_responses(20, "B", "2", 1),
    )
    newer = make_market_responses(30, "A", "", 2)[0]
    older = make_market_responses(40, "B", "", 0)[0]
    failed = [newer | {"body": None}, older | {"body": ""}]
    write_input_file(input_dir, "market_responses", failed)
    market.snapshot_stream(
        spark, listings_path, str(input_dir), output, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert column(records(read_assembled_snapshots(spark, output)), "symbol") == ["B"]


def test_pair_drops_off_leaderboard_when_price_change_shrinks(spark, tmp_path):
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    initial = [make_snapshot(i, f"P{i}", 0.1, "100") for i in range(1, 12)]
    updated = [make_snapshot(20 + i, f"P{i}", 0.2, f"{100 + i}") for i in range(1, 12)]
    write_input_file(input_dir, "ticker_snapshots", initial + updated)
    write_input_file(
        input_dir,
        "ticker_snapshots",
        [make_snapshot(50, "P11", 0.3, "111"), updated[9]],
    )
    market.mover_stream(
        spark, str(input_dir), output, ONE_FILE_PER_BATCH
    ).awaitTermination()
    leaderboard = records(market.read_mover_leaderboard(spark, output), "mover_rank")
    assert column(leaderboard, "symbol") == [f"P{i}" for i in range(10, 0, -1)]
