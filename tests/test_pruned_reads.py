"""Test that reads filtered by day, pair or year return matching rows and prune unrelated files."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.samples import (
    make_market_responses,
    bars,
    make_exchange_listing,
    make_history_payload,
    make_snapshot,
    make_random_walk_bars,
)
from tests.support import (
    assert_same_rows,
    column,
    columns,
    day,
    write_input_file,
    make_unreadable,
    records,
    run_sql,
)
from wickline import cli
from wickline.operators import joins
from wickline.operators.joins import Lookup
from wickline.plans import market
from wickline.queries import features_sql
from wickline.session import configured
from wickline.streaming import bars as bar_streams

SPECIAL_CHARACTER_PAIRS = ["A", "A ", "A*", "{A,B}", "007", "É%" * 50]
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


def get_input_dirs(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles() if file.endswith(".json")}


def test_pair_and_day_filter_reads_one_directory_with_special_characters(
    spark, tmp_path
):
    rows = [
        make_snapshot(10 * index + day_offset, pair, day_offset, "1")
        for index, pair in enumerate(SPECIAL_CHARACTER_PAIRS)
        for day_offset in (0, 1)
    ]
    input_path = write_input_file(tmp_path / "in.parquet", "ticker_snapshots", rows)
    output = f"{tmp_path}/out"
    market.store_snapshots(spark, input_path, output)
    for index, pair in enumerate(SPECIAL_CHARACTER_PAIRS):
        snapshots_df = market.read_snapshots(spark, output, SECOND_DAY, pair)
        assert column(records(snapshots_df), "snapshot_id") == [10 * index + 1]
        assert len(get_input_dirs(snapshots_df)) == 1
    for path in (input_path, output):
        all_days_df = market.read_snapshots(spark, path, pair="A*")
        assert column(records(all_days_df, "ts"), "snapshot_id") == [20, 21]
        assert market.read_snapshots(spark, path, SECOND_DAY, "B").isEmpty()


def test_day_filter_limits_lookup_to_matching_polls(spark, tmp_path, monkeypatch):
    listings = [
        make_exchange_listing(poll_id, A="TRADING", B="TRADING")
        for poll_id in (1, 2, 3)
    ]
    listings_path = write_input_file(tmp_path / "lists", "exchange_listings", listings)
    output = f"{tmp_path}/out"
    around_midnight = make_market_responses(
        20, "A", "2", 0.99, 2
    ) + make_market_responses(30, "B", "3", 1.01, 2)
    responses = (
        make_market_responses(10, "A", "1", 0.5, 1)
        + around_midnight
        + make_market_responses(40, "B", "4", 1.5, 3)
    )
    market.crawl_snapshots(
        spark,
        listings_path,
        write_input_file(tmp_path / "in", "market_responses", responses),
        output,
    )
    next_day_retry_path = write_input_file(
        tmp_path / "in", "market_responses", make_market_responses(50, "B", "5", 2.5, 3)
    )
    market.crawl_snapshots(spark, listings_path, next_day_retry_path, output)

    lookup_sizes, original_lookup_of = [], Lookup.of

    def record_lookup_size(table, key):
        lookup_sizes.append(table.count())
        return original_lookup_of(table, key)

    monkeypatch.setattr(Lookup, "of", record_lookup_size)
    rows = records(market.read_snapshots(spark, output, SECOND_DAY))
    assert (columns(rows, "poll_id", "symbol"), lookup_sizes) == ([(2, "B")], [1])
    pair_df = market.read_snapshots(spark, output, pair="B")
    assert columns(records(pair_df, "ts"), "poll_id", "ts") == [
        (2, day(1.01)),
        (3, day(2.5)),
    ]
    assert {folder.parent.name for folder in get_input_dirs(pair_df)} == {"pair=B"}


def test_key_filter_skips_polls_between_requested_ids(spark, tmp_path, monkeypatch):
    for poll_id in (1, 5, 9, 12):
        input_path = write_input_file(
            tmp_path / "in",
            "market_responses",
            make_market_responses(10 * poll_id, "A", "1", 0, poll_id),
        )
    responses_df = spark.read.parquet(input_path)

    def count_scanned_rows(predicate: str) -> int:
        filtered_df = responses_df.filter(
            joins.build_key_filter(responses_df.filter(predicate), "poll_id")
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (count_scanned_rows("poll_id IN (1, 9)"), count_scanned_rows("false")) == (
        6,
        0,
    )
    monkeypatch.setattr(joins, "MAX_NAMED_KEYS", 1)
    assert count_scanned_rows("poll_id IN (1, 9)") == 9


def test_recent_quotes_reads_single_document_json_files(
    spark, tmp_path, monkeypatch, capsys
):
    for pair in ("A*", "AB"):
        (folder := tmp_path / "2024-01-02" / pair).mkdir(parents=True)
        for hour in (1, 2, 3):
            document = {"symbol": pair, "timestamp": f"2024-01-02T0{hour}:00:00.000Z"}
            document["tickerPrice"] = {"price": f"{hour}.75"}
            (folder / f"{hour}.json").write_text(json.dumps(document, indent=1))
    quotes_df = market.recent_quotes(spark, str(tmp_path), pair="A*", count=2)
    quotes = columns(records(quotes_df, "recency"), "symbol", "price_text")
    assert (quotes, len(get_input_dirs(quotes_df))) == (
        [("A*", "3.75"), ("A*", "2.75")],
        1,
    )
    assert market.recent_quotes(spark, str(tmp_path), SECOND_DAY, "C").isEmpty()

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = ["--day", "2024-01-02", "--pair", "AB", "--count", "1"]
    assert cli.main(["recent-quotes", "--snapshots", str(tmp_path), *options]) == 0
    assert capsys.readouterr().out.count(".75") == 1


def test_fetched_bars_support_year_pruning_as_of_reads_and_restatements(
    spark, tmp_path
):
    payloads = [
        make_history_payload(1, "A", {-1: 5, 0: 6}, 0.5),
        make_history_payload(2, "A", {-1: 5, 0: 9}, 1.5),
        make_history_payload(3, "A", {-1: 4, 0: 9, 1: 7}, 2.5),
    ]
    input_path = write_input_file(tmp_path / "in", "history_payloads", payloads * 2)
    output = tmp_path / "out"
    bar_streams.ingest_stream(spark, input_path, str(output)).awaitTermination()

    def closes(**filters):
        bars_df = bar_streams.read_fetched_bars(spark, str(output), **filters)
        return column(records(bars_df, "ts"), "close")

    assert [closes(known_at=day(day_offset)) for day_offset in (0, 1.5, 3)] == [
        [],
        [5, 9],
        [4, 9, 7],
    ]
    with make_unreadable(output.glob("bars/year=2023/*.parquet")):
        assert closes(years=[2024]) == [9, 7]
    restatement_rows = records(bar_streams.restatements(spark, str(output)), "ts")
    assert columns(
        restatement_rows,
        "cause",
        "known_since",
        "first_close",
        "close",
        "close_change_pct",
    ) == [
        ("restated", day(2.5), 5, 4, -20),
        ("completed", day(1.5), 6, 9, 50),
    ]
    assert set(column(restatement_rows, "changed")) == {
        "high,low,open,close,quote_volume"
    }


def test_historical_revision_reads_only_required_year_partitions(spark, tmp_path):
    timestamps = [day(10 * index) for index in range(100)]
    sparse_bars = bars(
        "SPARSE",
        ts=timestamps,
        fetched_at=timestamps,
        close=[1 + n % 7 for n in range(100)],
    )
    landing_dir = tmp_path / "price_bars.parquet"
    output = tmp_path / "out"

    def process_batch(rows):
        input_path = write_input_file(landing_dir, "price_bars", rows)
        bar_streams.feature_stream(spark, input_path, str(output)).awaitTermination()

    def make_revision(symbol, day_offset):
        return bars(
            symbol,
            1000 + day_offset,
            ts=[day(day_offset)],
            close=[1e6],
            fetched_at=[day(2000)],
        )

    process_batch(make_random_walk_bars({"A": 1000, "B": 100}) + sparse_bars)
    with make_unreadable((output / "features").glob("year=202[45]/*/*.parquet")):
        process_batch(make_revision("A", 900))
    process_batch(make_revision("SPARSE", 600))
    process_batch(make_revision("B", -500))
    feature_store = bar_streams.open_feature_store(spark, str(output))
    assert_same_rows(
        feature_store.read(), run_sql(str(tmp_path), features_sql.CURRENT_FEATURES)
    )
