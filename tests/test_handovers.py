"""Test that job and stream outputs reach consumers intact, even after reruns and early arrivals."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.samples import (
    make_market_responses,
    bars,
    make_coin_listing,
    make_exchange_listing,
    make_history_payload,
    make_random_walk_bars,
    make_zigzag_closes,
)
from tests.support import (
    assert_same_rows,
    column,
    columns,
    day,
    remove_last_commit,
    write_input_file,
    records,
    table,
)
from wickline.learning.models import LINEAR
from wickline.learning.preparation import TooFewRowsError
from wickline.plans import features, ingest, market
from wickline.plans.forecast import forecast_coins
from wickline.sources.published import Table, current_folders, open_table
from wickline.streaming import market as market_streams
from wickline.streaming.chain import forecast_stream, read_listed_bars


def test_all_crawls_retain_status_and_feed_feature_input(spark, tmp_path):
    output = str(tmp_path / "crawls")

    def ingest_crawl(name, listing, *payloads):
        listings_path = write_input_file(
            tmp_path / name / "lists", "coin_listings", [listing]
        )
        payloads_path = write_input_file(
            tmp_path / name / "answers", "history_payloads", payloads
        )
        return ingest.ingest_history(spark, listings_path, payloads_path, output)

    def closes(only=None):
        rows = records(features.read_bar_files(spark, output, only), "symbol", "ts")
        return columns(rows, "symbol", "close")

    ingest_crawl(
        "replaced",
        make_coin_listing(2, "GONE"),
        make_history_payload(1, "GONE", {0: 9}, 5, run_id=2),
    )
    ingest_crawl(
        "newer",
        make_coin_listing(2, "A"),
        make_history_payload(2, "A", {1: 20, 2: 30}, 6, run_id=2),
    )
    older_payloads = make_history_payload(
        3, "A", {0: 1, 1: 2}, 5
    ), make_history_payload(4, "B", {0: 7}, 5)
    crawls = ingest_crawl("older", make_coin_listing(1, "A", "B"), *older_payloads)
    coins = records(crawls.coins(), "run_id", "symbol")
    status = columns(coins, "run_id", "symbol", "records")
    assert status == [(1, "A", 2), (1, "B", 1), (2, "A", 2)]
    assert closes() == [("A", 1), ("A", 20), ("A", 30), ("B", 7)]
    assert closes(only=1) == [("A", 1), ("A", 2), ("B", 7)]


def test_direct_parquet_read_cannot_combine_generations(spark, tmp_path):
    published_table = Table(spark, str(tmp_path))
    for row_count in (3, 2):
        published_table.replace(spark.range(row_count))
    with pytest.raises(AnalysisException):
        spark.read.parquet(published_table.path)
    ((folder, row_count),) = current_folders(spark, published_table.path).collect()
    assert spark.read.parquet(folder).count() == row_count == 2


def test_batch_and_stream_reports_match_and_unchanged_poll_adds_no_files(
    spark, tmp_path
):
    listings = [make_exchange_listing(poll_id, A="TRADING") for poll_id in (1, 2)]
    listings = write_input_file(tmp_path / "lists", "exchange_listings", listings)
    responses = make_market_responses(10, "A", "4", 0.1) + make_market_responses(
        20, "A", "5", 0.2, poll_id=2
    )
    responses = write_input_file(tmp_path / "answers", "market_responses", responses)
    watchlist_path = write_input_file(
        tmp_path / "watched", "watched_pairs", [{"symbol": "A"}]
    )
    batch_output = str(tmp_path / "batch")
    stream_output = str(tmp_path / "streamed")

    market.crawl_snapshots(spark, listings, responses, batch_output)
    first_run_paths = set(Path(batch_output).rglob("*"))
    market.crawl_snapshots(spark, listings, responses, batch_output)
    assert set(Path(batch_output).rglob("*")) == first_run_paths

    market_streams.snapshot_stream(
        spark, listings, responses, stream_output
    ).awaitTermination()
    report = market.report_market(
        spark, stream_output, watchlist_path, date(2024, 1, 1)
    ).toArrow()
    assert report.num_rows == 3
    assert_same_rows(report, market.report_market(spark, batch_output, watchlist_path))
    with pytest.raises(FileNotFoundError):
        market.read_snapshots(spark, responses)


def test_market_stream_waits_for_listings_and_handles_snapshot_date_changes(
    spark, tmp_path
):
    watchlist_path = write_input_file(tmp_path / "watched", "watched_pairs", [])
    output = str(tmp_path / "out")

    def process_batch(poll_ids, responses):
        listings = [make_exchange_listing(poll_id, A="TRADING") for poll_id in poll_ids]
        listings = write_input_file(tmp_path / "lists", "exchange_listings", listings)
        responses_path = write_input_file(
            tmp_path / "answers", "market_responses", responses
        )
        market_streams.market_stream(
            spark, listings, responses_path, watchlist_path, output
        ).awaitTermination()
        report = records(market_streams.read_daily_reports(spark, output), "section")
        return columns(report, "snapshot_date", "records", "change")

    early_responses = make_market_responses(10, "A", "5", 1.5, poll_id=2)
    assert process_batch(
        [1], make_market_responses(20, "A", "1", 0.5) + early_responses
    ) == [(day(0).date(), 1, None)]
    remove_last_commit(tmp_path / "out")
    updated_report = process_batch([2], make_market_responses(30, "A", "4", 1.5))
    assert updated_report == [(day(1).date(), None, 1), (day(1).date(), 2, None)]
    stored_df = market_streams.read_daily_reports(spark, output)
    assert_same_rows(stored_df, market.report_market(spark, output, watchlist_path))


def test_payload_arriving_before_its_listing_is_processed_later(spark, tmp_path):
    requests_path = write_input_file(tmp_path / "asked", "predict_requests", [])
    payloads_path = write_input_file(
        tmp_path / "answers",
        "history_payloads",
        [make_history_payload(1, "A", {0: 1, 1: 2}, 5)],
    )
    for listings, expected_count in (([], 0), ([make_coin_listing(1, "A")], 2)):
        listings_path = write_input_file(tmp_path / "lists", "coin_listings", listings)
        forecast_stream(
            spark, listings_path, payloads_path, requests_path, str(tmp_path / "out")
        ).awaitTermination()
        assert read_listed_bars(spark, str(tmp_path / "out")).count() == expected_count
    assert open_table(spark, str(tmp_path / "out" / "waiting")).read().isEmpty()


def test_forecast_with_too_few_rows_succeeds_after_more_data_arrives(spark, tmp_path):
    listings_path = write_input_file(
        tmp_path / "lists", "coin_listings", [make_coin_listing(1, "A")]
    )

    def run_forecast(payload):
        payloads_path = write_input_file(
            tmp_path / "answers", "history_payloads", [payload]
        )
        return forecast_coins(
            spark, listings_path, payloads_path, str(tmp_path / "out"), [LINEAR]
        )

    with pytest.raises(TooFewRowsError):
        run_forecast(make_history_payload(1, "A", {0: 1}, 5))
    forecasts = run_forecast(
        make_history_payload(2, "A", make_zigzag_closes(range(40), 10), 50)
    )
    assert column(records(forecasts.read()), "rows_used") == [40]
