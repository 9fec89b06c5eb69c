"""After 50 incremental loads, stores match the batch result and query plans have not grown."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    make_market_responses,
    bars,
    make_exchange_listing,
    make_random_walk_bars,
)
from tests.support import (
    assert_same_rows,
    column,
    columns,
    day,
    get_file_scan_formats,
    write_input_file,
    make_unreadable,
    records,
    run_sql,
    read_stored_rows,
    table,
)
from wickline.plans import market
from wickline.queries import features_sql, ingest_sql
from wickline.session import configured
from wickline.sources import files
from wickline.sources.published import Table
from wickline.streaming import bars as bar_streams
from wickline.streaming.runner import TriggerConfig

NUM_ARRIVALS = 50
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


def test_scan_count_does_not_grow_with_number_of_polls(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    write_rows = files.write_rows

    def run_poll(poll_id):
        listing = make_exchange_listing(poll_id, A="TRADING")
        listings_path = write_input_file(
            tmp_path / f"lists-{poll_id}", "exchange_listings", [listing]
        )
        responses = make_market_responses(
            10 * poll_id, "A", f"{poll_id}", poll_id / 10, poll_id=poll_id
        )
        responses_path = write_input_file(
            tmp_path / f"answers-{poll_id}", "market_responses", responses
        )
        scan_counts = []

        def spy_write_rows(df, *args, **kwargs):
            scan_counts.append(len(get_file_scan_formats(df)))
            write_rows(df, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(files, "write_rows", spy_write_rows)
            return (
                market.crawl_snapshots(spark, listings_path, responses_path, output),
                scan_counts,
            )

    store, _ = run_poll(1)
    report_df, snapshot_df = (
        df.drop("snapshot_date") for df in (store.reports(), store.snapshots())
    )
    report_df, snapshot_df = (
        spark.createDataFrame(df.toArrow()) for df in (report_df, snapshot_df)
    )
    _, baseline_scan_counts = run_poll(2)
    for poll_id in range(3, NUM_ARRIVALS):
        overrides = {"poll_id": F.lit(poll_id).cast("long")}
        next_snapshot_df = snapshot_df.withColumns(
            overrides | {"ts": F.lit(day(poll_id / 10))}
        )
        store.replace(report_df.withColumns(overrides), next_snapshot_df)
    assert run_poll(NUM_ARRIVALS)[1] == baseline_scan_counts != []
    files_before = set(Path(output).rglob("*"))
    last_poll_paths = (
        f"{tmp_path}/{name}-{NUM_ARRIVALS}" for name in ("lists", "answers")
    )
    market.crawl_snapshots(spark, *last_poll_paths, output)
    assert set(Path(output).rglob("*")) == files_before

    assert column(records(store.snapshots(), "poll_id"), "poll_id") == [
        *range(1, NUM_ARRIVALS + 1)
    ]
    day_df = market.read_snapshots(spark, output, date(2024, 1, 3))
    assert column(records(day_df, "poll_id"), "poll_id") == [*range(20, 30)]
    assert get_file_scan_formats(day_df).count("json") == 1
    partitions = {
        Path(file).parts[-4] for file in day_df.inputFiles() if file.endswith(".json")
    }
    assert partitions == {"snapshot_date=2024-01-03"}


def test_ingested_bars_are_read_in_one_scan_and_match_batch_result(
    spark, small_data, tmp_path
):
    rows = read_stored_rows(small_data, "history_payloads")
    batches = [[row] for row in random.Random(3).choices(rows, k=NUM_ARRIVALS)]
    for index, row in enumerate(rows):
        batches[-index % NUM_ARRIVALS].append(row)
    for batch in batches:
        input_path = write_input_file(tmp_path / "in", "history_payloads", batch)
    query = bar_streams.ingest_stream(
        spark, input_path, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == NUM_ARRIVALS - 1
    bars_df = bar_streams.read_fetched_bars(spark, str(tmp_path / "out"))
    assert get_file_scan_formats(bars_df) == ["parquet"]
    assert_same_rows(bars_df, run_sql(small_data, ingest_sql.LATEST_FETCHED_BARS))


def test_new_days_and_recent_revisions_do_not_read_old_feature_files(spark, tmp_path):
    all_bars = make_random_walk_bars({"A": 402, "B": 402, "YOUNG": 20})
    landing_dir = tmp_path / "price_bars.parquet"
    output = tmp_path / "out"

    def process_batch(rows):
        input_path = write_input_file(landing_dir, "price_bars", rows)
        bar_streams.feature_stream(spark, input_path, str(output)).awaitTermination()

    process_batch([row for row in all_bars if row["ts"] < day(400)])
    revised = bars("A", 1, ts=[day(380)], close=[1e6], fetched_at=[day(999)])
    stale = bars("B", 2, ts=[day(390)], close=[1e6], fetched_at=[day(1)])
    backfill = bars("YOUNG", 3, ts=[day(-400)], close=[7]) + bars(
        "NEW", 4, close=[1, 2]
    )
    with make_unreadable((output / "features").glob("year=*/*/*.parquet")):
        process_batch([row for row in all_bars if row["ts"] == day(400)])
        process_batch(
            [row for row in all_bars if row["ts"] == day(401)]
            + revised
            + stale
            + backfill
        )

    store = bar_streams.open_feature_store(spark, str(output))
    assert_same_rows(
        store.read(), run_sql(str(tmp_path), features_sql.CURRENT_FEATURES)
    )
    assert get_file_scan_formats(store.read()) == ["parquet"]
    assert columns(records(store.read(years=[2022])), "symbol", "close") == [
        ("YOUNG", 7)
    ]
    tail_counts = dict(store.tails.read().groupBy("symbol").count().collect())
    assert tail_counts == {"A": 70, "B": 70, "YOUNG": 21, "NEW": 2}
