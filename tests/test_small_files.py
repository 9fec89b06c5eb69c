"""Test that the snapshot store writes one file per pair and reads many small files per task."""

from tests.samples import make_market_responses, make_exchange_listing
from tests.support import column, write_input_file, records
from wickline.plans import market
from wickline.session import configured


def test_writes_one_file_per_pair_and_reads_one_partition_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    pairs = [f"P{i:04}" for i in range(3 * num_cores)]
    listing = make_exchange_listing(1, **dict.fromkeys(pairs, "TRADING"))
    responses = [
        row
        for i, pair in enumerate(pairs)
        for row in make_market_responses(10 * i, pair, "1", 0, 1)
    ]
    listings_path = write_input_file(tmp_path / "lists", "exchange_listings", [listing])
    responses_path = write_input_file(tmp_path / "in", "market_responses", responses)
    store = market.crawl_snapshots(
        spark, listings_path, responses_path, f"{tmp_path}/out"
    )

    assert len(list(tmp_path.glob("out/snapshots/*/pair=*/write_id=*/*"))) == len(pairs)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        snapshots_df = store.snapshots()
        assert snapshots_df.rdd.getNumPartitions() == num_cores
        assert column(records(snapshots_df, "symbol"), "symbol") == pairs
