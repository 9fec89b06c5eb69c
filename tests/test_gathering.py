"""Tests for ingesting snapshots from single-document JSON files.

All documents are synthetic, including the malformed ones.
"""

import json
from datetime import date
from pathlib import Path

from tests.support import (
    assert_same_rows,
    column,
    day,
    get_file_scan_formats,
    remove_last_commit,
    make_unreadable,
    records,
)
from wickline import cli
from wickline.plans import market
from wickline.streaming.documents import gathering_stream, unreadable_documents


def write_snapshot_file(
    root: Path, symbol: str, day_offset: float, folder: str | None = None
) -> Path:
    document = {
        "symbol": symbol,
        "timestamp": day(day_offset).isoformat(),
        "tickerPrice": {"price": f"{day_offset}"},
        "orderBook": {"lastUpdateId": 7, "bids": [["1", "2"]]},
    }
    path = (
        root / (folder or f"{day(day_offset).date()}") / symbol / f"{day_offset}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(document, indent=1))
    return path


def test_stream_reads_each_file_once_and_matches_batch_read(spark, tmp_path):
    root, output = tmp_path / "data", tmp_path / "out"

    def run_stream():
        gathering_stream(spark, str(root), str(output)).awaitTermination()

    initial_files = [
        write_snapshot_file(root, symbol, offset)
        for symbol in ("A", "A *")
        for offset in (0.25, 0.5, 1.25)
    ]
    run_stream()
    write_snapshot_file(root, "A", 0.75)
    write_snapshot_file(root, "A", 1.5)
    with make_unreadable(initial_files):
        run_stream()
        remove_last_commit(output)
        run_stream()

    snapshots_df = market.read_snapshots(spark, str(output))
    assert (snapshots_df.count(), get_file_scan_formats(snapshots_df)) == (
        8,
        ["parquet"],
    )
    assert_same_rows(snapshots_df, market.read_snapshots(spark, str(root)))
    with make_unreadable(output.glob("gathered/snapshot_date=2024-01-01/*.parquet")):
        quotes_df = market.recent_quotes(spark, str(output), date(2024, 1, 2), "A")
        assert column(records(quotes_df, "recency"), "price_text") == ["1.5", "1.25"]


def test_reports_malformed_files_and_partitions_by_event_date(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "data"
    output = str(tmp_path / "out")
    folder = write_snapshot_file(root, "A", 1.0, folder="2024-01-01").parent
    malformed = {
        "cut.json": '{"symbol": "A", "time',
        "page.json": "<html>",
        "timeless.json": "{}",
    }
    for name, body in (malformed | {"notes.txt": "no document"}).items():
        (folder / name).write_text(body)

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = ["--documents", str(root), "--output", output, "--files-per-batch", "2"]
    assert cli.main(["stream-documents", *options]) == 0
    reported_files = column(
        records(unreadable_documents(spark, output), "file"), "file"
    )
    assert [Path(file).name for file in reported_files] == list(malformed)
    assert market.read_snapshots(spark, output).count() == 1
    assert column(
        records(market.read_snapshots(spark, output, date(2024, 1, 2))), "ts"
    ) == [day(1)]
