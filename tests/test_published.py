"""Test published tables, scratch storage and file readers."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.samples import make_snapshot
from tests.support import (
    assert_same_rows,
    column,
    columns,
    day,
    get_file_scan_formats,
    write_input_file,
    records,
    table,
)
from wickline.operators import input_files
from wickline.plans import market
from wickline.session import configured
from wickline.sources import files, snapshot_store
from wickline.sources.bar_files import parse_bar_lines, read_lines
from wickline.sources.objects import read_objects
from wickline.sources.published import Log, Table, get_latest_versions
from wickline.sources.scratch import (
    checkpoint,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from wickline.sources.tables import create_small_df


def create_versioned_df(spark, *rows):
    return create_small_df(
        spark, rows, "key string, version int, note string"
    ).coalesce(1)


def test_latest_versions_are_read_in_a_single_scan(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.append(
        create_versioned_df(
            spark, ("a", 5, "first"), ("b", 1, "first"), ("c", 1, "first")
        )
    )
    log.append(create_versioned_df(spark, ("a", 4, "stale")))
    log.append(create_versioned_df(spark, ("b", 1, "equal but later")))
    log.append(create_versioned_df(spark, ("c", 2, "newer"), ("d", 1, "new")))
    log.append(create_versioned_df(spark, ("d", 0, "stale")))
    latest_df = get_latest_versions(log.scan(), ["key"], ["version"])
    assert get_file_scan_formats(latest_df) == ["parquet"]
    assert column(records(latest_df, "key"), "note") == [
        "first",
        "equal but later",
        "newer",
        "new",
    ]


def test_log_scan_returns_only_committed_writes(spark, tmp_path, monkeypatch):
    log = Log(spark, str(tmp_path), partition_by=["version"])
    original_write_rows = files.write_rows

    def write_then_fail(*args, **kwargs):
        original_write_rows(*args, **kwargs)
        raise InterruptedError

    def read_notes(*generation, **partition_filters):
        return column(
            records(log.scan(*generation, **partition_filters), "write_id"), "note"
        )

    assert log.added_by(log.append(create_versioned_df(spark))).isEmpty()
    first_commit = log.append(create_versioned_df(spark, ("a", 1, "first")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_rows", write_then_fail)
        log.append(create_versioned_df(spark, ("a", 1, "stopped")))
    assert read_notes() == ["first"]
    log.append(create_versioned_df(spark, ("a", 2, "second")))
    log.append(create_versioned_df(spark, ("a", -3, "third")))
    assert read_notes() == ["first", "second", "third"]
    assert read_notes(first_commit.generation) == ["first"]
    assert read_notes(version=[1, -3, 9]) == ["first", "third"]
    assert read_notes(version=[9]) == read_notes(version=[]) == []
    log.append(create_versioned_df(spark, ("a", 1, "anew")), afresh=True)
    assert read_notes() == ["anew"]


def test_scratch_data_uses_shared_root_and_is_deleted_on_scope_exit(spark):
    get_scratch_root(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        scratch_file = Path(
            urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path
        )
        assert scratch_file.exists()
        assert checkpoint(spark.range(3)).count() == 3
        (new_checkpoint,) = set(checkpoint_dir.iterdir()) - existing_checkpoints
        assert scratch_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert not scratch_file.exists()
    assert not new_checkpoint.exists()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    # Synthetic bar lines, some deliberately malformed.
    lines = [f"A|2024-01-01 00:00:00|0|{n}|1|1|1|1|1" for n in range(2, 300)]
    (tmp_path / "a.csv").write_text("\n".join(["any header", *lines]) + "\n")
    malformed_lines = ["h", "  ", '"B |never', "|2024-01-02 00:00:00|0|1,5| 2 |||||x"]
    (tmp_path / "b.csv").write_text("\r\n".join(malformed_lines) + "\r\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        rows = records(
            parse_bar_lines(read_lines(spark, str(tmp_path))), "file_name", "line_no"
        )
    assert (
        column(rows[:-2], "line_no") == column(rows[:-2], "high") == list(range(2, 300))
    )
    malformed_rows = columns(rows[-2:], "line_no", "symbol", "ts", "high", "low")
    assert malformed_rows == [(3, '"B ', None, None, None), (4, None, day(1), None, 2)]


def test_extracts_scoring_inputs_from_latest_file_per_symbol(spark, tmp_path):
    # Synthetic scoring files, some deliberately malformed.
    contents = {
        "data/X/X_2024-01-09.csv": "a\n1\n",
        "data/X/X_2024-1-10.csv": "date,a,b,c,d\r\n1,1,x,2,\r\n\r\n2, 3 ,4,inf\r\n",
        "data/X/Y_2024-01-10.csv": "a\n9\n",
        "data/O K/deep/O_2024-01-01.csv": "a\n7",
        "data/EMPTY/E_2024-01-02.csv": "a\n",
        "data/EMPTY/E_2024-01-01.csv": "a\n1\n",
        "data/UNDATED/U_old.csv": "a\n1\n",
    }
    for key, body in contents.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(body)
    objects_df = read_objects(spark, str(tmp_path))
    inputs_df = input_files.extract_last_row_inputs(
        input_files.parse_file_cells(input_files.get_latest_files(objects_df))
    )
    actual = records(inputs_df, "symbol", "column_name")
    assert columns(actual, "symbol", "column_name", "value", "rows_used") == [
        ("O K", "a", 7, 1),
        ("X", "a", 3, 2),
        ("X", "c", 0, 2),
        ("X", "d", 0, 2),
    ]
    skipped_df = input_files.find_symbols_without_input(objects_df, inputs_df).select(
        "symbol", "reason"
    )
    assert dict(skipped_df.collect()) == {
        "EMPTY": "no_numeric_data",
        "UNDATED": "no_dated_file",
    }


def test_snapshot_store_round_trips_and_prunes_partitions(spark, tmp_path):
    symbols = ["AA", "aa", "AA ", "007", "a/b=c%2F*", "..", "Ωé", "é" * 300]
    symbols.append("__HIVE_DEFAULT_PARTITION__")
    rows = [
        make_snapshot(i, symbol, i % 2 + 1e-6, "1.5")
        for i, symbol in enumerate(symbols * 2)
    ]
    input_path = write_input_file(
        tmp_path / "in",
        "ticker_snapshots",
        [*rows, rows[0], make_snapshot(99, "", 0, "1")],
    )
    stored_df = market.store_snapshots(spark, input_path, str(tmp_path / "out")).read()

    expected_df = table(spark, "ticker_snapshots", rows)
    assert_same_rows(
        snapshot_store.from_documents(stored_df).drop("snapshot_date"), expected_df
    )
    partition_df = snapshot_store.from_documents(stored_df, date(2024, 1, 2), "AA ")
    assert column(records(partition_df), "snapshot_id") == [11]
    plan = partition_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "2024-01-02"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_market_report_reads_multiline_json_files(spark, tmp_path):
    pair_dir = tmp_path / "2024-01-01" / "AAXQD"
    pair_dir.mkdir(parents=True)
    for second, price in enumerate(["100", "110"]):
        document = {
            "symbol": "AAXQD",
            "timestamp": f"2024-01-01T00:00:0{second}.250Z",
            "ticker24hr": {"volume": "5", "quoteVolume": "50", "count": 3},
            "tickerPrice": {"price": price},
        }
        (pair_dir / f"{second}.json").write_text(json.dumps(document, indent=2))
    # Simulate a truncated file.
    (pair_dir / "broken.json").write_text('{"symbol": "AAX')
    watchlist_path = write_input_file(tmp_path / "watched", "watched_pairs", [])
    report_df = market.report_market(
        spark, str(tmp_path), watchlist_path, date(2024, 1, 1)
    )
    metrics = columns(
        records(report_df, "section"), "section", "records", "change", "quote_volume"
    )
    assert metrics == [("movers", None, 10, 50), ("totals", 2, None, None)]
