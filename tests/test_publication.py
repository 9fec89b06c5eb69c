"""Test publishing bars and features to fixed paths, and the per-crawl change log."""

import json
from pathlib import Path

import pytest

from tests.samples import make_coin_listing, make_history_payload
from tests.support import column, write_input_file, records
from wickline.plans import publication
from wickline.sources import files
from wickline.sources.bar_files import EXCHANGE_FIELDS
from wickline.sources.crawl_store import CrawlStore
from wickline.sources.schemas import FEATURE_COLUMNS


@pytest.fixture
def publish(spark, tmp_path):
    """Provide a function that publishes only the given crawls and returns the change log rows."""

    def run_job(listings, *payloads) -> list[tuple]:
        input_dir = tmp_path / f"in-{len(list(tmp_path.iterdir()))}"
        listings_path = write_input_file(input_dir / "lists", "coin_listings", listings)
        payloads_path = write_input_file(
            input_dir / "answers", "history_payloads", payloads
        )
        change_log_df = publication.publish_crawls(
            spark, listings_path, payloads_path, str(tmp_path / "out")
        )
        return sorted(map(tuple, change_log_df.collect()))

    return run_job


def fields(directory: Path, header: tuple[str, ...], column_name: str) -> list[str]:
    """Read one column from a directory's CSV files, as a consumer with only the path would."""
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(directory.glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {"|".join(header)}
    return [
        line.split("|")[header.index(column_name)]
        for lines in lines_per_file
        for line in lines[1:]
    ]


def read_closes(directory: Path) -> list[str]:
    return fields(directory / "bars", tuple(EXCHANGE_FIELDS), "close")


def test_each_completed_crawl_replaces_the_files_and_is_logged_once(
    spark, tmp_path, publish
):
    output_dir = tmp_path / "out"
    current_dir = tmp_path / "out" / "current"
    day_1_bar = json.loads(make_history_payload(0, "A", {1: 2}, 0)["body"])["Data"][
        "Data"
    ][0]
    # Synthetic payload with a missing timestamp, a duplicate day and a missing close.
    dirty_bars = [
        {"close": 9},
        day_1_bar | {"close": 8},
        day_1_bar,
        {"time": day_1_bar["time"] + 86_400},
    ]
    initial_listings = [
        make_coin_listing(1),
        make_coin_listing(2, "A", "B"),
        make_coin_listing(3),
        make_coin_listing(5, "A", "C"),
    ]
    payloads = [
        make_history_payload(1, "A", {0: 1, 1: 2, 2: 3}, 5, run_id=2),
        make_history_payload(2, "B", {0: 7}, 5, run_id=2),
        make_history_payload(3, "A", {}, 6, run_id=5)
        | {"body": json.dumps({"Data": {"Data": dirty_bars}})},
        make_history_payload(4, "C", {0: 4, 1: 6}, 6, run_id=5),
    ]
    change_log = publish(initial_listings, *payloads)
    assert change_log == [
        (1, False, None, 0, 0, 0, 0, 0),
        (2, True, 2, 4, 4, 0, 0, 0),
        (3, False, 2, 4, 0, 0, 0, 4),
        (5, True, 5, 6, 2, 2, 1, 1),
    ]
    assert read_closes(current_dir) == ["9.0", "8.0", "2.0", "", "4.0", "6.0"]
    assert (
        fields(current_dir / "features", FEATURE_COLUMNS, "simple_return")[-1] == "0.5"
    )
    version = json.loads((current_dir / "version.json").read_text())
    metadata = [version[name] for name in ("run_id", "date", "records", "collected_at")]
    assert metadata == [5, "2024-04-15", 6, "2024-04-15 00:00:00"]

    paths_before_rerun = set(output_dir.rglob("*"))
    assert publish(initial_listings, *payloads, payloads[0]) == change_log
    assert set(output_dir.rglob("*")) == paths_before_rerun

    late_and_new_listings = [
        make_coin_listing(4, "C"),
        make_coin_listing(6),
        make_coin_listing(7, "SILENT"),
    ]
    assert publish(
        late_and_new_listings, make_history_payload(5, "C", {0: 4}, 6, run_id=4)
    )[3:] == [
        (4, True, 4, 1, 1, 4, 0, 0),
        (5, True, 5, 6, 3, 0, 0, 1),
        (6, False, 5, 6, 0, 0, 0, 4),
        (7, True, 7, 0, 0, 4, 0, 0),
    ]
    assert (
        read_closes(current_dir)
        == fields(current_dir / "features", FEATURE_COLUMNS, "close")
        == []
    )
    (archived_dir,) = (output_dir / "replaced").glob("5-*")
    assert len(read_closes(archived_dir)) == 6
    second_crawl_df = CrawlStore(spark, str(output_dir / "versions")).bars_of(2)
    assert column(records(second_crawl_df, "close"), "close") == [1, 2, 3, 7]


def test_failed_write_leaves_previous_files_in_place(tmp_path, publish, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    publish([make_coin_listing(1, "A")], make_history_payload(1, "A", {0: 1}, 5))
    second_crawl = [make_coin_listing(2, "A")], make_history_payload(
        2, "A", {0: 2}, 6, run_id=2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publication, "in_file_order", raise_interrupted)
        publish(*second_crawl)
    assert read_closes(tmp_path / "out" / "current") == ["1.0"]
    assert publish(*second_crawl)[1] == (2, True, 2, 1, 0, 0, 1, 0)
    assert read_closes(tmp_path / "out" / "current") == ["2.0"]


def test_replace_directory_rolls_back_when_move_fails(spark, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "kept").write_text("old")
    with pytest.raises(Exception, match="missing"):
        files.replace_directory(
            spark, *(str(tmp_path / name) for name in ("missing", "current", "archive"))
        )
    assert (tmp_path / "current" / "kept").read_text() == "old"
