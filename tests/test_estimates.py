"""The approximate queries stay within their stated error of the exact results."""

import math

import pytest

from tests.samples import make_snapshot, make_random_walk_bars
from tests.support import column, write_input_file, records, run_sql
from wickline.operators.statistics import QUARTILES, SKETCH_SIZE
from wickline.queries import features, features_sql, learning, learning_sql, market


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Write dirty price bars that exceed the sketch size and have all-null quote volume."""
    data_dir = tmp_path_factory.mktemp("estimates")
    rows = make_random_walk_bars(
        {f"C{i}": SKETCH_SIZE // 4 for i in range(10)} | {None: 20}, dirt=0.02
    )
    write_input_file(
        data_dir / "price_bars.parquet",
        "price_bars",
        [bar | {"quote_volume": None} for bar in rows],
    )
    return str(data_dir)


def assert_within_rank_error(
    estimate: float | None, sorted_values: list[float], quantile: float
) -> None:
    if not sorted_values:
        assert estimate is None
        return
    min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.001) * len(sorted_values)) + 1, len(sorted_values)
    )
    tolerance = 1e-9 * abs(estimate) + 1e-13
    assert (
        sorted_values[min_rank - 1] - tolerance
        <= estimate
        <= sorted_values[max_rank - 1] + tolerance
    )


def test_approx_feature_profile(spark, data):
    exact = run_sql(data, features_sql.FEATURE_TABLE)
    profile = records(features.describe_features_approx(spark, data))
    assert len(profile) == 37
    for row in profile:
        values = sorted(exact[row["feature"]].drop_null().to_pylist())
        expected = (len(values), min(values, default=None), max(values, default=None))
        assert (
            row["value_count"],
            row["min_value"],
            row["max_value"],
        ) == pytest.approx(expected)
        for name, quantile in QUARTILES.items():
            assert_within_rank_error(row[name], values, quantile)


def test_approx_fold_medians(spark, data):
    sql = f"""
        SELECT fold, feature, coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS ordered
        FROM ({learning_sql.TRAINING_VALUES}) GROUP BY fold, feature ORDER BY fold, feature"""
    estimates = records(learning.fold_medians_approx(spark, data), "fold", "feature")
    for row, sorted_values in zip(
        estimates, run_sql(data, sql)["ordered"].to_pylist(), strict=True
    ):
        assert row["value_count"] == len(sorted_values)
        assert_within_rank_error(row["fill_value"], sorted_values, 0.5)


def test_approx_roc_auc(spark, data):
    exact = run_sql(data, f"{learning_sql.ROC_AUC} ORDER BY model, fold").to_pylist()
    estimates = records(learning.roc_auc_approx(spark, data), "model", "fold")
    assert estimates == [
        row | {"auc": pytest.approx(row["auc"], abs=0.003)} for row in exact
    ]


def test_approx_distinct_symbol_counts(spark, tmp_path):
    symbols_by_day = {
        0: [None, ""],
        1: ["A", "a", "A ", "A"],
        3: [f"P{i}" for i in range(20_000)],
    }
    symbols_by_day[4] = [f"P{i}" for i in range(15_000, 25_000)]
    rows = [
        make_snapshot(0, symbol, offset, "1")
        for offset, symbols in symbols_by_day.items()
        for symbol in symbols
    ]
    write_input_file(tmp_path / "ticker_snapshots.parquet", "ticker_snapshots", rows)
    daily_counts = records(
        market.daily_symbol_counts_approx(spark, str(tmp_path)), "snapshot_date"
    )
    assert column(daily_counts, "symbols") == pytest.approx(
        [0, 3, 20_000, 10_000], rel=0.05
    )
    assert column(daily_counts, "symbols_so_far") == pytest.approx(
        [0, 3, 20_003, 25_003], rel=0.05
    )
