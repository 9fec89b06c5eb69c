"""Tests for feature drift since a model version was trained, using synthetic data."""

import math

import pytest

from tests.samples import bars
from tests.support import column, write_input_file, records, table
from wickline.learning.drift import MIN_BIN_FRACTION
from wickline.queries.learning import fold_input_drift
from wickline.sources.published import Table


def psi_term(baseline: float, current: float) -> float:
    baseline = max(baseline, MIN_BIN_FRACTION)
    current = max(current, MIN_BIN_FRACTION)
    return (current - baseline) * math.log(current / baseline)


def test_drift_is_empty_with_too_few_bars_for_folds(spark, tmp_path):
    write_input_file(
        tmp_path / "price_bars.parquet", "price_bars", bars("A", close=[1, 2, 3])
    )
    assert fold_input_drift(spark, str(tmp_path)).isEmpty()
