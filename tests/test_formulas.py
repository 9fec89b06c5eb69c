"""Predictions computed directly from fitted parameters match those of the saved pipeline."""

from dataclasses import replace

import pandas
import pytest
from pyspark.sql import functions as F

from tests.samples import FAST_FOREST_SPECS, FAST_MODEL_SPECS
from tests.test_numeric_rows import make_noisy_examples
from wickline.learning import backtest
from wickline.learning.folds import TrainingSet
from wickline.learning.models import fit_models


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Synthetic rows with nulls, a symbol and a feature that start late, and an integer column."""
    examples_df = make_noisy_examples(spark, 600).withColumn(
        "weekday", F.expr("int(bar_id % 5)")
    )
    return TrainingSet.folded(examples_df, fold_count=2)


@pytest.fixture(scope="module")
def fitted(training) -> dict:
    return fit_models(training, [*FAST_MODEL_SPECS, *FAST_FOREST_SPECS], training.folds)


def test_single_scan_predictions_match_per_fold_pipelines(training, fitted):
    actual = backtest.out_of_sample_predictions(training, fitted)
    assert actual._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1

    pipelines = {
        fold: [replace(m, formula=None) for m in models]
        for fold, models in fitted.items()
    }
    expected = backtest.out_of_sample_predictions(training, pipelines)
    assert actual.dtypes == expected.dtypes
    sort_keys = [("model", "ascending"), ("bar_id", "ascending")]
    actual, expected = (
        df.toArrow().sort_by(sort_keys).to_pandas() for df in (actual, expected)
    )
    assert len(actual) == 5 * 400
    pandas.testing.assert_frame_equal(actual, expected, rtol=1e-10, atol=1e-12)
