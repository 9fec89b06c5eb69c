"""Tests for labels, folds, preprocessing and metrics on datasets small enough to check by hand."""

import itertools
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.samples import bars
from tests.support import column, columns, records, table
from wickline.learning import backtest, metrics
from wickline.learning.folds import TrainingSet, describe_folds
from wickline.learning.labels import examples_from_features, add_labels
from wickline.learning.models import SERVED_MODELS, fit_final
from wickline.learning.preparation import (
    FEATURES_COL,
    InputForm,
    TooFewRowsError,
    fit_preparations,
)
from wickline.sources.tables import create_small_df


def create_examples_df(spark, rows):
    return examples_from_features(table(spark, "features", rows))


def forecasts(spark, rows, value_col):
    schema = f"model string, fold int, label double, {value_col} double"
    return create_small_df(spark, [("m", *row) for row in rows], schema)


def test_label_is_close_of_next_bar(spark):
    null_symbol_bars = bars(None, 9, close=[1, 2])
    bars_df = table(
        spark, "price_bars", bars("A", close=[10, None, 12, 15, 15]) + null_symbol_bars
    )
    rows = records(add_labels(bars_df), "bar_id")
    actual = columns(rows, "bar_id", "next_close", "next_direction")
    assert actual == [(2, 12, 0), (3, 15, 1), (4, 15, 0)]


@pytest.mark.parametrize("gap", [0, 2])
def test_folds_use_expanding_window_without_lookahead(spark, gap):
    training = TrainingSet.folded(
        create_examples_df(spark, bars("A", 0, close=list(range(21)))), gap=gap
    )
    folds = records(describe_folds(training), "fold")
    boundary_rows = columns(folds, "train_end", "first_test", "last_test")
    boundary_ids = [[row["bar_id"] for row in rows] for rows in boundary_rows]
    assert boundary_ids == [
        [start - 1 - gap, start, start + 2] for start in (5, 8, 11, 14, 17)
    ]
    assert column(folds, "train_rows") == [start - gap for start in (5, 8, 11, 14, 17)]


def test_too_few_rows_yield_no_folds_and_null_metrics(spark):
    training = TrainingSet.folded(create_examples_df(spark, bars("A", close=[1, 2, 3])))
    assert not training.folds
    assert describe_folds(training).isEmpty()
    metrics_df = backtest.compute_metrics(
        backtest.out_of_sample_predictions(training, {})
    )
    summary = records(backtest.summarize_metrics(metrics_df, SERVED_MODELS))
    assert [(row["folds"], row["mean_value"]) for row in summary] == [(0, None)] * 9
    with pytest.raises(TooFewRowsError):
        fit_final(TrainingSet.whole(create_examples_df(spark, bars("A", close=[1]))))


def test_preprocessing_imputes_scales_and_encodes_using_training_statistics(spark):
    rows = bars("b'\\", close=[5, 5, 5, 5], high=[1, 2, 4, 99])
    rows += bars("A", 10, close=[5, 5, 5], high=[10, None, 99])
    training = TrainingSet.whole(create_examples_df(spark, rows))
    preprocessor = fit_preparations(training, [0])[0]
    assert (preprocessor.symbols, preprocessor.commonest) == (["A", "b'\\"], "b'\\")
    high, close = preprocessor.inputs.used
    assert (high.fill_value, high.center, high.scale) == pytest.approx(
        (3, 4, math.sqrt(10))
    )
    assert (close.name, close.center, close.scale) == ("close", 5, 1)

    test_rows = bars(
        "", symbol=["A", None, "new"], high=[None, 14, 4], close=[5, 7, None]
    )
    test_df = table(spark, "features", test_rows)

    def get_feature_vectors(input_form):
        encoded_df = PipelineModel(preprocessor.stages(test_df, input_form)).transform(
            test_df
        )
        return column(
            records(encoded_df.select(vector_to_array(F.col(FEATURES_COL)).alias("v"))),
            "v",
        )

    assert get_feature_vectors(InputForm.FILLED) == [
        [1, 0, 3, 5],
        [0, 1, 14, 7],
        [0, 0, 4, 5],
    ]
    assert get_feature_vectors(InputForm.SCALED)[1] == pytest.approx(
        [0, 1, math.sqrt(10), 2]
    )


def test_regression_metrics_skip_null_predictions_and_mape_skips_zero_labels(spark):
    rows = [(0, 0, 1), (0, 10, 11), (0, 20, 18), (0, 5, None), (1, 5, None)]
    metrics_df = metrics.regression_metrics(forecasts(spark, rows, "prediction"))
    first_fold, second_fold = records(metrics_df, "fold")
    assert list(first_fold.values())[2:] == pytest.approx([3, 4 / 3, math.sqrt(2), 10])
    assert list(second_fold.values())[2:] == [0, None, None, None]


def test_f1_scores_positive_class_and_is_zero_when_undefined(spark):
    rows = [(0, 0, 0), (0, 0, 1), (0, 1, 1), (0, 1, 1), (1, 0, 0)]
    actual = records(
        metrics.classification_metrics(forecasts(spark, rows, "prediction")), "fold"
    )
    assert columns(actual, "accuracy", "f1") == [(0.75, 0.8), (1, 0)]


@pytest.mark.parametrize(
    ("area", "error"), [(metrics.roc_auc, 1e-12), (metrics.roc_auc_estimate, 0.003)]
)
def test_auc_equals_fraction_of_concordant_pairs(spark, area, error):
    rng = random.Random(3)

    def random_score(mean):
        return rng.choice([0.0, -0.0, 1e300, -1e300, rng.gauss(mean, 1) * 1e-200])

    positives = [random_score(1) for _ in range(60)]
    negatives = [random_score(0) for _ in range(4000)]
    u_statistic = sum(
        (p > n) + (p == n) / 2 for p, n in itertools.product(positives, negatives)
    )
    rows = [(0, 0, 0.1), (0, 0, 0.6), (0, 1, 0.6), (0, 1, 0.9), (0, 1, None)]
    rows += [(1, 1, 0.5), (2, 0, None)]
    rows += [(3, 1, value) for value in positives] + [
        (3, 0, value) for value in negatives
    ]
    actual = records(area(forecasts(spark, rows, "score")), "fold")
    assert column(actual, "positives") == [2, 1, 0, 60]
    assert column(actual, "auc") == pytest.approx(
        [0.875, None, None, u_statistic / 240_000], abs=error
    )
