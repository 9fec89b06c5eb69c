"""Naive baseline forecasts that require no training, used as benchmarks for learned models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.learning import metrics
from wickline.learning.folds import TrainingSet
from wickline.learning.labels import LABELS, add_labels
from wickline.operators import features
from wickline.operators.features import LOG_SERIES

CLOSE_FORECASTS = {
    "last_close": "close",
    "mean_5": "close_ma_5",
    "mean_20": "close_ma_20",
}
DIRECTION_RULES = {
    "momentum": "int(close_move <=> 'up')",
    "bull_candle": "int(candle_direction <=> 'bull')",
    "always_up": "1",
}
RISE_SCORES = {"momentum": "simple_return", "close_in_range": "range_position"}


def build_baseline_folds(log_df: DataFrame) -> TrainingSet:
    """Build cross-validation folds containing only the features the baselines need."""
    labelled_df = add_labels(
        features.clean_bars(log_df),
        features.moving_average("close", 5),
        features.moving_average("close", 20),
        features.move_direction("close"),
        features.simple_return(),
    ).withColumns(features.candle_features())
    feature_cols = (
        *CLOSE_FORECASTS.values(),
        "close_move",
        "candle_direction",
        *RISE_SCORES.values(),
    )
    return TrainingSet.folded(
        labelled_df.select(*LOG_SERIES.columns, *feature_cols, *LABELS)
    )


def close_forecasts(training: TrainingSet) -> DataFrame:
    return _unpivot_by_model(training, CLOSE_FORECASTS, "next_close", "prediction")


def direction_forecasts(training: TrainingSet) -> DataFrame:
    return _unpivot_by_model(training, DIRECTION_RULES, "next_direction", "prediction")


def rise_scores(training: TrainingSet) -> DataFrame:
    return _unpivot_by_model(training, RISE_SCORES, "next_direction", "score")


def baseline_summary(training: TrainingSet) -> DataFrame:
    """Summarise each baseline's evaluation metrics across folds."""
    metrics_df = metrics.unpivot_metrics(
        metrics.regression_metrics(close_forecasts(training)),
        metrics.classification_metrics(direction_forecasts(training)),
        metrics.roc_auc(rise_scores(training)),
    )
    metric_groups = (
        (CLOSE_FORECASTS, metrics.REGRESSION_METRICS),
        (DIRECTION_RULES, metrics.CLASSIFICATION_METRICS),
        (RISE_SCORES, metrics.RANKING_METRICS),
    )
    expected = [
        (model, name)
        for models, names in metric_groups
        for model in models
        for name in names
    ]
    return metrics.summarize_folds(metrics_df, expected)


def _unpivot_by_model(
    training: TrainingSet, rules: Mapping[str, str], label_col: str, value_col: str
) -> DataFrame:
    forecasts = [F.expr(rule).alias(model) for model, rule in rules.items()]
    wide_df = training.test().select(
        "fold", F.col(label_col).alias("label"), *forecasts
    )
    return wide_df.unpivot(["fold", "label"], list(rules), "model", value_col)
