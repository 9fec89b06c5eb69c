"""Walk-forward evaluation: each fold's models are tested only on rows after their training data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.learning import metrics
from wickline.learning.folds import TEST_FOLD, TrainingSet
from wickline.learning.formulas import predict_by_fold
from wickline.learning.models import (
    CLASSIFIER,
    LABEL_BY_MODEL_TYPE,
    REGRESSOR,
    FittedModel,
    ModelSpec,
    fit_models,
)
from wickline.learning.store import Measure
from wickline.sources.scratch import materialize

METRICS_BY_MODEL_TYPE = {
    REGRESSOR: metrics.REGRESSION_METRICS,
    CLASSIFIER: metrics.CLASSIFICATION_METRICS + metrics.RANKING_METRICS,
}


def holdout_predictions(
    training: TrainingSet, spec: ModelSpec, *keep_cols: str
) -> DataFrame:
    """Fit on the last fold's training rows, then predict on its training and holdout rows."""
    (model,) = fit_models(training, [spec], [training.holdout])[training.holdout]
    return model.predict(
        training.with_split(), *keep_cols, "split", LABEL_BY_MODEL_TYPE[spec.model_type]
    )


def labelled_predictions(
    model: FittedModel, df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return a model's predictions with the model name, test fold and target ``label``."""
    label = F.col(LABEL_BY_MODEL_TYPE[model.model_type]).cast("double").alias("label")
    return model.predict(
        df, F.lit(model.name).alias("model"), *keep_cols, TEST_FOLD, label
    )


def fold_predictions(
    models_by_fold: Mapping[int, Sequence[FittedModel]], df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return labelled predictions from every model of each row's fold.

    Models with a ``formula`` are scored together in a single scan.
    """
    prediction_dfs = [
        labelled_predictions(model, df.filter(F.col(TEST_FOLD) == fold), *keep_cols)
        for fold, models in models_by_fold.items()
        for model in models
        if not model.formula
    ]
    formulas = {
        fold: [(model.name, model.formula) for model in models if model.formula]
        for fold, models in models_by_fold.items()
    }
    if any(formulas.values()):
        is_classifier = F.col("model").startswith(CLASSIFIER)
        score = F.col("answer")
        direction_label = F.col(LABEL_BY_MODEL_TYPE[CLASSIFIER])
        next_close = F.col(LABEL_BY_MODEL_TYPE[REGRESSOR])
        output_cols = {
            "label": F.when(is_classifier, direction_label)
            .otherwise(next_close)
            .cast("double"),
            "prediction": F.when(is_classifier, (score > 0.5).cast("double")).otherwise(
                score
            ),
            "probability": F.when(is_classifier, score),
        }
        scored_df = predict_by_fold(
            df, formulas, [*keep_cols, TEST_FOLD, *LABEL_BY_MODEL_TYPE.values()]
        )
        prediction_dfs.append(
            scored_df.withColumns(output_cols).select(
                "model", *keep_cols, TEST_FOLD, *output_cols
            )
        )
    return reduce(DataFrame.union, prediction_dfs)


def out_of_sample_predictions(
    training: TrainingSet, models_by_fold: Mapping[int, Sequence[FittedModel]]
) -> DataFrame:
    """Return ``label``, ``prediction`` and ``probability`` for each model and test row."""
    test_fold_models = {fold: models_by_fold[fold] for fold in training.folds}
    if any(test_fold_models.values()):
        return fold_predictions(test_fold_models, training.test(), *training.order)
    null_exprs = (
        f"double(NULL) AS {name}" for name in ("label", "prediction", "probability")
    )
    return training.test().selectExpr(
        "string(NULL) AS model", *training.order, TEST_FOLD, *null_exprs
    )


def compute_metrics(predictions: DataFrame) -> DataFrame:
    """Compute out-of-sample metrics as rows of ``model``, ``fold``, ``metric`` and ``value``."""
    return _metric_values(_materialize_predictions(predictions))


def compute_catalog_metrics(predictions: DataFrame, measured_on: str) -> list[Measure]:
    """Compute the three metrics per model and fold, with row counts, for the model catalog."""
    scored_df = _materialize_predictions(predictions)
    count_rows = scored_df.groupBy(*metrics.MODEL_FOLD_KEYS).count().collect()
    row_counts = {(model, fold): count for model, fold, count in count_rows}
    return [
        Measure(model, metric, measured_on, fold, row_counts[model, fold], value)
        for model, fold, metric, value in _metric_values(scored_df).collect()
    ]


def summarize_metrics(metrics_df: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return the mean and standard deviation across folds of each model's three metrics."""
    expected = [
        (spec.name, metric)
        for spec in specs
        for metric in METRICS_BY_MODEL_TYPE[spec.model_type]
    ]
    return metrics.summarize_folds(metrics_df, expected)


def _materialize_predictions(predictions: DataFrame) -> DataFrame:
    columns = (
        *metrics.MODEL_FOLD_KEYS,
        "label",
        "prediction",
        F.col("probability").alias("score"),
    )
    return materialize(predictions.select(*columns), "predictions")


def _metric_values(predictions: DataFrame) -> DataFrame:
    is_classifier = F.col("model").startswith(CLASSIFIER)
    return metrics.unpivot_metrics(
        metrics.regression_metrics(predictions.filter(~is_classifier)),
        metrics.classification_metrics(predictions.filter(is_classifier)),
        metrics.roc_auc(predictions.filter(is_classifier)),
    )
