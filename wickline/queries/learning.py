"""Queries for labels, folds, preprocessing, baselines and model training on the price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.learning import (
    backtest,
    baselines,
    folds,
    metrics,
    models,
    preparation,
    weights,
)
from wickline.learning.drift import compute_feature_drift
from wickline.learning.folds import TrainingSet
from wickline.learning.labels import (
    LABELS,
    MODEL_INPUTS,
    examples_from_bars,
    add_labels,
)
from wickline.operators.features import clean_bars, feature_table
from wickline.plans import training as jobs
from wickline.plans.features import build_feature_table
from wickline.plans.model_history import replay_training
from wickline.queries.features import CHANNEL_COLUMNS, channel_recipes
from wickline.sources.published import Table
from wickline.sources.scratch import create_scratch_dir
from wickline.sources.tables import load, table_path

BAR_ID_COLUMNS = ("bar_id", "symbol", "ts")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples_from_bars(load(spark, data_dir, "price_bars"))


def _load_baseline_folds(spark: SparkSession, data_dir: str) -> TrainingSet:
    return baselines.build_baseline_folds(load(spark, data_dir, "price_bars"))


def _predict_holdout(
    spark: SparkSession, data_dir: str, spec: models.ModelSpec
) -> DataFrame:
    training_set = TrainingSet.folded(_load_examples(spark, data_dir))
    predictions = backtest.holdout_predictions(training_set, spec, "bar_id")
    if spec.model_type == models.REGRESSOR:
        return predictions.drop("probability")
    return predictions.select(
        *predictions.columns[:3], "probability", F.col("prediction").cast("int")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bars with their next close and its direction, dropping bars with no next close."""
    return add_labels(clean_bars(load(spark, data_dir, "price_bars"))).select(
        *BAR_ID_COLUMNS, "close", *LABELS
    )


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled bar a global row index, ordered by time across all symbols."""
    return folds.add_chronological_index(
        training_labels(spark, data_dir).select(*BAR_ID_COLUMNS)
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and boundaries of five expanding-window folds."""
    training_set = TrainingSet.folded(
        training_labels(spark, data_dir).select(*BAR_ID_COLUMNS)
    )
    return folds.describe_folds(training_set).select(
        "fold",
        "train_rows",
        "test_rows",
        F.col("first_test.bar_id").alias("first_test_bar_id"),
        F.col("last_test.bar_id").alias("last_test_bar_id"),
        F.col("train_end.ts").alias("train_end_ts"),
        F.col("first_test.ts").alias("test_start_ts"),
        F.col("last_test.ts").alias("test_end_ts"),
        "unseen_symbols",
    )


def one_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every bar's symbol, fitting the encoder on the last fold's training rows."""
    training_set = TrainingSet.folded(
        training_labels(spark, data_dir).select(*BAR_ID_COLUMNS)
    )
    bars = load(spark, data_dir, "price_bars")
    encoded = preparation.encode_symbols(
        bars, training_set.train(training_set.holdout), "bar_id"
    )
    return encoded.select("bar_id", "filled_symbol", "hot_index", "width")


def fold_input_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value, centre and scale of each feature per fold."""
    training_set = TrainingSet.folded(_load_examples(spark, data_dir))
    return preparation.input_statistics(training_set, training_set.folds)


def fold_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each fold's imputation medians in one pass, with rank error at most 0.001."""
    training_set = TrainingSet.folded(_load_examples(spark, data_dir))
    medians = preparation.input_medians(training_set, training_set.folds, exact=False)
    return medians.select("fold", "feature", "value_count", "fill_value")


def fold_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and test rows of each fold."""
    return compute_feature_drift(TrainingSet.folded(_load_examples(spark, data_dir)))


def preprocess_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the features, fitting only on the last fold's training rows."""
    training_set = TrainingSet.folded(_load_examples(spark, data_dir))
    preprocessor = preparation.fit_preparations(training_set, [training_set.holdout])[
        training_set.holdout
    ]
    return preprocessor.numbers(training_set.with_split()).select(
        "bar_id", "split", *MODEL_INPUTS
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per fold for three next-close baselines."""
    return metrics.regression_metrics(
        baselines.close_forecasts(_load_baseline_folds(spark, data_dir))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 per fold for three direction baselines."""
    forecasts = baselines.direction_forecasts(_load_baseline_folds(spark, data_dir))
    return metrics.classification_metrics(forecasts)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per fold for two baseline scores that predict a price rise."""
    return metrics.roc_auc(baselines.rise_scores(_load_baseline_folds(spark, data_dir)))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the baselines' ROC AUC to within 0.003, without ranking the test rows."""
    return metrics.roc_auc_estimate(
        baselines.rise_scores(_load_baseline_folds(spark, data_dir))
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each baseline metric across folds."""
    return baselines.baseline_summary(_load_baseline_folds(spark, data_dir))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close for training and holdout bars with linear regression."""
    return _predict_holdout(spark, data_dir, models.LINEAR)


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close for training and holdout bars with gradient-boosted trees."""
    return _predict_holdout(spark, data_dir, models.BOOSTED)


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close for training and holdout bars with a random forest."""
    return _predict_holdout(spark, data_dir, models.FOREST_REGRESSOR)


def logistic_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a rise for training and holdout bars with logistic regression."""
    return _predict_holdout(spark, data_dir, models.LOGISTIC)


def forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rise probabilities for training and holdout bars with a class-balanced forest."""
    return _predict_holdout(spark, data_dir, models.FOREST_CLASSIFIER)


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the direction model on all history; return its weights and preprocessing parameters."""
    return weights.logistic_weights(
        TrainingSet.whole(_load_examples(spark, data_dir))
    ).terms


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the served models by refitting on each fold and predicting its test bars."""
    training_set = TrainingSet.folded(_load_examples(spark, data_dir))
    fitted_models = models.fit_models(
        training_set, models.SERVED_MODELS, training_set.folds
    )
    return backtest.out_of_sample_predictions(training_set, fitted_models).drop(
        "ts", "symbol"
    )


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, then evaluate, refit and publish the served models."""
    scratch_dir = create_scratch_dir(spark, "training")
    features = build_feature_table(
        spark, table_path(data_dir, "price_bars"), f"{scratch_dir}/features"
    )
    return jobs.train_models(spark, features.path, f"{scratch_dir}/store").drop(
        "std_value"
    )


def model_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and export all five models, starting from raw bar files."""
    lines_path = table_path(data_dir, "bar_lines")
    return jobs.study_models(spark, lines_path, create_scratch_dir(spark, "study"))


def custom_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features with four extra columns, train and publish models, and list their terms."""
    scratch_dir = create_scratch_dir(spark, "training")
    bars = load(spark, data_dir, "price_bars")
    features = Table(spark, f"{scratch_dir}/features")
    features.replace(
        feature_table(bars, extra=channel_recipes(), carried=CHANNEL_COLUMNS)
    )
    return jobs.fit_models_on_table(spark, features.path, f"{scratch_dir}/store")


def model_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as of each year end; return each version's metrics then and for the next year."""
    bars_path = table_path(data_dir, "price_bars")
    return replay_training(spark, bars_path, create_scratch_dir(spark, "history"))
