"""Evaluation metrics per model and fold, from ``model``, ``fold``, ``label`` and predictions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.ordering import SortKey
from wickline.operators.segments import (
    SEGMENT_COLUMN,
    SeriesOrder,
    split_series,
    segment_by_series,
)
from wickline.sources.scratch import materialize
from wickline.sources.tables import create_small_df

MODEL_FOLD_KEYS = ("model", "fold")
REGRESSION_METRICS = ("mae", "rmse", "mape")
CLASSIFICATION_METRICS = ("accuracy", "f1")
RANKING_METRICS = ("auc",)

# The error of the approximate AUC is at most (1 / bins + 2 / accuracy) / 2, which is 0.003.
AUC_BINS = 200
AUC_EDGE_ACCURACY = 2000


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE of ``prediction``, ignoring NULLs. MAPE also skips zero labels."""
    error = F.col("label") - F.col("prediction")
    return predictions.groupBy(*MODEL_FOLD_KEYS).agg(
        F.count("prediction").alias("scored"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(error, "label")))).alias("mape"),
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and positive-class F1 (0 when undefined)."""
    predicted = F.col("prediction") == 1
    actual = F.col("label") == 1
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    counts = predictions.groupBy(*MODEL_FOLD_KEYS).agg(
        *(F.count_if(c).alias(n) for n, c in conditions.items())
    )
    tp, fp, fn, tn = map(F.col, conditions)
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "f1": F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)),
        }
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of ``score``. The AUC is NULL unless both classes are present."""
    return _compute_auc(materialize(_class_counts(scores), "scores"), bounded=False)


def roc_auc_estimate(scores: DataFrame) -> DataFrame:
    """Approximate the ROC AUC with a fixed number of bins, without sorting the scores.

    The bin edges are quantiles of the negative-class scores, and each edge value gets its own bin.
    The only error, at most 0.5 per pair, comes from pairs in the same bin between two edges, and
    each such bin holds only a small fraction of the negatives. The error bound holds regardless of
    ties, outliers and class imbalance.
    """
    percentiles = [i / AUC_BINS for i in range(AUC_BINS + 1)]
    quantiles = F.array_distinct(
        F.percentile_approx("score", percentiles, AUC_EDGE_ACCURACY)
    )
    edges = (
        scores.filter(F.col("label") == 0)
        .groupBy(*MODEL_FOLD_KEYS)
        .agg(quantiles.alias("edges"))
    )
    # Each edge produces two boundaries: an inclusive one and an exclusive one.
    boundaries_df = edges.withColumn("score", F.explode("edges"))
    boundaries_df = boundaries_df.withColumn("beyond", F.explode(F.lit([False, True])))
    sort_key = SortKey.of(boundaries_df, (*MODEL_FOLD_KEYS, "score", "beyond"))
    boundaries = [
        row[0] for row in boundaries_df.select(F.to_json(sort_key.column)).collect()
    ]

    binned = sort_key.with_reached(
        scores.withColumn("beyond", F.lit(False)), "bin", boundaries
    )
    binned = binned.withColumn("score", F.when(F.isnotnull("score"), F.col("bin")))
    return _compute_auc(_class_counts(binned), bounded=True)


def _class_counts(scores: DataFrame) -> DataFrame:
    has_score = F.isnotnull("score")
    return scores.groupBy(*MODEL_FOLD_KEYS, "score").agg(
        F.count_if(has_score & (F.col("label") == 1)).alias("positives"),
        F.count_if(has_score & (F.col("label") == 0)).alias("negatives"),
    )


def _compute_auc(counts: DataFrame, bounded: bool) -> DataFrame:
    """Compute the AUC from the Mann-Whitney U statistic, counting tied pairs as one half.

    Scores are ranked once, within each segment. A segment's positives also outrank all negatives
    in earlier segments, so combining segments requires only their totals.
    """
    series = SeriesOrder(MODEL_FOLD_KEYS, ("score",))
    segments = (
        segment_by_series(counts, series)
        if bounded
        else split_series(counts, series, 0, 0)
    )
    positives, negatives, cum_negatives = map(
        F.col, ("positives", "negatives", "up_to")
    )
    cumulative_window = segments.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cross_segment_window = Window.partitionBy(*MODEL_FOLD_KEYS).orderBy(SEGMENT_COLUMN)
    segment_totals = (
        segments.rows.withColumn("up_to", F.sum(negatives).over(cumulative_window))
        .groupBy(*MODEL_FOLD_KEYS, SEGMENT_COLUMN)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(positives * (cum_negatives - negatives / 2)).alias("wins"),
        )
        .withColumn("up_to", F.sum(negatives).over(cross_segment_window))
    )
    has_keys = F.isnotnull("model") & F.isnotnull("fold")
    u_statistic = F.when(
        has_keys,
        F.sum(F.col("wins") + positives.cast("double") * (cum_negatives - negatives)),
    )
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return segment_totals.groupBy(*MODEL_FOLD_KEYS).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(u_statistic, num_pairs).alias("auc"),
    )


def unpivot_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Unpivot metric DataFrames into rows of ``model``, ``fold``, ``metric`` and ``value``."""
    metric_names = (*REGRESSION_METRICS, *CLASSIFICATION_METRICS, *RANKING_METRICS)
    long_dfs = (
        wide_df.unpivot(
            MODEL_FOLD_KEYS,
            [m for m in metric_names if m in wide_df.columns],
            "metric",
            "value",
        )
        for wide_df in metric_dfs
    )
    return reduce(DataFrame.union, long_dfs)


def summarize_folds(
    metrics_df: DataFrame, expected: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the mean and population stddev across folds for each expected model and metric."""
    summary = metrics_df.groupBy("model", "metric").agg(
        F.count("value").cast("int").alias("folds"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
    )
    expected_df = create_small_df(
        metrics_df.sparkSession, expected, "model string, metric string"
    )
    return expected_df.join(summary, ["model", "metric"], "left").fillna(0, "folds")
