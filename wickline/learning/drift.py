"""Feature drift between a model's training data and the data it scores.

Each feature is binned at the exact octiles of its training values, with an extra bin for missing
values. The population stability index (PSI) compares the train and test bin fractions. It needs no
labels, so it can signal the need for retraining before forecast errors are observed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.text import quoted
from wickline.learning.folds import FIRST_FOLD, TEST_FOLD, TrainingSet
from wickline.operators.statistics import compute_column_statistics
from wickline.sources.scratch import materialize

BINS = 8
EDGE_QUANTILES = {f"edge_{i}": i / BINS for i in range(1, BINS)}
# Lower bound on a bin's fraction, which keeps the PSI finite for empty bins.
MIN_BIN_FRACTION = 1e-4
# Features are floating-point sums that vary with summation order, so compare with a tolerance.
RELATIVE_NOISE, ABSOLUTE_NOISE = 1e-9, 1e-13
# Conventional PSI thresholds.
SHIFTED, DRIFTED = 0.1, 0.25


def compute_feature_drift(training: TrainingSet) -> DataFrame:
    """Compute drift between the training and test rows for each fold and feature.

    ``psi`` is the population stability index and ``verdict`` classifies it as stable, shifted or
    drifted. Both are NULL if either set is empty. ``beyond_range`` counts test values outside the
    training range, where tree models cannot extrapolate.
    """
    feature_window = Window.partitionBy("fold", "feature")

    def bin_fraction(count_col: str) -> Column:
        total = F.sum(count_col).over(feature_window)
        return F.when(
            total > 0, F.greatest(F.col(count_col) / total, F.lit(MIN_BIN_FRACTION))
        )

    def count_missing(count_col: str) -> Column:
        return F.sum(F.when(F.isnull("bin"), F.col(count_col)).otherwise(0))

    expected = bin_fraction("train_rows")
    actual = bin_fraction("test_rows")
    psi = F.col("psi")
    terms_df = _bin_counts(training).withColumn(
        "term", (actual - expected) * F.log(actual / expected)
    )
    drift_df = terms_df.groupBy("fold", "feature").agg(
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
        count_missing("train_rows").alias("train_missing"),
        count_missing("test_rows").alias("test_missing"),
        F.sum("beyond_range").alias("beyond_range"),
        F.sum("term").alias("psi"),
    )
    verdict = F.when(psi < SHIFTED, "stable").when(psi < DRIFTED, "shifted")
    return drift_df.withColumn("verdict", verdict.when(psi >= DRIFTED, "drifted"))


def _bin_counts(training: TrainingSet) -> DataFrame:
    """Count rows per fold, feature and bin in a single pass, shuffling only the counts."""
    df = training.rows
    feature_cols = training.inputs
    fold = F.col("fold")
    value = F.col("value")
    stats_df = compute_column_statistics(
        df, feature_cols, EDGE_QUANTILES, True, F.col(FIRST_FOLD), training.folds
    )
    # Safe to broadcast: one row per fold and feature, regardless of table size.
    edges_df = F.broadcast(
        materialize(stats_df.withColumnRenamed("scope", "fold"), "edges")
    )

    feature_array = F.array(
        *(F.col(quoted(name)).cast("double") for name in feature_cols)
    )
    test_fold = F.col(TEST_FOLD).alias("tested_by")
    exploded_df = df.select(
        FIRST_FOLD, test_fold, F.posexplode(feature_array).alias("place", "value")
    )
    is_train = F.col(FIRST_FOLD) <= fold
    is_test = F.col("tested_by") == fold
    bin_index = sum(
        F.when(_exceeds(value, F.col(edge)), 1).otherwise(0) for edge in EDGE_QUANTILES
    )
    is_out_of_range = _exceeds(F.col("min_value"), value) | _exceeds(
        value, F.col("max_value")
    )
    return (
        exploded_df.join(edges_df, "place")
        .filter(is_train | is_test)
        .groupBy("fold", "feature", F.when(value.isNotNull(), bin_index).alias("bin"))
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.count_if(is_test & is_out_of_range).alias("beyond_range"),
        )
    )


def _exceeds(value: Column, threshold: Column) -> Column:
    return value - threshold > RELATIVE_NOISE * F.abs(threshold) + ABSOLUTE_NOISE
