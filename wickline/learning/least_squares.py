"""Exact least squares with a fixed effect per symbol, for any number of symbols.

Given the other weights, a symbol's optimal weight is its mean residual. The features and label are
therefore demeaned per symbol, and the remaining problem is solved with the normal equations (the
Frisch-Waugh-Lovell theorem). The matrix has one row per numeric feature and none per symbol.
"""

import sys
from collections.abc import Sequence

import numpy
from numpy import ndarray
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.learning.numeric_rows import PreparedRows
from wickline.learning.splits import Block
from wickline.learning.stock import build_mllib_model
from wickline.operators.joins import Lookup

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Some features are collinear, so the solution is not unique. A tiny ridge penalty selects the
# minimum-norm solution without affecting the error, as a pseudo-inverse would.
RIDGE = 1e-12


def fit_least_squares(
    estimator: LinearRegression, rows: PreparedRows
) -> LinearRegressionModel:
    """Fit the model in two aggregations: per-symbol means, then demeaned cross products."""
    label_col = estimator.getLabelCol()

    def compute_mean_terms(block: Block) -> tuple[ndarray, ...]:
        return (
            len(block[label_col]),
            numpy.ones(len(block[label_col])),
            block["numbers"],
            block[label_col],
        )

    row_count, symbol_sums = rows.sums(compute_mean_terms)
    symbol_counts = symbol_sums[:, :1]
    means = symbol_sums[:, 1:] / symbol_sums[:, :1]

    def compute_cross_products(block: Block) -> tuple[ndarray, ...]:
        centered = (
            numpy.column_stack([block["numbers"], block[label_col]])
            - means[block["symbol"]]
        )
        return centered.T @ centered, centered[:, -1] ** 2

    cross_products, label_sum_squares = rows.sums(compute_cross_products)
    covariance = cross_products / row_count
    weights = numpy.zeros(rows.inputs)
    if covariance[-1, -1] > 0:
        ridge = RIDGE * numpy.sqrt(
            (label_sum_squares / symbol_counts).max() / covariance[-1, -1]
        )
        normal_matrix = covariance[:-1, :-1] + ridge * numpy.eye(rows.inputs)
        weights = numpy.linalg.solve(normal_matrix, covariance[:-1, -1])
    return _build_linear_model(
        estimator, means[:, -1] - means[:, :-1] @ weights, weights
    )


def fit_within_symbols(
    estimator: LinearRegression,
    df: DataFrame,
    symbols: Sequence[str],
    feature_cols: Sequence[str],
) -> LinearRegressionModel:
    """Fit the fixed-effects model on ``feature_cols`` with Spark's solver and the estimator's params."""
    label_col = estimator.getLabelCol()
    vector_col = estimator.getFeaturesCol()
    columns = [*feature_cols, label_col]
    df = df.select("symbol", *columns)
    symbol_stats_df = df.groupBy("symbol").agg(
        F.expr(f"array({', '.join(f'avg({name})' for name in columns)})").alias(
            "means"
        ),
        F.stddev_pop(label_col).alias("spread"),
    )
    symbol_lookup = Lookup.of(symbol_stats_df, "symbol")

    weights = []
    if feature_cols:
        centered_df = symbol_lookup.join(df, "inner", label_col).selectExpr(
            *(
                f"{name} - means[{index}] AS {name}"
                for index, name in enumerate(columns)
            )
        )
        # Spark divides the penalty by the label's standard deviation.
        ridge = RIDGE * symbol_lookup.table.agg(F.max("spread")).first()[0]
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol=vector_col
        ).transform(centered_df)
        weights = (
            estimator.fit(assembled_df, {estimator.regParam: ridge})
            .coefficients.toArray()
            .tolist()
        )

    fitted_terms = (
        f"double('{weight}') * means[{index}]" for index, weight in enumerate(weights)
    )
    residual_expr = " - ".join([f"means[{len(feature_cols)}]", *fitted_terms])
    residuals = dict(symbol_lookup.table.selectExpr("symbol", residual_expr).collect())
    symbol_weights = numpy.array([residuals[symbol] for symbol in symbols])
    return _build_linear_model(estimator, symbol_weights, weights)


def _build_linear_model(
    estimator: LinearRegression, symbol_weights: ndarray, weights: Sequence[float]
) -> LinearRegressionModel:
    """Build a model whose input vector is the one-hot symbols followed by the numeric features.

    Unseen symbols get the mean weight of the known symbols.
    """
    coefficients = DenseVector([*(symbol_weights - symbol_weights.mean()), *weights])
    return build_mllib_model(
        LinearRegressionModel, estimator, coefficients, float(symbol_weights.mean())
    )
