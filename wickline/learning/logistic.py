"""Logistic regression with one weight per symbol, fitted by Newton's method (one aggregation per step).

Gradient methods need hundreds of passes over the data; this needs about ten. Symbols are one-hot
encoded, so their block of the Hessian is diagonal and can be eliminated (Schur complement). The
reduced system has one row per numeric feature and none per symbol.
"""

import math
import sys
from functools import partial

import numpy
from numpy import ndarray
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseVector

from wickline.learning.numeric_rows import PreparedRows
from wickline.learning.splits import Block
from wickline.learning.stock import build_mllib_model

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONVERGENCE_TOLERANCE = 1e-8
# Armijo condition: backtrack unless a step achieves this fraction of the decrease its gradient predicts.
MIN_DECREASE = 1e-4
# Relative tolerance for floating-point differences between two sums of the same losses.
ROUNDING_TOLERANCE = 1e-12


def fit_logistic(
    estimator: LogisticRegression,
    rows: PreparedRows,
    axes: ndarray,
    row_count: int,
    positive_count: int,
) -> tuple[LogisticRegressionModel, int]:
    """Fit on ``row_count`` rows and return the model and the number of iterations.

    The model's input vector is the one-hot symbols followed by the features projected onto ``axes``.
    Fitting stops once the objective is within a relative ``CONVERGENCE_TOLERANCE`` of its minimum.
    """
    # The intercept and the weights of the axes are shared by all symbols, and come first.
    basis = numpy.pad(axes, (1, 0))
    basis[0, 0], num_shared = 1, basis.shape[1]
    weights, penalty = (
        numpy.zeros(num_shared + rows.symbols),
        estimator.getRegParam() * row_count,
    )
    penalties = penalty * (numpy.arange(len(weights)) > 0)

    def build_model(weights: ndarray) -> LogisticRegressionModel:
        coefficients = DenseVector(
            numpy.concatenate([weights[num_shared:], weights[1:num_shared]])
        )
        return build_mllib_model(
            LogisticRegressionModel, estimator, coefficients, float(weights[0])
        )

    def evaluate_objective(weights: ndarray) -> tuple[float, ndarray, ndarray]:
        """Return the objective value, its gradient and the Newton step at ``weights``."""
        loss_fn = partial(
            _compute_loss_terms,
            estimator.getLabelCol(),
            basis @ weights[:num_shared],
            weights[num_shared:],
        )
        totals, symbol_sums = rows.sums(loss_fn)
        losses = symbol_sums[:, 0]
        errors = symbol_sums[:, 1]
        cross_hessian = symbol_sums[:, 2:] @ basis
        gradient = (
            numpy.concatenate([[errors.sum()], totals[0] @ axes, errors])
            + penalties * weights
        )
        hessian = numpy.pad(axes.T @ totals[1:] @ axes, (1, 0))
        hessian[0] = hessian[:, 0] = cross_hessian.sum(axis=0)

        diagonal = cross_hessian[:, 0] + penalty
        schur = (
            hessian
            + numpy.diag(penalties[:num_shared])
            - (cross_hessian.T / diagonal) @ cross_hessian
        )
        step = numpy.linalg.solve(
            schur,
            gradient[:num_shared] - (gradient[num_shared:] / diagonal) @ cross_hessian,
        )
        step = numpy.concatenate(
            [step, (gradient[num_shared:] - cross_hessian @ step) / diagonal]
        )
        return losses.sum() + penalties @ weights**2 / 2, gradient, step

    if positive_count in (0, row_count):
        weights[0] = math.inf if positive_count else -math.inf
        return build_model(weights), 0

    weights[0] = math.log(positive_count / (row_count - positive_count))
    objective, gradient, step = evaluate_objective(weights)
    for iteration in range(estimator.getMaxIter()):
        # Strong convexity from the L2 penalty bounds how much further the objective can decrease.
        if gradient @ gradient / (2 * penalty) <= CONVERGENCE_TOLERANCE * objective:
            return build_model(weights), iteration
        candidate = evaluate_objective(weights - step)
        if candidate[0] <= objective * (1 + ROUNDING_TOLERANCE) - MIN_DECREASE * (
            gradient @ step
        ):
            weights = weights - step
            objective, gradient, step = candidate
        else:
            step = step / 4
    return build_model(weights), estimator.getMaxIter()


def _compute_loss_terms(
    label: str, shared: ndarray, levels: ndarray, block: Block
) -> tuple[ndarray, ...]:
    """Return the block's feature gradient and Hessian, and per-row loss, error and Hessian terms."""
    features, labels = block["numbers"], block[label]
    margins = shared[0] + features @ shared[1:] + levels.take(block["symbol"])
    softplus = numpy.logaddexp(0, margins)
    errors = numpy.exp(margins - softplus) - labels
    variances = numpy.exp(margins - 2 * softplus)
    weighted_features = features * variances[:, None]
    totals = numpy.vstack([errors @ features, weighted_features.T @ features])
    return totals, softplus - labels * margins, errors, variances, weighted_features
