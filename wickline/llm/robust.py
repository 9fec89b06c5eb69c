"""Grouped minimum covariance determinant (MCD) estimation using DataFrame functions.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose
covariance has the smallest determinant. It is found by concentration steps (Rousseeuw and Van
Driessen, 1999): compute each point's distance from the current estimate, then refit on the nearest
points. The initial subset contains the points closest to the median along every axis and pairwise
diagonal, so outliers that only violate a correlation cannot dominate the estimate.

Each step is one aggregation over the points of all unconverged groups. Moments are summed by group
and narrow distance bin, so a group of any size is reduced to a few hundred rows before the shuffle.
The matrix algebra is unrolled into column expressions, and no estimate is collected to the driver.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.joins import Lookup
from wickline.sources.scratch import materialize

logger = logging.getLogger(__name__)

DISTANCE_BINS_PER_DOUBLING = 32
NORMAL_IQR = 1.349
# Percentiles require integer frequencies, and weight sums must not depend on summation order.
WEIGHT_DECIMALS = 6
# Shrinkage decays steeply, as an estimate from barely more points than dimensions is unreliable.
SHRINKAGE_POWER = 3


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF from the series for the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        for n in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center`` under ``whitening``."""
    components = (
        " + ".join(
            f"whitening[{i}][{j}] * (point[{j}] - center[{j}])" for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def fit_mcd(
    points: DataFrame,
    noise_scales: Sequence[float],
    support: float = 0.75,
    max_steps: int = 100,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit an MCD estimate for each ``group``, regardless of size, from all its ``point`` arrays.

    An optional ``weight`` column gives each row a fractional sample weight.

    ``noise_scales`` holds one standard deviation per dimension, whose square is added to the
    diagonal. This keeps the covariance nonsingular when most points are identical. A group
    converges when its log determinant decreases by no more than ``tolerance``. A warning is logged
    if any group has not converged after ``max_steps``.

    Returns ``group``, ``points`` (its total weight), ``center``, ``log_determinant``, ``converged``
    and ``whitening`` (the rows of the inverse Cholesky factor of the covariance).
    """
    if "weight" not in points.columns:
        points = points.withColumn("weight", F.lit(1.0))
    distances = _compute_outlyingness(points, noise_scales)
    converged_estimates = []
    for steps_left in reversed(range(max_steps)):
        refitted = _run_concentration_step(distances, noise_scales, support)
        estimates = materialize(
            refitted.withColumn("converged", F.col("gain") <= tolerance), "mcd"
        )
        unconverged = estimates.filter("NOT converged")
        if not steps_left or unconverged.isEmpty():
            break
        converged_estimates.append(estimates.filter("converged"))
        distances = Lookup.of(unconverged, "group").join(points, "inner", "point")
        distances = distances.withColumn(
            "distance", squared_mahalanobis_distance(len(noise_scales))
        )
    if not steps_left and (num_unconverged := unconverged.count()):
        logger.warning(
            "%d estimates were still moving after %d steps", num_unconverged, max_steps
        )
    return reduce(DataFrame.union, converged_estimates, estimates).drop("gain")


def shrink_estimate(estimate: Column, prior: Column, half_weight_size: float) -> Column:
    """Shrink ``estimate`` towards ``prior``, weighting both equally at ``half_weight_size`` points.

    The ``whitening`` factors are interpolated instead of the covariances, so a small group
    dominated by outliers can widen its bounds only in proportion to its weight.
    """
    weight = 1 / (1 + F.pow(half_weight_size / estimate["points"], SHRINKAGE_POWER))

    def interpolate(values: Column, prior_values: Column) -> Column:
        return F.zip_with(
            values, prior_values, lambda a, b: weight * a + (1 - weight) * b
        )

    center = interpolate(estimate["center"], prior["center"])
    whitening = F.zip_with(estimate["whitening"], prior["whitening"], interpolate)
    return F.struct(center.alias("center"), whitening.alias("whitening"))


def _compute_outlyingness(
    points: DataFrame, noise_scales: Sequence[float]
) -> DataFrame:
    """Compute ``distance`` as each point's largest squared robust z-score over axes and diagonals.

    Values are in units of ``noise_scales`` and are rounded to bound the memory used by exact
    percentiles. Equal values are pre-aggregated, and the quartiles of each group's projections
    (``view``) are computed in parallel.
    """
    axes = [f"point[{i}] * {1 / scale}D" for i, scale in enumerate(noise_scales)]
    diagonals = [
        f"({a} {sign} {b}) * sqrt(0.5)"
        for a, b in combinations(axes, 2)
        for sign in "+-"
    ]
    projected = points.withColumn("views", F.expr(_array_sql(axes + diagonals)))
    frequency = f"bigint(rint(weight * {10**WEIGHT_DECIMALS}))"
    rounded = F.transform("views", lambda projection: F.rint(projection * 4) * 0.25)
    values = projected.select(
        "group", "weight", F.posexplode(rounded).alias("view", "value")
    )
    histogram = values.groupBy("group", "view", "value").agg(
        F.expr(f"sum({frequency}) AS n")
    )
    quartiles = F.expr("percentile(value, array(0.25, 0.5, 0.75), n) AS quartiles")
    ordered_quartiles = F.sort_array(F.collect_list(F.struct("view", "quartiles")))[
        "quartiles"
    ]
    by_projection = histogram.groupBy("group", "view").agg(quartiles)
    quartile_lookup = Lookup.of(
        by_projection.groupBy("group").agg(ordered_quartiles.alias("quartiles")),
        "group",
    )
    squared_z_score = (
        f"(view, q) -> pow((view - q[1]) / hypot((q[2] - q[0]) / {NORMAL_IQR}D, 1), 2)"
    )
    return quartile_lookup.join(projected, "inner", "point").selectExpr(
        "group",
        "point",
        "weight",
        f"array_max(zip_with(views, quartiles, {squared_z_score})) AS distance",
        "double('inf') AS log_determinant",
    )


def _run_concentration_step(
    distances: DataFrame, noise_scales: Sequence[float], support: float
) -> DataFrame:
    """Refit each group on its nearest points, weighting the boundary distance bin proportionally."""
    size = len(noise_scales)
    lower_triangle = [(i, j) for i in range(size) for j in range(i + 1)]
    moments = {f"m{i}": f"point[{i}]" for i in range(size)}
    moments |= {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in lower_triangle}

    distance_bin = F.floor(
        F.log2(1 + F.col("distance")) * DISTANCE_BINS_PER_DOUBLING
    ).alias("shell")
    bins = distances.groupBy(
        "group", F.col("log_determinant").alias("before"), distance_bin
    ).agg(
        F.sum("weight").alias("n"),
        *(F.expr(f"sum(weight * {term}) AS {m}") for m, term in moments.items()),
    )
    group_window = Window.partitionBy("group")
    preceding_weight = F.sum("n").over(group_window.orderBy("shell")) - F.col("n")
    total_weight = F.round(F.sum("n").over(group_window), WEIGHT_DECIMALS)
    bin_fraction = F.least(
        (F.ceil(total_weight * support) - preceding_weight) / F.col("n"), F.lit(1.0)
    )
    support_bins = bins.withColumns(
        {"share": bin_fraction, "points": total_weight}
    ).filter("share > 0")
    means = support_bins.groupBy("group", "points", "before").agg(
        *(F.expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments)
    )

    # Correct for truncation: the central part of a normal distribution underestimates its covariance.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, size), size + 2
    )
    covariance = {
        (
            i,
            j,
        ): f"{consistency_factor}D * (m{i}_{j} - m{i} * m{j}) + {noise_scales[i] ** 2 if i == j else 0}D"
        for i, j in lower_triangle
    }
    log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in range(size))
    whitening = [_array_sql([f"w{i}_{j}" for j in range(i + 1)]) for i in range(size)]
    return _add_cholesky_factors(means, covariance, size).selectExpr(
        "group",
        "points",
        f"{_array_sql([f'm{i}' for i in range(size)])} AS center",
        f"{_array_sql(whitening)} AS whitening",
        f"{log_determinant} AS log_determinant",
        f"before - ({log_determinant}) AS gain",
    )


def _add_cholesky_factors(
    df: DataFrame, covariance: dict[tuple[int, int], str], size: int
) -> DataFrame:
    """Add the Cholesky factor as columns ``l<i>_<j>`` and its inverse as ``w<i>_<j>``."""
    for j in range(size):
        residuals = {
            i: " - ".join(
                [f"({covariance[i, j]})", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
            )
            for i in range(j, size)
        }
        pivot = f"sqrt({residuals[j]})"
        factor_exprs = [f"({residuals[i]}) / {pivot} AS l{i}_{j}" for i in residuals]
        inverse_exprs = [
            f"-({' + '.join(f'l{j}_{k} * w{k}_{i}' for k in range(i, j))}) / {pivot} AS w{j}_{i}"
            for i in range(j)
        ]
        df = df.selectExpr(
            "*", *factor_exprs, *inverse_exprs, f"1 / {pivot} AS w{j}_{j}"
        )
    return df


def _array_sql(elements: Sequence[str]) -> str:
    return f"array({', '.join(elements)})"
