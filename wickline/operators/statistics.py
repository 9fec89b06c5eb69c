"""Counts, moments and quantiles of many columns at once, for tables of any size.

Approximate statistics take one pass, which computes moments and a KLL sketch per column (Karnin,
Lang and Liberty, 2016). For exact quantiles, the first pass builds smaller summaries that are
guaranteed to bracket them. A second pass counts the values below each bracket and ranks only those
inside it, so about one value in 250 is shuffled per quantile.

Statistics can be computed over nested scopes, such as the training rows of expanding folds: a row
belongs to every scope from its ``first_scope`` onward, and is still read only once per pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wickline.functions.text import quoted
from wickline.operators.column_batches import (
    pack_numeric_columns,
    count_values_in_range,
    iter_column_arrays,
)
from wickline.operators.segments import SeriesOrder
from wickline.operators.series import Recipe, Running, apply_recipes
from wickline.operators.summaries import summarize_columns
from wickline.session import configured
from wickline.settings import MIN_SEGMENT_ROWS
from wickline.sources.scratch import materialize
from wickline.sources.tables import create_small_df

# At this size the rank error is below 0.0004 with 99% confidence; larger errors are very unlikely.
SKETCH_SIZE = 8192
# Twice the maximum rank error of a summary point.
BRACKET_MARGIN = 0.002
# With fewer values, a bracket could be narrower than the gap between two adjacent values.
MIN_BRACKETED_VALUES = 4 / BRACKET_MARGIN
# Sketches are merged in two levels, so that no task receives one from every input partition.
MERGE_GROUPS = 128
# A task with more sketch groups than this threshold falls back to sort-based aggregation.
AGG_FALLBACK_THRESHOLD_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Return count, mean, sample standard deviation, min, quartiles and max, one row per column."""
    count = F.col("value_count")
    stddev = F.sqrt(F.try_divide(F.col("variance") * count, count - 1)).alias(
        "std_value"
    )
    return compute_column_statistics(df, columns, QUARTILES, exact).select(
        "feature",
        "value_count",
        "mean_value",
        stddev,
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    exact: bool = True,
    first_scope: Column | None = None,
    scopes: Sequence[int] = (0,),
) -> DataFrame:
    """Return one row of statistics per scope and column. Values must be finite; nulls are ignored.

    The result has ``scope``, ``feature``, ``row_count``, ``value_count``, ``mean_value``, the
    population ``variance``, ``min_value``, ``max_value`` and one column per quantile. Exact
    quantiles use linear interpolation and require a second scan of ``df``.
    """
    spark = df.sparkSession
    scoped_df = df.withColumn(
        "first_scope", F.lit(0) if first_scope is None else first_scope
    )
    scoped_df = scoped_df.filter(F.col("first_scope") <= max(scopes, default=-1))
    if not exact:
        summary_df = _fill_missing_column_stats(
            _build_sketches(scoped_df, columns, scopes), columns, scopes
        )
        estimates_df = summary_df.withColumns(
            {name: _approx_quantile(q) for name, q in quantiles.items()}
        )
        groups_per_task = (max(scopes, default=0) + 1) * len(columns)
        with configured(spark, {AGG_FALLBACK_THRESHOLD_KEY: groups_per_task + 1}):
            return materialize(estimates_df.drop("sketch"), "statistics")

    indexed_columns = (
        F.col(quoted(name)).alias(f"_{col_idx}") for col_idx, name in enumerate(columns)
    )
    numeric_df = scoped_df.select("first_scope", *indexed_columns)
    summary_df = _fill_missing_column_stats(
        summarize_columns(numeric_df, scopes), columns, scopes
    )
    brackets = F.array(
        *(_quantile_bracket(quantile) for quantile in quantiles.values())
    )
    summary_df = summary_df.withColumn("brackets", brackets).drop("points")
    summary_rows = summary_df.collect()

    summary_df = create_small_df(spark, summary_rows, summary_df.schema.toDDL()).drop(
        "brackets"
    )
    candidates_df = _find_quantile_candidates(
        scoped_df.select("first_scope", pack_numeric_columns(columns)),
        summary_rows,
        quantiles,
    )
    return summary_df.join(
        _compute_exact_quantiles(candidates_df, summary_rows, quantiles),
        ["scope", "place"],
        "left",
    )


def _build_sketches(
    scoped_df: DataFrame, columns: Sequence[str], scopes: Sequence[int]
) -> DataFrame:
    value_array = F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    )
    values_df = scoped_df.select(
        "first_scope", F.posexplode(value_array).alias("place", "value")
    )
    all_scopes = F.lit(list(scopes)).cast("array<int>")
    matching_scopes = F.filter(all_scopes, lambda scope: scope >= F.col("first_scope"))
    partial_aggs_df = (
        values_df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("first_scope", "place", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("scope", F.explode(matching_scopes))
    )
    n = F.col("n")
    window = Window.partitionBy("scope", "place")
    mean = F.try_divide(F.sum(n * F.col("mean")).over(window), F.sum(n).over(window))
    mean_squared_deviation = F.col("variance") + F.pow(
        F.col("mean") - F.col("mean_value"), 2
    )
    return (
        partial_aggs_df.withColumn("mean_value", mean)
        .groupBy("scope", "place")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(n).alias("value_count"),
            F.first("mean_value").alias("mean_value"),
            F.try_divide(F.sum(n * mean_squared_deviation), F.sum(n)).alias("variance"),
            F.min("least").alias("min_value"),
            F.max("most").alias("max_value"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )


def _fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], scopes: Sequence[int]
) -> DataFrame:
    grid_rows = [
        (scope, col_idx, name)
        for scope in scopes
        for col_idx, name in enumerate(columns)
    ]
    grid_df = create_small_df(
        stats_df.sparkSession, grid_rows, "scope int, place int, feature string"
    )
    return grid_df.join(stats_df, ["scope", "place"], "left").fillna(
        0, ["row_count", "value_count"]
    )


def _approx_quantile(rank: float) -> Column:
    estimate = F.kll_sketch_get_quantile_double("sketch", F.lit(float(rank)))
    return F.when(F.col("value_count") > 0, estimate)


def _quantile_bracket(quantile: float) -> Column:
    """Return two values of the column that bound the exact quantile from below and above."""

    def bound_at(rank: float, fallback_col: str) -> Column:
        if not 0 < rank < 1:
            return F.col(fallback_col)
        has_enough_values = F.col("value_count") >= MIN_BRACKETED_VALUES
        point = F.get("points", (F.size("points") * rank).cast("int"))
        return F.when(has_enough_values, point).otherwise(F.col(fallback_col))

    return F.array(
        bound_at(quantile - BRACKET_MARGIN, "min_value"),
        bound_at(quantile + BRACKET_MARGIN, "max_value"),
    )


def _find_quantile_candidates(
    numeric_df: DataFrame, summary_rows: list[Row], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the values inside each bracket and the count of those below it.

    A few batches are processed at a time. Each of their columns is sorted once and reused for the
    brackets of all scopes and quantiles.
    """
    # The number of brackets depends on scopes, columns and quantiles, never on the row count.
    brackets_by_column = defaultdict(list)
    for row in (row for row in summary_rows if row.value_count):
        for quantile_idx, (quantile, bounds) in enumerate(
            zip(quantiles.values(), row.brackets)
        ):
            brackets_by_column[row.place].append(
                (row.scope, quantile_idx, quantile * (row.value_count - 1), bounds)
            )
    output_types = {
        "scope": "int",
        "place": "int",
        "which": "int",
        "position": "double",
    }
    output_types |= {"value": "double", "count": "bigint"}

    def count_candidates(
        batches: Iterable[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for first_scopes, *columns in iter_column_arrays(batches):
            targets, value_counts = [], []
            for first_scope in numpy.unique(first_scopes):
                row_indices = numpy.flatnonzero(first_scopes == first_scope)
                for col_idx, brackets in brackets_by_column.items():
                    sorted_values = numpy.sort(columns[col_idx][row_indices])
                    for scope, quantile_idx, position, bounds in brackets:
                        if 0 <= first_scope <= scope:
                            targets.append((scope, col_idx, quantile_idx, position))
                            value_counts.append(
                                count_values_in_range(sorted_values, *bounds)
                            )
            if value_counts:
                values, counts = zip(*value_counts, strict=True)
                target_records = numpy.array(targets, "i4, i4, i4, f8").repeat(
                    list(map(len, values))
                )
                arrays = [
                    target_records[name].copy() for name in target_records.dtype.names
                ]
                arrays += map(numpy.concatenate, (values, counts))
                yield pyarrow.record_batch(arrays, list(output_types))

    return numeric_df.mapInArrow(
        count_candidates, ", ".join(map(" ".join, output_types.items()))
    )


def _compute_exact_quantiles(
    counts_df: DataFrame, summary_rows: list[Row], quantiles: Mapping[str, float]
) -> DataFrame:
    spark = counts_df.sparkSession
    value = F.col("value")
    position = F.col("position")
    series = SeriesOrder(("scope", "place", "which"), ("value",))
    candidates_df = counts_df.groupBy(*series.columns).agg(
        F.sum("count").alias("count"), F.first(position).alias("position")
    )
    max_value_count = max((row.value_count for row in summary_rows), default=0)
    is_small = max_value_count * BRACKET_MARGIN <= MIN_SEGMENT_ROWS.get(spark)
    cumulative_count = Recipe(second_pass={"up_to": Running.sum(F.col("count"))})
    candidates_df = (
        candidates_df if is_small else materialize(candidates_df, "candidates")
    )
    bounds_df = (
        apply_recipes(candidates_df, series, [cumulative_count], bounded=is_small)
        .groupBy(*series.keys)
        .agg(
            F.min(F.when(F.col("up_to") > F.floor(position), value)).alias("lower"),
            F.min(F.when(F.col("up_to") > F.ceil(position), value)).alias("upper"),
            F.first(position - F.floor(position)).alias("fraction"),
        )
    )
    lower, upper = F.col("lower"), F.col("upper")
    quantile = F.when(
        (lower > -math.inf) & upper.isNotNull(),
        lower + (upper - lower) * F.col("fraction"),
    ).otherwise(
        F.raise_error("a quantile lies outside its bracket; did the input change?")
    )
    return bounds_df.groupBy("scope", "place").agg(
        *(
            F.max(F.when(F.col("which") == i, quantile)).alias(n)
            for i, n in enumerate(quantiles)
        )
    )
