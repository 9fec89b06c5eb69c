"""Fixed-size, mergeable column summaries containing moments and evenly spaced quantile points.

Each task sorts a column a few batches at a time and keeps ``SUMMARY_POINTS`` values at evenly
spaced ranks. This step and each of the three subsequent merges add a rank error of at most
1 / (2 * SUMMARY_POINTS).
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy
import pyarrow
from numpy import ndarray
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.operators.column_batches import pack_numeric_columns, iter_column_arrays

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_POINTS = 2048
# The maximum summaries a task buffers per column, and the number of tasks combined by one merge.
MAX_HELD, TASKS_PER_MERGE = 16, 128

COUNT_COLUMNS = ("row_count", "value_count")
MOMENT_COLUMNS = ("mean_value", "variance", "min_value", "max_value")
SUMMARY_SCHEMA = pyarrow.schema(
    dict.fromkeys(("scope", "place"), pyarrow.int32())
    | dict.fromkeys(COUNT_COLUMNS, pyarrow.int64())
    | dict.fromkeys(MOMENT_COLUMNS, pyarrow.float64())
    | {"points": pyarrow.list_(pyarrow.float64())}
)


def summarize_columns(numbers: DataFrame, scopes: Sequence[int]) -> DataFrame:
    """Return one ``SUMMARY_SCHEMA`` row per non-empty scope and value column.

    The first column holds the first scope that each row belongs to; the rest are value columns.
    """
    schema = from_arrow_schema(SUMMARY_SCHEMA)
    all_scopes = F.lit(list(scopes)).cast("array<int>")
    matching_scopes = F.filter(all_scopes, lambda scope: scope >= F.col("scope"))
    return (
        numbers.select(numbers.columns[0], pack_numeric_columns(numbers.columns[1:]))
        .mapInArrow(_summarize_batches, schema)
        .withColumn("merge", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("scope", "place", "merge")
        .applyInArrow(_merge_summaries, schema)
        .withColumn("scope", F.explode(matching_scopes))
        .groupBy("scope", "place")
        .applyInArrow(_merge_summaries, schema)
    )


def _summarize_batches(
    batches: Iterable[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    buffer = defaultdict(list)

    def flush() -> Iterator[pyarrow.RecordBatch]:
        while buffer:
            yield from _merge_summaries(
                pyarrow.Table.from_pylist(buffer.popitem()[1], SUMMARY_SCHEMA)
            ).to_batches()

    for chunk_number, (first_scopes, *columns) in enumerate(
        iter_column_arrays(batches), 1
    ):
        for scope in numpy.unique(first_scopes).tolist():
            row_indices = numpy.flatnonzero(first_scopes == scope)
            for col_idx, column in enumerate(columns):
                buffer[scope, col_idx].append(
                    {"scope": scope, "place": col_idx}
                    | _summarize_values(column[row_indices])
                )
        if chunk_number % MAX_HELD == 0:
            yield from flush()
    yield from flush()


def _summarize_values(values: ndarray) -> dict:
    sorted_values = numpy.sort(values[~numpy.isnan(values)])
    summary = {"row_count": len(values), "value_count": len(sorted_values)}
    if len(sorted_values):
        summary |= _combine_moments(
            numpy.ones(len(sorted_values)),
            sorted_values,
            0,
            sorted_values[0],
            sorted_values[-1],
        )
        summary["points"] = sorted_values[_ranks(len(sorted_values)).astype(int)]
    return summary


def _merge_summaries(parts: pyarrow.Table) -> pyarrow.Table:
    if len(parts) == 1:
        return parts.select(SUMMARY_SCHEMA.names).cast(SUMMARY_SCHEMA)
    summary = {name: parts[name][0].as_py() for name in ("scope", "place")}
    summary |= {name: parts[name].to_numpy().sum() for name in COUNT_COLUMNS}
    if non_empty_parts := parts.drop_null():
        counts = non_empty_parts["value_count"].to_numpy()
        means, variances, mins, maxes = (
            non_empty_parts[name].to_numpy() for name in MOMENT_COLUMNS
        )
        summary |= _combine_moments(counts, means, variances, mins.min(), maxes.max())
        points = non_empty_parts["points"].combine_chunks().flatten().to_numpy()
        order = points.argsort(kind="stable")
        sizes = numpy.minimum(counts, SUMMARY_POINTS)
        cumulative_weights = (counts / sizes).repeat(sizes)[order].cumsum()
        summary["points"] = points[
            order[cumulative_weights.searchsorted(_ranks(counts.sum()))]
        ]
    return pyarrow.Table.from_pylist([summary], SUMMARY_SCHEMA)


def _combine_moments(
    counts: ndarray,
    means: ndarray,
    variances: ndarray | float,
    min_value: float,
    max_value: float,
) -> dict[str, float]:
    """Combine per-group statistics into overall ``MOMENT_COLUMNS`` values.

    A constant column is special-cased so that rounding error cannot give it a nonzero variance.
    """
    with numpy.errstate(invalid="ignore", over="ignore"):
        mean = (
            min_value
            if min_value == max_value
            else numpy.average(means, weights=counts)
        )
        variance = numpy.average(variances + (means - mean) ** 2, weights=counts)
    return dict(
        zip(MOMENT_COLUMNS, (mean, variance, min_value, max_value), strict=True)
    )


def _ranks(count: int) -> ndarray:
    """Split ``count`` values into equal-sized buckets and return the midpoint rank of each.

    With at most ``SUMMARY_POINTS`` values, each value gets its own bucket.
    """
    num_buckets = min(count, SUMMARY_POINTS)
    return (numpy.arange(num_buckets) + 0.5) * (count / num_buckets)
