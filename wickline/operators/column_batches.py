"""Convert numeric columns to NumPy arrays within a task, to compare values with many thresholds."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy
import pyarrow
from numpy import ndarray
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.text import quoted

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES_PER_CHUNK = 5
NUMERIC_ARRAY_COLUMN = "_numbers"


def pack_numeric_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into a single array of doubles, aliased as ``NUMERIC_ARRAY_COLUMN``.

    Spark computes the size of every column in an Arrow batch after each row, which for wide rows
    costs more than writing the values. A single array column needs only one size check per row.
    """
    values = (F.col(quoted(name)).cast("double") for name in columns)
    return F.array(*values).cast("array<double>").alias(NUMERIC_ARRAY_COLUMN)


def to_numeric_matrix(batch: pyarrow.RecordBatch) -> ndarray:
    """Return a batch's ``NUMERIC_ARRAY_COLUMN`` as a (rows, columns) matrix. Nulls become NaN."""
    values = batch[NUMERIC_ARRAY_COLUMN].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), len(values) // max(len(batch), 1))


def to_column_major(table: pyarrow.Table) -> ndarray:
    """Return ``NUMERIC_ARRAY_COLUMN`` as a (columns, rows) matrix with each column contiguous.

    The table must have at least one row.
    """
    matrices = [
        to_numeric_matrix(batch).T for batch in table.to_batches() if len(batch)
    ]
    return numpy.concatenate(
        matrices, axis=1, out=numpy.empty((len(matrices[0]), len(table)))
    )


def iter_column_arrays(
    batches: Iterable[pyarrow.RecordBatch],
) -> Iterator[list[ndarray]]:
    """Yield the first column and each packed numeric column as arrays, a few batches at a time."""
    for chunk in map(
        pyarrow.Table.from_batches, batched(filter(len, batches), BATCHES_PER_CHUNK)
    ):
        yield [chunk[0].to_numpy(), *to_column_major(chunk)]


def count_values_in_range(
    sorted_values: ndarray, low: float, high: float
) -> tuple[ndarray, ndarray]:
    """Return the distinct values in ``[low, high]`` and their counts.

    The input must be sorted in ascending order. Values below ``low`` are counted in a final -inf
    bucket.
    """
    start = sorted_values.searchsorted(low)
    end = sorted_values.searchsorted(high, "right")
    values, counts = numpy.unique(sorted_values[start:end], return_counts=True)
    return numpy.append(values, -numpy.inf), numpy.append(counts, start)
