"""Binned tree training data: one byte per numeric feature plus a symbol index, cached in blocks.

Spark's tree learners store four bytes per row and feature, so their memory, disk usage and runtime
scale with rows times symbols. Here the row size is independent of the number of symbols.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy
from numpy import ndarray
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame

from wickline.learning.numeric_rows import PreparedRows
from wickline.learning.splits import Block

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark, bin edges are quantiles of a bounded sample. All rows are still binned and trained on.
EDGE_SAMPLE_ROWS = 20_000
# Approximate rows per block, chosen so that a block's arrays fit in the CPU cache.
BLOCK_ROWS = 50_000
ROW_FIELDS = {"symbol": "i4", "key": "i8", "label": "f8", "weight": "f8"}
# Blocks are read hundreds of times, so cache them in memory uncompressed.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of binned rows. A value's bin index is the number of ``edges`` below it."""

    blocks: RDD
    edges: list[ndarray]
    bins: int
    symbols: int

    @classmethod
    def of(
        cls,
        rows: PreparedRows,
        edges: list[ndarray],
        bins: int,
        label: str,
        class_weights: Sequence[float],
        num_partitions: int,
    ) -> "BinnedRows":
        """Bin and repartition the rows, weighting each by the class weight of its direction.

        ``key`` is a hash that identifies the row. All random sampling is derived from it, so
        training does not depend on how the rows are partitioned.
        """
        row_dtype = numpy.dtype([*ROW_FIELDS.items(), ("bins", "u1", (len(edges),))])

        def serialize(
            partition_id: int, blocks: Iterable[Block]
        ) -> Iterator[tuple[int, bytes]]:
            for partition_key, block in enumerate(blocks, partition_id):
                records = numpy.empty(len(block[label]), row_dtype)
                records["symbol"], records["key"] = block["symbol"], block["key"]
                records["label"] = block[label]
                records["weight"] = numpy.take(
                    class_weights, block["next_direction"] == 1
                )
                for index, column in enumerate(block["numbers"].T):
                    records["bins"][:, index] = edges[index].searchsorted(column)
                yield partition_key, records.tobytes()

        def deserialize(chunks: Iterable[bytes]) -> Iterator[Block]:
            for buffer in _coalesce_chunks(chunks, BLOCK_ROWS * row_dtype.itemsize):
                records = numpy.frombuffer(buffer, row_dtype)
                yield {name: records[name].T.copy() for name in row_dtype.names}

        shuffled_rdd = (
            rows.blocks.mapPartitionsWithIndex(serialize)
            .partitionBy(num_partitions, int)
            .values()
        )
        return cls(
            shuffled_rdd.mapPartitions(deserialize).persist(CACHE_STORAGE_LEVEL),
            edges,
            bins,
            rows.symbols,
        )

    @property
    def shape(self) -> tuple[int, int, int]:
        return len(self.edges), self.bins, self.symbols

    @property
    def cells_per_node(self) -> int:
        return len(self.edges) * self.bins + self.symbols + 1


def in_edge_sample(key: Column, count: int) -> Column:
    """Return a predicate that selects the bin edge sample from ``count`` rows."""
    return key % max(math.ceil(count / EDGE_SAMPLE_ROWS), 1) == 0


def sampled_edges(
    rows: DataFrame, numbers: Sequence[str], key: Column, count: int, bins: int
) -> list[ndarray]:
    """Compute bin edges for each column in ``numbers``, sampling the ``count`` rows by key."""
    sample_df = rows.filter(in_edge_sample(key, count))
    columns = sample_df.select(*numbers).toArrow().columns if numbers else []
    return [bin_edges(column.to_numpy(), bins) for column in columns]


def bin_edges(values: ndarray, bins: int) -> ndarray:
    """Compute approximately equal-frequency bin edges at midpoints between adjacent values."""
    distinct, counts = numpy.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    steps = numpy.arange(1, bins)
    nearest = (counts.cumsum() - counts / 2)[1:].searchsorted(
        steps * len(values) / bins, "right"
    )
    # A frequent value can produce duplicate edges; shift those to the following values.
    indices = numpy.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


def _coalesce_chunks(chunks: Iterable[bytes], size: int) -> Iterator[bytearray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= size:
            yield buffer
            buffer = bytearray()
    if buffer:
        yield buffer
