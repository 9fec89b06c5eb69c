"""Training rows as NumPy blocks, read once and shared by all folds and models.

The folds are nested and differ only in their imputation and scaling. The blocks therefore store
raw values, and each fit applies its own preprocessing inside its tasks.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy
import pyarrow
from numpy import ndarray
from pyspark import RDD, cloudpickle
from pyspark.serializers import FramedSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.learning.folds import FIRST_FOLD, TrainingSet
from wickline.learning.labels import LABELS
from wickline.learning.preparation import Preparation
from wickline.learning.splits import Block
from wickline.operators.column_batches import pack_numeric_columns, to_numeric_matrix
from wickline.session import configured
from wickline.sources.files import CODEGEN_SETTINGS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_FIELDS = {
    "key": "i8",
    "symbol": "i4",
    FIRST_FOLD: "i4",
    **dict.fromkeys(LABELS, "f8"),
}
# Task results are merged with a tree reduce so that no process receives more cells than this.
MAX_MERGED_CELLS = 4_000_000

Part = TypeVar("Part")
# Overall totals, symbol indices in ascending order, and one row of sums per symbol.
Sums = tuple[ndarray, ndarray, ndarray]


@dataclass(frozen=True)
class NumericRows:
    """Structured arrays of ``ROW_FIELDS`` and ``numbers``, each sorted by symbol. NULL is NaN."""

    blocks: RDD
    inputs: Sequence[str]
    places: dict[str, int]

    @classmethod
    def of(
        cls,
        training: TrainingSet,
        fold: int,
        preparation: Preparation,
        num_tasks: int = 0,
    ) -> "NumericRows":
        """Read the rows of ``fold`` and all earlier folds into at most ``num_tasks`` partitions.

        A ``num_tasks`` of 0 keeps the scan's partitioning. Rows are shuffled only if the scan has
        too few partitions to keep the cores busy.
        """
        feature_names = [feature.name for feature in preparation.inputs.used]
        symbol_to_index = {
            symbol: index for index, symbol in enumerate(preparation.symbols)
        }
        dtype = numpy.dtype(
            [*ROW_FIELDS.items(), ("numbers", "f8", (len(feature_names),))]
        )
        passthrough_cols = ("key", FIRST_FOLD, *LABELS)

        def pack_batches(
            batches: Iterable[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            for batch in batches:
                records, encoded_symbols = (
                    numpy.empty(len(batch), dtype),
                    batch["symbol"].dictionary_encode(),
                )
                symbol_indices = numpy.array(
                    [
                        symbol_to_index[symbol]
                        for symbol in encoded_symbols.dictionary.to_pylist()
                    ]
                )
                records["symbol"] = symbol_indices[encoded_symbols.indices.to_numpy()]
                for name in passthrough_cols:
                    records[name] = batch[name].to_numpy()
                records["numbers"] = to_numeric_matrix(batch)
                sorted_records = records.take(records["symbol"].argsort(kind="stable"))
                yield pyarrow.record_batch([[sorted_records.tobytes()]], ["packed"])

        train_df = training.rows.filter(F.col(FIRST_FOLD) <= fold).select(
            pack_numeric_columns(feature_names),
            "symbol",
            F.xxhash64(*training.order).alias("key"),
            *passthrough_cols[1:],
        )
        packed_df = train_df.mapInArrow(pack_batches, "packed binary")
        with configured(train_df.sparkSession, CODEGEN_SETTINGS):
            blocks_rdd = _to_record_rdd(packed_df, dtype)
            if blocks_rdd.getNumPartitions() < min(
                num_tasks, blocks_rdd.context.defaultParallelism
            ):
                blocks_rdd = _to_record_rdd(packed_df.repartition(num_tasks), dtype)
            elif num_tasks:
                blocks_rdd = blocks_rdd.coalesce(num_tasks)
        return cls(blocks_rdd, feature_names, symbol_to_index)

    def prepared(
        self, fold: int, preparation: Preparation, scaled: bool
    ) -> "PreparedRows":
        """Impute and optionally scale one fold's rows, matching the ``preparation`` stages."""
        features = preparation.inputs.used
        column_indices = [self.inputs.index(feature.name) for feature in features]
        statistics = [
            (feature.fill_value, feature.center, feature.scale) for feature in features
        ]
        fill_values, centers, scales = (
            numpy.array(statistics, float).reshape(-1, 3).T.copy()
        )
        unscalable = numpy.flatnonzero(
            ~(numpy.isfinite(centers) & numpy.isfinite(scales))
        )
        fold_symbol_indices = numpy.zeros(len(self.places), numpy.int32)
        fold_symbol_indices[[self.places[name] for name in preparation.symbols]] = (
            range(len(preparation.symbols))
        )

        def prepare_partition(blocks: Iterable[ndarray]) -> Iterator[Block]:
            for block in blocks:
                if not (train_mask := block[FIRST_FOLD] <= fold).any():
                    continue
                rows = block if train_mask.all() else block.compress(train_mask)
                values = rows["numbers"]
                values = (
                    values[:, column_indices]
                    if len(column_indices) < values.shape[1]
                    else values.copy()
                )
                numpy.copyto(values, fill_values, where=numpy.isnan(values))
                if scaled:
                    with numpy.errstate(invalid="ignore", over="ignore"):
                        values -= centers
                        values /= scales
                    values[:, unscalable] = 0
                passthrough = {name: rows[name].copy() for name in ("key", *LABELS)}
                yield {
                    "numbers": values,
                    "symbol": fold_symbol_indices.take(rows["symbol"]),
                    **passthrough,
                }

        return PreparedRows(
            self.blocks.mapPartitions(prepare_partition),
            len(features),
            len(preparation.symbols),
        )


@dataclass(frozen=True)
class PreparedRows:
    """Blocks of ``numbers`` (rows by features), ``symbol`` (ascending), ``key`` and the labels."""

    blocks: RDD
    inputs: int
    symbols: int

    def sums(
        self, compute_terms: Callable[[Block], tuple[ndarray, ...]]
    ) -> tuple[ndarray, ndarray]:
        """Sum the arrays from ``compute_terms``: the first across all blocks, the rest by symbol.

        The per-symbol terms have one scalar or vector per row, and their sums are column-stacked.
        """

        def sum_partition(blocks: Iterable[Block]) -> Iterator[Sums]:
            block_sums = []
            for block in blocks:
                total, *row_terms = compute_terms(block)
                block_sums.append((total, *_sum_by_symbol(block["symbol"], *row_terms)))
            if block_sums:
                yield _merge_sums(*block_sums)

        partial_sums = self.blocks.mapPartitions(sum_partition)
        total, _, by_symbol = reduce_in_stages(
            partial_sums, _merge_sums, self.symbols * (self.inputs + 2)
        )
        return total, by_symbol

    def squares(self) -> ndarray:
        """Compute the Gram matrix of the features, ``X.T @ X``."""
        partial_grams = self.blocks.map(
            lambda block: block["numbers"].T @ block["numbers"]
        )
        return reduce_in_stages(partial_grams, numpy.add, self.inputs**2)


def reduce_in_stages(
    parts: RDD, merge: Callable[[Part, Part], Part], max_cells: int
) -> Part:
    """Merge partial results of up to ``max_cells`` cells each, using a tree reduce if needed."""
    fan_in = max(MAX_MERGED_CELLS // max_cells, 2)
    depth = math.ceil(math.log(parts.getNumPartitions(), fan_in))
    return parts.treeReduce(merge, depth) if depth > 1 else parts.reduce(merge)


class _RecordBytes(FramedSerializer):
    """Serialises a structured array as its raw in-memory bytes."""

    def __init__(self, dtype: numpy.dtype):
        self.layout = dtype

    def dumps(self, records: ndarray) -> bytes:
        return records.tobytes()

    def loads(self, data: bytes) -> ndarray:
        return numpy.frombuffer(data, self.layout)


def _to_record_rdd(packed_df: DataFrame, dtype: numpy.dtype) -> RDD:
    """Convert a binary column to an RDD of structured arrays, cached and read as raw bytes.

    ``DataFrame.rdd`` would encode the bytes as text, for a Python worker to decode and send back.
    """
    spark = packed_df.sparkSession
    java_dataset = getattr(packed_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    )
    return RDD(java_dataset.toJavaRDD(), spark.sparkContext, _RecordBytes(dtype))


def _sum_by_symbol(
    sorted_symbols: ndarray, *row_terms: ndarray
) -> tuple[ndarray, ndarray]:
    group_starts = numpy.flatnonzero(numpy.diff(sorted_symbols, prepend=-1))
    sums = [numpy.add.reduceat(values, group_starts) for values in row_terms]
    return sorted_symbols[group_starts], numpy.column_stack(sums)


def _merge_sums(*parts: Sums) -> Sums:
    totals, symbols, symbol_sums = zip(*parts, strict=True)
    symbols = numpy.concatenate(symbols)
    order = symbols.argsort(kind="stable")
    return sum(totals), *_sum_by_symbol(
        symbols[order], numpy.concatenate(symbol_sums)[order]
    )
