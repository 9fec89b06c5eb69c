"""What freshly fitted models answer for many rows, worked out from their numbers in one scan.

A pipeline reads the rows for itself and builds a vector from each. Here a task gets a row's inputs
once, and gives the same answers for all models of the row's fold, a column at a time.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy
import pyarrow
from numpy import ndarray
from pyarrow import compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wickline.learning.folds import TEST_FOLD
from wickline.learning.preparation import Preparation
from wickline.learning.splits import find_leaves, label_means
from wickline.operators.column_batches import (
    BATCHES_PER_CHUNK,
    pack_numeric_columns,
    to_column_major,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# From prepared numbers (inputs by rows) and symbol indices to a prediction or a probability.
Predictor = Callable[[ndarray, ndarray], ndarray]


@dataclass(frozen=True)
class Formula:
    """A model with its preparation. ``inputs`` gives each one's fill value, centre and scale."""

    symbols: pyarrow.Array
    commonest: str
    inputs: dict[str, tuple[float, float, float]]
    answer: Predictor

    @classmethod
    def of(
        cls, preparation: "Preparation", scaled: bool, answer: Predictor
    ) -> "Formula":
        inputs = {
            each.name: (
                each.fill_value,
                *((each.center, each.scale) if scaled else (0.0, 1.0)),
            )
            for each in preparation.inputs.used
        }
        return cls(
            pyarrow.array(preparation.symbols), preparation.commonest, inputs, answer
        )

    def apply(
        self, symbols: pyarrow.ChunkedArray, columns: Mapping[str, ndarray]
    ) -> ndarray:
        """The answers for rows as stored. An unseen symbol has the index after the last."""
        known = compute.index_in(symbols.fill_null(self.commonest), self.symbols)
        numbers = numpy.zeros((len(self.inputs), len(symbols)))
        with numpy.errstate(invalid="ignore", over="ignore"):
            for place, (name, (fill, center, scale)) in enumerate(self.inputs.items()):
                if numpy.isfinite([center, scale]).all():
                    filled = numpy.where(
                        numpy.isnan(columns[name]), fill, columns[name]
                    )
                    numbers[place] = (filled - center) / scale
            return self.answer(numbers, known.fill_null(len(self.symbols)).to_numpy())


def make_linear_predictor(
    levels: ndarray, weights: ndarray, intercept: float, logistic: bool
) -> Predictor:
    """A level per symbol and a weight per number, as a value or as the chance of a rise."""
    levels = numpy.append(levels, 0)

    def answer(numbers: ndarray, symbol: ndarray) -> ndarray:
        # A matrix product could round equal rows differently, and so break their tie in a ranking.
        total = levels.take(symbol)
        for weight, column in zip(weights, numbers, strict=True):
            total += weight * column
        total += intercept
        return 1 - 1 / (1 + numpy.exp(total)) if logistic else total

    return answer


def make_tree_predictor(
    edges: Sequence[ndarray],
    trees: Sequence[ndarray],
    weights: Sequence[float] | None = None,
    limits: tuple[float, float] = (-numpy.inf, numpy.inf),
) -> Predictor:
    """The weighted sum of the leaves that a row reaches, or without ``weights`` their mean."""

    def answer(numbers: ndarray, symbol: ndarray) -> ndarray:
        block = {"bins": numpy.empty(numbers.shape, numpy.uint8), "symbol": symbol}
        for place, column in enumerate(numbers):
            block["bins"][place] = edges[place].searchsorted(column)
        total = numpy.zeros(len(symbol))
        for tree, weight in zip(trees, weights or [1.0] * len(trees), strict=True):
            total += (weight * label_means(tree["tally"]).clip(*limits)).take(
                find_leaves(tree, block)
            )
        return total if weights else total / len(trees)

    return answer


def predict_by_fold(
    rows: DataFrame,
    formulas: Mapping[int, Sequence[tuple[str, Formula]]],
    kept: Sequence[str],
) -> DataFrame:
    """Each row's ``kept`` columns, with the ``model`` and ``answer`` of its fold's formulas."""
    every = (formula for named in formulas.values() for _, formula in named)
    inputs = list(dict.fromkeys(name for formula in every for name in formula.inputs))

    def score(batches: Iterable[pyarrow.RecordBatch]) -> Iterator[pyarrow.RecordBatch]:
        for together in map(
            pyarrow.Table.from_batches, batched(batches, BATCHES_PER_CHUNK)
        ):
            for fold in formulas.keys() & together[TEST_FOLD].unique().to_pylist():
                own = together.filter(compute.equal(together[TEST_FOLD], fold))
                columns = dict(zip(inputs, to_column_major(own), strict=True))
                for name, formula in formulas[fold]:
                    named = own.select(kept).append_column(
                        "model", pyarrow.repeat(name, len(own))
                    )
                    answers = pyarrow.array(formula.apply(own["symbol"], columns))
                    yield from named.append_column("answer", answers).to_batches()

    schema = StructType([rows.schema[name] for name in kept]).toNullable()
    given = rows.select(
        pack_numeric_columns(inputs), *dict.fromkeys(["symbol", TEST_FOLD, *kept])
    )
    return given.mapInArrow(
        score, schema.add("model", "string").add("answer", "double")
    )
