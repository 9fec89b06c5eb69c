"""Expanding-window train/test folds, split by row position in time order across all symbols."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.learning.labels import LABELS
from wickline.operators.features import LOG_SERIES
from wickline.operators.ordering import SortKey
from wickline.operators.ranking import Ranking
from wickline.operators.segments import SeriesOrder
from wickline.sources.scratch import materialize

FOLD_COUNT = 5
# A row is in the training set of every fold from FIRST_FOLD on, and in the test set of TEST_FOLD
# (NULL if it is never tested).
FIRST_FOLD = "first_fold"
TEST_FOLD = "fold"


def chronological_order(series: SeriesOrder) -> tuple[str, ...]:
    """Return the sort columns: time, then symbol, then the series' tie-breakers."""
    return (series.order[0], *series.keys, *series.order[1:])


def add_chronological_index(
    labelled_df: DataFrame, series: SeriesOrder = LOG_SERIES
) -> DataFrame:
    """Add a zero-based ``row_idx`` column in chronological order."""
    materialized_df = materialize(labelled_df, "labelled")
    return Ranking.of(materialized_df, chronological_order(series)).numbered("row_idx")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with each fold's train end and test start boundaries.

    An extra fold, numbered ``final``, trains on all rows and has no test set.
    """

    labelled: DataFrame
    order: tuple[str, ...]
    past_training: Sequence[Column] = ()
    in_or_past_test: Sequence[Column] = ()

    @classmethod
    def whole(
        cls, labelled_df: DataFrame, series: SeriesOrder = LOG_SERIES
    ) -> "TrainingSet":
        """Create a training set without folds, for the final fit only."""
        return cls(materialize(labelled_df, "labelled"), chronological_order(series))

    @classmethod
    def folded(
        cls,
        labelled_df: DataFrame,
        series: SeriesOrder = LOG_SERIES,
        fold_count: int = FOLD_COUNT,
        gap: int = 0,
    ) -> "TrainingSet":
        """Split the latest rows into ``fold_count`` equal test sets, training on all earlier rows.

        The ``gap`` rows before each test set are excluded from that fold's training data. No folds
        are created if there are too few rows. Only the boundary keys are looked up, which avoids
        sorting the rows.
        """
        full_set = cls.whole(labelled_df, series)
        ranking = Ranking.of(full_set.labelled, full_set.order)
        test_size = ranking.total // (fold_count + 1)
        test_starts = [
            ranking.total - (fold_count - fold) * test_size
            for fold in range(fold_count)
        ]
        train_ends = [start - gap for start in test_starts]
        if test_size == 0 or train_ends[0] <= 0:
            return full_set

        boundary_keys = ranking.keys_at(test_starts + train_ends)
        return replace(
            full_set,
            past_training=[
                ranking.key.reaches(boundary_keys[end]) for end in train_ends
            ],
            in_or_past_test=[
                ranking.key.reaches(boundary_keys[start]) for start in test_starts
            ],
        )

    @property
    def inputs(self) -> list[str]:
        """Feature column names: all columns except the sort columns and labels."""
        return [
            name for name in self.labelled.columns if name not in (*self.order, *LABELS)
        ]

    @property
    def folds(self) -> range:
        return range(len(self.past_training))

    @property
    def final(self) -> int:
        return len(self.folds)

    @property
    def holdout(self) -> int:
        """Index of the last fold, whose test set holds the latest rows."""
        return max(self.folds, default=self.final)

    @cached_property
    def rows(self) -> DataFrame:
        """All rows with the ``FIRST_FOLD`` and ``TEST_FOLD`` columns added."""
        num_tests_started = _count_true(self.in_or_past_test)
        return self.labelled.withColumns(
            {
                FIRST_FOLD: _count_true(self.past_training),
                TEST_FOLD: F.nullif(num_tests_started - 1, F.lit(-1)),
            }
        )

    def train(self, fold: int) -> DataFrame:
        if fold == self.final:
            return self.labelled
        return self.labelled.filter(~self.past_training[fold])

    def test(self, fold: int | None = None) -> DataFrame:
        """Return the test rows of one fold, or of all folds, with a ``TEST_FOLD`` column."""
        if fold is None:
            return self.rows.filter(self._test_begun(0))
        is_test = self._test_begun(fold) & ~self._test_begun(fold + 1)
        return self.labelled.filter(is_test).withColumn(TEST_FOLD, F.lit(fold))

    def with_split(self) -> DataFrame:
        """Return all rows with a ``split`` column of ``train`` or ``test`` for the holdout fold."""
        is_test = self._test_begun(self.holdout)
        return self.labelled.withColumn(
            "split", F.when(is_test, "test").otherwise("train")
        )

    def last_row(self) -> DataFrame:
        return self.labelled.orderBy(*map(F.desc_nulls_first, self.order)).limit(1)

    def _test_begun(self, fold: int) -> Column:
        return self.in_or_past_test[fold] if fold in self.folds else F.lit(False)


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def describe_folds(training: TrainingSet) -> DataFrame:
    """Return each fold's row counts, boundary rows and number of test symbols unseen in training.

    ``train_end``, ``first_test`` and ``last_test`` are structs of the sort columns.
    """
    sort_key = SortKey.of(training.rows, training.order).column
    position = F.struct(sort_key.alias("key"), F.struct(*training.order).alias("row"))
    ranges_df = training.rows.groupBy(
        "symbol", FIRST_FOLD, F.col(TEST_FOLD).alias("tested")
    ).agg(
        F.count("*").alias("rows"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
    )
    is_train = F.col(FIRST_FOLD) <= F.col("fold")
    is_test = F.col("tested") == F.col("fold")
    per_symbol_df = (
        ranges_df.withColumn(
            "fold", F.explode(F.lit(list(training.folds)).cast("array<int>"))
        )
        .groupBy("fold", "symbol")
        .agg(
            F.sum(F.when(is_train, F.col("rows"))).alias("train_rows"),
            F.sum(F.when(is_test, F.col("rows"))).alias("test_rows"),
            F.max(F.when(is_train, F.col("last"))).alias("train_end"),
            F.min(F.when(is_test, F.col("first"))).alias("first_test"),
            F.max(F.when(is_test, F.col("last"))).alias("last_test"),
        )
    )
    return per_symbol_df.groupBy("fold").agg(
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
        F.max("train_end")["row"].alias("train_end"),
        F.min("first_test")["row"].alias("first_test"),
        F.max("last_test")["row"].alias("last_test"),
        F.count_if(F.isnull("train_rows") & F.isnotnull("test_rows")).alias(
            "unseen_symbols"
        ),
    )
