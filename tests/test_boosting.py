"""Tests for gradient boosting on binned features, using Spark MLlib as the reference."""

import numpy
import pytest
from wickline.learning.folds import TrainingSet
from wickline.learning.models import BOOSTED, Examples, fit_final
from wickline.learning.preparation import fit_preparations


def make_synthetic_training_set(spark, num_rows: int, num_symbols: int) -> TrainingSet:
    close_expr = "id % 7 * 3 + (id % 11) * (id % 7) + sin(id)"
    labelled_df = spark.range(num_rows, numPartitions=2).selectExpr(
        f"concat('C', id % {num_symbols}) AS symbol",
        "timestamp_seconds(id) AS ts",
        "id AS bar_id",
        "double(id % 7) AS close",
        "double(id % 11) AS volume",
        f"{close_expr} + if(id % {num_symbols} = 2, 90, 0) AS next_close",
        f"int(id % 7 > 4 OR id % {num_symbols} = 2) AS next_direction",
    )
    return TrainingSet.whole(labelled_df)


def collect_predictions(
    model, training: TrainingSet, output_col: str = "prediction"
) -> numpy.ndarray:
    return (
        model.predict(training.labelled, "bar_id")
        .toArrow()
        .sort_by("bar_id")[output_col]
        .to_numpy()
    )


def test_boosting_matches_mllib_when_each_value_has_its_own_bin(spark):
    training = make_synthetic_training_set(spark, 900, 5)
    binned_spec = BOOSTED.tuned(maxIter=18)
    mllib_spec = binned_spec.tuned(lossType="squared")
    assert (binned_spec.takes_bins, mllib_spec.takes_bins) == (True, False)
    binned_model, mllib_model = fit_final(training, [binned_spec, mllib_spec])
    assert collect_predictions(binned_model, training) == pytest.approx(
        collect_predictions(mllib_model, training), abs=1e-8
    )


def test_binned_row_size_is_independent_of_symbol_cardinality(spark):
    def bytes_per_row(num_symbols: int) -> float:
        training = make_synthetic_training_set(spark, 6000, num_symbols)
        preparation = fit_preparations(training, [0])[0]
        blocks = Examples.in_bins(training, 0, preparation, BOOSTED, 2).binned.blocks
        total_bytes = blocks.flatMap(
            lambda block: [values.nbytes for values in block.values()]
        ).sum()
        blocks.unpersist()
        return total_bytes / 6000

    assert bytes_per_row(3) == bytes_per_row(3000) == 30
