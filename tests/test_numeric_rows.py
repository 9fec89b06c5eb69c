"""Test linear models fitted from aggregates over numeric blocks shared by all folds."""

import pytest
from pyspark.sql import functions as F

from tests.samples import FAST_MODEL_SPECS
from tests.test_boosting import make_synthetic_training_set, collect_predictions
from wickline.learning.folds import TrainingSet
from wickline.learning.models import LINEAR, LOGISTIC, fit_final, fit_models


def make_noisy_examples(spark, num_rows: int):
    """Build synthetic examples with nulls, an outlier, and a late-appearing symbol and feature."""
    return make_synthetic_training_set(spark, num_rows, 30).labelled.withColumns(
        {
            "symbol": F.expr(
                f"if(bar_id > {num_rows} / 2 AND bar_id % 9 = 0, 'A', symbol)"
            ),
            "volume": F.expr(
                "CASE WHEN bar_id = 5 THEN 1e6 WHEN bar_id % 13 > 0 THEN volume END"
            ),
            "late": F.expr(f"if(bar_id > {num_rows} / 2, cos(bar_id), NULL)"),
            "next_direction": F.expr(
                "int(close + volume + 9 * sin(bar_id * bar_id) > 8)"
            ),
        }
    )


def test_linear_models_match_mllib_within_a_few_iterations(spark):
    training_set = TrainingSet.whole(make_noisy_examples(spark, 900))
    specs = [LOGISTIC, LOGISTIC.tuned(tol=1e-12), LINEAR, LINEAR.tuned(solver="normal")]
    assert [spec.takes_sums for spec in specs] == [True, False, True, False]
    logistic, mllib_logistic, linear, mllib_linear = fit_final(training_set, specs)
    assert logistic.iterations <= 8 < mllib_logistic.iterations
    expected = collect_predictions(mllib_logistic, training_set, "probability")
    assert collect_predictions(logistic, training_set, "probability") == pytest.approx(
        expected, abs=1e-4
    )
    assert collect_predictions(linear, training_set) == pytest.approx(
        collect_predictions(mllib_linear, training_set)
    )


def test_folds_and_models_share_one_scan_and_match_standalone_fits(spark, monkeypatch):
    training_set = TrainingSet.folded(make_noisy_examples(spark, 600), fold_count=2)
    dataframe_cls = type(training_set.labelled)
    recorded_schemas = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        recorded_schemas.append(schema)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    models_by_fold = fit_models(
        training_set, FAST_MODEL_SPECS, [*training_set.folds, training_set.final]
    )
    assert recorded_schemas.count("packed binary") == 1

    standalone_models = fit_final(
        TrainingSet.whole(training_set.train(0)), FAST_MODEL_SPECS
    )
    for fold_model, standalone_model in zip(
        models_by_fold[0], standalone_models, strict=True
    ):
        output_col = (
            "probability" if standalone_model.name == LOGISTIC.name else "prediction"
        )
        assert fold_model.inputs.dropped == ["late"]
        expected = collect_predictions(standalone_model, training_set, output_col)
        assert collect_predictions(
            fold_model, training_set, output_col
        ) == pytest.approx(expected)


@pytest.mark.parametrize("direction", [0, 1])
def test_single_class_labels_give_probability_zero_or_one(spark, direction):
    examples_df = make_synthetic_training_set(spark, 20, 2).labelled.withColumn(
        "next_direction", F.lit(direction)
    )
    training_set = TrainingSet.whole(examples_df)
    (model,) = fit_final(training_set, [LOGISTIC])
    assert (collect_predictions(model, training_set, "probability") == direction).all()
