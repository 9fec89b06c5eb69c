"""Tests for random forests trained on binned features."""

from dataclasses import replace

import numpy
import pytest

from tests.test_boosting import make_synthetic_training_set, collect_predictions
from wickline.learning import bagging
from wickline.learning.models import FOREST_REGRESSOR, FOREST_CLASSIFIER, fit_final
from wickline.learning.row_sets import TreeTraversal, SplitBitmaps
from wickline.learning.splits import SPLIT_DTYPE, apply_splits, find_leaves, init_tree


def test_forest_is_independent_of_row_partitioning_and_node_batching(
    spark, monkeypatch
):
    training = make_synthetic_training_set(spark, 4000, 5)
    spec = FOREST_REGRESSOR.tuned(numTrees=3, maxDepth=12)
    (single_task_model,) = fit_final(training, [replace(spec, min_rows_per_task=10**6)])
    monkeypatch.setattr(bagging, "MAX_HELD_CELLS", 3000)
    (partitioned_model,) = fit_final(training, [replace(spec, min_rows_per_task=1500)])
    predictions = collect_predictions(partitioned_model, training)
    assert predictions == pytest.approx(
        collect_predictions(single_task_model, training)
    )
    labels = training.labelled.toArrow().sort_by("bar_id")["next_close"].to_numpy()
    assert abs(predictions - labels).mean() < 1


def test_balanced_forest_learns_symbol_and_numeric_splits_with_feature_subsampling(
    spark,
):
    training = make_synthetic_training_set(spark, 4000, 13)
    (model,) = fit_final(training, [FOREST_CLASSIFIER.tuned(numTrees=30, maxDepth=8)])
    is_positive = (
        training.labelled.toArrow().sort_by("bar_id")["next_direction"].to_numpy() == 1
    )
    probabilities = collect_predictions(model, training, "probability")
    assert ((probabilities > 0.5) == is_positive).all()
    assert probabilities[is_positive].mean() + probabilities[
        ~is_positive
    ].mean() == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize(
    "forest", [FOREST_REGRESSOR, FOREST_CLASSIFIER], ids=lambda spec: spec.name
)
def test_derived_and_aggregated_histograms_produce_same_forest(
    spark, monkeypatch, forest
):
    training = make_synthetic_training_set(spark, 4000, 5)
    spec = forest.tuned(numTrees=3, maxDepth=5)
    output_col = "prediction" if forest is FOREST_REGRESSOR else "probability"
    monkeypatch.setattr(bagging, "MAX_HELD_CELLS", 400)
    monkeypatch.setattr(bagging, "MIN_DERIVED_WEIGHT", 10**9)
    (aggregated_model,) = fit_final(training, [spec])
    monkeypatch.setattr(bagging, "MIN_DERIVED_WEIGHT", 200)
    (derived_model,) = fit_final(training, [spec])
    assert collect_predictions(derived_model, training, output_col) == pytest.approx(
        collect_predictions(aggregated_model, training, output_col)
    )


@pytest.mark.parametrize("symbols", [4, 3000])
def test_bitmap_traversal_matches_per_row_traversal(symbols):
    rng = numpy.random.default_rng(1)
    tree = init_tree()
    bins = rng.integers(8, size=(3, 2001), dtype=numpy.uint8)
    block = {"bins": bins, "symbol": rng.integers(1, symbols, 2001)}
    for depth in range(10):
        nodes = numpy.flatnonzero(tree["depth"] == depth)
        splits = numpy.zeros(len(nodes), SPLIT_DTYPE)
        splits["node"], splits["input"] = nodes, rng.integers(
            -(depth > 2), 7, len(nodes)
        )
        splits["cut"] = rng.integers(7, size=len(nodes)) * (splits["input"] < 3)
        tree = apply_splits(tree, splits)
    deepest_nodes = numpy.flatnonzero(tree["depth"] == 10)
    leaf_ids = find_leaves(tree, block, numpy.arange(2001))
    node_ids = SplitBitmaps(block, (3, 8, symbols)).marks(
        TreeTraversal(tree, deepest_nodes, deepest_nodes)
    )
    assert node_ids.any()
    assert (node_ids == numpy.where(leaf_ids >= deepest_nodes[0], leaf_ids, 0)).all()
