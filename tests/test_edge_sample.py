"""Bin edges for all folds and tree models are computed from a single scan."""

from tests.samples import FAST_MODEL_SPECS
from tests.test_numeric_rows import make_noisy_examples
from wickline.learning import binning, models
from wickline.learning.folds import TrainingSet


def test_shared_sample_matches_per_fold_bin_edges_without_rescanning(
    spark, monkeypatch
):
    training = TrainingSet.folded(make_noisy_examples(spark, 600), fold_count=2)
    calls = []

    def spy_sampled_edges(df, numbers, key, count, bins):
        edges = binning.sampled_edges(df, numbers, key, count, bins)
        calls.append(
            (count, [feature_edges.tolist() for feature_edges in edges], df.count())
        )
        return edges

    monkeypatch.setattr(binning, "EDGE_SAMPLE_ROWS", 30)
    monkeypatch.setattr(models, "sampled_edges", spy_sampled_edges)
    for folds in ([0, 1], [0], [1]):
        models.fit_models(training, FAST_MODEL_SPECS[:1], folds)
    for (count, edges, rows_scanned), single_fold in zip(
        sorted(calls[:2]), calls[2:], strict=True
    ):
        assert (count, edges, count) == single_fold
        assert rows_scanned < count / 2
