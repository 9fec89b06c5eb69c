"""A boosting task's histogram matches a naive row-by-row accumulation."""

import numpy
import pytest
from wickline.learning.splits import SplitCandidates


@pytest.mark.parametrize(
    ("numbers", "bins", "rows"),
    [(0, 8, 500), (5, 8, 100), (5, 8, 500), (4, 256, 200_000)],
)
def test_pairwise_feature_accumulation_matches_naive_histogram(numbers, bins, rows):
    rng = numpy.random.default_rng(1)
    candidates = SplitCandidates(numpy.arange(3), (numbers, bins, 4))
    block = {
        "bins": rng.integers(bins, size=(numbers, rows), dtype=numpy.uint8),
        "symbol": rng.integers(4, size=rows),
    }
    node_offsets = rng.integers(3, size=rows)
    row_stats = 1 + 1j * rng.integers(-9, 9, size=rows)
    histogram = candidates.empty()
    candidates.add(histogram, block, numpy.arange(rows), node_offsets, row_stats)

    expected = numpy.zeros((3, numbers * bins + 5), complex)
    feature_cells = [
        column.astype(int) + feature * bins
        for feature, column in enumerate(block["bins"])
    ]
    for cell in (*feature_cells, numbers * bins + block["symbol"], -1):
        numpy.add.at(expected, (node_offsets, cell), row_stats)
    assert histogram.tolist() == expected.ravel().tolist()
