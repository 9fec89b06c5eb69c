"""Whole-block tree traversal assigns the same leaves as traversal by row index."""

import numpy
import pytest

from wickline.learning.splits import (
    SPLIT_DTYPE,
    SplitCandidates,
    apply_splits,
    find_leaves,
    init_tree,
)


@pytest.mark.parametrize(("levels", "bytes_per_row"), [(0, 1), (3, 1), (7, 8)])
def test_block_traversal_uses_one_byte_per_row_for_shallow_trees(levels, bytes_per_row):
    rng = numpy.random.default_rng(1)
    tree = init_tree()
    bins = rng.integers(8, size=(3, 500), dtype=numpy.uint8)
    block = {"bins": bins, "symbol": rng.integers(2, size=500)}
    for depth in range(levels):
        splits = numpy.zeros(2**depth, SPLIT_DTYPE)
        splits["node"] = numpy.flatnonzero(tree["depth"] == depth)
        splits["input"] = rng.integers(5, size=len(splits))
        splits["cut"] = rng.integers(7, size=len(splits)) * (splits["input"] < 3)
        tree = apply_splits(tree, splits)
    block_leaves = find_leaves(tree, block)
    row_leaves = find_leaves(tree, block, numpy.arange(500))
    assert (block_leaves.itemsize, block_leaves.tolist()) == (
        bytes_per_row,
        row_leaves.tolist(),
    )

    nodes = numpy.unique(row_leaves)[::-2]
    row_indices, node_indices = SplitCandidates(nodes, (3, 8, 2)).locate(tree, block)
    assert row_indices.tolist() == [
        row for row, leaf in enumerate(row_leaves) if leaf in nodes
    ]
    assert (nodes[node_indices] == row_leaves[row_indices]).all()
