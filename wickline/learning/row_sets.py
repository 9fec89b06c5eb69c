"""Bitmap-based traversal of many trees for a block of rows, using one bit per row and node.

A child's bitmap is the intersection of its parent's bitmap and the split condition. The bitmap of
each candidate split is computed once and reused by every tree, processing 64 rows per word.
"""

import sys

import numpy
from numpy import ndarray
from pyspark import cloudpickle

from wickline.learning.splits import LEAF, Block, find_leaves

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above this many nodes per tree or symbols per block, row-wise traversal is cheaper than bitmaps.
MAX_NODES, MAX_SYMBOLS = 4096, 1024


class TreeTraversal:
    """Traversal plan down to a tree's last level, whose ``nodes`` are tagged with ``node_tags``."""

    def __init__(self, tree: ndarray, nodes: ndarray, node_tags: ndarray):
        self.tree = tree
        self.marks = numpy.zeros(len(tree), numpy.min_scalar_type(node_tags.max()))
        self.marks[nodes] = node_tags
        *levels, last_level = numpy.split(
            tree, numpy.flatnonzero(numpy.diff(tree["depth"])) + 1
        )
        self.splits = []
        for level in levels:
            internal_nodes = numpy.flatnonzero(level["input"] != LEAF)
            self.splits.append(
                (
                    internal_nodes,
                    level["input"][internal_nodes],
                    level["cut"][internal_nodes],
                )
            )
        bit_positions = reversed(range(int(node_tags.max()).bit_length()))
        self.with_bit = [
            numpy.flatnonzero(self.marks[-len(last_level) :] >> bit & 1)
            for bit in bit_positions
        ]


class SplitBitmaps:
    """For each candidate split, a bitmap of the rows in a block that go to the right child."""

    def __init__(self, block: Block, shape: tuple[int, int, int]):
        num_features, num_bins, num_symbols = shape
        self.block = block
        self.right = None
        block_symbols = numpy.unique(block["symbol"])
        if len(block_symbols) > MAX_SYMBOLS:
            return
        thresholds = numpy.arange(num_bins).astype(numpy.uint8)[:, None]
        bitmaps = [_pack_bits(column > thresholds) for column in block["bins"]]
        # The last bitmap is empty and is shared by all symbols absent from the block.
        bitmaps += [
            _pack_bits(block["symbol"][None] == symbol)
            for symbol in (*block_symbols, -1)
        ]
        self.right = numpy.concatenate(bitmaps)
        self.first_set = numpy.full(
            num_features + num_symbols, len(self.right) - 1, numpy.int32
        )
        self.first_set[:num_features] = numpy.arange(num_features) * num_bins
        self.first_set[num_features + block_symbols] = (
            num_features * num_bins + numpy.arange(len(block_symbols))
        )

    def marks(self, traversal: TreeTraversal) -> ndarray:
        """Return the tag of the node that each row reaches, or 0 if that node is untagged."""
        num_rows = len(self.block["symbol"])
        if self.right is None or len(traversal.tree) > MAX_NODES:
            return traversal.marks.take(
                find_leaves(traversal.tree, self.block, numpy.arange(num_rows))
            )

        node_bitmaps = ~self.right[-1:]
        for internal_nodes, features, thresholds in traversal.splits:
            parent_bitmaps = (
                node_bitmaps
                if len(internal_nodes) == len(node_bitmaps)
                else node_bitmaps[internal_nodes]
            )
            node_bitmaps = numpy.empty(
                (2 * len(internal_nodes), parent_bitmaps.shape[1]), numpy.uint64
            )
            numpy.bitwise_and(
                parent_bitmaps,
                self.right[self.first_set[features] + thresholds],
                node_bitmaps[1::2],
            )
            numpy.bitwise_xor(parent_bitmaps, node_bitmaps[1::2], node_bitmaps[::2])
        row_tags = numpy.zeros(num_rows, traversal.marks.dtype)
        for nodes in traversal.with_bit:
            row_tags += row_tags
            bit_plane = numpy.bitwise_or.reduce(node_bitmaps[nodes])
            row_tags += numpy.unpackbits(bit_plane.view(numpy.uint8), count=num_rows)
        return row_tags


def _pack_bits(mask: ndarray) -> ndarray:
    words = numpy.zeros((len(mask), -(-mask.shape[1] // 64)), numpy.uint64)
    packed = numpy.packbits(mask, axis=1)
    words.view(numpy.uint8)[:, : packed.shape[1]] = packed
    return words
