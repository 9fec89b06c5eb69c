"""Per-task histogram aggregation and split selection for decision trees.

Features are indexed with the binned numeric features first, followed by the one-hot symbol
indicators. Each row sets exactly one indicator, so a single addition updates them all and its cost
is independent of the number of symbols.

Statistics are stored as complex numbers so that one pass accumulates both components: the real part
is the total row weight, and the imaginary part is the weighted sum of labels.
"""

import sys
from collections.abc import Sequence

import numpy
from numpy import ndarray
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A columnar batch of rows: ``bins`` (features x rows), ``symbol``, ``key``, ``label``, ``weight``.
Block = dict[str, ndarray]

LEAF = -1
# A tree is an array of nodes in level order. A right child directly follows its ``left`` sibling,
# and a leaf's ``left`` points to itself.
NODE_DTYPE = numpy.dtype(
    {
        "names": "depth left input cut gain tally".split(),
        "formats": "i1 i4 i4 u1 f8 c16".split(),
    }
)
SPLIT_DTYPE = numpy.dtype(
    {
        "names": "node input cut gain low high".split(),
        "formats": "i4 i4 u1 f8 c16 c16".split(),
    }
)
MAX_BINS = 256
# Row weights are at least 0.5, so a total below this is rounding error on an empty set of rows.
MIN_WEIGHT = 0.25
# Gains below this, relative to the node's squared labels, are rounding error.
MIN_GAIN = 1e-20
# Gains within this relative tolerance are ties, so summation order does not affect the choice.
TIE_TOLERANCE = 1e-9
# Up to this many splits per level, comparing whole columns is faster than a per-row lookup.
FEW_SPLITS_THRESHOLD = 20


def init_tree() -> ndarray:
    return numpy.array([(0, 0, LEAF, 0, 0, 0)], NODE_DTYPE)


def apply_splits(tree: ndarray, splits: ndarray) -> ndarray:
    """Return the tree grown by one level, using the splits chosen for its deepest nodes."""
    tree = tree.copy()
    tree["tally"][splits["node"]] = splits["low"] + splits["high"]
    splits = splits[splits["input"] != LEAF]
    children = numpy.repeat(init_tree(), 2 * len(splits))
    children["depth"] = tree["depth"][-1] + 1
    children["left"] = len(tree) + numpy.arange(len(children))
    children["tally"] = numpy.column_stack([splits["low"], splits["high"]]).ravel()
    tree["left"][splits["node"]] = children["left"][::2]
    for name in ("input", "cut", "gain"):
        tree[name][splits["node"]] = splits[name]
    return numpy.concatenate([tree, children])


def label_means(stats: ndarray) -> ndarray:
    return stats.imag / numpy.maximum(stats.real, MIN_WEIGHT)


def find_leaves(tree: ndarray, block: Block, rows: ndarray | None = None) -> ndarray:
    """Return the leaf index for each of the given rows of the block (all rows by default)."""
    bins, symbol = block["bins"], block["symbol"]
    is_split = tree["input"] != LEAF
    left = tree["left"].astype(int)
    features = tree["input"].astype(int)
    node = numpy.zeros(len(symbol), numpy.min_scalar_type(len(tree)))
    depth = 0
    while (
        0
        < len(level := numpy.flatnonzero(is_split & (tree["depth"] == depth)))
        <= FEW_SPLITS_THRESHOLD
    ):
        for parent, feature in zip(
            level.tolist(), features[level].tolist(), strict=True
        ):
            if feature < len(bins):
                goes_right = bins[feature] > tree["cut"][parent]
            else:
                goes_right = symbol == feature - len(bins)
            # View booleans as bytes to avoid a cast, which would cost more than the additions.
            step = goes_right.view(numpy.uint8) + node.dtype.type(left[parent] - parent)
            node += (node == parent).view(numpy.uint8) * step
        depth += 1
    if rows is None and not len(level):
        return node

    rows = numpy.arange(len(symbol)) if rows is None else rows
    node = node.take(rows).astype(int)
    symbol = symbol.take(rows)
    is_numeric = is_split & (features < len(bins))
    offset = is_numeric * features * bins.shape[1]
    indicator = tree["input"] - len(bins)
    threshold = numpy.where(is_numeric, tree["cut"], MAX_BINS - 1)
    for _ in range(depth, tree["depth"][-1]):
        goes_right = symbol == indicator.take(node)
        if len(bins):
            goes_right |= bins.take(offset.take(node) + rows) > threshold.take(node)
        node = left.take(node) + goes_right
    return node


class SplitCandidates:
    """Candidate split features for a set of tree nodes, and the layout of their flat histogram.

    Each node has one cell per bin of each numeric feature, one per symbol and one for its total.
    If ``max_features`` is below the feature count, each node samples its own subset using ``seed``.
    """

    def __init__(
        self,
        nodes: ndarray,
        shape: tuple[int, int, int],
        max_features: int | None = None,
        seed: Sequence[int] = (),
    ):
        self.nodes = nodes
        self.numbers, self.bins, self.symbols = shape
        n_features = self.numbers + self.symbols
        self.takes_all = max_features in (None, n_features)
        if self.takes_all:
            self.inputs = numpy.broadcast_to(
                numpy.arange(n_features), (len(nodes), n_features)
            )
        else:
            self.inputs = _sample_subsets(len(nodes), n_features, max_features, seed)
        self.is_number = self.inputs < self.numbers
        sizes = numpy.ones((len(nodes), self.inputs.shape[1] + 1), int)
        sizes[:, :-1][self.is_number] = self.bins
        starts = sizes.cumsum().reshape(sizes.shape) - sizes
        self.starts = starts[:, :-1]
        self.totals = starts[:, -1].copy()
        self.by_mark = None

    def empty(self) -> ndarray:
        return numpy.zeros(self.totals[-1] + 1, complex)

    def locate(self, tree: ndarray, block: Block) -> tuple[ndarray, ndarray]:
        """Return the rows that reach one of ``nodes``, and each row's index into ``nodes``."""
        positions = numpy.full(len(tree), -1)
        leaves = find_leaves(tree, block)
        positions[self.nodes] = numpy.arange(len(self.nodes))
        rows = numpy.flatnonzero(
            numpy.isin(leaves, self.nodes.astype(leaves.dtype), kind="sort")
        )
        return rows, positions.take(leaves.take(rows))

    def add(
        self,
        histogram: ndarray,
        block: Block,
        rows: ndarray,
        positions: ndarray,
        stats: ndarray,
    ) -> None:
        """Add the statistics of located rows to the histogram, for nodes that use all features.

        Large batches are aggregated over two numeric features at once, which halves the additions.
        """
        bins = block["bins"]
        symbol = block["symbol"].take(rows).astype(int)
        bins = bins if len(rows) == bins.shape[1] else bins.take(rows, axis=1)
        joint_size = len(self.nodes) * self.bins**2
        n_paired = self.numbers // 2 * 2 if len(positions) > joint_size else 0
        by_node = histogram.reshape(len(self.nodes), -1)
        dtype = numpy.min_scalar_type(joint_size)
        node_offset = (positions * self.bins).astype(dtype)
        for feature in range(0, n_paired, 2):
            joint = numpy.zeros((len(self.nodes), self.bins, self.bins), complex)
            joint_idx = (node_offset + bins[feature]) * dtype.type(self.bins) + bins[
                feature + 1
            ]
            numpy.add.at(joint.ravel(), joint_idx.astype(int), stats)
            marginals = numpy.hstack([joint.sum(axis=2), joint.sum(axis=1)])
            by_node[:, feature * self.bins : (feature + 2) * self.bins] += marginals

        start = self.starts[:, 0].take(positions)
        for feature in range(n_paired, self.numbers):
            numpy.add.at(histogram[feature * self.bins :], start + bins[feature], stats)
        numpy.add.at(histogram[self.numbers * self.bins :], start + symbol, stats)
        numpy.add.at(histogram, self.totals.take(positions), stats)

    def hits(
        self, block: Block, node_ids: ndarray, needs_total: ndarray
    ) -> tuple[ndarray, ndarray]:
        """Return parallel arrays of rows and histogram cells, for nodes that sample their features.

        ``node_ids`` holds each row's 1-based index into ``nodes``, or 0 for none. The total cell is
        only filled for nodes flagged in ``needs_total``.
        """
        slots, counts, features, starts = self.by_mark = self.by_mark or self._lookups()
        bins = block["bins"]
        node_ids = node_ids.astype(int)
        slot = slots.take(block["symbol"] * len(counts) + node_ids)
        rows = numpy.flatnonzero(slot > 0)
        pairs = [(rows, self.starts[node_ids.take(rows) - 1, slot.take(rows) - 1])]
        packed_counts = (2 * counts + numpy.append(False, needs_total)).take(node_ids)
        rows = numpy.flatnonzero(packed_counts & 1 > 0)
        pairs.append((rows, self.totals.take(node_ids.take(rows) - 1)))
        for slot in range(len(starts)):
            row_nodes = node_ids.take(
                rows := numpy.flatnonzero(packed_counts > 2 * slot + 1)
            )
            flat_idx = (features[slot] * bins.shape[1]).take(row_nodes)
            flat_idx += rows
            pairs.append((rows, starts[slot].take(row_nodes) + bins.take(flat_idx)))
        return tuple(map(numpy.concatenate, zip(*pairs, strict=True)))

    def _lookups(self) -> tuple[ndarray, ...]:
        """Build lookup tables indexed by 1-based node id.

        They hold each symbol's 1-based slot, the number of numeric features, the indices of those
        features, and their histogram offsets.
        """
        node_idx, slot = numpy.nonzero(~self.is_number)
        slots = numpy.zeros((self.symbols, len(self.nodes) + 1), numpy.uint16)
        slots[self.inputs[node_idx, slot] - self.numbers, node_idx + 1] = slot + 1
        counts = numpy.append(0, self.is_number.sum(axis=1)).astype(numpy.uint16)
        indexer = numpy.arange(-1, len(self.nodes)), slice(counts.max())
        return (
            slots,
            counts,
            self.inputs[indexer].T.copy(),
            self.starts[indexer].T.copy(),
        )

    def choose(self, histogram: ndarray) -> ndarray:
        """Return the split that most reduces each node's squared error.

        The split's ``input`` is ``LEAF`` if none reduces it. For binary labels, this is equivalent
        to minimizing Gini impurity.
        """
        total = histogram[self.totals]
        node_idx = numpy.arange(len(self.nodes))
        right = histogram[self.starts]
        left = total[:, None] - right
        thresholds = numpy.zeros(right.shape, numpy.uint8)
        binned = histogram[
            self.starts[self.is_number][:, None] + numpy.arange(self.bins)
        ]
        below = binned[:, :-1].cumsum(axis=1)
        above = binned[:, :0:-1].cumsum(axis=1)[:, ::-1]
        best = numpy.arange(len(binned)), _argmax_with_tolerance(
            _split_gains(below, above)
        )
        left[self.is_number], right[self.is_number] = below[best], above[best]
        thresholds[self.is_number] = best[1]

        gains = _split_gains(left, right)
        best = node_idx, _argmax_with_tolerance(gains)
        should_split = gains[best] > MIN_GAIN * total.imag * label_means(total)
        features = numpy.where(should_split, self.inputs[best], LEAF)
        fields = (
            self.nodes,
            features,
            thresholds[best],
            gains[best],
            left[best],
            right[best],
        )
        splits = numpy.empty(len(node_idx), SPLIT_DTYPE)
        for name, values in zip(SPLIT_DTYPE.names, fields, strict=True):
            splits[name] = values
        return splits


def _split_gains(left: ndarray, right: ndarray) -> ndarray:
    balance = left.real * right.real / numpy.maximum(left.real + right.real, MIN_WEIGHT)
    both_nonempty = numpy.minimum(left.real, right.real) > MIN_WEIGHT
    return numpy.where(
        both_nonempty, balance * (label_means(left) - label_means(right)) ** 2, 0
    )


def _argmax_with_tolerance(gains: ndarray) -> ndarray:
    return (gains >= gains.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)).argmax(
        axis=1
    )


def _sample_subsets(
    n_subsets: int, n_features: int, size: int, seed: Sequence[int]
) -> ndarray:
    """Sample sorted rows of ``size`` distinct feature indices, resampling any duplicates."""
    rng = numpy.random.default_rng(seed)
    samples = numpy.sort(rng.integers(n_features, size=(n_subsets, size)))
    while (is_duplicate := samples[:, 1:] == samples[:, :-1]).any():
        samples[:, 1:][is_duplicate] = rng.integers(n_features, size=is_duplicate.sum())
        samples.sort()
    return samples
