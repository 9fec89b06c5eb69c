"""Random forest training that grows all trees together, one level at a time.

Each task builds histograms of its rows for every active node. The histograms are shuffled by node
group and summed, and only the chosen splits are collected to the driver. When every node considers
all features, the heavier of two large siblings is derived by histogram subtraction (parent minus
sibling) instead of being computed from the rows.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy
from numpy import ndarray
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from wickline.learning.binning import BinnedRows
from wickline.learning.ensembles import to_spark_model
from wickline.learning.formulas import Predictor, make_tree_predictor
from wickline.learning.row_sets import TreeTraversal, SplitBitmaps
from wickline.learning.splits import (
    LEAF,
    Block,
    SplitCandidates,
    apply_splits,
    init_tree,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of histogram cells (16 bytes each) that a task holds in memory at once.
MAX_HELD_CELLS = 4_000_000
# Number of hash bits that determine a row's bootstrap sample count.
DRAW_BITS = 16
# Lighter nodes are cheap to compute directly and most sensitive to subtraction rounding error.
MIN_DERIVED_WEIGHT = 2_000

# A range of nodes in one tree: (tree index, start node, exclusive end node).
NodeGroup = tuple[int, int, int]
# The indices and values of the non-empty histogram cells.
SparseHistogram = tuple[ndarray, ndarray]


def fit_forest(
    spark: SparkSession,
    settings: RandomForestRegressor | RandomForestClassifier,
    rows: BinnedRows,
) -> tuple[Model, Predictor]:
    """Fit each tree on a Poisson bootstrap sample of all rows, as Spark does."""
    num_features = len(rows.edges) + rows.symbols
    features_per_node = {"all": num_features, "sqrt": math.ceil(num_features**0.5)}[
        settings.getFeatureSubsetStrategy()
    ]
    trees = [init_tree()] * settings.getNumTrees()
    seed = settings.getSeed() % 2**64
    with ExitStack() as stack:
        parent_rdd = None
        for depth in range(max(settings.getMaxDepth(), 1)):
            if not (groups := _group_active_nodes(trees, depth, rows.cells_per_node)):
                break
            broadcast_trees = spark.sparkContext.broadcast(trees)
            stack.callback(broadcast_trees.destroy)
            keep_histograms = (
                features_per_node == num_features and depth + 1 < settings.getMaxDepth()
            )
            level_rdd = _choose_splits(
                rows,
                broadcast_trees,
                groups,
                features_per_node,
                seed,
                parent_rdd,
                keep_histograms,
            )
            if keep_histograms:
                stack.callback(
                    level_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                )
            splits_by_group, splits_by_tree = level_rdd.map(
                lambda result: result[:2]
            ).collectAsMap(), defaultdict(list)
            broadcast_trees.unpersist()
            if parent_rdd:
                parent_rdd.unpersist()
            for group in groups:
                splits_by_tree[group[0]].append(splits_by_group[group])
            for tree_id, split_arrays in splits_by_tree.items():
                splits = numpy.concatenate(split_arrays)
                if settings.getMaxDepth() == 0:
                    splits["input"] = LEAF
                trees[tree_id] = apply_splits(trees[tree_id], splits)
            can_subtract = keep_histograms and any(
                _has_derivable_child(splits).any()
                for splits in splits_by_group.values()
            )
            parent_rdd = level_rdd if can_subtract else None

    block_ranges = rows.blocks.map(
        lambda block: (block["label"].min(), block["label"].max())
    )
    label_range = block_ranges.reduce(lambda a, b: (min(*a, *b), max(*a, *b)))
    is_classifier = isinstance(settings, RandomForestClassifier)
    model_class = (
        RandomForestClassificationModel
        if is_classifier
        else RandomForestRegressionModel
    )
    model = to_spark_model(
        spark, model_class, settings, rows, trees, [1.0] * len(trees), label_range
    )
    return model, make_tree_predictor(rows.edges, trees, limits=label_range)


def _group_active_nodes(
    trees: list[ndarray], depth: int, cells_per_node: int
) -> list[NodeGroup]:
    group_size = max(MAX_HELD_CELLS // cells_per_node, 1)
    groups = []
    for tree_id, tree in enumerate(trees):
        starts = range(tree["depth"].searchsorted(depth), len(tree), group_size)
        groups += [
            (tree_id, start, min(start + group_size, len(tree))) for start in starts
        ]
    return groups


def _choose_splits(
    rows: BinnedRows,
    broadcast_trees: Broadcast,
    groups: list[NodeGroup],
    features_per_node: int,
    seed: int,
    parent_rdd: RDD | None,
    keep_histograms: bool,
) -> RDD:
    """Choose the splits for one level, returning an RDD of (group, splits, histograms by node).

    Histograms are returned only if ``keep_histograms`` is set, for subtraction at the next level.
    ``parent_rdd`` is the previous level's result, or None if that level kept no histograms.
    """
    shape = rows.shape
    poisson_table = _poisson_quantiles()
    use_subtraction = parent_rdd is not None
    min_sampled_hash = numpy.uint64(
        int(poisson_table.searchsorted(1)) << (64 - DRAW_BITS)
    )
    cells_per_node = rows.cells_per_node
    groups_by_tree = defaultdict(list)
    for group_id, (tree_id, start, end) in enumerate(groups):
        groups_by_tree[tree_id].append((group_id, start, end))

    def make_candidates(tree_id: int, start: int, end: int) -> SplitCandidates:
        return SplitCandidates(
            numpy.arange(start, end),
            shape,
            features_per_node,
            (seed, tree_id, start + 1),
        )

    def get_sample_counts(hashes: ndarray) -> ndarray:
        return poisson_table.take((hashes >> (64 - DRAW_BITS)).view(numpy.int64))

    def build_histograms(
        blocks: Iterable[Block],
    ) -> Iterator[tuple[int, SparseHistogram]]:
        blocks = [
            (SplitBitmaps(block, shape), block["weight"] * (1 + 1j * block["label"]))
            for block in blocks
        ]
        for group_id, (tree_id, start, end) in enumerate(groups if blocks else []):
            tree = broadcast_trees.value[tree_id]
            candidates = make_candidates(tree_id, start, end)
            histogram = candidates.empty()
            node_tags = numpy.arange(end - start) + 1
            if use_subtraction:
                node_tags[_locate_derived_children(tree, start, end)[1]] = 0
            traversal = TreeTraversal(tree, candidates.nodes, node_tags)
            needs_total = ~_has_reliable_total(tree[start:end])
            hash_multiplier = (
                numpy.random.SeedSequence((seed, tree_id)).generate_state(
                    1, numpy.uint64
                )
                | 1
            )
            for bitmaps, row_stats in blocks:
                row_tags = bitmaps.marks(traversal)
                hashes = bitmaps.block["key"].view(numpy.uint64) * hash_multiplier
                row_tags *= hashes >= min_sampled_hash
                if candidates.takes_all:
                    row_indices = numpy.flatnonzero(row_tags > 0)
                    stats = row_stats.take(row_indices) * get_sample_counts(
                        hashes.take(row_indices)
                    )
                    node_offsets = (row_tags.take(row_indices) - 1).astype(int)
                    candidates.add(
                        histogram, bitmaps.block, row_indices, node_offsets, stats
                    )
                else:
                    row_indices, cell_indices = candidates.hits(
                        bitmaps.block, row_tags, needs_total
                    )
                    stats = row_stats.take(row_indices) * get_sample_counts(
                        hashes.take(row_indices)
                    )
                    numpy.add.at(histogram, cell_indices, stats)
            yield group_id, _to_sparse_histogram(histogram)

    def emit_parent_histograms(
        parent_result: tuple[NodeGroup, ndarray, dict],
    ) -> Iterator[tuple[int, SparseHistogram]]:
        (tree_id, _, _), _, parent_histograms = parent_result
        for group_id, start, end in groups_by_tree[tree_id]:
            for parent, derived_child, _ in zip(
                *_locate_derived_children(broadcast_trees.value[tree_id], start, end),
                strict=True,
            ):
                if parent in parent_histograms:
                    cell_indices, stats = parent_histograms[parent]
                    yield group_id, (
                        cell_indices + derived_child * cells_per_node,
                        stats,
                    )

    def find_best_splits(
        partial_histograms: Iterable[tuple[int, SparseHistogram]],
    ) -> Iterator[tuple[NodeGroup, ndarray, dict]]:
        merged_histograms = {}
        for group_id, (cell_indices, stats) in partial_histograms:
            if group_id not in merged_histograms:
                merged_histograms[group_id] = make_candidates(*groups[group_id]).empty()
            merged_histograms[group_id][cell_indices] += stats
        while merged_histograms:
            group_id, histogram = merged_histograms.popitem()
            (tree_id, start, end), parent_histograms = groups[group_id], {}
            tree = broadcast_trees.value[tree_id]
            candidates = make_candidates(tree_id, start, end)
            if not candidates.takes_all:
                has_total = _has_reliable_total(tree[start:end])
                histogram[candidates.totals[has_total]] = tree["tally"][start:end][
                    has_total
                ]
            elif use_subtraction:
                _, derived_children, siblings = _locate_derived_children(
                    tree, start, end
                )
                node_histograms = histogram.reshape(-1, cells_per_node)
                node_histograms[derived_children] -= node_histograms[siblings]
            splits = candidates.choose(histogram)
            for node in (
                splits["node"][_has_derivable_child(splits)].tolist()
                if keep_histograms
                else []
            ):
                parent_histograms[node] = _to_sparse_histogram(
                    histogram.reshape(-1, cells_per_node)[node - start]
                )
            yield groups[group_id], splits, parent_histograms

    feature_fraction = features_per_node / (len(rows.edges) + rows.symbols)
    total_cells = (
        sum(end - start for _, start, end in groups) * cells_per_node * feature_fraction
    )
    num_partitions = max(
        rows.blocks.getNumPartitions(), math.ceil(total_cells / MAX_HELD_CELLS)
    )
    histogram_rdd = rows.blocks.mapPartitions(build_histograms)
    histogram_rdd = (
        histogram_rdd.union(parent_rdd.flatMap(emit_parent_histograms))
        if use_subtraction
        else histogram_rdd
    )
    return histogram_rdd.partitionBy(
        min(num_partitions, len(groups)), int
    ).mapPartitions(find_best_splits)


def _to_sparse_histogram(histogram: ndarray) -> SparseHistogram:
    cell_indices = numpy.flatnonzero(histogram.real > 0)
    return cell_indices.astype(numpy.int32), histogram.take(cell_indices)


def _has_reliable_total(nodes: ndarray) -> ndarray:
    """Check whether each node's totals from its parent's split are well above rounding error."""
    return (
        numpy.minimum(nodes["tally"].real, abs(nodes["tally"].imag))
        >= MIN_DERIVED_WEIGHT
    )


def _has_derivable_child(splits: ndarray) -> ndarray:
    max_child_weight = numpy.maximum(splits["low"].real, splits["high"].real)
    return (splits["input"] != LEAF) & (max_child_weight >= MIN_DERIVED_WEIGHT)


def _locate_derived_children(
    tree: ndarray, start: int, end: int
) -> tuple[ndarray, ndarray, ndarray]:
    """Find the nodes in a group whose histograms are derived by subtraction.

    Return their parents' indices, their own offsets in the group and their siblings' offsets.
    """
    weight = tree["tally"].real
    left = tree["left"].astype(int)
    parents = numpy.flatnonzero(
        (tree["input"] != LEAF) & (start <= left) & (left + 1 < end)
    )
    left = left[parents]
    right_is_heavier = weight[left + 1] > weight[left]
    derived_children = left + right_is_heavier
    siblings = left + ~right_is_heavier
    is_derivable = weight[derived_children] >= MIN_DERIVED_WEIGHT
    return (
        parents[is_derivable],
        derived_children[is_derivable] - start,
        siblings[is_derivable] - start,
    )


def _poisson_quantiles() -> ndarray:
    """Build a lookup table from hash value to Poisson(1) bootstrap sample count."""
    cdf = numpy.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(DRAW_BITS)]
    )
    return cdf.searchsorted(
        (numpy.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
    ).astype(numpy.uint8)
