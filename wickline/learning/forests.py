"""Choose a random forest's maximum depth by fitting a small pilot forest.

Trees grow until their leaves are pure if the full forests fit in memory. Otherwise depth is capped
at the deepest level where the measured split count and per-task statistics stay within their limits.
"""

import logging
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from wickline.learning.preparation import Preparation
from wickline.settings import MAX_FOREST_BYTES, MAX_FOREST_SPLITS

logger = logging.getLogger(__name__)

FOREST_TREES = 400
FOREST_BINS = 32
# From the minimum depth that fits prices well to the maximum that Spark's node IDs support.
FOREST_DEPTHS = range(6, 31)
MAX_FOREST_DEPTH = FOREST_DEPTHS[-1]

PILOT_TREES = 2
# Number of levels the pilot may grow beyond the depth limit for worst-case (full) trees.
PILOT_LEVELS = 4

_SPLIT_PATTERN = re.compile(r"^( *)If \(", re.MULTILINE)


def forest_depth(
    preparation: Preparation,
    features_per_split: float,
    max_bytes: int,
    split_counts: Sequence[float] | None = None,
) -> int:
    """Estimate the maximum depth at which a task's shuffled split statistics fit in ``max_bytes``.

    A split costs four doubles per bin of each candidate feature. ``split_counts[d]`` is the number
    of splits in a tree of depth d, and defaults to the worst case.
    """
    total_bins = 2 * len(preparation.symbols) + FOREST_BINS * len(
        preparation.inputs.used
    )
    bytes_per_split = 4 * 8 * total_bins * features_per_split / preparation.width
    split_counts = split_counts or [
        min(2**depth - 1, preparation.rows) for depth in range(MAX_FOREST_DEPTH + 1)
    ]
    max_splits_per_tree = max_bytes / (FOREST_TREES * bytes_per_split)
    return max(bisect_right(split_counts, max_splits_per_tree) - 1, FOREST_DEPTHS[0])


def calibrate_forest_depth(
    spark: SparkSession,
    forest: Estimator,
    fit: Callable[[Estimator], Model],
    preparation: Preparation,
    concurrent_forests: float = 1,
) -> int:
    """Choose the forest's maximum depth from a small pilot trained with the same ``fit`` function.

    ``concurrent_forests`` is the number of forests of this size the job holds in memory at once.
    """
    max_bytes = MAX_FOREST_BYTES.get(spark)
    uses_all_features = forest.getFeatureSubsetStrategy() == "all"
    features_per_split = (
        preparation.width if uses_all_features else preparation.width**0.5
    )
    pilot_depth = forest_depth(
        preparation, features_per_split, max_bytes << PILOT_LEVELS
    )
    pilot = fit(
        forest.copy({forest.numTrees: PILOT_TREES, forest.maxDepth: pilot_depth})
    )

    splits_by_level = Counter(map(len, _SPLIT_PATTERN.findall(pilot.toDebugString)))
    split_counts = [
        0,
        *accumulate(
            splits_by_level[level] / PILOT_TREES for level in sorted(splits_by_level)
        ),
    ]
    is_fully_grown = (
        len(splits_by_level) < pilot_depth or pilot_depth == MAX_FOREST_DEPTH
    )
    max_splits_per_tree = MAX_FOREST_SPLITS.get(spark) / (
        forest.getNumTrees() * concurrent_forests
    )
    if is_fully_grown and split_counts[-1] <= max_splits_per_tree:
        return MAX_FOREST_DEPTH
    counts_within_limit = split_counts[
        : bisect_right(split_counts, max_splits_per_tree)
    ]
    return forest_depth(preparation, features_per_split, max_bytes, counts_within_limit)


def get_forest_stats(name: str, forest: Model) -> dict[str, int]:
    """Return a fitted forest's node count, greatest depth and number of trees at the depth limit."""
    depths = [tree.depth() for tree in forest._java_obj.trees()]
    max_depth = forest.getMaxDepth()
    if num_at_limit := depths.count(max_depth):
        logger.warning(
            "%s: %d of %d trees stopped at depth %d",
            name,
            num_at_limit,
            len(depths),
            max_depth,
        )
    return {
        "nodes": forest.totalNumNodes,
        "deepestTree": max(depths),
        "treesAtLimit": num_at_limit,
    }
