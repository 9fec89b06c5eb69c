"""Link similar members within groups of any size, without materializing all pairs.

Each task processes tiles of bounded size and returns a spanning forest for each. Most groups fit in
one tile. A larger group is hash-partitioned into blocks, and a few anchor members are replicated to
every block. Members that reach the same anchor are already connected and form the group's core,
which needs no further internal comparisons. Only non-core members are then compared with every
block, so a huge group of near-duplicates takes linear time and no link in any group is missed.
Groups with many non-core members would take quadratic time, so they can optionally be regrouped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.operators.joins import Lookup
from wickline.sources.scratch import materialize

NUM_ANCHORS = 8
OUTPUT_BATCH_ROWS = 10_000
# Groups with more than this many non-core blocks are worth regrouping.
LARGE_GROUP_BLOCKS = 2

# ``place`` is the root's rank. ``payload`` is kept only for members that may need a second pass.
_FOREST_SCHEMA = pa.schema(
    dict.fromkeys(("group", "node", "root", "place"), pa.int64())
    | {"payload": pa.binary()}
)

# Takes a tile's payloads and returns a function of (member index, candidate indices) that
# produces a boolean mask of the candidates linked to that member.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class BlockSize:
    """Average member count and payload bytes per block. Affects the plan, not the result."""

    members: int = 512
    payload_bytes: int = 4 << 20

    def share(self) -> Column:
        """Return the fraction of a block that a member occupies."""
        return F.greatest(
            F.length("payload") / self.payload_bytes, F.lit(1 / self.members)
        )


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    size: BlockSize,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node, root`` edges connecting the ``group, node, payload`` rows ``matcher`` links.

    ``regroup`` reassigns members to smaller groups. Every linked pair must still share a group.
    """
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum(size.share())).alias("blocks")
    )
    large_groups = Lookup.of(group_sizes.where("blocks > 1"), "group")

    hash_order_window = Window.partitionBy("group").orderBy(F.xxhash64("group", "node"))
    ranked = large_groups.join(members, "inner", "node")
    ranked = ranked.withColumn("place", F.row_number().over(hash_order_window))
    anchors = ranked.where(F.col("place") <= NUM_ANCHORS).withColumns(
        {
            "tile": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
            "again": F.lit(False),
        }
    )
    partitioned = large_groups.join(members, "left", "node").withColumns(
        {
            "place": F.lit(NUM_ANCHORS + 1),
            "tile": _block_id(F.coalesce("blocks", F.lit(1))),
            "again": F.isnotnull("blocks"),
        }
    )
    if large_groups.table.isEmpty():
        return materialize(
            _span_tiles(partitioned, matcher).select("node", "root"), "forests"
        )

    forests = materialize(
        _span_tiles(partitioned.unionByName(anchors), matcher), "forests"
    )
    pending = forests.dropna(subset="payload")
    plans = materialize(_plan_core_blocks(pending, size), "plans")
    needs_regroup = F.col("outer") > LARGE_GROUP_BLOCKS if regroup else F.lit(False)
    link_dfs = [forests]
    if not (tile_plans := plans.where(~needs_regroup)).isEmpty():
        link_dfs.append(
            materialize(
                _span_tiles(_build_block_pairs(pending, tile_plans), matcher), "forests"
            )
        )
    if not (oversized_groups := plans.where(needs_regroup).select("group")).isEmpty():
        to_regroup = Lookup.of(oversized_groups, "group").join(
            pending, "left_semi", "node"
        )
        regrouped = regroup(to_regroup.select("group", "node", "payload"))
        link_dfs.append(link_within_groups(regrouped, matcher, size))
    edge_dfs = (df.select("node", "root") for df in link_dfs)
    return reduce(DataFrame.union, edge_dfs).where("node != root")


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _plan_core_blocks(members: DataFrame, size: BlockSize) -> DataFrame:
    """Choose the ``core`` anchor that leaves the fewest non-core blocks in each group.

    ``outer`` and ``inner`` are the non-core and core block counts. Groups with no non-core
    members are omitted.
    """

    def plan_for_anchor(anchor: int) -> Column:
        in_core = F.col("place") == anchor
        outer, inner = (
            F.sum(mask.cast("int") * size.share()) for mask in (~in_core, in_core)
        )
        return F.struct(
            F.ceil(outer).alias("outer"),
            F.ceil(inner).alias("inner"),
            F.lit(anchor).alias("core"),
        )

    best_plan = F.least(*map(plan_for_anchor, range(1, NUM_ANCHORS + 1))).alias("plan")
    plans = members.groupBy("group").agg(best_plan).select("group", "plan.*")
    return plans.where("outer > 0")


def _build_block_pairs(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Pair each non-core block with every block of its group, assigning one tile per pair."""
    outer = F.col("outer")
    inner = F.col("inner")
    in_core = F.col("place") == F.col("core")
    planned = Lookup.of(plans, "group").join(members, "inner", "node")

    block_id = F.when(in_core, outer + _block_id(inner)).otherwise(_block_id(outer))
    other_block_ids = F.sequence(
        F.lit(0), F.when(in_core, outer).otherwise(outer + inner) - 1
    )
    tile = F.least(block_id, "other") * (outer + inner) + F.greatest(block_id, "other")
    paired = planned.withColumn("other", F.explode(other_block_ids))
    return paired.withColumns({"tile": tile, "again": F.lit(False)})


def _span_tiles(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Build a spanning forest per ``tile``, rooting each tree at its first member by ``place``."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        buffer = []
        for (group, _), tile in groupby(rows, itemgetter(0, 1)):
            _, _, ranks, nodes, needs_recheck, payloads = zip(*tile, strict=True)
            roots = dict(_spanning_forest(len(nodes), matcher(list(payloads))))
            for member, node in enumerate(nodes):
                if (root := roots.get(member, member)) != member or needs_recheck[
                    member
                ]:
                    payload = payloads[member] if needs_recheck[member] else None
                    buffer.append((group, node, nodes[root], ranks[root], payload))
            if any(needs_recheck) or len(buffer) >= OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffer, pa.struct(_FOREST_SCHEMA))
                )
                buffer = []
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffer, pa.struct(_FOREST_SCHEMA))
        )

    sort_cols = "group", "tile", "place", "node"
    tile_window = Window.partitionBy(*sort_cols[:2]).orderBy(*sort_cols[2:])
    is_singleton = (
        F.lag("node").over(tile_window).isNull()
        & F.lead("node").over(tile_window).isNull()
    )
    tiles = members.withColumn("alone", is_singleton).where("again OR NOT alone")
    tiles = tiles.sortWithinPartitions(*sort_cols).select(
        *sort_cols, "again", "payload"
    )
    return tiles.mapInArrow(build_forests, from_arrow_schema(_FOREST_SCHEMA))


def _spanning_forest(
    size: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield ``(member, root)`` pairs by graph traversal, comparing only with unvisited members."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            mask = is_linked(frontier.pop(), unvisited)
            neighbours, unvisited = unvisited[mask].tolist(), unvisited[~mask]
            frontier += neighbours
            yield from ((member, root) for member in neighbours)
