"""Prefix filtering to split groups of texts that share a template but are mostly dissimilar.

If the smaller of two matching sets has n shingles, they share at least m = 2t / (1 + t) * n, where
t is the similarity threshold. So any n - m + 1 of its shingles include a shared one (Xiao et al.,
2008). Each set uses its rarest shingles as its prefix and is compared only with sets containing one
of them. Prefixes exclude template shingles: a set with too few other shingles is sparse, and is
compared with its whole group. Neither case misses a matching pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.linking import BlockSize
from wickline.operators.joins import Lookup
from wickline.operators.newest import get_top_rows
from wickline.sources.scratch import materialize

# Members sampled per group. Shingles found in two or more of them form the group's template.
# This affects only performance, not results.
TEMPLATE_SAMPLE_SIZE = 8


def regroup_by_rare_shingles(
    members: DataFrame, percent: int, size: BlockSize
) -> DataFrame:
    """Return ``group, node, payload`` in smaller groups, with every matching pair sharing one."""
    annotated = materialize(
        _subtract_template_shingles(members, percent), "own-shingles"
    )
    is_sparse = F.size("own") < F.col("picks")
    prefix_groups = _group_by_rare_shingles(annotated, is_sparse).join(
        members.drop("group"), "node"
    )
    regrouped = _group_with_sparse_members(annotated, is_sparse, size).unionByName(
        prefix_groups
    )
    return materialize(regrouped, "regrouped")


def _subtract_template_shingles(members: DataFrame, percent: int) -> DataFrame:
    """Add each member's non-template shingles (``own``) and required prefix length (``picks``)."""
    sampled = get_top_rows(
        members, ["group"], [F.xxhash64("node")], TEMPLATE_SAMPLE_SIZE, "draw"
    )
    shingles = sampled.select(
        "group", F.explode(_unpack_shingles(F.col("payload"))).alias("shingle")
    )
    common = shingles.groupBy("group", "shingle").count().filter("count > 1")
    templates = common.groupBy("group").agg(F.collect_list("shingle").alias("template"))
    size = "length(payload) div 8"
    min_overlap = f"(2 * {percent}L * ({size}) + 99 + {percent}) div (100 + {percent})"
    return (
        Lookup.of(templates, "group")
        .join(members, "left", "node")
        .select(
            *members.columns,
            F.array_except(
                _unpack_shingles(F.col("payload")), F.coalesce("template", F.array())
            ).alias("own"),
            F.expr(f"{size} - {min_overlap} + 1").alias("picks"),
        )
    )


def _group_with_sparse_members(
    annotated: DataFrame, is_sparse: Column, size: BlockSize
) -> DataFrame:
    """Split groups that have sparse members into blocks, replicating those members to each."""
    num_blocks = F.greatest(
        F.ceil(F.sum(F.when(~is_sparse, size.share()))), F.lit(1)
    ).alias("blocks")
    group_stats = annotated.groupBy("group").agg(
        num_blocks, F.bool_or(is_sparse).alias("has_thin")
    )
    joined = Lookup.of(group_stats.filter("has_thin"), "group").join(
        annotated, "inner", "node"
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("group", "node"), "blocks"))
    assigned = joined.withColumn(
        "block", F.explode(F.when(is_sparse, all_blocks).otherwise(hashed_block))
    )
    return assigned.select(
        F.xxhash64("group", "block").alias("group"), "node", "payload"
    )


def _group_by_rare_shingles(annotated: DataFrame, is_sparse: Column) -> DataFrame:
    """Return ``group, node`` for the nodes containing each shared shingle that is in any prefix."""
    prefix_length = F.when(is_sparse, 0).otherwise(F.col("picks")).alias("picks")
    postings = annotated.select(
        "group", "node", prefix_length, F.explode("own").alias("shingle")
    )
    postings = postings.select(
        "node", "picks", F.xxhash64("group", "shingle").alias("shingle")
    )
    # Shingles that occur in the same nodes, such as those of one passage, collapse into one group.
    node_set_hash = F.bit_xor(F.xxhash64("node")).alias("group")
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), node_set_hash
    )
    with_counts = Lookup.of(counts.filter("holders > 1"), "shingle").join(
        postings, "left", "node"
    )

    rarity_window = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("holders"), "group"
    )
    ranked = with_counts.withColumn(
        "is_picked", F.row_number().over(rarity_window) <= F.col("picks")
    )
    by_group = ranked.dropna(subset="group").groupBy("node", "group")
    memberships = materialize(
        by_group.agg(F.bool_or("is_picked").alias("is_picked")), "holders"
    )
    prefix_groups = Lookup.of(
        memberships.filter("is_picked").select("group").distinct(), "group"
    )
    return prefix_groups.join(memberships, "left_semi", "node").select("group", "node")


def _unpack_shingles(payload: Column) -> Column:
    @F.arrow_udf("array<long>")
    def unpack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = [
                np.frombuffer(shingle_set.as_buffer(), np.int64)
                for shingle_set in batch
            ]
            yield pa.array(hashes, pa.list_(pa.int64()))

    return unpack_batches(payload)
