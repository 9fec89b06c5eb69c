"""Cluster near-duplicate documents using b-bit MinHash.

1. A single pass computes each text's shingle-set fingerprint, LSH band keys and packed signature.
   Identical shingle sets are deduplicated into one node.
2. Nodes that share a band are candidates. Bitwise signature comparison groups the likely matches
   into candidate clusters.
3. Only texts in candidate clusters are shingled again, to verify their links on the full sets.
4. The final clusters are the connected components of the verified links.

Steps 2 and 3 build spanning forests over bounded tiles instead of listing all pairs in a group (see
``linking``). A large candidate cluster that only shares a template is first regrouped by rare
shingles (see ``templates``).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.components import connected_components
from wickline.llm.expressions import or_empty, row_as_struct
from wickline.llm.linking import BlockSize, link_within_groups
from wickline.llm.signatures import MinHash
from wickline.llm.templates import regroup_by_rare_shingles
from wickline.llm.workers import rebatch_by_text_bytes, ship_package
from wickline.operators.joins import Lookup
from wickline.operators.newest import get_top_rows
from wickline.sources.scratch import materialize

# Text bytes per sketching batch, sized so that the batch's shingles fit in the CPU cache.
MAX_BATCH_BYTES = 768 << 10

SKETCH_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "signature": pa.binary(),
    }
)
KEYED_SKETCH_SCHEMA = (
    "key struct<doc_id long, text_hash long>, "
    "n_shingles long, fingerprint binary, bands array<long>, signature binary"
)


def find_near_duplicate_clusters(
    documents: DataFrame, method: MinHash = MinHash(), size: BlockSize = BlockSize()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The full text is split on ASCII whitespace, with only A-Z lowercased. ``component_id`` is the
    smallest id in the cluster, and that document is marked as kept. Texts that are null or have no
    words are never linked. Rows are compared by text only, so duplicate rows get the same result.
    A row with a null id can link other rows but is never marked as kept. Extra columns are
    ignored, and empty input produces an empty result.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("survivor.doc_id")
    return _assign_clusters(documents, method, size).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(doc_id == component_id, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash(), size: BlockSize = BlockSize()
) -> DataFrame:
    """Keep exactly one row per cluster, preserving all input columns regardless of their names.

    The row with the smallest id is kept, nulls last, and ties on id are broken by a hash. Rows
    whose text is null or has no words are all kept, except for duplicates with the same id. Empty
    input produces an empty result.
    """
    by_key = _assign_clusters(documents, method, size).groupBy("key")
    key_stats = by_key.agg(
        F.count("*").alias("rows"), F.expr("every(key = survivor) AS survives")
    )
    duplicate_keys = Lookup.of(
        key_stats.filter("rows > 1 OR NOT survives").drop("rows"), "key"
    )
    rows = documents.select(
        _row_key().alias("key"), row_as_struct(documents).alias("row")
    )
    deduplicated = duplicate_keys.join(rows, "left_anti", "key").select("row")
    # A tie-break is needed only where several rows share a representative's key.
    if not (tied_keys := duplicate_keys.table.filter("survives")).isEmpty():
        tied_rows = Lookup.of(tied_keys, "key").join(rows, "left_semi", "key")
        first_rows = get_top_rows(
            tied_rows, ["key"], [F.xxhash64(F.to_json("row"))], 1, "repeat"
        )
        deduplicated = deduplicated.union(first_rows.select("row"))
    return deduplicated.select("row.*")


def select_with_cluster(
    documents: DataFrame,
    *columns: Column | str,
    method: MinHash = MinHash(),
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Select ``columns`` from every row and add its near-duplicate cluster id as ``cluster``.

    The cluster id is the hash of the representative's text, so null or duplicate document ids
    neither merge nor split clusters. Identical texts share a cluster id even if they have no
    words, and null text gets a null cluster id.
    """
    variants = _assign_clusters(documents, method, size).filter(
        "key.text_hash != survivor.text_hash"
    )
    cluster_ids = variants.groupBy("key.text_hash").agg(
        F.min("survivor.text_hash").alias("first")
    )
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    rows = documents.select(
        text_hash.alias("text_hash"), F.struct(*columns).alias("row")
    )
    joined = Lookup.of(cluster_ids, "text_hash").join(rows, "left", "row")
    return joined.select("row.*", F.coalesce("first", "text_hash").alias("cluster"))


def _row_key() -> Column:
    """Build a composite key that distinguishes texts even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def _assign_clusters(
    documents: DataFrame, method: MinHash, size: BlockSize
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and cluster representative's key (``survivor``)."""
    ship_package(documents.sparkSession)
    texts = documents.select(
        _row_key().alias("key"), or_empty("text").cast("binary").alias("text")
    )
    with_node_ids = _compute_sketches(texts, method).withColumn(
        "node", F.monotonically_increasing_id()
    )
    sketches = materialize(with_node_ids, "sketches")

    # Structs compare field by field, so the minimum is the row with the smallest id, nulls last.
    is_null_id = F.isnull("key.doc_id").alias("no_id")
    first_row = F.min(F.struct(is_null_id, "key", "node", "bands", "signature"))
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    unique_sets = by_fingerprint.agg(
        F.count("*").alias("copies"), first_row.alias("first")
    )
    unique_sets = materialize(
        unique_sets.select("fingerprint", "copies", "first.*"), "sets"
    )

    buckets = unique_sets.selectExpr(
        "explode(bands) AS group", "node", "signature AS payload"
    )
    candidate_clusters = _build_component_lookup(
        link_within_groups(buckets, method.plausible, size)
    )
    members = candidate_clusters.join(unique_sets, "inner", "node").selectExpr(
        "key", "root AS group", "node"
    )
    candidates = (
        Lookup.of(members, "key").join(texts, "inner", "key").dropDuplicates(["node"])
    )
    shingle_sets = materialize(_compute_shingle_sets(candidates, method), "shingles")
    regroup = partial(regroup_by_rare_shingles, percent=method.percent, size=size)
    clusters = _build_component_lookup(
        link_within_groups(shingle_sets, method.confirmed, size, regroup)
    )

    return (
        _select_representatives(unique_sets, clusters)
        .join(sketches, "left", "node")
        .select("key", "n_shingles", F.coalesce("survivor", "key").alias("survivor"))
    )


def _build_component_lookup(links: DataFrame) -> Lookup:
    return Lookup.of(connected_components(links), "node")


def _select_representatives(unique_sets: DataFrame, clusters: Lookup) -> Lookup:
    """Map each shingle set that has exact or near duplicates to its representative's key."""
    duplicated = clusters.join(unique_sets, "left", "node").filter(
        "root IS NOT NULL OR copies > 1"
    )
    min_key = F.min(F.struct("no_id", "key"))["key"].alias("survivor")
    by_root = Lookup.of(
        duplicated.dropna(subset="root").groupBy("root").agg(min_key), "root"
    )
    representative = F.coalesce("survivor", "key").alias("survivor")
    by_fingerprint = by_root.join(duplicated, "left", "node").select(
        "fingerprint", representative
    )
    return Lookup.of(by_fingerprint, "fingerprint")


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def build_sketch_rows(shingle_sets: list[np.ndarray]) -> Iterator[tuple]:
        sketches = iter(
            method.sketch([shingles for shingles in shingle_sets if len(shingles)])
        )
        for shingles in shingle_sets:
            if len(shingles):
                yield len(shingles), xxhash.xxh3_128_digest(shingles), *next(sketches)
            else:
                yield 0, b"", None, None

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, MAX_BATCH_BYTES):
            shingle_sets = method.shingles(batch["text"].to_pylist())
            sketches = pa.array(
                list(build_sketch_rows(shingle_sets)), pa.struct(SKETCH_SCHEMA)
            )
            yield pa.record_batch(
                [batch["key"], *sketches.flatten()], ["key", *SKETCH_SCHEMA.names]
            )

    return texts.mapInArrow(sketch_batches, KEYED_SKETCH_SCHEMA)


def _compute_shingle_sets(candidates: DataFrame, method: MinHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, MAX_BATCH_BYTES):
            payloads = (
                shingles.tobytes()
                for shingles in method.shingles(batch["text"].to_pylist())
            )
            yield batch.drop_columns("text").append_column(
                "payload", pa.array(payloads, pa.binary())
            )

    candidates = candidates.select("group", "node", "text")
    return candidates.mapInArrow(
        shingle_batches, "group long, node long, payload binary"
    )
