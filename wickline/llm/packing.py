"""Conflict-constrained best-fit packing of documents into training sequences.

Only documents longer than a sequence are split. Pieces are placed longest first, each in the
fullest bin that has enough capacity and no conflict with it. Bins are sorted by remaining capacity
and have bitmasks of their sources and duplicate clusters, so the search starts at the tightest bin
that fits and scans forward to the first one without a conflict.

Pieces are hash-partitioned into shards of bounded size that are packed independently. Each shard
thus has the corpus's distribution of lengths and sources, and no text is shuffled. A source's
per-bin quota grows with its share, since one piece per bin would leave bins half empty once a
source dominates.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.expressions import WORD_PATTERN, or_empty
from wickline.llm.workers import ship_package
from wickline.sources.scratch import materialize

# Quotas are large enough to fill a bin with pieces at this quantile of the size distribution.
SMALL_PIECE_QUANTILE = 0.1

_REPEATS_PER_ARRAY = 4096
_PIECE_COLUMNS = ("doc_id", "piece", "start", "n_tokens", "source", "cluster")
_PLACED_PIECE_SCHEMA = (
    "bin_id long, bin_offset long, doc_id long, piece long, start long, n_tokens long, "
    "source string, cluster long, source_quota long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Bin limits: ``capacity`` tokens, one piece per cluster and ``per_source`` pieces per source.

    With ``by_share``, a source too frequent for that limit gets a quota proportional to its share.
    """

    capacity: int = 1024
    per_source: int = 1
    shard_pieces: int = 8192
    by_share: bool = True


def pack_documents(
    documents_df: DataFrame,
    config: PackingConfig = PackingConfig(),
    n_tokens: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents into bins and return one row per piece.

    Each row places ``n_tokens`` tokens, beginning at ``start``, at ``bin_offset`` in ``bin_id``.
    ``source_quota`` is the maximum number of pieces from the same source allowed in that bin.

    The ``n_tokens`` argument is the document length, by default the word count; use
    ``token_counts.token_count`` to count with a vocabulary. ``cluster`` is a numeric id shared by
    duplicates, by default the hash of the text.

    A null size counts as 0, and an empty document becomes one piece with no tokens. A null source
    or cluster never conflicts. Null ids are preserved, duplicate rows are all packed, and ties are
    broken by the smaller id and the older bin. Other columns are ignored; empty input gives no bins.
    """
    ship_package(documents_df.sparkSession)
    if n_tokens is None:
        n_tokens = F.regexp_count(or_empty("text"), F.lit(WORD_PATTERN))
    if cluster is None:
        cluster = F.when(F.isnotnull("text"), F.xxhash64("text"))
    items_df = documents_df.select(
        F.col("doc_id").cast("long"),
        F.greatest(n_tokens.cast("long"), F.lit(0)).alias("size"),
        F.col("source").cast("string"),
        cluster.cast("long").alias("cluster"),
    )
    items_df = materialize(
        items_df.groupBy(items_df.columns).agg(F.count("*").alias("rows")), "items"
    )

    pieces_df = _split_into_pieces(_number_duplicates(items_df), config.capacity)
    num_shards = pieces_df.count() // config.shard_pieces + 1
    shard_id = F.pmod(F.xxhash64(*_PIECE_COLUMNS, "repeat"), F.lit(num_shards))

    def pack_shard(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in _PIECE_COLUMNS),
        ]
        pieces = pieces.select(_PIECE_COLUMNS).sort_by(sort_keys)
        sizes, sources, clusters = (
            pieces[name].to_pylist() for name in _PIECE_COLUMNS[-3:]
        )
        quotas = compute_source_quotas(sizes, sources, config)
        bin_indices, offsets = zip(
            *pack_best_fit(sizes, sources, clusters, config, quotas), strict=True
        )
        bin_ids = [key[0].as_py() << 32 | bin_index for bin_index in bin_indices]
        columns = [
            bin_ids,
            offsets,
            *pieces.columns,
            pa.array(map(quotas.get, sources), pa.int64()),
        ]
        return pa.table(
            columns, ["bin_id", "bin_offset", *_PIECE_COLUMNS, "source_quota"]
        )

    sharded_df = pieces_df.select(shard_id.alias("shard"), *_PIECE_COLUMNS)
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _PLACED_PIECE_SCHEMA)


def compute_source_quotas(
    sizes: Sequence[int], sources: Sequence[Hashable], config: PackingConfig
) -> dict[Hashable, int]:
    """Return each source's piece limit per bin, based on its share of a bin of small pieces."""
    partial_sizes = sorted(size for size in sizes if size < config.capacity)
    quotas = {source: config.per_source for source in sources if source is not None}
    if config.by_share and partial_sizes:
        pieces_per_bin = config.capacity / max(
            partial_sizes[int(SMALL_PIECE_QUANTILE * len(partial_sizes))], 1
        )
        counts = Counter(
            s
            for s, size in zip(sources, sizes, strict=True)
            if size <= partial_sizes[-1]
        )
        for source, min_quota in quotas.items():
            quotas[source] = max(
                min_quota,
                math.ceil(pieces_per_bin * counts[source] / len(partial_sizes)),
            )
    return quotas


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    config: PackingConfig,
    quotas: Mapping[Hashable, int] | None = None,
) -> list[tuple[int, int]]:
    """Place the pieces in input order and return the bin index and offset of each."""
    bins_by_remaining: list[tuple[int, int]] = []
    cluster_masks: list[int] = []
    # A bin's source mask has a bit set for each source that has reached its quota in that bin.
    source_masks: list[int] = []
    bin_source_counts: Counter[tuple[int, Hashable]] = Counter()
    placements, quotas = [], quotas or {}
    for size, source, source_bit, cluster_bit in zip(
        sizes,
        sources,
        _build_conflict_masks(sources),
        _build_conflict_masks(clusters),
        strict=True,
    ):
        for i in range(
            bisect_left(bins_by_remaining, (size, 0)), len(bins_by_remaining)
        ):
            remaining, bin_index = bins_by_remaining[i]
            if not (
                source_masks[bin_index] & source_bit
                or cluster_masks[bin_index] & cluster_bit
            ):
                del bins_by_remaining[i]
                break
        else:
            remaining = config.capacity
            bin_index = len(cluster_masks)
            cluster_masks.append(0)
            source_masks.append(0)
        cluster_masks[bin_index] |= cluster_bit
        bin_source_counts[bin_index, source] += 1
        if bin_source_counts[bin_index, source] >= quotas.get(
            source, config.per_source
        ):
            source_masks[bin_index] |= source_bit
        insort(bins_by_remaining, (remaining - size, bin_index))
        placements.append((bin_index, config.capacity - remaining))
    return placements


def _build_conflict_masks(labels: Sequence[Hashable]) -> list[int]:
    """Assign a distinct bit to each repeated label. Null and unique labels cannot conflict: 0."""
    repeated_labels = (
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    )
    mask_by_label = {label: 1 << i for i, label in enumerate(repeated_labels)}
    return [mask_by_label.get(label, 0) for label in labels]


def _number_duplicates(items_df: DataFrame) -> DataFrame:
    """Expand row counts into numbered duplicates, so that they can hash to different shards."""
    last_index = F.col("rows") - 1
    chunk_start = F.explode(F.sequence(F.lit(0), last_index, F.lit(_REPEATS_PER_ARRAY)))
    repeat_indices = F.sequence(
        "first", F.least(F.col("first") + _REPEATS_PER_ARRAY - 1, last_index)
    )
    return items_df.withColumn("first", chunk_start).withColumn(
        "repeat", F.explode(repeat_indices)
    )


def _split_into_pieces(items_df: DataFrame, capacity: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity)
    )
    return items_df.withColumn("start", F.explode(starts)).withColumns(
        {
            "piece": F.expr(f"start div {capacity}"),
            "n_tokens": F.least(F.col("size") - F.col("start"), F.lit(capacity)),
        }
    )
