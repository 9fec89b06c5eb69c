"""Approximate nearest neighbour search by inner product, over learned partitions.

A router is fitted on a bounded sample (``routing``) and assigns every row to a partition. Oversized
partitions get their own sub-routers, fitted in parallel tasks. Each query probes its most probable
partitions, where rows are scored exactly. The number of probes needed to reach the target recall is
measured against a brute-force search. Both the queries and the rows of a partition are split into
blocks, so skew from a very common vector or a hot partition is spread across many tasks.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.routing import (
    Router,
    RouterTree,
    normalize_vectors,
    find_nearest_points,
)
from wickline.llm.workers import ship_package
from wickline.sources.scratch import materialize
from wickline.sources.tables import create_small_df

log = logging.getLogger(__name__)

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, part int"
_ROWS_PER_BATCH = 256
_MAX_RANKS_PER_BATCH = 1 << 21
_SAMPLE_ROWS_PER_PARTITION = 32


@dataclass(frozen=True)
class IndexSettings:
    """``sample_rows`` caps the router's training sample, and ``trial_queries`` the recall sample.

    The index has one partition per ``block_rows`` rows and at least ``min_parts``, provided the
    sample has 32 rows for each. A partition over twice ``block_rows`` is split again in the same
    way, using its own sample, so the defaults maintain the partition size up to a billion rows.
    """

    sample_rows: int = 16_384
    graph_neighbours: int = 10
    min_parts: int = 64
    block_rows: int = 4096
    trial_queries: int = 512
    recall: float = 0.96
    seed: int = 0


@dataclass(frozen=True)
class LearnedIndex:
    """``rows`` has ``vec_id, embedding, part``; ``sizes`` holds the row count of each partition."""

    rows: DataFrame
    router: Broadcast
    sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, rows: DataFrame, row_count: int, settings: IndexSettings
    ) -> "LearnedIndex":
        """Build an index over ``rows``, which must contain ``row_count`` valid vectors."""
        sample = _to_matrix(
            _sample_by_hash(rows, row_count, settings.sample_rows, settings.seed)[
                "embedding"
            ]
        )
        points = np.unique(normalize_vectors(sample), axis=0)
        target_partitions = max(settings.min_parts, row_count // settings.block_rows)
        num_partitions = max(
            1, min(target_partitions, len(points) // _SAMPLE_ROWS_PER_PARTITION)
        )
        graph = _build_knn_graph(rows, points, settings.graph_neighbours)
        root_router = Router.fit(points, graph, num_partitions, settings.seed)
        coarse_index = cls._assigned(rows, RouterTree(root_router), settings)
        sub_routers = coarse_index._routers_for_large_parts()
        return (
            cls._assigned(
                coarse_index.rows, RouterTree(root_router, sub_routers), settings
            )
            if sub_routers
            else coarse_index
        )

    @classmethod
    def _assigned(
        cls, rows: DataFrame, tree: RouterTree, settings: IndexSettings
    ) -> "LearnedIndex":
        router = rows.sparkSession.sparkContext.broadcast(tree)

        def assign_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partition_ids = router.value.assign(_to_matrix(batch["embedding"]))
                yield batch.append_column("part", pa.array(partition_ids, pa.int32()))

        assigned_df = rows.drop("part").mapInArrow(
            assign_partitions, f"{_VECTOR_SCHEMA}, part int"
        )
        indexed_df = materialize(assigned_df, "index")
        return cls(
            indexed_df, router, _count_partition_rows(indexed_df, tree.parts), settings
        )

    def _routers_for_large_parts(self) -> dict[int, Router]:
        settings, sizes = self.settings, self.sizes
        if sizes.max() <= 2 * settings.block_rows:
            return {}

        def fit_sub_router(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            partition_id = key[0].as_py()
            sample = group.sort_by("draw")[: settings.sample_rows]
            points = np.unique(
                normalize_vectors(_to_matrix(sample["embedding"])), axis=0
            )
            max_partitions = max(len(points) // _SAMPLE_ROWS_PER_PARTITION, 1)
            blocks = np.array_split(
                np.arange(len(points)), len(points) // _ROWS_PER_BATCH + 1
            )
            neighbours = [
                find_nearest_points(points, block, settings.graph_neighbours)
                for block in blocks
            ]
            num_partitions = min(
                sizes[partition_id] // settings.block_rows, max_partitions
            )
            router = Router.fit(
                points, np.vstack(neighbours), num_partitions, settings.seed
            ).balanced(points)
            weights = [router.weights.tolist()]
            biases = [router.biases]
            return pa.table(
                {"part": [partition_id], "weights": weights, "biases": biases}
            )

        oversized_df = self._with_sizes(self.rows, size=sizes).filter(
            f"size > {2 * settings.block_rows}"
        )
        hash_bucket = F.pmod(
            F.xxhash64(F.lit(settings.seed), "vec_id", "embedding"), "size"
        )
        sample_df = (
            oversized_df.withColumn("draw", hash_bucket)
            .filter(f"draw < {settings.sample_rows}")
            .distinct()
        )
        schema = "part long, weights array<array<double>>, biases array<double>"
        fitted = (
            sample_df.groupBy("part")
            .applyInArrow(fit_sub_router, schema)
            .toArrow()
            .to_struct_array()
        )
        rows = (row.as_py().values() for row in fitted)
        return {
            partition_id: Router(np.array(weights), np.array(biases))
            for partition_id, weights, biases in rows
        }

    def recall_by_probes(self, queries_df: DataFrame, k: int) -> np.ndarray:
        """Estimate the recall for 1, 2, ... probes from a brute-force search of sampled queries."""
        query_sample = _sample_by_hash(
            queries_df,
            queries_df.count(),
            self.settings.trial_queries,
            ~self.settings.seed,
        )
        if not query_sample.num_rows:
            return np.ones(len(self.sizes))
        broadcast_queries = queries_df.sparkSession.sparkContext.broadcast(query_sample)

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_matches(
                    broadcast_queries.value, pa.table(batch), k
                ).to_batches()

        ground_truth = (
            _merge_top_k(self.rows.mapInArrow(search_exact, _MATCH_SCHEMA), k)
            .select("query_id", "part")
            .collect()
        )
        partitions_by_query = defaultdict(list)
        for query_id, partition_id in ground_truth:
            partitions_by_query[query_id].append(partition_id)
        match_ranks = [] if ground_truth else [0]
        for query_id, vector in zip(
            query_sample["vec_id"], _to_matrix(query_sample["embedding"]), strict=True
        ):
            partition_ranks = np.argsort(self.router.value.ranking(vector[None])[0])
            match_ranks += partition_ranks[
                partitions_by_query[query_id.as_py()]
            ].tolist()
        return np.bincount(match_ranks, minlength=len(self.sizes)).cumsum() / len(
            match_ranks
        )

    def search(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` from ``probes`` partitions, or more if rows are too few.

        ``queries_df`` has ``vec_id``, ``embedding`` and ``own_rows``, the row count for that id.
        """
        router, sizes = self.router, self.sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(
                batches, _MAX_RANKS_PER_BATCH // len(sizes) + 1
            ):
                rankings = router.value.ranking(_to_matrix(batch["embedding"]))
                has_too_few_rows = (
                    sizes[rankings].cumsum(axis=1)
                    < k + batch["own_rows"].to_numpy()[:, None]
                )
                probe_counts = np.maximum(probes, has_too_few_rows.sum(axis=1) + 1)
                partitions = [
                    ranking[:count]
                    for ranking, count in zip(rankings, probe_counts, strict=True)
                ]
                yield batch.drop_columns("own_rows").append_column(
                    "parts", pa.array(partitions)
                )

        def rerank(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return _find_top_k_matches(query_table, candidate_table, k)

        routed_df = queries_df.mapInArrow(
            route_queries, f"{_VECTOR_SCHEMA}, parts array<long>"
        )
        probes_df = materialize(routed_df, "routes").select(
            "vec_id",
            "embedding",
            F.explode(F.col("parts").cast("array<int>")).alias("part"),
        )
        block_counts = {
            "query_blocks": _count_partition_rows(probes_df, len(sizes))
            // self.settings.block_rows
            + 1,
            "row_blocks": sizes // self.settings.block_rows + 1,
        }
        query_blocks_df = _replicate_for_block_join(
            self._with_sizes(probes_df, **block_counts), "query_block", "row_block"
        )
        row_blocks_df = _replicate_for_block_join(
            self._with_sizes(self.rows, **block_counts), "row_block", "query_block"
        )
        join_keys = "part", "query_block", "row_block"
        cogrouped = query_blocks_df.groupBy(*join_keys).cogroup(
            row_blocks_df.groupBy(*join_keys)
        )
        return _merge_top_k(cogrouped.applyInArrow(rerank, _MATCH_SCHEMA), k).drop(
            "part"
        )

    def _with_sizes(self, rows: DataFrame, **partition_counts: np.ndarray) -> DataFrame:
        """Broadcast-join per-partition counts, a table of at most (``sample_rows`` / 32) ** 2 rows."""
        lookup_rows = np.column_stack(
            [np.arange(len(self.sizes)), *partition_counts.values()]
        ).tolist()
        schema = ", ".join(["part int", *(f"{name} long" for name in partition_counts)])
        return rows.join(
            F.broadcast(create_small_df(rows.sparkSession, lookup_rows, schema)), "part"
        )


def find_nearest_neighbours(
    vectors_df: DataFrame,
    is_query: Column,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the top ``k`` matches of each ``is_query`` row as ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision, with ties broken by the smaller id. Rows with
    the query's id are excluded from its neighbours. A row is dropped if its id or ``embedding`` is
    null, or the vector is zero or has null or non-finite components. Vectors of different dimensions
    have no inner product, so each dimension is searched separately. Duplicate rows count as separate
    neighbours; a duplicate query id is searched once per dimension, using its smallest vector. Other
    columns are ignored, and the result is empty if there are no valid rows.
    """
    ship_package(vectors_df.sparkSession)
    embedding = F.col("embedding")
    valid_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        embedding.cast("array<double>"),
        is_query.alias("asks"),
    ).filter(
        F.isnotnull("vec_id")
        & F.forall(embedding, lambda value: F.abs(value) < float("inf"))
        & F.exists(embedding, lambda value: value != 0)
    )
    by_dimension = valid_df.groupBy(F.size(embedding).alias("length"))
    dimensions_df = by_dimension.agg(
        F.count("*").alias("rows"), F.bool_or("asks").alias("asked")
    )
    result_dfs = (
        _search_single_dimension(
            valid_df.filter(F.size(embedding) == dimension), row_count, k, settings
        )
        for dimension, row_count, _ in dimensions_df.filter(
            "asked AND rows > 1"
        ).collect()
    )
    empty_df = valid_df.selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
    ).limit(0)
    return reduce(DataFrame.union, result_dfs, empty_df)


def _search_single_dimension(
    rows: DataFrame, row_count: int, k: int, settings: IndexSettings
) -> DataFrame:
    index = LearnedIndex.build(rows.drop("asks"), row_count, settings)
    by_id = rows.filter("asks").groupBy("vec_id")
    queries_df = by_id.agg(
        F.min("embedding").alias("embedding"), F.count("*").alias("own_rows")
    )
    queries_df = materialize(queries_df, "queries")
    recall = index.recall_by_probes(queries_df, k)
    probes = int(np.searchsorted(recall, settings.recall)) + 1
    log.info(
        "%d of %d partitions give recall %.3f", probes, len(recall), recall[probes - 1]
    )
    return index.search(queries_df, k, probes)


def _sample_by_hash(
    rows: DataFrame, row_count: int, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` rows by hash, prefiltering to about twice that before sorting."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "vec_id", "embedding"), F.lit(max(row_count, 1))
    )
    rows = rows.select("vec_id", "embedding")
    sample = (
        rows.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, *rows.columns)
        .limit(max_rows)
        .toArrow()
    )
    # Duplicate rows share a hash bucket, so a table of only duplicates can yield an empty sample.
    return sample if sample.num_rows else rows.limit(max_rows).toArrow()


def _build_knn_graph(rows: DataFrame, points: np.ndarray, degree: int) -> np.ndarray:
    """Return the sample indices of each point and its ``degree`` nearest neighbours."""
    spark = rows.sparkSession
    broadcast_points = spark.sparkContext.broadcast(points.astype(np.float32))

    def add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _ROWS_PER_BATCH):
            nearest = find_nearest_points(
                broadcast_points.value, batch["id"].to_numpy(), degree
            )
            yield batch.append_column("nearest", pa.array(list(nearest)))

    graph = (
        spark.range(len(points))
        .mapInArrow(add_neighbours, "id long, nearest array<long>")
        .toArrow()
    )
    broadcast_points.destroy()
    return _to_matrix(graph.sort_by("id")["nearest"])


def _find_top_k_matches(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    query_indices = np.empty(0, int)
    row_indices = np.empty(0, int)
    scores = np.empty(0)
    if query_table.num_rows and candidate_table.num_rows:
        queries = _to_matrix(query_table["embedding"])
        query_ids = query_table["vec_id"].to_numpy()
        rows = _to_matrix(candidate_table["embedding"])
        row_ids = candidate_table["vec_id"].to_numpy()
        batch_results = []
        for offset in range(0, len(queries), _ROWS_PER_BATCH):
            batch = slice(offset, offset + _ROWS_PER_BATCH)
            batch_query_indices, batch_row_indices, batch_scores = _rank_top_k(
                queries[batch], query_ids[batch], rows, row_ids, k
            )
            batch_results.append(
                (batch_query_indices + offset, batch_row_indices, batch_scores)
            )
        query_indices, row_indices, scores = map(
            np.concatenate, zip(*batch_results, strict=True)
        )
    id_columns = query_table["vec_id"].take(query_indices), candidate_table[
        "vec_id"
    ].take(row_indices)
    return pa.table(
        [*id_columns, scores, candidate_table["part"].take(row_indices)],
        ["query_id", "vec_id", "score", "part"],
    )


def _rank_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top ``k`` matches.

    Matrix multiplication has no fixed rounding order, so it is only used to select candidates.
    These are rescored component by component, so that equal vectors tie exactly in every task.
    """
    ids_differ = query_ids[:, None] != row_ids
    approx_scores = np.where(ids_differ, queries @ rows.T, -np.inf)
    kth_index = max(len(rows) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(rows).max()
    threshold = np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
    query_indices, row_indices = np.nonzero(
        ids_differ & (approx_scores >= threshold[:, None])
    )
    scores = np.zeros(len(query_indices))
    for component in range(queries.shape[1]):
        scores += queries[query_indices, component] * rows[row_indices, component]
    order = np.lexsort((row_ids[row_indices], -scores, query_indices))
    top_k = order[
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        < k
    ]
    return query_indices[top_k], row_indices[top_k], scores[top_k]


def _merge_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Each task applies the limit before the shuffle too."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "part"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _replicate_for_block_join(
    rows: DataFrame, hash_col: str, replica_col: str
) -> DataFrame:
    """Hash each row to one block on its side of the join and replicate it across the other's."""
    hashed_block = F.pmod(F.xxhash64("vec_id", "embedding"), f"{hash_col}s").alias(
        hash_col
    )
    replica_blocks = F.explode(
        F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)
    ).alias(replica_col)
    return rows.select("vec_id", "embedding", "part", hashed_block, replica_blocks)


def _count_partition_rows(rows: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(num_partitions)]
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, rows):
            yield batch.slice(offset, rows)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(list_array), -1)
