"""Exact k-means on integer vectors, using the threshold algorithm for nearest-centroid search.

Centroids are kept in one sorted list per dimension. For each vector, the search scans every list
outward from the vector's own value and computes the distance to each centroid it encounters. The
squared gaps at the frontiers sum to a lower bound on the distance to any unvisited centroid, so the
search stops once that bound exceeds the best distance (Fagin, Lotem and Naor, 2003).

Each iteration is a single scan. Tasks compute partial sums per cluster, so vectors are never
shuffled and clusters can be of any size. Integer sums make the result independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.workers import ship_package
from wickline.sources.scratch import materialize
from wickline.sources.tables import create_small_df

MAX_COMPONENT = 2**62
_LONG_LIMIT = 2**63


@dataclass(frozen=True)
class KMeans:
    """K-means configuration. Each component x is quantized to floor(``scale`` * x).

    Initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. ``block_pairs`` limits how many vector-centroid pairs a task holds in memory at once and
    does not affect the result.
    """

    clusters: int = 8
    iterations: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3
    block_pairs: int = 1 << 22


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``members`` has the columns ``vec_id, cluster, distance``, and ``centroids`` has the columns
    ``cluster, centroid, size, inertia``.
    """

    members: DataFrame
    centroids: DataFrame


def cluster_vectors(
    embeddings_df: DataFrame, config: KMeans = KMeans(), start: DataFrame | None = None
) -> Clustering:
    """Cluster the ``embedding`` column by squared Euclidean distance.

    A centroid is the componentwise floor of its cluster's mean, and is left unchanged while the
    cluster is empty. Ties go to the lowest cluster id. Vectors that are null, have the wrong length,
    or contain null or non-finite components are dropped. Duplicate rows are kept, and rows with a
    null id are chosen last as initial centroids. The number of clusters is capped at the number of
    vectors, so empty input gives two empty DataFrames. Other columns are ignored.

    Scaled components are clipped to a magnitude of ``MAX_COMPONENT``. A distance or inertia that
    overflows 64 bits is compared exactly but reported as null.

    Pass the centroids of a previous result as ``start`` to warm-start from them. With zero
    iterations, this assigns new vectors to the clusters of an earlier corpus.
    """
    spark = embeddings_df.sparkSession
    ship_package(spark)
    valid_df = embeddings_df.select(F.col("vec_id").cast("long"), "embedding").filter(
        _is_valid_embedding(config)
    )
    vectors_df = materialize(valid_df, "vectors")

    centroids = (
        _init_centroids(vectors_df, config)
        if start is None
        else _load_initial_centroids(start, config)
    )
    for _ in range(config.iterations):
        centroids, previous = (
            _update_centroids(vectors_df, centroids, config),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break

    members_df = materialize(_assign_clusters(vectors_df, centroids, config), "members")
    stats_df = members_df.groupBy("cluster").agg(
        F.count("*"), exact_sum(F.col("distance"))
    )
    stats = {cluster: rest for cluster, *rest in stats_df.collect()}
    rows = [
        (i, centroid, *stats.get(i, (0, 0)))
        for i, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<long>, size long, inertia long"
    return Clustering(members_df, create_small_df(spark, rows, schema))


def exact_sum(values: Column) -> Column:
    """Sum integers exactly, returning null on 64-bit overflow or if any value is null."""
    total = F.sum(values.cast("decimal(38,0)")).try_cast("long")
    return F.when(F.count(values) == F.count("*"), total)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid, squared distance, and mask of visited centroids."""
    n_clusters, n_dims = centroids.shape
    max_gap = int(np.abs(vectors).max(initial=0)) + int(
        np.abs(centroids).max(initial=0)
    )
    if n_dims * max_gap**2 >= _LONG_LIMIT - 1:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    axes = np.arange(n_dims)
    sorted_ids = np.argsort(centroids, axis=0, kind="stable")
    sorted_values = centroids[sorted_ids, axes]

    nearest = np.full(len(vectors), n_clusters, np.int32)
    best = np.full(len(vectors), n_dims * max_gap**2 + 1, vectors.dtype)
    visited = np.zeros((len(vectors), n_clusters), bool)
    active = np.arange(len(vectors))
    upper = np.stack(
        [np.searchsorted(sorted_values[:, axis], vectors[:, axis]) for axis in axes],
        axis=1,
    )
    for step in range(n_clusters):
        active_vectors = vectors[active]
        lower = upper - step - 1
        lower_gap = active_vectors - sorted_values[np.maximum(lower, 0), axes]
        upper_gap = (
            sorted_values[np.minimum(upper, n_clusters - 1), axes] - active_vectors
        )
        use_upper = (lower < 0) | ((upper < n_clusters) & (upper_gap < lower_gap))
        # Continue on equality: an unvisited centroid could still tie and have a lower cluster id.
        is_active = (
            np.square(np.where(use_upper, upper_gap, lower_gap)).sum(axis=1)
            <= best[active]
        )
        frontier = sorted_ids[np.where(use_upper, upper, lower)[is_active], axes]
        active = active[is_active]
        upper = (upper + use_upper)[is_active]

        already_visited = visited[active]
        visited[active[:, None], frontier] = True
        newly_visited = visited[active] & ~already_visited
        for cluster in np.flatnonzero(newly_visited.any(axis=0)):
            rows = active[newly_visited[:, cluster]]
            distance = np.square(vectors[rows] - centroids[cluster]).sum(axis=1)
            is_better = (distance < best[rows]) | (
                (distance == best[rows]) & (cluster < nearest[rows])
            )
            nearest[rows[is_better]], best[rows[is_better]] = (
                cluster,
                distance[is_better],
            )

        is_active = ~visited[active].all(axis=1)
        active = active[is_active]
        upper = upper[is_active]
        if not len(active):
            break
    return nearest, best, visited


def _is_valid_embedding(config: KMeans) -> Column:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return (F.size("embedding") == config.dimensions) & is_finite


def _quantize(embeddings: pa.Array, config: KMeans) -> np.ndarray:
    limit = MAX_COMPONENT / config.scale
    components = embeddings.flatten().to_numpy().astype(np.float64).clip(-limit, limit)
    return (
        np.floor(components * config.scale)
        .astype(np.int64)
        .reshape(-1, config.dimensions)
    )


def _init_centroids(vectors_df: DataFrame, config: KMeans) -> np.ndarray:
    id_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    rows = vectors_df.orderBy(id_hash.asc_nulls_last(), "embedding").take(
        config.clusters
    )
    return _quantize(
        pa.array([row.embedding for row in rows], pa.list_(pa.float64())), config
    )


def _load_initial_centroids(centroids_df: DataFrame, config: KMeans) -> np.ndarray:
    rows = (
        centroids_df.select("cluster", "centroid")
        .orderBy("cluster")
        .take(config.clusters + 1)
    )
    shapes = [(cluster, len(centroid or ())) for cluster, centroid in rows]
    expected = [(cluster, config.dimensions) for cluster in range(config.clusters)]
    if not rows or shapes != expected[: len(rows)]:
        raise ValueError(
            f"start needs 1 to {config.clusters} centroids of {config.dimensions} components, "
            "numbered from 0"
        )
    return np.array([centroid for _, centroid in rows], np.int64)


def _split_batches(
    batches: Iterator[pa.RecordBatch], config: KMeans
) -> Iterator[pa.RecordBatch]:
    max_rows = max(config.block_pairs // config.clusters, 1)
    return (
        batch.slice(i, max_rows)
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def _update_centroids(
    vectors_df: DataFrame, centroids: np.ndarray, config: KMeans
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in _split_batches(batches, config):
            vectors = _quantize(batch["embedding"], config)
            nearest, _, _ = nearest_centroids(vectors, centroids)
            if len(vectors) * int(np.abs(vectors).max(initial=0)) >= _LONG_LIMIT:
                vectors = vectors.astype(object)
            for cluster in np.unique(nearest):
                totals[cluster] += (
                    vectors[nearest == cluster].sum(axis=0).astype(object)
                )
            sizes += np.bincount(nearest, minlength=len(centroids))
        cluster, axis = np.indices(centroids.shape).reshape(2, -1)
        total = pa.array(totals.ravel().tolist(), pa.decimal128(38))
        columns = {
            "cluster": cluster,
            "axis": axis,
            "total": total,
            "size": sizes[cluster],
        }
        yield pa.record_batch(columns).filter(sizes[cluster] > 0)

    schema = "cluster long, axis long, total decimal(38,0), size long"
    partial_sums_df = vectors_df.select("embedding").mapInArrow(
        compute_partial_sums, schema
    )
    sums_df = partial_sums_df.groupBy("cluster", "axis").agg(
        F.sum("total"), F.sum("size")
    )
    new_centroids = centroids.copy()
    for cluster, axis, total, size in sums_df.collect():
        new_centroids[cluster, axis] = int(total) // size
    return new_centroids


def _assign_clusters(
    vectors_df: DataFrame, centroids: np.ndarray, config: KMeans
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, config):
            nearest, best, _ = nearest_centroids(
                _quantize(batch["embedding"], config), centroids
            )
            overflows = best >= _LONG_LIMIT
            distance = pa.array(
                np.where(overflows, 0, best).astype(np.int64), mask=overflows
            )
            columns = {
                "vec_id": batch["vec_id"],
                "cluster": nearest,
                "distance": distance,
            }
            yield pa.record_batch(columns)

    return vectors_df.mapInArrow(assign, "vec_id long, cluster int, distance long")
