import hashlib
import math
import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import column, columns, records, read_stored_rows
from wickline.llm import queries
from wickline.llm.clustering import KMeans, cluster_vectors, nearest_centroids
from wickline.llm.tables import SCHEMAS
from wickline.sources.tables import create_small_df


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(
    rows: list[tuple], kmeans: KMeans
) -> tuple[list[tuple], list[list[int]]]:
    """Run Lloyd's algorithm with Python integers and a brute-force nearest-centroid search."""
    vectors = [
        (vec_id, [math.floor(kmeans.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == kmeans.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        vectors, key=lambda v: (v[0] is None, sha256(f"{kmeans.seed}:{v[0]}"), v[1])
    )
    centroids = [vector for _, vector in shuffled[: kmeans.clusters]]
    for _ in range(kmeans.iterations):
        labels = [find_nearest_centroid(vector, centroids)[0] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                v
                for (_, v), label in zip(vectors, labels, strict=True)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(axis) // len(members) for axis in zip(*members, strict=True)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in vectors
    ], centroids


def create_embeddings_df(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["embeddings"]).repartition(3)


@pytest.mark.parametrize(
    ("clusters", "dimensions", "reach"),
    [(1, 3, 9), (9, 1, 4), (40, 2, 5), (8, 64, 2), (6, 3, 2**62)],
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(
    clusters, dimensions, reach
):
    rng = np.random.default_rng(clusters)
    centroids, vectors = (
        rng.integers(-reach, reach, (n, dimensions)) for n in (clusters, 500)
    )
    labels, distances, _ = nearest_centroids(vectors, centroids)
    expected = [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]
    assert list(zip(labels.tolist(), distances.tolist(), strict=True)) == expected


def test_search_prunes_distant_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 100_000, (200, 3))
    vectors = centroids[rng.integers(200, size=1000)] + rng.integers(-50, 50, (1000, 3))
    assert nearest_centroids(vectors, centroids)[2].mean() < 0.05


def test_query_matches_reference_kmeans(spark, medium_data):
    rows = columns(read_stored_rows(medium_data, "embeddings"), "vec_id", "embedding")
    members, centroids = reference_kmeans(rows, KMeans())
    actual = records(queries.vector_clusters(spark, medium_data), "vec_id")
    assert columns(actual, "vec_id", "cluster", "distance") == sorted(members)
    assert set(column(actual, "inertia")) == {sum(member[2] for member in members)}
    for row in actual:
        assert row["cluster_inertia"] == sum(
            m[2] for m in members if m[1] == row["cluster"]
        )
        assert row["centroid_sha256"] == sha256(
            ",".join(map(str, centroids[row["cluster"]]))
        )


def test_handles_invalid_duplicate_and_skewed_vectors(spark):
    rng = random.Random(1)
    kmeans = KMeans(clusters=6, dimensions=2, scale=4)
    rows = [
        (n, [rng.randint(-40, 40) / 8, rng.randint(-40, 40) / 8]) for n in range(60)
    ]
    rows += (
        [(100 + n, [0.0, -0.125]) for n in range(120)] + rows[:5] + [(None, [9.0, 9.0])]
    )
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows += [(300 + n, vector) for n, vector in enumerate(invalid_vectors)]

    actual = cluster_vectors(
        with_clashing_columns(create_embeddings_df(spark, rows)), kmeans
    )
    members, centroids = reference_kmeans(rows, kmeans)
    assert sorted(map(tuple, actual.members.collect()), key=str) == sorted(
        members, key=str
    )
    assert column(records(actual.centroids, "cluster"), "centroid") == centroids


def test_resumed_run_with_small_blocks_matches_full_run_and_assigns_new_vectors(spark):
    rng = random.Random(2)
    kmeans = KMeans(clusters=5, iterations=1, dimensions=2, block_pairs=35)
    rows = [
        (n, [rng.randint(-99, 99) / 8, rng.randint(-99, 99) / 8]) for n in range(90)
    ]
    checkpoint_df = cluster_vectors(create_embeddings_df(spark, rows), kmeans).centroids
    actual = cluster_vectors(create_embeddings_df(spark, rows), kmeans, checkpoint_df)
    members, centroids = reference_kmeans(rows, replace(kmeans, iterations=2))
    assert sorted(map(tuple, actual.members.collect())) == members

    new_vectors_df = create_embeddings_df(spark, [(500, [1.0, -2.0])])
    assigned = cluster_vectors(
        new_vectors_df, replace(kmeans, iterations=0), actual.centroids
    )
    assert tuple(assigned.members.first()) == (
        500,
        *find_nearest_centroid([1024, -2048], centroids),
    )
    with pytest.raises(ValueError, match="numbered from 0"):
        cluster_vectors(new_vectors_df, kmeans, checkpoint_df.filter("cluster > 0"))


def test_empty_cluster_keeps_initial_centroid(spark):
    actual = cluster_vectors(
        create_embeddings_df(spark, [(1, [0.5]), (2, [0.5])]), KMeans(dimensions=1)
    )
    assert list(map(tuple, actual.centroids.collect())) == [
        (0, [512], 2, 0),
        (1, [512], 0, 0),
    ]


def test_distances_that_overflow_64_bits_are_null(spark):
    rows = [(1, [3e38]), (2, [-3e38]), (3, [0.0])]
    actual = cluster_vectors(
        create_embeddings_df(spark, rows), KMeans(clusters=1, dimensions=1)
    )
    assert column(records(actual.members, "vec_id"), "distance") == [None, None, 0]
    assert tuple(actual.centroids.first()) == (0, [0], 3, None)


def test_empty_input_returns_no_clusters(spark, tmp_path):
    create_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.vector_clusters(spark, str(tmp_path)).count() == 0
