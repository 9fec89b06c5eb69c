from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_clashing_columns
from tests.support import column, columns, records, read_stored_rows
from wickline.llm import queries
from wickline.llm.neighbours import IndexSettings, LearnedIndex, find_nearest_neighbours
from wickline.llm.routing import partition_graph, normalize_vectors
from wickline.llm.workers import ship_package
from wickline.sources.tables import create_small_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(16, 24))
    return normalize_vectors(
        centers[np.arange(num_rows) % 16] + rng.normal(0, 0.3, (num_rows, 24))
    )


def recall(results: list[dict], vectors: np.ndarray, k: int) -> float:
    """Compute recall@k against brute-force search. Each vector's ID must equal its array index."""
    assert sorted(set(column(results, "query_id"))) == list(range(0, len(vectors), 20))
    hits = []
    for query_id, neighbours in groupby(results, lambda row: row["query_id"]):
        neighbours, scores = list(neighbours), (vectors * vectors[query_id]).sum(axis=1)
        ids = column(neighbours, "vec_id")
        assert column(neighbours, "rank") == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        assert column(neighbours, "score") == pytest.approx(
            scores[ids].tolist(), abs=1e-14
        )
        assert query_id not in ids
        scores[query_id] = -np.inf
        hits += [true_id in ids for true_id in np.argsort(-scores, kind="stable")[:k]]
    return np.mean(hits)


def test_query_meets_recall_target(spark, medium_data):
    stored_rows = sorted(
        read_stored_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = records(queries.similar_vectors(spark, medium_data), "query_id", "rank")
    assert recall(results, np.array(column(stored_rows, "embedding")), 20) >= 0.95


def test_recall_holds_out_of_sample_with_hot_vector_and_varying_norms(spark):
    vectors = make_clustered_vectors(4000) * np.random.default_rng(1).uniform(
        0.5, 2, (4000, 1)
    )
    vectors[::3] = vectors[0]
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = IndexSettings(sample_rows=800, trial_queries=80, block_rows=50)
    result_df = find_nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20, settings)
    assert recall(records(result_df, "query_id", "rank"), vectors, 20) >= 0.9


def test_clustered_data_needs_few_probes(spark):
    ship_package(spark)
    df = create_small_df(
        spark, enumerate(make_clustered_vectors(3000).tolist()), VECTOR_SCHEMA
    )
    index = LearnedIndex.build(df, 3000, IndexSettings(sample_rows=1500, min_parts=16))
    assert index.sizes.sum() == 3000
    assert index.recall_by_probes(df, 20)[1] > 0.95


def test_partition_size_stays_bounded_beyond_single_router_capacity(spark):
    ship_package(spark)
    vectors = make_clustered_vectors(8000)
    settings = IndexSettings(sample_rows=512, block_rows=64)
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = LearnedIndex.build(df, len(vectors), settings)
    assert index.router.value.top.parts == 16
    assert (index.sizes.sum(), index.sizes.max() <= 2 * settings.block_rows) == (
        8000,
        True,
    )

    query_df = df.filter("vec_id % 20 = 0").withColumn("own_rows", F.lit(1))
    result_df = index.search(query_df, 20, probes=len(index.sizes) // 8)
    assert recall(records(result_df, "query_id", "rank"), vectors, 20) >= 0.9


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1600)
    graph = np.argsort(-points @ points.T, axis=1)[:, :11]
    labels = partition_graph(points, graph, 8, np.random.default_rng(0))
    assert 180 <= np.bincount(labels).min() <= np.bincount(labels).max() <= 221
    assert (labels[graph] != labels[:, None]).mean() < 0.15


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (2, [2, 5]),
        (4, [-1, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 1, 1]]
    invalid_rows = [
        (None, [9, 9]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]

    def search(rows):
        input_df = with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
        settings = IndexSettings(sample_rows=8)
        return find_nearest_neighbours(
            input_df, F.col("vec_id") % 20 == 0, 20, settings
        )

    result_df = search(valid_rows + invalid_rows)
    assert columns(records(result_df, "rank"), "query_id", "vec_id", "score") == [
        (0, 2, 2.0),
        (0, 2, 2.0),
        (0, 3, 2.0),
        (0, 4, -1.0),
    ]
    for no_match_rows in ([], invalid_rows, valid_rows[:1] * 2000, valid_rows[2:]):
        empty_df = search(no_match_rows)
        assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)


def test_only_matches_vectors_of_same_dimension(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (2, [3, 0]),
        (3, [1, 1]),
        (20, [1, 1, 1]),
        (21, [0, 0, 5]),
    ]
    result_df = find_nearest_neighbours(
        create_small_df(spark, rows, VECTOR_SCHEMA), F.col("vec_id") % 20 == 0, 2
    )
    ranked = columns(
        records(result_df, "query_id", "rank"), "query_id", "vec_id", "score"
    )
    assert ranked == [(0, 2, 3), (0, 1, 2), (20, 21, 5)]
