import math

import numpy as np
import pytest

from opsframe.llm import jobs
from opsframe.llm.collision_index import CollisionIndex, LshConfig
from opsframe.llm.neighbours import SearchMetrics, nearest_neighbours
from tests.support import make_df, read_rows, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def verify_and_compute_recall(results, vectors, query_ids, k):
    """Validate scores and ordering against brute-force search, and return mean recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = {
            candidate_id: float(np.dot(vectors[query_id], vector))
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        }
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (-neighbour[2], neighbour[1])
        )
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for _, vec_id, score in neighbours
        )
        exact_top_k = sorted(
            scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
        )[:k]
        hits += len(set(exact_top_k) & {vec_id for _, vec_id, _ in neighbours})
    return hits / k / len(query_ids)


def test_job_achieves_high_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(sample_dir, "embeddings")
    }
    results = collect_sorted_tuples(jobs.embedding_neighbours(spark, sample_dir))
    assert (
        verify_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.95
    )


def test_recall_across_blocks_with_varying_norms_and_duplicates(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((900, 12)) * rng.lognormal(0, 0.5, (900, 1))
    matrix[::3] = matrix[0]
    vectors = make_df(
        spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist()))
    ).selectExpr("*", "'x' AS score", "1 AS dimension")
    results = collect_sorted_tuples(
        nearest_neighbours(
            vectors.filter("vec_id % 50 = 0"), vectors, k=10, block_rows=200
        )
    )
    assert (
        verify_and_compute_recall(
            results, dict(enumerate(matrix)), range(0, 900, 50), 10
        )
        >= 0.95
    )


def test_search_verifies_small_fraction_of_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(
        rng.standard_normal((100, 32)), 40, axis=0
    ) + 0.4 * rng.standard_normal((4000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), matrix, LshConfig())
    query_ids = np.arange(0, 4000, 100)
    neighbours_per_query = index.search(query_ids, matrix[query_ids], 10)
    results = [
        (query_id, i + 1, *pair)
        for query_id, neighbours in zip(query_ids, neighbours_per_query)
        for i, pair in enumerate(zip(*neighbours))
    ]
    assert (
        verify_and_compute_recall(results, dict(enumerate(matrix)), query_ids, 10)
        >= 0.95
    )
    assert index.verified < 0.02 * 4000 * len(query_ids)


def make_clustered_vectors(num_clusters, cluster_size, spread):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.standard_normal((num_clusters, 32)), cluster_size, axis=0)
    matrix += spread * rng.standard_normal(matrix.shape)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_narrow_windows_scan_few_hash_table_entries():
    matrix = make_clustered_vectors(100, 40, spread=0.05)
    query_ids = np.arange(0, 4000, 100)
    index = CollisionIndex(np.arange(4000), matrix, LshConfig())
    index.search(query_ids, matrix[query_ids], 10)
    assert index.counted < 0.1 * LshConfig().tables * 4000 * len(query_ids)


def test_queries_prune_blocks_despite_large_norm_outlier(spark):
    matrix = make_clustered_vectors(40, 100, spread=0.1)
    query_ids = range(0, 4000, 50)
    metrics = SearchMetrics(spark)
    matrix[7] *= 10
    vectors = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    results = collect_sorted_tuples(
        nearest_neighbours(
            vectors.filter("vec_id % 50 = 0"),
            vectors,
            k=10,
            block_rows=400,
            costs=metrics,
        )
    )
    assert (
        verify_and_compute_recall(results, dict(enumerate(matrix)), query_ids, 10)
        >= 0.95
    )
    assert metrics.visits.value <= 2 * len(query_ids), "there are over ten blocks"
    assert metrics.verified.value < 0.03 * 4000 * len(query_ids)
    assert metrics.counted.value < 0.05 * LshConfig().tables * 4000 * len(query_ids)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    vectors = make_df(
        spark,
        VECTORS_SCHEMA,
        [
            *rows,
            (4, [1.0, 1.0, 1.0]),
            (None, [9.0, 9.0]),
            *enumerate(invalid_embeddings, 10),
        ],
    )
    results = nearest_neighbours(vectors.filter("vec_id = 0 OR vec_id >= 4"), vectors)
    assert collect_sorted_tuples(results) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
