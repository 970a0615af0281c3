"""Test multi-index probing against a full scan, and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.helpers import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import stored
from vacantia.llm import multi_index, queries
from vacantia.llm.neighbours import VectorIndex

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(result_df, vectors, query_ids, k):
    """Validate the ranks and scores of a search result and return its recall@k."""
    expected = brute_force.find_nearest_neighbours(vectors, query_ids, k)
    rows = sorted(collect_tuples(result_df))
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in rows:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    return np.mean(
        [neighbour_id in expected[query_id] for query_id, _, neighbour_id, _ in rows]
    )


def test_query_meets_recall_target(spark, data_dir):
    vectors = dict(stored(data_dir, "embeddings", "vec_id", "embedding"))
    result_df = queries.nearest_neighbours_query(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(result_df, vectors, sorted(i for i in vectors if i % 20 == 0), 20)
        >= 0.95
    )


@pytest.mark.parametrize("radius", [0, 1, 15, 16, 17, 40, multi_index.BITS])
def test_probing_retrieves_every_code_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    flip_mask = rng.random((3000, multi_index.BITS)) < rng.random((3000, 1)) ** 2
    codes = multi_index.encode(np.where(flip_mask, -1.0, 1.0), np.eye(multi_index.BITS))
    index = multi_index.MultiIndex(codes)
    distances = (flip_mask != flip_mask[0]).sum(axis=1)
    assert index.distances(codes[0], np.arange(3000)).tolist() == distances.tolist()
    radius_ranges = [(-1, radius // 2), (radius // 2, radius)]
    retrieved = {
        row for bounds in radius_ranges for row in index.probe(codes[0], *bounds)
    }
    assert set(np.flatnonzero(distances <= radius)) <= retrieved
    assert radius > 40 or len(retrieved) < 3000


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    sample = np.random.default_rng(1).normal(size=(3000, 24)) * np.linspace(0.2, 2, 24)
    initial, learned = (
        multi_index.learn_rotation(sample, n_iter) for n_iter in (0, 15)
    )
    assert learned @ learned.T == pytest.approx(np.eye(24), abs=1e-9)
    assert np.abs(sample @ learned).sum() > np.abs(sample @ initial).sum()


@pytest.mark.parametrize("width, shift", [(3, 0), (32, 0), (32, 2), (300, 0)])
def test_sharded_search_meets_recall_with_varied_norms_and_duplicate_vectors(
    spark, width, shift
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(30, width))[rng.integers(30, size=1500)]
    matrix = (centroids + rng.normal(size=(1500, width)) + shift) * rng.uniform(
        0.7, 1, (1500, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, list(vectors.items()))
    result_df = VectorIndex.build(embeddings_df, sample_rows=500).search(
        embeddings_df.filter("vec_id % 10 = 0"), 10, values_per_shard=800 * width
    )
    assert recall(result_df, vectors, range(0, 1500, 10), 10) >= 0.95


def test_index_recall_metric_matches_brute_force(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(600, 32)).tolist()))
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, list(vectors.items()))
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = recall(
        index.search(queries_df, 10, margin=-1), vectors, range(0, 600, 20), 10
    )
    assert 0 < expected < 0.95
    assert index.recall(queries_df, 10, margin=-1) == pytest.approx(expected)
    assert index.recall(queries_df.limit(0), 10) == 1


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows * 2).selectExpr(
        "*", "1 AS vector", "2 AS code"
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
