"""Test nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pith.llm.kd_search import Projection, ShardSearch, chi_square_quantile
from pith.llm.neighbours import VectorIndex
from tests.helpers import multiset, frame, rows
from tests.llm.helpers import with_clashing_columns


def embeddings(spark, records):
    return frame(spark, records, "vec_id long, embedding array<double>")


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from ((query_id, vec_id) for vec_id in neighbour_ids[:k])


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_recall_over_many_shards_and_query_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.2, 3, (3000, 1))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(vectors_df, Projection(leaf_size=8), block_values=4000)
    assert index.leaves.selectExpr("sum(size(ids))").first()[0] == 3000
    actual = index.search(
        vectors_df.where("vec_id % 20 = 0"), k=10, block_values=1000
    ).collect()
    expected = set(brute_force_knn(vectors, range(0, 3000, 20), 10))
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.97 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id])
        for row in actual
    )


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.05, (4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = pa.table(
        {"shard": [0] * 4000, "id": range(4000), "vector": vectors.tolist()}
    )
    projection = Projection(leaf_size=16)
    search = ShardSearch(
        projection.build_leaves(shard), projection, k=5, confidence=0.98
    )
    actual = search.neighbours(shard.take(np.arange(0, 4000, 40))).to_pydict()
    expected = set(brute_force_knn(vectors, range(0, 4000, 40), 5))
    assert len(set(zip(actual["query_id"], actual["vec_id"])) & expected) >= 0.97 * len(
        expected
    )
    assert search.n_verified < 0.05 * 100 * 4000


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 0]),
        (2, [2, 5]),
        (2, [2, 5]),
        (-1, [-1, 0]),
        (4, [2, -1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [9, 9, 9],
    ]
    vectors_df = with_clashing_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7, 7])]
        )
    )
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10"), k=20
    )
    assert rows(neighbours_df) == multiset(
        (0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, 2.0), (0, 4, -1, -1.0)
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors_df = embeddings(spark, [(n, [0.1, 0.7, -0.3]) for n in range(2000)])
    neighbours_df = VectorIndex.build(vectors_df, Projection(leaf_size=7)).search(
        vectors_df.where("vec_id = 1"), k=3
    )
    assert rows(neighbours_df.select("rank", "vec_id")) == multiset(
        (1, 0), (2, 2), (3, 3)
    )


def test_empty_input(spark):
    empty_df = embeddings(spark, [])
    assert VectorIndex.build(empty_df).search(empty_df, k=3).isEmpty()
