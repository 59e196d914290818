"""Test the top-k threshold algorithm against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from postlake.llm.topk import SortedListIndex, quantize, top_inner_products
from tests.comparing import assert_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in others
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    ("width", "spread"), [(1, 3), (2, 2), (3, 50), (8, 2), (4, 10**9)]
)
def test_single_query_early_termination_does_not_miss_ties(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(300)
    vectors = rng.integers(-spread, spread + 1, (300, width))
    index = SortedListIndex(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for i in range(40):
        _, neighbor_ids, scores = index.search(ids[i : i + 1], vectors[i : i + 1], 5)
        expected = brute_force_top_k(rows[i : i + 1], rows, 5)
        assert list(zip(neighbor_ids, scores)) == [row[2:] for row in expected]


def test_upper_bound_prunes_most_candidates_in_low_dimensions():
    vectors = (np.random.default_rng(0).normal(size=(20_000, 3)) * 100).astype(np.int64)
    index = SortedListIndex(np.arange(20_000), vectors)
    index.search(np.arange(50), vectors[:50], 10)
    assert index.n_scored < 50 * 20_000 / 4


def test_block_search_handles_ties_duplicates_and_ragged_vectors(spark):
    rng = random.Random(6)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.choice([0, 2, 6, 6]))])
        for n in range(200)
    ]
    rows += [(n, [3] * 6) for n in range(200, 300)] + rows[:5]
    invalid = [(None, [9] * 6), (999, None)]
    queries = spark.createDataFrame(rows[::7] + rows[:1] + invalid, VECTOR_SCHEMA)
    actual = top_inner_products(
        queries, spark.createDataFrame(rows + invalid, VECTOR_SCHEMA), 7, 25
    )
    assert_rows(actual, brute_force_top_k(dict(rows[::7]).items(), rows, 7))


def test_fewer_than_k_candidates(spark):
    df = spark.createDataFrame([(1, [1]), (2, [-2])], VECTOR_SCHEMA)
    assert_rows(top_inner_products(df, df, 20), [(1, 1, 2, -2), (2, 1, 1, -2)])
    assert_rows(top_inner_products(df, df.filter("vec_id < 0"), 20), [])
    assert_rows(top_inner_products(df.filter("vec_id < 0"), df, 20), [])


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "n long, embedding array<float>"
    )
    expected = [(0, [32, -1, 0]), (1, []), *((n, None) for n in range(2, 7))]
    assert_rows(df.select("n", quantize(col("embedding"), 64)), expected)
