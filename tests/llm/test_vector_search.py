import math
from itertools import zip_longest

import numpy as np
import pytest

from marketlens.llm.vector_search import METRICS, VectorBlock, quantize, top_k
from tests.llm.prose import with_conflicting_columns
from tests.support import create_df, collect_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, query_ids, k, metric):
    def score(first, second):
        pairs = zip_longest(first, second, fillvalue=0)
        exact = sum(
            a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
        )
        return min(max(exact, -(2**63)), 2**63 - 1)

    rows = []
    for query_id in query_ids:
        candidates = (
            (-score(vectors[query_id], vectors[key]), key)
            for key in vectors
            if key != query_id
        )
        ranked = enumerate(sorted(candidates)[:k], start=1)
        rows += [
            (query_id, rank, key, -negated_score)
            for rank, (negated_score, key) in ranked
        ]
    return rows


@pytest.mark.parametrize("metric", METRICS)
def test_blockwise_top_k_matches_brute_force_with_many_ties(spark, metric):
    values = np.random.default_rng(0).integers(-3, 4, (300, 37))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_k(
        queries_df, vectors_df, 7, metric, queries_per_block=8, candidates_per_block=70
    )
    assert collect_rows(result_df) == brute_force_knn(
        vectors, range(0, 300, 10), 7, metric
    )


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_handles_edge_case_vectors(spark, metric):
    vectors = {1: [], 2: [0, 0], 3: [1, 2, 3], 4: [-1]}
    vectors |= {5: [2**62, 2**62], 6: [-(2**63), 1], 7: [2**31]}
    invalid_rows = [(8, None), (9, [1, None]), (None, [5])]
    df = create_df(
        spark,
        VECTOR_SCHEMA,
        [*vectors.items(), (3, [1, 2, 3]), (3, [0]), *invalid_rows],
    )
    df = with_conflicting_columns(df, "score", "rank", "query_block", "query_id")
    for k in (2, 20):
        assert collect_rows(top_k(df, df, k, metric)) == brute_force_knn(
            vectors, vectors, k, metric
        )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries_df, candidates_df, 3).count() == 0
    assert collect_rows(top_k(single_row_df, single_row_df, 3, skip_same_id=False)) == [
        (1, 1, 1, 1)
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_bounds_prune_most_candidates_in_clustered_block(metric):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-20, 20, (40, 64))
    block = VectorBlock(
        np.repeat(centroids, 50, axis=0) + rng.integers(-2, 3, (2000, 64))
    )
    assert 10 <= len(block.survivors(VectorBlock(block.vectors[:1]), 10, metric)) <= 100


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark, "v array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert df.select(quantize("v", 64)).first()[0] == [32, -1, None, None, None]
