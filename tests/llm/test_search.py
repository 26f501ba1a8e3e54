"""Test that pivot search returns exactly the same results as brute-force search."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.support import with_extra_columns
from tests.support.compare import assert_rows
from twotrack.llm.search import PivotBlock, build_index, quantize, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("k, block_rows", [(5, 40), (1000, 8192)])
def test_search_is_exact_for_ties_and_edge_case_vectors(spark, k, block_rows):
    rng = np.random.default_rng(0)
    raw_vectors = [
        *rng.integers(-3, 4, (70, 4)).tolist(),
        *[[2, 2, 2, 2]] * 20,
        [0] * 4,
        [],
        [5],
        [1] * 6,
        [2**29, -(2**29)],
    ]
    vectors = dict(zip(rng.permutation(len(raw_vectors)).tolist(), raw_vectors))
    ignored_rows = [
        (None, [9, 9]),
        (500, None),
        (501, [1, None]),
        (502, [2**62]),
        (0, [2**29 + 1]),
        (1, vectors[1]),
    ]
    df = with_extra_columns(
        spark.createDataFrame([*vectors.items(), *ignored_rows], VECTORS_SCHEMA),
        "id",
        "score",
        "distances",
    )
    assert_rows(
        top_k(build_index(df, n_pivots=6), df, k, block_rows=block_rows),
        brute_force_top_k(vectors, k),
    )


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = spark.createDataFrame([(1, [3, 4])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    index = build_index(single_row_df)
    for search_index, queries_df in (
        (index, single_row_df),
        (index, empty_df),
        (build_index(empty_df), single_row_df),
    ):
        assert top_k(search_index, queries_df).collect() == []
    assert_rows(top_k(index, single_row_df, exclude_own_id=False), [(1, 1, 1, 25)])


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, 0.0039, nan, inf, -inf, None],), (None,)], "x array<float>"
    )
    assert_rows(
        df.select(quantize("x")), [([128, -1, 0, None, None, None, None],), (None,)]
    )


def test_bounds_prune_most_candidates_in_clustered_block():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-200, 200, (40, 16)), 100, axis=0) + rng.integers(
        -5, 6, (4000, 16)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[::100], axis=2)
    block = PivotBlock(np.arange(4000), vectors, distances)
    for query_id in range(7, 4000, 200):
        ids, _ = block.search(vectors[query_id], distances[query_id], 5)
        assert (
            ids.tolist()
            == np.argsort(-(vectors @ vectors[query_id]), kind="stable")[:5].tolist()
        )
    assert block.n_scored < 0.1 * 20 * 4000
