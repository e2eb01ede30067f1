"""Tests that pruned top-k vector search matches brute-force search."""

import random

import duckdb
import numpy as np
import pytest

from starkeep.llm.queries import nearest_vectors
from starkeep.llm.search import SEGMENT_LENGTHS, segment_statistics, top_k
from starkeep.llm.sql import NEAREST_VECTORS
from tests.support import row_multiset, create_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries, candidates, k):
    neighbors = []
    for query_id, query in queries:
        dot_products = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_matches = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return neighbors


def test_lower_bounds_tighten_with_finer_segments_and_never_exceed_distance():
    left, right = np.random.default_rng(1).integers(-50, 50, (2, 500, 64))
    segment_diffs = (
        segment_statistics(left, n) - segment_statistics(right, n)
        for n in SEGMENT_LENGTHS
    )
    distances = [np.square(diff).sum(axis=1) for diff in (*segment_diffs, left - right)]
    assert (np.diff(distances, axis=0) >= -1e-6).all()


@pytest.mark.parametrize(
    "spread, width, blocks", [(1, 3, {}), (900, 70, {"query_block_rows": 7})]
)
def test_search_matches_brute_force(spark, spread, width, blocks):
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(width)])
        for n in range(-50, 1_500)
    ]
    rows += [(n, rows[0][1]) for n in range(2_000, 2_700)]
    queries_df = create_df(spark, VECTORS_SCHEMA, rows[::90])
    candidates_df = create_df(spark, VECTORS_SCHEMA, rows)
    neighbors_df = top_k(
        queries_df, candidates_df, 10, candidate_block_rows=900, **blocks
    )
    assert row_multiset(neighbors_df) == row_multiset(
        brute_force_knn(rows[::90], rows, 10)
    )


@pytest.mark.parametrize("largest", [46_340, 46_341], ids=["32 bits", "64 bits"])
def test_scores_are_exact_around_int32_overflow_boundary(spark, largest):
    rows = [
        (1, [largest]),
        (2, [largest]),
        (3, [-largest]),
        (4, [largest - 1]),
        (5, [1]),
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert row_multiset(
        top_k(vectors_df, vectors_df, query_block_rows=2)
    ) == row_multiset(brute_force_knn(rows, rows, 10))


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**62, -7, 5]),
        (5, [-(2**62), 1]),
        (6, [0, 0]),
    ]
    ignored_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (1, [1, 2]), (2, [4, 4])]
    vectors_df = create_df(spark, VECTORS_SCHEMA, valid_rows + ignored_rows)
    assert row_multiset(top_k(vectors_df, vectors_df)) == row_multiset(
        brute_force_knn(valid_rows, valid_rows, 10)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_nearest_vectors_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    assert row_multiset(nearest_vectors(spark, data_dir)) == row_multiset(
        connection.sql(NEAREST_VECTORS).fetchall()
    )
