"""Tests for ball-tree top-k search, checked against brute force."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm import queries, top_k
from cupel.llm.ball_tree import HIGHEST, LOWEST, BallTree
from tests.helpers import assert_rows, collect_sorted_values

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(LOWEST, min(HIGHEST, score)), vec_id)
            for score, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("spread, n_dimensions", [(2, 3), (256, 16), (2**31, 4)])
def test_search_across_shards_and_blocks_matches_brute_force(
    frame, spread, n_dimensions
):
    vectors = list(
        enumerate(
            np.random.default_rng(0)
            .integers(-spread, spread, (2000, n_dimensions))
            .tolist(),
            -1000,
        )
    )
    result_df = top_k.search(
        frame(VECTORS_SCHEMA, vectors),
        frame(VECTORS_SCHEMA, vectors[::50]),
        5,
        shard_rows=180,
        block_rows=15,
    )
    assert_rows(result_df, brute_force_top_k(vectors, vectors[::50], 5))


def test_bounds_prune_clusters_and_score_threshold_improves_pruning():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (40, 8)).repeat(100, axis=0) + rng.integers(
        -20, 20, (4000, 8)
    )
    tree = BallTree(np.arange(4000), vectors, leaf_size=25)
    query_vectors = vectors[::100]
    _, _, scores = tree.search(query_vectors, 3, np.full(40, LOWEST))
    assert (scores.reshape(40, 3) == -np.sort(-query_vectors @ vectors.T)[:, :3]).all()
    baseline_n_scored, tree.n_scored = tree.n_scored, 0
    assert (tree.search(query_vectors, 3, scores[2::3])[2] == scores).all()
    assert tree.n_scored < baseline_n_scored < 0.4 * 40 * 4000


def test_edge_case_rows_and_column_name_collisions(frame):
    valid_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 3e38]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    embeddings_df = frame(
        "vec_id long, embedding array<float>", valid_rows + invalid_rows
    ).withColumn("vector", F.lit("old"))
    vectors_df = top_k.quantize(embeddings_df)
    expected_vectors = [(1, [256, -1]), (2, [128]), (3, []), (4, [0, 0, HIGHEST])]
    assert collect_sorted_values(vectors_df.distinct()) == expected_vectors
    assert_rows(
        top_k.search(vectors_df.withColumn("shard", F.lit(9)), vectors_df, 5),
        brute_force_top_k(expected_vectors, expected_vectors, 5),
    )
    self_match_df = top_k.search(
        vectors_df, vectors_df.filter("vec_id = 4"), 1, exclude_own_id=False
    )
    assert collect_sorted_values(self_match_df) == [(4, 1, 4, HIGHEST)]


def test_returns_empty_without_candidates_or_queries(frame):
    empty_df = frame(VECTORS_SCHEMA)
    single_row_df = frame(VECTORS_SCHEMA, [(1, [1])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert (
            collect_sorted_values(
                top_k.search(vectors_df, queries_df, 5),
                "query_id",
                "rank",
                "vec_id",
                "score",
            )
            == []
        )


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view("embeddings")
        assert_rows(
            queries.nearest_vectors(spark, corpus_dir),
            conn.sql(queries.NEAREST_VECTORS_SQL).fetchall(),
        )
