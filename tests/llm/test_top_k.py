"""Tests for ball-tree top-k search against brute-force pairwise scoring."""

import random

import numpy as np
import pytest

from personmonth.llm.ball_tree import BallTree, TopKResults
from personmonth.llm.top_k import top_k_inner_products
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force


def make_vectors_df(spark, rows, element_type="bigint"):
    return make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def make_top_k_accumulator(k, n_queries, floor=None):
    scores = np.ma.masked_array(np.full(n_queries, floor or 0), floor is None)
    return TopKResults(k, scores, np.ma.masked_all(n_queries, np.int64))


def test_sharded_search_with_ties_and_skew_matches_brute_force(spark, either_join):
    rng = random.Random(1)
    rows = [
        (i, [2, 2, 2] if i % 3 == 0 else rng.choices(range(-3, 4), k=3))
        for i in range(900)
    ]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        k=7,
        shard_rows=180,
        block_rows=8,
    )
    assert_same_rows(result_df, brute_force.top_k(rows[::20], rows, 7))


def test_floating_point_vectors_are_scored_as_doubles(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(5)]) for i in range(300)]
    vectors_df = make_vectors_df(spark, rows, "double")
    result_df = top_k_inner_products(vectors_df.filter("vec_id < 9"), vectors_df, k=3)
    assert_same_rows(result_df, brute_force.top_k(rows[:9], rows, 3))


def test_invalid_vectors_are_ignored_and_large_scores_are_exact(spark):
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3, 9]),
        (4, []),
        (5, [-1]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
        (5, [4, 4]),
        (1, [2**30, 1]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS shard", "0 AS block", "0 AS score"
    )
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df, k=9),
        brute_force.top_k(valid_rows, valid_rows, 9),
    )


def test_empty_input_returns_no_rows_and_zero_k_raises(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert collect_rows(top_k_inner_products(vectors_df, empty_df, k=1)) == []
    assert collect_rows(top_k_inner_products(empty_df, vectors_df, k=1)) == []
    with pytest.raises(ValueError):
        top_k_inner_products(vectors_df, vectors_df, k=0)


def test_bounds_and_shared_kth_score_prune_most_of_clustered_shard():
    rng = np.random.default_rng(3)
    centers = rng.integers(-1000, 1000, (32, 8))
    points = np.repeat(centers, 128, axis=0) + rng.integers(-5, 5, (4096, 8))
    tree = BallTree.build(np.arange(4096), points, leaf_rows=16)
    results = make_top_k_accumulator(5, 32)
    n_scored = tree.search(centers, None, results)
    assert (results.scores == -np.sort(-centers @ points.T)[:, :5]).all()
    assert n_scored < 32 * 4096 / 4
    assert (
        tree.search(centers, None, make_top_k_accumulator(5, 32, floor=10**9))
        == 32 * 16
    )
