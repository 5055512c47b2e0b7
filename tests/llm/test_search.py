"""Tests for exact top-k search with dual cover trees."""

import math

import numpy as np
import pytest

from gagespark.llm import search as block_search
from gagespark.llm.cover_tree import LEAF_SIZE, CoverTree, DualTreeSearch
from gagespark.llm.search import top_inner_products
from tests.llm.corpus import create_df_with_conflicts

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_points(seed, n_points, spread):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-100, 100, (40, 12))
    return (
        centres[rng.integers(0, 40, n_points)]
        + rng.integers(-spread, spread + 1, (n_points, 12))
    ).astype(float)


def brute_force_knn(points, query_ids, k):
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_k = [
            vec_id
            for vec_id in np.lexsort((np.arange(len(points)), -scores))[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(3000), make_clustered_points(0, 3000, 9)).to_bytes()
    )
    assert sorted(tree.ids) == list(range(3000))
    for node in np.arange(len(tree.start))[:, None]:
        members = tree.members(node)
        assert (
            np.linalg.norm(tree.points[members] - tree.points[members[0]], axis=1).max()
            == tree.radius[node]
        )
        if len(members) > LEAF_SIZE:
            (children,) = tree.divide(node)
            assert tree.members(children).tolist() == members.tolist()
            centres = tree.points[tree.start[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert tree.radius[children].max() < min(distances.min(), tree.radius[node])


@pytest.mark.parametrize("spread, most_scored", [(0, 0.2), (3, 0.2), (300, 1.0)])
def test_search_is_exact_and_prunes_clustered_data(spread, most_scored):
    points = make_clustered_points(1, 8000, spread)
    query_ids = np.arange(0, 8000, 4)
    search = DualTreeSearch(
        CoverTree.build(query_ids, points[query_ids]), k=5, exclude_self=True
    )
    search.visit(CoverTree.build(np.arange(8000), points))
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(points, query_ids, 5)
    }
    assert set(zip(*search.results())) == expected
    assert search.scored_pairs <= most_scored * len(query_ids) * len(points)


def test_block_search_matches_brute_force_with_many_duplicate_vectors(
    spark, like_a_cluster
):
    points = make_clustered_points(2, 600, 2)
    points[::3] = points[0]
    vectors_df = create_df_with_conflicts(spark, enumerate(points.tolist()), SCHEMA)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 4 = 0"),
        vectors_df,
        5,
        exclude_self=True,
        block_rows=70,
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_knn(points, range(0, 600, 4), 5)
    )


def test_prunes_most_block_pairs_of_clustered_data_before_shuffle(spark, monkeypatch):
    points = make_clustered_points(3, 4000, 2)
    calls = []
    original = block_search.stream_past
    monkeypatch.setattr(block_search, "MAX_PART_BLOCKS", 1)
    monkeypatch.setattr(
        block_search,
        "stream_past",
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    vectors_df = create_df_with_conflicts(spark, enumerate(points.tolist()), SCHEMA)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 8 = 0"),
        vectors_df,
        5,
        exclude_self=True,
        block_rows=150,
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_knn(points, range(0, 4000, 8), 5)
    )
    (data_blocks, query_blocks, *_), (_, shuffled_blocks, *_) = calls
    assert shuffled_blocks.count() < 0.1 * data_blocks.count() * query_blocks.count()


def test_ranking_is_exact_for_scores_beyond_double_precision(spark):
    large, huge = 256_000_000, 2**130
    points = [
        [large, 1],
        [large, 0],
        [large, 1],
        [large, -1],
        [huge, 0],
        [huge, 1],
        [-huge, 5],
        [0, 7],
    ]
    vectors_df = create_df_with_conflicts(
        spark, enumerate(np.array(points, float).tolist()), SCHEMA
    )
    expected = []
    for query_id, (x, y) in enumerate(points):
        top_k = sorted(
            (-(x * a + y * b), vec_id)
            for vec_id, (a, b) in enumerate(points)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, i + 1, vec_id, -neg_score if abs(neg_score) < 2**63 else None)
            for i, (neg_score, vec_id) in enumerate(top_k)
        ]
    result_df = top_inner_products(
        vectors_df, vectors_df, 5, exclude_self=True, block_rows=7
    )
    assert (
        sorted(map(tuple, result_df.collect())) == expected
        and (0, 3, 2, large**2 + 1) in expected
    )


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df_with_conflicts(
        spark,
        [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, []), *invalid_rows],
        SCHEMA,
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id <> 2"), vectors_df, 5, block_rows=1
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *[(1, 1, 1, 5.0), (1, 2, 3, 0.0), (1, 3, 2, -3.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 3, 0.0)],
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = create_df_with_conflicts(spark, [(1, [1.0])], SCHEMA)
    empty_df = create_df_with_conflicts(spark, [], SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )
