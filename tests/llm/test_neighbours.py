import math

import numpy as np
import pytest

from docfolio.llm import neighbours
from docfolio.llm.kd_tree import KdTree
from docfolio.llm.neighbours import ProjectionIndex, chi_square_quantile
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return vectors_df.selectExpr("*", "0 AS score", "0 AS vector")


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, dof) for dof in (1, 6, 10)]
    assert quantiles == pytest.approx([3.841, 12.592, 18.307], 1e-3)


def test_leaf_distance_is_lower_bound_on_point_distance():
    points, queries = np.split(np.random.default_rng(1).normal(size=(550, 4)), [500])
    tree = KdTree.build(points, 20)
    assert np.bincount(tree.leaf_of(points)).max() <= 16
    lower_bounds = tree.leaf_distances(queries)[:, tree.leaf_of(points)]
    assert (
        lower_bounds <= np.square(queries[:, None] - points).sum(axis=2) + 1e-12
    ).all() and lower_bounds.mean() > 1


@pytest.mark.parametrize("cluster_spread", [0.0, 4.0])
def test_recall_against_brute_force_over_many_shards(
    spark, monkeypatch, cluster_spread
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 2**13)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3_000, 32))
        + cluster_spread * rng.normal(size=(30, 32))[rng.integers(30, size=3_000)]
    )
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    results = (
        ProjectionIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id % 50 = 0"), 5)
        .orderBy("query_id", "rank")
        .collect()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    assert [row.rank for row in results] == [1, 2, 3, 4, 5] * 60
    assert (
        max(abs(row.score - similarities[row.query_id, row.vec_id]) for row in results)
        < 1e-12
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-similarities[row.query_id])[:5]
                for row in results
            ]
        )
        >= 0.95
    )


def test_recall_is_measured_against_exact_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 16))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = ProjectionIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 40")
    exact_neighbours = np.argsort(
        -vectors @ vectors.T / np.linalg.norm(vectors, axis=1)
    )[:, 1:6]
    expected_recall = np.mean(
        [
            row.vec_id in exact_neighbours[row.query_id]
            for row in index.search(queries_df, 5, 0.4).collect()
        ]
    )
    assert 0.4 <= expected_recall < 0.95 and index.recall(
        queries_df, 5, 0.4
    ) == pytest.approx(expected_recall)


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 300)
    vectors_df = embeddings(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(1_000)]
    )
    index = ProjectionIndex.build(vectors_df)
    assert index.shards.selectExpr("max(size(ids))").first()[0] < 150
    result_df = index.search(vectors_df.filter("vec_id IN (1, 500)"), 3).drop("score")
    assert_rows_equal(
        result_df,
        [(1, 1, 0), (1, 2, 2), (1, 3, 3), (500, 1, 0), (500, 2, 1), (500, 3, 2)],
    )


def test_duplicate_rows_do_not_displace_other_ids_from_top_k(spark):
    vectors_df = embeddings(
        spark, [(vec_id, [0.1, 0.7]) for vec_id in [0] * 9 + [1] * 9 + list(range(50))]
    )
    index = ProjectionIndex.build(vectors_df)
    assert index.shards.selectExpr("every(ids = copy_nos)").first()[0]
    result_df = index.search(vectors_df.filter("vec_id IN (0, 40)"), 2).drop("score")
    assert_rows_equal(result_df, [(0, 1, 1), (0, 2, 2), (40, 1, 0), (40, 2, 1)])


def test_handles_invalid_and_extreme_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (1, [0.0, 1.0]),
        (2, [-1e-300]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = ProjectionIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)"), 5
    )
    assert_rows_equal(result_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 2, -1.0)])


def test_empty_index_returns_empty_result(spark):
    assert (
        ProjectionIndex.build(embeddings(spark, []))
        .search(embeddings(spark, [(1, [1.0])]), 5)
        .isEmpty()
    )
