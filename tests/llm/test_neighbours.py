"""Tests for k-means tree nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, collect_tuples
from tillbook.llm import neighbours, queries
from tillbook.llm.kmeans_tree import KMeansTree
from tillbook.llm.neighbours import TreeIndex, nearest_neighbours

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_best_bins_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(2000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=4, leaf_points=20)
    leaves = np.flatnonzero(np.diff(tree.children) == 0).tolist()
    assert len(leaves) >= 100
    for point, leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == leaves


def test_clustered_vectors_need_few_leaf_visits_for_queries_outside_calibration_sample(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 16)
    )
    df = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = TreeIndex.build(df, sample_size=2000, block_rows=500)
    queries_df = df.filter("vec_id % 10 = 0")
    leaf_visits = index.calibrate(queries_df, 5, recall=0.95, sample_size=150)
    assert (
        index.rows.count() == 6000
        and leaf_visits < np.count_nonzero(np.diff(index.leaf_offsets)) / 10
    )
    assert (
        recall(
            collect_tuples(index.search(queries_df, 5, leaf_visits)),
            brute_force_neighbours(vectors, range(0, 6000, 10), 5),
        )
        >= 0.9
    )


def test_duplicate_vectors_are_split_across_blocks_and_ties_break_by_smallest_id(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_LANE", 40)
    vectors = np.random.default_rng(2).normal(size=(900, 7))
    vectors[::3] = vectors[0]
    df = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = TreeIndex.build(df, block_rows=50)
    assert (
        max(count for _, count in collect_tuples(index.rows.groupBy("block").count()))
        < 100
    )
    result_df = index.search(df.filter("vec_id % 7 = 0"), 5, leaf_visits=None).drop(
        "leaf"
    )
    assert sorted(collect_tuples(result_df)) == brute_force_neighbours(
        vectors, range(0, 900, 7), 5
    )


def test_handles_invalid_vectors_duplicate_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    embeddings = [
        (0, [1e300, 0.0]),
        (1, [1e-300, 1e-300]),
        (2, [-2.0, 0.0]),
        (2, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = create_df(
        spark, [*embeddings, *enumerate(invalid_vectors, start=3)], EMBEDDINGS_SCHEMA
    )
    embeddings = embeddings.withColumns(
        {name: lit(0) for name in ("vector", "leaf", "score")}
    )
    assert sorted(
        collect_tuples(
            nearest_neighbours(
                embeddings, embeddings.filter("vec_id NOT IN (1, 2)"), k=5
            )
        )
    ) == [
        (0, 1, 1, pytest.approx(math.sqrt(0.5))),
        (0, 2, 2, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, k=5).count() == 0


def test_tree_neighbours_query_meets_recall_target(spark, sample_dir):
    embeddings_df = (
        queries.read(spark, sample_dir, "embeddings").sort("vec_id").select("embedding")
    )
    vectors = np.array([vector for (vector,) in collect_tuples(embeddings_df)])
    actual = collect_tuples(queries.tree_neighbours(spark, sample_dir))
    expected = brute_force_neighbours(vectors, range(0, 500, 50), 5)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
