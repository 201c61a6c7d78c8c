"""Tests for approximate nearest neighbour search, using exact search as the reference."""

import math

import numpy as np
import pytest
from pyspark import SparkContext

from riskloom.llm.corpus import bounded_sample
from riskloom.llm.kmeans_tree import KMeansTree
from riskloom.llm.neighbours import (
    build_vector_index,
    calibrate_visits,
    nearest_neighbours,
)
from riskloom.llm.queries import vector_search
from tests.llm.samples import documents
from tests.support import get_physical_plan

SCHEMA = "vec_id bigint, embedding array<double>"


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(2_000, 8))
    tree = KMeansTree.fit(points, leaf_size=10, branching=4)
    assert sorted(tree.best_bins(points[0])) == list(range(tree.n_leaves))
    assert np.bincount(tree.leaves_of(points)).max() <= 30


def test_recall_against_exact_search(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(20_000, 24))
    embeddings_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = vector_search(spark, str(tmp_path)).collect()
    exact = {
        query: np.argsort(-normed @ normed[query])[1:6]
        for query in range(0, len(normed), 50)
    }
    assert len(actual) == 5 * len(exact)
    assert np.mean([row.vec_id in exact[row.query_id] for row in actual]) >= 0.93
    assert all(
        math.isclose(row.score, normed[row.query_id] @ normed[row.vec_id])
        for row in actual
    )


def test_clustered_vectors_need_few_leaf_visits(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.normal(size=(100, 16)), 40, axis=0)
        + rng.normal(size=(4_000, 16)) / 10
    )
    df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_vector_index(df)
    assert (
        calibrate_visits(index, bounded_sample(df, 100), 5, 0.97)
        < index.tree.n_leaves / 8
    )


@pytest.mark.parametrize("query_type", ["float", "double"])
def test_float32_vectors_are_stored_as_float32_and_scored_as_float64(spark, query_type):
    vectors = np.random.default_rng(3).normal(size=(500, 32)).astype(np.float32)
    invalid_rows = [
        (-1, [math.inf] * 32),
        (-2, [math.nan] * 32),
        (-3, [None] + [1.0] * 31),
    ]
    rows = [*enumerate(vectors.tolist()), *invalid_rows]
    index = build_vector_index(
        documents(spark, rows, SCHEMA.replace("double", "float"))
    )
    assert (
        sum(len(block.entries) for block in index.blocks.collect())
        < 1.2 * vectors.nbytes
    )
    queries_df = documents(
        spark, rows[:20] + invalid_rows, SCHEMA.replace("double", query_type)
    )
    actual = nearest_neighbours(index, queries_df).collect()
    normed = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert len(actual) == 100 and min(row.vec_id for row in actual) >= 0
    assert all(
        abs(row.score - normed[row.query_id] @ normed[row.vec_id]) < 1e-14
        for row in actual
    )


def test_search_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *enumerate(invalid),
        (None, [1.0, 1.0]),
        (10, [1e300, 1e300]),
        (10, [1e300, 1e300]),
    ]
    rows += [(20 + i, [2.0, 2.0]) for i in range(3_000)] + [(15, [-1.0, 0.0])]
    df = documents(spark, rows, SCHEMA)
    actual = nearest_neighbours(build_vector_index(df), df.filter("vec_id <= 20"), k=3)
    assert [
        (row.query_id, row.vec_id)
        for row in actual.orderBy("query_id", "rank").collect()
    ] == [
        *[(10, 20), (10, 21), (10, 22)],
        *[(15, 10), (15, 10), (15, 20)],
        *[(20, 10), (20, 10), (20, 21)],
    ]


def test_search_prunes_duplicate_vectors_that_cannot_reach_top_k(spark):
    distinct = np.random.default_rng(4).normal(size=(300, 4))
    rows = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(9_000)] + [
        *enumerate(distinct.tolist(), 9_000)
    ]
    df = documents(spark, rows[::-1], SCHEMA).coalesce(1)
    index = build_vector_index(df)

    def count_rows(blocks) -> int:
        return (
            sum(len(block.entries) for block in blocks.collect())
            // index.entry_type.itemsize
        )

    assert (count_rows(index.blocks), count_rows(index.contenders(5))) == (9_300, 308)
    for k in (7, 8, 600):
        actual = (
            nearest_neighbours(index, df.filter("vec_id = 0"), k)
            .orderBy("rank")
            .collect()
        )
        assert [row.vec_id for row in actual] == list(range(1, k + 1))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    df = documents(spark, [(i, [1.0, float(i)]) for i in range(n_rows)], SCHEMA)
    assert nearest_neighbours(build_vector_index(df), df).count() == n_rows * (
        n_rows - 1
    )


def test_search_avoids_broadcast_and_is_independent_of_parallelism(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(4_000, 8))
    df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_vector_index(df, leaf_size=8)
    results = []
    for parallelism in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        neighbours_df = nearest_neighbours(index, df.filter("vec_id % 500 = 0"))
        assert "Broadcast" not in get_physical_plan(neighbours_df)
        results.append(sorted(neighbours_df.collect()))
    assert results[0] == results[1] and len(results[0]) == 40
