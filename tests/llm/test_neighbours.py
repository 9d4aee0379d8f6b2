"""Tests for LSH forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import collect_tuples
from txrisk.llm import neighbours
from txrisk.llm.neighbours import (
    LSHForest,
    ForestConfig,
    measure_recall,
    find_nearest_neighbours,
)


def table(spark, vectors):
    rows = vectors.items() if isinstance(vectors, dict) else enumerate(vectors.tolist())
    return spark.createDataFrame(
        [(*row, "old") for row in rows],
        "vec_id long, embedding array<double>, score string",
    )


def reference_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    return {
        (query_id, int(vec_id)): similarities[query_id, vec_id]
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:k]
    }


@pytest.mark.parametrize(
    ("plan", "least"),
    [(ForestConfig(), 0.9), (ForestConfig(8, recall=1, shard_rows=90), 1)],
)
def test_meets_recall_target_on_random_vectors(spark, plan, least):
    vectors = np.random.default_rng(1).normal(size=(1500, 48))
    embeddings_df = table(spark, vectors)
    expected = reference_neighbours(vectors, range(0, 1500, 10), 5)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_tuples(
            find_nearest_neighbours(embeddings_df, queries_df, 5, plan)
        )
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= least * len(expected)
    assert [actual[hit] for hit in hits] == pytest.approx(
        [expected[hit] for hit in hits], abs=1e-14
    )
    assert measure_recall(embeddings_df, queries_df, 5, plan) == len(hits) / len(
        expected
    )


def test_search_scores_few_candidates_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    scored_rows = []
    original_tally = neighbours.tally
    vectors = np.repeat(rng.normal(size=(300, 32)), 10, axis=0) + rng.normal(
        0, 0.2, (3000, 32)
    )
    monkeypatch.setattr(
        neighbours,
        "tally",
        lambda rows: scored_rows.extend(set(rows)) or original_tally(rows),
    )
    forest = LSHForest(np.arange(3000), vectors, ForestConfig())
    neighbour_ids, _ = forest.search(
        vectors[0], forest.hash_strings(vectors[:1])[:, 0], own_id=0, k=5
    )
    assert {(0, vec_id) for vec_id in neighbour_ids} == reference_neighbours(
        vectors, range(1), 5
    ).keys() and len(scored_rows) < 30


def test_ties_between_identical_vectors_are_broken_by_id(spark):
    embeddings_df = table(spark, np.tile([0.3, -0.7, 0.1], (400, 1)))
    actual = collect_tuples(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id = 1"),
            3,
            ForestConfig(shard_rows=50),
        ).drop("score")
    )
    assert sorted(actual) == [(1, 1, 0), (1, 2, 2), (1, 3, 3)]


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = table(
        spark,
        {
            **dict(enumerate(invalid_vectors)),
            10: [1e300, 0.0],
            11: [-1e-300, 0.0],
            None: [1.0, 0.0],
        },
    )
    duplicated_df = embeddings_df.union(embeddings_df)
    assert sorted(
        collect_tuples(find_nearest_neighbours(duplicated_df, duplicated_df, 5))
    ) == [(10, 1, 11, -1.0), (11, 1, 10, -1.0)]
