"""Test graph-based nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tallyline.llm import queries, vector_search
from tallyline.llm.small_world import SmallWorld
from tests.brute_force import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that each query has k correctly ranked and scored results, and return recall@k."""
    results = sorted(results, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row[:2] for row in results] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    true_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(true_scores, rel=1e-12)
    true_neighbours = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        true_neighbours |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    return len(true_neighbours & {(row.query_id, row.vec_id) for row in results}) / len(
        true_neighbours
    )


def test_recall_on_the_sample(spark, large_sample_dir):
    rows = sorted(
        read_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.nearest_embeddings(spark, large_sample_dir).collect()
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(rows), 20), 20)
        >= 0.98
    )


def test_sharded_batch_search_with_varying_norms_and_duplicate_vectors(
    spark, table, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 24)) * np.exp(rng.normal(0, 0.5, (2400, 1)))
    vectors[::3] = 2 * vectors[0]
    embeddings = table(list(enumerate(vectors)), EMBEDDING_SCHEMA)
    vector_search.build_index(embeddings, f"{tmp_path}/index", shard_rows=800)
    index = vector_search.load_index(spark, f"{tmp_path}/index")
    assert index.selectExpr("count(DISTINCT shard)", "sum(size(vec_ids))").first() == (
        3,
        2400,
    )
    results = vector_search.find_nearest_neighbours(
        index, embeddings.filter("vec_id % 20 = 0"), 20, block_queries=70
    )
    assert (
        validate_and_compute_recall(results.collect(), vectors, range(0, 2400, 20), 20)
        >= 0.98
    )


def test_handles_edge_case_rows_ties_and_empty_tables(table, tmp_path):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (3, [2, -5]),
        (4, [-1, 0]),
        (5, [7]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, start=10)]
    embeddings = with_conflicting_columns(table(rows, EMBEDDING_SCHEMA))
    index = vector_search.build_index(embeddings, f"{tmp_path}/index")
    results = vector_search.find_nearest_neighbours(
        index, embeddings.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert_rows(results, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])

    empty_embeddings = embeddings.limit(0)
    assert vector_search.find_nearest_neighbours(index, empty_embeddings, 20).isEmpty()
    empty_index = vector_search.build_index(empty_embeddings, f"{tmp_path}/empty")
    assert vector_search.find_nearest_neighbours(empty_index, embeddings, 20).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 17, 21, 40])
def test_search_reaches_every_node_in_small_graph(size):
    vectors = np.random.default_rng(size).normal(size=(size, 5))
    nodes = SmallWorld.build(vectors, 16, 96).search(vectors, 64).nodes
    assert (np.sort(nodes[:, :size], axis=1) == np.arange(size)).all()


def test_flatten_round_trip_preserves_all_layers():
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    graph = SmallWorld.build(vectors, 4, 32)
    neighbours, offsets = graph.flatten()
    assert np.unique(np.diff(offsets)).tolist() == [8, 12, 16, 20, 24]
    restored = SmallWorld.unflatten(vectors, neighbours, offsets, 4)
    assert (
        restored.search(vectors[:50], 10).nodes == graph.search(vectors[:50], 10).nodes
    ).all()
