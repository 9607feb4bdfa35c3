"""Test nearest-neighbour search and kNN classification against brute-force pairwise scoring."""

import logging
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tallyline.plans import search
from tallyline.sources import workspace
from tests import brute_force
from tests.compare import assert_rows

VECTOR_SCHEMA = "doc_id string, positions array<int>, weights array<double>"


def make_vector_df(table, matrix: np.ndarray):
    rows = [(f"{n:04}", row.nonzero()[0], row[row > 0]) for n, row in enumerate(matrix)]
    return table(rows, VECTOR_SCHEMA)


def exact_neighbours(ids: list[str], matrix: np.ndarray, k: int) -> list[tuple]:
    return [
        (ids[doc_idx], rank, ids[neighbour_idx], scores[neighbour_idx])
        for doc_idx, scores in enumerate(matrix @ matrix.T)
        for rank, neighbour_idx in enumerate(
            brute_force.top_k_indices(scores, k, np.arange(len(ids)) != doc_idx),
            start=1,
        )
    ]


def validate_and_compute_recall(
    actual: list, ids: list[str], matrix: np.ndarray, k: int
) -> float:
    """Validate the length, order and scores of each neighbour list, and return recall@k."""
    idx_by_id = {doc_id: doc_idx for doc_idx, doc_id in enumerate(ids)}
    scores = matrix @ matrix.T
    expected = exact_neighbours(ids, matrix, k)
    actual = sorted(actual, key=lambda row: (row[0], -round(row[3], 9), row[2]))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len({(row[0], row[2]) for row in actual if row[0] != row[2]}) == len(actual)
    expected_scores = [scores[idx_by_id[row[0]], idx_by_id[row[2]]] for row in actual]
    assert [row[3] for row in actual] == pytest.approx(expected_scores)
    kth_scores = {doc_id: score for doc_id, _, _, score in expected}
    return np.mean([row[3] >= kth_scores[row[0]] - 1e-9 for row in actual])


def test_related_articles_meet_recall_threshold(spark, large_sample_dir):
    index = brute_force.Index.of(large_sample_dir)
    actual = search.related_articles(spark, large_sample_dir).collect()
    assert validate_and_compute_recall(actual, index.ids, index.matrix, 10) >= 0.92


def test_related_articles_are_exact_on_small_corpus(spark, awkward_dir):
    index = brute_force.Index.of(awkward_dir)
    expected = exact_neighbours(index.ids, index.matrix, 10)
    assert_rows(search.related_articles(spark, awkward_dir), expected)


def make_near_duplicate_vectors() -> np.ndarray:
    """Build two groups of 150 near-duplicates, each its group's base vector plus one rare term."""
    rng = np.random.default_rng(7)
    matrix = np.hstack([np.kron(np.eye(2), np.ones((150, 30))), np.zeros((300, 10))])
    matrix[np.arange(300), rng.integers(-10, 0, 300)] = rng.random(300)
    return matrix


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Redirect the shared scratch directory to a per-test temporary directory."""
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).glob("*/shuffle*.data")
    }


def test_knn_labelling_cleans_up_term_counts_and_shuffle_files(
    spark, awkward_dir, shared
):
    files_before = shuffle_files(spark)
    predictions_df = search.knn_label_articles(spark, awkward_dir)
    assert not list(shared.glob("*/term-counts-*"))
    # Only the neighbour topic lookup runs after the search, so few shuffles should remain.
    assert (
        len({file.name.split("_")[1] for file in shuffle_files(spark) - files_before})
        <= 4
    )
    assert not predictions_df.isEmpty()


def test_confusion_matrix_materializes_only_labelled_vectors(
    spark, awkward_dir, shared
):
    search.knn_topic_confusion(spark, awkward_dir)
    (vectors_path,) = shared.glob("*/vectors-*")
    labels = brute_force.read_labels(awkward_dir)
    labelled_ids = [
        (doc_id,)
        for doc_id in brute_force.Index.of(awkward_dir).ids
        if doc_id in labels
    ]
    assert_rows(spark.read.parquet(str(vectors_path)).select("doc_id"), labelled_ids)
    assert not list(shared.glob("*/term-counts-*"))


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir"])
def voting(request):
    """Return a data directory, its indexed articles' labels and their nearest neighbours' labels."""
    data_dir = request.getfixturevalue(request.param)
    index = brute_force.Index.of(data_dir)
    labels = brute_force.read_labels(data_dir)
    is_labelled = np.array([doc_id in labels for doc_id in index.ids])
    neighbour_labels = {}
    for doc_idx, scores in enumerate(index.matrix @ index.matrix.T):
        neighbours = brute_force.top_k_indices(
            scores, 30, is_labelled & (np.arange(len(scores)) != doc_idx)
        )
        neighbour_labels[index.ids[doc_idx]] = [
            labels[index.ids[idx]] for idx in neighbours
        ]
    return (
        data_dir,
        {doc_id: labels[doc_id] for doc_id in neighbour_labels if doc_id in labels},
        neighbour_labels,
    )


def test_predictions_for_unlabelled_articles_match_exact_knn(spark, voting):
    data_dir, labels, neighbour_labels = voting
    predictions = search.knn_label_articles(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        neighbour_labels.keys() - labels.keys()
    )
    matches = [
        row.topic == brute_force.winning_topic(neighbour_labels[row.doc_id][:10])
        for row in predictions
    ]
    assert np.mean(matches) >= 0.95


def test_accuracy_matches_exact_knn(spark, voting):
    data_dir, labels, neighbour_labels = voting
    rows = sorted(search.knn_accuracy_by_k(spark, data_dir).collect())
    for k, row in zip((1, 10, 30), rows, strict=True):
        is_correct = [
            brute_force.winning_topic(neighbour_labels[doc_id][:k]) in labels[doc_id]
            for doc_id in labels
        ]
        assert row == (k, len(labels), pytest.approx(np.mean(is_correct), abs=0.02))


def test_confusion_matrix_matches_exact_knn(spark, voting):
    data_dir, labels, neighbour_labels = voting
    expected = Counter(
        (topic, brute_force.winning_topic(neighbour_labels[doc_id][:10]))
        for doc_id, topics in labels.items()
        for topic in topics
    )
    rows = search.knn_topic_confusion(spark, data_dir).collect()
    actual = Counter({(row.topic, row.voted_topic): row.articles for row in rows})
    assert actual.total() == expected.total()
    assert (actual - expected).total() <= 0.02 * expected.total()


def test_suspect_labels_match_exact_knn(spark, voting):
    data_dir, labels, neighbour_labels = voting
    expected = set()
    for doc_id, doc_labels in labels.items():
        nearest_labels = neighbour_labels[doc_id][:10]
        voted_topic = brute_force.winning_topic(nearest_labels)
        if 2 * sum(voted_topic in topics for topics in nearest_labels) > len(
            nearest_labels
        ):
            expected |= {
                (doc_id, topic, voted_topic)
                for topic in doc_labels.difference(*nearest_labels)
            }
    actual = {row[:3] for row in search.doubtful_labels(spark, data_dir).collect()}
    assert len(actual ^ expected) <= 0.1 * len(expected)


def test_empty_corpus(spark, empty_dir):
    assert search.related_articles(spark, empty_dir).isEmpty()
    assert search.knn_label_articles(spark, empty_dir).isEmpty()
    assert_rows(
        search.knn_accuracy_by_k(spark, empty_dir), [(k, 0, None) for k in (1, 10, 30)]
    )
