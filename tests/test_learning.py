"""Test clustering, topic classification and quantile regression against dense NumPy references."""

from itertools import combinations

import numpy as np
import pytest

from tallyline.operators import quantile_lines
from tallyline.plans import fares, search
from tests import brute_force, made_up
from tests.compare import assert_rows


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_match_reference_k_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    index = brute_force.Index.of(data_dir)
    vectors = normalize_rows(index.matrix)
    centroids, history = vectors[:12].copy(), []
    while len(history) < 20 and (
        len(history) < 2 or (history[-1] != history[-2]).any()
    ):
        history.append((vectors @ centroids.T).round(9).argmax(axis=1))
        for cluster in set(history[-1]):
            centroids[cluster] = normalize_rows(
                vectors[history[-1] == cluster].mean(axis=0, keepdims=True)
            )
    expected = [
        (doc_id, int(cluster) + 1, vector @ centroids[cluster], len(history))
        for doc_id, vector, cluster in zip(index.ids, vectors, history[-1])
    ]
    assert_rows(search.cluster_articles(spark, data_dir), expected)

    terms, keywords = list(index.positions), []
    for cluster in set(history[-1].tolist()):
        members = index.matrix[history[-1] == cluster]
        means = members.mean(axis=0)
        ranked_positions = sorted(
            means.nonzero()[0], key=lambda pos: (-round(means[pos], 9), terms[pos])
        )
        for rank, pos in enumerate(ranked_positions[:10], start=1):
            keywords.append((cluster + 1, rank, terms[pos], means[pos], len(members)))
    assert_rows(search.cluster_keywords(spark, data_dir), keywords)


def reference_probabilities(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return softmax regression probabilities, fitted by gradient descent with momentum.

    The weights are a linear combination of the input vectors, so only the dual coefficients
    and the intercepts are stored.
    """
    kernel = vectors @ vectors.T
    params = np.zeros((len(targets) + 1, targets.shape[1]))
    velocity = np.zeros_like(params)
    for _ in range(4000):
        exp_logits = np.exp(kernel @ params[:-1] + params[-1])
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        errors = (
            probabilities * targets.sum(axis=1, keepdims=True) - targets
        ) / targets.sum()
        velocity = 0.98 * velocity - np.vstack(
            [errors + 0.0001 * params[:-1], errors.sum(axis=0)]
        )
        params += velocity
    return probabilities


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_classifier_matches_regularized_softmax_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    index = brute_force.Index.of(data_dir)
    labels = brute_force.read_labels(data_dir)
    topics = sorted(set().union(*(labels.get(doc_id, ()) for doc_id in index.ids)))
    targets = np.array(
        [[topic in labels.get(doc_id, ()) for topic in topics] for doc_id in index.ids]
    )
    rows = sorted(search.topic_classifier_job(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, topic) for doc_id in index.ids for topic in topics
    ]
    assert [row.labelled for row in rows] == targets.ravel().tolist()
    expected = reference_probabilities(normalize_rows(index.matrix), targets)
    assert [row.probability for row in rows] == pytest.approx(
        expected.ravel(), abs=0.005
    )


def test_handles_empty_corpus_and_single_topic(spark, empty_dir, tmp_path):
    assert search.topic_classifier_job(spark, empty_dir).isEmpty()
    assert search.cluster_articles(spark, empty_dir).isEmpty()
    article_rows = [
        (n, "dump", line) for n, line in enumerate(made_up.SAMPLE_ARTICLE_DUMP)
    ]
    data_dir = made_up.write_tables(
        tmp_path, article_lines=article_rows, article_topics=[("2", "fruit")]
    )
    expected = [(doc_id, "fruit", doc_id == "2", 1.0) for doc_id in "123"]
    assert_rows(search.topic_classifier_job(spark, data_dir), expected)


def pinball_loss(points: np.ndarray, coefs, percentile: int) -> float:
    residuals = points[:, 1] - np.polyval(coefs, points[:, 0])
    return np.mean(residuals * (percentile / 100 - (residuals < 0)))


@pytest.mark.parametrize("noise", [0, 0.01, 30])
def test_quantile_regression_matches_brute_force_minimum_loss(
    table, monkeypatch, noise
):
    monkeypatch.setattr(quantile_lines, "GRID", 3)
    rng = np.random.default_rng(1)
    x = rng.integers(1, 40, 90) / 4
    points = np.column_stack([x, 700 - 60 * x + noise * x * rng.standard_t(2, 90)])
    pairs = [pair for pair in combinations(points, 2) if pair[0][0] != pair[1][0]]
    candidate_fits = [np.polyfit(*np.transpose(pair), 1) for pair in pairs]
    for row in quantile_lines.fit_quantile_lines(
        table(points, "x double, y double")
    ).collect():
        assert row.loss == pytest.approx(
            pinball_loss(points, row[2:4], row.percentile), abs=1e-10
        )
        min_loss = min(
            pinball_loss(points, coefs, row.percentile) for coefs in candidate_fits
        )
        assert row.loss <= min_loss * 1.0001 + 1e-9


def test_fare_quantile_lines_minimize_pinball_loss(spark, sample_dir):
    points = np.array(brute_force.read_points(sample_dir))[:, 1:]
    for row in fares.fare_quantile_lines(spark, sample_dir).collect():
        assert row.n_points == len(points)
        assert row.loss == pytest.approx(pinball_loss(points, row[2:4], row.percentile))
        for slope in row.slope + np.linspace(-0.05, 0.05, 41):
            intercept = np.percentile(
                points[:, 1] - slope * points[:, 0], row.percentile
            )
            assert (
                row.loss
                <= pinball_loss(points, (slope, intercept), row.percentile) * 1.00002
            )


@pytest.mark.parametrize("points", [[], [(1.0, 6.0), (1.0, 9.0)]])
def test_quantile_regression_requires_two_distinct_x_values(table, points):
    fits_df = quantile_lines.fit_quantile_lines(table(points, "x double, y double"))
    assert_rows(
        fits_df,
        [(percentile, len(points), None, None, None) for percentile in (10, 50, 90)],
    )
