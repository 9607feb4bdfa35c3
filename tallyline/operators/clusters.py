"""Spherical k-means over the articles' sparse vectors.

MLlib's k-means does not accept initial centroids from Python and samples its own. Here they are
chosen by id, so clustering is deterministic for a given corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import RANKING_DECIMALS
from tallyline.operators.passes import SparseBatch, sum_batch_contributions
from tallyline.operators.ranking import top_k
from tallyline.operators.tfidf import to_sparse_vectors, l2_normalize
from tallyline.sources.workspace import materialize

NUM_CLUSTERS = 12
MAX_ITERATIONS = 20


def cluster_vectors(
    weights: DataFrame,
    num_features: int,
    num_clusters: int = NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each article's 1-based ``cluster`` and its cosine ``similarity`` to the centroid.

    Feature positions must be less than ``num_features``. Articles without a positive weight are
    skipped. The articles with the lowest ids seed the centroids, ties go to the lowest cluster, and
    an empty cluster keeps its centroid. Iteration stops when no assignment changes or after
    ``max_iterations``; the ``rounds`` column holds the number of iterations run.
    """
    normalized_weights = l2_normalize(weights.filter("weight > 0"), "doc_id")
    vectors = materialize(to_sparse_vectors(normalized_weights), "vectors")
    seeds = top_k(vectors, ["doc_id"], num_clusters).collect()
    centroids = np.zeros((len(seeds), num_features))
    for seed in seeds:
        centroids[seed.place - 1, seed.positions] = seed.weights

    prev_centroids = centroids
    for iteration in range(1, max_iterations + 1):
        totals = sum_batch_contributions(
            vectors,
            np.stack([prev_centroids, centroids]),
            _compute_cluster_stats,
            centroids.size + 1,
        )
        sums = totals[:-1].reshape(centroids.shape)
        num_reassigned = totals[-1]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        prev_centroids = centroids
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        if iteration > 1 and not num_reassigned:
            break

    broadcast_centroids = weights.sparkSession.sparkContext.broadcast(
        (prev_centroids, centroids)
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assign_clusters(SparseBatch(batch), *broadcast_centroids.value)
            for batch in batches
        )

    assignments = vectors.mapInArrow(
        assign_batches, "doc_id string, cluster int, similarity double"
    )
    return assignments.withColumn("rounds", F.lit(iteration))


def _find_nearest_centroids(batch: SparseBatch, centroids: np.ndarray) -> np.ndarray:
    return batch.scores(centroids).round(RANKING_DECIMALS).argmax(axis=0)


def _compute_cluster_stats(
    batch: SparseBatch, stacked_centroids: np.ndarray
) -> np.ndarray:
    """Return the flattened per-cluster vector sums, followed by the number of reassigned rows."""
    prev_centroids, centroids = stacked_centroids
    nearest = _find_nearest_centroids(batch, centroids)
    sums = batch.combinations(
        nearest == np.arange(len(centroids))[:, None], centroids.shape[1]
    )
    return np.append(
        sums,
        np.count_nonzero(nearest != _find_nearest_centroids(batch, prev_centroids)),
    )


def _assign_clusters(
    batch: SparseBatch, prev_centroids: np.ndarray, final_centroids: np.ndarray
) -> pa.RecordBatch:
    nearest = _find_nearest_centroids(batch, prev_centroids)
    return pa.record_batch(
        {
            "doc_id": batch.rows["doc_id"],
            "cluster": nearest.astype(np.int32) + 1,
            "similarity": batch.scores(final_centroids)[
                nearest, np.arange(len(nearest))
            ],
        }
    )
