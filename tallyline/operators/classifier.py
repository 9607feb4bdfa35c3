"""Topic classification with multinomial logistic regression on L2-normalized TF-IDF vectors.

MLlib always standardises features inside its solver. With a penalty on the unscaled coefficients,
rare terms then make the problem ill-conditioned and convergence very slow, so this module
implements its own solver.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.passes import SparseBatch, sum_batch_contributions
from tallyline.operators.relational import Lookup, count_by
from tallyline.operators.tfidf import to_sparse_vectors, l2_normalize
from tallyline.sources.workspace import materialize

L2_PENALTY = 0.00005
# Training stops once the gradient implies the coefficients are within this distance of the optimum.
DISTANCE_TOLERANCE = 0.01
# Intercepts are optimised at this scale so their curvature is similar to that of common terms.
INTERCEPT_SCALE = 0.1
MAX_TOPICS = 100
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class TopicModel:
    """Per-topic intercepts, and a table of per-topic ``coefficients`` for each feature ``pos``."""

    intercepts: dict[str, float]
    coefficients: DataFrame


def train_topic_model(
    weights: DataFrame,
    labels: DataFrame,
    num_features: int,
    penalty: float = L2_PENALTY,
) -> TopicModel:
    """Minimise the mean log loss plus ``penalty`` times the sum of squared coefficients.

    Each distinct label of an article in ``weights`` is one training example. Feature positions
    must be less than ``num_features``.
    """
    vectors = to_sparse_vectors(l2_normalize(weights, "doc_id"))
    examples = materialize(vectors.join(labels, "doc_id").drop("doc_id"), "examples")
    counts = dict(sorted(count_by(examples, ["topic"], "n").take(MAX_TOPICS + 1)))
    if len(counts) > MAX_TOPICS:
        raise ValueError(f"a model holds at most {MAX_TOPICS} topics")
    topics = list(counts)
    num_examples = sum(counts.values())
    label = F.array_position(F.lit(topics).cast("array<string>"), F.col("topic")) - 1
    encoded = examples.select("positions", "weights", label.alias("label"))
    scales = np.append(np.ones(num_features), INTERCEPT_SCALE)

    def objective(scaled_model: np.ndarray) -> tuple[float, np.ndarray]:
        model = scaled_model * scales
        means = (
            sum_batch_contributions(
                encoded, model, _compute_gradient_and_loss, model.size + 1
            )
            / num_examples
        )
        gradient = means[:-1].reshape(model.shape)
        gradient[:, :-1] += 2 * penalty * model[:, :-1]
        return means[-1] + penalty * np.square(model[:, :-1]).sum(), gradient * scales

    # One row per topic: its coefficients, then its intercept.
    model = np.zeros((len(topics), num_features + 1))
    if topics:
        model[:, -1] = np.log(list(counts.values()))
        model = scales * _minimise_lbfgs(
            objective, model / scales, 2 * penalty * DISTANCE_TOLERANCE
        )
    table = {
        "pos": np.arange(num_features, dtype=np.int32),
        "coefficients": pa.array(list(model[:, :-1].T), pa.list_(pa.float64())),
    }
    coefficients = weights.sparkSession.createDataFrame(pa.table(table))
    return TopicModel(dict(zip(topics, model[:, -1].tolist())), coefficients)


def predict_topic_probabilities(weights: DataFrame, model: TopicModel) -> DataFrame:
    """Return the ``probability`` of each ``topic`` per article; empty if the model has no topics."""
    terms = Lookup.measure(model.coefficients).join(
        l2_normalize(weights, "doc_id"), "pos"
    )
    logits = [
        F.sum(F.col("weight") * F.col("coefficients")[topic_index]) + intercept
        for topic_index, intercept in enumerate(model.intercepts.values())
    ]
    topics = F.lit(list(model.intercepts)).cast("array<string>")
    return (
        terms.groupBy("doc_id")
        .agg(F.array(*logits).cast("array<double>").alias("scores"))
        .withColumn("best", F.array_max("scores"))
        .withColumn(
            "odds", F.transform("scores", lambda logit: F.exp(logit - F.col("best")))
        )
        .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .select("doc_id", "total", F.explode(F.map_from_arrays(topics, "odds")))
        .selectExpr("doc_id", "key AS topic", "value / total AS probability")
    )


def _compute_gradient_and_loss(batch: SparseBatch, model: np.ndarray) -> np.ndarray:
    logits = batch.scores(model) + model[:, -1:]
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=0)
    one_hot_labels = batch.rows["label"].to_numpy() == np.arange(len(model))[:, None]
    logit_grads = np.exp(log_probabilities) - one_hot_labels
    gradient = batch.combinations(logit_grads, model.shape[1])
    gradient[:, -1] = logit_grads.sum(axis=1)
    return np.append(gradient, -log_probabilities[one_hot_labels].sum())


def _minimise_lbfgs(
    objective: Callable, model: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the gradient norm is at most ``tolerance``."""
    loss, gradient = objective(model)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while np.linalg.norm(gradient) > tolerance:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(model + step))[0] > loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        model, (loss, gradient) = model + step, trial
    return model


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
        ) * step
    return direction
