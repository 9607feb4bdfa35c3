"""One pass of an iterative fit: multiply all sparse vectors by a model and sum the results.

The model has only a few vocabulary-sized rows, so it can be broadcast. Processing is vectorized
per Arrow batch, and each task emits one partial sum per model element regardless of input size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class SparseBatch:
    """A sparse matrix view of an Arrow batch with ``positions`` and ``weights`` columns."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self._owners = rows["positions"].value_parent_indices().to_numpy()
        self._positions = rows["positions"].flatten().to_numpy()
        self._weights = rows["weights"].flatten().to_numpy()

    def scores(self, model: np.ndarray) -> np.ndarray:
        """Return the dot product of each model row with each vector."""
        products = (self._weights * row[self._positions] for row in model)
        return np.stack(
            [np.bincount(self._owners, values, len(self.rows)) for values in products]
        )

    def combinations(self, coefficients: np.ndarray, num_features: int) -> np.ndarray:
        """Return a linear combination of the vectors for each row of ``coefficients``."""
        products = (self._weights * row[self._owners] for row in coefficients)
        return np.stack(
            [np.bincount(self._positions, values, num_features) for values in products]
        )


def sum_batch_contributions(
    vectors: DataFrame,
    model: np.ndarray,
    contribution_fn: Callable[[SparseBatch, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``contribution_fn(batch, model)``, an array of length ``size``, over all batches."""
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            totals += contribution_fn(SparseBatch(batch), broadcast_model.value)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "total": totals[indices]})

    sums = (
        vectors.mapInArrow(sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    indices, totals = (column.to_numpy() for column in sums.toArrow().columns)
    broadcast_model.unpersist()
    return np.bincount(indices, totals, size).astype(np.float64)
