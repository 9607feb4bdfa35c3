"""Linear quantile regression using a few aggregation passes over the data.

Pinball loss is linear on each side of a line. For a cell entirely on one side, the loss of its
points equals the weighted loss of their centroid; for any other cell, it is at least that large.
Spark aggregates the points into cells, a line is fitted to the centroids, and the next pass splits
the cells further along that line. The minimum loss over the centroids is a lower bound on the true
minimum, so it bounds the optimality gap (Park and Klabjan, "An Aggregate and Iterative
Disaggregate Algorithm with Proven Optimality", 2016).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fitting import Line
from tallyline.operators.relational import count_by
from tallyline.sources.workspace import materialize

PERCENTILES = (10, 50, 90)
TOLERANCE = 1e-5
GRID = 128
MAX_PASSES = 60

_SCHEMA = pa.schema(
    {"percentile": pa.int32(), "n_points": pa.int64()}
    | dict.fromkeys(("slope", "intercept", "loss"), pa.float64())
)


class _Centroids(NamedTuple):
    """Centroids of grid cells split along fitted lines, weighted by their share of all points."""

    x: np.ndarray
    y: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, point_counts_df: DataFrame, cell: Sequence[Column]) -> "_Centroids":
        n = F.col("n")
        weighted_means = (
            (F.sum(n * F.col(axis)) / F.sum(n)).alias(axis) for axis in "xy"
        )
        centroids_df = (
            point_counts_df.groupBy(*cell)
            .agg(*weighted_means, F.sum(n).alias("n"))
            .select("x", "y", "n")
        )
        x, y, counts = (column.to_numpy() for column in centroids_df.toArrow().columns)
        return cls(x, y, counts / counts.sum())

    def loss(self, line: Line, quantile: float) -> float:
        residuals = self.y - (line.slope * self.x + line.intercept)
        return float(
            self.share @ np.maximum(quantile * residuals, (quantile - 1) * residuals)
        )

    def best_line(self, quantile: float) -> Line:
        """Return the line that minimizes the weighted pinball loss over the centroids.

        For a fixed slope, the optimal intercept is a weighted quantile of the residuals. With that
        intercept, the loss is convex in the slope.
        """

        def fit_line_for_slope(slope: float) -> Line:
            residuals = self.y - slope * self.x
            intercept = np.quantile(
                residuals, quantile, weights=self.share, method="inverted_cdf"
            )
            return Line(slope, float(intercept))

        def compute_loss(slope: float) -> float:
            return self.loss(fit_line_for_slope(slope), quantile)

        low, high = -1.0, 1.0
        while compute_loss(2 * low) < compute_loss(low):
            low *= 2
        while compute_loss(2 * high) < compute_loss(high):
            high *= 2
        # Golden-section search: ``best_slope`` stays closer to ``near_bound`` than ``far_bound``.
        golden_fraction = (3 - math.sqrt(5)) / 2
        near_bound, far_bound = 2 * low, 2 * high
        best_slope = near_bound + golden_fraction * (far_bound - near_bound)
        best_loss = compute_loss(best_slope)
        while abs(far_bound - near_bound) > 1e-13 * (high - low):
            candidate_slope = best_slope + golden_fraction * (far_bound - best_slope)
            if (loss := compute_loss(candidate_slope)) < best_loss:
                near_bound = best_slope
                best_slope = candidate_slope
                best_loss = loss
            else:
                near_bound, far_bound = candidate_slope, near_bound
        return fit_line_for_slope(best_slope)


def fit_quantile_lines(
    points_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit a quantile regression line for each ``percentile``.

    Each line's mean pinball ``loss`` is within a relative ``tolerance`` of the minimum. The slope,
    intercept and loss are null if there are fewer than two distinct ``x`` values.
    """
    point_counts_df = materialize(count_by(points_df, ["x", "y"], "n"), "points")
    min_max_exprs = (agg_func(axis) for axis in "xy" for agg_func in (F.min, F.max))
    n_points, *bounds = point_counts_df.agg(F.sum("n"), *min_max_exprs).first()
    rows = [
        {"percentile": percentile, "n_points": n_points or 0}
        for percentile in percentiles
    ]
    if bounds[0] != bounds[1]:
        grid_keys = [
            F.floor((F.col(axis) - low) / (high - low or 1) * GRID)
            for axis, low, high in (("x", *bounds[:2]), ("y", *bounds[2:]))
        ]
        fits = _refine_quantile_lines(
            point_counts_df,
            grid_keys,
            [percentile / 100 for percentile in percentiles],
            tolerance,
        )
        for row, (line, loss) in zip(rows, fits):
            row.update(line._asdict(), loss=loss)
    return points_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def _refine_quantile_lines(
    point_counts_df: DataFrame,
    cell: list[Column],
    quantiles: list[float],
    tolerance: float,
) -> list[tuple[Line, float]]:
    centroids, converged_fits = _Centroids.of(point_counts_df, cell), {}
    for _ in range(MAX_PASSES):
        lines = {
            quantile: centroids.best_line(quantile)
            for quantile in quantiles
            if quantile not in converged_fits
        }
        cell += [
            F.col("y") > line.slope * F.col("x") + line.intercept
            for line in lines.values()
        ]
        coarse_centroids, centroids = centroids, _Centroids.of(point_counts_df, cell)
        for quantile, line in lines.items():
            loss = centroids.loss(line, quantile)
            if loss <= coarse_centroids.loss(line, quantile) * (1 + tolerance) + 1e-10:
                converged_fits[quantile] = line, loss
        if converged_fits.keys() >= set(quantiles):
            return [converged_fits[quantile] for quantile in quantiles]
    raise ArithmeticError(f"no line was proven good enough in {MAX_PASSES} passes")
