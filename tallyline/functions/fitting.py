"""Fit and evaluate linear models ``y = slope * x + intercept`` from the moments of the data.

Least squares, the mean squared error and its gradient depend on the points only through a few
moments, so a single aggregation supports any number of fits and gradient descent steps. The
moments are centred to preserve precision over billions of points.

``mse_gradient``, ``step`` and ``mean_squared_error`` use only arithmetic, so they accept Python
numbers as well as columns. ``moments`` can be any object that exposes the moments as attributes.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_NAMES = (
    "n_points",
    "mean_x",
    "mean_y",
    "var_x",
    "var_y",
    "cov_xy",
    "min_x",
    "max_x",
)


class Line(NamedTuple):
    """Slope and intercept of a linear model, as numbers or columns. ``None`` means no fit."""

    slope: float | Column | None
    intercept: float | Column | None

    def columns(self, prefix: str = "") -> list[Column]:
        """Return the coefficients as aliased double columns."""
        return [
            F.lit(value).cast("double").alias(prefix + name)
            for name, value in zip(self._fields, self)
        ]


def _alias_moments(moments: list[Column]) -> list[Column]:
    return [
        moment.alias(name) for moment, name in zip(moments, MOMENT_NAMES, strict=True)
    ]


def aggregate_point_moments() -> list[Column]:
    """Return aggregate expressions for the moments of columns ``x`` and ``y``."""
    return _alias_moments(
        [
            F.count("*"),
            F.avg("x"),
            F.avg("y"),
            F.var_pop("x"),
            F.var_pop("y"),
            F.covar_pop("x", "y"),
            F.min("x"),
            F.max("x"),
        ]
    )


def merge_moments(
    over: Callable[[Column], Column] = lambda aggregate: aggregate,
    origin: tuple[Column | float, Column | float] = (0.0, 0.0),
) -> list[Column]:
    """Return aggregate expressions that merge rows of partial moments into overall moments.

    ``over`` can turn each aggregate into a window function. An ``origin`` near the points keeps
    the variances numerically stable when the points are tightly clustered.
    """
    partial_count = F.col("n_points")
    n_points = over(F.sum(partial_count))
    dx = F.col("mean_x") - origin[0]
    dy = F.col("mean_y") - origin[1]

    def pooled_mean(value: Column) -> Column:
        return F.try_divide(over(F.sum(partial_count * value)), n_points)

    return _alias_moments(
        [
            F.coalesce(n_points, F.lit(0)),
            pooled_mean(dx) + origin[0],
            pooled_mean(dy) + origin[1],
            pooled_mean(F.col("var_x") + dx * dx) - pooled_mean(dx) * pooled_mean(dx),
            pooled_mean(F.col("var_y") + dy * dy) - pooled_mean(dy) * pooled_mean(dy),
            pooled_mean(F.col("cov_xy") + dx * dy) - pooled_mean(dx) * pooled_mean(dy),
            over(F.min("min_x")),
            over(F.max("max_x")),
        ]
    )


def build_moments_struct() -> Column:
    """Combine the moment columns of the current row into a struct."""
    return F.struct(*MOMENT_NAMES)


def fit_least_squares(moments: Column) -> Line:
    """Return the least-squares fit. Coefficients are null with fewer than two distinct x values."""
    slope = F.when(
        moments.min_x < moments.max_x, F.try_divide(moments.cov_xy, moments.var_x)
    )
    return Line(slope, moments.mean_y - slope * moments.mean_x)


def _mean_residual(moments, line: Line):
    return moments.mean_y - line.slope * moments.mean_x - line.intercept


def mean_squared_error(moments, line: Line):
    """Return the mean of the squared residuals."""
    bias = _mean_residual(moments, line)
    residual_var = moments.var_y - line.slope * (
        2 * moments.cov_xy - line.slope * moments.var_x
    )
    # Floating-point error can make the residual variance of a perfect fit slightly negative.
    abs_fn = F.abs if isinstance(residual_var, Column) else abs
    return abs_fn(residual_var) + bias * bias


def mse_gradient(moments, line: Line) -> Line:
    """Return the gradient of the mean squared error with respect to slope and intercept."""
    bias = _mean_residual(moments, line)
    return Line(
        -2 * (moments.cov_xy - line.slope * moments.var_x + moments.mean_x * bias),
        -2 * bias,
    )


def step(moments, line: Line, learning_rate) -> Line:
    """Apply one gradient descent step, updating both coefficients simultaneously."""
    gradient = mse_gradient(moments, line)
    return Line(
        line.slope - learning_rate * gradient.slope,
        line.intercept - learning_rate * gradient.intercept,
    )
