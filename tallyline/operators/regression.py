"""Least-squares regression on points, which are rows with the double columns ``x`` and ``y``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.fitting import (
    Line,
    fit_least_squares,
    aggregate_point_moments,
    merge_moments,
    build_moments_struct,
    mean_squared_error,
)
from tallyline.functions.numbers import desc_rounded
from tallyline.operators.ranking import top_k
from tallyline.operators.sampling import DEFAULT_SEED, draw_samples

SAMPLE_SIZE = 1_000
SAMPLE_RUNS = 5
STUDY_SIZES = (100, 1_000, 10_000)
STUDY_RUNS = 200
EXCESS_DECIMALS = 6
# Two predictors are collinear if one explains all but this fraction of the other's variance.
COLLINEARITY_TOLERANCE = 1e-12


def compute_moments(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute moments per group, or globally if no columns are given. Supports streaming input."""
    return points.groupBy(*group_cols).agg(*aggregate_point_moments())


def fit_lines(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fit a line per group and return ``n_points``, ``slope`` and ``intercept``.

    The coefficients are null for groups with fewer than two distinct x values.
    """
    return compute_moments(points, group_cols).select(
        *group_cols, "n_points", *fit_least_squares(build_moments_struct()).columns()
    )


def fit_line(points: DataFrame) -> Line:
    """Fit a line to all points and collect its slope and intercept."""
    fit = fit_lines(points).first()
    return Line(fit.slope, fit.intercept)


def fit_summary(points: DataFrame) -> DataFrame:
    """Return one row with the global fit, its underlying sums and its mean squared error."""
    x, y = F.col("x"), F.col("y")
    sum_terms = {"sum_x": x, "sum_y": y, "sum_xy": x * y, "sum_xx": x * x}
    totals = points.agg(
        *aggregate_point_moments(),
        *(F.sum(term).alias(name) for name, term in sum_terms.items()),
    )
    line = fit_least_squares(build_moments_struct())
    mse = mean_squared_error(build_moments_struct(), line)
    return totals.select("n_points", *sum_terms, *line.columns(), mse.alias("mse"))


def with_residuals(points: DataFrame, line: Line) -> DataFrame:
    """Add each point's ``predicted`` y and its ``residual``, which is positive above the line."""
    slope, intercept = line.columns()
    predicted = slope * F.col("x") + intercept
    return points.withColumns(
        {"predicted": predicted, "residual": F.col("y") - predicted}
    )


def with_errors(lines: DataFrame, points: DataFrame) -> DataFrame:
    """Add the ``mse`` of each line (``slope``, ``intercept``) using one pass over the points.

    ``excess_mse`` is that error minus the error of the least-squares fit.
    """
    moments = F.col("_points")
    mse = mean_squared_error(moments, Line(F.col("slope"), F.col("intercept")))
    errors = {
        "mse": mse,
        "excess_mse": mse - mean_squared_error(moments, fit_least_squares(moments)),
    }
    lines_with_moments = lines.withColumn(
        "_points", compute_moments(points).select(build_moments_struct()).scalar()
    )
    return lines_with_moments.withColumns(errors).drop("_points")


def top_keys_by_excess(
    points: DataFrame, line: Line, key: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` non-null keys with the largest sum of residuals (``excess``)."""
    totals = (
        with_residuals(points, line)
        .filter(F.col(key).isNotNull() & F.col("residual").isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_points"), F.sum("residual").alias("excess"))
    )
    top_keys = top_k(totals, [desc_rounded("excess", EXCESS_DECIMALS), key], k)
    return top_keys.select("place", key, "n_points", "excess")


def backtest(points: DataFrame, date_col: str) -> DataFrame:
    """For each date, fit a line on all earlier dates and compute its ``rmse`` on that date.

    The points are scanned once. The expanding window processes one row of moments per calendar day.
    """
    daily_moments = compute_moments(
        points.filter(F.col(date_col).isNotNull()), [date_col]
    )
    date_window = Window.orderBy(date_col)
    train_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    origin = {
        "x0": F.first("mean_x").over(date_window),
        "y0": F.first("mean_y").over(date_window),
    }
    cumulative_moments = merge_moments(
        lambda agg_expr: agg_expr.over(train_window), (F.col("x0"), F.col("y0"))
    )
    train_moments = F.col("train")
    line = fit_least_squares(train_moments)
    return (
        daily_moments.withColumns(origin)
        .withColumn("train", F.struct(*cumulative_moments))
        .select(
            date_col,
            train_moments.n_points.alias("n_train"),
            *line.columns(),
            F.col("n_points").alias("n_test"),
            F.sqrt(mean_squared_error(build_moments_struct(), line)).alias("rmse"),
        )
    )


def fit_plane(points: DataFrame) -> DataFrame:
    """Fit ``y = x_slope * x + t_slope * t + intercept`` on points that also have a ``t`` column.

    ``mse`` is the error of this fit, and ``line_mse`` is the error of a fit on x alone. All columns
    except ``n_points`` are null if there is no unique solution.
    """
    moments = points.agg(
        *aggregate_point_moments(),
        F.avg("t").alias("mean_t"),
        F.var_pop("t").alias("var_t"),
        F.covar_pop("x", "t").alias("cov_xt"),
        F.covar_pop("t", "y").alias("cov_ty"),
        (F.min("t") < F.max("t")).alias("t_varies"),
    )
    var_x, var_t, var_y, cov_xt, cov_xy, cov_ty = map(
        F.col, ("var_x", "var_t", "var_y", "cov_xt", "cov_xy", "cov_ty")
    )
    determinant = var_x * var_t - cov_xt * cov_xt
    predictors_vary = (F.col("min_x") < F.col("max_x")) & F.col("t_varies")
    is_full_rank = predictors_vary & (
        determinant > COLLINEARITY_TOLERANCE * var_x * var_t
    )
    x_slope = F.try_divide(cov_xy * var_t - cov_ty * cov_xt, determinant)
    t_slope = F.try_divide(cov_ty * var_x - cov_xy * cov_xt, determinant)
    results = {
        "x_slope": x_slope,
        "t_slope": t_slope,
        "intercept": F.col("mean_y")
        - x_slope * F.col("mean_x")
        - t_slope * F.col("mean_t"),
        "line_mse": mean_squared_error(
            build_moments_struct(), fit_least_squares(build_moments_struct())
        ),
    }
    results["mse"] = F.least(
        F.abs(var_y - x_slope * cov_xy - t_slope * cov_ty), results["line_mse"]
    )
    return moments.select(
        "n_points",
        *(F.when(is_full_rank, value).alias(name) for name, value in results.items()),
    )


def fit_sampled_lines(
    points: DataFrame,
    key: Sequence[str],
    size: int = SAMPLE_SIZE,
    runs: int = SAMPLE_RUNS,
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> DataFrame:
    """Fit one line per ``run`` on an independent sample, returned in the ``sample`` array."""
    sample_array = F.sort_array(F.collect_list(F.struct(*points.columns)))
    fits = (
        draw_samples(points, size, runs, key, seed, population)
        .groupBy("run")
        .agg(*aggregate_point_moments(), sample_array.alias("sample"))
        .select(
            "run",
            "n_points",
            *fit_least_squares(build_moments_struct()).columns(),
            "sample",
        )
    )
    all_runs = points.sparkSession.range(1, runs + 1, numPartitions=1)
    return (
        all_runs.select(F.col("id").cast("int").alias("run"))
        .join(fits, "run", "left")
        .fillna({"n_points": 0})
        .withColumn("sample", F.coalesce("sample", F.array()))
    )


def slope_quartiles(
    points: DataFrame,
    key: Sequence[str],
    sizes: Sequence[int] = STUDY_SIZES,
    runs: int = STUDY_RUNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the slope quartiles across ``runs`` independent samples for each sample size.

    Samples are drawn once, at the largest size; the smaller samples are prefixes of those.
    """
    full_fit = fit_lines(points).first()
    sample_size = F.explode(F.lit(sorted(set(sizes))))
    samples = draw_samples(points, max(sizes), runs, key, seed, full_fit.n_points)
    subsamples = samples.withColumn("sample_size", sample_size).filter(
        F.col("draw") <= F.col("sample_size")
    )
    levels = {"slope_q25": 0.25, "slope_q50": 0.5, "slope_q75": 0.75}
    quartiles = (
        fit_lines(subsamples, ["run", "sample_size"])
        .groupBy("sample_size")
        .agg(
            *(
                F.percentile("slope", level).alias(name)
                for name, level in levels.items()
            )
        )
    )
    all_sizes = points.sparkSession.range(1, numPartitions=1).select(
        sample_size.alias("sample_size")
    )
    return all_sizes.join(quartiles, "sample_size", "left").select(
        "sample_size",
        F.least("sample_size", F.lit(full_fit.n_points).cast("long")).alias("n_points"),
        F.lit(full_fit.slope).cast("double").alias("full_slope"),
        *levels,
    )
