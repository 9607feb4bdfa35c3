"""Train and save a linear model that predicts fare from distance.

Implements the ``fare-regression`` and ``resume-fare-regression`` commands.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fitting import Line
from tallyline.operators import descent, regression
from tallyline.operators.relational import number_duplicates
from tallyline.operators.sampling import DEFAULT_SEED
from tallyline.operators.trips import points_from_lines
from tallyline.sources.files import require_absent
from tallyline.sources.models import load_line, save_line
from tallyline.sources.text import read_lines
from tallyline.sources.workspace import materialize

log = logging.getLogger(__name__)


def save_descent(descent_df: DataFrame, model_path: str) -> DataFrame:
    """Execute a gradient descent run, log any trace, save the model and return the result row."""
    spark = descent_df.sparkSession
    require_absent(spark, model_path)
    result_df = materialize(descent_df, "descent")
    result = result_df.first().asDict()
    for state in result.get("trace", ()):
        log.info(
            "iteration %d: intercept %.10f, slope %.10f, step size %.10f",
            state.iteration,
            state.intercept,
            state.slope,
            state.step_size,
        )
    save_line(spark, Line(result["slope"], result["intercept"]), model_path)
    return result_df.drop("trace")


def resume_descent(
    points: DataFrame,
    saved_model_path: str,
    model_path: str,
    settings: descent.Settings = descent.DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume full-batch gradient descent from a saved model and save the result to a new path.

    Falls back to ``settings.start`` if the saved run produced no fit.
    """
    saved_line = load_line(points.sparkSession, saved_model_path)
    initial_line = settings.start if None in saved_line else saved_line
    descent_df = descent.run_full_batch(points, replace(settings, start=initial_line))
    return save_descent(descent_df, model_path).select(
        "n_points",
        *initial_line.columns("start_"),
        "slope",
        "intercept",
        "iterations",
        "status"
    )


def save_fare_line(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    settings: descent.Settings = descent.DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the fare model to raw trip files in closed form, on samples and by gradient descent.

    Saves the gradient descent model and returns all estimates, keyed by ``method`` and ``run``.
    """
    require_absent(spark, model_path)
    # Parse the text once. Sampling depends on the points and the seed, not on files or splits.
    points = materialize(
        number_duplicates(points_from_lines(read_lines(spark, input_path))), "points"
    )
    sampling_kwargs = {
        "key": points.columns,
        "seed": seed,
        "population": points.count(),
    }
    descent_df = descent.run_minibatch(points, settings=settings, **sampling_kwargs)
    estimates = regression.fit_sampled_lines(points, **sampling_kwargs).withColumns(
        {"method": F.lit("sample"), "xs": F.col("sample.x"), "ys": F.col("sample.y")}
    )
    single_run_fits = {
        "closed_form": regression.fit_lines(points),
        "descent": save_descent(descent_df, model_path),
    }
    for method, fit_df in single_run_fits.items():
        tagged_df = fit_df.withColumns({"method": F.lit(method), "run": F.lit(0)})
        estimates = estimates.unionByName(tagged_df, allowMissingColumns=True)
    return estimates.select(
        "method", "run", "n_points", "slope", "intercept", "iterations", "xs", "ys"
    )
