"""Queries that regress fare on distance in ``trip_records`` and score ``trip_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import is_finite
from tallyline.functions.times import epoch_seconds, hour_of_day, to_minutes
from tallyline.jobs.fare_regression import resume_descent, save_descent, save_fare_line
from tallyline.operators import descent, regression
from tallyline.operators.quantile_lines import fit_quantile_lines
from tallyline.operators.relational import number_duplicates
from tallyline.operators.sampling import sample_exact
from tallyline.operators.trips import POINT_MEASURES, points_from_records
from tallyline.plans.inputs import export_as_text_files
from tallyline.plans.trips import regression_points
from tallyline.sources.models import load_line, save_line
from tallyline.sources.store import TableStore
from tallyline.sources.tables import load_table
from tallyline.sources.workspace import scratch_path
from tallyline.streaming.fares import start_fare_fit, start_online_descent
from tallyline.streaming.runner import replay

# Sampling keys are content-based. The copy number makes each resent message a distinct point.
_POINT_KEY = ("x", "y", "copy")
_TRIP_KEY = ("trip_id", *_POINT_KEY)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_from_records(load_table(spark, data_dir, "trip_records"))


def _sampling_frame(
    spark: SparkSession, data_dir: str, key: tuple
) -> tuple[DataFrame, dict]:
    """Return the points projected to the key columns, and the keyword arguments for sampling."""
    points = _points(spark, data_dir).select(*key[:-1])
    return number_duplicates(points), {"key": key, "population": points.count()}


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on all trips and return the coefficients, sufficient statistics and MSE."""
    return regression.fit_summary(_points(spark, data_dir))


def regression_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sufficient statistics for the OLS coefficients."""
    return ols_fit(spark, data_dir).select(
        "n_points", "sum_x", "sum_y", "sum_xy", "sum_xx"
    )


def ols_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS slope (fare per mile)."""
    return regression.fit_lines(_points(spark, data_dir)).select("slope")


def ols_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS intercept (base fare)."""
    return regression.fit_lines(_points(spark, data_dir)).select("intercept")


def ols_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one OLS model per vehicle to compare taximeters."""
    points = _points(spark, data_dir).filter(F.col("medallion").isNotNull())
    return regression.fit_lines(points, ["medallion"])


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample a pool of 100,000 points and flag a uniform batch of 1,000 within it."""
    points, sampling_kwargs = _sampling_frame(spark, data_dir, _TRIP_KEY)
    pool = sample_exact(points, descent.POOL_SIZE, **sampling_kwargs)
    return pool.select(
        "trip_id", "x", "y", (F.col("draw") <= descent.BATCH_SIZE).alias("in_batch")
    )


def sampled_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on each of five independent samples of 1,000 points."""
    points, sampling_kwargs = _sampling_frame(spark, data_dir, _TRIP_KEY)
    fits = regression.fit_sampled_lines(points, **sampling_kwargs)
    return fits.withColumn("trip_ids", F.sort_array("sample.trip_id")).drop("sample")


def sample_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the fitted slope for sample sizes of 100, 1,000 and 10,000."""
    points = number_duplicates(_points(spark, data_dir).select("x", "y"))
    return regression.slope_quartiles(points, _POINT_KEY)


def fare_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the OLS model, then compute predictions and residuals for ``trip_lines``."""
    path = scratch_path(spark, "fare-line")
    save_line(spark, regression.fit_line(_points(spark, data_dir)), path)
    return regression.with_residuals(
        regression_points(spark, data_dir), load_line(spark, path)
    )


def top_drivers_by_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by total fare residual under the fleet-wide model."""
    points = _points(spark, data_dir)
    return regression.top_keys_by_excess(
        points, regression.fit_line(points), "hack_license"
    )


def fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's RMSE using a model trained on all earlier days."""
    pickup_date = F.col("pickup_datetime").cast("date")
    dated_points = _points(spark, data_dir).withColumn("pickup_date", pickup_date)
    return regression.backtest(dated_points, "pickup_date")


def fare_distance_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance and duration, reporting the distance-only MSE as a baseline."""
    seconds = F.col("trip_time_in_secs")
    valid_points = _points(spark, data_dir).filter(is_finite(seconds) & (seconds > 0))
    return regression.fit_plane(
        valid_points.withColumn("t", to_minutes(seconds))
    ).select(
        "n_points",
        F.col("x_slope").alias("per_mile"),
        F.col("t_slope").alias("per_minute"),
        "intercept",
        "mse",
        F.col("line_mse").alias("distance_only_mse"),
    )


def fare_quantile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quantile regressions at 10%, 50% and 90% to estimate a fare range for any distance."""
    return fit_quantile_lines(_points(spark, data_dir))


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-batch gradient at the initial coefficients and apply one update."""
    return descent.gradient_step(_points(spark, data_dir))


def mse_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MSE gradient over all trips at the initial coefficients."""
    return gradient_step(spark, data_dir).select("slope_gradient", "intercept_gradient")


def full_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full-batch gradient descent and save the model."""
    result = descent.run_full_batch(_points(spark, data_dir))
    return save_descent(result, scratch_path(spark, "fare-line"))


def minibatch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent on batches of 1,000 from a 100,000-point pool and save the model."""
    points, sampling_kwargs = _sampling_frame(spark, data_dir, _POINT_KEY)
    result = descent.run_minibatch(points, **sampling_kwargs)
    return save_descent(result, scratch_path(spark, "fare-line"))


def descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tenth iteration of full-batch gradient descent."""
    result = descent.run_full_batch(_points(spark, data_dir), traced=True)
    return result.select(F.inline("trace")).select(
        "iteration", "intercept", "slope", "step_size"
    )


def descent_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model fitted on ``trip_records``, then resume training with ``trip_lines`` added."""
    initial_path = scratch_path(spark, "fare-line")
    resumed_path = scratch_path(spark, "fare-line")
    initial_points = _points(spark, data_dir).select("x", "y")
    save_descent(descent.run_full_batch(initial_points), initial_path)
    points = initial_points.unionByName(
        regression_points(spark, data_dir).select("x", "y")
    )
    return resume_descent(points, initial_path, resumed_path).filter(
        F.col("n_points") > 0
    )


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of five learning rates converge, hit the iteration limit or diverge."""
    return descent.sweep_learning_rates(_points(spark, data_dir))


def descent_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent for each hour of the day, stopping each run independently."""
    pickup_time = F.col("pickup_datetime")
    points = _points(spark, data_dir).filter(pickup_time.isNotNull())
    hourly_points = points.withColumn("pickup_hour", hour_of_day(pickup_time))
    return descent.run_full_batch(hourly_points, by=["pickup_hour"])


def adaptive_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every iteration of gradient descent with an adaptive learning rate."""
    return descent.run_adaptive(_points(spark, data_dir))


def fare_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OLS, sampled OLS and gradient descent on raw trip files and save the fare model."""
    input_path = export_as_text_files(spark, data_dir, "trip_lines")
    return save_fare_line(spark, input_path, scratch_path(spark, "fare-line"))


def fare_estimator_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the fare job's sampled and gradient descent fits with full OLS."""
    models = fare_regression_job(spark, data_dir).select(
        "method", "run", "slope", "intercept"
    )
    return regression.with_errors(models, regression_points(spark, data_dir))


def stream_fare_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the stored OLS model."""
    path = scratch_path(spark, "fit-stream")
    records = load_table(spark, data_dir, "trip_records").select(
        "trip_id", *POINT_MEASURES
    )
    replay(records, F.col("trip_id"), lambda stream: start_fare_fit(stream, path))
    return TableStore(spark, path).read("model")


def stream_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trip files as a stream and return the stored online gradient descent history."""
    path = scratch_path(spark, "descent-stream")
    lines = load_table(spark, data_dir, "trip_lines")
    arrival = epoch_seconds(F.col("received_at"))
    replay(lines, arrival, lambda stream: start_online_descent(stream, path))
    history = TableStore(spark, path).read("history")
    return history.select("received_at", "n_points", "mse_before", "slope", "intercept")
