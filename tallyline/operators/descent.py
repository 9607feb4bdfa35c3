"""Gradient descent for simple linear regression with a mean squared error loss.

A step depends on its batch only through the batch's moments, and the batches do not depend on the
model. Spark therefore aggregates the moments of all batches in parallel, then runs the steps as a
fold over those aggregates. Ten thousand iterations cost one scan of the points, not one job each.
"""

import math
import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.fitting import (
    MOMENT_NAMES,
    Line,
    mse_gradient,
    build_moments_struct,
    mean_squared_error,
    step,
)
from tallyline.operators.regression import compute_moments
from tallyline.operators.relational import compute_once, lookup_join
from tallyline.operators.sampling import DEFAULT_SEED, sample_exact

POOL_SIZE = 100_000
BATCH_SIZE = 1_000
TRACE_INTERVAL = 10
SWEEP_LEARNING_RATES = (0.00001, 0.0001, 0.001, 0.01, 0.1)
# A run has diverged once the absolute value of a coefficient exceeds this limit.
DIVERGENCE_LIMIT = 1e12
# Adaptive descent stops when a line search reduces the error by less than this fraction.
STALL_TOLERANCE = 1e-12
NUM_STRIDE_CANDIDATES = 64


@dataclass(frozen=True)
class Settings:
    """Initial coefficients, learning rate and stopping criteria for gradient descent.

    A run has converged once a step changes the slope by at most ``precision``.
    """

    start: Line = Line(2.0, 2.0)
    rate: float | Column = 0.001
    precision: float = 0.000001
    max_iterations: int = 10_000


DEFAULT_SETTINGS = Settings()


def _build_state(iteration: Column, line: Line, step_size: Column) -> Column:
    return F.struct(
        iteration.alias("iteration"), *line.columns(), step_size.alias("step_size")
    )


def _build_initial_state(settings: Settings) -> Column:
    return _build_state(F.lit(0), settings.start, F.lit(math.inf))


def _get_stop_reason(state: Column, settings: Settings) -> Column:
    """Return the stop reason, or null if still running. NaN compares greater than any limit."""
    max_coefficient = F.greatest(F.abs(state.slope), F.abs(state.intercept))
    return (
        F.when(F.col("n_points") == 0, "no_points")
        .when(max_coefficient > DIVERGENCE_LIMIT, "diverged")
        .when(state.step_size <= settings.precision, "converged")
        .when(state.iteration >= settings.max_iterations, "max_iterations")
    )


def _iterate(times: int, initial: Column, update: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        F.array_repeat(F.lit(0), times), initial, lambda acc, _: update(acc)
    )


def _run_steps(
    start: Column,
    num_steps: int,
    get_batch: Callable[[Column], Column],
    settings: Settings,
) -> Column:
    """Advance the state by up to ``num_steps``. ``get_batch`` maps an iteration to its moments."""

    def apply_step(state: Column) -> Column:
        line = step(
            get_batch(state.iteration),
            Line(state.slope, state.intercept),
            settings.rate,
        )
        next_state = _build_state(
            state.iteration + 1, line, F.abs(line.slope - state.slope)
        )
        return F.when(_get_stop_reason(state, settings).isNull(), next_state).otherwise(
            state
        )

    return _iterate(num_steps, start, apply_step)


def _descend(
    runs: DataFrame,
    get_batch: Callable[[Column], Column],
    settings: Settings,
    traced: bool,
) -> DataFrame:
    """Run gradient descent per row, adding the result and, if ``traced``, every tenth state."""
    chunk_size = (
        TRACE_INTERVAL if traced else max(1, math.isqrt(settings.max_iterations))
    )

    def run_chunk(states: Column) -> Column:
        last = F.element_at(states, -1)
        extended = F.array_append(
            states, _run_steps(last, chunk_size, get_batch, settings)
        )
        return F.when(_get_stop_reason(last, settings).isNull(), extended).otherwise(
            states
        )

    num_chunks = math.ceil(settings.max_iterations / chunk_size)
    states = _iterate(num_chunks, F.array(_build_initial_state(settings)), run_chunk)
    final = F.element_at("_states", -1)
    status = _get_stop_reason(final, settings)
    has_fit = status.isin("converged", "max_iterations")
    results = {
        "slope": F.when(has_fit, final.slope),
        "intercept": F.when(has_fit, final.intercept),
        "iterations": final.iteration,
        "status": status,
    }
    if traced:
        results["trace"] = F.slice(
            "_states", 2, F.floor(final.iteration / chunk_size).cast("int")
        )
    return compute_once(runs, _states=states).withColumns(results).drop("_states")


def _get_result_columns(traced: bool) -> list[str]:
    columns = ["n_points", "slope", "intercept", "iterations", "status"]
    return [*columns, "trace"] if traced else columns


def gradient_step(
    points: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the initial full-batch gradient and the coefficients after one step."""
    gradient = mse_gradient(build_moments_struct(), settings.start)
    updated_line = step(build_moments_struct(), settings.start, settings.rate)
    return compute_moments(points).select(
        "n_points",
        gradient.slope.alias("slope_gradient"),
        gradient.intercept.alias("intercept_gradient"),
        *updated_line.columns("new_"),
        F.abs(updated_line.slope - settings.start.slope).alias("step_size"),
    )


def run_full_batch(
    points: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    traced: bool = False,
) -> DataFrame:
    """Run full-batch gradient descent, stopping each group independently.

    Returns ``n_points``, ``slope``, ``intercept``, ``iterations`` and ``status``. If ``traced``,
    ``trace`` lists iteration, slope, intercept and step size after every tenth step.
    """
    runs = _descend(
        compute_moments(points, by), lambda _: build_moments_struct(), settings, traced
    )
    return runs.select(*by, *_get_result_columns(traced))


def sweep_learning_rates(
    points: DataFrame,
    rates: Sequence[float] = SWEEP_LEARNING_RATES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run full-batch descent for each learning rate in one scan, reporting the final ``mse``."""
    runs = (
        compute_moments(points)
        .filter(F.col("n_points") > 0)
        .select(
            "*",
            F.posexplode(F.lit([float(rate) for rate in rates])).alias("index", "rate"),
        )
    )
    mse = mean_squared_error(
        build_moments_struct(), Line(F.col("slope"), F.col("intercept"))
    ).alias("mse")
    results = _descend(
        runs,
        lambda _: build_moments_struct(),
        replace(settings, rate=F.col("rate")),
        False,
    )
    run_number = (F.col("index") + 1).alias("run")
    return results.select(
        run_number, "rate", "status", "iterations", "slope", "intercept", mse
    )


def run_minibatch(
    points: DataFrame,
    key: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
    pool_size: int = POOL_SIZE,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> DataFrame:
    """Run mini-batch descent, drawing each step's batch uniformly from a uniformly sampled pool.

    Returns one row like a traced ``run_full_batch``, with ``n_points`` set to the pool size.
    """
    if population is None:
        population = points.count()
    pool = sample_exact(points, pool_size, key, seed, population)
    pool_size = min(pool_size, population)
    if pool_size <= batch_size:
        return run_full_batch(pool, settings, traced=True)
    samples = sample_minibatches(
        pool, pool_size, batch_size, settings.max_iterations, seed
    )
    batch_moments = F.struct("batch", "mean_x", "mean_y", "var_x", "cov_xy")
    run = compute_moments(samples, ["batch"]).agg(
        F.sort_array(F.collect_list(batch_moments)).alias("batches"),
        F.lit(pool_size).cast("long").alias("n_points"),
    )
    result = _descend(
        run, lambda iteration: F.get("batches", iteration), settings, traced=True
    )
    return result.select(_get_result_columns(traced=True))


def sample_minibatches(
    pool: DataFrame,
    pool_size: int,
    batch_size: int,
    num_batches: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``x``, ``y`` and ``draw`` of the pool points in each zero-based ``batch``.

    Each batch indexes the pool cyclically from a random offset, with a random stride coprime to
    the pool size, so no point repeats within a batch. The pool's draws are already in random
    order, so each batch is a uniform sample and no sort is needed.
    """
    rng = random.Random(seed)
    strides = []
    while len(strides) < NUM_STRIDE_CANDIDATES:
        stride = rng.randint(1, pool_size)
        if math.gcd(stride, pool_size) == 1:
            strides.append(stride)

    def hash_to_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(num_buckets))

    batch_specs = pool.sparkSession.range(num_batches).select(
        F.col("id").alias("batch"),
        hash_to_bucket("start", pool_size).alias("start"),
        F.get(
            F.lit(strides), hash_to_bucket("stride", NUM_STRIDE_CANDIDATES).cast("int")
        ).alias("stride"),
    )
    sample_index = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(batch_size)))
    draw = (F.col("start") + F.col("turn") * F.col("stride")) % pool_size + 1
    batch_draws = batch_specs.withColumn("turn", sample_index).select(
        "batch", draw.alias("draw")
    )
    return lookup_join(batch_draws, pool.select("draw", "x", "y"), "draw", pool_size)


def run_adaptive(points: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run full-batch descent with an adaptive learning rate, returning a row per accepted step.

    The loss is ill-conditioned, so plain line search zigzags. Two step types alternate instead: a
    step scaled to the maximum curvature, which removes the error in that direction, and an exact
    line search along the remaining direction. Steps that would increase the error are rejected.
    """
    moments = build_moments_struct()
    half_trace = (moments.var_x + moments.mean_x * moments.mean_x + 1) / 2
    max_eigenvalue = half_trace + F.sqrt(F.abs(half_trace * half_trace - moments.var_x))

    def compute_line_search_rate(line: Line) -> Column:
        d_slope, d_intercept = mse_gradient(moments, line)
        mean_shift = moments.mean_x * d_slope + d_intercept
        curvature = moments.var_x * d_slope * d_slope + mean_shift * mean_shift
        return F.try_divide(
            d_slope * d_slope + d_intercept * d_intercept, 2 * curvature
        )

    def build_state(rate: Column, line: Line) -> Column:
        mse = mean_squared_error(moments, line)
        return F.struct(rate.alias("rate"), *line.columns(), mse.alias("mse"))

    def build_progress(states: Column, searching: Column, done: Column) -> Column:
        return F.struct(
            states.alias("states"), searching.alias("searching"), done.alias("done")
        )

    def run_iteration(run: Column) -> Column:
        last = F.element_at(run.states, -1)
        line = Line(last.slope, last.intercept)

        def evaluate_candidate(_: Column, candidate: Column) -> Column:
            min_improvement = F.when(
                run.searching, STALL_TOLERANCE * (last.mse + STALL_TOLERANCE)
            ).otherwise(0)
            accepted = F.coalesce(
                candidate.mse <= last.mse - min_improvement, F.lit(False)
            )
            states = F.when(accepted, F.array_append(run.states, candidate)).otherwise(
                run.states
            )
            return build_progress(states, ~run.searching, run.searching & ~accepted)

        rate = F.when(run.searching, compute_line_search_rate(line)).otherwise(
            0.5 / max_eigenvalue
        )
        candidates = F.transform(
            F.array(rate), lambda lr: build_state(lr, step(moments, line, lr))
        )
        return F.when(run.done, run).otherwise(
            F.aggregate(candidates, run, evaluate_candidate)
        )

    initial_states = F.array(build_state(F.lit(None).cast("double"), settings.start))
    run = _iterate(
        settings.max_iterations,
        build_progress(initial_states, F.lit(False), F.lit(False)),
        run_iteration,
    )
    return (
        compute_moments(points)
        .filter(F.col("n_points") > 0)
        .select(F.posexplode(run.states).alias("iteration", "state"))
        .select("iteration", "state.*")
    )


def run_online(
    batches: DataFrame, order_col: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply one gradient step per row of moments, sorted by ``order_col``, with no early stopping.

    Adds ``mse_before`` and the updated ``slope`` and ``intercept``. Each step depends on the
    previous one, so the rows (one per batch of points) are streamed through a single task.
    """
    output_columns = ("mse_before", "slope", "intercept")

    def apply_steps(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        line = settings.start
        for record_batch in record_batches:
            results = []
            for row in record_batch.select(MOMENT_NAMES).to_pylist():
                moments = SimpleNamespace(**row)
                mse = mean_squared_error(moments, line)
                line = step(moments, line, settings.rate)
                results.append((mse, *line))
            for name, values in zip(output_columns, zip(*results)):
                record_batch = record_batch.append_column(
                    name, pa.array(values, pa.float64())
                )
            yield record_batch

    schema = StructType(list(batches.schema))
    for name in output_columns:
        schema.add(name, "double")
    return (
        batches.repartition(1)
        .sortWithinPartitions(order_col)
        .mapInArrow(apply_steps, schema)
    )
