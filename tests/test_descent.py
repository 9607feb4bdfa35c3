"""Test that gradient descent on aggregated moments matches gradient descent on the raw points."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from tallyline.functions.fitting import Line
from tallyline.jobs.fare_regression import resume_descent, save_descent
from tallyline.operators import descent
from tallyline.operators.sampling import sample_exact
from tallyline.plans import fares
from tallyline.sources.models import load_line
from tests import brute_force
from tests.compare import assert_rows

XY_SCHEMA = "x double, y double"
POINTS = np.array([(2.0, 8.0), (1.0, 6.0), (4.0, 13.0), (3.0, 11.0)])


@pytest.fixture(scope="module")
def points(table):
    return table(POINTS, XY_SCHEMA)


def test_gradient_step_matches_hand_computed_values(points):
    assert_rows(
        descent.gradient_step(points), [(4, -13.5, -5.0, 2.0135, 2.005, 0.0135)]
    )


@pytest.mark.parametrize("traced", [False, True])
def test_full_batch_stops_at_max_iterations(points, traced):
    run = descent.run_full_batch(
        points, descent.Settings(max_iterations=27), traced=traced
    ).first()
    assert_rows(
        [run[:5]],
        [(4, *brute_force.run_gradient_descent(POINTS, 27), 27, "max_iterations")],
    )
    if traced:
        expected = [
            (iteration, *brute_force.run_gradient_descent(POINTS, iteration))
            for iteration in (10, 20)
        ]
        assert_rows([state[:3] for state in run.trace], expected)


def test_diverged_run_has_null_coefficients_and_resumes_from_initial_values(
    points, tmp_path
):
    run_df = save_descent(
        descent.run_full_batch(points, descent.Settings(rate=1.0)), f"{tmp_path}/first"
    )
    assert_rows(
        run_df.select("slope", "intercept", "status"), [(None, None, "diverged")]
    )
    resumed = resume_descent(points, f"{tmp_path}/first", f"{tmp_path}/second").first()
    assert (resumed.start_slope, resumed.start_intercept) == (2, 2)


def test_resume_continues_from_saved_model(spark, points, tmp_path):
    first_path = f"{tmp_path}/first"
    second_path = f"{tmp_path}/second"
    settings = descent.Settings(max_iterations=15)
    save_descent(descent.run_full_batch(points, settings), first_path)
    resume_descent(points, first_path, second_path, settings)
    assert load_line(spark, second_path) == pytest.approx(
        brute_force.run_gradient_descent(POINTS, 30)
    )
    with pytest.raises(FileExistsError):
        resume_descent(points, first_path, first_path, settings)
    assert load_line(spark, first_path) == pytest.approx(
        brute_force.run_gradient_descent(POINTS, 15)
    )


def test_minibatch_uses_batches_sampled_uniformly_from_pool(table):
    x, noise = np.random.default_rng(5).random((2, 900)) * 10
    points_df = table(
        list(zip(range(900), x, 3 * x + noise)), f"id bigint, {XY_SCHEMA}"
    )
    settings = descent.Settings(max_iterations=400, precision=0)
    run = descent.run_minibatch(
        points_df, ["id"], settings, pool_size=360, batch_size=90
    ).first()

    batches_pdf = descent.sample_minibatches(
        sample_exact(points_df, 360, ["id"]), 360, 90, 400
    ).toPandas()
    coefs = np.array([2.0, 2.0])
    for _, batch in batches_pdf.groupby("batch"):
        assert len(batch) == batch.draw.nunique() == 90
        coefs = brute_force.step(batch[["x", "y"]].to_numpy(), coefs)
    assert_rows([run[:5]], [(360, *coefs, 400, "max_iterations")])
    assert np.bincount(batches_pdf.draw)[1:].var() == pytest.approx(
        400 * 0.25 * 0.75, rel=0.5
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "sample_dir", "awkward_dir"])
def test_minibatch_approximates_full_batch_descent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = np.array(brute_force.read_points(data_dir))[:, 1:]
    [run] = fares.minibatch_descent(spark, data_dir).collect()
    assert run.n_points == min(len(points), 100_000)
    expected = brute_force.run_gradient_descent(points, run.iterations)
    assert (run.slope, run.intercept) == pytest.approx(expected, rel=0.1)


def test_descent_handles_empty_input(spark, empty_dir):
    assert_rows(
        fares.minibatch_descent(spark, empty_dir), [(0, None, None, 0, "no_points")]
    )
    assert fares.adaptive_descent(spark, empty_dir).isEmpty()


def assert_converges_to_minimum(rows: list, points: np.ndarray) -> None:
    rows = sorted(rows)
    assert [row.iteration for row in rows] == list(range(len(rows)))
    assert rows[0][:4] == (0, None, 2, 2)
    for prev, curr in pairwise(rows):
        coefs = brute_force.step(
            points, np.array([prev.slope, prev.intercept]), curr.rate
        )
        assert (curr.slope, curr.intercept) == pytest.approx(coefs, rel=1e-6, abs=1e-6)
        assert curr.mse == pytest.approx(
            brute_force.mean_squared_error(points, curr[2:4]), abs=1e-9
        )
        assert curr.rate > 0 and curr.mse <= prev.mse
    design_matrix = np.column_stack([points[:, 0], np.ones(len(points))])
    min_mse = brute_force.mean_squared_error(
        points, np.linalg.lstsq(design_matrix, points[:, 1])[0]
    )
    assert rows[-1].mse <= min_mse * 1.000001 + 1e-9


def test_adaptive_descent_converges_on_trip_data(spark, sample_dir):
    points = np.array(brute_force.read_points(sample_dir))[:, 1:]
    assert_converges_to_minimum(
        fares.adaptive_descent(spark, sample_dir).collect(), points
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(3, 50)], id="one point"),
        pytest.param([(7, 10), (7, 30)], id="one distance"),
        pytest.param([(2, 6), (4, 10)], id="starts at the minimum"),
        pytest.param([(97, 20), (98, 90), (99, 40)], id="narrow valley"),
        pytest.param([(0.01, 6), (0.02, 9), (0.03, 7)], id="short trips"),
    ],
)
def test_adaptive_descent_converges_on_edge_cases(table, rows):
    steps = descent.run_adaptive(table(rows, XY_SCHEMA)).collect()
    assert_converges_to_minimum(steps, np.array(rows, float))


def test_gradient_is_zero_at_ols_solution(points):
    step_df = descent.gradient_step(
        points, replace(descent.DEFAULT_SETTINGS, start=Line(2.4, 3.5))
    )
    assert_rows(step_df, [(4, 0.0, 0.0, 2.4, 3.5, 0.0)])
