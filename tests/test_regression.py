"""Tests for closed-form and sampled linear regression."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from tallyline.operators import regression
from tallyline.plans import fares
from tallyline.plans.trips_sql import REGRESSION_POINTS_SQL
from tests import brute_force
from tests.compare import assert_rows, connect

XY_SCHEMA = "x double, y double"


def test_fit_summary_matches_hand_computed_values(table):
    summary = regression.fit_summary(
        table([(2, 8), (1, 6), (4, 13), (3, 11)], XY_SCHEMA)
    )
    assert_rows(summary, [(4, 10.0, 38.0, 107.0, 30.0, 2.4, 3.5, 0.05)])


def test_fit_line_is_undefined_for_constant_x(table):
    points = table([(0.1, y) for y in range(999)], XY_SCHEMA).repartition(7)
    assert regression.fit_line(points) == (None, None)


def test_fit_is_numerically_stable_for_low_variance_points(table):
    rows = [(99 + n * 1e-6, 50 + n * 3e-6, date(2024, 1, 1 + n)) for n in range(4)]
    points = table(rows, f"{XY_SCHEMA}, day date")
    assert regression.fit_line(points).slope == pytest.approx(3, rel=1e-6)
    slopes = [
        row.slope for row in regression.backtest(points, "day").orderBy("day").collect()
    ]
    assert slopes == [
        None,
        None,
        pytest.approx(3, rel=1e-6),
        pytest.approx(3, rel=1e-6),
    ]


def test_fit_plane_matches_numpy(table):
    x, t, noise = np.random.default_rng(3).random((3, 200))
    y = 2 * x + 0.5 * t + 3 + noise
    coefficients, [sse], *_ = np.linalg.lstsq(np.column_stack([x, t, np.ones(200)]), y)
    plane = regression.fit_plane(table(list(zip(x, y, t)), f"{XY_SCHEMA}, t double"))
    assert_rows(plane.drop("line_mse"), [(200, *coefficients, sse / 200)])


@pytest.mark.parametrize("duration", [lambda x: 0.7, lambda x: 3.3 * x + 0.1])
def test_fit_plane_is_undefined_for_constant_or_collinear_duration(table, duration):
    rows = [(x / 7, x % 5, duration(x / 7)) for x in range(100)]
    plane = regression.fit_plane(table(rows, f"{XY_SCHEMA}, t double"))
    assert_rows(plane, [(100, None, None, None, None, None)])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sampled_ols_matches_numpy_on_each_sample(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = brute_force.read_points(data_dir)
    points_by_trip_id = {trip_id: (x, y) for trip_id, x, y in points}
    runs = sorted(fares.sampled_ols(spark, data_dir).collect())
    assert [row.run for row in runs] == [1, 2, 3, 4, 5]
    assert len({tuple(row.trip_ids) for row in runs}) == (
        5 if len(points) > 2000 else 1
    )
    for row in runs:
        assert row.n_points == len(row.trip_ids) == min(1000, len(points))
        assert row.trip_ids == sorted(row.trip_ids)
        assert Counter(row.trip_ids) <= Counter(trip_id for trip_id, _, _ in points)
        x, y = zip(*(points_by_trip_id[trip_id] for trip_id in row.trip_ids))
        assert (row.slope, row.intercept) == pytest.approx(np.polyfit(x, y, 1))


def test_slope_quartiles_match_monte_carlo_reference(spark, sample_dir):
    points = np.array(brute_force.read_points(sample_dir))[:, 1:]
    rng = np.random.default_rng(4)
    rows = sorted(fares.sample_size_study(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [(100, 100), (1000, 1000), (10_000, 10_000)]
    for row in rows:
        samples = (rng.choice(points, row.n_points, replace=False) for _ in range(1000))
        slopes = np.array([np.polyfit(*sample.T, 1)[0] for sample in samples])
        quantile_levels = [np.mean(slopes < quartile) for quartile in row[3:]]
        assert quantile_levels == pytest.approx([0.25, 0.5, 0.75], abs=0.12)
        assert row.full_slope == pytest.approx(np.polyfit(*points.T, 1)[0])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_estimators_are_evaluated_on_full_dataset(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = np.array(connect(data_dir).execute(REGRESSION_POINTS_SQL).fetchall())[
        :, 1:
    ]
    min_mse = brute_force.mean_squared_error(points, np.polyfit(*points.T, 1))
    rows = fares.fare_estimator_errors(spark, data_dir).collect()
    assert len(rows) == 7
    for row in rows:
        mse = brute_force.mean_squared_error(points, (row.slope, row.intercept))
        assert (row.mse, row.excess_mse) == pytest.approx(
            (mse, mse - min_mse), abs=1e-9
        )


def test_sampling_queries_handle_empty_input(spark, empty_dir):
    assert fares.sample_points(spark, empty_dir).isEmpty()
    assert_rows(
        fares.sampled_ols(spark, empty_dir),
        [(n, 0, None, None, []) for n in range(1, 6)],
    )
    expected = [(size, 0, None, None, None, None) for size in regression.STUDY_SIZES]
    assert_rows(fares.sample_size_study(spark, empty_dir), expected)
