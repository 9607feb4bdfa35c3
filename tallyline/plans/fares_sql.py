"""DuckDB reference SQL for the fare queries that do not use random sampling."""

from tallyline.plans.trips_sql import REGRESSION_POINTS_SQL

_POINTS = """(
    SELECT *, trip_distance AS x, fare_amount AS y FROM trip_records
    WHERE trip_distance > 0 AND trip_distance < 100 AND fare_amount > 5 AND fare_amount < 100)"""

_LINE = """
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept"""

_MEANS = """
    count(*) AS n_points, avg(x) AS ex, avg(y) AS ey,
    avg(x * x) AS exx, avg(x * y) AS exy, avg(y * y) AS eyy"""

_NEXT_SLOPE = "m + 2 * rate * (exy - m * exx - b * ex)"
_NEXT_INTERCEPT = "b + 2 * rate * (ey - m * ex - b)"
_ERROR = "eyy - 2 * m * exy - 2 * b * ey + m * m * exx + 2 * m * b * ex + b * b"


def _steps(runs_sql: str) -> str:
    """Build SQL for every gradient descent iteration of each run.

    ``runs_sql`` must return one row per run, with the means, rate, m and b.
    """
    return f"""(
    WITH RECURSIVE steps AS (
        SELECT *, 0 AS iterations, 1e0 AS step_size FROM ({runs_sql})
        UNION ALL
        SELECT * REPLACE (
            {_NEXT_SLOPE} AS m, {_NEXT_INTERCEPT} AS b, iterations + 1 AS iterations,
            abs({_NEXT_SLOPE} - m) AS step_size)
        FROM steps
        WHERE n_points > 0 AND greatest(abs(m), abs(b)) <= 1e12 AND step_size > 1e-6
          AND iterations < 10000)
    SELECT * FROM steps)"""


def _descent_results_sql(runs_sql: str) -> str:
    return f"""(
    SELECT *, CASE WHEN n_points = 0 THEN 'no_points'
                   WHEN greatest(abs(m), abs(b)) > 1e12 THEN 'diverged'
                   WHEN step_size <= 1e-6 THEN 'converged'
                   WHEN iterations = 10000 THEN 'max_iterations' END AS status,
           CASE WHEN status IN ('converged', 'max_iterations') THEN m END AS slope,
           CASE WHEN status IN ('converged', 'max_iterations') THEN b END AS intercept
    FROM {_steps(runs_sql)} WHERE status IS NOT NULL)"""


_DEFAULT_RUN = f"SELECT {_MEANS}, 1e-3 AS rate, 2e0 AS m, 2e0 AS b FROM {_POINTS}"

FITTED_LINE_SQL = f"SELECT count(*) AS n_points, {_LINE} FROM {_POINTS}"

SLOPE_SQL = f"SELECT slope FROM ({FITTED_LINE_SQL})"

INTERCEPT_SQL = f"SELECT intercept FROM ({FITTED_LINE_SQL})"

_PREDICTED = f"({SLOPE_SQL}) * x + ({INTERCEPT_SQL})"

REGRESSION_SUMS_SQL = f"""
SELECT count(*) AS n_points, sum(x) AS sum_x, sum(y) AS sum_y,
       sum(x * y) AS sum_xy, sum(x * x) AS sum_xx
FROM {_POINTS}"""

FIT_SUMMARY_SQL = f"""
SELECT count(*) AS n_points, sum(x) AS sum_x, sum(y) AS sum_y,
       sum(x * y) AS sum_xy, sum(x * x) AS sum_xx, {_LINE},
       avg(pow(y - ({_PREDICTED}), 2)) AS mse
FROM {_POINTS}"""

VEHICLE_LINES_SQL = f"""
SELECT medallion, count(*) AS n_points, {_LINE}
FROM {_POINTS} WHERE medallion IS NOT NULL GROUP BY medallion"""

FARE_RESIDUALS_SQL = f"""
SELECT *, y - predicted AS residual
FROM (SELECT *, {_PREDICTED} AS predicted FROM ({REGRESSION_POINTS_SQL}))"""

TOP_EXCESS_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(excess, 6) DESC, hack_license))::INT AS place, *
FROM (
    SELECT hack_license, count(*) AS n_points, sum(y - ({_PREDICTED})) AS excess
    FROM {_POINTS} WHERE hack_license IS NOT NULL GROUP BY hack_license)
WHERE excess IS NOT NULL QUALIFY place <= 10"""

FARE_BACKTEST_SQL = f"""
WITH dated AS (
        SELECT pickup_datetime::DATE AS pickup_date, x, y
        FROM {_POINTS} WHERE pickup_datetime IS NOT NULL),
    trained AS (
        SELECT days.pickup_date, count(x) AS n_train, {_LINE}
        FROM (SELECT DISTINCT pickup_date FROM dated) days
        LEFT JOIN dated ON dated.pickup_date < days.pickup_date GROUP BY days.pickup_date)
SELECT pickup_date, n_train, slope, intercept, count(*) AS n_test,
       sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse
FROM trained JOIN dated USING (pickup_date) GROUP BY ALL"""

DISTANCE_TIME_FIT_SQL = f"""
WITH timed AS (
        SELECT x, y, trip_time_in_secs / 60 AS t FROM {_POINTS}
        WHERE isfinite(trip_time_in_secs) AND trip_time_in_secs > 0),
    beyond_distance AS (
        SELECT *, y - regr_slope(y, x) OVER () * x - regr_intercept(y, x) OVER () AS y_left,
               t - regr_slope(t, x) OVER () * x - regr_intercept(t, x) OVER () AS t_left
        FROM timed),
    fit AS (
        SELECT count(*) AS n_points,
               CASE WHEN min(x) < max(x) AND min(t) < max(t)
                         AND var_pop(t_left) > 1e-12 * var_pop(t)
                    THEN regr_slope(y_left, t_left) END AS per_minute,
               regr_slope(y, x) - per_minute * regr_slope(t, x) AS per_mile,
               avg(y) - per_mile * avg(x) - per_minute * avg(t) AS intercept,
               var_pop(y_left) - per_minute * covar_pop(y_left, t_left) AS mse,
               CASE WHEN per_minute IS NOT NULL THEN var_pop(y_left) END AS distance_only_mse
        FROM beyond_distance)
SELECT n_points, per_mile, per_minute, intercept, mse, distance_only_mse FROM fit"""

MSE_GRADIENT_SQL = f"""
SELECT -2 * avg(x * (y - 2 * x - 2)) AS slope_gradient,
       -2 * avg(y - 2 * x - 2) AS intercept_gradient
FROM {_POINTS}"""

GRADIENT_STEP_SQL = f"""
SELECT (SELECT count(*) FROM {_POINTS}) AS n_points, *,
       2 - 1e-3 * slope_gradient AS new_slope, 2 - 1e-3 * intercept_gradient AS new_intercept,
       abs(new_slope - 2) AS step_size
FROM ({MSE_GRADIENT_SQL})"""

FULL_BATCH_DESCENT_SQL = f"""
SELECT n_points, slope, intercept, iterations, status FROM {_descent_results_sql(_DEFAULT_RUN)}"""

DESCENT_TRACE_SQL = f"""
SELECT iterations AS iteration, b AS intercept, m AS slope, step_size
FROM {_steps(_DEFAULT_RUN)} WHERE iterations > 0 AND iterations % 10 = 0"""

_WARM_RUN = f"""
    WITH saved AS MATERIALIZED ({FULL_BATCH_DESCENT_SQL})
    SELECT *, start_slope AS m, start_intercept AS b
    FROM (
        SELECT {_MEANS}, 1e-3 AS rate,
               (SELECT coalesce(slope, 2) FROM saved) AS start_slope,
               (SELECT coalesce(intercept, 2) FROM saved) AS start_intercept
        FROM (SELECT x, y FROM {_POINTS} UNION ALL SELECT x, y FROM ({REGRESSION_POINTS_SQL})))"""

WARM_START_SQL = f"""
SELECT n_points, start_slope, start_intercept, slope, intercept, iterations, status
FROM {_descent_results_sql(_WARM_RUN)} WHERE n_points > 0"""

_SWEEP_RUNS = f"""
    SELECT * REPLACE (unnest([1e-5, 1e-4, 1e-3, 1e-2, 1e-1]) AS rate),
           unnest([1, 2, 3, 4, 5]) AS run
    FROM ({_DEFAULT_RUN}) WHERE n_points > 0"""

RATE_SWEEP_SQL = f"""
SELECT run, rate, status, iterations, slope, intercept,
       CASE WHEN status <> 'diverged' THEN {_ERROR} END AS mse
FROM {_descent_results_sql(_SWEEP_RUNS)}"""

_HOURLY_RUNS = f"""
    SELECT strftime(pickup_datetime, '%H') AS pickup_hour, {_MEANS},
           1e-3 AS rate, 2e0 AS m, 2e0 AS b
    FROM {_POINTS} WHERE pickup_datetime IS NOT NULL GROUP BY pickup_hour"""

HOURLY_DESCENT_SQL = f"""
SELECT pickup_hour, n_points, slope, intercept, iterations, status FROM {_descent_results_sql(_HOURLY_RUNS)}"""

ONLINE_DESCENT_SQL = f"""
WITH RECURSIVE
    deliveries AS MATERIALIZED (
        SELECT received_at, row_number() OVER (ORDER BY received_at) AS turn, {_MEANS}, 1e-3 AS rate
        FROM ({REGRESSION_POINTS_SQL}) JOIN trip_lines USING (line_id) GROUP BY received_at),
    steps AS (
        SELECT 0::BIGINT AS turn, NULL::DOUBLE AS mse_before, 2e0 AS m, 2e0 AS b
        UNION ALL
        SELECT deliveries.turn, {_ERROR}, {_NEXT_SLOPE}, {_NEXT_INTERCEPT}
        FROM steps JOIN deliveries ON deliveries.turn = steps.turn + 1)
SELECT received_at, n_points, mse_before, m AS slope, b AS intercept
FROM steps JOIN deliveries USING (turn)"""
