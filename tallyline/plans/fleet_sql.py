"""DuckDB reference SQL for the vehicle, driver and hourly queries."""

CLEAN_RECORDS = """(
    SELECT *, strftime(pickup_datetime, '%H') AS pickup_hour,
           date_trunc('hour', pickup_datetime) AS hour_start
    FROM trip_records
    WHERE dropoff_datetime IS NOT NULL
      AND isfinite(trip_time_in_secs) AND trip_time_in_secs <> 0
      AND isfinite(trip_distance) AND trip_distance <> 0
      AND isfinite(surcharge) AND surcharge <> 0
      AND isfinite(total_amount) AND total_amount <> 0)"""


def _total_sql(column: str) -> str:
    return f"CASE WHEN abs(sum({column})) <= 1e-9 THEN 0 ELSE sum({column}) END"


def _known(keys: str) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))


def driver_rates_sql(trips: str, keys: str = "hack_license") -> str:
    """Build SQL for earnings per minute over cleaned trips, grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) AS trips, {_total_sql("total_amount")} AS earned,
           {_total_sql("trip_time_in_secs")} / 60 AS minutes, earned / nullif(minutes, 0) AS rate
    FROM {trips} WHERE {_known(keys)} GROUP BY {keys}"""


def hour_rates_sql(trips: str, keys: str = "pickup_hour") -> str:
    """Build SQL for surcharge per mile over cleaned trips, grouped by ``keys``."""
    return f"""
    SELECT *, surcharge / nullif(miles, 0) AS rate
    FROM (
        SELECT {keys}, count(*) AS trips, {_total_sql("surcharge")} AS surcharge,
               {_total_sql("trip_distance")} AS miles
        FROM {trips} WHERE {_known(keys)} GROUP BY {keys})"""


def rankings_sql(trips: str) -> str:
    """Build SQL for the top-ten vehicle, driver and hour rankings over cleaned trips."""
    return f"""
    WITH clean AS {trips}
    SELECT ranking,
           (row_number() OVER (
               PARTITION BY ranking ORDER BY round(measure, 9) DESC NULLS LAST, entity
           ))::INT AS place,
           entity, measure
    FROM (
        SELECT 'vehicle_drivers' AS ranking, medallion AS entity,
               count(DISTINCT hack_license)::DOUBLE AS measure
        FROM clean WHERE medallion IS NOT NULL GROUP BY medallion
        UNION ALL SELECT 'driver_rate', hack_license, rate FROM ({driver_rates_sql("clean")})
        UNION ALL SELECT 'hour_surcharge', pickup_hour, rate FROM ({hour_rates_sql("clean")}))
    QUALIFY place <= 10"""


VEHICLE_DRIVER_PAIRS_SQL = f"""
SELECT medallion, hack_license, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM {CLEAN_RECORDS} WHERE {_known("medallion, hack_license")} GROUP BY ALL"""

DRIVERS_PER_VEHICLE_SQL = f"""
SELECT medallion, count(DISTINCT hack_license) AS drivers, count(*) AS trips
FROM {CLEAN_RECORDS} WHERE medallion IS NOT NULL GROUP BY ALL"""

DRIVER_EARNING_RATES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(rate, 9) DESC NULLS LAST, hack_license) AS place
FROM ({driver_rates_sql(CLEAN_RECORDS)})"""

HOURLY_SURCHARGE_RATES_SQL = hour_rates_sql(CLEAN_RECORDS)

CLOCK_HOUR_SURCHARGE_SQL = hour_rates_sql(CLEAN_RECORDS, "hour_start")

TOP_DRIVERS_PER_HOUR_SQL = f"""
SELECT pickup_hour,
       (row_number() OVER (
           PARTITION BY pickup_hour ORDER BY round(rate, 9) DESC NULLS LAST, hack_license
       ))::INT AS place,
       hack_license, rate
FROM ({driver_rates_sql(CLEAN_RECORDS, "pickup_hour, hack_license")})
QUALIFY place <= 10"""

BEST_HOUR_PER_DRIVER_SQL = f"""
SELECT hack_license, pickup_hour, rate, trips
FROM ({hour_rates_sql(CLEAN_RECORDS, "hack_license, pickup_hour")})
QUALIFY row_number() OVER (
    PARTITION BY hack_license ORDER BY round(rate, 9) DESC NULLS LAST, pickup_hour) = 1"""

DAILY_TOP_VEHICLES_SQL = f"""
SELECT pickup_date,
       (row_number() OVER (
           PARTITION BY pickup_date ORDER BY drivers DESC, medallion))::INT AS place,
       medallion, drivers
FROM (
    SELECT pickup_datetime::DATE AS pickup_date, medallion, count(DISTINCT hack_license) AS drivers
    FROM {CLEAN_RECORDS} WHERE {_known("medallion, hack_license, pickup_datetime")} GROUP BY ALL)
QUALIFY place <= 10"""

RECORD_RANKINGS_SQL = rankings_sql(CLEAN_RECORDS)

DRIVER_SHIFTS_SQL = """
WITH marked AS (
    SELECT *, pickup_datetime > INTERVAL 4 HOUR + max(dropoff_datetime) OVER (
        PARTITION BY hack_license ORDER BY pickup_datetime
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rested
    FROM trip_records
    WHERE hack_license IS NOT NULL AND isfinite(total_amount)
        AND dropoff_datetime > pickup_datetime),
numbered AS (
    SELECT *, count(*) FILTER (rested) OVER (
        PARTITION BY hack_license ORDER BY pickup_datetime) AS shift
    FROM marked)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end,
       count(*) AS trips, count(DISTINCT medallion) AS vehicles,
       if(abs(sum(total_amount)) <= 1e-9, 0, sum(total_amount)) AS earned,
       earned * 6e7 / (epoch_us(shift_end) - epoch_us(shift_start)) AS rate
FROM numbered GROUP BY hack_license, shift"""

LICENCE_CONFLICTS_SQL = """
WITH trips AS (
    SELECT DISTINCT trip_id, hack_license, medallion, pickup_datetime, dropoff_datetime
    FROM trip_records WHERE dropoff_datetime > pickup_datetime)
SELECT a.*, count(*) AS conflicts
FROM trips a JOIN trips b ON a.hack_license = b.hack_license AND a.medallion <> b.medallion
    AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
GROUP BY ALL"""
