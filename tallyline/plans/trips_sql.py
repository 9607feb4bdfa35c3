"""DuckDB reference SQL for the raw trip line queries. DuckDB lists are 1-indexed."""

from tallyline.plans.fleet_sql import (
    CLEAN_RECORDS,
    driver_rates_sql,
    hour_rates_sql,
    rankings_sql,
)
from tallyline.sources.tables import TRIP_FIELDS

_SPACE = r"[ \t\n\v\f\r]*"


def _parse_number_sql(text: str) -> str:
    pattern = rf"{_SPACE}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}"
    value = f"TRY_CAST({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def _parse_integer_sql(text: str) -> str:
    pattern = f"{_SPACE}[+-]?[0-9]+{_SPACE}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS BIGINT) END"


def _parse_timestamp_sql(text: str) -> str:
    value = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN {value}::VARCHAR = {text} AND length({text}) = 19 THEN {value} END"
    )


_SQL_PARSERS = {
    "string": str,
    "double": _parse_number_sql,
    "timestamp_ntz": _parse_timestamp_sql,
}
_TYPED_FIELDS = ", ".join(
    f"{_SQL_PARSERS[dtype](f'f[{position}]')} AS {name}"
    for position, (name, dtype) in enumerate(TRIP_FIELDS.items(), start=1)
)

_SPLIT = "(SELECT *, string_split(line, ',') AS f FROM trip_lines)"
_PARSED = f"""(
    SELECT *, {_TYPED_FIELDS}, reverse(substr(reverse(f[3]), 7, 2)) AS pickup_hour FROM {_SPLIT})"""
_COMPLETE = f"(SELECT * FROM {_PARSED} WHERE len(f) = 17)"
_CLEAN = f"""(
    SELECT *, trip_time_in_secs / 60 AS trip_minutes FROM {_COMPLETE}
    WHERE length(f[4]) = 19
      AND trip_time_in_secs <> 0 AND trip_distance <> 0 AND surcharge <> 0 AND total_amount <> 0)"""
_CLEAN_COLUMNS = "medallion, hack_license, pickup_hour, trip_minutes, trip_distance, surcharge, total_amount"

LINE_FIELDS_SQL = f"SELECT line_id, f AS fields FROM {_SPLIT}"

COMPLETE_LINES_SQL = f"SELECT line_id, line FROM {_COMPLETE}"

NUMERIC_LINES_SQL = f"""
SELECT line_id, trip_time_in_secs, trip_distance, surcharge, total_amount FROM {_COMPLETE}
WHERE trip_time_in_secs IS NOT NULL AND trip_distance IS NOT NULL
  AND surcharge IS NOT NULL AND total_amount IS NOT NULL"""

EARNING_FIELDS_SQL = f"""
SELECT line_id, hack_license, total_amount, trip_time_in_secs FROM {_COMPLETE}"""

PICKUP_HOURS_SQL = f"SELECT line_id, pickup_hour FROM {_COMPLETE}"

TRIP_MINUTES_SQL = (
    f"SELECT line_id, trip_time_in_secs / 60 AS trip_minutes FROM {_COMPLETE}"
)

TYPED_TRIPS_SQL = f"SELECT line_id, {', '.join(TRIP_FIELDS)} FROM {_COMPLETE}"

CLEAN_TRIPS_SQL = f"SELECT line_id, {_CLEAN_COLUMNS} FROM {_CLEAN}"

INGESTED_TRIPS_SQL = f"SELECT line_id, file_name, {_CLEAN_COLUMNS} FROM {_CLEAN}"

REJECT_REPORT_SQL = f"""
SELECT file_name, rule_set, verdict, count(*) AS n_lines
FROM (
    SELECT file_name, 'rankings' AS rule_set,
           CASE WHEN len(f) <> 17 THEN 'field_count'
                WHEN length(f[4]) <> 19 THEN 'dropoff_length'
                WHEN trip_time_in_secs IS NULL OR trip_distance IS NULL
                     OR surcharge IS NULL OR total_amount IS NULL THEN 'not_number'
                WHEN 0 IN (trip_time_in_secs, trip_distance, surcharge, total_amount)
                     THEN 'zero_value'
                ELSE 'kept' END AS verdict
    FROM {_PARSED}
    UNION ALL
    SELECT file_name, 'regression',
           CASE WHEN len(f) <> 17 THEN 'field_count'
                WHEN trip_distance IS NULL OR fare_amount IS NULL THEN 'not_number'
                WHEN trip_distance <= 0 OR trip_distance >= 100 THEN 'distance_range'
                WHEN fare_amount <= 5 OR fare_amount >= 100 THEN 'fare_range'
                ELSE 'kept' END
    FROM {_PARSED})
GROUP BY ALL"""

FIELD_PROFILE_SQL = f"""
SELECT field_index::INT AS field_index, count(*) AS n_values,
       count(*) FILTER (value = '') AS n_empty,
       count({_parse_number_sql("value")}) AS n_numbers, count({_parse_integer_sql("value")}) AS n_integers,
       count(*) FILTER ({_parse_number_sql("value")} = 0) AS n_zero,
       min({_parse_number_sql("value")}) AS min_number, max({_parse_number_sql("value")}) AS max_number,
       max(length(value))::INT AS max_length
FROM (SELECT unnest(range(17)) AS field_index, unnest(f) AS value FROM {_SPLIT} WHERE len(f) = 17)
GROUP BY ALL"""

WHOLE_SECOND_TRIPS_SQL = f"""
SELECT line_id, medallion, hack_license, {_parse_integer_sql("f[5]")} AS trip_time_in_secs
FROM {_COMPLETE} WHERE {_parse_integer_sql("f[5]")} IS NOT NULL"""

FARE_BAND_POINTS_SQL = f"""
SELECT line_id, trip_distance AS x, fare_amount AS y FROM {_COMPLETE}
WHERE trip_distance <> 0 AND fare_amount > 5 AND fare_amount < 100"""

THREE_FARE_BANDS_SQL = f"""
SELECT run, trip_distance AS x, fare_amount AS y
FROM {_COMPLETE}, (VALUES (1, 5, 100), (2, -50, 7.5), (3, 40, 1000)) bands(run, low, high)
WHERE trip_distance <> 0 AND fare_amount <> 0 AND fare_amount > low AND fare_amount < high"""

REGRESSION_POINTS_SQL = (
    f"SELECT * FROM ({FARE_BAND_POINTS_SQL}) WHERE x > 0 AND x < 100"
)

TRIP_RANKINGS_SQL = rankings_sql(_CLEAN)

TOP_VEHICLES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(DISTINCT hack_license) DESC, medallion))::INT AS place,
       medallion, count(DISTINCT hack_license) AS drivers
FROM {_CLEAN} GROUP BY medallion QUALIFY place <= 10"""

SAVED_TOP_VEHICLES_SQL = f"""
SELECT '(' || medallion || ',' || drivers || ')' AS line FROM ({TOP_VEHICLES_SQL})"""

TOP_DRIVERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(rate, 9) DESC NULLS LAST, hack_license))::INT AS place,
       hack_license, rate
FROM ({driver_rates_sql(_CLEAN)}) QUALIFY place <= 10"""

TOP_HOURS_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(rate, 9) DESC NULLS LAST, pickup_hour))::INT AS place,
       pickup_hour, rate
FROM ({hour_rates_sql(_CLEAN)}) QUALIFY place <= 10"""

_ALL_TRIPS = f"""(
    SELECT hack_license, total_amount, trip_time_in_secs FROM {CLEAN_RECORDS}
    UNION ALL
    SELECT hack_license, total_amount, trip_time_in_secs FROM {_CLEAN})"""

MERGED_DRIVER_TOTALS_SQL = driver_rates_sql(_ALL_TRIPS)
