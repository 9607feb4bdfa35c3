"""Parsing and validating taxi trips, from raw lines or from the typed meter feed.

Rankings and regression have separate validation rules; a line may pass one set but not the other.
Operators on raw lines pass through every input column other than ``line``.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import is_finite, is_strictly_between
from tallyline.functions.times import (
    TIMESTAMP_LENGTH,
    hour_of_day,
    hour_of_text,
    to_minutes,
)
from tallyline.operators.records import (
    field,
    has_field_count,
    filter_parsable,
    parse_fields,
    split_fields,
)
from tallyline.sources.tables import TRIP_FIELDS

FIELD_POSITIONS = {name: position for position, name in enumerate(TRIP_FIELDS)}
RULE_SETS = ("rankings", "regression")
KEPT = "kept"

# A trip is included in the rankings only if all of these are non-zero numbers.
RANKING_MEASURES = ("trip_time_in_secs", "trip_distance", "surcharge", "total_amount")
# A trip is used for regression only if its distance (miles) and fare are in these open intervals.
POINT_MEASURES = ("trip_distance", "fare_amount")
DISTANCE_RANGE = (0, 100)
FARE_RANGE = (5, 100)

CLEAN_TRIP_COLUMNS = (
    "medallion",
    "hack_license",
    "pickup_hour",
    "trip_minutes",
    "trip_distance",
    "surcharge",
    "total_amount",
)


def trip_layout(names: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Map each of the given trip field names to its position and data type."""
    return {name: (FIELD_POSITIONS[name], TRIP_FIELDS[name]) for name in names}


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _xy_columns() -> list[Column]:
    return [F.col("trip_distance").alias("x"), F.col("fare_amount").alias("y")]


def filter_complete_records(lines: DataFrame) -> DataFrame:
    """Keep lines with exactly 17 fields and add the split values as ``fields``."""
    return split_fields(lines).filter(has_field_count(len(TRIP_FIELDS)))


def parse_trips(lines: DataFrame) -> DataFrame:
    """Parse each complete line into 17 typed columns; invalid values become null."""
    parsed = parse_fields(filter_complete_records(lines), trip_layout(TRIP_FIELDS))
    return parsed.select(*_passthrough_columns(lines), *TRIP_FIELDS)


def whole_second_trips(lines: DataFrame) -> DataFrame:
    """Parse vehicle, driver and duration from lines whose duration is formatted as an integer."""
    layout = trip_layout(["medallion", "hack_license"])
    layout["trip_time_in_secs"] = (FIELD_POSITIONS["trip_time_in_secs"], "bigint")
    return filter_parsable(filter_complete_records(lines), layout).select(
        *_passthrough_columns(lines), *layout
    )


def _ranking_verdict() -> Column:
    measures = [F.col(name) for name in RANKING_MEASURES]
    return (
        F.when(~has_field_count(len(TRIP_FIELDS)), "field_count")
        .when(
            F.length(field(FIELD_POSITIONS["dropoff_datetime"])) != TIMESTAMP_LENGTH,
            "dropoff_length",
        )
        .when(_any(measure.isNull() for measure in measures), "not_number")
        .when(_any(measure == 0 for measure in measures), "zero_value")
        .otherwise(KEPT)
    )


def _regression_verdict() -> Column:
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    return (
        F.when(~has_field_count(len(TRIP_FIELDS)), "field_count")
        .when(distance.isNull() | fare.isNull(), "not_number")
        .when(~is_strictly_between(distance, *DISTANCE_RANGE), "distance_range")
        .when(~is_strictly_between(fare, *FARE_RANGE), "fare_range")
        .otherwise(KEPT)
    )


def validate_by_rule_set(lines: DataFrame) -> DataFrame:
    """Return one row per line and ``rule_set``; ``verdict`` is the first failed rule, or 'kept'."""
    parsed = parse_fields(
        split_fields(lines), trip_layout(RANKING_MEASURES + POINT_MEASURES)
    )
    verdicts = F.map_from_arrays(
        F.lit(list(RULE_SETS)), F.array(_ranking_verdict(), _regression_verdict())
    )
    return parsed.select(
        *lines.columns, F.explode(verdicts).alias("rule_set", "verdict")
    )


def validate_trip_lines(lines: DataFrame) -> DataFrame:
    """Validate lines against the ranking rules, adding ``verdict`` and the clean trip columns."""
    layout = trip_layout(("medallion", "hack_license", *RANKING_MEASURES))
    derived_cols = {
        "pickup_hour": hour_of_text(field(FIELD_POSITIONS["pickup_datetime"])),
        "trip_minutes": to_minutes(F.col("trip_time_in_secs")),
        "verdict": _ranking_verdict(),
    }
    return (
        parse_fields(split_fields(lines), layout)
        .withColumns(derived_cols)
        .drop("fields")
    )


def clean_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines that pass the ranking rules. Negative values, such as refunds, are valid."""
    valid_trips = validate_trip_lines(lines).filter(F.col("verdict") == KEPT)
    return valid_trips.select(
        *_passthrough_columns(lines), *CLEAN_TRIP_COLUMNS, "trip_time_in_secs"
    )


def clean_trip_records(records: DataFrame) -> DataFrame:
    """Keep typed trips that pass the ranking rules, adding ``pickup_hour`` and ``trip_minutes``."""
    measure_checks = [
        is_finite(F.col(name)) & (F.col(name) != 0) for name in RANKING_MEASURES
    ]
    valid_trips = records.filter(
        reduce(operator.and_, measure_checks, F.col("dropoff_datetime").isNotNull())
    )
    return valid_trips.withColumns(
        {
            "pickup_hour": hour_of_day(F.col("pickup_datetime")),
            "trip_minutes": to_minutes(F.col("trip_time_in_secs")),
        }
    )


def points_from_records(records: DataFrame) -> DataFrame:
    """Keep typed trips whose distance and fare are in range, adding these as ``x`` and ``y``."""
    valid_trips = records.filter(
        is_strictly_between(F.col("trip_distance"), *DISTANCE_RANGE)
        & is_strictly_between(F.col("fare_amount"), *FARE_RANGE)
    )
    return valid_trips.select("*", *_xy_columns())


def points_from_lines(lines: DataFrame) -> DataFrame:
    """Parse distance ``x`` and fare ``y`` from raw lines where both are in range."""
    parsed = parse_fields(filter_complete_records(lines), trip_layout(POINT_MEASURES))
    return points_from_records(parsed).select(*_passthrough_columns(lines), "x", "y")


def points_in_fare_band(lines: DataFrame, low: float, high: float) -> DataFrame:
    """Parse non-zero distance ``x`` and fare ``y`` from raw lines where ``low < fare < high``."""
    parsed = parse_fields(filter_complete_records(lines), trip_layout(POINT_MEASURES))
    x, y = F.col("x"), F.col("y")
    points = parsed.select(*_passthrough_columns(lines), *_xy_columns())
    return points.filter((x != 0) & (y != 0) & is_strictly_between(y, low, high))
