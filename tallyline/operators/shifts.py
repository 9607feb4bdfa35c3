"""Driver shift sessionization and detection of overlapping trips under one licence.

Neither operator sorts a driver's trips in a single task or compares them pairwise, so both
tolerate arbitrary skew from a placeholder licence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import is_finite, snap_to_zero
from tallyline.functions.times import MICROS_PER_SECOND, epoch_micros, to_minutes
from tallyline.operators.ranking import with_running_totals
from tallyline.operators.relational import estimate_task_count
from tallyline.sources.workspace import materialize

MAX_BREAK_SECONDS = 4 * 3600

_TRIP_COLUMNS = (
    "trip_id",
    "hack_license",
    "medallion",
    "pickup_datetime",
    "dropoff_datetime",
)


def _filter_timed_trips(records: DataFrame) -> DataFrame:
    return records.filter(
        "hack_license IS NOT NULL AND dropoff_datetime > pickup_datetime"
    )


def sessionize_driver_shifts(
    records: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Group each driver's trips into shifts with ``trips``, ``vehicles``, ``earned`` and ``rate``.

    A shift ends when the gap since the latest drop-off exceeds ``max_break_seconds``. The rate is
    earnings per minute over the whole shift, including idle time. Trips must have a licence, a
    finite total and a drop-off after their pickup. Rows are not deduplicated.
    """
    # Pickups in the same gap-length time bucket always belong to the same shift. Buckets are
    # therefore aggregated before the shuffle, leaving a few rows per day in each driver's window.
    gap_micros = max_break_seconds * MICROS_PER_SECOND
    pickup_micros = epoch_micros(F.col("pickup_datetime"))
    trips = _filter_timed_trips(records).filter(is_finite(F.col("total_amount")))
    vehicle_buckets = trips.groupBy(
        "hack_license",
        (pickup_micros - F.pmod(pickup_micros, F.lit(gap_micros))).alias("period"),
        "medallion",
    ).agg(
        *_shift_aggregates(
            "pickup_datetime", "dropoff_datetime", F.lit(1), "total_amount"
        )
    )
    vehicle_buckets = materialize(vehicle_buckets, "stints")
    merge_aggs = _shift_aggregates("shift_start", "shift_end", "trips", "earned")
    driver_buckets = vehicle_buckets.groupBy("hack_license", "period").agg(
        *merge_aggs[:2]
    )

    driver_window = Window.partitionBy("hack_license").orderBy("period")
    last_dropoff = F.max("shift_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_shift = (
        epoch_micros(F.col("shift_start")) - epoch_micros(last_dropoff) > gap_micros
    )
    shift_ids = driver_buckets.withColumn("rested", is_new_shift).select(
        "hack_license",
        "period",
        F.count_if("rested").over(driver_window).alias("shift"),
    )
    shifts = (
        vehicle_buckets.join(shift_ids, ["hack_license", "period"])
        .groupBy("hack_license", "shift")
        .agg(*merge_aggs, F.count_distinct("medallion").alias("vehicles"))
    )
    earned = snap_to_zero(F.col("earned"))
    duration_micros = epoch_micros(F.col("shift_end")) - epoch_micros(
        F.col("shift_start")
    )
    return shifts.select(
        "hack_license",
        "shift_start",
        "shift_end",
        "trips",
        "vehicles",
        earned.alias("earned"),
        (earned / to_minutes(duration_micros / MICROS_PER_SECOND)).alias("rate"),
    )


def _shift_aggregates(
    start_col: str, end_col: str, trip_count: Column | str, earned_col: str
) -> list[Column]:
    return [
        F.min(start_col).alias("shift_start"),
        F.max(end_col).alias("shift_end"),
        F.sum(trip_count).alias("trips"),
        F.sum(earned_col).alias("earned"),
    ]


def find_licence_conflicts(records: DataFrame) -> DataFrame:
    """Find trips that overlap trips in another vehicle under the same licence, with their counts.

    Trips are deduplicated, and trips that only share an endpoint do not conflict. A trip's overlap
    count is the number of trips started before its end minus the number ended by its start.
    ``conflicts`` is the count for its licence minus the count for its licence and vehicle.
    """
    valid_trips = _filter_timed_trips(records).filter("medallion IS NOT NULL")
    # Each trip produces four events: a start and an end for both its licence and its vehicle.
    num_partitions = estimate_task_count(records.sparkSession, 4 * valid_trips.count())
    trips = (
        valid_trips.select(*_TRIP_COLUMNS)
        .repartition(num_partitions, *_TRIP_COLUMNS)
        .distinct()
    )
    trips = materialize(
        trips.withColumn("trip", F.monotonically_increasing_id()), "trips"
    )
    unpivot_expr = (
        "stack(2, pickup_datetime, 1, dropoff_datetime, 0) AS (moment, starts)"
    )
    vehicle = F.explode(F.array(F.lit(None), "medallion")).alias("vehicle")
    events = trips.select("*", vehicle).selectExpr(
        "trip", "hack_license", "vehicle", unpivot_expr
    )
    # Starts and ends cancel out in every preceding group, so global running totals are sufficient.
    start_flag = F.col("starts")
    sort_keys = ["hack_license", "vehicle", "moment", "starts", "trip"]
    running_counts, _ = with_running_totals(
        events, sort_keys, num_partitions, started=start_flag, ended=1 - start_flag
    )
    overlap_delta = F.when(start_flag == 1, -F.col("ended")).otherwise(F.col("started"))
    conflict_delta = F.when(F.col("vehicle").isNull(), overlap_delta).otherwise(
        -overlap_delta
    )
    deltas = running_counts.select("trip", conflict_delta.alias("share")).repartition(
        num_partitions, "trip"
    )
    conflicts = (
        deltas.groupBy("trip")
        .agg(F.sum("share").alias("conflicts"))
        .filter("conflicts > 0")
    )
    conflicting_trips = trips.repartition(num_partitions, "trip").join(
        conflicts, "trip"
    )
    return conflicting_trips.select(*_TRIP_COLUMNS, "conflicts")
