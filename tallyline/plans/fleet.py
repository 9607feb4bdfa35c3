"""Queries for vehicle, driver and hourly metrics over the typed ``trip_records`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs import trip_tables
from tallyline.operators import fleet, shifts, sketches
from tallyline.operators.trips import RANKING_MEASURES, clean_trip_records
from tallyline.sources.store import TableStore
from tallyline.sources.tables import load_table
from tallyline.sources.workspace import scratch_path
from tallyline.streaming.runner import replay
from tallyline.streaming.trips import start_hourly_surcharge, start_trip_rankings

_CLEANING_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    *RANKING_MEASURES,
)


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_records")


def _load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trip_records(_load_records(spark, data_dir))


def vehicle_driver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and first and last pickup times for each vehicle-driver pair."""
    return fleet.aggregate_vehicle_driver_pairs(_load_clean_trips(spark, data_dir))


def drivers_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct driver count for each vehicle."""
    return fleet.count_drivers_per_vehicle(_load_clean_trips(spark, data_dir))


def approx_drivers_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct driver count per vehicle without storing vehicle-driver pairs."""
    return sketches.estimate_drivers_per_vehicle(_load_clean_trips(spark, data_dir))


def driver_earning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's earnings per minute and fleet-wide rank."""
    return fleet.rank_drivers(_load_clean_trips(spark, data_dir))


def hourly_surcharge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surcharge per mile for each hour of the day."""
    return fleet.compute_surcharge_rates(
        _load_clean_trips(spark, data_dir), "pickup_hour"
    )


def top_drivers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by earnings per minute for each hour of the day."""
    return fleet.top_drivers_per_hour(_load_clean_trips(spark, data_dir))


def best_hour_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the highest surcharge per mile for each driver."""
    return fleet.best_hour_per_driver(_load_clean_trips(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trips into driver shifts and compute earnings per minute, including idle time."""
    return shifts.sessionize_driver_shifts(_load_records(spark, data_dir))


def shared_licence_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that overlap a trip with the same licence in another vehicle."""
    return shifts.find_licence_conflicts(_load_records(spark, data_dir))


def daily_top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's top ten vehicles by distinct driver count and return the table."""
    path = scratch_path(spark, "daily-top-vehicles")
    return trip_tables.refresh_daily_top_vehicles(_load_records(spark, data_dir), path)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unfiltered distance, fare and duration percentiles to choose filter thresholds."""
    measures = ["trip_distance", "fare_amount", "trip_time_in_secs"]
    return sketches.estimate_quantiles(_load_records(spark, data_dir), measures)


def stream_trip_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the three published top-ten rankings."""
    path = scratch_path(spark, "ranking-stream")
    records = _load_records(spark, data_dir).select(
        "medallion", "hack_license", *_CLEANING_COLUMNS
    )
    replay(records, F.col("trip_id"), lambda stream: start_trip_rankings(stream, path))
    return TableStore(spark, path).read("rankings")


def stream_hourly_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the stored surcharge per mile by hourly window."""
    path = scratch_path(spark, "surcharge-stream")
    records = _load_records(spark, data_dir).select(*_CLEANING_COLUMNS)
    replay(
        records, F.col("trip_id"), lambda stream: start_hourly_surcharge(stream, path)
    )
    return TableStore(spark, path).read("hours")
