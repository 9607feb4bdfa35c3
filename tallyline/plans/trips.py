"""Queries that parse, validate and rank the raw ``trip_lines``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import format_tuple
from tallyline.functions.times import hour_of_text, to_minutes
from tallyline.jobs import trip_tables
from tallyline.jobs.trip_rankings import save_trip_rankings
from tallyline.operators import fleet, records, trips
from tallyline.plans.inputs import export_as_text_files, load_repartitioned_table
from tallyline.sources.tables import load_table
from tallyline.sources.text import read_lines, write_in_order
from tallyline.sources.workspace import scratch_path
from tallyline.streaming.runner import replay
from tallyline.streaming.trips import read_ingested_trips, start_trip_ingest

# (low, high) fare bounds for typical trips, refunds and short trips, and long trips.
FARE_BANDS = (trips.FARE_RANGE, (-50, 7.5), (40, 1000))


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_lines").select("line_id", "line")


def _load_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.filter_complete_records(_load_lines(spark, data_dir))


def _load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trip_lines(_load_lines(spark, data_dir))


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into its comma-separated fields."""
    return records.split_fields(_load_lines(spark, data_dir)).select(
        "line_id", "fields"
    )


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with exactly 17 fields."""
    return _load_complete_records(spark, data_dir).select("line_id", "line")


def numeric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration, distance, surcharge and total for lines where all four are numeric."""
    layout = trips.trip_layout(trips.RANKING_MEASURES)
    return records.filter_parsable(
        _load_complete_records(spark, data_dir), layout
    ).select("line_id", *layout)


def earning_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the licence, total and duration of each complete line by field position."""
    layout = trips.trip_layout(["hack_license", "total_amount", "trip_time_in_secs"])
    return records.parse_fields(_load_complete_records(spark, data_dir), layout).select(
        "line_id", *layout
    )


def pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pickup hour from each complete line."""
    hour = hour_of_text(records.field(trips.FIELD_POSITIONS["pickup_datetime"]))
    return _load_complete_records(spark, data_dir).select(
        "line_id", hour.alias("pickup_hour")
    )


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip duration in minutes for each complete line, or null if it is not numeric."""
    minutes = to_minutes(F.col("trip_time_in_secs"))
    return earning_fields(spark, data_dir).select(
        "line_id", minutes.alias("trip_minutes")
    )


def load_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete lines to a typed 17-column table and return its rows."""
    lines = load_repartitioned_table(spark, data_dir, "trip_lines").select(
        "line_id", "line"
    )
    return trip_tables.load_trips(lines, scratch_path(spark, "trips"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that are valid for ranking, with the columns the rankings need."""
    return _load_clean_trips(spark, data_dir).select(
        "line_id", *trips.CLEAN_TRIP_COLUMNS
    )


def trip_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected by the ranking and regression rules, by file and reason."""
    lines = load_table(spark, data_dir, "trip_lines").select(
        "line_id", "file_name", "line"
    )
    return trip_tables.quarantine_rejects(lines, scratch_path(spark, "quarantine"))


def trip_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 17 fields: empty, numeric, integer and zero counts, and value range."""
    lines = load_repartitioned_table(spark, data_dir, "trip_lines")
    return records.profile_fields(trips.filter_complete_records(lines))


def integer_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose duration in seconds parses as an integer."""
    return trips.whole_second_trips(_load_lines(spark, data_dir))


def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (distance, fare) pairs that pass the regression range checks."""
    return trips.points_from_lines(_load_lines(spark, data_dir))


def fare_band_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (distance, fare) pairs with a non-zero distance and a fare between 5 and 100."""
    return trips.points_in_fare_band(_load_lines(spark, data_dir), *trips.FARE_RANGE)


def fare_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the points of three fare bands from raw trip files, with one ``run`` per band."""
    input_path = export_as_text_files(spark, data_dir, "trip_lines")
    band_dfs = (
        trip_tables.save_trips_in_fare_range(
            spark, input_path, low, high, scratch_path(spark, "fare-band")
        )
        for low, high in FARE_BANDS
    )
    run_dfs = (
        df.select(F.lit(run).alias("run"), "*")
        for run, df in enumerate(band_dfs, start=1)
    )
    return reduce(DataFrame.union, run_dfs)


def top_vehicles_by_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vehicles by distinct driver count."""
    return fleet.top_vehicles(_load_clean_trips(spark, data_dir))


def top_drivers_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by earnings per minute."""
    return fleet.top_drivers(_load_clean_trips(spark, data_dir))


def top_hours_by_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours of the day by surcharge per mile."""
    return fleet.top_hours(_load_clean_trips(spark, data_dir))


def saved_top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top vehicles to a single text file in rank order and return its lines."""
    path = scratch_path(spark, "top-vehicles")
    ranking = top_vehicles_by_drivers(spark, data_dir)
    write_in_order(ranking, format_tuple("medallion", "drivers"), "place", path)
    return read_lines(spark, path)


def trip_rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the three top-ten rankings from raw trip files."""
    output_paths = [scratch_path(spark, ranking) for ranking in fleet.RANKINGS]
    return save_trip_rankings(
        spark, export_as_text_files(spark, data_dir, "trip_lines"), output_paths
    )


def driver_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all ``trip_lines`` files into the stored totals and return each driver's rate.

    The merge takes two runs, and no file is split between them.
    """
    path = scratch_path(spark, "driver-totals")
    trip_tables.init_driver_totals(load_table(spark, data_dir, "trip_records"), path)
    lines = load_table(spark, data_dir, "trip_lines")
    in_first_run = F.hash("file_name") < 0
    trip_tables.merge_trip_files(lines.filter(in_first_run), path)
    return trip_tables.merge_trip_files(lines.filter(~in_first_run), path)


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lines as a stream and return the resulting table of clean trips."""
    path = scratch_path(spark, "trip-ingest")
    lines = load_table(spark, data_dir, "trip_lines")
    replay(lines, F.col("line_id"), lambda stream: start_trip_ingest(stream, path))
    return read_ingested_trips(spark, path)
