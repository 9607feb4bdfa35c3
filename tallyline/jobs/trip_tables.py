"""Jobs that write the trip tables: typed trips, fare ranges, quarantine, rankings and totals."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import fleet, trips
from tallyline.operators.relational import add_to_totals, count_by, lookup_join
from tallyline.sources.store import TableStore
from tallyline.sources.text import read_lines
from tallyline.sources.workspace import write_table


def load_trips(lines: DataFrame, path: str) -> DataFrame:
    """Parse raw lines into a new typed table that downstream jobs can read directly."""
    return write_table(trips.parse_trips(lines), path)


def save_trips_in_fare_range(
    spark: SparkSession, input_path: str, low: float, high: float, path: str
) -> DataFrame:
    """Write distance ``x`` and fare ``y`` for the raw trips with ``low < fare < high``."""
    return write_table(
        trips.points_in_fare_band(read_lines(spark, input_path), low, high), path
    )


def quarantine_rejects(lines: DataFrame, path: str) -> DataFrame:
    """Quarantine rejected lines for repair and return line counts by file, rule set and verdict.

    Lines are parsed only once: each file's valid count is its total minus its rejected count.
    """
    rejected_df = write_table(
        trips.validate_by_rule_set(lines).filter(F.col("verdict") != trips.KEPT), path
    )
    group_keys = ["file_name", "rule_set", "verdict"]
    rejected_counts = count_by(rejected_df, group_keys, "n_lines")
    total_counts = count_by(lines, ["file_name"], "n_lines").withColumn(
        "rule_set", F.explode(F.lit(list(trips.RULE_SETS)))
    )
    valid_counts = (
        total_counts.unionByName(
            rejected_counts.drop("verdict").withColumn("n_lines", -F.col("n_lines"))
        )
        .withColumn("verdict", F.lit(trips.KEPT))
        .groupBy(*group_keys)
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    return rejected_counts.unionByName(valid_counts.filter(F.col("n_lines") > 0))


def refresh_daily_top_vehicles(
    records: DataFrame, path: str, dates: Sequence[datetime.date] | None = None
) -> DataFrame:
    """Upsert each day's top vehicles, keyed by ``pickup_date``, and return the full table.

    If ``dates`` is given, only those days are read and overwritten, even if they no longer have
    trips. Otherwise, every day in ``records`` is overwritten. Other stored days are unchanged.
    """
    spark = records.sparkSession
    store = TableStore(spark, path)
    dates_to_clear = None
    if dates is not None:
        pickup = F.col("pickup_datetime")
        start_date = min(dates)
        end_date = max(dates) + datetime.timedelta(days=1)
        # The range filter is pushed down to the scan; a filter on the date alone would not be.
        records = records.filter(
            (pickup >= F.lit(start_date).cast("timestamp_ntz"))
            & (pickup < F.lit(end_date).cast("timestamp_ntz"))
            & pickup.cast("date").isin(*dates)
        )
        dates_to_clear = spark.range(1).select(
            F.explode(F.lit(list(dates))).alias("pickup_date")
        )
    rankings = fleet.top_vehicles_per_day(trips.clean_trip_records(records))
    store.upsert("top_vehicles", rankings, "pickup_date", dates_to_clear)
    store.commit()
    return store.read("top_vehicles")


def init_driver_totals(records: DataFrame, path: str) -> DataFrame:
    """Write per-driver totals of the typed trips to a new path and return the earning rates."""
    store = TableStore.create(records.sparkSession, path)
    totals = fleet.aggregate_earnings(trips.clean_trip_records(records), "hack_license")
    stored_totals = store.replace("totals", totals)
    store.commit()
    return fleet.compute_earning_rates(stored_totals)


def merge_trip_files(lines: DataFrame, path: str) -> DataFrame:
    """Merge complete input files into the stored totals and return all drivers' earning rates.

    The totals and the merged file names are committed together, so the merge is idempotent: a file
    resubmitted after a successful or interrupted run is counted exactly once.
    """
    store = TableStore(lines.sparkSession, path)
    totals = store.read("totals")
    incoming_files = lines.select("file_name").distinct()
    if "merged_files" in store:
        incoming_files = incoming_files.join(
            store.read("merged_files"), "file_name", "left_anti"
        )
    new_files = store.append("merged_files", incoming_files)
    n_files = new_files.count()
    if n_files:
        new_lines = lookup_join(
            lines.select("file_name", "line"), new_files, "file_name", n_files
        )
        increments = fleet.aggregate_earnings(
            trips.clean_trip_lines(new_lines), "hack_license"
        )
        store.upsert(
            "totals", add_to_totals(totals, increments, "hack_license"), "hack_license"
        )
        store.commit()
    return fleet.compute_earning_rates(store.read("totals"))
