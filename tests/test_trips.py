"""Tests for trip validation and rankings on hand-checked lines, and the persisted trip tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyline.jobs import trip_tables
from tallyline.operators import fleet, trips
from tallyline.plans.trips_sql import MERGED_DRIVER_TOTALS_SQL
from tallyline.sources.tables import SCHEMAS, load_table
from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stopping
from tests.made_up import HAND_CHECKED_TRIPS, day, trip_record


@pytest.fixture(scope="module")
def lines(lines_of):
    return lines_of(HAND_CHECKED_TRIPS)


def line_ids(df) -> list[int]:
    return sorted(row.line_id for row in df.collect())


def test_each_rule_set_keeps_expected_lines(lines):
    assert line_ids(trips.clean_trip_lines(lines)) == [1, 2, 3, 5, 8]
    assert line_ids(trips.points_from_lines(lines)) == [1, 2, 3, 4]
    assert line_ids(trips.points_in_fare_band(lines, 5, 100)) == [1, 2, 3, 4, 6, 8]
    assert line_ids(trips.points_in_fare_band(lines, 8, 13)) == [4]


def test_ranks_top_vehicles_drivers_and_hours(lines):
    clean_trips = trips.clean_trip_lines(lines)
    assert_rows(fleet.top_vehicles(clean_trips, k=2), [(1, "M1", 2), (2, "M2", 1)])
    assert_rows(
        fleet.top_drivers(clean_trips),
        [(1, "D3", 3.0), (2, "D2", 1.6), (3, "D4", 0.9), (4, "D1", 0.8)],
    )
    assert_rows(
        fleet.top_hours(clean_trips),
        [(1, "07", 0.5), (2, "20", 1 / 4.5), (3, "03", -0.25)],
    )


def test_quarantine_keeps_rejected_lines_unchanged(spark, lines, tmp_path):
    trip_tables.quarantine_rejects(
        lines.withColumn("file_name", F.lit("a")), f"{tmp_path}/out"
    )
    rejects = spark.read.parquet(f"{tmp_path}/out").collect()
    assert all(row.line == HAND_CHECKED_TRIPS[row.line_id - 1] for row in rejects)
    reject_reasons = {(row.line_id, row.rule_set): row.verdict for row in rejects}
    assert len(reject_reasons) == len(rejects) == 13
    assert reject_reasons[4, "rankings"] == "zero_value"
    assert reject_reasons[5, "regression"] == "fare_range"
    assert reject_reasons[6, "rankings"] == "dropoff_length"
    assert reject_reasons[6, "regression"] == "distance_range"
    assert reject_reasons[10, "rankings"] == "field_count"
    assert reject_reasons[11, "regression"] == "not_number"


def test_refresh_overwrites_only_requested_dates(table, tmp_path):
    def refresh(vehicles_by_day: dict[int, str], dates=None):
        records = [
            trip_record(0, medallion=medallion, pickup_datetime=day(day_offset))
            for day_offset, medallions in vehicles_by_day.items()
            for medallion in medallions
        ]
        trips_df = table(records, SCHEMAS["trip_records"])
        stored_df = trip_tables.refresh_daily_top_vehicles(
            trips_df, str(tmp_path), dates
        )
        return sorted(
            (row.pickup_date.day, row.medallion) for row in stored_df.collect()
        )

    assert refresh({0: "A", 1: "AB", 2: "C"}) == [
        (1, "A"),
        (2, "A"),
        (2, "B"),
        (3, "C"),
    ]
    for _ in range(2):
        corrected = refresh({0: "X", 1: "Y", 2: "Z"}, [date(2024, 1, 2)])
        assert corrected == [(1, "A"), (2, "Y"), (3, "C")]
    assert refresh({1: "Q"}, [date(2024, 1, 1), date(2024, 1, 3)]) == [(2, "Y")]


def test_files_are_merged_exactly_once_across_failures_and_retries(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path)
    lines = load_table(spark, awkward_dir, "trip_lines")
    trip_tables.init_driver_totals(load_table(spark, awkward_dir, "trip_records"), path)
    with stopping("before commit"):
        trip_tables.merge_trip_files(lines.filter("file_name < 'file 3'"), path)
    with stopping("after commit"):
        trip_tables.merge_trip_files(lines.filter("file_name > 'file 4'"), path)
    for _ in range(2):
        rates = trip_tables.merge_trip_files(lines, path)
        assert_matches_sql(rates, MERGED_DRIVER_TOTALS_SQL, awkward_dir)
