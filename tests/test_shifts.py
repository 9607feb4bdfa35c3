"""Test shift sessionization and licence conflicts on synthetic trips with hand-computed results."""

import math
import re
from datetime import datetime, timedelta

import pytest

from tallyline.operators import relational
from tallyline.operators.shifts import sessionize_driver_shifts, find_licence_conflicts
from tallyline.sources.tables import SCHEMAS
from tallyline.sources.workspace import write_table
from tests.compare import assert_rows
from tests.made_up import trip_record

MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def timestamp_at(hours: float) -> datetime:
    return datetime(1969, 12, 31, 18) + timedelta(hours=hours)


def make_trip(
    trip_id: int, start: float, end: float, medallion="M1", **overrides
) -> tuple:
    timestamps = {
        "pickup_datetime": timestamp_at(start),
        "dropoff_datetime": timestamp_at(end),
    }
    return trip_record(trip_id, medallion=medallion, **timestamps, **overrides)


@pytest.fixture
def records(table):
    return lambda *trips: table(trips, SCHEMAS["trip_records"])


def test_new_shift_requires_gap_over_four_hours_since_latest_dropoff(records):
    shifts = sessionize_driver_shifts(
        records(
            make_trip(1, 0, 20),
            make_trip(2, 1, 2, "M2"),
            make_trip(3, 24, 25, None),
            make_trip(3, 24, 25, None),
            make_trip(4, 29 + MICROSECOND_IN_HOURS, 30, None, total_amount=0.0),
            make_trip(5, 27, 28, total_amount=math.inf),
            make_trip(6, 27, 27),
            make_trip(7, 27, 28, hack_license=None),
        )
    )
    first_shift = ("D1", timestamp_at(0), timestamp_at(25), 4, 2, 36.0, 36 / 1500)
    assert_rows(
        shifts,
        [
            first_shift,
            (
                "D1",
                timestamp_at(29 + MICROSECOND_IN_HOURS),
                timestamp_at(30),
                1,
                0,
                0.0,
                0.0,
            ),
        ],
    )


def test_conflicts_require_overlapping_trips_in_different_vehicles(records):
    conflicts = find_licence_conflicts(
        records(
            make_trip(1, 0, 1000),
            make_trip(2, 1, 2, "M2"),
            make_trip(2, 1, 2, "M2"),
            make_trip(3, 2, 3, ""),
            make_trip(4, 2, 3),
            make_trip(5, 1000, 1001, "M2"),
            make_trip(6, 1, 2, "M3", hack_license="d1"),
            make_trip(7, 1, 2, None),
            make_trip(8, 3, 1, "M3"),
        )
    )
    assert_rows(
        conflicts.select("trip_id", "conflicts"), [(1, 2), (2, 1), (3, 2), (4, 1)]
    )


def test_shuffle_partitions_scale_with_trip_count(
    records, monkeypatch, written_plans, tmp_path
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    overlapping_trips = records(
        *(make_trip(n, n, n + 1.5, f"M{n % 2}") for n in range(50))
    )
    conflicts = write_table(
        find_licence_conflicts(overlapping_trips), str(tmp_path / "conflicts")
    )
    expected = [(n, 1 if n in (0, 49) else 2) for n in range(50)]
    assert_rows(conflicts.select("trip_id", "conflicts"), expected)
    assert set(re.findall(r" Exchange .*, (\d+)\), [A-Z]", "".join(written_plans))) == {
        "20"
    }
