"""Small synthetic test tables. Most rows are deliberately corrupted."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.sources.tables import SCHEMAS, TRIP_FIELDS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

DEFAULT_PICKUP_TIME = datetime(2024, 1, 1, 7, 5)
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

VALID_TRIP = {
    **dict.fromkeys(TRIP_FIELDS, 0.0),
    "medallion": "M1",
    "hack_license": "D1",
    "pickup_datetime": DEFAULT_PICKUP_TIME,
    "dropoff_datetime": DEFAULT_PICKUP_TIME + timedelta(minutes=10),
    "trip_time_in_secs": 600,
    "trip_distance": 2.0,
    "payment_type": "CSH",
    "fare_amount": 8.0,
    "surcharge": 0.5,
    "total_amount": 9.0,
}


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def trip_record(trip_id: int, **overrides) -> tuple:
    return (trip_id, *{**VALID_TRIP, **overrides}.values())


def trip_line(**overrides) -> str:
    return ",".join(map(str, {**VALID_TRIP, **overrides}.values()))


def _trip(
    medallion, hack_license, hour, seconds, miles, fare, surcharge, total, **overrides
) -> str:
    return trip_line(
        medallion=medallion,
        hack_license=hack_license,
        pickup_datetime=DEFAULT_PICKUP_TIME.replace(hour=hour),
        trip_time_in_secs=seconds,
        trip_distance=miles,
        fare_amount=fare,
        surcharge=surcharge,
        total_amount=total,
        **overrides,
    )


HAND_CHECKED_TRIPS = [
    _trip("M1", "D1", 7, 600, 2.0, 8.0, 0.5, 9.0),
    _trip("M1", "D2", 7, 300, 1.0, 6.0, 1.0, 8.0),
    _trip("M1", "D1", 20, 1200, 4.0, 13.0, 0.5, 15.0),
    _trip("M2", "D3", 12, 900, 3.0, 11.0, 0, 11.5),
    _trip("M2", "D3", 20, 120, 0.5, 5.0, 0.5, 6.0),
    _trip(
        "M3", "D4", 9, 7200, 100.0, 90.0, 0.5, 91.0, dropoff_datetime="2024-01-01 11:00"
    ),
    _trip("M3", "D4", 9, 600, "abc", 8.0, 0.5, 9.0),
    _trip("M3", "D4", 3, 600, -2.0, 8.0, 0.5, 9.0),
    trip_line().rpartition(",")[0],
    trip_line(payment_type='"CSH,CRD"'),
    trip_line(trip_distance="1d"),
]


def article(doc_id: object, text: str) -> str:
    return f'<doc id="{doc_id}" url="https://example.org/" title="Title">{text}</doc>'


SAMPLE_ARTICLE_DUMP = [
    article(1, "Apple apple, banana."),
    article(2, "banana cherry"),
    article(3, "Cherry-cherry date2apple"),
    article(4, "123 !!!"),
    "not an article",
]


def day(offset_days: int) -> datetime:
    return DEFAULT_PICKUP_TIME + timedelta(days=offset_days)


def _make_edge_case_records() -> list[tuple]:
    cases = [
        {},
        {"trip_distance": 1.0, "fare_amount": 6.0, "trip_time_in_secs": 420},
        {"pickup_datetime": day(1), "trip_distance": 4.0, "fare_amount": 13.5},
        {"pickup_datetime": day(2), "hack_license": "D2", "trip_time_in_secs": 100},
        {"pickup_datetime": DST_GAP_TIME, "trip_distance": 99.5, "fare_amount": 99.5},
        {
            "pickup_datetime": datetime(2000, 1, 1),
            "medallion": "m1",
            "hack_license": "d1",
        },
        {"pickup_datetime": datetime(1, 1, 1, 0, 30), "trip_distance": 3.0},
        {"pickup_datetime": datetime(9999, 12, 31, 22, 59, 59, 999_999)},
        {"medallion": "", "hack_license": ""},
        {"medallion": "M1 ", "hack_license": "\U0001f695"},
        {"medallion": "M1 ", "hack_license": "\uff24"},
        {"medallion": "no known driver", "hack_license": None},
        {"trip_distance": 100.0},
        {"fare_amount": 5.0},
        {"fare_amount": 100.0},
        {"hack_license": "refund", "total_amount": -9.0, "surcharge": -0.5},
    ]
    cases += [{name: None} for name in TRIP_FIELDS]
    for name in (
        "trip_time_in_secs",
        "trip_distance",
        "fare_amount",
        "surcharge",
        "total_amount",
    ):
        cases += [{name: value} for value in (math.nan, math.inf, -math.inf, 0.0, -0.0)]
    zero_sum_group = {
        "hack_license": "cancels",
        "pickup_datetime": datetime(2024, 1, 1, 23),
    }
    for amount in (0.1, 0.2, -0.3):
        cases.append(
            {**zero_sum_group, "trip_time_in_secs": amount, "trip_distance": amount}
        )
    records = [
        trip_record(trip_id, **overrides) for trip_id, overrides in enumerate(cases)
    ]
    return [*records, *records[:1] * 25, trip_record(-(2**63)), trip_record(2**63 - 1)]


def _make_edge_case_trip_lines() -> list[tuple]:
    numbers = [
        " 2.5",
        "\t7\f",
        "+3",
        ".5",
        "5.",
        "6.5e+00",
        "-0.0",
        "-4",
        "00600",
        "600.0",
        "6E1",
    ]
    numbers += [
        "",
        " ",
        ".",
        "N/A",
        "nan",
        "inf",
        "1e999",
        "1e-999",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
    ]
    numbers += ["\uff16", "6\u2028", "\u00a06", "9223372036854775808", "7" * 5000 + "x"]
    timestamps = [
        "",
        "7:05:00",
        "07:05:00",
        "2024-02-30 07:05:00",
        "2024-01-01 24:00:00",
    ]
    timestamps += [
        "2024-1-1 7:05:00",
        "2024-01-01T07:05:00",
        "2024-01-01 07:05:00.0",
        DST_GAP_TIME,
    ]
    timestamps += [
        "0000-01-01 07:05:00",
        "1500-01-01 07:05:00",
        "2024-01-01 07:05:60",
        "🚕" * 19,
    ]
    lines = [
        trip_line(),
        trip_line(),
        "",
        "," * 16,
        ",".join(TRIP_FIELDS),
        trip_line()[:40],
    ]
    lines += [trip_line(payment_type='"CSH,CRD"'), trip_line().replace(",", ";")]
    lines += [trip_line(medallion="", hack_license=""), trip_line(hack_license="new ")]
    for name in ("trip_time_in_secs", "trip_distance", "fare_amount"):
        lines += [
            trip_line(hack_license=f"D{len(text)}", **{name: text}) for text in numbers
        ]
    for name in ("pickup_datetime", "dropoff_datetime"):
        lines += [trip_line(medallion="M2", **{name: text}) for text in timestamps]
    rows = [(n, f"file {n % 7}", day(n % 5), line) for n, line in enumerate(lines)]
    return [
        *rows,
        (-1, "nothing sound", day(9), "noise"),
        (-2, "", datetime(1, 1, 1), lines[0]),
    ]


def _make_edge_case_dump() -> list[tuple]:
    lines = [
        *SAMPLE_ARTICLE_DUMP,
        "",
        "video url=x",
        "<doc id='5' url='u'>single quotes</doc>",
        '<doc title="T" url="u" id="6">swapped attributes apple</doc>',
        '<doc id=" url="u">overlapping markers</doc>',
        '<doc id="7" url="u">no closing tag banana',
        '<doc id="8" url="u">short',
        article(9, "Café İstanbul \u212aelvin &amp; <b>bold</b>") + "\U0001f34e",
        article(10, "banana cherry"),
        article(2, "banana cherry"),
        article(2, "elder fig"),
        article("1,0,x", "fig fig grape"),
        article("\U0001f34e", "grape"),
        article("\uff21", "grape"),
        article(11, ""),
        article(12, "apple " * 3000 + "last"),
    ]
    return [(n, f"dump {n % 3}", line) for n, line in enumerate(lines)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    texts = [
        "a b a",
        "a  b",
        " a",
        "b  ",
        "",
        "  ",
        "A a,\ta",
        "(a,1) a) \u00a0 e\u0301 é",
    ]
    texts += [
        "\U0001f34e \uff21 tab\t",
        "x" * 5000,
        " ".join(f"w{n}" for n in range(3000)),
    ]
    revisions = [
        (1, day(5), article(1, "kiwi kiwi banana")),
        (2, day(1), article(1, "older apple")),
        (3, day(2), article(2, "")),
        (4, day(3), article(3, "fig")),
        (5, day(3), article(3, "grape fig")),
        (6, None, article(99, "new apple")),
        (7, day(8), "untagged"),
        (8, None, article(2, "banana")),
        (9, day(1), article(10, "unheard words")),
    ]
    topics = [
        ("1", "red"),
        ("1", "red"),
        ("1", "green"),
        ("2", "yellow"),
        ("3", "Red"),
        ("3", ""),
    ]
    topics += [
        ("4", "no terms"),
        ("404", "no article"),
        (None, "red"),
        ("10", None),
        (None, None),
    ]
    searches = [("Apple date zebra", 3), ("date APPLE", 1), ("grape", 100)]
    searches += [("banana banana fig", 2)]
    searches += [
        ("zebra", 5),
        (None, 5),
        ("1408 ?!", 5),
        ("fig", None),
        ("fig", 0),
        ("fig", -1),
    ]
    return {
        "trip_records": _make_edge_case_records(),
        "trip_lines": _make_edge_case_trip_lines(),
        "text_lines": [
            *((n, f"book {n % 2}", t) for n, t in enumerate(texts)),
            (99, "", "   "),
        ],
        "article_lines": _make_edge_case_dump(),
        "article_revisions": revisions + revisions[:1],
        "article_topics": topics,
        "search_queries": [(n, day(n), *search) for n, search in enumerate(searches)],
    }
