"""Check that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyline.plans import fleet, words
from tallyline.plans.fleet_sql import VEHICLE_DRIVER_PAIRS_SQL
from tests.brute_force import read_rows
from tests.compare import connect


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def words_by_file(data_dir: str) -> dict[str, list[str]]:
    file_tokens = defaultdict(list)
    for row in read_rows(data_dir, "text_lines"):
        file_tokens[row["file_name"]].extend(filter(None, row["line"].split(" ")))
    return file_tokens


def test_approx_frequent_words_within_error_bounds(spark, data_dir):
    exact = Counter(
        word for tokens in words_by_file(data_dir).values() for word in tokens
    )
    total = exact.total()
    estimates = {
        row.word: row for row in words.approx_frequent_words(spark, data_dir).collect()
    }
    assert {word for word in exact if exact[word] >= 0.001 * total} <= estimates.keys()
    for word, row in estimates.items():
        assert exact[word] >= 0.0005 * total
        assert abs(row.occurrences_estimate - exact[word]) <= 0.00025 * total
        assert row.total_words == total


def test_approx_distinct_words_within_error_bounds(spark, data_dir):
    file_tokens = words_by_file(data_dir)
    tokens_by_scope = {("file", name): tokens for name, tokens in file_tokens.items()}
    tokens_by_scope["all", ""] = [
        word for tokens in file_tokens.values() for word in tokens
    ]
    rows = words.approx_distinct_words(spark, data_dir).collect()
    assert sorted((row.scope, row.file_name) for row in rows) == sorted(tokens_by_scope)
    for row in rows:
        scope_tokens = tokens_by_scope[row.scope, row.file_name]
        assert row.words == len(scope_tokens)
        assert row.distinct_estimate == pytest.approx(len(set(scope_tokens)), rel=0.04)


def test_approx_drivers_per_vehicle_within_error_bounds(spark, data_dir):
    sql = f"SELECT medallion, sum(trips), count(*) FROM ({VEHICLE_DRIVER_PAIRS_SQL}) GROUP BY 1"
    exact = sorted(connect(data_dir).execute(sql).fetchall())
    estimates = sorted(fleet.approx_drivers_per_vehicle(spark, data_dir).collect())
    for (medallion, trip_count, driver_count), row in zip(
        exact, estimates, strict=True
    ):
        assert row == (medallion, trip_count, pytest.approx(driver_count, rel=0.08))


def test_approx_trip_quantiles_within_error_bounds(spark, data_dir):
    records = read_rows(data_dir, "trip_records")
    rows = fleet.approx_trip_quantiles(spark, data_dir).collect()
    assert len(rows) == (21 if records else 0)
    for measure in {row.measure for row in rows}:
        non_null_values = (
            record[measure] for record in records if record[measure] is not None
        )
        values = sorted(filter(math.isfinite, non_null_values))
        for row in (row for row in rows if row.measure == measure):
            min_rank = bisect_left(values, row.estimate) + 1
            max_rank = bisect_right(values, row.estimate)
            tolerance = 0.001 * len(values) + 1
            assert row.n_values == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(values) * row.percentile / 100
                <= max_rank + tolerance
            )
