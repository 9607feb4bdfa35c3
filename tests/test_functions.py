"""Test column expressions against Python reference implementations. All input is synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions import markup, numbers, text, times, vectors
from tests import brute_force
from tests.made_up import DST_GAP_TIME

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def text_batches(*fragments: str, most: int = 7):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=most).map("".join)
    return st.lists(text_strategy, min_size=100, max_size=100)


@pytest.fixture(scope="module")
def evaluate(table):
    def run(column_fn, values, data_type="string"):
        df = table([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return run


def reference_parse_number(convert, raw_value: str):
    try:
        value = convert(raw_value)
    except ValueError:
        return None
    return (
        value
        if raw_value.isascii() and "_" not in raw_value and math.isfinite(value)
        else None
    )


@batch_settings
@given(
    text_batches(
        "1",
        "0",
        "999",
        ".",
        "e",
        "-",
        "+",
        " ",
        "\t",
        "d",
        "_",
        "nan",
        "\uff15",
        most=4,
    )
)
def test_numeric_parsers_accept_only_finite_ascii_numbers(evaluate, raw_values):
    assert evaluate(numbers.parse_number, raw_values) == [
        reference_parse_number(float, s) for s in raw_values
    ]
    assert evaluate(numbers.parse_integer, raw_values) == [
        reference_parse_number(int, s) for s in raw_values
    ]


def test_parse_integer_returns_null_on_int64_overflow(evaluate):
    boundary_values = [2**63 - 1, 2**63, -(2**63), -(2**63) - 1]
    parsed = evaluate(numbers.parse_integer, map(str, boundary_values))
    assert parsed == [2**63 - 1, None, -(2**63), None]


def test_safe_divide_returns_null_for_near_zero_divisor(evaluate):
    divisors = [0.1 + 0.2 - 0.3, 1e-9, 4.0, None]
    ratios = evaluate(
        lambda value: numbers.safe_divide(F.lit(2.0), value), divisors, "double"
    )
    assert ratios == [None, None, 0.5, None]


def test_comparable_rounds_off_float_error_and_preserves_large_values(evaluate):
    values = [0.1 + 0.2, 0.300000002, 1e300, 2e300]
    assert evaluate(numbers.comparable, values, "double") == [
        0.3,
        0.300000002,
        1e300,
        2e300,
    ]


@batch_settings
@given(text_batches("a", "B,", " ", " ", "\t", "\u00a0", "🍎"))
def test_words_are_split_on_single_spaces(evaluate, lines):
    def split_without_trailing_empty(line):
        tokens = line.split(" ")
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    assert evaluate(text.split_words, lines) == [line.split(" ") for line in lines]
    trimmed = evaluate(lambda line: text.split_words(line, keep_trailing=False), lines)
    assert trimmed == [split_without_trailing_empty(line) for line in lines]


@batch_settings
@given(text_batches("a", "Z", "é", "İ", "\u212a", "2", " ", "&amp;"))
def test_terms_are_ascii_letter_sequences(evaluate, texts):
    assert evaluate(text.letter_terms, texts) == [
        brute_force.terms(value) for value in texts
    ]


@batch_settings
@given(text_batches('id="', '" url=', '">', " url=", ">", "7", "🍎", "</doc>", most=12))
def test_article_parsing_uses_first_delimiter_occurrences(evaluate, lines):
    parsed = list(
        zip(evaluate(markup.article_id, lines), evaluate(markup.article_body, lines))
    )
    assert parsed == [brute_force.parse_article(line) or (None, None) for line in lines]


def test_hour_of_text_slices_from_end_of_string(evaluate):
    timestamps = ["2024-01-01 07:05:00"[start:] for start in range(20)]
    assert evaluate(times.hour_of_text, timestamps) == [
        timestamp[-8:-6] for timestamp in timestamps
    ]


def test_parse_timestamp_requires_valid_date_and_exact_format(evaluate):
    timestamps = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01",
    ]
    parsed = evaluate(times.parse_timestamp, timestamps)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_hours_ignore_daylight_saving(evaluate):
    assert evaluate(times.hour_of_day, [DST_GAP_TIME], "timestamp_ntz") == ["02"]
    assert evaluate(times.hour_start, [DST_GAP_TIME], "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]


def test_sparse_vectors_convert_to_dense_array_and_csv(table):
    entries = [
        ([0, 39], [0.5, 1e-12]),
        ([17], [0.0]),
        ([1, 2, 20], [1 / 3, 10.0, 2.0]),
        ([], []),
    ]
    sparse_args = (F.col("positions"), F.col("weights"), 40)
    df = table(entries, "positions array<int>, weights array<double>")
    dense_rows = df.select(
        vectors.to_dense_array(*sparse_args), vectors.to_dense_csv(*sparse_args)
    ).collect()
    for (positions, weights), (array, csv_text) in zip(
        entries, dense_rows, strict=True
    ):
        expected = [dict(zip(positions, weights)).get(pos, 0.0) for pos in range(40)]
        assert array == expected
        assert [float(field) for field in csv_text.split(",")[1:]] == expected
