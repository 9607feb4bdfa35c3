"""Positional parsing of comma-separated records.

Spark's CSV reader is unsuitable here: it interprets quotes, and stops validating a record's field
count once columns are pruned.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import parse_integer, parse_number
from tallyline.functions.times import parse_timestamp
from tallyline.operators.relational import compute_once

PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "double": parse_number,
    "bigint": parse_integer,
    "timestamp_ntz": parse_timestamp,
}


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` on every comma into a ``fields`` array, with no quote handling or trimming."""
    return compute_once(lines, fields=F.split("line", ",", -1))


def field(position: int) -> Column:
    """Return the raw field at a zero-based position, or null if the record is too short."""
    return F.get("fields", position)


def has_field_count(num_fields: int) -> Column:
    """Check whether a record has exactly ``num_fields`` fields."""
    return F.size("fields") == num_fields


def parse_fields(
    records: DataFrame, layout: Mapping[str, tuple[int, str]]
) -> DataFrame:
    """Add a typed column for each ``name: (position, type)``. Unparsable values become null."""
    columns = {
        name: PARSERS[dtype](field(position))
        for name, (position, dtype) in layout.items()
    }
    return compute_once(records, **columns)


def filter_parsable(
    records: DataFrame, layout: Mapping[str, tuple[int, str]]
) -> DataFrame:
    """Apply ``parse_fields`` and drop records in which any ``layout`` field fails to parse."""
    return parse_fields(records, layout).dropna(subset=list(layout))


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each field position: counts of empty, numeric, integer and zero values, and range."""
    field_values = records.select(F.posexplode("fields").alias("field_index", "text"))
    text, number = F.col("text"), F.col("number")
    is_integer = (number == F.rint(number)) & parse_integer(text).isNotNull()
    return (
        compute_once(field_values, number=parse_number(text))
        .groupBy("field_index")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(text == "").alias("n_empty"),
            F.count(number).alias("n_numbers"),
            F.count_if(is_integer).alias("n_integers"),
            F.count_if(number == 0).alias("n_zero"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
