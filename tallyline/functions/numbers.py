"""Numeric parsing for dirty text, and arithmetic that tolerates floating-point error."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain ASCII notation only: a cast alone would also accept "1d", "0x1p3" and "nan".
# Possessive quantifiers prevent backtracking, so long invalid input is rejected in linear time.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"

ZERO_TOLERANCE = 1e-9
RANKING_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """True unless the value is NaN or infinite. Uses a range for Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_strictly_between(value: Column, low: float, high: float) -> Column:
    """True if the value is in the open interval ``(low, high)``."""
    return (value > low) & (value < high)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Like ``isin``, but built in one call for any number of values. Supports Parquet pushdown."""
    in_list = ",".join(map(str, sorted(values)))
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; null if invalid."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent; null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def snap_to_zero(total: Column) -> Column:
    """Zero out the rounding error left when a sum's terms cancel, e.g. for a refunded trip."""
    return F.when(F.abs(total) <= ZERO_TOLERANCE, 0.0).otherwise(total)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide one sum by another; null if the denominator is within ``ZERO_TOLERANCE`` of zero."""
    return F.try_divide(snap_to_zero(numerator), snap_to_zero(denominator))


def comparable(measure: Column, decimals: int = RANKING_DECIMALS) -> Column:
    """Round the measure to a fixed precision so that summation order cannot affect a ranking.

    Uses double arithmetic, whereas the built-in ``round`` allocates a decimal for every row.
    """
    scale = 10.0**decimals
    needs_rounding = F.abs(measure) < 2.0**53 / scale
    return F.when(needs_rounding, F.rint(measure * scale) / scale).otherwise(measure)


def desc_rounded(measure: str, decimals: int = RANKING_DECIMALS) -> Column:
    """Return the sort expression for rankings: descending at a fixed precision, nulls last."""
    return comparable(F.col(measure), decimals).desc_nulls_last()
