"""Wall-clock timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
MICROS_PER_SECOND = 1_000_000
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def hour_of_text(text: Column) -> Column:
    """Extract ``HH`` from a string ending in ``HH:mm:ss``, without validation."""
    return F.substring(text, -8, 2)


def hour_of_day(moment: Column) -> Column:
    """Return the zero-padded hour of a timestamp, from ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(moment).cast("string"), 2, "0")


def hour_start(moment: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift hours that fall in a daylight saving gap."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def epoch_seconds(moment: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment)


def epoch_micros(moment: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment
    )


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes."""
    return seconds / SECONDS_PER_MINUTE
