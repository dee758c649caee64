"""Date and time arithmetic that is independent of the session time zone.

Instants are ``timestamp`` columns; wall-clock times are ``timestamp_ntz`` columns.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tercet.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3_600
DAY_S = 86_400

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
MIN_EPOCH_MICROS = -62_135_596_800 * MICROS_PER_SECOND
MAX_EPOCH_MICROS = 253_402_300_800 * MICROS_PER_SECOND - 1


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO string. A date without a time is treated as midnight."""
    return F.lit(datetime.fromisoformat(text).isoformat()).cast("timestamp_ntz")


def instant(dt: datetime) -> Column:
    """Build a ``timestamp`` literal. Naive datetimes are treated as UTC."""
    return F.lit(dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()).cast("timestamp")


def add_micros(timestamp: Column, micros: Column) -> Column:
    """Add microseconds to a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, timestamp)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a ``timestamp``."""
    return F.date_from_unix_date(timestamp_bucket(timestamp, DAY_S).cast("int"))


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def timestamp_bucket(timestamp: Column | str, width_s: int) -> Column:
    """Return the index of the fixed-width bucket containing a ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_seconds(timestamp), width_s)


def timestamp_ntz_bucket(timestamp: Column, width_s: int) -> Column:
    """Return the index of the fixed-width bucket containing a ``timestamp_ntz``, counted from 0001-01-01."""
    return F.floor(
        (timestamp - timestamp_ntz_literal("0001-01-01")).cast("bigint") / width_s
    )
