"""Date and time expressions.

Timestamps are ``timestamp_ntz`` values in UTC. All expressions are independent of the session
time zone, which rules out ``date_trunc``, ``timestamp_diff`` and ``unix_timestamp``.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    pmod,
    rint,
    unix_date,
    when,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Year-month-day, with optional zero padding for month and day.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# An ISO 8601 timestamp with second precision and either Z or a UTC offset.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def utc_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string; null if it is not a valid calendar date."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a string like ``2025-01-31T09:00:00+05:30`` to a UTC timestamp; null if invalid."""
    local_ts = text.substr(1, 19).try_cast("timestamp_ntz")
    sign = text.substr(20, 1)
    offset = make_dt_interval(
        hours=text.substr(21, 2).try_cast("int"),
        mins=text.substr(24, 2).try_cast("int"),
    )
    utc_ts = (
        when(sign == "Z", local_ts)
        .when(sign == "+", local_ts - offset)
        .otherwise(local_ts + offset)
    )
    return when(text.rlike(TIMESTAMP_PATTERN), utc_ts)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end`` as a bigint."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return micros_between(utc_literal(EPOCH), timestamp)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` in the given ``unit``, including fractions."""
    return micros_between(start, end) / (unit // MICROSECOND)


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from the Unix epoch."""
    micros = epoch_micros(timestamp)
    period_micros = lit(duration // MICROSECOND)
    return rint((micros - pmod(micros, period_micros)) / period_micros).cast("bigint")


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a period index from ``period_number``."""
    return utc_literal(EPOCH) + lit(duration) * period_index


def epoch_day(col_name: str) -> Column:
    """Convert a timestamp column to days since the Unix epoch."""
    return unix_date(col(col_name).cast("date"))
