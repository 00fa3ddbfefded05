"""Timestamp, epoch and date functions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    replace,
    when,
    year,
)

from retailflow.functions.columns import ColumnOrName, column
from retailflow.functions.numeric import as_integer, null_if_out_of_range

# Epoch units, in ticks per second.
SECONDS = 1
MILLIS = 1_000
MICROS = 1_000_000

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
_START_OF_2100 = 4_102_444_800

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_TIME = r"\A(?:19[7-9][0-9]|20[0-9]{2})-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_epoch(text: ColumnOrName, unit: int) -> Column:
    """Parse an integer epoch in ``unit``; return null if invalid or outside 1970-2099."""
    return null_if_out_of_range(as_integer(text), 0, _START_OF_2100 * unit - 1)


def as_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; return null if invalid or outside 1970-2099."""
    text = column(text)
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def as_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a date; return null if invalid or before year 1."""
    text = column(text)
    return when(text.rlike(_DATE), text.try_cast("date"))


def valid_time_text(text: ColumnOrName) -> Column:
    """Return the string if it is a valid timestamp, otherwise null. Valid strings sort chronologically."""
    return when(as_time(text).isNotNull(), column(text))


def timestamp_to_epoch(timestamp: ColumnOrName, unit: int) -> Column:
    """Convert a ``timestamp_ntz`` to an integer epoch in ``unit``, truncating any fraction."""
    tick = expr(f"interval '{1 / unit:.6f}' second")
    return call_function("div", column(timestamp) - expr(_EPOCH), tick)


def epoch_to_timestamp(epoch: ColumnOrName, unit: int) -> Column:
    """Convert an epoch in ``unit`` to a ``timestamp_ntz``."""
    return expr(_EPOCH) + expr(f"interval '{1 / unit:.6f}' second") * column(epoch)


def epoch_to_bucket(epoch: ColumnOrName, width: int) -> Column:
    """Return the epoch's time bucket index, for buckets of ``width`` ticks starting at 1970."""
    return floor(column(epoch) / width)


def epoch_to_date(epoch: ColumnOrName, unit: int) -> Column:
    return date_from_unix_date(epoch_to_bucket(epoch, DAY_SECONDS * unit).cast("int"))


def iso_day(date_col: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM-dd``."""
    return column(date_col).cast("date").cast("string")


def compact_day(date_col: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyyMMdd``."""
    return replace(iso_day(date_col), lit("-"))


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""

    def month_day_key(date_col: Column) -> Column:
        return month(date_col) * 100 + dayofmonth(date_col)

    return (
        year(as_of_date)
        - year(birth_date)
        - (month_day_key(as_of_date) < month_day_key(birth_date)).cast("int")
    )
