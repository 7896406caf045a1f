"""Date and time expressions on wall-clock time, independent of the session time zone."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.errors import InputError
from shelfcast.functions.numbers import snap_to_zero

WEEKS_PER_CYCLE = 52

_ISO_DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}.*)?\z"


def midnight(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def parse_timestamp_ntz(col_name: str, source_type: DataType) -> Column:
    """Convert a timestamp, date or ISO string column to ``timestamp_ntz``.

    Time-zone-aware timestamps are converted in UTC. Blank strings become null; any other string
    that is not a valid ISO date fails the job with an error that includes the value.
    """
    value = F.col(col_name)
    if isinstance(source_type, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    if isinstance(source_type, TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), midnight(date(1970, 1, 1))
        )
    if not isinstance(source_type, StringType):
        raise InputError(
            f"{col_name} must hold timestamps, dates or text, not {source_type.simpleString()}"
        )
    text = F.trim(value)
    parsed = F.when(text.rlike(_ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    error_message = F.concat(F.lit(f"{col_name} is not an ISO date: "), value)
    return F.when(text != "", F.coalesce(parsed, F.raise_error(error_message)))


def in_date_range(timestamp_col: str, date_range: tuple[date, date]) -> Column:
    """Check whether ``timestamp_col`` is in a half-open date range. Supports predicate pushdown."""
    start, end = date_range
    return (F.col(timestamp_col) >= midnight(start)) & (
        F.col(timestamp_col) < midnight(end)
    )


def week_number(timestamp_col: str) -> Column:
    """Return the ISO week number. Early January may fall in week 52 or 53 of the previous year."""
    return F.weekofyear(F.col(timestamp_col).cast("date"))


def week_start(timestamp_col: str) -> Column:
    """Return the date of the week's Monday."""
    day = F.col(timestamp_col).cast("date")
    return F.date_sub(day, F.weekday(day))


def days_since(timestamp_col: str, origin: date) -> Column:
    return F.datediff(F.col(timestamp_col).cast("date"), F.lit(origin))


def week_index(day_offset: Column) -> Column:
    """Return a sequential week index that does not reset at year end. Day offsets 0 to 6 are week 1."""
    return (F.floor(day_offset / 7) + 1).cast("int")


def explode_weeks(first_week: Column | int, last_week: Column | int) -> Column:
    """Generate one row per week in the inclusive range. Requires ``first_week <= last_week``."""
    return F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.lit(1)))


def cyclical_week(week_col: str = "week") -> dict[str, Column]:
    """Encode the week as sine and cosine features, so late December is close to early January."""
    angle = 2 * math.pi * F.col(week_col) / WEEKS_PER_CYCLE
    return {
        "week_sin": snap_to_zero(F.sin(angle)),
        "week_cos": snap_to_zero(F.cos(angle)),
    }


def epoch_seconds(timestamp: Column) -> Column:
    """Return fractional seconds since 1970-01-01 00:00, without time zone conversion."""
    return (timestamp - midnight(date(1970, 1, 1))).cast("decimal(18,6)").cast("double")
