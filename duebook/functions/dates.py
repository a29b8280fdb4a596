"""Date arithmetic. Months are numbered ``12 * year + month - 1`` so they can be subtracted."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    year,
)

_MICROS_PER_HOUR = 3_600_000_000


def month_number(day: Column | str) -> Column:
    """Return the month number of a date."""
    return year(day) * 12 + F.month(day) - 1


def month_start(month: Column) -> Column:
    """Return the first day of the month with the given month number."""
    return add_months(lit(date(1970, 1, 1)), month - 1970 * 12)


def month_end(month: Column) -> Column:
    """Return the last day of the month with the given month number."""
    return last_day(month_start(month))


def closed_month_range(as_of: date, count: int) -> range:
    """Return the month numbers of the last ``count`` months that have ended by ``as_of``."""
    if count < 1:
        raise ValueError(f"at least one month is needed, got {count}")
    next_day = as_of + timedelta(days=1)
    open_month = next_day.year * 12 + next_day.month - 1
    return range(open_month - count, open_month)


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def utc_hour(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC hour of the day, regardless of the session time zone."""
    return pmod(floor(unix_seconds(timestamp) / 3600), lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
