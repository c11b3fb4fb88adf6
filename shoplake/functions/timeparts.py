"""Calendar parts of UTC instants at the shop's local time (UTC+7).

The shop reports by Vietnam calendar days.  These helpers compute local dates
and hours with integer arithmetic on epoch microseconds, so results do not
depend on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnam has no daylight saving time: local time is always UTC+7.
LOCAL_OFFSET_HOURS = 7
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
LOCAL_OFFSET_MICROS = LOCAL_OFFSET_HOURS * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts: Column | str) -> Column:
    """Epoch microseconds shifted to the local wall clock."""
    return F.unix_micros(_col(ts)) + F.lit(LOCAL_OFFSET_MICROS)


def local_date(ts: Column | str) -> Column:
    """Calendar date of a UTC instant at UTC+7."""
    days = F.floor(local_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a UTC instant at UTC+7."""
    hours = F.floor(local_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "quarter")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(d)) + F.lit(1)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
