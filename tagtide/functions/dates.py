"""Date and time expressions. All dates are in UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Supported Unix timestamp range: the start of year 1 through the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date, or null outside the years 1 to 9999."""
    epoch_days = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.date_from_unix_date(epoch_days),
    )


def utc_date(timestamp: Column) -> Column:
    return epoch_to_date(F.unix_seconds(timestamp))


def utc_hour(timestamp: Column) -> Column:
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def days_before(base_date: date | None, days: int) -> date | None:
    """Subtract ``days`` from a date, propagating None (e.g. the latest date of an empty table)."""
    return None if base_date is None else base_date - timedelta(days=days)
