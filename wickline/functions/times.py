"""UTC date and time expressions, computed from the epoch to ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799
DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def year_start(year: int) -> Column:
    return F.lit(f"{year:04}-01-01 00:00:00Z").cast("timestamp")


def period_start(ts: Column, seconds: int = SECONDS_PER_DAY) -> Column:
    """Truncate ``ts`` to the start of its period, by default midnight UTC."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; return NULL outside the years 1 to 9999."""
    return F.when(
        seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds)
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return NULL outside the years 1 to 9999."""
    in_range = millis.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999)
    return F.when(in_range, F.timestamp_millis(millis))


def parse_datetime(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return NULL if it is invalid."""
    return F.when(
        text.rlike(DATETIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_datetime(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
