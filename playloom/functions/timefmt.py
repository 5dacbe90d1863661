"""Time expressions: display-time parsing, the fixed local shift, weekday labels.

Timestamps are UTC wall times (TIMESTAMP_NTZ); day arithmetic on epoch seconds
is done on whole UTC days so it never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display time of plays and artist bios, e.g. '05 Jun 2022, 21:56'; older rows drop the comma.
DISPLAY_TIME_FORMAT = "d MMM yyyy[,] HH:mm"
# The fixed offset, in hours, from stored UTC time to the listener's local time.
LOCAL_OFFSET_HOURS = 5
# Local hours counted as daytime: above 7 and below 22.
DAYTIME_FIRST_HOUR = 8
DAYTIME_LAST_HOUR = 21
SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_display_time(c: str | Column) -> Column:
    """Parse display text to a minute-precision TIMESTAMP_NTZ; NULL when empty or invalid.

    Strict calendar checks apply, so '31 Feb' is NULL rather than an error.
    Parsing happens in the session zone, which the jobs pin to UTC.
    """
    return F.try_to_timestamp(_col(c), F.lit(DISPLAY_TIME_FORMAT)).cast("timestamp_ntz")


def shift_to_local(c: str | Column, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Add a fixed number of hours to a wall-clock timestamp."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def is_daytime(c: str | Column, hours: int = LOCAL_OFFSET_HOURS,
               first_hour: int = DAYTIME_FIRST_HOUR, last_hour: int = DAYTIME_LAST_HOUR) -> Column:
    """True when the hour of the shifted time lies in [first_hour, last_hour]."""
    return F.hour(shift_to_local(c, hours)).between(first_hour, last_hour)


def weekday_label(c: str | Column) -> Column:
    """English weekday name, capitalised and blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(c), "EEEE"), 9, " ")


def utc_day_of_epoch(c: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def epoch_of_day(c: str | Column) -> Column:
    """Epoch seconds of a date's 00:00 UTC."""
    return F.unix_date(_col(c)).cast("bigint") * SECONDS_PER_DAY
