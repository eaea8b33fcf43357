"""Event-time conversions that do not depend on the session time zone.

Epoch values are converted with integer arithmetic and TIMESTAMP_NTZ text formatting, so
results are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"  # format of window starts in the ranking sinks
SECONDS_PER_DAY = 86400



def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_from_seconds(seconds) -> Column:
    """TIMESTAMP instant of epoch seconds (null stays null)."""
    return F.timestamp_seconds(col_of(seconds))


def instant_from_millis(millis) -> Column:
    return F.timestamp_millis(col_of(millis))


def utc_text_from_seconds(seconds, fmt: str = TEXT_FORMAT) -> Column:
    """Epoch seconds formatted as UTC wall-clock text."""
    ntz = F.timestamp_add("SECOND", col_of(seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.date_format(ntz, fmt)


def utc_day_from_seconds(seconds) -> Column:
    """UTC calendar DATE of epoch seconds."""
    return F.date_from_unix_date(F.floor(col_of(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_day_from_millis(millis) -> Column:
    return F.date_from_unix_date(F.floor(col_of(millis) / (SECONDS_PER_DAY * 1000)).cast("int"))


def duration_seconds(text: str) -> int:
    """Parse durations such as '5 minutes', '1 hour', '600 seconds', '2 s' to whole seconds."""
    units = {
        "ms": 0.001, "millisecond": 0.001, "milliseconds": 0.001,
        "s": 1, "sec": 1, "second": 1, "seconds": 1,
        "min": 60, "minute": 60, "minutes": 60,
        "h": 3600, "hour": 3600, "hours": 3600,
        "d": 86400, "day": 86400, "days": 86400,
    }
    value, unit = text.strip().split()
    seconds = float(value) * units[unit.lower()]
    if seconds != int(seconds):
        raise ValueError(f"{text!r} is not a whole number of seconds")
    return int(seconds)


def duration_millis(text: str) -> int:
    units = {"ms": 1, "millisecond": 1, "milliseconds": 1}
    value, unit = text.strip().split()
    if unit.lower() in units:
        return int(value)
    return duration_seconds(text) * 1000
