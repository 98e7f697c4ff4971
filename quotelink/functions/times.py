"""Post time text to epoch seconds.

A time reads ``year-month-day hour:minute:second`` with a four-digit year, one- or
two-digit other fields and one space between date and time. It must name a real
calendar date and clock time. Anything else (ISO ``T`` form, fractions, date only,
hour 24, junk) is NULL, and so are times before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# With characters up to U+0020 at either end, which do not count.
TIME_PATTERN = r"^[\x00-\x20]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})[\x00-\x20]*\z"


def clock_time(time: Column | str, tz: str) -> Column:
    """The moment at which clocks in zone ``tz`` show a time; NULL if they never do.

    Of a time that clocks show twice, as when summer time ends, the first one counts.
    """
    # One match and one cast: taking the fields apart costs many times as much.
    text = F.regexp_extract(time, TIME_PATTERN, 1)
    shown = F.concat(text, F.lit("Z")).try_cast("timestamp")
    if tz == "UTC":
        return shown
    # A time that the clocks skip is moved on, so that they then show another one.
    stamp = F.to_utc_timestamp(shown, tz)
    return F.when(F.from_utc_timestamp(stamp, tz) == shown, stamp)


def epoch_seconds(time: Column | str, tz: str = "UTC") -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC of a time read in zone ``tz``."""
    seconds = F.unix_seconds(clock_time(time, tz))
    return F.when(seconds >= 0, seconds)


def time_parses(time: Column | str, tz: str = "UTC") -> Column:
    """True where the text is a well-formed time that clocks in ``tz`` show (any year from 0000)."""
    return clock_time(time, tz).isNotNull()


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    # Plain arithmetic, so the session time zone plays no part.
    return F.date_from_unix_date(F.floor(col / 86400).cast("int"))
