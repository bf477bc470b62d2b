"""Event times and time buckets.

Raw ticks carry a trading day and a time of day such as ``09:30:00.123``.
They become one UTC instant with microsecond precision. Buckets are
half-open intervals ``[t, t + width)`` aligned to the session's midnight and
labelled with their end, so a tick at exactly 09:35:00 belongs to the bar
labelled 09:40.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# A time of day: two-digit hour, minute and second, then 1 to 6 fraction digits.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}$"

_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
}


def duration_micros(every: str | int) -> int:
    """``"5 minutes"`` -> 300000000. An int is taken as seconds."""
    if isinstance(every, int):
        return every * MICROS_PER_SECOND
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", every.lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"cannot read duration {every!r}")
    micros = int(match.group(1)) * _UNITS[match.group(2)]
    if micros <= 0:
        raise ValueError("duration must be positive")
    return micros


def day_start_micros(session_date: Column) -> Column:
    """Microseconds since the epoch of the date's UTC midnight."""
    return F.unix_date(session_date).cast("long") * F.lit(MICROS_PER_DAY)


def time_of_day_micros(tod: Column) -> Column:
    """Microseconds since midnight of an ``HH:MM:SS.f`` text, NULL if malformed.

    Short fractions are padded on the right, so ``.5`` is 500 ms.
    """
    hours = F.substring(tod, 1, 2).try_cast("long")
    minutes = F.substring(tod, 4, 2).try_cast("long")
    seconds = F.substring(tod, 7, 2).try_cast("long")
    fraction = F.rpad(F.substring(tod, 10, 6), 6, "0").try_cast("long")
    micros = ((hours * 60 + minutes) * 60 + seconds) * F.lit(MICROS_PER_SECOND) + fraction
    return F.when(tod.rlike(TIME_OF_DAY_PATTERN), micros)


def event_time(session_date: Column, tod: Column) -> Column:
    """The trading day plus the time of day, as a UTC timestamp."""
    return F.timestamp_micros(day_start_micros(session_date) + time_of_day_micros(tod))


def bucket_end(time: Column, session_date: Column, width_us: int) -> Column:
    """End of the ``[t, t + width)`` bucket holding ``time``, aligned to midnight."""
    start = day_start_micros(session_date)
    offset = F.unix_micros(time) - start
    return F.timestamp_micros(start + offset - F.pmod(offset, F.lit(width_us)) + F.lit(width_us))


def slice_start(time: Column, width_us: int) -> Column:
    """Start, in epoch microseconds, of the epoch-aligned ``width`` slice holding ``time``."""
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(width_us))
