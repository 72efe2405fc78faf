"""Time helpers that do not depend on the session time zone.

Bucket starts, calendar days and clock fields are computed from epoch
microseconds, so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "l": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "min": 60_000_000, "t": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
    "w": 604_800_000_000, "week": 604_800_000_000, "weeks": 604_800_000_000,
}

DAY_MICROS = 86_400_000_000


def duration_micros(width) -> int:
    """Width as microseconds: '1 second', '1S', '1h', '10 minutes', seconds, or a timedelta."""
    if isinstance(width, _dt.timedelta):
        us = int(round(width.total_seconds() * 1_000_000))
    elif isinstance(width, (int, float)):
        us = int(round(width * 1_000_000))
    else:
        m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)?\s*([A-Za-z]+)\s*", str(width))
        if not m or m.group(2).lower() not in MICROS:
            raise ValueError(f"not a duration: {width!r}")
        us = int(round(float(m.group(1) or 1) * MICROS[m.group(2).lower()]))
    if us <= 0:
        raise ValueError(f"duration must be positive: {width!r}")
    return us


def bucket_start(ts: Column, width_us: int) -> Column:
    """Start of the [start, start + width) bucket holding ts, aligned to the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_clock(ts: Column):
    """(hour, minute, second) of the UTC clock time of ts."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    return (
        F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int"),
        F.pmod(F.floor(secs / 60), F.lit(60)).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def midnight_utc(value) -> Column:
    """A date, datetime or text bound as a timestamp literal; dates mean midnight UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        us = int(round(value.timestamp() * 1_000_000))
        return F.timestamp_micros(F.lit(us))
    if isinstance(value, _dt.date):
        days = (value - _dt.date(1970, 1, 1)).days
        return F.timestamp_micros(F.lit(days * DAY_MICROS))
    text = str(value).strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return midnight_utc(_dt.date.fromisoformat(text))
    return midnight_utc(_dt.datetime.fromisoformat(text.replace("Z", "+00:00")))


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to an exact timestamp, for any sign or magnitude."""
    return F.timestamp_millis(ms)


ISO_PATTERNS = [
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd HH:mm:ss.SSSXXX",
    "yyyy-MM-dd HH:mm:ssXXX",
]


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with a UTC offset (Z or +hh:mm) to a timestamp; null if it is not ISO-8601.

    The 'T' or a space may separate date and time, with 0, 3 or 6 fraction
    digits. Surrounding white space is not accepted.
    """
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in ISO_PATTERNS])
