"""Time helpers that do not depend on the session time zone.

Feed batches, event days and exported text are defined in UTC.  These helpers
work on epoch microseconds or name the zone explicitly, so a session set to
another zone gives the same answers.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def batch_start(ts: Column, seconds: int = 2) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text with a datetime pattern of digits and quoted text.

    The day comes from epoch days and the time from what is left, so the session's zone and its
    clock changes play no part.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    seconds = F.floor(micros / 1_000_000)
    parts = {
        "yyyy-MM-dd": utc_day(ts).cast("string"),
        "HH": F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0"),
        "mm": F.lpad(F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("string"), 2, "0"),
        "ss": F.lpad(F.pmod(seconds, F.lit(60)).cast("string"), 2, "0"),
        "SSSSSS": F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"),
    }
    pieces = re.findall("|".join(parts) + r"|'[^']*'|[^A-Za-z']+", pattern)
    if "".join(pieces) != pattern:
        raise ValueError(f"cannot write times as {pattern}")
    return F.concat(*(parts[p] if p in parts else F.lit(p.strip("'")) for p in pieces))


def iso_timestamp(text: Column) -> Column:
    """Read a full ISO-8601 date and time; without a zone it is UTC.  Anything else is null."""
    full = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?$")
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d:\d\d)$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(full, zoned).try_cast("timestamp")


def utc_timestamp_from_text(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text written in UTC; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
