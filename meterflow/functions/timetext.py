"""Time stamps and time text, independent of the session time zone.

Feed time stamps are epoch milliseconds; message times are wall-clock text in
UTC. Conversions go through ``TIMESTAMP_NTZ`` so that the session time zone
never shifts a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC,
# the range that renders as four-digit years.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999
# A timestamp is a 64-bit count of microseconds.
MAX_TIMESTAMP_MILLIS = (2 ** 63 - 1) // 1000
_WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def millis_to_wall_clock(millis: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as a ``TIMESTAMP_NTZ`` wall clock in zone ``tz``."""
    ntz = F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_NTZ))
    ntz = F.when(millis.between(MIN_MILLIS, MAX_MILLIS), ntz)
    if tz != "UTC":
        ntz = F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)
    return ntz


def millis_to_text(millis: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``tz``; milliseconds dropped."""
    return F.date_format(millis_to_wall_clock(millis, tz), "yyyy-MM-dd HH:mm:ss")


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant), null beyond the timestamp type's range."""
    return F.when(millis.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS), F.timestamp_millis(millis))


def utc_text_to_seconds(text: Column, allow_t: bool = True) -> Column:
    """Epoch seconds of text starting ``yyyy-MM-dd HH:mm:ss`` in UTC.

    With ``allow_t`` a ``T`` may stand in place of the space. Null when the
    first 19 characters do not have that layout or are not a real date and time
    (for example February 30).
    """
    head = F.substring(text, 1, 19)
    layout = _WALL_CLOCK if allow_t else _WALL_CLOCK.replace("[ T]", " ")
    ntz = F.when(head.rlike(layout + "$"), head.try_cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), ntz)


def utc_text_to_timestamp(text: Column) -> Column:
    """The instant of ``yyyy-MM-dd HH:mm:ss`` UTC text, null when it does not read."""
    return F.timestamp_seconds(utc_text_to_seconds(text))
