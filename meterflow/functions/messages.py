"""Decoding the comma-joined topic messages.

A minute message carries the 26 minute-feed fields joined by ``,`` with no
quoting; consumers only use the first four: time, location, kW and total kWh.
Because the writer's ``split`` dropped trailing empty fields, trailing commas
are stripped first (the message ``body``), so ``t,loc,kw,`` has only three
fields. A message is decodable when the body has at least four fields and the
time field has at least 16 characters (enough for the minute). Fields are kept
as exact text.

A CC message is ``time,meter_id,V,I,PF,P``.

Fields are cut out with ``substring_index``, which scans only up to the
wanted comma and allocates no array, so decoding stays cheap even where the
optimizer copies it into pushed-down filters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.numbers import is_number
from meterflow.schemas import MINUTE_TOPIC

MINUTE_FIELD_COUNT = 26


def minute_body(value: Column) -> Column:
    """The message without its trailing commas."""
    return F.rtrim(value, F.lit(","))


def split_fields(text: Column) -> Column:
    """All ``,``-separated fields of the text as an array, empty fields kept."""
    return F.split(text, ",", -1)


def field(text: Column, n: int) -> Column:
    """The ``n``-th (1-based) ``,``-separated field; only meaningful when it exists."""
    head = F.substring_index(text, ",", n)
    return head if n == 1 else F.substring_index(head, ",", -1)


def has_fields(text: Column, n: int) -> Column:
    """Whether the text has at least ``n`` ``,``-separated fields."""
    if n <= 1:
        return text.isNotNull()
    return F.octet_length(F.substring_index(text, ",", n - 1)) < F.octet_length(text)


def minute_is_valid(topic: Column, value: Column) -> Column:
    """Whether a message is a decodable minute message (never null)."""
    body = minute_body(value)
    ok = ((topic == F.lit(MINUTE_TOPIC)) & value.isNotNull()
          & has_fields(body, 4) & (F.length(field(body, 1)) >= 16))
    return F.coalesce(ok, F.lit(False))


def minute_row_key(location: Column, time: Column) -> Column:
    """Key of the keyed minute table: ``<location>_<yyyy-MM-dd HH:mm>``."""
    return F.concat(location, F.lit("_"), F.substring(time, 1, 16))


def cc_is_valid(value: Column) -> Column:
    """Whether a CC message has six fields and numeric V, I, PF and P."""
    ok = (value.isNotNull() & has_fields(value, 6) & ~has_fields(value, 7)
          & is_number(field(value, 3)) & is_number(field(value, 4))
          & is_number(field(value, 5)) & is_number(field(value, 6)))
    return F.coalesce(ok, F.lit(False))


__all__ = ["minute_body", "split_fields", "field", "has_fields", "minute_is_valid",
           "minute_row_key", "cc_is_valid", "MINUTE_FIELD_COUNT"]
