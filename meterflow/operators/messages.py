"""Operators over the message topic: decoding, keys and last-arrival collapse.

Input rows are topic messages ``(seq, topic, key, value, arrived_at)``; ``seq``
is the arrival order. Everything here is a projection or a filter except the
collapses, which aggregate by key with partial (map-side) aggregation, so a
location that floods the topic is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import messages as msg
from meterflow.functions.numbers import to_number
from meterflow.functions.timetext import utc_text_to_seconds
from meterflow.schemas import CC_TOPIC, MINUTE_TOPIC

MINUTE_COLUMNS = ("time", "location", "kw", "totalkwh")


def decode_minute(messages: DataFrame) -> DataFrame:
    """Every minute-topic message with ``valid``, ``body`` and its first four fields.

    The fields are cut from the message body (the message without trailing
    commas) and are meaningful only when ``valid``; ``body`` lets operators
    read later fields after aggregating.
    """
    body = msg.minute_body(F.col("value"))
    return messages.filter(F.col("topic") == MINUTE_TOPIC).select(
        "*", msg.minute_is_valid(F.col("topic"), F.col("value")).alias("valid"), body.alias("body"),
        *[msg.field(body, i + 1).alias(name) for i, name in enumerate(MINUTE_COLUMNS)])


def valid_minute(messages: DataFrame) -> DataFrame:
    """Only the decodable minute messages, with their fields and row key."""
    return (decode_minute(messages).filter(F.col("valid"))
            .withColumn("row_key", msg.minute_row_key(F.col("location"), F.col("time")))
            .withColumn("minute", F.substring("time", 1, 16))
            .withColumn("day", F.substring("time", 1, 10)))


def decode_minute_messages(messages: DataFrame) -> DataFrame:
    """``(seq, valid, time, location, kw, totalkwh)`` for every minute message.

    Fields are null for messages that cannot be decoded.
    """
    return decode_minute(messages).select(
        "seq", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in MINUTE_COLUMNS])


def minute_row_keys(messages: DataFrame) -> DataFrame:
    """``(seq, row_key)`` of every decodable minute message."""
    return valid_minute(messages).select("seq", "row_key")


def latest_by(valid: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per ``keys``, the ``columns`` of the row with the greatest ``seq``.

    ``max_by`` is a declarative aggregate, so Spark combines map-side before the
    shuffle; a hot key never sends more than one row per task.
    """
    payload = F.struct(*[F.col(c) for c in ["seq", *columns]])
    out = valid.groupBy(*keys).agg(F.max_by(payload, F.col("seq")).alias("_last"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in ["seq", *columns]])


def latest_per_minute(messages: DataFrame) -> DataFrame:
    """The keyed store's view: the last-arrived valid reading per row key."""
    return latest_by(valid_minute(messages), ["row_key"], list(MINUTE_COLUMNS)).select(
        "row_key", "seq", *MINUTE_COLUMNS)


def latest_number(messages: DataFrame, number: Column) -> DataFrame:
    """``(location, minute, day, x)``: a number of the last-arrived valid reading.

    ``number`` is read from each message before the collapse, so that the texts are
    neither shuffled nor sorted; it is null where the last reading has none.
    """
    return (valid_minute(messages).select("location", "minute", "seq", number.alias("_x"))
            .groupBy("location", "minute").agg(F.max_by("_x", "seq").alias("x"))
            .withColumn("day", F.substring("minute", 1, 10)))


def decode_cc_messages(messages: DataFrame) -> DataFrame:
    """Every CC-topic message split into its six fields, numbers as doubles."""
    v = F.col("value")
    cc = messages.filter(F.col("topic") == CC_TOPIC).select(
        "seq", msg.cc_is_valid(v).alias("valid"), *[msg.field(v, n).alias(f"_{n}") for n in range(1, 7)])

    def part(n: int):
        return F.when(F.col("valid"), F.col(f"_{n}"))

    return cc.select("seq", "valid", part(1).alias("time"), part(2).alias("meter_id"),
                     to_number(part(3)).alias("v"), to_number(part(4)).alias("i"),
                     to_number(part(5)).alias("pf"), to_number(part(6)).alias("p"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: same topic, key and value, exact text."""
    return (messages.filter(F.col("value").isNotNull())
            .groupBy("topic", "key", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .filter(F.col("n") >= 2))


def late_messages(messages: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Valid minute messages that arrived more than ``max_delay_s`` after their time.

    The reported time is read as UTC (``T`` accepted for the space); messages
    whose time does not read are skipped.
    """
    event_s = utc_text_to_seconds(F.col("time"))
    delay_us = F.unix_micros("arrived_at") - event_s * F.lit(1_000_000)
    return (valid_minute(messages)
            .withColumn("_event_s", event_s)
            .withColumn("_delay_us", delay_us)
            .filter(F.col("_event_s").isNotNull() & (F.col("_delay_us") > max_delay_s * 1_000_000))
            .select("seq", "location",
                    F.timestamp_seconds("_event_s").alias("event_time"),
                    "arrived_at",
                    F.floor(F.col("_delay_us") / 1_000_000).cast("long").alias("lateness_s")))
