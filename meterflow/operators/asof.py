"""The reading just before each other reading (an as-of join) in bounded time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.messages import field, has_fields
from meterflow.functions.numbers import to_number
from meterflow.functions.timetext import utc_text_to_seconds
from meterflow.operators.messages import decode_cc_messages, valid_minute

SUPPLY = "SUB-MAIN"


def as_of(left: DataFrame, right: DataFrame, within_s: int, spread: int = 8) -> DataFrame:
    """``left`` with ``match``, the last row of ``right`` at most ``within_s`` seconds before (or null).

    Both have a bigint ``t`` in seconds, and ``right`` one row for each ``t``. Time is cut
    into buckets of ``within_s``, and the last row of each bucket also opens the next one,
    so no task sorts more than a bucket. The rows of ``left`` in a bucket are dealt to
    ``spread`` groups, and ``right``, the smaller side, is copied to each.
    """
    bucket = F.floor(F.col("t") / within_s)
    known = right.select("t", F.struct(*right.columns).alias("_known"), bucket.alias("_bucket"))
    opening = known.groupBy((F.col("_bucket") + 1).alias("_bucket")).agg(F.max_by("_known", "t").alias("_known")).select("_known.t", "_known", "_bucket")
    copies = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_group")
    known = known.unionByName(opening).select("t", "_bucket", "_known", F.lit(0).alias("_side"), copies)
    asked = left.select("t", bucket.alias("_bucket"), F.struct(*left.columns).alias("_asked"), F.lit(1).alias("_side"),
                        F.pmod(F.monotonically_increasing_id(), F.lit(spread)).cast("int").alias("_group"))
    before = Window.partitionBy("_bucket", "_group").orderBy("t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    rows = (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("_last", F.last("_known", ignorenulls=True).over(before)).filter(F.col("_side") == 1))
    return rows.select("_asked.*", F.when(F.col("t") - F.col("_last.t") <= within_s, F.col("_last")).alias("match"))


def cc_with_supply(messages: DataFrame, location: str = SUPPLY, within_s: int = 900) -> DataFrame:
    """Each valid CC message with the last reading of the supply ``location`` before it.

    Compares the voltage derived for a CC meter with the one measured on the supply.
    Times are those in the messages; messages whose time does not read are left out. Of
    readings with the same time, the last-arrived one counts. ``supply_v`` is the mean of the phase voltages. Without
    a reading in the ``within_s`` seconds before, the supply's columns are null.
    """
    cc = (decode_cc_messages(messages).filter("valid").withColumn("t", utc_text_to_seconds(F.col("time")))
          .filter("t is not null").select("t", "seq", "meter_id", "time", "v"))
    places = [schemas.MINUTE_FIELDS.index(f"ch{n}_voltage") + 1 for n in (1, 2, 3)]
    phases = [F.when(has_fields(F.col("body"), n), to_number(field(F.col("body"), n))) for n in places]
    supply = (valid_minute(messages).filter(F.col("location") == location)
              .select(utc_text_to_seconds(F.col("time")).alias("t"), "seq", "time", to_number(F.col("kw")).alias("kw"), ((phases[0] + phases[1] + phases[2]) / 3).alias("v"))
              .filter("t is not null").groupBy("t").agg(F.max_by(F.struct("time", "kw", "v"), "seq").alias("_r")).select("t", "_r.*"))
    return as_of(cc, supply, within_s).select(
        "seq", "meter_id", "time", "v", F.col("match.time").alias("supply_time"), F.col("match.kw").alias("supply_kw"),
        F.col("match.v").alias("supply_v"), (F.col("t") - F.col("match.t")).alias("lag_s"))
