"""Reports over the minute readings of the message topic.

All start from the decodable minute messages. Most first collapse each location
and minute to its last-arrived reading (the keyed store's view). Every
aggregation is algebraic (count, sum, min, max, ``max_by``) or a mergeable
sketch (``percentile_approx``), so Spark pre-aggregates inside each task and
the hot ``SUB-MAIN`` location costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.messages import MINUTE_FIELD_COUNT, field, has_fields, split_fields
from meterflow.functions.numbers import to_number
from meterflow.functions.timetext import EPOCH_NTZ, utc_text_to_seconds
from meterflow.operators.messages import latest_number, valid_minute

MINUTES_PER_DAY = 1440


def hourly_kw_per_location(messages: DataFrame) -> DataFrame:
    """Average kW per location and hour (first 13 characters of the time)."""
    per_minute = latest_number(messages, to_number(F.col("kw")))
    return (per_minute.groupBy("location", F.substring("minute", 1, 13).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_minutes"),
                 F.count("x").alias("n_kw"),
                 F.avg("x").alias("avg_kw")))


def daily_energy_per_location(messages: DataFrame) -> DataFrame:
    """Energy per location and day from the cumulative kWh register.

    First and last readings are taken by time text; ties go to the smaller
    value for the first and the larger for the last.
    """
    readings = (valid_minute(messages).withColumn("_kwh", to_number(F.col("totalkwh")))
                .filter(F.col("_kwh").isNotNull()))
    return (readings.groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min(F.struct("time", "_kwh")).alias("_first"),
                 F.max(F.struct("time", "_kwh")).alias("_last"),
                 F.min("_kwh").alias("_lo"), F.max("_kwh").alias("_hi"))
            .select("location", "day", "n_readings",
                    F.col("_first._kwh").alias("kwh_first"),
                    F.col("_last._kwh").alias("kwh_last"),
                    (F.col("_hi") - F.col("_lo")).alias("energy_kwh")))


def minute_coverage(messages: DataFrame) -> DataFrame:
    """Minutes with any valid reading per location and day, and how many are missing."""
    per_minute = (valid_minute(messages).groupBy("location", "day", "minute")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_minute.groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("n_minutes"), F.sum("_n").alias("n_messages"))
            .withColumn("missing_minutes",
                        F.greatest(F.lit(MINUTES_PER_DAY) - F.col("n_minutes"), F.lit(0)).cast("long")))


def phase_voltage_imbalance(messages: DataFrame) -> DataFrame:
    """Daily phase-voltage imbalance per location from ch1-ch3 voltages.

    Imbalance of a minute is ``100 * max |v - m| / m`` over the three phase
    voltages with mean ``m``; minutes need all 26 fields and ``m > 0``.
    """
    def imbalance(v: Column) -> Column:
        mean = (v[0] + v[1] + v[2]) / 3
        dev = F.greatest(*(F.abs(v[i] - mean) for i in range(3)))
        return F.when(mean > 0, 100 * dev / mean)

    voltages = F.transform(F.array(split_fields(F.col("body"))), lambda f: F.when(
        F.size(f) >= MINUTE_FIELD_COUNT, F.array(*(to_number(F.get(f, F.lit(n - 1))) for n in (6, 10, 14)))))
    m = (latest_number(messages, F.get(F.transform(voltages, imbalance), F.lit(0)))
         .filter(F.col("x").isNotNull()).withColumnRenamed("x", "_imb"))
    return (m.groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("n_minutes"),
                 F.avg("_imb").alias("avg_imbalance_pct"),
                 F.max("_imb").alias("max_imbalance_pct")))


def location_daily_power_factor(messages: DataFrame, low_pf: float = 0.9) -> DataFrame:
    """Daily average and lowest total power factor per location, and low minutes."""
    factor = F.when(has_fields(F.col("body"), MINUTE_FIELD_COUNT), to_number(field(F.col("body"), MINUTE_FIELD_COUNT)))
    m = latest_number(messages, factor).filter(F.col("x").isNotNull()).withColumnRenamed("x", "_pf")
    return (m.groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("n_minutes"),
                 F.avg("_pf").alias("avg_pf"), F.min("_pf").alias("min_pf"),
                 F.count(F.when(F.col("_pf") < low_pf, 1)).alias("n_below")))


def approx_kw_median_per_location(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median kW per location (rank error about 1/accuracy)."""
    r = (valid_minute(messages).withColumn("_kw", to_number(F.col("kw")))
         .filter(F.col("_kw").isNotNull()))
    return (r.groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_kw", 0.5, accuracy).alias("median_kw")))


def approx_distinct_locations_per_day(messages: DataFrame, method: str = "exact") -> DataFrame:
    """Distinct reporting locations per day of the minute topic.

    ``method='exact'`` counts distinct ``(day, location)`` pairs in two
    pre-aggregated stages, which is cheap because the pairs are few and meets any
    error bound. ``method='hll'`` uses a HyperLogLog++ sketch (about 1% error).
    """
    v = valid_minute(messages)
    if method == "hll":
        return v.groupBy("day").agg(
            F.approx_count_distinct("location", 0.01).cast("long").alias("n_locations"))
    return (v.select("day", "location").distinct().groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_locations")))


def approx_heavy_locations(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations sending at least ``min_share`` of all valid minute messages.

    Per-location counts are pre-aggregated in each task, so they are exact; the
    total is the sum of these counts and reuses their shuffle.
    """
    counts = valid_minute(messages).groupBy("location").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.select(F.sum("n_est")).scalar()
    return (counts.withColumn("_total", total)
            .filter(F.col("n_est") >= F.lit(min_share) * F.col("_total"))
            .select("location", "n_est",
                    (F.col("n_est") / F.col("_total")).alias("share_est")))


def exact_mean(x: Column, factor: int = 1) -> Column:
    """``factor`` times the mean of the values, independent of the order of summing.

    The values are summed as decimals and divided once. If one is too large for
    that or has more than ten decimals, the plain mean is taken.
    """
    exact = x.try_cast("decimal(38,10)")
    total = F.when(F.count(F.when(exact.cast("double") == x, 1)) == F.count(x), F.try_multiply(F.try_sum(exact), F.lit(factor)).cast("double"))
    return F.coalesce(total / F.count(x), F.avg(x) * factor)


def _whole_time_kw() -> Column:
    """The kW number of a reading whose time reads as ``yyyy-MM-dd HH:mm:ss``, otherwise null."""
    return F.when(utc_text_to_seconds(F.col("time"), allow_t=False).isNotNull(), to_number(F.col("kw")))


def restated_hours(messages: DataFrame, grace_s: int = 3600) -> DataFrame:
    """Hours whose mean power changed through messages that came late.

    An hour is first reported ``grace_s`` seconds after its end (UTC), from the
    messages that are there by then, and finally from all. ``n_changed`` counts the minutes that only one
    of the two reports has or whose kW differ; ``p_first`` and ``p_final`` are the
    mean loads in watts. Both reports come from one aggregation of the messages.
    """
    hour_end = utc_text_to_seconds(F.concat(F.substring("time", 1, 13), F.lit(":00:00")), allow_t=False) + 3600
    in_time = F.unix_micros("arrived_at") <= (hour_end + grace_s) * 1_000_000
    minutes = (valid_minute(messages).select("location", "minute", "seq", _whole_time_kw().alias("_x"), in_time.alias("_in_time"))
               .groupBy("location", "minute")
               .agg(F.max_by("_x", "seq").alias("final"), F.max_by("_x", F.when(F.col("_in_time"), F.col("seq"))).alias("first")))
    return (minutes.filter(F.col("final").isNotNull() | F.col("first").isNotNull())
            .groupBy("location", F.to_date(F.substring("minute", 1, 10)).alias("date"), F.substring("minute", 12, 2).cast("int").alias("hr"))
            .agg(F.count("first").alias("n_first"), F.count("final").alias("n_final"),
                 F.count(F.when(~F.col("first").eqNullSafe(F.col("final")), 1)).alias("n_changed"),
                 exact_mean(F.col("first"), 1000).alias("p_first"), exact_mean(F.col("final"), 1000).alias("p_final"))
            .filter("n_changed > 0"))


def hourly_history_from_minutes(messages: DataFrame) -> DataFrame:
    """Hourly load history ``(meter_id, date, hr, p, n_minutes)`` from the minute topic.

    Uses each location and minute's last-arrived reading whose time reads as
    ``yyyy-MM-dd HH:mm:ss`` and whose kW is a number; ``p`` is the hour's mean
    kW in watts, the unit of the meter history. The mean is exact (see
    :func:`exact_mean`), so the result does not depend on summation order. The forecast rounds these
    loads to one decimal, where an order-dependent mean could tip a value.
    """
    m = latest_number(messages, _whole_time_kw()).filter(F.col("x").isNotNull())
    return (m.groupBy(F.col("location").alias("meter_id"),
                      F.to_date("day").alias("date"),
                      F.substring("minute", 12, 2).cast("int").alias("hr"))
            .agg(exact_mean(F.col("x"), 1000).alias("p"), F.count(F.lit(1)).alias("n_minutes")))


def peak_demand_15min(messages: DataFrame, interval_s: int = 900) -> DataFrame:
    """Highest 15-minute average demand per location and day.

    Demand tariffs bill on the largest average load over fixed 15-minute
    intervals (:00, :15, :30, :45). Each location and minute counts once with
    its last-arrived reading; minutes whose time does not read or whose kW is
    not a number are left out. ``peak_interval`` is the start of the earliest
    interval reaching the peak, as ``yyyy-MM-dd HH:mm``. Interval means are
    exact (decimal sums divided once), so ties between intervals do not depend
    on summation order.
    """
    kw = F.when(utc_text_to_seconds(F.col("time")).isNotNull(), to_number(F.col("kw")))
    m = (latest_number(messages, kw).filter(F.col("x").isNotNull())
         .withColumn("_s", utc_text_to_seconds(F.concat("minute", F.lit(":00")))))
    start = F.timestamp_add("SECOND", F.floor(F.col("_s") / interval_s) * interval_s, F.expr(EPOCH_NTZ))
    per_interval = (m.groupBy("location", start.alias("_start"))
                    .agg(exact_mean(F.col("x")).alias("_avg"), F.count(F.lit(1)).alias("_n")))
    daily = (per_interval.groupBy("location", F.date_format("_start", "yyyy-MM-dd").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_intervals"), F.max("_avg").alias("peak_kw"),
                  F.min_by("_start", F.struct(-F.col("_avg"), F.col("_start"))).alias("_at")))
    return daily.select("location", "day", "n_intervals", "peak_kw",
                        F.date_format("_at", "yyyy-MM-dd HH:mm").alias("peak_interval"))
