"""Reports over the hourly load history ``(meter_id, date, hr, p)``.

``p`` is the hour's load in watts. The history may hold null loads, missing
hours, exact repeated rows and conflicting values for one hour; each report
states how it treats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import iso_weekday



def _kw():
    """The load in kW."""
    return F.col("p") / 1000


def measured(history: DataFrame) -> DataFrame:
    """Rows with a load (``p`` not null)."""
    return history.filter(F.col("p").isNotNull())


def meter_daily_completeness(history: DataFrame) -> DataFrame:
    """Per meter and day: rows, covered hours, nulls, exact repeats and conflicts.

    Two pre-aggregated stages: first per meter, day, hour and load, then per
    meter and day. ``n_conflict`` counts hours holding two or more distinct loads.
    Rows with an hour outside 0-23 count in ``n_rows`` only.
    """
    in_day = F.col("hr").between(0, 23)
    per_value = (history.groupBy("meter_id", "date", "hr", "p")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    per_hour = (per_value.groupBy("meter_id", "date", "hr")
                .agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                     F.sum(F.when(F.col("p").isNull(), F.col("_rows"))).alias("_nulls"),
                     F.count("p").alias("_values")))
    return (per_hour.groupBy("meter_id", "date")
            .agg(F.sum("_rows").alias("n_rows"),
                 F.count(F.when(in_day & (F.col("_values") > 0), 1)).alias("n_hours"),
                 F.coalesce(F.sum(F.when(in_day, F.col("_nulls"))), F.lit(0)).alias("n_null"),
                 F.coalesce(F.sum(F.when(in_day, F.col("_rows") - F.col("_distinct"))), F.lit(0)).alias("n_repeat"),
                 F.count(F.when(in_day & (F.col("_values") >= 2), 1)).alias("n_conflict"))
            .select("meter_id", "date", F.col("n_rows").cast("long"), F.col("n_hours").cast("long"),
                    F.col("n_null").cast("long"), F.col("n_repeat").cast("long"),
                    F.col("n_conflict").cast("long")))


def repair_hourly_history(history: DataFrame, weeks: int = 1) -> DataFrame:
    """One row per meter, date and hour, gaps filled from the neighbouring weeks.

    An hour with exactly one distinct finite load is measured. Any other hour gets
    the mean of the measured loads ``weeks`` weeks before and after, or the only one
    there is (``source`` 'filled'), else null ('missing'). A meter's dates run from
    its first to its last; dates on which no meter has a load are left out.
    """
    keys, days = ["meter_id", "date", "hr"], 7 * weeks
    finite = F.col("p").isNotNull() & ~F.isnan("p") & (F.abs("p") < float("inf"))
    counted = history.filter(F.col("hr").between(0, 23) & finite).groupBy(*keys).agg(F.min("p").alias("p"), F.max("p").alias("_high"))
    measured_hours = counted.filter(F.col("p") == F.col("_high")).select(*keys, "p")
    spans = counted.groupBy("meter_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    grid = (spans.select("meter_id", F.explode(F.sequence("_first", "_last")).alias("date"))
            .join(counted.select("date").distinct(), "date", "left_semi")
            .select("meter_id", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hr")))
    before, after = (F.expr(f"avg(p) over (partition by meter_id, hr order by date range between {d} following and {d} following)")
                     for d in (-days, days))
    hours = grid.join(measured_hours, keys, "left").select(*keys, "p", before.alias("_before"), after.alias("_after"))
    near = F.coalesce((F.col("_before") + F.col("_after")) / 2, "_before", "_after")
    source = F.when(F.col("p").isNotNull(), "measured").when(near.isNotNull(), "filled").otherwise("missing")
    return hours.select(*keys, F.coalesce("p", near).alias("p"), source.alias("source"))


def peak_hour_per_meter(history: DataFrame) -> DataFrame:
    """Per meter and day, the largest load and the earliest hour reaching it."""
    best = F.max(F.struct(F.col("p"), (-F.col("hr")).alias("neg_hr")))
    return (measured(history).groupBy("meter_id", "date").agg(best.alias("_b"))
            .select("meter_id", "date", (-F.col("_b.neg_hr")).alias("peak_hr"),
                    F.col("_b.p").alias("peak_p")))


def weekday_load_profile(history: DataFrame) -> DataFrame:
    """Typical load per meter, ISO weekday and hour in kW; exact repeats count once."""
    distinct = measured(history).select("meter_id", "date", "hr", "p").distinct()
    return (distinct.groupBy("meter_id", iso_weekday(F.col("date")).alias("weekday"), "hr")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(_kw()).alias("avg_kw"),
                 F.min(_kw()).alias("min_kw"), F.max(_kw()).alias("max_kw")))


def approx_load_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each meter's hourly kW."""
    q = F.percentile_approx(_kw(), [0.5, 0.95], accuracy)
    return (measured(history).groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("meter_id", "n", F.col("_q")[0].alias("p50_kw"), F.col("_q")[1].alias("p95_kw")))


def approx_distinct_meters_per_date(history: DataFrame, method: str = "exact") -> DataFrame:
    """Meters with a measured hour per date.

    ``exact`` counts distinct ``(date, meter_id)`` pairs in two pre-aggregated
    stages; ``hll`` uses a HyperLogLog++ sketch (about 1% error).
    """
    m = measured(history)
    if method == "hll":
        return m.groupBy("date").agg(
            F.approx_count_distinct("meter_id", 0.01).cast("long").alias("n_meters"))
    return (m.select("date", "meter_id").distinct().groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_meters")))


def main_vs_sub_load(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Hourly total load of main meters against the other catalogued meters.

    The history is first reduced to one row per meter and hour (exact repeats
    once, distinct conflicting loads summed), so the join never sees more than
    one row per meter-hour however many rows a meter holds. The catalogue is
    reduced to one group per meter; Spark broadcasts it when its measured size
    is under the broadcast threshold. Counting meters is then a plain count.
    """
    groups = (catalogue.filter(F.col("meter_id").isNotNull()).groupBy("meter_id")
              .agg(F.max(F.coalesce(F.col("position") == "Main", F.lit(False))).alias("_main"))
              .select("meter_id", F.when(F.col("_main"), "main").otherwise("sub").alias("grp")))
    per_hour = (measured(history).select("meter_id", "date", "hr", "p").distinct()
                .groupBy("meter_id", "date", "hr").agg(F.sum(_kw()).alias("_kw")))
    return (per_hour.join(groups, "meter_id")
            .groupBy("date", "hr", "grp")
            .agg(F.count(F.lit(1)).alias("n_meters"), F.sum("_kw").alias("total_kw")))


def daily_load_factor(history: DataFrame) -> DataFrame:
    """Load factor per meter and day: mean hourly load over peak hourly load.

    A load factor near 1 means a flat daily profile; a low one means a peaky
    meter that drives capacity. Hours with several distinct loads are left out
    (their true load is unknown), exact repeats count once, and days whose peak
    is not positive get a null factor.
    """
    hourly = (measured(history).filter(F.col("hr").between(0, 23))
              .groupBy("meter_id", "date", "hr")
              .agg(F.min("p").alias("_lo"), F.max("p").alias("_hi"))
              .filter(F.col("_lo") == F.col("_hi")))
    daily = (hourly.groupBy("meter_id", "date")
             .agg(F.count(F.lit(1)).alias("n_hours"), (F.avg("_lo") / 1000).alias("avg_kw"),
                  (F.max("_lo") / 1000).alias("peak_kw")))
    return daily.withColumn("load_factor", F.when(F.col("peak_kw") > 0, F.col("avg_kw") / F.col("peak_kw")))


def meter_hour_gaps(history: DataFrame) -> DataFrame:
    """Runs of consecutive hours without a measured load, per meter.

    A meter's measured hours (``p`` not null, hour of day 0-23) are numbered
    ``24 * days since 1970-01-01 + hr``; two measured hours more than one apart
    enclose a gap. Gaps before a meter's first or after its last measured hour
    are not reported. A missing hour makes every forecast that trains on its
    day incomplete, so this is the outage list behind incomplete forecasts.
    The window runs over distinct hours, so its size is bounded by the meter's
    time span, not by repeated rows.
    """
    hours = (measured(history).filter(F.col("hr").between(0, 23))
             .select("meter_id", (F.unix_date("date") * 24 + F.col("hr")).alias("_i")).distinct())
    w = Window.partitionBy("meter_id").orderBy("_i")
    gaps = (hours.withColumn("_prev", F.lag("_i").over(w))
            .filter(F.col("_i") - F.col("_prev") > 1))

    def stamp(i):
        return F.format_string("%s %02d:00", F.date_from_unix_date(F.floor(i / 24).cast("int")).cast("string"),
                               (i % 24).cast("int"))

    return gaps.select("meter_id", stamp(F.col("_prev") + 1).alias("gap_start"),
                       stamp(F.col("_i") - 1).alias("gap_end"),
                       (F.col("_i") - F.col("_prev") - 1).cast("long").alias("missing_hours"))


def unify_history(history: DataFrame, most: float = 1e9) -> DataFrame:
    """Hourly rows with ``fault``, which tells why a row or its load can't be used as it is.

    The forecast reads hours 0 to 23. Hour 24 is midnight written another way: it
    becomes hour 0 of the same date if the meter has no row for that hour; otherwise
    the row only closes the day (``closing hour``). Other hours are ``hour out of
    range``. A load that is not a finite number or beyond ``most`` watts is a
    ``register fault`` and becomes null. Only rows at hour 24 are joined, so a meter with many
    rows costs nothing more.
    """
    midnight = history.filter("hr = 24").join(history.filter("hr = 0").select("meter_id", "date").distinct().withColumn("_closed", F.lit(True)), ["meter_id", "date"], "left")
    rows = history.filter("hr is null or hr <> 24").withColumn("_closed", F.lit(None).cast("boolean")).unionByName(midnight)
    faulty = F.col("p").isNotNull() & ~(F.abs("p") <= most) | F.isnan("p")
    fault = (F.when((F.col("hr") == 24) & F.col("_closed"), "closing hour").when(F.col("hr").between(0, 24), F.when(faulty, "register fault"))
             .otherwise("hour out of range"))
    hr = F.when((F.col("hr") == 24) & F.col("_closed").isNull(), 0).otherwise(F.col("hr")).cast("int")
    return rows.select("meter_id", "date", hr.alias("hr"), F.when(~F.coalesce(faulty, F.lit(False)), F.col("p")).alias("p"), F.col("p").alias("raw_p"), fault.alias("fault"))
