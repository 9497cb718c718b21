"""Training data of the forecast: run dates, training days and series.

For each run date D a rule (see :mod:`meterflow.functions.calendar`) picks two
earlier days. Training rows are the history rows of those days with a load
above 10 kW, strictly and before rounding, scaled to kW with one decimal
(half away from zero). A meter and run date is complete when the training rows
fill each of the 48 (day, hour) slots exactly once.

Run dates are a parameter: a list turned into a tiny calendar of
``2 * len(run_dates)`` rows. The
history scan only reads the training days (the date filter reaches Parquet).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import WEEKDAY, training_offsets

MIN_LOAD_KW = 10.0
SLOTS = 48


def date_range(first: str, last: str) -> list[dt.date]:
    """Every date from ``first`` to ``last`` inclusive (``yyyy-MM-dd``)."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _as_dates(run_dates: Iterable) -> list[dt.date]:
    out = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in run_dates]
    return sorted(set(out))


def training_days(dates: DataFrame, rule: str = WEEKDAY) -> DataFrame:
    """``(run_date, day_no, train_date)``, two rows per run date in ``dates.run_date``."""
    off = training_offsets(F.col("run_date"), rule)
    return dates.select(
        "run_date", F.posexplode(off).alias("day_no", "_back")).select(
        "run_date", (F.col("day_no") + 1).cast("int").alias("day_no"),
        F.date_sub("run_date", F.col("_back")).alias("train_date"))


def calendar(spark: SparkSession, run_dates: Sequence, rule: str = WEEKDAY) -> DataFrame:
    """The training calendar of a list of run dates.

    Made from one row, so Spark knows that it is small and broadcasts it by itself.
    """
    dates = F.array(*map(F.lit, _as_dates(run_dates))).cast("array<date>")
    return training_days(spark.range(1).select(F.explode(dates).alias("run_date")), rule)


def train_dates_of(run_dates: Sequence, rule: str = WEEKDAY) -> list[dt.date]:
    """All training days of the run dates, for pruning the history scan."""
    from meterflow.functions.calendar import LAST_TWO_WEEKS_OFFSETS, WEEKDAY_OFFSETS
    out = set()
    for d in _as_dates(run_dates):
        offs = LAST_TWO_WEEKS_OFFSETS if rule != WEEKDAY else WEEKDAY_OFFSETS[d.isoweekday()]
        out.update(d - dt.timedelta(days=o) for o in offs)
    return sorted(out)


def scaled_load(history: DataFrame) -> DataFrame:
    """History rows above 10 kW with ``x`` = kW rounded half up to one decimal.

    Null and NaN loads are dropped; repeated rows stay repeated.
    """
    kw = F.col("p") / 1000
    return (history.filter(F.col("p").isNotNull() & ~F.isnan("p") & (kw > MIN_LOAD_KW))
            .select("meter_id", "date", "hr", F.round(kw, 1).alias("x")))


def training_rows(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY,
                  meters=None) -> DataFrame:
    """``(meter_id, run_date, day_no, date, hr, x)`` for every run date.

    ``meters`` limits the meters: a list of ids, a boolean Column over the
    history, or a one-column DataFrame of ids (semi-joined).
    """
    spark = history.sparkSession
    history = history.filter(F.col("date").isin(train_dates_of(run_dates, rule)))
    history = restrict_meters(history, meters)
    return (scaled_load(history).join(calendar(spark, run_dates, rule), F.col("date") == F.col("train_date"))
            .select("meter_id", "run_date", "day_no", "date", "hr", "x"))


def restrict_meters(history: DataFrame, meters) -> DataFrame:
    """Keep the history of the given meters (see :func:`training_rows`)."""
    if meters is None:
        return history
    if isinstance(meters, DataFrame):
        ids = meters.select(F.col(meters.columns[0]).alias("meter_id"))
        return history.join(ids, "meter_id", "left_semi")
    if isinstance(meters, Column):
        return history.filter(meters)
    return history.filter(F.col("meter_id").isin(list(meters)))


def training_groups(rows: DataFrame, with_series: bool = True) -> DataFrame:
    """One row per meter and run date with counts, status and the series.

    Two pre-aggregated stages: per slot (meter, run date, day, hour), then per
    group. Rows with an hour outside 0-23 fill no slot and are not counted.
    ``y`` is gathered from distinct slots only, so it never holds
    more than 48 values whatever the history repeats; it is the series in
    (date, hr) order and is only meaningful when ``status`` is 'ok'. Without
    ``with_series`` only the counts are computed and ``y`` is empty.
    """
    slots = (rows.filter(F.col("hr").between(0, 23)).groupBy("meter_id", "run_date", "date", "hr")
             .agg(F.count(F.lit(1)).alias("_n"), F.first("x").alias("x")))
    series = (F.sort_array(F.collect_list(F.struct("date", "hr", "x"))) if with_series
              else F.array().cast("array<struct<date:date,hr:int,x:double>>"))
    g = (slots.groupBy("meter_id", "run_date")
         .agg(F.sum("_n").cast("int").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("n_slots"),
              series.alias("_s")))
    ok = (F.col("n_rows") == SLOTS) & (F.col("n_slots") == SLOTS)
    return g.select(
        "meter_id", "run_date", "n_rows", "n_slots",
        F.when(ok, "ok").otherwise("incomplete").alias("status"),
        F.when(ok, None).when(F.col("n_rows") > F.col("n_slots"), "duplicate")
        .otherwise("missing").alias("reason"),
        F.transform("_s", lambda s: s["x"]).alias("y"))


def all_groups(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY, meters=None,
               with_series: bool = True, known_meters: DataFrame | None = None) -> DataFrame:
    """Training groups for every meter of the history and every run date.

    Like :func:`training_groups`, plus a row for each meter and run date
    without any training row ('incomplete', 'missing', empty series). Every
    meter is paired with the run-date list by ``explode`` of a literal array,
    then left-joined to the groups on the same keys. ``known_meters``, a table with
    the column ``meter_id``, saves reading every date of the history for its meters.
    """
    dates = _as_dates(run_dates)
    history = restrict_meters(history, meters)
    groups = training_groups(training_rows(history, dates, rule), with_series)
    known = history if known_meters is None else restrict_meters(known_meters, meters)
    pairs = known.select("meter_id").distinct().select(
        "meter_id", F.explode(F.array(*[F.lit(d) for d in dates])).alias("run_date"))
    out = pairs.join(groups, ["meter_id", "run_date"], "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("int")
    n_slots = F.coalesce(F.col("n_slots"), F.lit(0)).cast("int")
    ok = (n_rows == SLOTS) & (n_slots == SLOTS)
    return out.select(
        "meter_id", "run_date", n_rows.alias("n_rows"), n_slots.alias("n_slots"),
        F.when(ok, "ok").otherwise("incomplete").alias("status"),
        F.when(ok, None).when(n_rows > n_slots, "duplicate").otherwise("missing").alias("reason"),
        F.coalesce(F.col("y"), F.array().cast("array<double>")).alias("y"))


def training_completeness(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY) -> DataFrame:
    """Per meter of the history and run date: training rows, slots, status, reason."""
    return all_groups(history, run_dates, rule, with_series=False).drop("y")


def training_series(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY) -> DataFrame:
    """Every training value of a meter and run date, ordered by (date, hr, x).

    Holds the group's rows themselves, repeats included; a group is the
    meter's rows on two days.
    """
    rows = training_rows(history, run_dates, rule)
    return (rows.groupBy("meter_id", "run_date")
            .agg(F.sort_array(F.collect_list(F.struct("date", "hr", "x"))).alias("_s"))
            .select("meter_id", "run_date", F.size("_s").cast("int").alias("n"),
                    F.transform("_s", lambda s: s["x"]).alias("y")))


def preview_training_rows(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY,
                          n: int = 48) -> DataFrame:
    """The first ``n`` training rows of each meter and run date in time order.

    A per-group top-k: rows are numbered within (meter, run date) and the
    window's rank limit keeps at most ``n`` per group in each task.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("meter_id", "run_date").orderBy("date", "hr", "x")
    return (training_rows(history, run_dates, rule)
            .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
            .select("meter_id", "run_date", F.col("rn").cast("int"), "date", "hr", "x"))


def run_date_calendar(history: DataFrame) -> DataFrame:
    """Every date of the history with its ISO weekday and the dates the rules use."""
    from meterflow.functions.calendar import date_text, iso_weekday
    d = history.select(F.col("date").alias("run_date")).distinct()
    back = {f"d{k}": date_text(F.date_sub("run_date", k)) for k in (1, 2, 6, 7, 8, 14)}
    return d.select(date_text(F.col("run_date")).alias("run_date"),
                    iso_weekday(F.col("run_date")).alias("weekday"),
                    *[c.alias(name) for name, c in back.items()])


def training_days_all(history: DataFrame, rule: str = WEEKDAY) -> DataFrame:
    """The two training days of every date of the history under ``rule``."""
    return training_days(history.select(F.col("date").alias("run_date")).distinct(), rule)
