"""Day-ahead load forecasts and their evaluation.

The forecast of a run date D is one lazy plan: prune the history scan to the
training days, join the tiny broadcast calendar, aggregate each meter and run
date into a 48-value series (one shuffle), fit Holt-Winters in Arrow batches,
and explode the 24 hours of D. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import workspace
from meterflow.functions.calendar import LAST_TWO_WEEKS, WEEKDAY, date_text
from meterflow.operators import holt_winters as hw
from meterflow.operators.catalogue import is_submeter
from meterflow.operators.training import _as_dates, all_groups, training_groups, training_rows

HOURS = 24


def models(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY, meters=None,
           seasonal: str = hw.MULTIPLICATIVE, refine: Callable | None = None,
           every_meter: bool = False, known_meters: DataFrame | None = None) -> DataFrame:
    """One Holt-Winters model row per meter and run date.

    Incomplete groups keep a row with status 'incomplete' and null model. By
    default only meters with training rows appear; ``every_meter`` adds a row
    for every meter of the history, or of ``known_meters``, and run date (one more join).
    """
    if every_meter:
        groups = all_groups(history, run_dates, rule, meters, known_meters=known_meters)
    else:
        groups = training_groups(training_rows(history, run_dates, rule, meters))
    return hw.fit_models(groups, seasonal=seasonal, refine=refine)


def forecast_rows(fitted: DataFrame, seasonal: str = hw.MULTIPLICATIVE) -> DataFrame:
    """Rows ``(date, hr, Meter_id, P)`` for hours 0-23 of each model's run date."""
    steps = hw.forecast_steps(fitted, HOURS, seasonal)
    return steps.select(date_text(F.col("run_date")).alias("date"),
                        (F.col("h") - 1).cast("int").alias("hr"),
                        F.col("meter_id").alias("Meter_id"), F.col("yhat").alias("P"))


def forecast(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY, meters=None) -> DataFrame:
    """The run dates' 24 hourly forecasts for every complete meter (kW, unrounded)."""
    return forecast_rows(models(history, run_dates, rule, meters))


def forecast_with_status(history: DataFrame, run_dates: Sequence, rule: str = WEEKDAY,
                         meters=None) -> tuple[DataFrame, DataFrame]:
    """The model table and its forecast rows, sharing one fit when cached."""
    fitted = models(history, run_dates, rule, meters)
    return fitted, forecast_rows(fitted)


def actual_loads(history: DataFrame) -> DataFrame:
    """``(meter_id, date, hr, actual)`` in kW for hours with exactly one distinct load."""
    return (history.filter(F.col("p").isNotNull())
            .groupBy("meter_id", "date", "hr")
            .agg(F.min("p").alias("_lo"), F.max("p").alias("_hi"))
            .filter(F.col("_lo") == F.col("_hi"))
            .select("meter_id", "date", "hr", (F.col("_lo") / 1000).alias("actual")))


def stored_forecasts(predict: DataFrame) -> DataFrame:
    """Stored forecast per meter, date and hour: the mean of its distinct values."""
    d = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    return (predict.select("meter_id", d.alias("date"), "hr", "p").distinct()
            .groupBy("meter_id", "date", "hr").agg(F.avg("p").alias("forecast"))
            .filter(F.col("date").isNotNull()))


def forecast_accuracy(predict: DataFrame, history: DataFrame) -> DataFrame:
    """MAE, MAPE and bias of stored forecasts against later measured loads.

    Both sides are aggregated on (meter_id, date, hr), the join keys, so the
    join reuses their hash partitioning.
    """
    both = stored_forecasts(predict).join(actual_loads(history), ["meter_id", "date", "hr"])
    err = F.col("forecast") - F.col("actual")
    ape = F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))
    return (both.groupBy("date", "meter_id")
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(err)).alias("mae"),
                 (F.avg(ape) * 100).alias("mape"), F.avg(err).alias("bias"))
            .select(date_text(F.col("date")).alias("date"), "meter_id", "n_hours", "mae", "mape", "bias"))


def _hourly(fc: DataFrame, name: str) -> DataFrame:
    return fc.select(F.col("Meter_id").alias("meter_id"),
                     F.to_date("date").alias("run_date"), "hr", F.col("P").alias(name))


def _scored_rules(weekday: DataFrame, last_two: DataFrame, history: DataFrame, run_dates: Sequence) -> DataFrame:
    """The error of both rules' forecasts of the run dates, as in :func:`backtest_training_rules`."""
    wk, l2 = _hourly(weekday, "f_weekday"), _hourly(last_two, "f_last_two")
    act = actual_loads(history.filter(F.col("date").isin(_as_dates(run_dates)))).withColumnRenamed(
        "date", "run_date")
    j = wk.join(l2, ["meter_id", "run_date", "hr"]).join(act, ["meter_id", "run_date", "hr"])
    out = (j.groupBy("meter_id", "run_date")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.avg(F.abs(F.col("f_weekday") - F.col("actual"))).alias("mae_weekday"),
                F.avg(F.abs(F.col("f_last_two") - F.col("actual"))).alias("mae_last_two"))
           .filter(F.col("_n") == HOURS))
    better = (F.when(F.col("mae_weekday") < F.col("mae_last_two"), "weekday")
              .when(F.col("mae_weekday") > F.col("mae_last_two"), "last_two").otherwise("tie"))
    return out.select("meter_id", "run_date", "mae_weekday", "mae_last_two", better.alias("better"))


def backtest_training_rules(history: DataFrame, run_dates: Sequence) -> DataFrame:
    """Mean absolute error of both training rules per meter and run date.

    Only meters and run dates where both rules forecast and all 24 hours of the
    run date have an actual load are scored.
    """
    return _scored_rules(forecast(history, run_dates, WEEKDAY), forecast(history, run_dates, LAST_TWO_WEEKS), history, run_dates)


def _days_before(dates: Sequence[dt.date], days: int) -> list[dt.date]:
    return sorted({d - dt.timedelta(days=k) for d in dates for k in range(1, days + 1)})


def _of(forecasts: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    return forecasts.filter(F.col("date").isin([d.isoformat() for d in dates]))


def forecast_best_rule(history: DataFrame, run_dates: Sequence, days: int = 7) -> DataFrame:
    """The forecast of the training rule that did better over the ``days`` before each run date.

    ``n_days`` counts the scored days. The weekday rule wins ties and stands in where
    nothing was scored; the other rule steps in where the preferred one has no forecast.
    Each rule is fitted once for all dates, scored or forecast.
    """
    dates = _as_dates(run_dates)
    scored = _days_before(dates, days)
    wk, l2 = (workspace.stored(forecast(history, [*scored, *dates], rule), f"forecasts_{rule}") for rule in (WEEKDAY, LAST_TWO_WEEKS))
    score = (_scored_rules(_of(wk, scored), _of(l2, scored), history, scored)
             .select("meter_id", "mae_weekday", "mae_last_two",
                     F.explode(F.sequence(F.date_add("run_date", 1), F.date_add("run_date", days))).alias("run_date"))
             .groupBy("meter_id", "run_date")
             .agg(F.count(F.lit(1)).alias("n_days"),
                  (F.round(F.avg("mae_last_two"), 6) < F.round(F.avg("mae_weekday"), 6)).alias("_other")))
    both = _hourly(_of(wk, dates), "_weekday").join(_hourly(_of(l2, dates), "_last_two"), ["meter_id", "run_date", "hr"], "full")
    weekday = F.col("_last_two").isNull() | (F.col("_weekday").isNotNull() & ~F.coalesce("_other", F.lit(False)))
    return both.join(score, ["meter_id", "run_date"], "left").select(
        date_text(F.col("run_date")).alias("date"), "hr", F.col("meter_id").alias("Meter_id"),
        F.when(weekday, F.col("_weekday")).otherwise(F.col("_last_two")).alias("P"),
        F.when(weekday, "weekday").otherwise("last_two").alias("rule"), F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"))


def forecast_intervals(history: DataFrame, run_dates: Sequence, coverage: str = "0.9", days: int = 7) -> DataFrame:
    """The weekday forecast with a range that holds ``coverage`` of the meter's recent errors.

    The errors are those of the forecasts for the ``days`` before each run date, as far
    as the hours have one finite load; ``n`` counts them. The range reaches as far to
    both sides as the error that stands at place ``coverage * (n + 1)``, rounded up, in
    ascending order; with too few errors it is null. If errors keep to their past
    spread, a new hour falls inside with at least that probability. ``coverage`` is
    decimal text, so that the place is exact. A meter has at most ``24 * days`` errors.
    """
    dates, share = _as_dates(run_dates), Fraction(coverage)
    if not 0 < share <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    scored = _days_before(dates, days)
    made = workspace.stored(forecast(history, [*scored, *dates]), "forecasts_weekday")
    actual = actual_loads(history.filter(F.col("date").isin(scored))).filter(F.abs("actual") < float("inf")).withColumnRenamed("date", "run_date")
    daily = (_hourly(_of(made, scored), "_forecast").join(actual, ["meter_id", "run_date", "hr"])
             .groupBy("meter_id", "run_date").agg(F.collect_list(F.abs(F.col("actual") - F.col("_forecast"))).alias("_errors")))
    recent = (daily.select("meter_id", "_errors", F.explode(F.sequence(F.date_add("run_date", 1), F.date_add("run_date", days))).alias("run_date"))
              .groupBy("meter_id", "run_date").agg(F.sort_array(F.flatten(F.collect_list("_errors"))).alias("_errors"))
              .select(F.col("meter_id").alias("Meter_id"), date_text(F.col("run_date")).alias("date"), "_errors"))
    n = F.coalesce(F.size("_errors"), F.lit(0)).cast("long")
    place = F.expr(f"int(({share.numerator} * (size(_errors) + 1L) + {share.denominator - 1}) div {share.denominator})")
    width = F.get("_errors", place - 1)
    return (_of(made, dates).join(recent, ["Meter_id", "date"], "left")
            .select("date", "hr", "Meter_id", "P", (F.col("P") - width).alias("low"), (F.col("P") + width).alias("high"),
                    F.when(F.col("_errors").isNull(), 0).otherwise(n).cast("long").alias("n")))


def missing_forecasts(history: DataFrame, stored: DataFrame, run_dates: Sequence) -> DataFrame:
    """The weekday forecast's rows whose date, hour and meter no row of ``stored`` has.

    Only meters and run dates that lack an hour are fitted.
    """
    dates = _as_dates(run_dates)
    known = _of(stored, dates).select("date", "hr", F.col("meter_id").alias("Meter_id")).distinct()
    whole = (known.filter(F.col("hr").between(0, HOURS - 1)).groupBy("date", "Meter_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == HOURS)
             .select(F.to_date("date").alias("run_date"), F.col("Meter_id").alias("meter_id")))
    groups = training_groups(training_rows(history, dates)).join(whole, ["run_date", "meter_id"], "left_anti")
    return forecast_rows(hw.fit_models(groups)).join(known, ["date", "hr", "Meter_id"], "left_anti").select("date", "hr", "Meter_id", "P")


def reconciled(forecasts: DataFrame, catalogue: DataFrame, building=None) -> DataFrame:
    """Forecasts adjusted so that each building's main meters carry the sum of its other meters.

    ``P`` becomes ``reconciled``, the nearest loads that add up in every hour, where a
    meter's squared change is divided by its load: the errors of larger loads are
    larger. This moves all main meters of a building by one factor and all others by
    another, so positive loads stay positive. ``building`` is a Column over
    ``meter_id``, by default its text before the first hyphen. ``part`` is ``main`` for
    meters that the catalogue lists at position Main, ``sub`` for others that it lists,
    and null for the rest. Buildings without a forecast for both parts keep theirs.
    """
    parts = (catalogue.filter(F.col("meter_id").isNotNull()).groupBy(F.col("meter_id").alias("Meter_id"))
             .agg(F.when(F.max(~is_submeter(F.col("position")) & F.col("position").isNotNull()), "main").otherwise("sub").alias("part")))
    hour = Window.partitionBy("date", "hr", "building")
    main, sub = (F.sum(F.when(F.col("part") == part, F.col("P"))).over(hour) for part in ("main", "sub"))
    size = [F.sum(F.when(F.col("part") == part, F.abs("P"))).over(hour) for part in ("main", "sub")]
    rows = (forecasts.join(parts, "Meter_id", "left").withColumn("building", F.substring_index("Meter_id", "-", 1) if building is None else building)
            .withColumns({"_gap": main - sub, "_size": size[0] + size[1]}))
    change = F.abs("P") * F.col("_gap") / F.nullif("_size", F.lit(0.0))
    adjusted = F.when(F.col("part") == "main", F.col("P") - change).when(F.col("part") == "sub", F.col("P") + change)
    return rows.select("date", "hr", "Meter_id", "building", "part", "P", F.coalesce(adjusted, "P").alias("reconciled"))


def load_anomalies(history: DataFrame, run_dates: Sequence, k: float = 3.0) -> DataFrame:
    """Measured hours departing from the weekday forecast by more than k sigma.

    ``sigma = sqrt(sse / 48)`` is the model's in-sample one-step error.
    """
    fitted = models(history, run_dates, WEEKDAY)
    steps = hw.forecast_steps(fitted, HOURS, keep=("sse",)).select(
        "meter_id", "run_date", (F.col("h") - 1).cast("int").alias("hr"), F.col("yhat").alias("forecast"),
        F.sqrt(F.col("sse") / 48).alias("sigma"))
    act = actual_loads(history.filter(F.col("date").isin(_as_dates(run_dates)))).withColumnRenamed(
        "date", "run_date")
    j = steps.join(act, ["meter_id", "run_date", "hr"])
    resid = F.col("actual") - F.col("forecast")
    return (j.filter(F.abs(resid) > F.lit(k) * F.col("sigma"))
            .select("meter_id", "run_date", "hr", "actual", "forecast", resid.alias("residual"), "sigma"))


def forecast_coverage(history: DataFrame, predict: DataFrame, run_dates: Sequence) -> DataFrame:
    """Per run date: meters with history, meters stored earlier, meters forecastable."""
    dates = _as_dates(run_dates)
    hist = (history.filter(F.col("date").isin(dates)).select(F.col("date").alias("run_date"), "meter_id")
            .distinct().groupBy("run_date").agg(F.count(F.lit(1)).alias("n_history")))
    texts = [d.isoformat() for d in dates]
    stored = (predict.filter(F.col("date").isin(texts)).select("date", "meter_id").distinct()
              .groupBy(F.to_date("date").alias("run_date")).agg(F.count(F.lit(1)).alias("n_stored")))
    complete = (training_groups(training_rows(history, dates), with_series=False).filter(F.col("status") == "ok")
                .groupBy("run_date").agg(F.count(F.lit(1)).alias("n_complete")))
    spark = history.sparkSession
    base = spark.createDataFrame([(d,) for d in dates], "run_date date")
    out = base.join(hist, "run_date", "left").join(stored, "run_date", "left").join(complete, "run_date", "left")
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("n_history", "n_stored", "n_complete")])


def dedupe_forecast_appends(predict: DataFrame) -> DataFrame:
    """One row per (date, hr, meter_id) of the forecast table; p only if all agree."""
    per_value = predict.groupBy("date", "hr", "meter_id", "p").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("date", "hr", "meter_id")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"), F.first("p").alias("_p"))
            .select("date", "hr", "meter_id", F.col("n_rows").cast("long"), F.col("n_values").cast("long"),
                    F.when(F.col("n_values") == 1, F.col("_p")).alias("p")))


def forecast_rerun_conflicts(predict: DataFrame) -> DataFrame:
    """Meter and run-date pairs whose repeated appends disagree, with the spread."""
    spread = (predict.groupBy("date", "meter_id", "hr")
              .agg((F.max("p") - F.min("p")).alias("_spread"))
              .filter(F.col("_spread") > 0))
    return spread.groupBy("date", "meter_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.max("_spread").alias("max_spread"))
