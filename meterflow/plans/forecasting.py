"""Forecast queries and jobs over the hourly load history.

Run dates are parameters. The defaults cover the fortnight the stored
forecasts span and the day after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas, workspace
from meterflow.functions.calendar import LAST_TWO_WEEKS, WEEKDAY
from meterflow.operators import catalogue as cat
from meterflow.operators import forecast as fc
from meterflow.operators import holt_winters as hw
from meterflow.operators import training as tr
from meterflow.sources import jdbc
from meterflow.plans.history import read_history
from meterflow.sources.tables import read_table, table_path
from meterflow.streaming.batch_sink import read_batches

RUN_FIRST, RUN_LAST = "2024-04-15", "2024-04-29"
SCORED_LAST = "2024-04-28"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_hour")


def _dates(first: str, last: str) -> list:
    return tr.date_range(first, last)


def run_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history date with its ISO weekday and the earlier dates the rules use."""
    return tr.run_date_calendar(_history(spark, data_dir))


def training_days_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday rule's two training days of every history date."""
    return tr.training_days_all(_history(spark, data_dir), WEEKDAY)


def training_days_last_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """D-14 and D-7 for every history date D."""
    return tr.training_days_all(_history(spark, data_dir), LAST_TWO_WEEKS)


def scaled_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly loads above 10 kW in kW with one decimal."""
    return tr.scaled_load(_history(spark, data_dir))


def training_series(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                    last: str = RUN_LAST) -> DataFrame:
    """Each meter and run date's training values as one ordered series."""
    return tr.training_series(_history(spark, data_dir), _dates(first, last))


def training_completeness(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                          last: str = RUN_LAST) -> DataFrame:
    """Whether each meter and run date fills its 48 training slots exactly once."""
    return tr.training_completeness(_history(spark, data_dir), _dates(first, last))


def preview_training_rows(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                          last: str = RUN_LAST, n: int = 48) -> DataFrame:
    """The first 48 training rows of each meter and run date."""
    return tr.preview_training_rows(_history(spark, data_dir), _dates(first, last), n=n)


def holt_winters_models(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                        last: str = RUN_LAST) -> DataFrame:
    """One multiplicative Holt-Winters model per meter and run date (weekday rule)."""
    return fc.models(_history(spark, data_dir), _dates(first, last), every_meter=True)


def holt_winters_forecasts(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                           last: str = RUN_LAST, horizon: int = 48) -> DataFrame:
    """Each weekday-rule model extended 48 hourly steps."""
    return hw.forecast_steps(fc.models(_history(spark, data_dir), _dates(first, last)), horizon)


def holt_winters_additive(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                          last: str = RUN_LAST) -> DataFrame:
    """Additive Holt-Winters per meter and run date and its 24-hour forecast."""
    m = fc.models(_history(spark, data_dir), _dates(first, last), seasonal=hw.ADDITIVE)
    steps = hw.forecast_steps(m, 24, hw.ADDITIVE, keep=("alpha", "beta", "gamma"))
    return (steps.select("meter_id", "run_date", (F.col("h") - 1).cast("int").alias("hr"),
                    "alpha", "beta", "gamma", F.col("yhat").alias("p")))


def holt_winters_continuous_fit(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                                last: str = RUN_LAST) -> DataFrame:
    """Multiplicative Holt-Winters with parameters searched continuously in [0, 1]^3."""
    return fc.models(_history(spark, data_dir), _dates(first, last), refine=hw.refine_continuous, every_meter=True)


def holt_winters_continuous_models(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                                   last: str = RUN_LAST) -> DataFrame:
    """Multiplicative Holt-Winters with parameters searched in steps down to 0.001."""
    return fc.models(_history(spark, data_dir), _dates(first, last), refine=hw.refine_thousandths, every_meter=True)


def library_meters() -> Column:
    """Meters of the library building, by the start of their id."""
    return F.col("meter_id").startswith("LIB-")


def forecast_selected_meters(spark: SparkSession, data_dir: str, meters=library_meters, first: str = RUN_FIRST,
                             last: str = RUN_LAST) -> DataFrame:
    """The weekday forecast for some meters, by default those of the library building.

    ``meters`` may be a list of ids, a boolean Column, a function that returns one,
    or a DataFrame of ids; None means all meters.
    """
    if callable(meters):
        meters = meters()
    return fc.forecast(_history(spark, data_dir), _dates(first, last), WEEKDAY, meters)


def forecast_submeters(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                       last: str = RUN_LAST) -> DataFrame:
    """The weekday forecast for catalogue meters not at position 'Main'."""
    subs = cat.submeter_ids(read_table(spark, data_dir, "ammeter"))
    return fc.forecast(_history(spark, data_dir), _dates(first, last), WEEKDAY, subs)


def dedupe_forecast_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast table collapsed to one row per run date, hour and meter."""
    return fc.dedupe_forecast_appends(read_table(spark, data_dir, "power_hour_predict"))


def forecast_rerun_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter and run-date pairs whose repeated forecast appends disagree."""
    return fc.forecast_rerun_conflicts(read_table(spark, data_dir, "power_hour_predict"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts scored against measured loads."""
    return fc.forecast_accuracy(read_table(spark, data_dir, "power_hour_predict"), _history(spark, data_dir))


def backtest_training_rules(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                            last: str = SCORED_LAST) -> DataFrame:
    """Weekday rule against last-two-weeks rule by forecast error."""
    return fc.backtest_training_rules(_history(spark, data_dir), _dates(first, last))


def forecast_best_rule(spark: SparkSession, data_dir: str, first: str = "2024-04-22", last: str = RUN_LAST) -> DataFrame:
    """Each meter's forecast by whichever training rule did better in the week before."""
    return fc.forecast_best_rule(_history(spark, data_dir), _dates(first, last))


def forecast_intervals(spark: SparkSession, data_dir: str, first: str = "2024-04-22", last: str = RUN_LAST, coverage: str = "0.9") -> DataFrame:
    """The weekday forecast with a range for nine in ten of each meter's recent errors."""
    return fc.forecast_intervals(_history(spark, data_dir), _dates(first, last), coverage)


def reconciled_forecasts(spark: SparkSession, data_dir: str, first: str = RUN_FIRST, last: str = RUN_LAST) -> DataFrame:
    """The weekday forecast, adjusted so that main meters carry the sum of their building's others."""
    return fc.reconciled(fc.forecast(_history(spark, data_dir), _dates(first, last)), read_table(spark, data_dir, "ammeter"))


def catch_up_forecasts(spark: SparkSession, data_dir: str, first: str = RUN_FIRST, last: str = RUN_LAST, target: str | None = None) -> DataFrame:
    """Forecast only what the stored forecasts lack, and append it to the forecast table.

    ``target`` is the folder of appended forecasts; what earlier runs appended there
    counts as stored too, so a second run adds nothing. Returns the appended rows.
    """
    known = read_table(spark, data_dir, "power_hour_predict")
    if target:
        appended = read_batches(spark, target, schemas.FORECAST).select("date", "hr", F.col("Meter_id").alias("meter_id"), F.col("P").alias("p"))
        known = known.unionByName(appended)
    rows = workspace.stored(fc.missing_forecasts(_history(spark, data_dir), known, _dates(first, last)), "missing_forecasts")
    rows.write.mode("append").parquet(target or workspace.run_dir(spark, "forecast_weekday") + "/forecast")
    return rows


def forecast_job_status(spark: SparkSession, data_dir: str, first: str = RUN_FIRST, last: str = RUN_LAST) -> DataFrame:
    """Run the forecast job of both rules over both sites; list who got no forecast and why."""
    history = _history(spark, data_dir).unionByName(read_table(spark, data_dir, "power_hour_annex"))
    found = []
    for name, rule in (("weekday", WEEKDAY), ("last_two", LAST_TWO_WEEKS)):
        root = workspace.run_dir(spark, f"status_{rule}")
        forecast_job(spark, history, _dates(first, last), rule, f"{root}/forecast", f"{root}/status")
        status = spark.read.schema("meter_id string, run_date date, status string").parquet(f"{root}/status")
        found.append(status.select(F.lit(name).alias("rule"), "meter_id", "run_date", "status"))
    return found[0].union(found[1])


def load_anomalies(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                   last: str = SCORED_LAST, k: float = 3.0) -> DataFrame:
    """Measured hours far from the weekday forecast."""
    return fc.load_anomalies(_history(spark, data_dir), _dates(first, last), k)


def forecast_coverage(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                      last: str = SCORED_LAST) -> DataFrame:
    """Per run date: meters with history, stored forecasts and complete training data."""
    return fc.forecast_coverage(_history(spark, data_dir), read_table(spark, data_dir, "power_hour_predict"),
                                _dates(first, last))


def forecast_job(spark: SparkSession, history_source: str | dict | DataFrame, run_dates: Sequence | None, rule: str,
                 target: str, status_target: str, jdbc_target: dict | None = None,
                 meters=None, known_meters: DataFrame | None = None) -> DataFrame:
    """The daily forecast job: read, fit, report incomplete groups, append forecasts.

    The history is a DataFrame or is read with its declared schema, from Parquet or, given a
    dict of JDBC settings, in parallel ranges (see
    :func:`meterflow.plans.history.read_history`). Models are written once (the
    fit runs once), then the status of every group that got no forecast is
    written to ``status_target`` and the forecast rows are appended to
    ``target`` (Parquet) or, given ``jdbc_target`` (``url``, ``table``,
    ``properties``), to a database table. A rerun appends its rows again.
    ``run_dates=None`` forecasts today only, reading the clock once.
    The status covers every meter of the history; given ``known_meters``, a kept
    table of meter ids, a run reads only its training days instead of all dates.
    Returns the rows this run appended.
    """
    if run_dates is None:
        run_dates = [dt.date.today()]
    history = history_source if isinstance(history_source, DataFrame) else read_history(spark, history_source)
    models_dir = workspace.run_dir(spark, f"models_{rule}")
    fc.models(history, run_dates, rule, meters, every_meter=True, known_meters=known_meters).write.mode("overwrite").parquet(models_dir)
    fitted = spark.read.schema(hw.MODEL_SCHEMA).parquet(models_dir)
    (fitted.filter(F.col("status") != "ok").select("meter_id", "run_date", "status")
     .write.mode("append").parquet(status_target))
    rows = fc.forecast_rows(fitted)
    if jdbc_target:
        jdbc.append(rows, jdbc_target["url"], jdbc_target["table"], jdbc_target.get("properties"))
    else:
        rows.write.mode("append").parquet(target)
    return rows


def _forecast_query(spark: SparkSession, data_dir: str, rule: str, first: str, last: str,
                    target: str | None, source: str | dict | None, jdbc_target: dict | None) -> DataFrame:
    root = workspace.run_dir(spark, f"forecast_{rule}")
    return forecast_job(spark, source or table_path(data_dir, "power_hour"), _dates(first, last), rule,
                        target or f"{root}/forecast", f"{root}/status", jdbc_target)


def forecast_by_weekday(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                        last: str = RUN_LAST, target: str | None = None,
                        source: str | dict | None = None, jdbc_target: dict | None = None) -> DataFrame:
    """Forecast every meter's run-date hours from weekday-matched days; append them.

    ``source`` overrides the history (a Parquet path or JDBC settings);
    ``jdbc_target`` appends to a database table instead of Parquet.
    """
    return _forecast_query(spark, data_dir, WEEKDAY, first, last, target, source, jdbc_target)


def forecast_last_two_weeks(spark: SparkSession, data_dir: str, first: str = RUN_FIRST,
                            last: str = RUN_LAST, target: str | None = None,
                            source: str | dict | None = None, jdbc_target: dict | None = None) -> DataFrame:
    """Forecast every meter's run-date hours from the same weekday of the last two weeks."""
    return _forecast_query(spark, data_dir, LAST_TWO_WEEKS, first, last, target, source, jdbc_target)


# ----------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test suite as oracles.
# RUN_DATES_CTE lists the default run dates; WEEKDAY_TRAINING_CTE holds the
# weekday rule's training rows of those run dates.

def _training_cte(history: str = "power_hour", first: str = RUN_FIRST, last: str = RUN_LAST,
                  rule: str = WEEKDAY) -> str:
    """CTEs ``run_dates``, ``cal`` and ``tr`` (training rows) for DuckDB statements.

    ``history`` is a relation of hourly loads (a table name or a parenthesised
    query) with columns meter_id, date, hr, p.
    """
    if rule == WEEKDAY:
        first_day = ("CASE isodow(run_date) WHEN 1 THEN 7 WHEN 2 THEN 8 WHEN 6 THEN 7 WHEN 7 THEN 8 "
                     "ELSE 2 END")
        second_day = ("CASE isodow(run_date) WHEN 1 THEN 6 WHEN 2 THEN 7 WHEN 6 THEN 6 WHEN 7 THEN 7 "
                      "ELSE 1 END")
    else:
        first_day, second_day = "14", "7"
    return f"""
run_dates AS (
  SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS run_date
),
cal AS (
  SELECT run_date, 1 AS day_no, run_date - {first_day} AS train_date FROM run_dates
  UNION ALL
  SELECT run_date, 2, run_date - {second_day} FROM run_dates
),
tr AS (
  SELECT h.meter_id, c.run_date, h.date, h.hr, round(h.p / 1000, 1) AS x
  FROM {history} h JOIN cal c ON h.date = c.train_date
  WHERE h.p IS NOT NULL AND NOT isnan(h.p) AND h.p / 1000 > 10
)
"""


RUN_DATES_CTE = """
run_dates AS (
  SELECT unnest(generate_series(DATE '2024-04-15', DATE '2024-04-29', INTERVAL 1 DAY))::DATE AS run_date
)
"""

WEEKDAY_TRAINING_CTE = _training_cte()


def _models_sql(training_cte: str, seasonal: str = hw.MULTIPLICATIVE) -> str:
    """DuckDB statement of the grid-fitted Holt-Winters models over ``tr`` rows.

    A recursive CTE carries (level, trend, the last 24 seasonal factors, error
    sum) through the 48 steps for every grid triple, dropping the head of the
    season list and appending the new factor at each step.
    """
    if seasonal == hw.MULTIPLICATIVE:
        ratio, centre = "y[t] / c", "r / mean_r"
        level = "w.alpha * ok.y[w.t + 1] / w.s[1] + (1 - w.alpha) * (w.l + w.b)"
        season = "w.gamma * ok.y[w.t + 1] / ({level}) + (1 - w.gamma) * w.s[1]"
        error = "ok.y[w.t + 1] - (w.l + w.b) * w.s[1]"
    else:
        ratio, centre = "y[t] - c", "r - mean_r"
        level = "w.alpha * (ok.y[w.t + 1] - w.s[1]) + (1 - w.alpha) * (w.l + w.b)"
        season = "w.gamma * (ok.y[w.t + 1] - ({level})) + (1 - w.gamma) * w.s[1]"
        error = "ok.y[w.t + 1] - (w.l + w.b + w.s[1])"
    season = season.format(level=level)
    return f"""
WITH RECURSIVE {training_cte},
groups AS (
  SELECT meter_id, run_date, count(*) AS n_rows, count(DISTINCT (date, hr)) AS n_slots,
         list(x ORDER BY date, hr) AS y
  FROM tr GROUP BY meter_id, run_date
),
ok AS (SELECT meter_id, run_date, y FROM groups WHERE n_rows = 48 AND n_slots = 48),
cma AS (
  SELECT meter_id, run_date, y, t,
         (y[t - 12] / 2 + list_sum(y[t - 11:t + 11]) + y[t + 12] / 2) / 24 AS c
  FROM ok, range(13, 37) r(t)
),
line AS (
  SELECT meter_id, run_date, regr_slope(c, t) AS b0, regr_intercept(c, t) AS l0
  FROM cma GROUP BY meter_id, run_date
),
ratio AS (SELECT meter_id, run_date, (t - 1) % 24 AS h, {ratio} AS r FROM cma),
season0 AS (
  SELECT meter_id, run_date, list({centre} ORDER BY h) AS s0
  FROM (SELECT *, avg(r) OVER (PARTITION BY meter_id, run_date) AS mean_r FROM ratio)
  GROUP BY meter_id, run_date
),
grid AS (
  SELECT a.v AS alpha, b.v AS beta, g.v AS gamma
  FROM (VALUES (0.1::DOUBLE), (0.3), (0.5), (0.7), (0.9)) a(v),
       (VALUES (0.1::DOUBLE), (0.3), (0.5), (0.7), (0.9)) b(v),
       (VALUES (0.1::DOUBLE), (0.3), (0.5), (0.7), (0.9)) g(v)
),
walk(meter_id, run_date, alpha, beta, gamma, t, l, b, s, sse) AS (
  SELECT ok.meter_id, ok.run_date, alpha, beta, gamma, 0, l0, b0, s0, 0.0::DOUBLE
  FROM ok JOIN line USING (meter_id, run_date) JOIN season0 USING (meter_id, run_date), grid
  UNION ALL
  SELECT w.meter_id, w.run_date, w.alpha, w.beta, w.gamma, w.t + 1,
         {level},
         w.beta * (({level}) - w.l) + (1 - w.beta) * w.b,
         list_append(w.s[2:], {season}),
         w.sse + pow({error}, 2)
  FROM walk w JOIN ok USING (meter_id, run_date)
  WHERE w.t < 48
),
best AS (
  SELECT meter_id, run_date,
         arg_min({{'alpha': alpha, 'beta': beta, 'gamma': gamma, 'sse': sse, 'level': l, 'trend': b,
                   'season': s}}, (round(sse, 6), alpha, beta, gamma)) AS m
  FROM walk WHERE t = 48 AND isfinite(sse) GROUP BY meter_id, run_date
)
SELECT g.meter_id, g.run_date,
       CASE WHEN g.n_rows = 48 AND g.n_slots = 48 THEN 'ok' ELSE 'incomplete' END AS status,
       m.alpha AS alpha, m.beta AS beta, m.gamma AS gamma, m.sse AS sse, m.level AS level,
       m.trend AS trend, m.season AS season
FROM groups g LEFT JOIN best USING (meter_id, run_date)
"""


RUN_DATE_CALENDAR_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS run_date, isodow(d) AS weekday,
       strftime(d - 1, '%Y-%m-%d') AS d1, strftime(d - 2, '%Y-%m-%d') AS d2,
       strftime(d - 6, '%Y-%m-%d') AS d6, strftime(d - 7, '%Y-%m-%d') AS d7,
       strftime(d - 8, '%Y-%m-%d') AS d8, strftime(d - 14, '%Y-%m-%d') AS d14
FROM (SELECT DISTINCT date AS d FROM power_hour)
"""

TRAINING_DAYS_WEEKDAY_SQL = """
WITH d AS (SELECT DISTINCT date AS run_date FROM power_hour)
SELECT run_date, 1 AS day_no, run_date - CASE isodow(run_date) WHEN 1 THEN 7 WHEN 2 THEN 8
       WHEN 6 THEN 7 WHEN 7 THEN 8 ELSE 2 END AS train_date FROM d
UNION ALL
SELECT run_date, 2, run_date - CASE isodow(run_date) WHEN 1 THEN 6 WHEN 2 THEN 7
       WHEN 6 THEN 6 WHEN 7 THEN 7 ELSE 1 END FROM d
"""

TRAINING_DAYS_LAST_TWO_SQL = """
WITH d AS (SELECT DISTINCT date AS run_date FROM power_hour)
SELECT run_date, 1 AS day_no, run_date - 14 AS train_date FROM d
UNION ALL SELECT run_date, 2, run_date - 7 FROM d
"""

SCALED_HOURLY_LOAD_SQL = """
SELECT meter_id, date, hr, round(p / 1000, 1) AS x FROM power_hour
WHERE p IS NOT NULL AND NOT isnan(p) AND p / 1000 > 10
"""

TRAINING_SERIES_SQL = f"""
WITH {WEEKDAY_TRAINING_CTE}
SELECT meter_id, run_date, count(*)::INTEGER AS n, list(x ORDER BY date, hr, x) AS y
FROM tr GROUP BY meter_id, run_date
"""

TRAINING_COMPLETENESS_SQL = f"""
WITH {WEEKDAY_TRAINING_CTE},
g AS (SELECT meter_id, run_date, count(*) AS n_rows, count(DISTINCT (date, hr)) AS n_slots
      FROM tr GROUP BY ALL),
pairs AS (SELECT meter_id, run_date FROM (SELECT DISTINCT meter_id FROM power_hour), run_dates)
SELECT meter_id, run_date, coalesce(n_rows, 0)::INTEGER AS n_rows, coalesce(n_slots, 0)::INTEGER AS n_slots,
       CASE WHEN n_rows = 48 AND n_slots = 48 THEN 'ok' ELSE 'incomplete' END AS status,
       CASE WHEN n_rows = 48 AND n_slots = 48 THEN NULL
            WHEN coalesce(n_rows, 0) > coalesce(n_slots, 0) THEN 'duplicate' ELSE 'missing' END AS reason
FROM pairs LEFT JOIN g USING (meter_id, run_date)
"""

PREVIEW_TRAINING_ROWS_SQL = f"""
WITH {WEEKDAY_TRAINING_CTE}
SELECT * FROM (
  SELECT meter_id, run_date, row_number() OVER (PARTITION BY meter_id, run_date ORDER BY date, hr, x)::INTEGER AS rn,
         date, hr, x FROM tr)
WHERE rn <= 48
"""

DEDUPE_FORECAST_APPENDS_SQL = """
SELECT date, hr, meter_id, count(*) AS n_rows, count(DISTINCT p) AS n_values,
       CASE WHEN count(DISTINCT p) = 1 THEN min(p) END AS p
FROM power_hour_predict GROUP BY date, hr, meter_id
"""

FORECAST_RERUN_CONFLICTS_SQL = """
SELECT date, meter_id, count(*) AS n_hours, max(spread) AS max_spread
FROM (SELECT date, meter_id, hr, max(p) - min(p) AS spread FROM power_hour_predict GROUP BY ALL)
WHERE spread > 0 GROUP BY date, meter_id
"""

FORECAST_COVERAGE_SQL = f"""
WITH {WEEKDAY_TRAINING_CTE},
d AS (SELECT run_date FROM run_dates WHERE run_date <= DATE '2024-04-28'),
g AS (SELECT meter_id, run_date FROM tr GROUP BY ALL
      HAVING count(*) = 48 AND count(DISTINCT (date, hr)) = 48),
h AS (SELECT date AS run_date, count(DISTINCT meter_id) AS n FROM power_hour GROUP BY date),
s AS (SELECT TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS run_date, count(DISTINCT meter_id) AS n
      FROM power_hour_predict WHERE date = strftime(TRY_STRPTIME(date, '%Y-%m-%d'), '%Y-%m-%d') GROUP BY 1),
c AS (SELECT run_date, count(*) AS n FROM g GROUP BY run_date)
SELECT d.run_date, coalesce(h.n, 0) AS n_history, coalesce(s.n, 0) AS n_stored, coalesce(c.n, 0) AS n_complete
FROM d LEFT JOIN h USING (run_date) LEFT JOIN s USING (run_date) LEFT JOIN c USING (run_date)
"""

MODELS_WEEKDAY_SQL = _models_sql(WEEKDAY_TRAINING_CTE)

# Models of the weekday rule, with a row for every meter and run date (those
# without training rows are 'incomplete').
HOLT_WINTERS_MODELS_SQL = f"""
WITH m AS ({MODELS_WEEKDAY_SQL}),
{RUN_DATES_CTE},
pairs AS (SELECT meter_id, run_date FROM (SELECT DISTINCT meter_id FROM power_hour), run_dates)
SELECT p.meter_id, p.run_date, coalesce(m.status, 'incomplete') AS status, m.alpha, m.beta, m.gamma,
       m.sse, m.level, m.trend, m.season
FROM pairs p LEFT JOIN m USING (meter_id, run_date)
"""

HOLT_WINTERS_FORECASTS_SQL = f"""
WITH m AS ({MODELS_WEEKDAY_SQL})
SELECT meter_id, run_date, h::INTEGER AS h, (level + h * trend) * season[1 + (h - 1) % 24] AS yhat
FROM m, range(1, 49) r(h) WHERE status = 'ok'
"""

FORECAST_BY_WEEKDAY_SQL = f"""
WITH m AS ({MODELS_WEEKDAY_SQL})
SELECT strftime(run_date, '%Y-%m-%d') AS date, hr::INTEGER AS hr, meter_id AS Meter_id,
       (level + (hr + 1) * trend) * season[hr + 1] AS P
FROM m, range(0, 24) r(hr) WHERE status = 'ok'
"""

LAST_TWO_WEEKS_TRAINING_CTE = _training_cte(rule=LAST_TWO_WEEKS)

FORECAST_LAST_TWO_WEEKS_SQL = f"""
WITH m AS ({_models_sql(LAST_TWO_WEEKS_TRAINING_CTE)})
SELECT strftime(run_date, '%Y-%m-%d') AS date, hr::INTEGER AS hr, meter_id AS Meter_id,
       (level + (hr + 1) * trend) * season[hr + 1] AS P
FROM m, range(0, 24) r(hr) WHERE status = 'ok'
"""

FORECAST_SELECTED_METERS_SQL = f"""
SELECT * FROM ({FORECAST_BY_WEEKDAY_SQL}) WHERE starts_with(Meter_id, 'LIB-')
"""

HOLT_WINTERS_ADDITIVE_SQL = f"""
WITH m AS ({_models_sql(WEEKDAY_TRAINING_CTE, hw.ADDITIVE)})
SELECT meter_id, run_date, hr::INTEGER AS hr, alpha, beta, gamma, level + (hr + 1) * trend + season[hr + 1] AS p
FROM m, range(0, 24) r(hr) WHERE status = 'ok'
"""

ACTUAL_LOADS_CTE = """
act AS (
  SELECT meter_id, date, hr, min(p) / 1000 AS actual FROM power_hour WHERE p IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT p) = 1
)
"""

BACKTEST_TRAINING_RULES_SQL = f"""
WITH wk AS ({FORECAST_BY_WEEKDAY_SQL}), l2 AS ({FORECAST_LAST_TWO_WEEKS_SQL}), {ACTUAL_LOADS_CTE},
s AS (
  SELECT w.Meter_id AS meter_id, w.date::DATE AS run_date, count(*) AS n,
         avg(abs(w.P - a.actual)) AS mae_weekday, avg(abs(l.P - a.actual)) AS mae_last_two
  FROM wk w JOIN l2 l USING (date, hr, Meter_id)
  JOIN act a ON a.meter_id = w.Meter_id AND a.date = w.date::DATE AND a.hr = w.hr
  WHERE w.date <= '2024-04-28' GROUP BY 1, 2
)
SELECT meter_id, run_date, mae_weekday, mae_last_two,
       CASE WHEN mae_weekday < mae_last_two THEN 'weekday' WHEN mae_weekday > mae_last_two THEN 'last_two'
            ELSE 'tie' END AS better
FROM s WHERE n = 24
"""

LOAD_ANOMALIES_SQL = f"""
WITH m AS ({MODELS_WEEKDAY_SQL}), {ACTUAL_LOADS_CTE},
f AS (
  SELECT meter_id, run_date, hr::INTEGER AS hr, (level + (hr + 1) * trend) * season[hr + 1] AS forecast,
         sqrt(sse / 48) AS sigma
  FROM m, range(0, 24) r(hr) WHERE status = 'ok' AND run_date <= DATE '2024-04-28'
)
SELECT f.meter_id, f.run_date, f.hr, a.actual, f.forecast, a.actual - f.forecast AS residual, f.sigma
FROM f JOIN act a ON a.meter_id = f.meter_id AND a.date = f.run_date AND a.hr = f.hr
WHERE abs(a.actual - f.forecast) > 3 * f.sigma
"""

FORECAST_SUBMETERS_SQL = f"""
SELECT * FROM ({FORECAST_BY_WEEKDAY_SQL})
WHERE Meter_id IN (SELECT meter_id FROM ammeter WHERE meter_id IS NOT NULL AND position <> 'Main')
"""

FORECAST_ACCURACY_SQL = """
WITH f AS (
  SELECT meter_id, TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS d, hr, avg(p) AS forecast
  FROM (SELECT DISTINCT date, hr, meter_id, p FROM power_hour_predict) GROUP BY ALL
),
a AS (
  SELECT meter_id, date AS d, hr, min(p) / 1000 AS actual FROM power_hour WHERE p IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT p) = 1
)
SELECT strftime(d, '%Y-%m-%d') AS date, meter_id, count(*) AS n_hours,
       avg(abs(forecast - actual)) AS mae,
       100 * avg(abs(forecast - actual) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
       avg(forecast - actual) AS bias
FROM f JOIN a USING (meter_id, d, hr) WHERE d IS NOT NULL GROUP BY d, meter_id
"""

CATCH_UP_FORECASTS_SQL = f"""
SELECT f.* FROM ({FORECAST_BY_WEEKDAY_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM power_hour_predict s WHERE s.date = f.date AND s.hr = f.hr AND s.meter_id = f.Meter_id)
"""

FORECAST_INTERVALS_SQL = f"""
WITH f AS ({FORECAST_BY_WEEKDAY_SQL}), {ACTUAL_LOADS_CTE},
e AS (
  SELECT f.Meter_id, f.date::DATE AS run_date, abs(a.actual - f.P) AS error
  FROM f JOIN act a ON a.meter_id = f.Meter_id AND a.date = f.date::DATE AND a.hr = f.hr WHERE isfinite(a.actual)
),
r AS (
  SELECT d.Meter_id, d.date, list(error ORDER BY error) AS errors
  FROM (SELECT DISTINCT Meter_id, date FROM f WHERE date >= '2024-04-22') d
  JOIN e ON e.Meter_id = d.Meter_id AND e.run_date BETWEEN d.date::DATE - 7 AND d.date::DATE - 1 GROUP BY ALL
),
w AS (SELECT *, errors[(9 * (len(errors) + 1) + 9) // 10] AS width FROM r)
SELECT f.*, f.P - width AS low, f.P + width AS high, coalesce(len(errors), 0) AS n
FROM f LEFT JOIN w USING (Meter_id, date) WHERE date >= '2024-04-22'
"""

FORECAST_BEST_RULE_SQL = f"""
WITH wk AS ({FORECAST_BY_WEEKDAY_SQL}), l2 AS ({FORECAST_LAST_TWO_WEEKS_SQL}), scored AS ({BACKTEST_TRAINING_RULES_SQL}),
f AS (SELECT date, hr, Meter_id, wk.P AS p_weekday, l2.P AS p_last_two FROM wk FULL JOIN l2 USING (date, hr, Meter_id) WHERE date >= '2024-04-22'),
week AS (
  SELECT d.date, s.meter_id, count(*) AS n_days, round(avg(mae_last_two), 6) < round(avg(mae_weekday), 6) AS other
  FROM (SELECT DISTINCT date FROM f) d JOIN scored s ON s.run_date BETWEEN d.date::DATE - 7 AND d.date::DATE - 1 GROUP BY ALL
),
chosen AS (
  SELECT f.*, CASE WHEN p_last_two IS NULL OR p_weekday IS NOT NULL AND NOT coalesce(other, false) THEN 'weekday' ELSE 'last_two' END AS rule,
         coalesce(n_days, 0) AS n_days
  FROM f LEFT JOIN week USING (date, Meter_id)
)
SELECT date, hr, Meter_id, CASE rule WHEN 'weekday' THEN p_weekday ELSE p_last_two END AS P, rule, n_days FROM chosen
"""


def _status_sql(name: str, rule: str) -> str:
    """DuckDB statement of the meters of both sites that ``rule`` can't forecast."""
    both_sites = "(SELECT * FROM power_hour UNION ALL SELECT * FROM power_hour_annex)"
    models = _models_sql(_training_cte(f"(SELECT * FROM {both_sites} WHERE hr BETWEEN 0 AND 23)", rule=rule))
    return f"""
SELECT '{name}' AS rule, p.meter_id, p.run_date, CASE m.status WHEN 'ok' THEN 'no_fit' ELSE 'incomplete' END AS status
FROM (SELECT meter_id, run_date FROM (SELECT DISTINCT meter_id FROM {both_sites}), run_dates) p
LEFT JOIN ({models}) m USING (meter_id, run_date) WHERE m.alpha IS NULL
"""


FORECAST_JOB_STATUS_SQL = f"WITH {RUN_DATES_CTE} {_status_sql('weekday', WEEKDAY)} UNION ALL {_status_sql('last_two', LAST_TWO_WEEKS)}"
