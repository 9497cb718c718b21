"""Queries and jobs over the message topic and the keyed minute table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas, workspace
from meterflow.operators import asof
from meterflow.operators import messages as ops
from meterflow.operators import minute_rollups as rollups
from meterflow.operators import store
from meterflow.operators.forecast import forecast
from meterflow.operators.training import date_range
from meterflow.sources.tables import read_parquet, read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_messages")


def decode_minute_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute message split into time, location, kW and total kWh, with validity."""
    return ops.decode_minute_messages(_messages(spark, data_dir))


def minute_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table's row key of every decodable minute message."""
    return ops.minute_row_keys(_messages(spark, data_dir))


def latest_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived reading per location and minute, as the keyed table holds it."""
    return ops.latest_per_minute(_messages(spark, data_dir))


def decode_cc_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CC message split into time, meter id, V, I, PF and P."""
    return ops.decode_cc_messages(_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return ops.duplicate_messages(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str, max_delay_s: int = 3600) -> DataFrame:
    """Minute messages arriving more than an hour after their reported time."""
    return ops.late_messages(_messages(spark, data_dir), max_delay_s)


def hourly_kw_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average kW per location and hour from the last reading of each minute."""
    return rollups.hourly_kw_per_location(_messages(spark, data_dir))


def daily_energy_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per location from the cumulative kWh register."""
    return rollups.daily_energy_per_location(_messages(spark, data_dir))


def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes covered and missing per location and day."""
    return rollups.minute_coverage(_messages(spark, data_dir))


def phase_voltage_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily phase-voltage imbalance per location."""
    return rollups.phase_voltage_imbalance(_messages(spark, data_dir))


def location_daily_power_factor(spark: SparkSession, data_dir: str, low_pf: float = 0.9) -> DataFrame:
    """Daily average and lowest power factor per location."""
    return rollups.location_daily_power_factor(_messages(spark, data_dir), low_pf)


def approx_kw_median_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median kW per location."""
    return rollups.approx_kw_median_per_location(_messages(spark, data_dir))


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting locations per day."""
    return rollups.approx_distinct_locations_per_day(_messages(spark, data_dir))


def approx_heavy_locations(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Locations sending at least 1% of valid minute messages."""
    return rollups.approx_heavy_locations(_messages(spark, data_dir), min_share)


def peak_demand_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest 15-minute average demand per location and day."""
    return rollups.peak_demand_15min(_messages(spark, data_dir))


def hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly load history built from the minute topic (not written)."""
    return rollups.hourly_history_from_minutes(_messages(spark, data_dir))


def hourly_history_from_minutes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the hourly history from the minute topic and write it partitioned by date.

    Returns the written table. ``target`` defaults to a new folder under the
    shared checkpoint folder.
    """
    target = target or workspace.run_dir(spark, "hourly_history") + "/power_hour"
    hourly = rollups.hourly_history_from_minutes(_messages(spark, data_dir))
    hourly.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(target)
    return spark.read.schema(hourly.schema).parquet(target).select("meter_id", "date", "hr", "p", "n_minutes")


def forecast_from_minute_history(spark: SparkSession, data_dir: str,
                                 first: str = "2024-04-24", last: str = "2024-04-29") -> DataFrame:
    """The weekday-rule forecast of every location from its minute-built history."""
    history = rollups.hourly_history_from_minutes(_messages(spark, data_dir)).select(
        "meter_id", "date", "hr", "p")
    return forecast(history, date_range(first, last))


def minute_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed minute table as wide-column cells."""
    return store.minute_store_cells(read_table(spark, data_dir, "minute_store"))


def store_topic_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys on which the keyed minute table and the message topic disagree."""
    return store.store_differences(read_table(spark, data_dir, "minute_store"), _messages(spark, data_dir))


def cc_minute_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CC message with the supply's minute reading just before it."""
    return asof.cc_with_supply(_messages(spark, data_dir))


def restated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose average power was changed by messages that came over an hour late."""
    return rollups.restated_hours(_messages(spark, data_dir))


def backfill_minute_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fill the gaps of the keyed table from landed minute snapshots; write a new version.

    Recovers readings whose messages never reached the topic. Returns the written
    table, with ``added`` true for the rows that were missing.
    """
    filled = store.backfill_store(read_table(spark, data_dir, "minute_store"), read_table(spark, data_dir, "minute_payloads"))
    target = target or workspace.run_dir(spark, "minute_store") + "/filled"
    filled.write.mode("overwrite").parquet(target)
    return read_parquet(spark, target, filled.schema)


def merge_messages_into_store(spark: SparkSession, data_dir: str, store_path: str | None = None,
                              target: str | None = None) -> DataFrame:
    """Upsert all valid minute messages into the keyed table; write a new version.

    The merged table goes to ``target`` (by default a new folder), never to the
    folder being read. Returns the written table.
    """
    source = store_path or f"{data_dir.rstrip('/')}/minute_store.parquet"
    target = target or workspace.run_dir(spark, "minute_store") + "/v1"
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("the merged table must not overwrite the table being read")
    merged = store.merge_messages_into_store(read_parquet(spark, source, schemas.MINUTE_STORE),
                                             _messages(spark, data_dir))
    merged.write.mode("overwrite").parquet(target)
    return read_parquet(spark, target, schemas.MINUTE_STORE)


# ----------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test suite as oracles.
# VALID_MINUTE_CTE states which messages are decodable minute messages.

VALID_MINUTE_CTE = r"""
m AS (
  SELECT seq, topic, key, value, arrived_at,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM meter_messages WHERE topic = 'power_minute'
),
v AS (
  SELECT seq, key, value, arrived_at, f, f[1] AS time, f[2] AS location, f[3] AS kw,
         f[4] AS totalkwh, f[2] || '_' || left(f[1], 16) AS row_key,
         left(f[1], 16) AS minute, left(f[1], 10) AS day
  FROM m WHERE value IS NOT NULL AND len(f) >= 4 AND length(f[1]) >= 16
),
lm AS (
  SELECT location, minute, arg_max(time, seq) AS time, arg_max(kw, seq) AS kw,
         arg_max(totalkwh, seq) AS totalkwh, arg_max(f, seq) AS f, max(seq) AS seq
  FROM v GROUP BY location, minute
)
"""


def _num(x: str) -> str:
    """DuckDB text-to-number with the library's finite-decimal rule."""
    return (f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)")


DECODE_MINUTE_MESSAGES_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT m.seq, v.seq IS NOT NULL AS valid, v.time, v.location, v.kw, v.totalkwh
FROM m LEFT JOIN v USING (seq)
"""

MINUTE_ROW_KEYS_SQL = f"WITH {VALID_MINUTE_CTE} SELECT seq, row_key FROM v"

LATEST_PER_MINUTE_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT row_key, max(seq) AS seq, arg_max(time, seq) AS time, arg_max(location, seq) AS location,
       arg_max(kw, seq) AS kw, arg_max(totalkwh, seq) AS totalkwh
FROM v GROUP BY row_key
"""

DECODE_CC_MESSAGES_SQL = f"""
WITH c AS (SELECT seq, value, string_split(value, ',') AS f FROM meter_messages WHERE topic = 'power_cc'),
d AS (
  SELECT seq, value IS NOT NULL AND len(f) = 6 AND {_num('f[3]')} IS NOT NULL AND {_num('f[4]')} IS NOT NULL
         AND {_num('f[5]')} IS NOT NULL AND {_num('f[6]')} IS NOT NULL AS ok, f FROM c
)
SELECT seq, coalesce(ok, false) AS valid,
       CASE WHEN ok THEN f[1] END AS time, CASE WHEN ok THEN f[2] END AS meter_id,
       CASE WHEN ok THEN {_num('f[3]')} END AS v, CASE WHEN ok THEN {_num('f[4]')} END AS i,
       CASE WHEN ok THEN {_num('f[5]')} END AS pf, CASE WHEN ok THEN {_num('f[6]')} END AS p
FROM d
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, key, value, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq
FROM meter_messages WHERE value IS NOT NULL
GROUP BY topic, key, value HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = f"""
WITH {VALID_MINUTE_CTE},
t AS (
  SELECT seq, location, arrived_at,
         TRY_STRPTIME(regexp_replace(left(time, 19), '^(.{{10}})T', '\\1 '), '%Y-%m-%d %H:%M:%S') AS et
  FROM v
)
SELECT seq, location, et::TIMESTAMPTZ AS event_time, arrived_at,
       floor(epoch_us(arrived_at) / 1e6 - epoch(et))::BIGINT AS lateness_s
FROM t WHERE et IS NOT NULL AND epoch_us(arrived_at) - epoch_us(et) > 3600::BIGINT * 1000000
"""

HOURLY_KW_PER_LOCATION_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT location, left(time, 13) AS hour, count(*) AS n_minutes, count({_num('kw')}) AS n_kw,
       avg({_num('kw')}) AS avg_kw
FROM lm GROUP BY location, left(time, 13)
"""

DAILY_ENERGY_PER_LOCATION_SQL = f"""
WITH {VALID_MINUTE_CTE},
r AS (SELECT location, day, time, {_num('totalkwh')} AS kwh FROM v WHERE {_num('totalkwh')} IS NOT NULL)
SELECT location, day, count(*) AS n_readings,
       arg_min(kwh, (time, kwh)) AS kwh_first, arg_max(kwh, (time, kwh)) AS kwh_last,
       max(kwh) - min(kwh) AS energy_kwh
FROM r GROUP BY location, day
"""

MINUTE_COVERAGE_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT location, day, count(DISTINCT minute) AS n_minutes, count(*) AS n_messages,
       greatest(1440 - count(DISTINCT minute), 0) AS missing_minutes
FROM v GROUP BY location, day
"""

PHASE_VOLTAGE_IMBALANCE_SQL = f"""
WITH {VALID_MINUTE_CTE},
p AS (
  SELECT location, left(time, 10) AS day, {_num('f[6]')} AS v1, {_num('f[10]')} AS v2, {_num('f[14]')} AS v3
  FROM lm WHERE len(f) >= 26
),
q AS (SELECT *, (v1 + v2 + v3) / 3 AS mean FROM p),
r AS (SELECT location, day, 100 * greatest(abs(v1 - mean), abs(v2 - mean), abs(v3 - mean)) / mean AS imb
      FROM q WHERE mean > 0)
SELECT location, day, count(*) AS n_minutes, avg(imb) AS avg_imbalance_pct, max(imb) AS max_imbalance_pct
FROM r GROUP BY location, day
"""

LOCATION_DAILY_POWER_FACTOR_SQL = f"""
WITH {VALID_MINUTE_CTE},
p AS (SELECT location, left(time, 10) AS day, {_num('f[26]')} AS pf FROM lm WHERE len(f) >= 26)
SELECT location, day, count(*) AS n_minutes, avg(pf) AS avg_pf, min(pf) AS min_pf,
       count(*) FILTER (WHERE pf < 0.9) AS n_below
FROM p WHERE pf IS NOT NULL GROUP BY location, day
"""

APPROX_DISTINCT_LOCATIONS_PER_DAY_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT day, count(DISTINCT location) AS n_locations FROM v GROUP BY day
"""

HOURLY_HISTORY_FROM_MINUTES_SQL = f"""
WITH {VALID_MINUTE_CTE},
h AS (
  SELECT location, TRY_STRPTIME(left(time, 19), '%Y-%m-%d %H:%M:%S') AS ts, {_num('kw')} AS kw,
         TRY_CAST(kw AS DECIMAL(38, 10)) AS kw_exact
  FROM lm WHERE substr(time, 11, 1) = ' '
)
SELECT location AS meter_id, ts::DATE AS date, hour(ts)::INTEGER AS hr,
       (sum(kw_exact) * 1000)::DOUBLE / count(*) AS p, count(*) AS n_minutes
FROM h WHERE ts IS NOT NULL AND kw IS NOT NULL GROUP BY ALL
"""

RESTATED_HOURS_SQL = f"""
WITH {VALID_MINUTE_CTE},
t AS (
  SELECT location, minute, seq, arrived_at, TRY_STRPTIME(left(time, 13), '%Y-%m-%d %H') AS hour,
         CASE WHEN substr(time, 11, 1) = ' ' AND TRY_STRPTIME(left(time, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN {_num('kw')} END AS x
  FROM v
),
reports AS (
  SELECT location, minute, any_value(hour) AS hour, arg_max(struct_pack(x), seq).x AS final,
         (arg_max(struct_pack(x), seq) FILTER (epoch_us(arrived_at) <= epoch_us(hour) + 7200::BIGINT * 1000000)).x AS first
  FROM t GROUP BY location, minute
)
SELECT location, hour::DATE AS date, hour(hour)::INTEGER AS hr, count(first) AS n_first, count(final) AS n_final,
       count(*) FILTER (first IS DISTINCT FROM final) AS n_changed, 1000 * avg(first) AS p_first, 1000 * avg(final) AS p_final
FROM reports WHERE hour IS NOT NULL GROUP BY location, hour HAVING n_changed > 0
"""

CC_MINUTE_ASOF_SQL = f"""
WITH {VALID_MINUTE_CTE},
c AS (
  SELECT seq, meter_id, time, v, epoch(TRY_STRPTIME(regexp_replace(left(time, 19), '^(.{{10}})T', '\\1 '), '%Y-%m-%d %H:%M:%S'))::BIGINT AS t
  FROM ({DECODE_CC_MESSAGES_SQL}) WHERE valid
),
s AS (
  SELECT epoch(TRY_STRPTIME(regexp_replace(left(time, 19), '^(.{{10}})T', '\\1 '), '%Y-%m-%d %H:%M:%S'))::BIGINT AS t, arg_max(time, seq) AS time,
         arg_max(struct_pack(x := {_num('kw')}), seq).x AS kw,
         arg_max(struct_pack(x := ({_num('f[6]')} + {_num('f[10]')} + {_num('f[14]')}) / 3), seq).x AS v
  FROM v WHERE location = 'SUB-MAIN' GROUP BY 1
)
SELECT c.seq, c.meter_id, c.time, c.v, s.time AS supply_time, s.kw AS supply_kw, s.v AS supply_v, c.t - s.t AS lag_s
FROM c LEFT JOIN s ON s.t = (SELECT max(t) FROM s WHERE s.t BETWEEN c.t - 900 AND c.t)
WHERE c.t IS NOT NULL
"""

STREAM_FEED_MATCH_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT c.seq AS cc_seq, c.meter_id, v.seq AS minute_seq, v.kw AS supply_kw, c.arrived_at, epoch_us(c.arrived_at) - epoch_us(v.arrived_at) AS lag_us
FROM (SELECT d.*, a.arrived_at FROM ({DECODE_CC_MESSAGES_SQL}) d JOIN meter_messages a USING (seq) WHERE d.valid) c
JOIN v ON v.location = 'SUB-MAIN' AND epoch_us(c.arrived_at) - epoch_us(v.arrived_at) BETWEEN 0 AND 60000000
"""

STORE_TOPIC_DIFFERENCES_SQL = f"""
WITH l AS ({LATEST_PER_MINUTE_SQL}),
d AS (
  SELECT coalesce(s.row_key, l.row_key) AS row_key,
         CASE WHEN l.row_key IS NULL THEN 'store_only' WHEN s.row_key IS NULL THEN 'topic_only' ELSE 'different' END AS kind,
         concat_ws(',', CASE WHEN s.time IS DISTINCT FROM l.time THEN 'time' END, CASE WHEN s.location IS DISTINCT FROM l.location THEN 'location' END,
                   CASE WHEN s.kw IS DISTINCT FROM l.kw THEN 'kw' END, CASE WHEN s.totalkwh IS DISTINCT FROM l.totalkwh THEN 'totalkwh' END) AS fields,
         s.time AS store_time, s.kw AS store_kw, s.totalkwh AS store_totalkwh, l.time AS topic_time, l.kw AS topic_kw, l.totalkwh AS topic_totalkwh, l.seq
  FROM minute_store s FULL JOIN l USING (row_key)
)
SELECT * REPLACE (CASE WHEN kind = 'different' THEN fields END AS fields) FROM d WHERE fields <> ''
"""

PEAK_DEMAND_15MIN_SQL = f"""
WITH {VALID_MINUTE_CTE},
t AS (
  SELECT location, {_num('kw')} AS kw, TRY_CAST(kw AS DECIMAL(38, 10)) AS kw_exact,
         TRY_STRPTIME(regexp_replace(left(time, 19), '^(.{{10}})T', '\\1 '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM lm WHERE regexp_full_match(left(time, 19), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
i AS (
  SELECT location, time_bucket(INTERVAL 15 MINUTE, ts) AS start, sum(kw_exact)::DOUBLE / count(*) AS a
  FROM t WHERE kw IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT location, strftime(start, '%Y-%m-%d') AS day, count(*) AS n_intervals, max(a) AS peak_kw,
       strftime(arg_min(start, (-a, start)), '%Y-%m-%d %H:%M') AS peak_interval
FROM i GROUP BY location, strftime(start, '%Y-%m-%d')
"""

MINUTE_STORE_CELLS_SQL = """
SELECT row_key, 'powerdata_minute' AS family, qualifier, value
FROM (UNPIVOT minute_store ON time, location, kw, totalkwh INTO NAME qualifier VALUE value)
"""

STORE_MINUTE_STREAM_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT row_key, arg_max(time, seq) AS time, arg_max(location, seq) AS location,
       arg_max(kw, seq) AS kw, arg_max(totalkwh, seq) AS totalkwh
FROM v GROUP BY row_key
"""

STREAM_DECODE_MINUTE_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT seq, time, location, kw, totalkwh FROM v
"""

STREAM_LATEST_PER_LOCATION_SQL = f"""
WITH {VALID_MINUTE_CTE}
SELECT location, max(seq) AS seq, arg_max(time, seq) AS time, arg_max(kw, seq) AS kw,
       arg_max(totalkwh, seq) AS totalkwh, arg_max(arrived_at, seq) AS arrived_at
FROM v GROUP BY location
"""

STREAM_HOURLY_KW_SQL = f"""
WITH {VALID_MINUTE_CTE},
d AS (SELECT DISTINCT ON (key, value) location, time, kw FROM v)
SELECT location, left(time, 13) AS hour, count(*) AS n, count({_num('kw')}) AS n_kw,
       avg({_num('kw')}) AS avg_kw, max({_num('kw')}) AS max_kw
FROM d GROUP BY location, left(time, 13)
"""

STREAM_SILENT_LOCATIONS_SQL = f"""
WITH {VALID_MINUTE_CTE},
a AS (SELECT location, arrived_at AS silent_from, lead(arrived_at) OVER (PARTITION BY location ORDER BY arrived_at) AS resumed_at FROM v),
s AS (SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM meter_messages))) - epoch_us(silent_from) AS us FROM a)
SELECT location, silent_from, resumed_at, us // 1000000 AS silent_s FROM s WHERE us > 3600::BIGINT * 1000000
"""

STREAM_ARRIVAL_COUNTS_SQL = """
SELECT topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS n,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM meter_messages GROUP BY ALL
"""

MERGE_MESSAGES_INTO_STORE_SQL = f"""
WITH {VALID_MINUTE_CTE},
n AS (
  SELECT row_key, arg_max(time, seq) AS time, arg_max(location, seq) AS location,
         arg_max(kw, seq) AS kw, arg_max(totalkwh, seq) AS totalkwh
  FROM v GROUP BY row_key
)
SELECT * FROM n
UNION ALL
SELECT s.* FROM minute_store s WHERE s.row_key NOT IN (SELECT row_key FROM n)
"""


def _forecast_from_minute_history_sql() -> str:
    from meterflow.plans.forecasting import _models_sql, _training_cte
    history = "(SELECT meter_id, date, hr, p FROM (" + HOURLY_HISTORY_FROM_MINUTES_SQL + "))"
    models = _models_sql(_training_cte(history, "2024-04-24", "2024-04-29"))
    return f"""
WITH m AS ({models})
SELECT strftime(run_date, '%Y-%m-%d') AS date, hr::INTEGER AS hr, meter_id AS Meter_id,
       (level + (hr + 1) * trend) * season[hr + 1] AS P
FROM m, range(0, 24) r(hr) WHERE status = 'ok'
"""


FORECAST_FROM_MINUTE_HISTORY_SQL = _forecast_from_minute_history_sql()
