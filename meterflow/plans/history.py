"""Queries and jobs over the hourly load history and the meter catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas, workspace
from meterflow.operators import catalogue as cat
from meterflow.operators import history as ops
from meterflow.operators import levels, profiles
from meterflow.sources import jdbc
from meterflow.sources.tables import read_parquet, read_table, table_path


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_hour")


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ammeter")


def read_history(spark: SparkSession, source: str | dict) -> DataFrame:
    """Read the hourly history with its declared schema, split over many tasks.

    ``source`` is a Parquet path (split by file ranges) or a dict of JDBC
    settings ``url, table, num_partitions`` (and optional ``column``, default
    ``date``, ``lower`` and ``upper``, and ``properties``), read in parallel
    ranges of that column. Without bounds the database is asked for the
    column's span first.
    """
    if isinstance(source, dict):
        column, props = source.get("column", "date"), source.get("properties")
        lower, upper = source.get("lower"), source.get("upper")
        if lower is None or upper is None:
            lower, upper = jdbc.column_bounds(spark, source["url"], source["table"], column, props)
        return jdbc.read_ranges(spark, source["url"], source["table"], schemas.POWER_HOUR,
                                column, lower, upper, int(source["num_partitions"]), props)
    return read_parquet(spark, source, schemas.POWER_HOUR)


def load_power_hour_history(spark: SparkSession, data_dir: str, source: str | dict | None = None,
                            target: str | None = None) -> DataFrame:
    """Load the hourly history and store it partitioned by date, rows unchanged.

    Partitioning by date lets the forecast jobs read only their training days.
    Returns the stored table.
    """
    history = read_history(spark, source or table_path(data_dir, "power_hour"))
    target = target or workspace.run_dir(spark, "power_hour") + "/power_hour"
    history.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(target)
    return read_parquet(spark, target, schemas.POWER_HOUR).select("meter_id", "date", "hr", "p")


def repair_hourly_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the hourly history with gaps and conflicts filled from neighbouring weeks.

    The stored table is partitioned by date and can stand in for the history in the
    forecast jobs. Returns it with the source of each load.
    """
    repaired = ops.repair_hourly_history(_history(spark, data_dir))
    target = target or workspace.run_dir(spark, "power_hour") + "/repaired"
    repaired.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(target)
    return read_parquet(spark, target, repaired.schema).select(*repaired.columns)


def unify_site_histories(spark: SparkSession, data_dir: str, target: str | None = None, most: float = 1e9) -> DataFrame:
    """Write both sites' hourly histories as one table that the forecast jobs can read.

    Hours are 0 to 23 and loads possible ones. Dropped rows and faulty loads go to the
    folder ``quarantine`` beside the table, with the reason. Returns the table.
    """
    target = target or workspace.run_dir(spark, "site_histories")
    sites = [ops.unify_history(read_table(spark, data_dir, table), most).select(F.lit(site).alias("site"), "*")
             for site, table in (("main", "power_hour"), ("annex", "power_hour_annex"))]
    rows = sites[0].unionByName(sites[1])
    rejected = rows.filter("fault is not null").select("site", "meter_id", "date", "hr", F.col("raw_p").alias("p"), "fault")
    rejected.write.mode("overwrite").parquet(f"{target}/quarantine")
    kept = rows.filter("fault is null or fault = 'register fault'").select("site", "meter_id", "date", "hr", "p")
    kept.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{target}/power_hour")
    return read_parquet(spark, f"{target}/power_hour", kept.schema).select(*kept.columns)


def meter_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each meter's usual load on working days moved to another level."""
    return levels.level_shifts(_history(spark, data_dir))


def daily_profile_groups(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Meters grouped by the shape of their days, whatever their size."""
    return profiles.profile_groups(_history(spark, data_dir), k)


def meter_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report per meter and day."""
    return ops.meter_daily_completeness(_history(spark, data_dir))


def peak_hour_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak hour of each meter and day."""
    return ops.peak_hour_per_meter(_history(spark, data_dir))


def weekday_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical load per meter, weekday and hour."""
    return ops.weekday_load_profile(_history(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each meter's hourly kW."""
    return ops.approx_load_quantiles(_history(spark, data_dir))


def approx_distinct_meters_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters with a measured hour per date."""
    return ops.approx_distinct_meters_per_date(_history(spark, data_dir))


def daily_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over peak hourly load per meter and day."""
    return ops.daily_load_factor(_history(spark, data_dir))


def meter_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours without a measured load, per meter."""
    return ops.meter_hour_gaps(_history(spark, data_dir))


def main_vs_sub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total load of main against sub meters."""
    return ops.main_vs_sub_load(_history(spark, data_dir), _catalogue(spark, data_dir))


def list_submeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of catalogue rows whose position is not exactly 'Main'."""
    return cat.list_submeters(_catalogue(spark, data_dir))


def preview_submeters(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first 20 sub-meter ids in id order."""
    return cat.preview_submeters(_catalogue(spark, data_dir), n)


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows and ids per position text."""
    return cat.position_counts(_catalogue(spark, data_dir))


# ----------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test suite as oracles.

METER_DAILY_COMPLETENESS_SQL = """
WITH h AS (
  SELECT meter_id, date, hr, count(*) AS rows_, count(DISTINCT p) AS vals,
         count(*) FILTER (WHERE p IS NULL) AS nulls,
         count(*) - count(DISTINCT coalesce(p::VARCHAR, 'null')) AS repeats
  FROM power_hour GROUP BY ALL
)
SELECT meter_id, date, sum(rows_)::BIGINT AS n_rows,
       count(*) FILTER (WHERE hr BETWEEN 0 AND 23 AND vals > 0) AS n_hours,
       coalesce(sum(nulls) FILTER (WHERE hr BETWEEN 0 AND 23), 0)::BIGINT AS n_null,
       coalesce(sum(repeats) FILTER (WHERE hr BETWEEN 0 AND 23), 0)::BIGINT AS n_repeat,
       count(*) FILTER (WHERE hr BETWEEN 0 AND 23 AND vals >= 2) AS n_conflict
FROM h GROUP BY meter_id, date
"""

PEAK_HOUR_PER_METER_SQL = """
SELECT meter_id, date, min(hr) FILTER (WHERE p = peak) AS peak_hr, any_value(peak) AS peak_p
FROM (SELECT *, max(p) OVER (PARTITION BY meter_id, date) AS peak FROM power_hour WHERE p IS NOT NULL)
GROUP BY meter_id, date
"""

WEEKDAY_LOAD_PROFILE_SQL = """
SELECT meter_id, isodow(date) AS weekday, hr, count(*) AS n, avg(p / 1000) AS avg_kw,
       min(p / 1000) AS min_kw, max(p / 1000) AS max_kw
FROM (SELECT DISTINCT meter_id, date, hr, p FROM power_hour WHERE p IS NOT NULL)
GROUP BY ALL
"""

APPROX_DISTINCT_METERS_PER_DATE_SQL = """
SELECT date, count(DISTINCT meter_id) AS n_meters FROM power_hour WHERE p IS NOT NULL GROUP BY date
"""

MAIN_VS_SUB_LOAD_SQL = """
WITH g AS (
  SELECT meter_id, CASE WHEN bool_or(coalesce(position = 'Main', false)) THEN 'main' ELSE 'sub' END AS grp
  FROM ammeter WHERE meter_id IS NOT NULL GROUP BY meter_id
),
r AS (SELECT DISTINCT meter_id, date, hr, p FROM power_hour WHERE p IS NOT NULL)
SELECT date, hr, grp, count(DISTINCT meter_id) AS n_meters, sum(p / 1000) AS total_kw
FROM r JOIN g USING (meter_id) GROUP BY ALL
"""

DAILY_LOAD_FACTOR_SQL = """
WITH h AS (
  SELECT meter_id, date, hr, min(p) AS p FROM power_hour
  WHERE p IS NOT NULL AND hr BETWEEN 0 AND 23 GROUP BY ALL HAVING count(DISTINCT p) = 1
)
SELECT meter_id, date, count(*) AS n_hours, avg(p) / 1000 AS avg_kw, max(p) / 1000 AS peak_kw,
       CASE WHEN max(p) > 0 THEN (avg(p) / 1000) / (max(p) / 1000) END AS load_factor
FROM h GROUP BY meter_id, date
"""

METER_HOUR_GAPS_SQL = """
WITH h AS (
  SELECT DISTINCT meter_id, (date - DATE '1970-01-01') * 24 + hr AS i
  FROM power_hour WHERE p IS NOT NULL AND hr BETWEEN 0 AND 23
),
g AS (SELECT meter_id, i, lag(i) OVER (PARTITION BY meter_id ORDER BY i) AS prev FROM h)
SELECT meter_id,
       strftime(DATE '1970-01-01' + ((prev + 1) // 24)::INTEGER, '%Y-%m-%d') || ' '
         || lpad(((prev + 1) % 24)::VARCHAR, 2, '0') || ':00' AS gap_start,
       strftime(DATE '1970-01-01' + ((i - 1) // 24)::INTEGER, '%Y-%m-%d') || ' '
         || lpad(((i - 1) % 24)::VARCHAR, 2, '0') || ':00' AS gap_end,
       (i - prev - 1)::BIGINT AS missing_hours
FROM g WHERE i - prev > 1
"""

LIST_SUBMETERS_SQL = "SELECT pid::VARCHAR AS pid FROM ammeter WHERE position <> 'Main'"

PREVIEW_SUBMETERS_SQL = """
SELECT row_number() OVER (ORDER BY pid)::INTEGER AS rn, pid::VARCHAR AS pid
FROM (SELECT pid FROM ammeter WHERE position <> 'Main' ORDER BY pid LIMIT 20)
"""

POSITION_COUNTS_SQL = """
SELECT position, count(*) AS n_rows, count(DISTINCT pid) AS n_pids FROM ammeter GROUP BY position
"""

UNIFY_SITE_HISTORIES_SQL = """
WITH both_sites AS (SELECT 'main' AS site, * FROM power_hour UNION ALL SELECT 'annex', * FROM power_hour_annex),
closed AS (SELECT DISTINCT site, meter_id, date FROM both_sites WHERE hr = 0)
SELECT site, meter_id, date, (CASE hr WHEN 24 THEN 0 ELSE hr END)::INTEGER AS hr, CASE WHEN abs(p) <= 1e9 THEN p END AS p
FROM both_sites b
WHERE hr BETWEEN 0 AND 23 OR hr = 24 AND NOT EXISTS (SELECT 1 FROM closed c WHERE c.site = b.site AND c.meter_id = b.meter_id AND c.date = b.date)
"""

REPAIR_HOURLY_HISTORY_SQL = """
WITH counted AS (
  SELECT meter_id, date, hr, min(p) AS p, min(p) = max(p) AS one FROM power_hour WHERE hr BETWEEN 0 AND 23 AND isfinite(p) GROUP BY ALL
),
m AS (SELECT * FROM counted WHERE one),
hours AS (
  SELECT s.meter_id, d.date, h.hr::INTEGER AS hr
  FROM (SELECT meter_id, min(date) AS first, max(date) AS last FROM counted GROUP BY meter_id) s
  JOIN (SELECT DISTINCT date FROM counted) d ON d.date BETWEEN s.first AND s.last CROSS JOIN range(24) h(hr)
)
SELECT h.meter_id, h.date, h.hr, coalesce(m.p, (a.p + b.p) / 2, a.p, b.p) AS p,
       CASE WHEN m.p IS NOT NULL THEN 'measured' WHEN coalesce(a.p, b.p) IS NOT NULL THEN 'filled' ELSE 'missing' END AS source
FROM hours h LEFT JOIN m USING (meter_id, date, hr)
LEFT JOIN m a ON a.meter_id = h.meter_id AND a.hr = h.hr AND a.date = h.date - 7
LEFT JOIN m b ON b.meter_id = h.meter_id AND b.hr = h.hr AND b.date = h.date + 7
"""
