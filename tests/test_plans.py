"""Physical plans: filters and column pruning reach the scan, the training
calendar is broadcast, and Python runs only for fits over many series at once."""

import pytest

from meterflow.__main__ import available
from meterflow.operators.history import repair_hourly_history
from meterflow.plans import forecasting, history, topic
from meterflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "FlatMapCoGroupsInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_prunes_dates_and_broadcasts_calendar(spark, sf001):
    plan = plan_text(forecasting.training_series(spark, sf001))
    assert "PushedFilters: [In(date, [" in plan
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<meter_id:string,date:date,hr:int,p:double>" in plan


def test_fit_is_the_only_python(spark, sf001):
    plan = plan_text(forecasting.holt_winters_models(spark, sf001))
    assert plan.count("MapInPandas") == 1
    assert not any(n in plan for n in PYTHON_NODES if n != "MapInPandas")


FITTED = {"daily_profile_groups": history.daily_profile_groups, "meter_level_shifts": history.meter_level_shifts,
          "reconciled_forecasts": forecasting.reconciled_forecasts}
BATCH_QUERIES = {n: f for n, f in available().items()
                 if n not in FITTED and not n.startswith(("holt_winters", "forecast", "backtest", "load_anomalies", "stream",
                                      "publish", "validate", "merge", "hourly_history",
                                      "load_power"))}


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_outside_the_fit(spark, sf001, name):
    plan = plan_text(BATCH_QUERIES[name](spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES), name


@pytest.mark.parametrize("name", sorted(FITTED))
def test_series_are_fitted_in_one_python_step(spark, sf001, name):
    plan = plan_text(FITTED[name](spark, sf001))
    assert plan.count("MapInPandas") == 1
    assert not any(n in plan for n in PYTHON_NODES if n != "MapInPandas")


def test_message_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(topic.minute_row_keys(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,topic:string,value:string>" in plan
    assert "EqualTo(topic,power_minute)" in plan


def test_catalogue_scan_pushes_no_more_than_it_needs(spark, sf001):
    plan = plan_text(history.list_submeters(spark, sf001))
    assert "ReadSchema: struct<pid:bigint,position:string>" in plan


def test_preview_limits_rows_per_group_before_the_shuffle(spark, sf001):
    plan = plan_text(forecasting.preview_training_rows(spark, sf001))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert partial > exchange  # printed below the exchange, so it runs before the shuffle


def test_history_is_reduced_before_the_catalogue_join(spark, sf001):
    lines = plan_text(history.main_vs_sub_load(spark, sf001)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join:])
    assert "HashAggregate(keys=[meter_id" in below and "functions=[partial_sum" in below


def test_repair_looks_up_neighbouring_weeks_without_copying_loads(spark, sf001):
    plan = plan_text(repair_hourly_history(read_table(spark, sf001, "power_hour")))
    assert plan.count("Generate explode") == 2  # the dates and hours that a meter should have
    assert "Window [avg(p" in plan
