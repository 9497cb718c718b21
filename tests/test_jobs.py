"""Side effects of the batch jobs: status reports, partitioned outputs, safe targets."""

import os

import pytest

from meterflow.plans import forecasting, history, topic


def test_forecast_job_reports_groups_without_forecast(spark, sf001, scratch):
    from meterflow.operators.training import date_range
    rows = forecasting.forecast_job(spark, os.path.join(sf001, "power_hour.parquet"),
                                    date_range("2024-04-15", "2024-04-29"), "weekday",
                                    f"{scratch}/fc", f"{scratch}/status")
    status = spark.read.parquet(f"{scratch}/status").collect()
    models = forecasting.holt_winters_models(spark, sf001).collect()
    assert {(r.meter_id, r.run_date) for r in status} == {(m.meter_id, m.run_date) for m in models
                                                         if m.status != "ok"}
    assert rows.count() == 24 * sum(1 for m in models if m.status == "ok")


def test_history_is_stored_partitioned_by_date(spark, sf001, scratch):
    target = f"{scratch}/power_hour"
    history.load_power_hour_history(spark, sf001, target=target)
    parts = [d for d in os.listdir(target) if d.startswith("date=")]
    assert len(parts) == spark.read.parquet(os.path.join(sf001, "power_hour.parquet")).select("date").distinct().count()


def test_minute_history_is_written_partitioned_by_date(spark, sf001, scratch):
    target = f"{scratch}/hourly"
    out = topic.hourly_history_from_minutes(spark, sf001, target=target)
    assert any(d.startswith("date=") for d in os.listdir(target))
    assert out.count() > 0


def test_merge_refuses_to_overwrite_its_input(spark, sf001):
    source = os.path.join(sf001, "minute_store.parquet")
    with pytest.raises(ValueError):
        topic.merge_messages_into_store(spark, sf001, store_path=source, target=source)


def test_merging_the_merged_table_again_changes_nothing(spark, sf001, scratch):
    first = topic.merge_messages_into_store(spark, sf001, target=f"{scratch}/v1")
    second = topic.merge_messages_into_store(spark, sf001, store_path=f"{scratch}/v1", target=f"{scratch}/v2")
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in second.collect())
