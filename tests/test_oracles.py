"""Every query with DuckDB SQL of its result matches it on the sample and odd tables."""

import pytest

from meterflow.oracles import ORACLE_SQL
from meterflow.plans import forecasting, history, topic
from tests.compare import assert_same

QUERIES = {
    **{n: getattr(topic, n) for n in (
        "decode_minute_messages", "minute_row_keys", "latest_per_minute", "decode_cc_messages",
        "duplicate_messages", "late_messages", "hourly_kw_per_location", "daily_energy_per_location",
        "minute_coverage", "phase_voltage_imbalance", "location_daily_power_factor",
        "approx_distinct_locations_per_day", "hourly_history_from_minutes", "minute_store_cells",
        "merge_messages_into_store", "restated_hours", "cc_minute_asof", "store_topic_differences", "peak_demand_15min", "forecast_from_minute_history")},
    **{n: getattr(history, n) for n in (
        "meter_daily_completeness", "peak_hour_per_meter", "weekday_load_profile",
        "approx_distinct_meters_per_date", "main_vs_sub_load", "list_submeters", "preview_submeters",
        "position_counts", "load_power_hour_history", "daily_load_factor", "meter_hour_gaps", "unify_site_histories",
        "repair_hourly_history")},
    **{n: getattr(forecasting, n) for n in (
        "run_date_calendar", "training_days_weekday", "training_days_last_two", "scaled_hourly_load",
        "training_series", "training_completeness", "preview_training_rows", "dedupe_forecast_appends",
        "forecast_rerun_conflicts", "forecast_accuracy", "forecast_coverage", "holt_winters_models",
        "holt_winters_forecasts", "forecast_by_weekday", "forecast_last_two_weeks", "forecast_selected_meters",
        "forecast_submeters", "holt_winters_additive", "backtest_training_rules", "load_anomalies",
        "catch_up_forecasts", "forecast_intervals", "forecast_best_rule", "forecast_job_status")},
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, data_dir), ORACLE_SQL[name], data_dir)
