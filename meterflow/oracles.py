"""DuckDB SQL stating the result of queries whose output SQL can express.

Each statement runs over the tables registered as views under their names and
lives beside the query's code; this module only gathers them by query name.
Queries with no entry (the Holt-Winters fits, approximate sketches, JSON feed
parsing) are tested against brute-force versions, round trips or bounds instead.
"""

from meterflow.plans import forecasting as _fc
from meterflow.plans import history as _hist
from meterflow.plans import topic as _topic

ORACLE_SQL: dict[str, str] = {
    "decode_minute_messages": _topic.DECODE_MINUTE_MESSAGES_SQL,
    "minute_row_keys": _topic.MINUTE_ROW_KEYS_SQL,
    "latest_per_minute": _topic.LATEST_PER_MINUTE_SQL,
    "decode_cc_messages": _topic.DECODE_CC_MESSAGES_SQL,
    "duplicate_messages": _topic.DUPLICATE_MESSAGES_SQL,
    "late_messages": _topic.LATE_MESSAGES_SQL,
    "hourly_kw_per_location": _topic.HOURLY_KW_PER_LOCATION_SQL,
    "daily_energy_per_location": _topic.DAILY_ENERGY_PER_LOCATION_SQL,
    "minute_coverage": _topic.MINUTE_COVERAGE_SQL,
    "phase_voltage_imbalance": _topic.PHASE_VOLTAGE_IMBALANCE_SQL,
    "location_daily_power_factor": _topic.LOCATION_DAILY_POWER_FACTOR_SQL,
    "approx_distinct_locations_per_day": _topic.APPROX_DISTINCT_LOCATIONS_PER_DAY_SQL,
    "hourly_history_from_minutes": _topic.HOURLY_HISTORY_FROM_MINUTES_SQL,
    "minute_store_cells": _topic.MINUTE_STORE_CELLS_SQL,
    "peak_demand_15min": _topic.PEAK_DEMAND_15MIN_SQL,
    "cc_minute_asof": _topic.CC_MINUTE_ASOF_SQL,
    "restated_hours": _topic.RESTATED_HOURS_SQL,
    "store_topic_differences": _topic.STORE_TOPIC_DIFFERENCES_SQL,
    "unify_site_histories": _hist.UNIFY_SITE_HISTORIES_SQL,
    "repair_hourly_history": _hist.REPAIR_HOURLY_HISTORY_SQL,
    "forecast_best_rule": _fc.FORECAST_BEST_RULE_SQL,
    "forecast_job_status": _fc.FORECAST_JOB_STATUS_SQL,
    "catch_up_forecasts": _fc.CATCH_UP_FORECASTS_SQL,
    "forecast_intervals": _fc.FORECAST_INTERVALS_SQL,
    "merge_messages_into_store": _topic.MERGE_MESSAGES_INTO_STORE_SQL,
    "meter_daily_completeness": _hist.METER_DAILY_COMPLETENESS_SQL,
    "peak_hour_per_meter": _hist.PEAK_HOUR_PER_METER_SQL,
    "weekday_load_profile": _hist.WEEKDAY_LOAD_PROFILE_SQL,
    "approx_distinct_meters_per_date": _hist.APPROX_DISTINCT_METERS_PER_DATE_SQL,
    "main_vs_sub_load": _hist.MAIN_VS_SUB_LOAD_SQL,
    "daily_load_factor": _hist.DAILY_LOAD_FACTOR_SQL,
    "meter_hour_gaps": _hist.METER_HOUR_GAPS_SQL,
    "list_submeters": _hist.LIST_SUBMETERS_SQL,
    "preview_submeters": _hist.PREVIEW_SUBMETERS_SQL,
    "position_counts": _hist.POSITION_COUNTS_SQL,
    "load_power_hour_history": "SELECT meter_id, date, hr, p FROM power_hour",
    "run_date_calendar": _fc.RUN_DATE_CALENDAR_SQL,
    "training_days_weekday": _fc.TRAINING_DAYS_WEEKDAY_SQL,
    "training_days_last_two": _fc.TRAINING_DAYS_LAST_TWO_SQL,
    "scaled_hourly_load": _fc.SCALED_HOURLY_LOAD_SQL,
    "training_series": _fc.TRAINING_SERIES_SQL,
    "training_completeness": _fc.TRAINING_COMPLETENESS_SQL,
    "preview_training_rows": _fc.PREVIEW_TRAINING_ROWS_SQL,
    "dedupe_forecast_appends": _fc.DEDUPE_FORECAST_APPENDS_SQL,
    "forecast_rerun_conflicts": _fc.FORECAST_RERUN_CONFLICTS_SQL,
    "forecast_accuracy": _fc.FORECAST_ACCURACY_SQL,
    "forecast_coverage": _fc.FORECAST_COVERAGE_SQL,
    "holt_winters_models": _fc.HOLT_WINTERS_MODELS_SQL,
    "holt_winters_forecasts": _fc.HOLT_WINTERS_FORECASTS_SQL,
    "forecast_by_weekday": _fc.FORECAST_BY_WEEKDAY_SQL,
    "forecast_last_two_weeks": _fc.FORECAST_LAST_TWO_WEEKS_SQL,
    "forecast_selected_meters": _fc.FORECAST_SELECTED_METERS_SQL,
    "forecast_submeters": _fc.FORECAST_SUBMETERS_SQL,
    "holt_winters_additive": _fc.HOLT_WINTERS_ADDITIVE_SQL,
    "backtest_training_rules": _fc.BACKTEST_TRAINING_RULES_SQL,
    "load_anomalies": _fc.LOAD_ANOMALIES_SQL,
    "forecast_from_minute_history": _topic.FORECAST_FROM_MINUTE_HISTORY_SQL,
}
