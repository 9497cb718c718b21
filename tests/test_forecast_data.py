"""Forecast and approximate queries on the sample tables, against brute force and bounds."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from meterflow.plans import forecasting, history, topic
from tests.test_holt_winters import brute_force


def test_models_match_brute_force_on_sample(spark, sf001):
    models = forecasting.holt_winters_models(spark, sf001).collect()
    series = {(r.meter_id, r.run_date): r for r in forecasting.training_series(spark, sf001).collect()}
    ok = [m for m in models if m.status == "ok"]
    assert ok
    for m in ok:
        y = series[(m.meter_id, m.run_date)].y
        assert len(y) == 48
        want = brute_force(list(y))
        assert (m.alpha, m.beta, m.gamma) == (want["alpha"], want["beta"], want["gamma"])
        assert math.isclose(m.sse, want["sse"], rel_tol=1e-9)
        assert math.isclose(m.level, want["level"], rel_tol=1e-9)
    assert all(m.alpha is None for m in models if m.status != "ok")


def test_forecast_rows_follow_models(spark, sf001):
    models = {(m.meter_id, m.run_date.isoformat()): m
              for m in forecasting.holt_winters_models(spark, sf001).collect() if m.status == "ok"}
    rows = forecasting.forecast_by_weekday(spark, sf001).collect()
    assert len(rows) == 24 * len(models)
    for r in rows:
        m = models[(r.Meter_id, r.date)]
        h = r.hr + 1
        assert math.isclose(r.P, (m.level + h * m.trend) * m.season[(h - 1) % 24], rel_tol=1e-12)


def test_forecast_job_appends_again_on_rerun(spark, sf0001, scratch):
    target = f"{scratch}/forecast"
    first = forecasting.forecast_by_weekday(spark, sf0001, target=target).count()
    forecasting.forecast_by_weekday(spark, sf0001, target=target)
    assert spark.read.parquet(target).count() == 2 * first


def test_selected_meters_are_a_subset(spark, sf001):
    all_rows = {tuple(r) for r in forecasting.forecast_by_weekday(spark, sf001).collect()}
    lib = {tuple(r) for r in forecasting.forecast_selected_meters(spark, sf001).collect()}
    assert lib == {r for r in all_rows if r[2].startswith("LIB-")}
    assert forecasting.forecast_selected_meters(spark, sf001, meters=[]).count() == 0


def test_additive_fit_matches_brute_force(spark, sf001):
    series = {(r.meter_id, r.run_date): list(r.y) for r in forecasting.training_series(spark, sf001).collect()
              if r.n == 48}
    rows = forecasting.holt_winters_additive(spark, sf001).collect()
    by = defaultdict(dict)
    for r in rows:
        by[(r.meter_id, r.run_date)][r.hr] = r
    for key, hours in list(by.items())[:20]:
        want = brute_force(series[key], "additive")
        r0 = hours[0]
        assert (r0.alpha, r0.beta, r0.gamma) == (want["alpha"], want["beta"], want["gamma"])
        for hr, r in hours.items():
            assert math.isclose(r.p, want["level"] + (hr + 1) * want["trend"] + want["season"][hr], rel_tol=1e-9)


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - q * n) <= tol * n + 1 for rk in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    rows = pq.read_table(os.path.join(d, "power_hour.parquet")).to_pylist()
    vals = defaultdict(list)
    for r in rows:
        if r["p"] is not None:
            vals[r["meter_id"]].append(r["p"] / 1000)
    out = history.approx_load_quantiles(spark, d).collect()
    assert {r.meter_id for r in out} == set(vals)
    for r in out:
        assert r.n == len(vals[r.meter_id])
        assert _rank_ok(vals[r.meter_id], 0.5, r.p50_kw) and _rank_ok(vals[r.meter_id], 0.95, r.p95_kw)


def test_heavy_locations_within_bounds(spark, sf001):
    decoded = [r for r in topic.decode_minute_messages(spark, sf001).collect() if r.valid]
    n = len(decoded)
    counts = defaultdict(int)
    for r in decoded:
        counts[r.location] += 1
    got = {r.location: r for r in topic.approx_heavy_locations(spark, sf001).collect()}
    for loc, c in counts.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.009 * n:
            assert loc not in got
    for loc, r in got.items():
        assert abs(r.n_est - counts[loc]) <= 0.001 * n
        assert math.isclose(r.share_est, r.n_est / n)


def test_kw_median_within_rank_error(spark, sf001):
    from meterflow.functions.numbers import DECIMAL_PATTERN
    import re
    pat = re.compile(DECIMAL_PATTERN)
    vals = defaultdict(list)
    for r in topic.decode_minute_messages(spark, sf001).collect():
        if r.valid and pat.match(r.kw) and math.isfinite(float(r.kw)):
            vals[(r.location, r.time[:10])].append(float(r.kw))
    out = topic.approx_kw_median_per_location(spark, sf001).collect()
    assert {(r.location, r.day) for r in out} == set(vals)
    for r in out:
        assert r.n == len(vals[(r.location, r.day)])
        assert _rank_ok(vals[(r.location, r.day)], 0.5, r.median_kw)


def test_hll_method_is_close(spark, sf001):
    exact = {r.date: r.n_meters for r in history.approx_distinct_meters_per_date(spark, sf001).collect()}
    from meterflow.operators import history as ops
    from meterflow.sources.tables import read_table
    hll = {r.date: r.n_meters for r in ops.approx_distinct_meters_per_date(
        read_table(spark, sf001, "power_hour"), method="hll").collect()}
    assert set(hll) == set(exact)
    for k, v in exact.items():
        assert abs(hll[k] - v) <= max(1, 0.05 * v)


def test_models_have_a_row_for_every_meter_and_run_date(spark, odd):
    status = {(r.meter_id, r.run_date): r.status for r in forecasting.training_completeness(spark, odd).collect()}
    models = {(r.meter_id, r.run_date): r.status for r in forecasting.holt_winters_models(spark, odd).collect()}
    assert models == status


def _actuals(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "power_hour.parquet")).to_pylist()
    vals = defaultdict(set)
    for r in rows:
        if r["p"] is not None:
            vals[(r["meter_id"], r["date"], r["hr"])].add(r["p"])
    return {k: next(iter(v)) / 1000 for k, v in vals.items() if len(v) == 1}


def test_submeter_forecast_is_the_forecast_of_submeters(spark, sf001):
    cat = pq.read_table(os.path.join(sf001, "ammeter.parquet")).to_pylist()
    subs = {r["meter_id"] for r in cat if r["meter_id"] is not None and r["position"] is not None
            and r["position"] != "Main"}
    every = {tuple(r) for r in forecasting.forecast_by_weekday(spark, sf001).collect()}
    got = {tuple(r) for r in forecasting.forecast_submeters(spark, sf001).collect()}
    assert got == {r for r in every if r[2] in subs}


def test_backtest_and_anomalies_follow_the_forecasts(spark, sf001):
    import datetime as dt
    actual = _actuals(sf001)
    fc = {}
    for name, q in (("weekday", forecasting.forecast_by_weekday), ("last_two", forecasting.forecast_last_two_weeks)):
        for r in q(spark, sf001, last="2024-04-28").collect():
            fc.setdefault((r.Meter_id, dt.date.fromisoformat(r.date)), {}).setdefault(name, {})[r.hr] = r.P
    want = {}
    for (m, d), f in fc.items():
        if set(f) != {"weekday", "last_two"}:
            continue
        acts = [actual.get((m, d, h)) for h in range(24)]
        if any(a is None for a in acts) or len(f["weekday"]) != 24 or len(f["last_two"]) != 24:
            continue
        mw = sum(abs(f["weekday"][h] - acts[h]) for h in range(24)) / 24
        ml = sum(abs(f["last_two"][h] - acts[h]) for h in range(24)) / 24
        want[(m, d)] = (mw, ml, "weekday" if mw < ml else "last_two" if mw > ml else "tie")
    got = {(r.meter_id, r.run_date): (r.mae_weekday, r.mae_last_two, r.better)
           for r in forecasting.backtest_training_rules(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (a, b, c) in want.items():
        assert math.isclose(got[k][0], a, rel_tol=1e-9) and math.isclose(got[k][1], b, rel_tol=1e-9)
        assert got[k][2] == c
    models = {(r.meter_id, r.run_date): r.sse for r in forecasting.holt_winters_models(spark, sf001, last="2024-04-28").collect()
              if r.status == "ok"}
    flagged = set()
    for (m, d), sse in models.items():
        sigma = math.sqrt(sse / 48)
        for h, p in fc[(m, d)]["weekday"].items():
            a = actual.get((m, d, h))
            if a is not None and abs(a - p) > 3 * sigma:
                flagged.add((m, d, h))
    assert {(r.meter_id, r.run_date, r.hr) for r in forecasting.load_anomalies(spark, sf001).collect()} == flagged
