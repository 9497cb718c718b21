"""Holt-Winters fits against a plain-Python brute force of the model definition."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from meterflow.operators import forecast as fc
from meterflow.operators import holt_winters as hw

GRID = (0.1, 0.3, 0.5, 0.7, 0.9)


def brute_force(y, seasonal="multiplicative"):
    """Direct loops over the model definition for one 48-value series."""
    m = 24
    c = {}
    for t in range(13, 37):
        c[t] = (y[t - 13] / 2 + sum(y[t - 12:t + 11]) + y[t + 11] / 2) / 24
    ts = list(range(13, 37))
    tm = sum(ts) / 24
    cm = sum(c[t] for t in ts) / 24
    slope = sum((t - tm) * (c[t] - cm) for t in ts) / sum((t - tm) ** 2 for t in ts)
    l0 = cm - slope * tm
    raw = {}
    for t in ts:
        raw[(t - 1) % 24] = y[t - 1] / c[t] if seasonal == "multiplicative" else y[t - 1] - c[t]
    mean = sum(raw.values()) / 24
    s0 = [raw[h] / mean if seasonal == "multiplicative" else raw[h] - mean for h in range(24)]
    best = None
    for a, b, g in itertools.product(GRID, GRID, GRID):
        lv, tr, s = l0, slope, list(s0)
        sse = 0.0
        for t in range(48):
            h = t % m
            if seasonal == "multiplicative":
                e = y[t] - (lv + tr) * s[h]
                nl = a * y[t] / s[h] + (1 - a) * (lv + tr)
                ns = g * y[t] / nl + (1 - g) * s[h]
            else:
                e = y[t] - (lv + tr + s[h])
                nl = a * (y[t] - s[h]) + (1 - a) * (lv + tr)
                ns = g * (y[t] - nl) + (1 - g) * s[h]
            sse += e * e
            tr = b * (nl - lv) + (1 - b) * tr
            s[h] = ns
            lv = nl
        if not math.isfinite(sse):
            continue
        key = (round(sse, 6), a, b, g)
        if best is None or key < best[0]:
            best = (key, dict(alpha=a, beta=b, gamma=g, sse=sse, level=lv, trend=tr, season=list(s)))
    return best[1]


def series(seed):
    rnd = random.Random(seed)
    return [round(30 + 15 * math.sin(h / 24 * 2 * math.pi) + rnd.uniform(0, 5) + d, 1)
            for d in range(2) for h in range(24)]


@pytest.mark.parametrize("seasonal", [hw.MULTIPLICATIVE, hw.ADDITIVE])
def test_vectorised_fit_equals_brute_force(seasonal):
    ys = [series(s) for s in range(6)]
    res = hw.fit_grid(np.array(ys), seasonal=seasonal)
    for i, y in enumerate(ys):
        want = brute_force(y, seasonal)
        for k in ("alpha", "beta", "gamma"):
            assert res[k][i] == want[k]
        for k in ("sse", "level", "trend"):
            assert math.isclose(res[k][i], want[k], rel_tol=1e-9, abs_tol=1e-9)
        assert np.allclose(res["season"][i], want["season"], rtol=1e-9, atol=1e-12)


def test_constant_series_forecasts_itself():
    res = hw.fit_grid(np.full((1, 48), 25.0))
    f = hw.forecast_values(res["level"], res["trend"], res["season"], 48)
    assert np.allclose(f, 25.0, atol=1e-9)


def test_two_equal_days_forecast_that_day_at_every_grid_point():
    y = np.array([[20.0 + h for _ in range(2) for h in range(24)]])
    P = hw.grid_points()
    sse, level, trend, season = hw.run_filter(y, P[None, :, 0], P[None, :, 1], P[None, :, 2])
    for k in range(P.shape[0]):
        f = hw.forecast_values(level[:, k], trend[:, k], season[:, k, :], 48)
        assert np.allclose(f[0], [20.0 + (h - 1) % 24 for h in range(1, 49)], atol=1e-9)


def test_continuous_search_never_worse_than_grid():
    ys = np.array([series(s) for s in range(4)])
    grid = hw.fit_grid(ys)
    cont = hw.refine_continuous(ys, grid)
    assert np.all(cont["sse"] <= grid["sse"] + 1e-9)
    for k in ("alpha", "beta", "gamma"):
        assert np.all((cont[k] >= 0) & (cont[k] <= 1))


def _history_rows(meter, days, values):
    return [(meter, d, hr, float(v)) for d, vals in zip(days, values) for hr, v in enumerate(vals)]


def test_spark_forecast_matches_brute_force_and_skips_incomplete(spark):
    mon = dt.date(2024, 1, 29)                       # a Monday: trains on 01-22 and 01-23
    days = [dt.date(2024, 1, 22), dt.date(2024, 1, 23)]
    y = series(7)
    kw = [y[:24], y[24:]]
    rows = _history_rows("A", days, [[v * 1000 for v in d] for d in kw])
    # B misses one hour, C repeats one hour, D has an hour exactly at 10 kW (filtered)
    b = _history_rows("B", days, [[v * 1000 for v in d] for d in kw])[:-1]
    c = _history_rows("C", days, [[v * 1000 for v in d] for d in kw]) + [("C", days[0], 5, y[5] * 1000)]
    d = _history_rows("D", days, [[v * 1000 for v in d] for d in kw])
    d[3] = ("D", days[0], 3, 10000.0)
    hist = spark.createDataFrame(rows + b + c + d, "meter_id string, date date, hr int, p double")
    models = fc.models(hist, [mon]).collect()
    by = {r.meter_id: r for r in models}
    assert by["A"].status == "ok"
    assert {by[m].status for m in "BCD"} == {"incomplete"}
    want = brute_force(y)
    assert by["A"].alpha == want["alpha"] and by["A"].gamma == want["gamma"]
    out = fc.forecast(hist, [mon]).orderBy("hr").collect()
    assert [r.Meter_id for r in out] == ["A"] * 24
    assert out[0].date == "2024-01-29"
    for r in out:
        h = r.hr + 1
        expect = (want["level"] + h * want["trend"]) * want["season"][(h - 1) % 24]
        assert math.isclose(r.P, expect, rel_tol=1e-9)


def test_forecast_ignores_row_order_and_partitioning(spark):
    mon = dt.date(2024, 1, 29)
    days = [dt.date(2024, 1, 22), dt.date(2024, 1, 23)]
    rows = []
    for m in range(5):
        y = series(100 + m)
        rows += _history_rows(f"M{m}", days, [[v * 1000 for v in y[:24]], [v * 1000 for v in y[24:]]])
    schema = "meter_id string, date date, hr int, p double"
    a = fc.forecast(spark.createDataFrame(rows, schema), [mon])
    shuffled = list(reversed(rows))
    b = fc.forecast(spark.createDataFrame(shuffled, schema).repartition(7), [mon])
    key = ["Meter_id", "hr"]
    assert [tuple(r) for r in a.orderBy(key).collect()] == [tuple(r) for r in b.orderBy(key).collect()]


def test_weekday_rule_gives_monday_and_tuesday_equal_forecasts(spark):
    # Monday 01-29 and Tuesday 01-30 both train on Monday 01-22 and Tuesday 01-23.
    days = [dt.date(2024, 1, 22), dt.date(2024, 1, 23)]
    y = series(3)
    hist = spark.createDataFrame(
        _history_rows("A", days, [[v * 1000 for v in y[:24]], [v * 1000 for v in y[24:]]]),
        "meter_id string, date date, hr int, p double")
    out = fc.forecast(hist, [dt.date(2024, 1, 29), dt.date(2024, 1, 30)]).collect()
    mon = sorted((r.hr, r.P) for r in out if r.date == "2024-01-29")
    tue = sorted((r.hr, r.P) for r in out if r.date == "2024-01-30")
    assert len(mon) == 24 and mon == tue


def test_chunked_fit_equals_single_chunk(monkeypatch):
    import pandas as pd
    ys = [series(s) for s in range(7)]
    pdf = pd.DataFrame({"meter_id": [f"M{i}" for i in range(7)], "run_date": [dt.date(2024, 1, 29)] * 7,
                        "status": ["ok"] * 6 + ["incomplete"], "y": ys})
    whole = next(hw._fit_batches(hw.MULTIPLICATIVE, GRID, False)(iter([pdf])))
    monkeypatch.setattr(hw, "CHUNK", 2)
    chunked = next(hw._fit_batches(hw.MULTIPLICATIVE, GRID, False)(iter([pdf])))
    pd.testing.assert_frame_equal(whole, chunked)
    assert chunked["status"].tolist() == ["ok"] * 6 + ["incomplete"]
    assert chunked["season"].iat[6] is None and len(chunked["season"].iat[0]) == 24


def test_weekday_rule_gives_saturday_and_sunday_equal_forecasts(spark):
    # Saturday 01-27 and Sunday 01-28 both train on the weekend of 01-20 and 01-21.
    days = [dt.date(2024, 1, 20), dt.date(2024, 1, 21)]
    y = series(11)
    hist = spark.createDataFrame(
        _history_rows("A", days, [[v * 1000 for v in y[:24]], [v * 1000 for v in y[24:]]]),
        "meter_id string, date date, hr int, p double")
    out = fc.forecast(hist, [dt.date(2024, 1, 27), dt.date(2024, 1, 28)]).collect()
    sat = sorted((r.hr, r.P) for r in out if r.date == "2024-01-27")
    sun = sorted((r.hr, r.P) for r in out if r.date == "2024-01-28")
    assert len(sat) == 24 and sat == sun


def test_continuous_search_ends_at_a_local_optimum():
    ys = np.array([series(s) for s in range(3)])
    res = hw.refine_continuous(ys, hw.fit_grid(ys))
    x = np.stack([res["alpha"], res["beta"], res["gamma"]], axis=1)
    for delta in (1e-3, -1e-3):
        for k in range(3):
            moved = x.copy()
            moved[:, k] = np.clip(moved[:, k] + delta, 0.0, 1.0)
            sse, *_ = hw.run_filter(ys, moved[:, :1], moved[:, 1:2], moved[:, 2:3])
            assert np.all(sse[:, 0] >= res["sse"] - 1e-9)


def error_at(y, point):
    """Rounded error of one parameter triple in thousandths, by plain loops; None if not finite."""
    a, b, g = (k / 1000 for k in point)
    l0, b0, s0 = hw.initial_state(np.array([y]))
    lv, tr, s, sse = float(l0[0]), float(b0[0]), s0[0].tolist(), 0.0
    for t, v in enumerate(y):
        h = t % 24
        sse += (v - (lv + tr) * s[h]) ** 2
        level = a * (v / s[h]) + (1 - a) * (lv + tr)
        tr = b * (level - lv) + (1 - b) * tr
        s[h] = g * (v / level) + (1 - g) * s[h]
        lv = level
    return round(sse, 6) if math.isfinite(sse) else None


def test_search_in_thousandths_takes_the_best_neighbour_at_every_step():
    ys = [series(s) for s in range(5)]
    grid = hw.fit_grid(np.array(ys))
    res = hw.refine_thousandths(np.array(ys), grid)
    for i, y in enumerate(ys):
        at = tuple(round(grid[k][i] * 1000) for k in ("alpha", "beta", "gamma"))
        for step in (100, 50, 10, 5, 1):
            while True:
                near = [p for p in itertools.product(*((v - step, v, v + step) for v in at)) if min(p) >= 0 and max(p) <= 1000]
                best = min((e, p) for p in near if (e := error_at(y, p)) is not None)[1]
                if best == at:
                    break
                at = best
        assert tuple(res[k][i] for k in ("alpha", "beta", "gamma")) == tuple(v / 1000 for v in at)
        assert round(res["sse"][i], 6) <= round(grid["sse"][i], 6)


def test_search_in_thousandths_without_a_choice_to_make():
    ys = np.array([[25.0] * 48, [0.0] * 48])            # constant, and without any finite error
    res = hw.refine_thousandths(ys, hw.fit_grid(ys))
    assert [res[k][0] for k in ("alpha", "beta", "gamma")] == [0, 0, 0]
    assert res["found"].tolist() == [True, False] and np.isnan(res["alpha"][1])
