"""Levels, profile groups, forecast ranges, reconciled forecasts and silences on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product

import numpy as np
import pytest

from meterflow import schemas
from meterflow.operators import forecast as fc
from meterflow.operators import levels, profiles
from meterflow.plans.forecasting import catch_up_forecasts, forecast_by_weekday, reconciled_forecasts
from meterflow.plans.history import daily_profile_groups, meter_level_shifts, unify_site_histories
from meterflow.plans.topic import merge_messages_into_store
from meterflow.sources.tables import read_table


def every_cut(loads, least):
    """All cuts of a series as (cost, levels, starts); the first is the one that counts."""
    n = len(loads)
    price = 2 * (np.median(np.abs(np.diff(loads))) / 0.954) ** 2 * np.log(n)
    found = []
    for count in range(n // least):
        for inner in combinations(range(least, n - least + 1), count):
            edges = [0, *inner, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                cost = sum(((loads[a:b] - loads[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(float(cost + price * count), 6), count, edges[:-1]))
    return sorted(found)


@pytest.mark.parametrize("seed", range(40))
def test_levels_are_the_cheapest_cut(seed):
    draw = random.Random(seed)
    n = draw.choice([10, 11, 16, 22])
    loads = np.array([draw.choice([10.0, 10.5, 11.0]) + (20 if i > n // 2 else 0) * (seed % 2) + (5 if i < 6 else 0) for i in range(n)])
    if seed % 5 == 0:
        loads = np.round(loads / 10)  # many cuts tie
    assert levels.level_starts(loads) == every_cut(loads, 5)[0][2]
    assert levels.level_starts(loads[:9]) == [0] and levels.level_starts(loads * 0 + 7) == [0]


def hours(spark, rows):
    return spark.createDataFrame(rows, schemas.POWER_HOUR)


def test_levels_of_a_meter_leave_out_weekends_and_unusable_days(spark):
    start, rows = dt.date(2024, 3, 4), []
    for day in range(28):
        load = 1000.0 if day < 14 else 5000.0
        rows += [("A", start + dt.timedelta(days=day), hr, 9e9 if day % 7 > 4 else load + day % 2) for hr in range(24)]
    third = start + dt.timedelta(days=2)
    rows += [("A", third, 5, 1.0), ("A", start, 5, float("nan")), ("A", start, 24, 3.0), rows[0], ("B", start, 1, 5.0)]
    found = levels.level_shifts(hours(spark, rows).repartition(5)).orderBy("level_no").collect()
    assert [(r.meter_id, r.level_no, r.from_date, r.to_date, r.n_days) for r in found] == [
        ("A", 1, start, dt.date(2024, 3, 15), 9), ("A", 2, dt.date(2024, 3, 18), dt.date(2024, 3, 29), 10)]
    assert found[1].mean_kw == pytest.approx(5.0005, abs=1e-3)


def test_levels_of_sample_tables(spark, sf001):
    found = meter_level_shifts(spark, sf001).collect()
    loads = {}
    for r in levels.working_day_loads(read_table(spark, sf001, "power_hour")).orderBy("date").collect():
        loads.setdefault(r.meter_id, []).append(r.kw)
    days = {}
    for r in found:
        days[r.meter_id] = days.get(r.meter_id, 0) + r.n_days
    assert days == {m: len(x) for m, x in loads.items()}


def test_groups_have_the_least_spread(spark):
    draw = np.random.default_rng(2)
    shapes = draw.random((5, 24)) + 0.1
    loads = {f"m{i}": shapes[i % 5] * (1 + 0.3 * draw.random(24)) * 10 ** draw.integers(1, 6) for i in range(11)}
    rows = [(m, dt.date(2024, 4, d), hr, float(x)) for m, day in loads.items() for hr, x in enumerate(day) for d in (1, 2)]
    rows += [("gap", dt.date(2024, 4, 1), 3, 5.0)] + [("nothing", dt.date(2024, 4, 1), hr, 0.0) for hr in range(24)]
    for k in (2, 3):
        found = profiles.profile_groups(hours(spark, rows).repartition(3), k).collect()
        own = np.array([r.profile for r in found])
        assert {r.meter_id for r in found} == set(loads) and {r.grp for r in found} == set(range(1, k + 1))
        centres = np.array([own[[r.grp == g for r in found]].mean(axis=0) for g in range(1, k + 1)])
        away = np.sqrt(((own[:, None] - centres) ** 2).sum(axis=2))
        assert [r.distance for r in found] == pytest.approx([away[i, r.grp - 1] for i, r in enumerate(found)], abs=1e-9)
        assert all(away[i, r.grp - 1] <= away[i].min() + 1e-9 for i, r in enumerate(found))
        best = min(spread(own, [0, *groups]) for groups in product(range(k), repeat=len(own) - 1))
        assert sum(r.distance ** 2 for r in found) <= 1.1 * best
    alike = [(m, dt.date(2024, 4, 1), hr, float(hr + 1) * size) for m, size in (("a", 1), ("b", 2), ("c", 4)) for hr in range(24)]
    assert {(r.grp, round(r.distance, 12)) for r in profiles.profile_groups(hours(spark, alike)).collect()} == {(1, 0.0)}
    assert profiles.profile_groups(hours(spark, [])).count() == 0


def spread(own, groups):
    groups = np.array(groups)
    return sum(((own[groups == g] - own[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def test_groupings_that_stand_still_are_left_alone(spark, monkeypatch):
    loads = np.random.default_rng(3).uniform(1, 2, (150, 24))
    rows = [(f"m{i}", dt.date(2024, 4, 1), hr, float(x)) for i, day in enumerate(loads) for hr, x in enumerate(day)]
    sizes, compare = [], profiles._all_sums
    monkeypatch.setattr(profiles, "SAMPLE", 60)
    monkeypatch.setattr(profiles, "_all_sums", lambda own, tried: sizes.append(len(tried)) or compare(own, tried))
    found = profiles.profile_groups(hours(spark, rows)).collect()
    assert sizes[0] == profiles.KEPT and sizes == sorted(sizes, reverse=True) and sizes[-1] < sizes[0]
    own, groups = np.array([r.profile for r in found]), np.array([r.grp for r in found])
    away = np.stack([np.sqrt(((own - own[groups == g].mean(axis=0)) ** 2).sum(axis=1)) for g in range(1, 5)], axis=1)
    assert (away[np.arange(len(own)), groups - 1] <= away.min(axis=1) + 1e-9).all()


def test_groups_of_sample_tables(spark, odd):
    assert 0 < len({r.grp for r in daily_profile_groups(spark, odd).collect()}) <= 4


def test_ranges_are_missing_with_few_errors(spark, sf0001):
    history = read_table(spark, sf0001, "power_hour")
    dates = ["2024-04-24"]
    rows = fc.forecast_intervals(history, dates).collect()
    assert rows and all((r.low is None) == (r.n < 9) for r in rows)
    # loads from the run date on change nothing
    before = fc.forecast_intervals(history.filter("date < '2024-04-24'"), dates).collect()
    assert sorted(map(str, before)) == sorted(map(str, rows))
    assert all(r.low is None for r in fc.forecast_intervals(history, dates, coverage="1").collect())
    with pytest.raises(ValueError):
        fc.forecast_intervals(history, dates, coverage="0")


def test_reconciled_forecasts_are_the_nearest_that_add_up(spark):
    rows = [("2024-04-22", 0, m, p) for m, p in (("A-1", 90.0), ("A-2", 10.0), ("A-3", 40.0), ("A-4", 20.0), ("A-5", 7.0), ("B-1", 5.0), ("C-1", 3.0))]
    listed = [(1, "A-1", "Main"), (2, "A-2", "Main"), (3, "A-3", "Sub"), (3, "A-3", "Sub"), (4, "A-4", None), (5, "B-1", "Main"), (6, None, "Main")]
    found = {r.Meter_id: r for r in fc.reconciled(spark.createDataFrame(rows, schemas.FORECAST), spark.createDataFrame(listed, schemas.AMMETER)).collect()}
    # minimise the sum of change^2 / load with the two sides equal, by a linear system
    loads, sign = np.array([90.0, 10, 40, 20]), np.array([1.0, 1, -1, -1])
    expected = loads - loads * sign * (sign @ loads) / (loads @ sign ** 2)
    assert [found[f"A-{i}"].reconciled for i in (1, 2, 3, 4)] == pytest.approx(expected.tolist()) and sign @ expected == pytest.approx(0)
    assert {m: found[m].reconciled for m in ("A-5", "B-1", "C-1")} == {"A-5": 7.0, "B-1": 5.0, "C-1": 3.0}
    assert found["A-5"].part is None and found["A-4"].part == "sub"


def test_reconciled_sample_forecasts_add_up(spark, data_root):
    sums = {}
    rows = reconciled_forecasts(spark, f"{data_root}/sf0.1").collect()
    for r in rows:
        sums.setdefault((r.building, r.date, r.hr), {}).setdefault(r.part, []).append(r.reconciled)
    both = [x for x in sums.values() if {"main", "sub"} <= x.keys()]
    assert both and all(sum(x["main"]) == pytest.approx(sum(x["sub"])) for x in both)
    assert all(r.reconciled > 0 for r in rows if r.P > 0)


def test_catching_up_twice_adds_nothing(spark, sf0001, scratch):
    target = f"{scratch}/forecast"
    first = catch_up_forecasts(spark, sf0001, target=target)
    assert first.count() > 0 and catch_up_forecasts(spark, sf0001, target=target).count() == 0
    known = spark.read.parquet(target).select("date", "hr", "Meter_id").union(read_table(spark, sf0001, "power_hour_predict").select("date", "hr", "meter_id"))
    assert forecast_by_weekday(spark, sf0001).join(known, ["date", "hr", "Meter_id"], "left_anti").count() == 0


def test_faulty_and_closing_rows_go_to_the_quarantine(spark, scratch):
    day = dt.date(2024, 4, 1)
    hours(spark, [("A", day, 5, 1.0)]).write.parquet(f"{scratch}/power_hour.parquet")
    annex = [("A", day, 24, 2.0), ("A", day, 24, 2.0), ("B", day, 0, None), ("B", day, 24, 3.0), ("B", day, -1, 4.0), ("B", day, 7, 1e200), ("B", day, 8, float("nan")), ("B", day, 9, -5.0)]
    hours(spark, annex).write.parquet(f"{scratch}/power_hour_annex.parquet")
    found = unify_site_histories(spark, scratch, target=f"{scratch}/out").collect()
    assert sorted((r.site, r.meter_id, r.hr, r.p or 0) for r in found) == [
        ("annex", "A", 0, 2.0), ("annex", "A", 0, 2.0), ("annex", "B", 0, 0), ("annex", "B", 7, 0), ("annex", "B", 8, 0), ("annex", "B", 9, -5.0), ("main", "A", 5, 1.0)]
    faults = sorted((r.hr, r.fault) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert faults == [(-1, "hour out of range"), (7, "register fault"), (8, "register fault"), (24, "closing hour")]
