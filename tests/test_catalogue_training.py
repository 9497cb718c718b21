"""Catalogue selection and training-day rules on small made-up tables."""

import datetime as dt

import pytest

from meterflow import schemas
from meterflow.functions.calendar import LAST_TWO_WEEKS, WEEKDAY
from meterflow.operators import catalogue as cat
from meterflow.operators import training as tr


def test_submeters_are_exactly_not_main(spark):
    positions = ["Main", "main", "Main2", "", None, "Main ", "Floor 1"]
    rows = [(i, f"M{i}", p) for i, p in enumerate(positions)] + [(2, "M2", "Main2")]
    df = spark.createDataFrame(rows, schemas.AMMETER)
    got = sorted(r.pid for r in cat.list_submeters(df).collect())
    assert got == ["1", "2", "2", "3", "5", "6"]
    top = cat.preview_submeters(df, 3).collect()
    assert [(r.rn, r.pid) for r in top] == [(1, "1"), (2, "2"), (3, "2")]
    ids = sorted(r.meter_id for r in cat.submeter_ids(df).collect())
    assert ids == ["M1", "M2", "M3", "M5", "M6"]


def test_preview_orders_ids_numerically(spark):
    df = spark.createDataFrame([(10, "a", "Sub"), (9, "b", "Sub"), (100, "c", "Sub")], schemas.AMMETER)
    assert [r.pid for r in cat.preview_submeters(df, 20).collect()] == ["9", "10", "100"]


@pytest.mark.parametrize("run,weekday,last_two", [
    ("2024-01-22", ("2024-01-15", "2024-01-16"), ("2024-01-08", "2024-01-15")),
    ("2024-01-23", ("2024-01-15", "2024-01-16"), ("2024-01-09", "2024-01-16")),
    ("2024-01-24", ("2024-01-22", "2024-01-23"), ("2024-01-10", "2024-01-17")),
    ("2024-01-25", ("2024-01-23", "2024-01-24"), ("2024-01-11", "2024-01-18")),
    ("2024-01-26", ("2024-01-24", "2024-01-25"), ("2024-01-12", "2024-01-19")),
    ("2024-01-27", ("2024-01-20", "2024-01-21"), ("2024-01-13", "2024-01-20")),
    ("2024-01-28", ("2024-01-20", "2024-01-21"), ("2024-01-14", "2024-01-21")),
    ("2024-01-29", ("2024-01-22", "2024-01-23"), ("2024-01-15", "2024-01-22")),
    ("2018-06-13", None, ("2018-05-30", "2018-06-06")),
])
def test_training_days(spark, run, weekday, last_two):
    for rule, want in ((WEEKDAY, weekday), (LAST_TWO_WEEKS, last_two)):
        if want is None:
            continue
        rows = tr.calendar(spark, [run], rule).orderBy("day_no").collect()
        assert [r.day_no for r in rows] == [1, 2]
        assert tuple(r.train_date.isoformat() for r in rows) == want
        assert sorted(d.isoformat() for d in tr.train_dates_of([run], rule)) == sorted(want)


def test_scaled_load_threshold_and_rounding(spark):
    rows = [("A", dt.date(2024, 1, 1), h, p) for h, p in
            enumerate([None, 9999.0, 10000.0, 10040.0, 10050.0, 12250.0, float("nan"), -5.0])]
    df = spark.createDataFrame(rows, schemas.POWER_HOUR)
    got = sorted(r.x for r in tr.scaled_load(df).collect())
    assert got == [10.0, 10.1, 12.3]


def test_completeness_reasons(spark):
    days = [dt.date(2024, 1, 22), dt.date(2024, 1, 23)]
    full = [(m, d, h, 20000.0) for m in ("OK", "DUP", "MISS") for d in days for h in range(24)]
    full = [r for r in full if not (r[0] == "MISS" and r[2] == 5 and r[1] == days[0])]
    full.append(("DUP", days[1], 7, 20000.0))
    full.append(("NONE", dt.date(2024, 1, 1), 0, 20000.0))
    df = spark.createDataFrame(full, schemas.POWER_HOUR)
    got = {r.meter_id: (r.n_rows, r.n_slots, r.status, r.reason)
           for r in tr.training_completeness(df, [dt.date(2024, 1, 29)]).collect()}
    assert got == {"OK": (48, 48, "ok", None), "DUP": (49, 48, "incomplete", "duplicate"),
                   "MISS": (47, 47, "incomplete", "missing"), "NONE": (0, 0, "incomplete", "missing")}
    series = {r.meter_id: r.n for r in tr.training_series(df, [dt.date(2024, 1, 29)]).collect()}
    assert series == {"OK": 48, "DUP": 49, "MISS": 47}


def test_query_view_binds_parameters(spark):
    from meterflow.sources.tables import query_view
    df = spark.createDataFrame([(1, "a", "Main"), (2, "b", "Sub")], schemas.AMMETER)
    out = query_view(df, "ammeter_v", "SELECT pid FROM ammeter_v WHERE position <> :pos", pos="Main")
    assert [r.pid for r in out.collect()] == [2]


def test_jdbc_column_types_declare_strings_as_varchar():
    from meterflow.sources.jdbc import ddl_of
    assert ddl_of(schemas.FORECAST) == "date VARCHAR(255), hr INT, Meter_id VARCHAR(255), P DOUBLE"


def test_hour_gaps_span_midnight_and_ignore_repeats(spark):
    from meterflow.operators.history import meter_hour_gaps
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("A", d1, 21, 1.0), ("A", d1, 21, 1.0), ("A", d1, 22, None), ("A", d2, 2, 5.0), ("A", d2, 3, 5.0),
            ("B", d1, 0, 1.0), ("B", d1, 1, 2.0)]
    got = [tuple(r) for r in meter_hour_gaps(spark.createDataFrame(rows, schemas.POWER_HOUR)).collect()]
    assert got == [("A", "2024-01-01 22:00", "2024-01-02 01:00", 4)]
