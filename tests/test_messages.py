"""Decoding, keys and last-arrival collapse of made-up topic messages."""

import datetime as dt

from meterflow import schemas
from meterflow.operators import messages as ops
from meterflow.operators import minute_rollups as rollups

T0 = dt.datetime(2018, 3, 7, 17, 40)


def topic(spark, rows):
    return spark.createDataFrame(
        [(seq, t, k, v, T0 + dt.timedelta(seconds=seq)) for seq, t, k, v in rows], schemas.MESSAGES)


def test_store_keeps_last_arrival_per_minute(spark):
    msgs = topic(spark, [
        (1, "power_minute", "A", "2018-03-07 17:38:45,A,2,11,extra"),
        (2, "power_minute", "A", "2018-03-07 17:39:00,A,3,12"),
        (3, "power_minute", "A", "2018-03-07 17:38:05,A,1,10"),
        (4, "power_minute", "A", "2018-03-07 17:40:00,A,4,"),
        (5, "power_cc", "A", "2018-03-07 17:38:59,A,9,9"),
        (6, "power_minute", "A", None),
    ])
    got = {r.row_key: r.kw for r in ops.latest_per_minute(msgs).collect()}
    assert got == {"A_2018-03-07 17:38": "1", "A_2018-03-07 17:39": "3"}
    dec = {r.seq: r.valid for r in ops.decode_minute_messages(msgs).collect()}
    assert dec == {1: True, 2: True, 3: True, 4: False, 6: False}


def test_decoded_fields_are_a_prefix_of_the_message(spark):
    values = ["2018-03-07 17:38:45,A b ,x,y,,,", "2018-03-07T17:38:45,Ä,,", "2018-03-07 17:38,L,1,2,3",
              "short,A,1,2", ",,,,", "2018-03-07 17:38:45,A,,1"]
    msgs = topic(spark, [(i, "power_minute", "k", v) for i, v in enumerate(values)])
    for r in ops.decode_minute_messages(msgs).collect():
        if r.valid:
            assert values[r.seq].startswith(",".join([r.time, r.location, r.kw, r.totalkwh]))
    valid = {r.seq for r in ops.decode_minute_messages(msgs).collect() if r.valid}
    assert valid == {0, 2, 5}


def test_numbers_must_read_fully(spark):
    values = ["1.5", "", "N/A", "NaN", "-", "1e3", " 2", "Infinity", "19."]
    msgs = topic(spark, [(i, "power_minute", "A", f"2018-03-07 17:{i:02d}:00,A,{v},1") for i, v in enumerate(values)])
    (row,) = [r for r in rollups.hourly_kw_per_location(msgs).collect()]
    assert row.n_minutes == 9 and row.n_kw == 3
    assert abs(row.avg_kw - (1.5 + 1000 + 19) / 3) < 1e-9


def test_late_messages_need_strictly_more_than_an_hour(spark):
    rows = [(1, "power_minute", "A", "2018-03-07 16:40:00,A,1,1"),   # exactly one hour
            (2, "power_minute", "A", "2018-03-07T16:39:00,A,1,1"),   # 'T' layout, late
            (3, "power_minute", "A", "2018-02-30 10:00:00,A,1,1")]   # not a real date
    msgs = spark.createDataFrame([(s, t, k, v, T0) for s, t, k, v in rows], schemas.MESSAGES)
    got = {r.seq: r.lateness_s for r in ops.late_messages(msgs).collect()}
    assert got == {2: 3660}


def test_heavy_locations_use_the_whole_topic(spark):
    rows = [(i, "power_minute", "A", f"2018-03-07 17:{i % 60:02d}:00,{'H' if i % 3 else 'L' + str(i)},1,1")
            for i in range(300)]
    got = {r.location: r.n_est for r in rollups.approx_heavy_locations(topic(spark, rows)).collect()}
    assert got == {"H": 200}
