"""Lasting moves of a meter's usual load.

A forecast learns from past days, so days from before a move spoil it. Each meter's
working days are cut into levels so that the loads lie close to their level's mean,
and each further level must pay for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 5
#: The median absolute difference of two draws from a normal distribution, in standard deviations.
MEDIAN_STEP = 0.954
LEVELS = "meter_id string, level_no int, from_date date, to_date date, n_days bigint, mean_kw double"


def hourly_values(history: DataFrame) -> DataFrame:
    """``(meter_id, date, hr, p)`` of the hours 0-23 with exactly one distinct finite load."""
    return (history.filter(F.col("hr").between(0, 23) & (F.abs("p") < float("inf")))
            .groupBy("meter_id", "date", "hr").agg(F.min("p").alias("p"), F.max("p").alias("_hi"))
            .filter("p = _hi").drop("_hi"))


def working_day_loads(history: DataFrame) -> DataFrame:
    """``(meter_id, date, kw)``: mean load of the days from Monday to Friday with all 24 hours."""
    hours = F.sort_array(F.collect_list(F.struct("hr", "p")))
    total = F.aggregate("_hours", F.lit(0.0), lambda sum_, x: sum_ + x["p"] / 1000)
    return (hourly_values(history.filter(F.weekday("date") < 5)).groupBy("meter_id", "date").agg(hours.alias("_hours"))
            .filter(F.size("_hours") == 24).select("meter_id", "date", (total / 24).alias("kw")))


def level_starts(loads: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the levels of a series begin, for the cut of least cost.

    The cost is the sum of squared differences from each level's mean, plus a price
    for every level after the first that grows with the usual day-to-day step. Costs
    equal to six decimals tie; then fewer levels win, then earlier starts.
    """
    n = len(loads)
    if n < 2 * least:
        return [0]
    price = 2 * (np.median(np.abs(np.diff(loads))) / MEDIAN_STEP) ** 2 * np.log(n)
    centred = loads.astype(np.longdouble) - loads.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred ** 2))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        inside = sums[ends] - sums[start]
        return np.maximum(squares[ends] - squares[start] - inside ** 2 / (ends - start), 0).astype(float)

    # from the end: the least cost of what follows each day, and its number of levels
    after, levels = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    after[n] = 0
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        total = spread(start, ends) + after[ends] + price * (ends < n)
        best = np.lexsort((levels[ends], total))[0]
        after[start], levels[start] = total[best], levels[ends[best]] + 1
    # the same with a fixed number of levels, to settle ties
    fixed = [np.full(n + 1, np.inf)]
    fixed[0][n] = 0
    for count in range(1, levels[0] + 1):
        row = np.full(n + 1, np.inf)
        for start in range(n - count * least, -1, -1):
            ends = np.arange(start + least, n + 1)
            row[start] = (spread(start, ends) + fixed[-1][ends]).min()
        fixed.append(row)
    totals = [round(float(fixed[count][0] + price * (count - 1)), 6) for count in range(1, levels[0] + 1)]
    wanted = min(totals)
    count = totals.index(wanted) + 1
    starts, spent = [0], price * (count - 1)
    for left in range(count - 1, 0, -1):
        ends = np.arange(starts[-1] + least, n + 1)
        costs = spread(starts[-1], ends)
        good = np.round(spent + costs + fixed[left][ends], 6) <= wanted
        pick = int(np.argmax(good)) if good.any() else int(np.argmin(costs + fixed[left][ends]))
        spent += costs[pick]
        starts.append(int(ends[pick]))
    return starts


def level_shifts(history: DataFrame) -> DataFrame:
    """The levels of each meter's working-day loads, numbered in date order.

    A meter's series has one value a day, however many rows the history repeats, and
    is gathered in one place; series are cut in Arrow batches of many meters.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for meters in batches:
            rows = []
            for meter, days in zip(meters["meter_id"], meters["days"]):
                dates, loads = [d["date"] for d in days], np.array([d["kw"] for d in days])
                starts = level_starts(loads)
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(loads)]), 1):
                    rows.append((meter, number, dates[a], dates[b - 1], b - a, loads[a:b].mean()))
            yield pd.DataFrame(rows, columns=["meter_id", "level_no", "from_date", "to_date", "n_days", "mean_kw"])

    series = working_day_loads(history).groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("date", "kw"))).alias("days"))
    return series.mapInPandas(cut, LEVELS)
