"""Groups of meters whose days have the same shape.

A profile is a meter's mean load in each hour of the day as a share of the day, so
its size doesn't count. Several groupings are refined side by side: in each round the
tasks add up the profiles nearest to each centre, and only these sums leave them.
The profiles stay in the tasks' memory between rounds, as a grouping takes many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterflow import workspace
from meterflow.operators.levels import hourly_values

HOURS = 24
#: Profiles from which first centres are drawn, draws tried on them, and the best ones refined on all profiles.
SAMPLE, DRAWS, KEPT = 4000, 200, 8
ROUNDS = 300
STILL = 1e-12
#: Profiles compared with the centres at once.
BLOCK = 4000


def daily_profiles(history: DataFrame) -> DataFrame:
    """``(meter_id, profile)``: the share of each hour 0-23 in the meter's mean day.

    Hours with conflicting or unusable loads don't count. Meters without a load for
    some hour of the day, or with a mean day that isn't positive, have no profile.
    """
    means = hourly_values(history).groupBy("meter_id", "hr").agg(F.avg("p").alias("p"))
    days = means.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("hr", "p"))).alias("_day"))
    total = F.aggregate("_day", F.lit(0.0), lambda sum_, x: sum_ + x["p"])
    return (days.filter(F.size("_day") == HOURS).withColumn("_total", total).filter("_total > 0")
            .select("meter_id", F.transform("_day", lambda x: x["p"] / F.col("_total")).alias("profile")))


def _nearest(profiles: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each profile and the squared distance to it."""
    gaps = (profiles - c for c in centres)
    squared = np.stack([np.einsum("ij,ij->i", x, x) for x in gaps])
    best = squared.argmin(axis=0)
    return best, squared[best, np.arange(len(profiles))]


def _sums(profiles: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float, np.ndarray]:
    """Number and sum of the profiles at each centre, the cost, and the farthest profile."""
    best, squared = _nearest(profiles, centres)
    own = best == np.arange(len(centres))[:, None]
    counts, sums = own.sum(axis=1), own.astype(float) @ profiles
    far = int(squared.argmax())
    return counts, sums, float(squared.sum()), float(squared[far]), profiles[far]


def _moved(counts: np.ndarray, sums: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The new centres; one that no profile is near to goes to the farthest profile."""
    centres = sums / np.maximum(counts, 1)[:, None]
    if (counts == 0).any():
        centres[np.flatnonzero(counts == 0)[0]] = far
    return centres


def first_centres(profiles: np.ndarray, k: int, seed: int) -> list[np.ndarray]:
    """The best of many groupings of some profiles, each started from profiles far apart."""
    draw, found = np.random.default_rng(seed), []
    for _ in range(DRAWS):
        centres = profiles[[draw.integers(len(profiles))]]
        while len(centres) < k:
            squared = _nearest(profiles, centres)[1]
            total = squared.sum()
            pick = draw.choice(len(profiles), p=squared / total) if total > 0 else draw.integers(len(profiles))
            centres = np.concatenate([centres, profiles[[pick]]])
        for _ in range(ROUNDS):
            counts, sums, cost, _, far = _sums(profiles, centres)
            after = _moved(counts, sums, far)
            if np.abs(after - centres).max() <= STILL:
                break
            centres = after
        found.append((cost, len(found), centres))
    return [centres for *_, centres in sorted(found, key=lambda x: x[:2])[:KEPT]]


def profile_groups(history: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """``(meter_id, grp, distance, profile)``: each meter's group and its distance from the centre.

    There are ``k`` groups, or as many as there are different profiles. First centres
    come from the ``SAMPLE`` meters that a hash of their names puts first; all meters
    then move the centres until these stand still, and the grouping with the least
    sum of squared distances is taken.
    """
    profiles = workspace.stored(daily_profiles(history), "profiles")
    k = min(k, profiles.select("profile").distinct().limit(k).count())
    if not k:
        return profiles.select("meter_id", F.lit(0).alias("grp"), F.lit(0.0).alias("distance"), "profile")
    some = profiles.orderBy(F.xxhash64("meter_id"), "meter_id").limit(SAMPLE).select("profile").collect()
    tried = np.array(first_centres(np.array([r.profile for r in some]), k, seed))
    costs = np.full(len(tried), np.inf)
    blocks = (profiles.select("profile").repartition(profiles.sparkSession.sparkContext.defaultParallelism)
              .rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK))
    moving = np.arange(len(tried))
    for _ in range(ROUNDS):
        before = tried[moving]
        for number, (counts, sums, cost, _, far) in zip(moving, _all_sums(blocks, before)):
            costs[number], tried[number] = cost, _moved(counts, sums, far)
        moving = moving[np.abs(tried[moving] - before).max(axis=(1, 2)) > STILL]
        if not len(moving):
            break
    blocks.unpersist()
    centres = tried[int(np.argmin(costs))]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for meters in batches:
            if len(meters):
                best, squared = _nearest(np.stack(meters["profile"]), centres)
                yield meters.assign(grp=best + 1, distance=np.sqrt(squared))[["meter_id", "grp", "distance", "profile"]]

    return profiles.mapInPandas(assign, "meter_id string, grp int, distance double, profile array<double>")


def _blocks(rows: Iterator[Row]) -> Iterator[np.ndarray]:
    while some := [r.profile for r in islice(rows, BLOCK)]:
        yield np.array(some)


def _all_sums(blocks: RDD, tried: np.ndarray) -> list[tuple]:
    """What ``_sums`` gives for each set of centres, over all profiles."""
    def add(some: list[tuple], more: list[tuple]) -> list[tuple]:
        return [(*(x + y for x, y in zip(a[:3], b[:3])), *max(a[3:], b[3:], key=lambda x: (x[0], x[1].tolist()))) for a, b in zip(some, more)]

    return blocks.map(lambda own: [_sums(own, centres) for centres in tried]).treeReduce(add)
