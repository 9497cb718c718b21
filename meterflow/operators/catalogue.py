"""Operators over the meter catalogue ``(pid, meter_id, position)``.

A sub-meter is a catalogue row whose position is set and is not exactly
``Main``. The comparison is case-sensitive and exact, so ``main``, ``Main ``
(trailing space), ``Main2`` and empty text are sub-meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAIN = "Main"


def is_submeter(position) -> "F.Column":
    """True for a set position other than exactly 'Main'; null positions are false."""
    return F.coalesce(position != F.lit(MAIN), F.lit(False))


def list_submeters(catalogue: DataFrame) -> DataFrame:
    """Ids of sub-meter rows as decimal text, repeated rows kept."""
    return (catalogue.filter(is_submeter(F.col("position")))
            .select(F.col("pid").cast("string").alias("pid")))


def preview_submeters(catalogue: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` sub-meter ids by numeric id, numbered from 1.

    A top-k: ``orderBy().limit()`` plans as a ``TakeOrderedAndProject`` that
    keeps ``n`` rows per task, then merges; nothing else is collected.
    """
    top = (catalogue.filter(is_submeter(F.col("position")))
           .select("pid").orderBy("pid").limit(n))
    w = Window.orderBy("pid")
    return top.select(F.row_number().over(w).alias("rn"), F.col("pid").cast("string").alias("pid"))


def submeter_ids(catalogue: DataFrame) -> DataFrame:
    """Distinct meter names of sub-meters, ignoring rows without a name."""
    return (catalogue.filter(is_submeter(F.col("position")) & F.col("meter_id").isNotNull())
            .select("meter_id").distinct())


def position_counts(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows and distinct ids per exact position text (null is one group)."""
    return catalogue.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("pid").alias("n_pids"))
