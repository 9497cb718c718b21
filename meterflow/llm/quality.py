"""Text quality learnt from preferences: a Bradley-Terry model over document pairs.

The chance that one document is preferred to another is the logistic function of
the difference of their scores, and a score is a weighted sum of features of the
text. The cut between good and poor documents is a quantile of the scores.

All labelled documents count, and every good one is compared with every poor one.
The pairs are never listed: how a document compares with all of the other label
depends only on its score, so tasks count the documents at each of many scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import add, eq

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.frames import with_text_results

#: Characters whose share of the text is a feature.
SHARES = {"upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "exclamations": b"!?",
          "symbols": b"#$%&*+<=>@\\^_`{|}~/", "brackets": b"()[]\"'", "space": b" \t\r\n", "lines": b"\n"}
OTHER = ["log words", "distinct words", "repeated words", "word length", "distinct lines", "non-ASCII"]
BINS = 12
WIDTH = len(SHARES) + len(OTHER)
#: Different scores told apart while weights are learned, and when the cut is chosen.
LEVELS, CUT_LEVELS = 1000, 30_000
#: Documents handled at once, and at once as a matrix with a column for each weight.
BLOCK, PART = 50_000, 4000
#: Most that a weight changes in one step of learning, and the change that ends it.
LONGEST_STEP, STILL = 2.0, 0.01


def features(text: bytes | None) -> list[float]:
    """Shares and lengths that describe a whole text; all zero without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * WIDTH
    lines, n, size = text.split(b"\n"), len(words), len(text)
    return [*((size - len(text.translate(None, x))) / size for x in SHARES.values()),
            math.log(n), len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(map(len, words)) / n,
            len(set(lines)) / len(lines), len(text.translate(None, bytes(range(128)))) / size]


@dataclass
class Model:
    """Bin edges of each feature, the weight of each bin, and the score that cuts off poor texts."""

    edges: np.ndarray
    weights: np.ndarray
    cut: float

    def columns(self, values: np.ndarray) -> np.ndarray:
        """The weight that each feature of each row picks."""
        bins = (values[:, :, None] > self.edges[None]).sum(axis=2)
        return bins + np.arange(values.shape[1]) * (BINS + 1)

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.weights[self.columns(values)].sum(axis=1)

    def score(self, values: np.ndarray, threshold: float) -> np.ndarray:
        """Scores between 0 and 1; the cut lies at ``threshold``."""
        x = np.clip(self.raw(values) - self.cut + math.log(threshold / (1 - threshold)), -30, 30)
        return 1 / (1 + np.exp(-x))


def _levels(model: Model, columns: np.ndarray, levels: int) -> np.ndarray:
    """The place of each row's score between the lowest and the highest possible score."""
    low, high = _span(model)
    return np.rint((model.weights[columns].sum(axis=1) - low) * ((levels - 1) / max(high - low, 1e-9))).astype(np.int64).clip(0, levels - 1)


def _span(model: Model) -> tuple[float, float]:
    weights = model.weights.reshape(WIDTH, -1)
    return float(weights.min(axis=1).sum()), float(weights.max(axis=1).sum())


def _edges(values: RDD) -> np.ndarray:
    """Quantiles of each feature over all rows, to three digits.

    A half-precision number that isn't negative has one of 2 ** 15 bit patterns, in
    the order of the numbers, so the rows with each of them can be counted.
    """
    def count(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        patterns = np.minimum(block[0], 60_000).astype(np.float16).view(np.uint16)
        return np.stack([np.bincount(x, minlength=2 ** 15) for x in patterns.T])

    upto = values.map(count).treeReduce(add).cumsum(axis=1)
    ranks = np.linspace(0, 1, BINS + 2)[1:-1] * (upto[0, -1] - 1)
    return np.stack([np.searchsorted(x, ranks, "right") for x in upto]).astype(np.uint16).view(np.float16).astype(np.float64)


def fit(values: RDD, steps: int = 40, decay: float = 1e-4) -> Model:
    """Learn from blocks of ``(features, good)`` that hold both good and poor documents.

    Newton's method minimises the mean loss over all pairs of a good and a poor
    document. Sums are of whole numbers, so the order of the rows doesn't matter.
    """
    size = WIDTH * (BINS + 1)
    model = Model(_edges(values), np.zeros(size), 0.0)
    rows = values.map(lambda x: (model.columns(x[0]).astype(np.int16), x[1])).persist(StorageLevel.MEMORY_AND_DISK)

    def count(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Good and poor documents by score and column."""
        columns, good = block
        at = (np.where(good, 0, LEVELS) + _levels(model, columns, LEVELS))[:, None] * size + columns
        return np.bincount(at.ravel(), minlength=2 * LEVELS * size).reshape(2, LEVELS, size)

    def products(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """How often columns meet in a document, weighted by label and score."""
        columns, good = block
        weight, total = bend[np.where(good, 0, 1), _levels(model, columns, LEVELS)], np.zeros((size, size))
        for start in range(0, len(columns), PART):
            own = np.zeros((len(columns[start:start + PART]), size))
            np.put_along_axis(own, columns[start:start + PART].astype(np.int64), 1.0, axis=1)
            total += own.T @ (own * weight[start:start + PART, None])
        return total

    for _ in range(steps):
        better, worse = rows.map(count).treeReduce(add).astype(np.float64)
        goods, poors = better.sum(axis=1) / WIDTH, worse.sum(axis=1) / WIDTH
        pairs, scores = goods.sum() * poors.sum(), np.linspace(*_span(model), LEVELS)
        miss = 1 / (1 + np.exp(np.clip(scores[:, None] - scores, -500, 500)))
        curve = miss * (1 - miss)
        slope = (worse.T @ (goods @ miss) - better.T @ (miss @ poors)) / pairs + decay * model.weights
        scale = 2.0 ** 24 / max(goods.sum(), poors.sum())
        bend = np.rint(np.stack([curve @ poors, goods @ curve]) * scale)
        crossed = better.T @ curve @ worse
        bent = (rows.map(products).treeReduce(add) / scale - crossed - crossed.T) / pairs + decay * np.eye(size)
        step = np.linalg.solve(bent, slope)
        longest = np.abs(step).max()
        model.weights = model.weights - step * min(1.0, LONGEST_STEP / max(longest, LONGEST_STEP))
        if longest < STILL:
            break

    def place(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.bincount(_levels(model, block[0], CUT_LEVELS), minlength=CUT_LEVELS)

    around = np.searchsorted(rows.map(place).treeReduce(add).cumsum(), [poors.sum() - 1, poors.sum()], "right")
    model.cut = float(np.linspace(*_span(model), CUT_LEVELS)[around].mean())
    rows.unpersist()
    return model


def _blocks(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of many rows as arrays."""
    while some := list(islice(rows, BLOCK)):
        yield np.array([r.x for r in some], np.float64), np.array([r.good for r in some], bool)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on all labelled documents (label 1: good, 0: poor).

    Features are computed in the tasks from whole texts and stay there; the driver
    gets sums whose size doesn't depend on the number of documents. With only good or
    only poor documents there is nothing to prefer: all weights are zero and every
    score lies on the good or the poor side of the cut.
    """
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg((F.max(label_col) > 0).alias("good")))

    def start():
        return lambda texts: [pa.array([features(x) for x in texts], pa.list_(pa.float64()))]

    measured = with_text_results(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null"), "text",
                                 [T.StructField("x", T.ArrayType(T.DoubleType()))], start, keep_text=False)
    values = (measured.join(known, "id").select("x", "good").repartition(docs.sparkSession.sparkContext.defaultParallelism)
              .rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK))
    goods, rows = values.map(lambda x: np.array([x[1].sum(), len(x[1])])).fold(np.zeros(2, np.int64), add)
    if 0 < goods < rows:
        model = fit(values)
    else:
        model = Model(np.zeros((WIDTH, BINS)), np.zeros(WIDTH * (BINS + 1)), 1.0 if rows and not goods else -1.0)
    values.unpersist()
    return model


def score(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.3, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``good`` (score of ``threshold`` or more).

    Null and empty texts are scored like any other, with all features zero. Columns
    of ``docs`` with the names of the results are replaced; without ``keep_text`` the
    texts are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def run(texts: list[bytes | None]) -> list:
            scores = sent.value.score(np.array([features(x) for x in texts]).reshape(len(texts), -1), threshold) if texts else np.zeros(0)
            return [pa.array(scores), pa.array(scores >= threshold)]
        return run

    return with_text_results(docs, text_col, [T.StructField("quality_score", T.DoubleType()), T.StructField("good", T.BooleanType())], start, keep_text)
