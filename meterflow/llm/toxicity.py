"""Severity of toxic language by cumulative-link ordinal regression.

A text has one score, a weighted sum of the words it contains. Ordered thresholds
on that score separate the severity grades, so all grades share the weights. The
result is the expected grade.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.frames import slices, stored, utf8, with_text_results

#: Words are runs of letters and non-ASCII characters; A-Z count as a-z.
NORMAL = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
#: Words that the model looks at.
VOCABULARY = 2000


def words(text: bytes | None) -> set[bytes]:
    return set((text or b"").translate(NORMAL).split())


@dataclass
class Model:
    """Weight of each word and the thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each text to lie above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - scores[:, None], -30, 30)))


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 500, prior: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for a sparse 0/1 matrix, given by the places of its ones.

    ``grades`` run from 0 to their number less one. The thresholds stay in order
    because the gaps between them are exponentials. ``prior`` holds the weights
    near zero; it counts less the more documents there are.
    """
    top = max(1, int(grades.max(initial=1)))
    x, n = np.zeros(width + top), max(1, len(grades))
    x[width] = 2.0
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[width + 1:])
        limits = np.concatenate([[-np.inf], x[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, x[columns], len(grades))
        low, high = (1 / (1 + np.exp(np.clip(score - limits[grades + k], -500, 500))) for k in (0, 1))
        # the log of P(grade) = high - low, by score and by each threshold
        chance = np.maximum(high - low, 1e-12)
        by_low, by_high = low * (1 - low) / chance / n, high * (1 - high) / chance / n
        slope = np.zeros_like(x)
        slope[:width] = np.bincount(columns, (by_high - by_low)[rows], width)
        limit = (np.bincount(grades + 1, -by_high, top + 2) + np.bincount(grades, by_low, top + 2))[1:-1]
        later = np.cumsum(limit[::-1])[::-1]
        slope[width], slope[width + 1:] = later[0], later[1:] * gaps
        slope[:width] += prior / n * x[:width]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        x -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return x[:width], x[width] + np.concatenate([[0], np.cumsum(np.exp(x[width + 1:]))])


def severity_grades(toxic: np.ndarray, marks: np.ndarray, levels: int) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not.

    Toxic documents are split into ``levels`` groups by how many different telling
    words they contain (``marks``); all others have grade 0.
    """
    grades = np.zeros(len(toxic), np.int64)
    if toxic.any():
        cuts = np.unique(np.quantile(marks[toxic], np.arange(1, levels) / levels)) if levels > 1 else []
        grades[toxic] = 1 + np.searchsorted(cuts, marks[toxic], "left")
        grades[toxic] = np.unique(grades[toxic], return_inverse=True)[1] + 1
    return grades


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", levels: int = 3, sample_rows: int = 20_000) -> Model:
    """Fit on at most ``sample_rows`` labelled documents.

    A label above 1 is taken as a severity grade. If labels only say toxic (1) or
    not (0), ``severity_grades`` splits the toxic ones into ``levels`` grades. The
    sample is drawn by a hash of the id. The vocabulary is the ``VOCABULARY`` words
    whose document counts differ most between toxic and other documents.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("bigint").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "grade"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {False: Counter(), True: Counter()}
        for part in slices(batches):
            for text, grade in zip(utf8(part.column(0)), part.column(1).to_pylist()):
                sums[grade > 0].update([b"", *words(text)])  # the empty word counts documents
        found = list(sums[False] | sums[True])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *(pa.array([sums[k][x] for x in found], pa.int64()) for k in (False, True))], names=["word", "clean", "toxic"])

    counts = sample.mapInArrow(count, "word binary, clean bigint, toxic bigint").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = sample.agg(F.count_if(F.col("grade") <= 0), F.count_if(F.col("grade") > 0)).first()
    if not all(totals):
        return Model({}, np.array([np.inf if not totals[1] else -np.inf]))
    share = totals[1] / sum(totals)
    gap = F.col("toxic") - share * (F.col("clean") + F.col("toxic"))
    best = (counts.filter(F.octet_length("word") > 0).withColumn("gap", gap / F.sqrt(F.col("clean") + F.col("toxic") + 1))
            .orderBy(F.abs("gap").desc(), "word").limit(VOCABULARY).collect())
    place = {bytes(r["word"]): k for k, r in enumerate(best)}
    telling = np.array([r["toxic"] > 5 * share * (r["clean"] + r["toxic"]) or r["clean"] == 0 for r in best])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([sorted(place[x] for x in words(t) & place.keys()) for t in utf8(part.column(0))], pa.list_(pa.int32())), part.column(1)], names=["words", "grade"])

    found = sample.mapInArrow(find, "words array<int>, grade bigint").toPandas()
    sizes = found["words"].map(len).to_numpy(np.int64)
    rows = np.repeat(np.arange(len(found)), sizes)
    columns = np.concatenate([np.zeros(0, np.int64), *found["words"]]).astype(np.int64)
    grades = found["grade"].to_numpy().clip(0)
    if grades.max() == 1:
        grades = severity_grades(grades > 0, np.bincount(rows, telling[columns], len(found)), levels)
    weights, thresholds = fit(rows, columns, np.unique(grades, return_inverse=True)[1], len(place))
    return Model({w: float(weights[k]) for w, k in place.items()}, thresholds)


def score(docs: DataFrame, model: Model, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic``.

    ``toxic`` is true if a grade above 0 is likelier than grade 0. Null and empty
    texts have no words and get the severity of a text without telling words.
    Columns of ``docs`` with the names of the results are replaced; without
    ``keep_text`` the texts are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        weights = sent.value.weights

        def run(texts: list[bytes | None]) -> list:
            scores = np.array([sum(sorted(weights[w] for w in words(x) & weights.keys())) for x in texts], float)
            above = sent.value.above(scores)
            return [pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)]
        return run

    return with_text_results(docs, text_col, [T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())], start, keep_text)
